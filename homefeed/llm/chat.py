"""Chat formatting from an event log.

A conversation is a log of events. `delta` appends to a message, `edit` replaces its text and
`regenerate` clears it and everything after it, as a chat page does when a reply is asked for again.
Events are dealt out by conversation and sorted by sequence, then folded as they stream past, so a
task holds one conversation's messages and never the whole log.

Each message becomes one piece of training text:

    ### role
    text</turn>

Roles and texts escape the characters that could form a marker, so the pieces of a conversation can
be joined and parsed again without loss. The loss mask is the span of an assistant's text.

NULL roles and texts count as empty, and an event without a message id is a message of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = "### "
END = "</turn>\n"
PIECES = ("conv_id bigint, position bigint, role string, formatted string, "
          "loss_start bigint, loss_end bigint")
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint")
_CONTROL = re.compile(r"\\|(?<=#)#|(?<=<)/")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_PIECE = re.compile(r"### ((?:[^\\\n]|\\.)*)\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Text in which neither marker can occur."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def escape_role(role: str) -> str:
    """A role that stays on one line."""
    return escape(role).replace("\n", "\\\n")


def render(role: str, text: str) -> tuple[str, int, int]:
    """One message's piece and the span of it that the loss covers (empty unless an assistant's)."""
    head = f"{HEADER}{escape_role(role)}\n"
    body = escape(text)
    learned = len(body) if role == "assistant" else 0
    return f"{head}{body}{END}", len(head), len(head) + learned


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of joined pieces."""
    return [(unescape(role), unescape(text)) for role, text in _PIECE.findall(formatted)]


class Messages:
    """The messages of one conversation while its events are folded."""

    def __init__(self) -> None:
        self.order: dict[object, list] = {}

    def apply(self, message: object, kind: str | None, role: str | None, text: str | None) -> None:
        """Fold one event in. An unknown kind is read as a delta."""
        if kind == "regenerate" and message in self.order:
            keys = list(self.order)
            for key in keys[keys.index(message):]:
                del self.order[key]
        entry = self.order.setdefault(message, [role or "", []])
        if kind == "edit":
            entry[1] = []
        entry[1].append(text or "")

    def final(self) -> Iterator[tuple[str, str]]:
        """Roles and whole texts, in the order in which the messages began."""
        return ((role, "".join(parts)) for role, parts in self.order.values())


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in PIECES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    current, messages, own = None, None, 0

    def pieces(conv_id: int | None, held: Messages) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for position, (role, text) in enumerate(held.final()):
            rows.append((conv_id, position, role, *render(role, text)))
            chars += len(text)
            if chars > 1 << 22:
                yield batch_of(rows)
                rows, chars = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for conv_id, message, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if messages is None or conv_id != current:
                if messages is not None:
                    yield from pieces(current, messages)
                current, messages = conv_id, Messages()
            own += 1
            messages.apply(("own", own) if message is None else message, kind, role, text)
    if messages is not None:
        yield from pieces(current, messages)


def format_conversations(events: DataFrame) -> DataFrame:
    """One formatted piece per final message, from a log of events.

    `events` has conv_id, seq, message_id, kind, role and text; other columns are ignored. Events
    with equal seq are taken in the order of message id, kind, role and text, so reruns agree.
    Returns conv_id, position (from 0), role, formatted, loss_start and loss_end (a span of code
    points in formatted); a conversation's pieces are adjacent and in order within a partition.
    """
    log = events.select("conv_id", "seq", "message_id", "kind", "role", "text")
    dealt = log.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message_id", "kind", "role", "text")
    return dealt.drop("seq").mapInArrow(_fold, PIECES)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in DIGESTS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    started, current = False, None
    out: list[tuple] = []

    def close() -> None:
        if started:
            out.append((current, turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    def batch_of() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
        out.clear()
        return made

    for batch in batches:
        for conv_id, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if not started or conv_id != current:
                close()
                started, current = True, conv_id
                turns = loss_chars = chars = 0
                all_turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, text in parse(formatted):
                turns += 1
                all_turns.update(f"{role}\n{text}\n".encode())
            learned = unescape(formatted[start:end])
            loss_chars += len(learned)
            loss.update(learned.encode())
            chars += len(formatted)
        if out:
            yield batch_of()
    close()
    if out:
        yield batch_of()


def read_back(pieces: DataFrame) -> DataFrame:
    """What a trainer reads from formatted pieces, as counts and digests per conversation.

    Takes the result of `format_conversations` as it is partitioned. Returns conv_id, n_turns,
    turns_sha256 (role and text of every turn, a newline after each), loss_chars and loss_sha256
    (all text under the loss mask), and formatted_chars.
    """
    return pieces.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(_read_back, DIGESTS)


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """The event log of finished turns: each row is one message that arrived whole."""
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit(None).cast("long").alias("message_id"),
        F.lit("delta").alias("kind"), "role", "text",
    )
