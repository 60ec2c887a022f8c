"""Byte-level BPE encoding and decoding of whole texts.

Every task replays the merges over the words it meets as one small corpus: distinct words lie end
to end, an index lists the positions of each mergeable pair, and merges are applied in rank order,
each touching only its neighbours. Words repeat heavily, so a text is then a chain of look-ups.

A NULL text counts as empty and an empty text has no ids. Texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.texts import runs_of_texts
from homefeed.sources.feed import read_table

# Contractions, then letters, digits or other marks with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r" (?=\S)")
_WIDE_SPACE = re.compile(r" \s| \Z")
NO_MERGE = 2**31 - 1
KNOWN_PIECES = 400_000
NEW_WORDS = 50_000
RUN_CHARS = 1 << 21


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class MergeTable:
    """Which two ids merge, and into which id, looked up for whole arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = {
            ranks[left] << 32 | ranks[right]: rank
            for token, rank in ranks.items() for i in range(1, len(token))
            if (left := token[:i]) in ranks and (right := token[i:]) in ranks
        }
        self.keys = np.array(sorted(merges), "i8")
        self.merged = np.array([merges[k] for k in self.keys.tolist()], "i8")
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], "i8")
        lowest = np.full(max(ranks.values()) + 1, NO_MERGE)
        for part in (self.keys >> 32, self.keys & (1 << 32) - 1):
            np.minimum.at(lowest, part, self.merged)
        # A token that only merges into later ones can be made at all its places at once.
        self.at_once = lowest > np.arange(len(lowest))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, which is also its rank, or NO_MERGE."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NO_MERGE)


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """The ids of each word, from one replay of the merges over all of them together.

    The lowest rank present anywhere goes first. It goes to the leftmost place of every word that has it, or
    to all places at once where that can't open a lower rank, which gives what each word would get alone.
    """
    sizes = np.array([len(w) for w in words])
    n = int(sizes.sum())
    word = np.repeat(np.arange(len(words)), sizes)
    last = np.cumsum(sizes) - 1
    # Position n stands for "no neighbour": its id merges with nothing.
    token = np.append(table.byte_ids[np.frombuffer(b"".join(words), "u1")], NO_MERGE)
    after = np.arange(1, n + 2)
    after[last] = after[n] = n
    before = np.arange(-1, n)
    before[last - sizes + 1] = n
    alive = np.ones(n, bool)
    rank_at = table(token, token[after])
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(positions: np.ndarray) -> None:
        ranks = rank_at[positions]
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.append(0, np.flatnonzero(ranks[1:] != ranks[:-1]) + 1)
        ends = np.append(cuts[1:], len(ranks)).tolist()
        for rank, start, end in zip(ranks[cuts].tolist(), cuts.tolist(), ends):
            if rank == NO_MERGE:
                break
            if rank not in places:
                places[rank] = []
                heapq.heappush(queue, rank)
            places[rank].append(positions[start:end])

    add(np.arange(n))
    while queue:
        rank = heapq.heappop(queue)
        at = np.concatenate(places.pop(rank))
        at = np.unique(at[rank_at[at] == rank])
        if not len(at):
            continue
        if table.at_once[rank]:
            # Of places that overlap, as in a run of one letter, every second one goes.
            begins = np.append(True, after[at[:-1]] != at[1:])
            at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
        else:
            own = word[at]
            first = np.append(True, own[1:] != own[:-1])
            if not first.all():
                places[rank] = [at[~first]]
                heapq.heappush(queue, rank)
                at = at[first]
        gone = after[at]
        follower = after[gone]
        token[at] = rank
        after[at] = follower
        before[follower] = at
        leader = before[at]
        alive[gone] = False
        rank_at[gone] = NO_MERGE
        touched = np.concatenate([at, leader])
        rank_at[touched] = table(token[touched], token[after[touched]])
        rank_at[n] = NO_MERGE
        add(touched)
    ids = token[:n][alive].astype("<u4").tobytes()
    ends = np.cumsum(np.bincount(word[alive], minlength=len(words))) * 4
    return [ids[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]


class BytePairCodec:
    """Encodes texts to ids, kept as little-endian unsigned 32-bit integers, and back to bytes.

    A match of the split pattern never runs on past a lone space, which opens the next match. So
    texts are first cut at lone spaces, and the ids of each cut piece are remembered.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.merges = MergeTable(ranks)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.token_size = np.zeros(max(ranks.values()) + 1, "i8")
        self.token_size[sorted(ranks.values())] = [len(t) for t in tokens]
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.token_bytes = np.frombuffer(b"".join(tokens), "u1")

    def _learn(self, pieces: list[str]) -> None:
        words = [self.split(piece) for piece in pieces]
        ids, new = {}, []
        for word in set().union(*words):
            data = word.encode()
            if data in self.ranks:
                ids[word] = self.ranks[data].to_bytes(4, "little")
            else:
                new.append((word, data))
        for i in range(0, len(new), NEW_WORDS):
            part = new[i:i + NEW_WORDS]
            ids.update(zip([w for w, _ in part], replay_merges([d for _, d in part], self.merges)))
        self.known.update((piece, b"".join(map(ids.__getitem__, own))) for piece, own in zip(pieces, words))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, whose new words go through one replay."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        cut = [_pieces(t) for t in texts]
        self._learn(list(set().union(*cut).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that a text's ids stand for."""
        tokens = np.frombuffer(ids or b"", "<u4")
        sizes = self.token_size[tokens]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.token_start[tokens] - ends + sizes, sizes)
        return self.token_bytes[shift + np.arange(len(shift))].tobytes()


def _pieces(text: str) -> list[str]:
    """The text, cut before every space that a character other than white space follows."""
    if "\0" in text:
        return [text]
    marked = _CUT.sub("\0 ", text) if _WIDE_SPACE.search(text) else text.replace(" ", "\0 ")
    return marked.split("\0")


_codecs: dict[int, BytePairCodec] = {}


def _codec(content: bytes) -> BytePairCodec:
    key = hash(content)
    if key not in _codecs:
        _codecs[key] = BytePairCodec(parse_ranks(content))
    return _codecs[key]


def round_trip(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Every document's ids, and what they decode to.

    `documents` has doc_id and text; other columns are ignored. Returns doc_id, ids, decoded (bytes) and
    intact (whether they are the text's). One worker does both ways and hands its results over run by run,
    which takes far less memory than two workers with whole batches.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            done = 0
            for run in runs_of_texts(batch.column(1), RUN_CHARS):
                ids = codec.encode_all(run)
                decoded = [codec.decode(own) for own in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(run)), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()),
                     pa.array([own == text.encode() for own, text in zip(decoded, run)])],
                    ["doc_id", "ids", "decoded", "intact"])
                done += len(run)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        coded, "doc_id bigint, ids binary, decoded binary, intact boolean")


def rank_file() -> bytes:
    """The ranks of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256. One row per document row.
    """
    return round_trip(read_table(spark, tables_dir, "documents"), rank_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
