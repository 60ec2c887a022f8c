"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes, and how widely they do.

Both tokenizers encode a text with a space before it. Byte offsets where tokens of both end cut them into
groups, and every two tokens whose byte ranges overlap are linked. An inverted index keeps, for each pair
of token ids, compressed bitmaps of the documents that hold it linked: one says which documents do, and
further planes hold the bits of how often beyond the first time. Documents are numbered within chunks, so
a pair's document count is the sum of its bitmaps' set bits; the postings then carry each pair's count
back to its documents.

Texts that are NULL or empty, and those whose tokens don't spell the text again, have no tokens, and zeros
in every count. Repeated rows are documents each. Texts of any length are aligned whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.bytepair import SPLIT_PATTERN
from homefeed.llm.texts import runs_of_texts
from homefeed.session import scratch_root
from homefeed.sources.feed import read_table

CHUNK_DOCUMENTS = 1 << 14
CHUNK_POSTINGS = 3_000_000
RUN_CHARS = 1 << 20
SPACE_MARK = "▁"
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
STORED = ("chunk bigint, slot int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
          "groups_sha256 string, pair bigint, planes array<binary>")
SCORED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
          "n_best bigint, count_sum bigint")


class Strings:
    """Byte strings end to end, to spell long rows of their numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.array([len(s) for s in strings], "i8")
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), "u1")

    def spell(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The strings joined, and where each ends."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[numbers] - ends + sizes, sizes)
        return self.data[shift + np.arange(len(shift))].tobytes(), ends


class Aligner:
    """Aligns the tokens of a byte-level BPE (A) with those of a sentence-piece model (B)."""

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.a_sizes = np.zeros(max(tokens.values()) + 1, "i8")
        self.a_sizes[list(tokens.values())] = [len(token) for token in tokens]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes.fromhex(_BYTE.fullmatch(p)[1]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
            for i, p in enumerate(pieces)]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        # Each id in decimals with what may follow it: a token of its side, the other side, or a new group.
        self.written = Strings([b"%d%s" % (i, end) for i in range(max(len(self.a_sizes), len(pieces))) for end in (b",", b"|", b";")])

    def align_all(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and a digest of each text, and its linked pairs: pair, text and how often, by pair and text.

        All texts lie end to end on one line of bytes. Each stretch between two token ends, of either side,
        is one link.
        """
        whole = [(" " + t).encode() for t in texts]
        found_b = self.b.encode(texts, num_threads=1)
        kept = [i for i, (t, data, own) in enumerate(zip(texts, whole, found_b))
                if t and b"".join(map(self.b_bytes.__getitem__, own)) == data]
        rows = [(0, 0, 0, 0, "")] * len(texts)
        if not kept:
            return rows, *(np.zeros(0, "i8"),) * 3
        found_a = [self.a.encode_ordinary(" " + texts[i]) for i in kept]
        a, b = (np.fromiter(chain.from_iterable(x), "i8") for x in (found_a, (found_b[i] for i in kept)))
        stops = np.cumsum([len(whole[i]) for i in kept])
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        shared = ends[1:][ends[1:] == ends[:-1]]
        ends = ends[np.append(ends[1:] != ends[:-1], True)]
        text = np.searchsorted(stops, ends)
        pairs, pair = np.unique(a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)], return_inverse=True)
        code, times = np.unique(pair * len(texts) + np.array(kept)[text], return_counts=True)

        # Within a group A's tokens stand before B's, so each moves on by the other side's tokens before it.
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        before_a = np.append(0, np.cumsum(np.bincount(group_a)))
        before_b = np.append(0, np.cumsum(np.bincount(group_b)))
        symbols = np.empty(len(a) + len(b), "i8")
        symbols[np.arange(len(a)) + before_b[group_a]] = 3 * a + (shared[group_a] == ends_a)
        symbols[np.arange(len(b)) + before_a[group_b + 1]] = 3 * b + 2 * (shared[group_b] == ends_b)
        written, written_ends = self.written.spell(symbols)
        counts = [np.bincount(np.searchsorted(stops, x), minlength=len(kept)) for x in (ends_a, ends_b, shared, ends)]
        upto = written_ends[np.cumsum(counts[0] + counts[1]) - 1].tolist()
        for i, start, end, *own in zip(kept, [0, *upto], upto, *(c.tolist() for c in counts)):
            rows[i] = (*own, hashlib.sha256(written[start:end - 1]).hexdigest())
        return rows, pairs[code // len(texts)], code % len(texts), times


def compressed(slots: np.ndarray) -> bytes:
    """A set of documents of a chunk: a bitmap, or a list of their numbers where that is shorter."""
    if 2 * len(slots) < CHUNK_DOCUMENTS // 8:
        return slots.astype("<u2").tobytes()
    bits = np.zeros(CHUNK_DOCUMENTS, bool)
    bits[slots] = True
    return np.packbits(bits).tobytes()


def expanded(bitmap: bytes) -> np.ndarray:
    """The document numbers in a compressed bitmap."""
    if len(bitmap) < CHUNK_DOCUMENTS // 8:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, "u1")))


def posting_lists(pair: np.ndarray, slot: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """Each pair's planes, from parts sorted by slot: who holds it, then the bits of how often beyond once."""
    order = np.argsort(pair, kind="stable")
    pair, slot, more = pair[order], slot[order], times[order] - 1
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    planes = []
    for start, end in zip(first.tolist(), [*first[1:].tolist(), len(pair)]):
        own, left = slot[start:end], more[start:end]
        found = [compressed(own)]
        while left.any():
            found.append(compressed(own[left & 1 == 1]))
            left = left >> 1
        planes.append(found)
    return pair[first], planes


_aligners: dict[int, Aligner] = {}


def _aligned(shared):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = shared.value
        key = hash((ranks, model))
        if key not in _aligners:
            _aligners[key] = Aligner(ranks, model)
        aligner, chunk, slot, held = _aligners[key], TaskContext.get().partitionId() << 32, 0, []

        def close() -> Iterator[pa.RecordBatch]:
            pair, planes = posting_lists(*(np.concatenate(x) for x in zip(*held)))
            for i in range(0, len(pair), 20_000):
                yield _stored(chunk, pair=pa.array(pair[i:i + 20_000]), planes=pa.array(planes[i:i + 20_000], pa.list_(pa.binary())))

        for batch in batches:
            ids, done = batch.column(0), 0
            for run in runs_of_texts(batch.column(1), RUN_CHARS):
                if slot + len(run) > CHUNK_DOCUMENTS or sum(len(x[0]) for x in held) > CHUNK_POSTINGS:
                    yield from close()
                    chunk, slot, held = chunk + 1, 0, []
                rows, pair, text, times = aligner.align_all(run)
                held.append((pair, text + slot, times))
                columns = dict(zip([*COUNTS, "groups_sha256"], map(pa.array, zip(*rows))))
                yield _stored(chunk, slot=pa.array(range(slot, slot + len(run)), pa.int32()),
                              doc_id=ids.slice(done, len(run)), **columns)
                slot, done = slot + len(run), done + len(run)
        if held:
            yield from close()

    return aligned


_STORED = pa.schema([
    ("chunk", pa.int64()), ("slot", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS],
    ("groups_sha256", pa.string()), ("pair", pa.int64()), ("planes", pa.list_(pa.binary()))])


def _stored(chunk: int, **columns: pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns["chunk"] = pa.array(np.full(n, chunk))
    return pa.RecordBatch.from_arrays(
        [columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in _STORED], schema=_STORED)


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk with the counts that its postings bring, from rows sorted by chunk."""
    documents: list[pa.RecordBatch] = []
    best, total, chunk = np.zeros(CHUNK_DOCUMENTS, "i8"), np.zeros(CHUNK_DOCUMENTS, "i8"), None

    def close() -> Iterator[pa.RecordBatch]:
        for rows in documents:
            slots = rows.column("slot").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ["doc_id", *COUNTS, "groups_sha256"]), pa.array(best[slots]), pa.array(total[slots])],
                ["doc_id", *COUNTS, "groups_sha256", "n_best", "count_sum"])

    for batch in batches:
        chunks = batch.column("chunk").to_numpy()
        cuts = [0, *(np.flatnonzero(chunks[1:] != chunks[:-1]) + 1).tolist(), len(chunks)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if chunks[start] != chunk:
                yield from close()
                documents, chunk = [], chunks[start]
                best[:], total[:] = 0, 0
            part = batch.slice(start, end - start)
            documents.append(part.filter(part.column("slot").is_valid()))
            postings = part.filter(part.column("pair").is_valid())
            for planes, count, is_best in zip(*(postings.column(c).to_pylist() for c in ("planes", "documents", "is_best"))):
                for k, plane in enumerate(planes):
                    slots, weight = expanded(plane), 1 << max(k - 1, 0)
                    total[slots] += count * weight
                    if is_best:
                        best[slots] += weight
    yield from close()


def align_tokens(documents: DataFrame, ranks: bytes, model: bytes, path: str) -> DataFrame:
    """Alignment counts of each document row.

    `documents` has doc_id and text; other columns are ignored. `ranks` is the content of a rank file (A)
    and `model` of a sentence-piece model (B); the index is written to `path`, a new folder. Returns doc_id,
    n_a, n_b (tokens), n_groups, n_links, groups_sha256 (a digest of the groups' ids), n_best (links whose
    pair is in the most documents of all pairs of its A id) and count_sum (documents of each link's pair).
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((ranks, model))
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
     .mapInArrow(_aligned(shared), STORED).write.parquet(path))
    stored = spark.read.schema(STORED).parquet(path)
    postings = stored.where("pair IS NOT NULL").select("chunk", "pair", "planes")
    holders = F.col("planes")[0]
    set_bits = F.when(F.octet_length(holders) == CHUNK_DOCUMENTS // 8, F.bitmap_count(holders)).otherwise(F.octet_length(holders) / 2)
    counts = postings.groupBy("pair").agg(F.sum(set_bits.cast("long")).alias("documents")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    scores = counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("is_best"))
    columns = ["chunk", "slot", "doc_id", *COUNTS, "groups_sha256", "pair", "planes", "documents", "is_best"]
    scored = postings.join(scores, "pair")
    rows = stored.where("pair IS NULL").drop("pair", "planes").unionByName(scored, allowMissingColumns=True).select(columns)
    return rows.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_scored, SCORED)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' tokens in the 50k byte-level vocabulary, aligned with those in the 32k piece vocabulary.

    Both files are in `tokenizer_dir`, or else in the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    return align_tokens(read_table(spark, tables_dir, "documents"), *files, f"{scratch_root(spark)}/alignment").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
