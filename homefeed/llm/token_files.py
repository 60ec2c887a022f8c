"""Token-id files: tokenized documents in id order, compressed, written and read back.

Documents are ranged by id over tasks and sorted, tokenized, and closed with an end id. A task packs
runs of whole documents into shards of about `SHARD_IDS` ids, each a self-contained coded array with the
ids and lengths of its documents. Shards are rows of a Parquet dataset, so Spark's commit protocol
covers them and any shared file system can hold them.

NULL texts count as empty and have the end id alone. A NULL document id sorts first, and documents with
equal ids are each kept.
"""

from __future__ import annotations

import os
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import compress
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from homefeed.llm.idcoder import decode_ids, encode_ids
from homefeed.llm.texts import join_bytes, runs_of_texts
from homefeed.session import scratch_root
from homefeed.sources.feed import read_table

END_ID = 2
SHARD_IDS = 1 << 22
KNOWN_PIECES = 400_000
RUN_CHARS = 1 << 21
WORD_SLOTS = 1 << 20
KNOWN_IDS = 1 << 22
LETTER, DIGIT, MARK = 1, 2, 3
BYTE_KINDS = bytes(
    0 if b <= 32 else LETTER if b > 127 or chr(b).isalpha() else DIGIT if chr(b).isdigit() else MARK for b in range(256))
# Masks of a 64-bit number's first bytes, by how many.
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], "u8")
SPREAD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], "u8")
SHARDS = "task int, shard int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, coded binary"
DOCUMENTS = "task int, shard int, doc_id bigint, offset bigint, n_tokens bigint, ids binary"


def byte_letters() -> str:
    """The letters that stand for the 256 bytes in byte-level vocabularies: printable ones for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


class WordIds:
    """The ids of single words, for which the tokenizer is asked once as long as they are remembered.

    Texts repeat most of their words, so whole texts are put together from remembered ids. A word of up to 16
    bytes is its own key, two 64-bit numbers. It is kept in the one slot its key leads to, where it replaces another.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = Tokenizer.from_str(tokenizer.to_str())
        # Words come to it normalised, split and spelled in the letters of its vocabulary.
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        self.letters = byte_letters().replace(byte_letters()[32], " ")
        vocabulary, suffix = tokenizer.get_vocab(), tokenizer.model.end_of_word_suffix
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids = np.zeros((2, WORD_SLOTS), "u8"), np.zeros(0, "<u4")
        # Where a slot's ids begin and end among all remembered ones.
        self.begins, self.ends = np.zeros(WORD_SLOTS, "i4"), np.zeros(WORD_SLOTS, "i4")

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalised words, and where each word's ids end."""
        lines = [charmap_decode(b" ".join(words[i:i + 100]), "strict", self.letters)[0] for i in range(0, len(words), 100)]
        ids = np.concatenate([np.zeros(0, "<u4"), *(
            np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False))])
        return ids, np.flatnonzero(self.closes[ids]) + 1

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of normalised words, four bytes each."""
        ids, ends = self._encode([word.encode() for word in words])
        return cut_ids(ids, ends)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of normalised texts of letters, ASCII and white space, four bytes each."""
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        data, text_begins = join_bytes(texts)
        data = data.tobytes() + bytes(16)
        starts, ends = regular_words(data)
        sizes = ends - starts
        eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        keys, longer = np.zeros((2, len(starts)), "u8"), np.flatnonzero(sizes > 8)
        keys[0] = eights[starts] & LOW_BYTES.take(sizes, mode="clip")
        keys[1, longer] = eights[starts[longer] + 8] & LOW_BYTES.take(sizes[longer] - 8, mode="clip")
        slots = ((keys[0] ^ keys[1] * SPREAD[1]) * SPREAD[0] >> np.uint64(64 - WORD_SLOTS.bit_length() + 1)).view("i8")
        begins, stops = self.begins.take(slots), self.ends.take(slots)
        new = np.flatnonzero((self.keys[0].take(slots) != keys[0]) | (self.keys[1].take(slots) != keys[1]) | (sizes > 16))
        if len(new):
            words = [data[start:end] for start, end in zip(starts[new].tolist(), ends[new].tolist())]
            places = {word: i for i, word in enumerate(set(words))}
            ids, id_ends = self._encode(list(places))
            id_ends = np.append(0, id_ends) + len(self.ids)
            place = np.fromiter(map(places.__getitem__, words), "i8", len(words))
            begins[new], stops[new] = id_ends[place], id_ends[place + 1]
            self.ids = np.concatenate([self.ids, ids])
            kept = new[sizes[new] <= 16]
            self.keys[:, slots[kept]] = keys[:, kept]
            self.begins[slots[kept]], self.ends[slots[kept]] = begins[kept], stops[kept]
        counts = stops - begins
        id_ends = np.append(0, np.cumsum(counts, dtype="i8"))
        found = self.ids.take(np.repeat(begins - id_ends[:-1], counts) + np.arange(id_ends[-1]))
        return cut_ids(found, id_ends[np.searchsorted(starts, np.append(text_begins[1:], len(data)))])


def cut_ids(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Cut ids, four bytes each, where the parts end."""
    data, ends = ids.tobytes(), (4 * ends).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def regular_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of letters, digit, run of marks and contraction begins and ends.

    The bytes begin and end with white space or zeros, at least two of them at the end.
    """
    kind, data = np.frombuffer(data.translate(BYTE_KINDS), "u1"), np.frombuffer(data, "u1")
    ends = kind == DIGIT
    ends[:-1] |= kind[1:] != kind[:-1]
    ends &= kind > 0
    # An apostrophe after other marks belongs to them.
    quote = np.flatnonzero(data == ord("'"))
    quote = quote[kind[quote - 1] != MARK]
    first, second = data[quote + 1], data[quote + 2]
    short = np.isin(first, list(b"stmd"))
    long = np.isin(first.astype("i4") * 256 + second, [a * 256 + b for a, b in (b"re", b"ve", b"ll")])
    ends[quote[short | long]] = False
    ends[quote[short] + 1] = True
    ends[quote[long] + 2] = True
    starts = kind[1:] > 0
    starts &= ends[:-1] | (kind[:-1] == 0)
    return np.flatnonzero(starts) + 1, np.flatnonzero(ends) + 1


def is_regular(char: str) -> bool:
    """Whether a character is a letter whose lower case is one too, wherever it stands, or ASCII other than controls."""
    if char.isascii():
        return char.isprintable() or char in "\t\n\v\f\r"
    return char.isalpha() and char.lower().isalpha() and char != "Σ"


class PieceTokenizer:
    """Tokenizes regular texts whole, and others by their pieces between spaces, whose ids it remembers.

    For byte-level tokenizers that compose characters, lower the case, drop white space, split letters from
    all else, and mark the ends of words.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = WordIds(self.tokenizer)
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, pieces: list[str]) -> None:
        """Find the ids of new pieces from those of their words and closing marks."""
        words = [piece.rstrip(punctuation) for piece in pieces]
        # A capital sigma's lower case depends on its place, so the tokenizer itself decides it.
        simple = [word.isalpha() and (word.isascii() or ("Σ" not in word and is_normalized("NFC", word))) for word in words]
        others = {piece for piece, is_simple in zip(pieces, simple) if not is_simple}
        pieces, words = list(compress(pieces, simple)), list(compress(words, simple))
        marks = [piece[len(word):] for piece, word in zip(pieces, words)]
        words = [word.lower() for word in words]
        plain = {word for word in words if word.isalpha()}
        others.update(marks, set(words) - plain)
        for parts, encode in ((plain, self.words.encode), (others, self._encode)):
            new = list(parts.difference(self.known))
            self.known.update(zip(new, encode(new)))
        self.known.update((piece, self.known[word] + self.known[mark]) for piece, word, mark in zip(pieces, words, marks))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, four bytes each."""
        # "<|" may open one of the tokenizer's special tokens.
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        odd = np.bincount(chars) > 0
        odd[[char for char in np.flatnonzero(odd).tolist() if is_regular(chr(char))]] = False
        ends = np.cumsum([len(text) for text in texts])
        irregular = set(np.searchsorted(ends, np.flatnonzero(odd.take(chars)), side="right").tolist())
        regular = [i not in irregular and "<|" not in text and is_normalized("NFC", text) for i, text in enumerate(texts)]
        whole = iter(self.words.encode_texts([text.lower() for text in compress(texts, regular)]))
        cut = iter(self._encode_pieces([text for text, is_whole in zip(texts, regular) if not is_whole]))
        return [next(whole if is_whole else cut) for is_whole in regular]

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_PIECES:
            self.known = {"": b""}
        cut = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(list(set().union(*cut).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


_tokenizers: dict[int, PieceTokenizer] = {}


def tokenizer_of(definition: str) -> PieceTokenizer:
    key = hash(definition)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[key] = PieceTokenizer(definition)
    return _tokenizers[key]


def _packed(shared, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, task = tokenizer_of(shared.value), TaskContext.get().partitionId()
        doc_ids, documents, held, shard = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(documents), "<u4")
            row = (task, shard, doc_ids, [len(d) // 4 for d in documents], len(ids), encode_ids(ids))
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, types)],
                ["task", "shard", "doc_ids", "lengths", "n_ids", "coded"])

        for batch in batches:
            own_ids, done = batch.column(0).to_pylist(), 0
            for run in runs_of_texts(batch.column(1), RUN_CHARS):
                for ids in tokenizer.encode_all(run):
                    doc_ids.append(own_ids[done])
                    documents.append(ids + end)
                    held += len(ids) // 4 + 1
                    done += 1
                    if held >= SHARD_IDS:
                        yield close()
                        doc_ids, documents, held, shard = [], [], 0, shard + 1
        if documents:
            yield close()

    return packed


def write_token_files(documents: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize documents and write their shards in ascending order of doc_id.

    `documents` has doc_id and text; `definition` is the tokenizer's JSON.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.octet_length("text"))
     .mapInArrow(_packed(shared, end_id), SHARDS).write.parquet(path))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            task, shard, doc_ids, lengths, n_ids, coded = (c[row].as_py() for c in batch.columns)
            data = decode_ids(coded).tobytes()
            if len(data) != 4 * n_ids:
                raise ValueError(f"shard {shard} of task {task} has {len(data) // 4} ids and names {n_ids}")
            ends = np.cumsum(lengths)
            starts = ends - lengths
            for i in range(0, len(doc_ids), 2_000):
                part = slice(i, i + 2_000)
                n = len(doc_ids[part])
                yield pa.RecordBatch.from_arrays([
                    pa.array([task] * n, pa.int32()), pa.array([shard] * n, pa.int32()),
                    pa.array(doc_ids[part], pa.int64()), pa.array(starts[part]), pa.array(lengths[part], pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(starts[part], ends[part])], pa.binary()),
                ], ["task", "shard", "doc_id", "offset", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids.

    Starts come from the shards' sizes: a sum over each task's shards and one over the tasks.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.select("task", "shard", "n_ids")
    before = Window.partitionBy("task").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = sizes.groupBy("task").agg(F.sum("n_ids").alias("_sum")).select(
        "task", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_tasks"))
    begins = sizes.withColumn("_shards", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).join(tasks, "task").select(
        "task", "shard", (F.col("_tasks") + F.col("_shards")).alias("_begin"))
    # One row for each shard of millions of ids: small enough to send to the documents instead of shuffling their ids.
    return shards.mapInArrow(_unpacked, DOCUMENTS).join(F.broadcast(begins), ["task", "shard"]).select(
        "doc_id", (F.col("_begin") + F.col("offset")).alias("start"), "n_tokens", "ids")


def stored_documents(spark: SparkSession, tables_dir: str, definition_file: str | None = None) -> DataFrame:
    """Write all documents as token files, and describe them as read back.

    Columns: doc_id, start, n_tokens (with the end id) and ids_crc32.
    """
    with open(definition_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = f"{scratch_root(spark)}/token_files"
    write_token_files(read_table(spark, tables_dir, "documents"), definition, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
