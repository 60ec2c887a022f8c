"""Hard negatives, packing and token alignment against brute force, on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homefeed.llm import alignment, bytepair, hard_negatives, near_vectors, packing, token_files

DOCUMENTS = "doc_id long, text string, row int, length int, sequence_id string"
TEXTS = [None, "", " ", "one two", "one two", "It's a\n\nTEST,  naïve 文字 😀 | x|y ", "a" * 3000, "▁mark", "<|endoftext|> </s>", "trailing  "]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def documents(spark):
    """Odd and ordinary texts, one of them long, with clashing extra columns and an id that repeats."""
    rng = random.Random(3)
    words = ["the", "house", "garden,", "sold.", "42", "naïve", "unrenovated", "(view)"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)] + [" ".join(rng.choices(words, k=20_000))]
    return spark.createDataFrame([*((i, t, 0, 1, "x") for i, t in enumerate(texts)), (3, "one two", 0, 1, None)], DOCUMENTS)


def brute_negatives(rows: list[tuple], is_anchor) -> list[tuple]:
    rows = list({r[0]: r for r in rows if None not in r}.values())
    found = []
    for a, label, x in rows:
        if is_anchor(a):
            scored = sorted((-sum(int(p) * int(q) for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fit = [(i, -n) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
                found += [(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fit, 1)]
    return sorted(found)


def test_hard_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (4, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.integers(-9, 9, 6)).astype(float).tolist()) for i in range(400)]
    # Ties, a zero vector, one that needs more than 53 bits, rows that take no part, and a repeated row.
    rows += [(400 + i, i % 3, [50.0] * 6) for i in range(30)] + [(430, 0, [0.0] * 6), (440, 1, [2.0**30] * 6), (441, 2, [2.0**30] * 6)]
    rows += [(450, None, [1.0] * 6), (460, 1, None), (None, 1, [1.0] * 6), rows[10]]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, label int, vector array<double>, home int")
    want = brute_negatives(rows, lambda i: i % 10 == 0)
    for shard_rows in (10_000, 60):
        got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, shard_rows=shard_rows)
        assert sorted(tuple(r) for r in got.collect()) == want
    assert want and hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_packing_places_every_token_once_without_padding(spark, documents, tmp_path):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter()
    for r in documents.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [token_files.END_ID], "<u4")
        expected[r.doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    pieces = packing.pack_documents(documents, definition, str(tmp_path / "ids"), capacity=1024).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and int(ends[-1]).bit_count() == 1
    # The repeated row's pieces can't be told apart, but are the same twice.
    found = Counter()
    for (doc_id, n), own in texts.items():
        copies = sum(len(ids) for _, ids in own) // (4 * n)
        joined = b"".join(ids for _, ids in sorted(own)[::copies])
        found[doc_id, n, zlib.crc32(joined)] += copies
    assert found == expected
    assert packing.pack_documents(documents.limit(0), definition, str(tmp_path / "none")).count() == 0


def test_pattern_use_meets_the_demand():
    sizes, demand = np.array([3, 5, 7]), np.array([40.0, 21.0, 12.0])
    patterns, use = packing.cutting_stock(sizes, demand, 15)
    assert (patterns @ sizes <= 15).all() and np.allclose(use @ patterns, demand)
    assert use.sum() == pytest.approx(demand @ sizes / 15, rel=0.01)


def brute_alignment(texts: list[str | None]) -> list[tuple]:
    ranks = bytepair.parse_ranks(bytepair.rank_file())
    a_model = tiktoken.Encoding("a", pat_str=bytepair.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))

    def b_bytes(i: int) -> bytes:
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a, b = (a_model.encode_ordinary(" " + text), b_model.encode(text)) if text else ([], [])
        if not a or b"".join(map(b_bytes, b)) != (" " + text).encode():
            rows.append(None)
            continue
        owner_a = [i for i, t in enumerate(a) for _ in a_model.decode_single_token_bytes(t)]
        owner_b = [j for j, t in enumerate(b) for _ in b_bytes(t)]
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
        groups, start = [], 0
        for end in range(1, len(owner_a) + 1):
            if end == len(owner_a) or (owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]):
                groups.append("|".join(",".join(str(ids[k]) for k in dict.fromkeys(own[start:end])) for ids, own in ((a, owner_a), (b, owner_b))))
                start = end
        rows.append((len(a), len(b), links, ";".join(groups), len(groups)))
        counts.update(set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(0,) * 6 + ("",) if r is None else (
        r[0], r[1], r[4], len(r[2]), sum(counts[x] == best[x[0]] for x in r[2]), sum(counts[x] for x in r[2]),
        hashlib.sha256(r[3].encode()).hexdigest()) for r in rows]


def test_alignment_equals_a_byte_by_byte_comparison(spark, documents, tmp_path):
    rows = documents.orderBy("doc_id").collect()
    want = sorted((r.doc_id, *own) for r, own in zip(rows, brute_alignment([r.text for r in rows])))
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    got = alignment.align_tokens(documents, bytepair.rank_file(), model, str(tmp_path / "index")).collect()
    assert sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got) == want
    assert alignment.align_tokens(documents.limit(0), bytepair.rank_file(), model, str(tmp_path / "none")).count() == 0


def test_vectors_around_one_direction_keep_their_links(spark):
    rng = np.random.default_rng(8)
    vectors = 1.0 + rng.normal(0, 0.5, (300, 24))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    assert linked.sum() > 20 and sum(found.values()) >= 0.99 * linked.sum()
    assert all(found[i] <= n for i, n in enumerate(linked.tolist()))
