"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from homefeed.llm import (
    bytepair, chat, idcoder, main_text, mixing, near_text, near_vectors, quality, search, token_files, toxicity)
from homefeed.llm.page_samples import PageMaker

WORDS = [a + b for a in "ba de fi go ku".split() for b in "lan mer nos pit rus tav".split()]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary, empty, NULL, very long, repeated and near-equal texts, with clashing extra columns."""
    long = prose(1, 30_000)
    near = prose(2, 120)
    rows = [(1, " ".join(long), "a"), (2, None, None), (3, "", "a"), (4, " ".join(near), "b"),
            (5, " ".join(near[:60] + ["changed"] + near[61:]), "b"), (6, " ".join(near), None), (7, "one two", "c"),
            (8, "one two", "c"), (9, " \n\t", "a"), (10, "it's 12 naïve 文字 😀  x ", "b")]
    return spark.createDataFrame([(*r, 0, "x", 1) for r in rows],
                                 "doc_id long, text string, source string, size int, target string, taken int")


@pytest.fixture(scope="module")
def codec():
    ranks = bytepair.parse_ranks(bytepair.rank_file())
    own = tiktoken.Encoding("own", pat_str=bytepair.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return bytepair.BytePairCodec(ranks), own


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("abnse 's\n\t\0é文1😀!"), max_size=40), max_size=5))
def test_merge_replay_encodes_like_tiktoken(codec, texts):
    encoded = codec[0].encode_all(texts)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [codec[1].encode_ordinary(t) for t in texts]
    assert [codec[0].decode(e).decode() for e in encoded] == texts


def test_documents_decode_to_their_text(spark, documents):
    rows = bytepair.round_trip(documents, bytepair.rank_file()).collect()
    assert all(r.intact for r in rows)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == texts


def test_a_very_long_word_of_one_letter_is_encoded(codec):
    text = "a" * 1_000_000
    assert np.frombuffer(codec[0].encode_all([text])[0], "<u4").tolist() == codec[1].encode_ordinary(text)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**31 - 1)), max_size=5000))
def test_coded_ids_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (idcoder.decode_ids(idcoder.encode_ids(ids)) == ids).all()


def test_damaged_ids_are_noticed():
    coded = bytearray(idcoder.encode_ids(np.arange(3000, dtype="<u4") % 700))
    coded[-9] ^= 1
    with pytest.raises(ValueError):
        idcoder.decode_ids(bytes(coded))


def test_regular_texts_are_tokenized_whole():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    # Made up for the test: contractions, marks and digits next to each other, and texts that aren't regular.
    regular = ["It's 'tis ''s 5's we'VE x'r rex'", "a1b22c,,d don''t!", "Été\tà\nla_carte", "", "'"]
    others = ["ΑΣ ΣΑ", "e\u0301t", "a\x01b\x02c", "<|endoftext|> x", "²3½", "a\u3000b"]
    want = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_str(definition).encode_batch(
        regular + others, add_special_tokens=False)]
    tokenizer = token_files.PieceTokenizer(definition)
    assert tokenizer.encode_all(regular) == want[:len(regular)]
    assert tokenizer.known == {"": b""}
    assert tokenizer.encode_all(others + regular) == want[len(regular):] + want[:len(regular)]


def test_repeated_words_are_tokenized_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = ["one Two one.", "", "two.. it's ONE", "\u00e9t\u00e9 3 abcdefgh abcdefghi abcdefghijklmnop abcdefghijklmnopq"]
    want = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    tokenizer, asked = token_files.PieceTokenizer(definition), []
    encode = tokenizer.words._encode
    monkeypatch.setattr(tokenizer.words, "_encode", lambda words: asked.extend(words) or encode(words))
    assert [tokenizer.encode_all(texts) for _ in range(3)] == [want] * 3
    assert asked.count(b"one") == asked.count(b"two") == asked.count(b"abcdefghijklmnop") == 1
    assert tokenizer.encode_all(["", ""]) == [b"", b""] and tokenizer.encode_all([""]) == [b""]
    # Words that take each other's only slots keep their own ids.
    monkeypatch.setattr(token_files, "WORD_SLOTS", 2)
    crowded = token_files.PieceTokenizer(definition)
    assert [crowded.encode_all(texts) for _ in range(3)] == [want] * 3


def test_token_files_hold_every_document_in_order(spark, documents, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    token_files.write_token_files(documents, definition, str(tmp_path / "ids"))
    tokenizer, start = Tokenizer.from_str(definition), 0
    stored = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    for row in documents.orderBy("doc_id").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (stored[row.doc_id].start, np.frombuffer(stored[row.doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_mix_meets_targets_without_overusing_a_document(documents):
    rows = mixing.mix(documents).collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in documents.collect()}
    assert {r.doc_id: r.size for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_stages_tell_rows_with_equal_or_no_ids_apart(spark, tmp_path):
    texts = [" ".join(prose(i, 40)) for i in range(20, 24)]
    rows = [(7, texts[0], "a"), (7, texts[0], "a"), (3, texts[1], "a"), (None, texts[1], "a"), (None, texts[2], "a"),
            (None, texts[2], "b"), (7, texts[3], "b"), (None, None, "b")]
    schema = "doc_id long, text string, source string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "copies"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "copies")), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(7, texts[0]), (3, texts[1]), (None, texts[2]), (7, texts[3]), (None, None)])

    # Without ids, each row still counts by itself, so both sources come near their targets.
    rows = [(None, f"{i} " + " ".join(prose(i, 49)), "a" if i < 100 else "b") for i in range(300)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "mixed"))
    docs = spark.read.parquet(str(tmp_path / "mixed"))
    want = {r.source: r.target / 50 for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    mixed = [r.source for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert {s: mixed.count(s) for s in want} == pytest.approx(want, abs=1)
    # The schedule interleaves them, so each tenth of the mix has nearly the same share of a source.
    tenth = len(mixed) // 10
    shares = [mixed[k * tenth:(k + 1) * tenth].count("a") / tenth for k in range(10)]
    assert shares == pytest.approx([mixed.count("a") / len(mixed)] * 10, abs=0.1)


def test_near_duplicates_match_brute_force(documents):
    rows = {r.doc_id: r for r in near_text.near_duplicates(documents).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in rows.items()} == {
        1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (1, 7), 8: (1, 7), 9: (0, 9), 10: (0, 10)}


def _vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((20, 8))
    rows = [(i, (base[i % 20] + 0.1 * rng.standard_normal(8)).tolist(), i % 2) for i in range(200)]
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [1.0, None] + [0.0] * 6, 1), (203, [float("nan")] * 8, 0),
             (204, rows[0][1], 0), (205, rows[0][1], None), (206, [float("inf")] * 8, 0), (207, [1.0], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_near_vectors_match_brute_force(spark):
    rows, table = _vectors(spark)
    fit = [(i, np.array(v) / np.linalg.norm(v), c) for i, v, c in rows
           if v and c is not None and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]
    want = {i: sum(1 for j, w, d in fit if j != i and c == d and v @ w >= 0.93) for i, v, c in fit}
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    assert set(got) == {r[0] for r in rows} and all(got[i] <= want.get(i, 0) for i in got)
    assert sum(got.values()) >= 0.95 * sum(want.values())


def test_near_vectors_of_several_lengths_around_one_direction(spark):
    rng, rows = np.random.default_rng(8), []
    for width, count, spread in ((24, 500, 0.35), (10, 300, 0.3)):
        centre = np.ones(width)
        rows += [(len(rows) + i, (centre + spread * rng.standard_normal(width)).tolist()) for i in range(count)]
    rows += [(len(rows), [3.0]), (len(rows) + 1, [2.0])]
    want = Counter()
    for width in (24, 10, 1):
        ids = [i for i, v in rows if len(v) == width]
        unit = np.array([v for _, v in rows if len(v) == width])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        want.update(dict(zip(ids, ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist())))
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, label int, width int")
    got = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert len(got) == len(rows) and all(r.n_links <= want[i] for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.985 * sum(want.values())
    assert all(r.component_id <= i and r.kept == (r.component_id == i) for i, r in got.items())
    assert all(len(rows[r.component_id][1]) == len(rows[i][1]) for i, r in got.items())


@pytest.mark.parametrize("shard_rows", [40, 20_000])
def test_top_inner_products_are_exact(spark, shard_rows):
    rows, table = _vectors(spark)
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    found = search.top_inner_products(search.scaled_vectors(table), "vec_id % 50 = 0", shard_rows=shard_rows)
    assert {tuple(r) for r in found.collect()} == want


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="#</turn>\\\n a"), st.text(alphabet="#</turn>\\\n a")), max_size=4))
def test_chat_pieces_parse_back(turns):
    assert chat.parse("".join(chat.render(*t)[0] for t in turns)) == turns


def test_chat_events_fold_to_final_messages(spark):
    log = [(1, 0, 1, "delta", "user", "Hi"), (1, 1, 2, "delta", "assistant", "Hel"), (1, 2, 2, "delta", None, "lo"),
           (1, 3, 2, "regenerate", "assistant", "Good day"), (1, 4, 1, "edit", None, "Hi!"), (2, 0, None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message_id long, kind string, role string, text string")
    read = {r.conv_id: r for r in chat.read_back(chat.format_conversations(events)).collect()}
    assert read[1].turns_sha256 == hashlib.sha256(b"user\nHi!\nassistant\nGood day\n").hexdigest()
    assert (read[1].loss_chars, read[1].loss_sha256) == (8, hashlib.sha256(b"Good day").hexdigest())
    assert (read[2].n_turns, read[2].loss_chars) == (1, 0)


def test_classifiers_on_held_out_documents(spark):
    # Made-up texts: toxic ones hold an invented insult, poor ones repeat a word.
    rng, rows = random.Random(5), []
    for i in range(1500):
        words = rng.choices(WORDS, k=rng.randrange(20, 80))
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.6)
        if toxic:
            words[3:3] = ["zworgl", "zworglik"]
        rows.append((i, " ".join(words if good else words[:1] * 20 + words), good, toxic))
    table = spark.createDataFrame([*rows, (9000, None, 1, 0), (9001, "", 0, 1)], "doc_id long, text string, quality int, toxic int")
    labels = table.drop("text")
    scored = table.select("*", quality.held_out("doc_id").alias("held"),
                          quality.quality_score("text", quality.fit_quality(table, labels)).alias("q"),
                          toxicity.toxicity_score("text", toxicity.fit_toxicity(table, labels)).alias("t")).collect()
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in scored)
    held = [r for r in scored if r.held and r.text]
    assert np.mean([(r.q >= 0.5) == r.quality for r in held]) > 0.95
    assert np.mean([(r.t >= 0.5) == r.toxic for r in held]) > 0.95
    none = labels.limit(0)
    empty = table.select(quality.quality_score("text", quality.fit_quality(table, none)).alias("q"),
                         toxicity.toxicity_score("text", toxicity.fit_toxicity(table, none)).alias("t")).distinct().collect()
    assert len(empty) == 1 and empty[0].q == 0.5 and empty[0].t < 0.01


def test_toxicity_counts_every_run_of_bytes_by_itself(spark):
    # Made-up words of random letters, so that there are tens of thousands of distinct runs.
    rng = random.Random(8)
    texts = [["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(20)] for _ in range(300)]
    table = spark.createDataFrame([(i, " ".join(t), i % 2) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")

    def runs(word):
        padded = "\0" * 6 + f" {word} "
        return [padded[i - 6:i + 1] for i in range(7, len(padded))]

    own = {0: Counter(), 1: Counter()}
    for i, text in enumerate(texts):
        if zlib.crc32(str(i).encode()) % 5 in (1, 2, 3):
            own[i % 2].update(r for word in text for r in runs(word))
    longer, counted = {r for text in texts for word in text for r in runs(word)}, {}
    for length in range(6, 0, -1):
        counted[length] = Counter(r[1:] for r in longer)
        longer = set(counted[length])

    def sums(counts):
        total, kinds = Counter(), Counter()
        for run, n in counts.items():
            total[run[:-1]] += n
            kinds[run[:-1]] += 1
        return counts, total, kinds

    shared, classes = {k: sums(c) for k, c in counted.items()}, [sums(own[0]), sums(own[1])]

    def chance(run, tables):
        below = chance(run[1:], shared.get(len(run) - 1)) if len(run) > 1 else 1 / 256
        counts, total, kinds = tables
        n = total[run[:-1]]
        return (max(counts[run] - 0.75, 0) + 0.75 * kinds[run[:-1]] * below) / n if n else below

    words = [word for text in texts for word in text]
    want = [np.mean([np.log(chance(r, classes[1]) / chance(r, classes[0])) for r in runs(word)]) for word in words]
    assert toxicity.fit_toxicity(table, table).evidence(words)[:, 0] == pytest.approx(want, abs=1e-4)


def test_main_text_of_pages_it_has_not_seen():
    labeller, maker, wrong, total = main_text.trained_labeller(), PageMaker(77), 0, 0
    for _ in range(200):
        html, labels = maker.page()
        blocks = main_text.blocks_of(html)
        chance = labeller.chances([main_text.features(blocks)])[0]
        wrong += int(((chance >= 0.5) != np.array(labels)).sum())
        total += len(labels)
    assert wrong < 0.02 * total
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One  two<br>three.<p><b>Four.</article><footer>c</footer>"
    assert main_text.extract([None, "", page], labeller) == ["", "", "A & B\nOne two three.\nFour."]


def test_pages_of_nothing_but_text():
    pages = ["<p>One.</p>", "One two", "<p>One two.</p><p>Three four.</p>",
             "<table><tr><td>One two three.</td></tr><tr><td>Four five.</td></tr></table>"]
    assert main_text.extract(pages, main_text.trained_labeller()) == [
        "One.", "One two", "One two.\nThree four.", "One two three.\nFour five."]


def test_a_page_of_100_000_blocks_among_short_ones():
    short, count = "<article><p>Some words here.</p></article>", 100_000
    pages = [short] * 127 + [f"<article>{'<p>Some words here.</p>' * count}</article>"]
    texts = main_text.extract(pages, main_text.trained_labeller())
    assert texts == ["Some words here."] * 127 + ["\n".join(["Some words here."] * count)]
    runs = list(main_text.runs_of_pages(list(range(128)), [1] * 127 + [count]))
    assert runs == [list(range(127)), [127]]


def test_every_word_of_a_block_counts():
    text = " ".join(prose(6, 100))
    read = main_text.features([(("div",), text + end, 0) for end in (" lorem", " ipsum")])
    assert (read[0] != read[1]).any()


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    vectors = _vectors(spark)[1].limit(0)
    assert mixing.mix(none).count() == near_text.near_duplicates(none).count() == 0
    assert near_vectors.near_vectors(vectors).count() == 0
    assert search.top_inner_products(search.scaled_vectors(vectors), "vec_id % 50 = 0").count() == 0
