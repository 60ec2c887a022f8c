"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is described by its tag path (elements and
class words of all that encloses it), its words, its length and how much of it is links. A bidirectional
LSTM reads the whole sequence, so every block is judged in the context of the document, and labels it as
main text or not. The network is plain numpy and is trained on made-up pages when first needed, from a
fixed seed.

NULL and empty pages have no text. Pages of any length are read whole, and text that no element encloses
is a block like any other.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.page_samples import PageMaker
from homefeed.sources.feed import read_table

PATH_SIZE, WORD_SIZE = 64, 16
INPUT = PATH_SIZE + WORD_SIZE + 5
HIDDEN = 20
PAGES, STEPS, BATCH = 4_000, 900, 48
# Blocks that are read side by side, padding included, unless one page alone has more.
RUN_BLOCKS = 1 << 14
# Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run inside a block of text and don't end it.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
# Elements whose text a reader never sees as text of the page.
UNSEEN = frozenset("head title script style template noscript textarea select option svg math iframe object canvas".split())
_WORD = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """Splits a page into blocks: path words, text and characters inside links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[str, ...], str, int]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.path: tuple[str, ...] = ()
        self.linked = self.unseen = self.links = 0

    def flush(self) -> None:
        """End the current block."""
        if self.text and (text := " ".join("".join(self.text).split())):
            self.found.append((self.path, text, self.linked))
        self.text, self.linked = [], 0

    def _pop_to(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE or (tag == "ins" and attrs):
            self.flush()
            # A paragraph ends where another block begins, and list items and cells end each other.
            closes = ("p",) if tag not in ("li", "td", "th", "tr", "dd", "dt", "option") else ("p", tag)
            for at in range(len(self.open) - 1, max(-1, len(self.open) - 6), -1):
                name = self.open[at][0]
                if name in closes:
                    self._pop_to(at)
                    break
                if name not in INLINE:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        words = [tag]
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                words += ["." + w for w in _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())]
        self.open.append((tag, tuple(words)))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"
        if tag == "body":
            # Whatever the head left open, the body is seen.
            self.unseen = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._pop_to(at)
                break

    def handle_data(self, data: str) -> None:
        if self.unseen > 0:
            return
        if not self.text:
            self.path = tuple(w for tag, words in self.open if tag not in INLINE or len(words) > 1 for w in words)
        self.text.append(data)
        if self.links > 0:
            self.linked += len(data)


def blocks_of(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks of a page in page order."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.found


_VECTORS = np.random.default_rng(2).standard_normal((1 << 13, PATH_SIZE)).astype("f4")


@functools.lru_cache(maxsize=50_000)
def _hashed(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % len(_VECTORS)


@functools.lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    # Nearer elements weigh more, and all enclosing ones count.
    total = np.zeros(PATH_SIZE, "f4")
    for depth, word in enumerate(reversed(path)):
        total += _VECTORS[_hashed(word)] * ((2.0 if depth < 2 else 1.5) / PATH_SIZE**0.5)
    return total


def features(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """What the network reads of each block."""
    words = [text.lower().split() for _, text, _ in blocks]
    sizes = np.array([len(w) for w in words])
    hashed = _VECTORS[[_hashed(w) for own in words for w in own], :WORD_SIZE]
    means = np.add.reduceat(hashed, np.cumsum(sizes) - sizes) / (16 * sizes[:, None])
    looks = [(1, np.log1p(len(text)) / 5, linked / len(text), text[-1] in ".!?…。", min(len(blocks), 50) / 50)
             for _, text, linked in blocks]
    return np.concatenate([[_path_vector(path) for path, _, _ in blocks], means, looks], axis=1, dtype="f4")


class Labeller:
    """A bidirectional LSTM with a logistic output for every position."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        scale = 1 / np.sqrt(INPUT + HIDDEN)
        self.weights = {
            "forward": (rng.standard_normal((INPUT + HIDDEN, 4 * HIDDEN)) * scale).astype("f4"),
            "backward": (rng.standard_normal((INPUT + HIDDEN, 4 * HIDDEN)) * scale).astype("f4"),
            "out": np.zeros(2 * HIDDEN + 1, "f4"),
        }

    @staticmethod
    def _run(x: np.ndarray, w: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
        """States for inputs (position, page, feature) and, when learning, what the way back needs."""
        h = c = np.zeros((x.shape[1], HIDDEN), "f4")
        read = x @ w[:INPUT]
        states, kept = np.zeros((*x.shape[:2], HIDDEN), "f4"), []
        for t in range(len(x)):
            gates = read[t] + h @ w[INPUT:]
            i, f, o = np.split(1 / (1 + np.exp(-np.clip(gates[:, :3 * HIDDEN], -30, 30))), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, c = (h, c), f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            if learning:
                kept.append((i, f, o, g, squashed, *before))
        return states, kept

    @staticmethod
    def _learn(x: np.ndarray, w: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
        """The weights' gradient, given the states' gradient."""
        total = np.zeros_like(w)
        dh = dc = np.zeros((x.shape[1], HIDDEN), "f4")
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, squashed, h_before, c_before = kept[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - squashed**2)
            gates = np.concatenate(
                [dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            total[:INPUT] += x[t].T @ gates
            total[INPUT:] += h_before.T @ gates
            dh, dc = gates @ w[INPUT:].T, dc * f
        return total

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, the order that turns each one round, and which places are filled."""
        sizes = np.array([len(p) for p in pages])
        x = np.zeros((sizes.max(), len(pages), INPUT), "f4")
        for k, page in enumerate(pages):
            x[:len(page), k] = page
        place = np.arange(len(x))[:, None]
        filled = place < sizes
        return x, np.where(filled, sizes - 1 - place, place), filled

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The chance that each block of each page is main text."""
        x, turned, _ = self._padded(pages)
        column = np.arange(x.shape[1])
        ahead, _ = self._run(x, self.weights["forward"])
        back, _ = self._run(x[turned, column], self.weights["backward"])
        out = self.weights["out"]
        score = ahead @ out[:HIDDEN] + back[turned, column] @ out[HIDDEN:-1] + out[-1]
        return [1 / (1 + np.exp(-np.clip(score[:len(p), k], -30, 30))) for k, p in enumerate(pages)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = STEPS, batch: int = BATCH) -> None:
        """Fit all weights with Adam."""
        rng = np.random.default_rng(3)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(pages), batch)
            x, turned, filled = self._padded([pages[i] for i in chosen])
            column = np.arange(batch)
            y = np.zeros(filled.shape, "f4")
            for k, i in enumerate(chosen):
                y[:len(labels[i]), k] = labels[i]
            w, back_x = self.weights, x[turned, column]
            ahead, kept = self._run(x, w["forward"], learning=True)
            back, back_kept = self._run(back_x, w["backward"], learning=True)
            both = np.concatenate([ahead, back[turned, column], np.ones((*filled.shape, 1), "f4")], axis=2)
            error = (1 / (1 + np.exp(-np.clip(both @ w["out"], -30, 30))) - y) * filled / filled.sum()
            slope = error[..., None] * w["out"][:-1]
            gradient = {
                "out": np.einsum("tp,tph->h", error, both),
                "forward": self._learn(x, w["forward"], kept, slope[..., :HIDDEN]),
                "backward": self._learn(back_x, w["backward"], back_kept, slope[..., HIDDEN:][turned, column]),
            }
            rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)


@functools.lru_cache(maxsize=1)
def trained_labeller(pages: int = PAGES, seed: int = 1) -> Labeller:
    """A labeller fitted to made-up pages."""
    maker, inputs, labels = PageMaker(seed), [], []
    for _ in range(pages):
        html, own = maker.page()
        blocks = blocks_of(html)
        if len(blocks) == len(own):
            inputs.append(features(blocks))
            labels.append(np.array(own, "f4"))
    labeller = Labeller()
    labeller.train(inputs, labels)
    return labeller


def runs_of_pages(order: list[int], sizes: list[int]) -> Iterator[list[int]]:
    """Cut pages in ascending order of size into runs that stay small when padded to their longest page."""
    run: list[int] = []
    for i in order:
        if run and (len(run) + 1) * sizes[i] > RUN_BLOCKS:
            yield run
            run = []
        run.append(i)
    if run:
        yield run


def extract(pages: list[str | None], labeller: Labeller) -> list[str]:
    """The main text of each page, its blocks joined by newlines."""
    found = [blocks_of(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, blocks in enumerate(found) if blocks), key=lambda i: len(found[i]))
    for some in runs_of_pages(order, [len(blocks) for blocks in found]):
        for i, chance in zip(some, labeller.chances([features(found[i]) for i in some])):
            texts[i] = "\n".join(text for (_, text, _), p in zip(found[i], chance) if p >= 0.5)
    return texts


def main_text(html: str | Column, labeller: Labeller) -> Column:
    """The main text of a column of HTML pages."""
    shared = SparkSession.active().sparkContext.broadcast(labeller)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [extract(batch[i:i + 512].to_pylist(), shared.value) for i in range(0, len(batch), 512)]
            yield pa.array([t for part in parts for t in part], pa.string())

    return text(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points)."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", main_text("html", trained_labeller()).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
