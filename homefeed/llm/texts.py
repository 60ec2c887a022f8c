"""Whole texts as arrays: bytes, words and hashes of runs of words, for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_STEP, -1, 1 << 64)


def runs_of_texts(texts: pa.Array, most_chars: int, most_rows: int = 1_000) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about `most_chars` or of one longer text.

    No list holds more than `most_rows`, as many short texts can need more memory than a few long ones.
    """
    run, held = [], 0
    for value in texts:
        text = value.as_py() or ""
        run.append(text)
        held += len(text)
        if held >= most_chars or len(run) == most_rows:
            yield run
            run, held = [], 0
    if run:
        yield run


def join_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with a space before, between and after them; where each text begins."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", "u1")
    return data, np.cumsum([1] + [len(p) + 1 for p in parts])[:-1]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers modulo 2^64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, "u8")
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype="u8")
    return _powers[base][:n]


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of bytes other than ASCII white space begin and end."""
    edge = np.flatnonzero(np.diff(SPACE[data]))
    return edge[::2] + 1, edge[1::2] + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, from one running sum over all bytes."""
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data.astype("u8") + np.uint64(1)) * powers(_STEP, len(data)), out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * powers(_BACK, len(data))[starts])


def shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` words in a row, and which text each belongs to, in text order.

    A text of fewer words has one hash of all of them; a text without words has none.
    """
    data, begins = join_bytes(texts)
    starts, ends = words(data)
    hashed = word_hashes(data, starts, ends)
    text = np.searchsorted(begins, starts, side="right") - 1
    sizes = np.bincount(text, minlength=len(texts))
    combined = np.zeros(len(hashed), "u8")
    place = np.arange(len(hashed)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(sizes, sizes) - place
    for k in range(width):
        # Past the end of a short text nothing is added, so only its first place counts.
        reach = len(hashed) - k
        combined[:reach] = combined[:reach] * np.uint64(_STEP) + np.where(left[:reach] > k, hashed[k:], np.uint64(0))
        combined[reach:] *= np.uint64(_STEP)
    keep = (left >= width) | (place == 0)
    return mix64(combined[keep] + np.uint64(1)), text[keep]
