"""A compressed form for arrays of token ids.

Ids are cut into blocks of equal length, and the blocks of a segment are coded side by side, one array
step per position, so that adaptive coding runs at array speed. Each block starts from a fresh model and
carries its own checksum.

For every id the order-2 context (the two ids before it) and the order-1 context (the one before) each
predict the id that followed them last. How far to trust them is mixed from two adaptive estimates, one
by the recent run of right and wrong predictions and one by the contexts' past success. An id that
neither predicts is coded by its order-0 share in the segment. The shares drive an arithmetic coder of the
range-ANS kind, which codes backwards so that it can be read forwards.

    segment: magic, number of ids, distinct ids with their shares, then each block's words and checksum, then the words
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS1"
BLOCK_IDS = 2048
SEGMENT_IDS = 1 << 22
HIT_BITS = 16
SHARE_BITS = 20
ORDER1, ORDER2 = 512, 1024
_FLOOR = np.uint64(1 << 31)
_WORD = np.uint64(32)


def _pairs(*pairs: tuple[int, int]) -> np.ndarray:
    """Pairs of 32-bit numbers, the first in the low half of a 64-bit one."""
    return np.array([first + (second << 32) for first, second in pairs], "i8")


# By outcome (0: order-2 hit, 1: order-1 hit, 2: neither): where both estimates move to, and which of them move.
_TARGETS = _pairs((1 << 15, 0), (0, 1 << 15), (0, 0))
_MOVED = _pairs(((1 << 32) - 1, 0), (-1, 0), (-1, 0))
# The next trust by outcome and trust, and the next three outcomes by the last three and the new one.
_TRUSTS = np.array([[min(trust + 1, 7) if hit else trust >> 1 for trust in range(8)] for hit in (True, False, False)], "i4")
_RUNS = np.arange(81) % 27


class _Contexts:
    """The adaptive state of every block of a segment, moved one position at a time.

    Guesses are places among the segment's distinct ids. What is looked up together is kept in one number, as
    scattered reads and writes take most of the time: an order-2 context's guess with its trust (the low
    3 bits), and both estimates (32 bits each).
    """

    def __init__(self, blocks: int):
        self.block = np.arange(blocks)
        self.block1, self.block2 = self.block * ORDER1, self.block * ORDER2
        self.last, self.older = np.zeros(blocks, "i4"), np.zeros(blocks, "i4")
        self.guess1, self.guess2 = np.full(blocks * ORDER1, -1, "i4"), np.full(blocks * ORDER2, -1 << 3, "i4")
        self.recent = np.zeros(blocks, "i8")
        # Estimates of the chances of an order-2 and an order-1 hit, out of 2^15 each: 27 by run, then 8 by trust.
        self.estimates = np.full(blocks * 35, _pairs((1 << 12, 1 << 12))[0])
        self.by_run, self.by_trust = self.block * 35, self.block * 35 + 27
        self.at = np.zeros(2 * blocks, "i8")
        self.least, self.most = np.full(2 * blocks, 64, "u4"), np.full(2 * blocks, 60000, "u4")
        self.bounds = np.zeros((4, blocks), "u4")
        self.bounds[3] = 1 << HIT_BITS

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Both predicted places. Sets `bounds`, which cut 2^HIT_BITS into the shares of the three outcomes."""
        self.at1 = self.block1 + (self.last & ORDER1 - 1)
        # Only low bits count, so these products may overflow.
        self.at2 = self.block2 + (self.last * 40503 + self.older * 9973 >> 4 & ORDER2 - 1)
        guess2 = self.guess2.take(self.at2)
        self.trust = guess2 & 7
        blocks = len(self.block)
        np.add(self.by_run, self.recent, out=self.at[:blocks])
        np.add(self.by_trust, self.trust, out=self.at[blocks:])
        self.found = self.estimates.take(self.at)
        chances = np.minimum(np.maximum((self.found[:blocks] + self.found[blocks:]).view("u4"), self.least), self.most)
        share2 = chances[::2]
        share1 = ((1 << HIT_BITS) - share2) * chances[1::2] >> HIT_BITS
        self.bounds[1] = share2
        np.add(share2, np.maximum(share1, 1), out=self.bounds[2])
        return guess2 >> 3, self.guess1.take(self.at1)

    def part(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of each block's outcome begins, and the share."""
        at = outcome * len(self.block) + self.block
        begin = self.bounds.take(at)
        return begin, self.bounds.take(at + len(self.block)) - begin

    def update(self, ids: np.ndarray, places: np.ndarray, outcome: np.ndarray) -> None:
        """Learn the ids that came; outcome is 0 for an order-2 hit, 1 for an order-1 hit, else 2."""
        found = self.found.view("i4").reshape(2, -1)
        moved = _TARGETS.take(outcome).view("i4") - found
        moved >>= 4
        moved &= _MOVED.take(outcome).view("i4")
        moved += found
        self.estimates[self.at] = moved.reshape(-1).view("i8")
        self.guess2[self.at2] = (places << 3) + _TRUSTS.take(outcome * 8 + self.trust)
        self.guess1[self.at1] = places
        self.recent = _RUNS.take(self.recent * 3 + outcome)
        self.older, self.last = self.last, ids


def _outcome(wrong2: np.ndarray, missed: np.ndarray) -> np.ndarray:
    """0 where the order-2 context was right, 1 where only the order-1 context was, else 2."""
    return np.add(wrong2.view("u1"), missed.view("u1")).astype("i8")


def _shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and whole shares of 2^SHARE_BITS that follow their counts, none of them 0."""
    distinct, counts = np.unique(ids, return_counts=True)
    total = 1 << SHARE_BITS
    if len(distinct) > total // 2:
        raise ValueError(f"a segment can hold at most {total // 2} distinct ids")
    shares = 1 + counts * (total - len(distinct)) // counts.sum()
    shares[counts.argmax()] += total - shares.sum()
    return distinct, shares


def _encode_segment(ids: np.ndarray) -> bytes:
    blocks = -(-len(ids) // BLOCK_IDS)
    length = min(BLOCK_IDS, len(ids))
    distinct, shares = _shares(ids)
    rows = np.concatenate([ids, np.full(blocks * length - len(ids), ids[-1])]).reshape(blocks, length).astype("<u4")
    steps = np.ascontiguousarray(rows.T)
    if distinct[-1] < SEGMENT_IDS:
        place_of = np.zeros(int(distinct[-1]) + 1, "i4")
        place_of[distinct] = np.arange(len(distinct))
        places = place_of.take(steps)
    else:
        places = np.searchsorted(distinct, steps).astype("i4")
    contexts = _Contexts(blocks)
    hits = np.zeros((length, 2, blocks), "u4")
    for t in range(length):
        now = places[t].copy()
        guess2, guess1 = contexts.predict()
        wrong2 = guess2 != now
        missed = wrong2 & (guess1 != now)
        outcome = _outcome(wrong2, missed)
        hits[t] = contexts.part(outcome)
        contexts.update(steps[t].view("i4"), now, outcome)
        # An id that was predicted gets the whole range as its order-0 share, which codes nothing.
        np.copyto(places[t], len(distinct), where=~missed)
    begins, widths = np.append(np.cumsum(shares) - shares, 0).astype("u8"), np.append(shares, 1 << SHARE_BITS).astype("u8")
    state = np.full(blocks, _FLOOR, "u8")
    # Each block's words in the order in which they are read: its last state, then two places for each id.
    words, written = np.zeros((length + 1, 2, blocks), "u4"), np.ones((length + 1, 2, blocks), bool)

    def put(at: tuple[int, int], begin: np.ndarray, share: np.ndarray, bits: int) -> None:
        nonlocal state
        full = np.greater_equal(state, share << np.uint64(63 - bits), out=written[at])
        words[at] = state.view("u4")[::2]
        state = state >> full * _WORD
        state = state + state // share * (np.uint64(1 << bits) - share) + begin

    for t in range(length - 1, -1, -1):
        put((t + 1, 1), begins.take(places[t]), widths.take(places[t]), SHARE_BITS)
        put((t + 1, 0), *hits[t].astype("u8"), HIT_BITS)
    words[0] = state >> _WORD, state & np.uint64(0xFFFFFFFF)
    written = written.reshape(-1, blocks)
    sums = [zlib.crc32(row) for row in rows]
    model = zlib.compress(np.concatenate([np.diff(distinct, prepend=0), shares]).astype("<u4").tobytes())
    return b"".join([
        MAGIC, struct.pack("<QII", len(ids), len(model), len(distinct)), model,
        np.array([written.sum(axis=0), sums], "<u4").tobytes(),
        words.reshape(-1, blocks).T[written.T].astype("<u4").tobytes()])


def _decode_segment(data: memoryview) -> tuple[np.ndarray, int]:
    if bytes(data[:4]) != MAGIC:
        raise ValueError("not a segment of coded ids")
    n, model_size, kinds = struct.unpack("<QII", data[4:20])
    at = 20 + model_size
    steps, shares = np.frombuffer(zlib.decompress(data[20:at]), "<u4").reshape(2, kinds).astype("i8")
    distinct, begins = np.cumsum(steps).astype("i4"), np.cumsum(shares) - shares
    kind_at = np.repeat(np.arange(kinds, dtype="u2" if kinds < 1 << 16 else "i4"), shares)
    # An id that was predicted has the whole range as its order-0 share, which reads nothing.
    begins, shares = np.append(begins, 0).astype("u8"), np.append(shares, 1 << SHARE_BITS).astype("u8")
    blocks, length = -(-n // BLOCK_IDS), min(BLOCK_IDS, n)
    used, sums = np.frombuffer(data[at:at + 8 * blocks], "<u4").reshape(2, blocks).astype("i8")
    at += 8 * blocks
    end = at + 4 * int(used.sum())
    words = np.append(np.frombuffer(data[at:end], "<u4"), np.uint32(0))
    place = np.cumsum(used) - used
    state = words[place].astype("u8") << _WORD | words[place + 1]
    place += 2
    contexts, steps = _Contexts(blocks), np.zeros((length, blocks), "<u4")

    def take(now: np.ndarray, where: np.ndarray, slot: np.ndarray, begin: np.ndarray, share: np.ndarray, bits: int):
        """The next states, and the places of their next words."""
        now = share * (now >> np.uint64(bits)) + (slot - begin)
        low = now < _FLOOR
        return np.where(low, now << _WORD | words.take(where, mode="clip"), now), where + low

    for t in range(length):
        guess2, guess1 = contexts.predict()
        slot = state & np.uint64((1 << HIT_BITS) - 1)
        wrong2, missed = slot.astype("u4") >= contexts.bounds[1:3]
        outcome = _outcome(wrong2, missed)
        begin, share = contexts.part(outcome)
        state, place = take(state, place, slot, begin, share, HIT_BITS)
        slot = state & np.uint64((1 << SHARE_BITS) - 1)
        kind = np.where(missed, kind_at.take(slot.view("i8")), kinds)
        state, place = take(state, place, slot, begins.take(kind), shares.take(kind), SHARE_BITS)
        now = np.where(missed, kind, np.where(wrong2, guess1, guess2)).astype("i4", copy=False)
        steps[t] = ids = distinct.take(now)
        contexts.update(ids, now, outcome)
    rows = np.ascontiguousarray(steps.T)
    for b, row in enumerate(rows):
        if zlib.crc32(row) != sums[b]:
            raise ValueError(f"block {b} of a segment is damaged")
    return rows.reshape(-1)[:n], end


def encode_ids(ids: np.ndarray) -> bytes:
    """The coded form of unsigned 32-bit ids below 2^31."""
    return b"".join(_encode_segment(ids[i:i + SEGMENT_IDS]) for i in range(0, len(ids), SEGMENT_IDS))


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that `encode_ids` was given. Raises ValueError where a checksum fails."""
    parts, rest = [], memoryview(data)
    while len(rest):
        ids, end = _decode_segment(rest)
        parts.append(ids)
        rest = rest[end:]
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
