"""A range coder for token ids driven by mixed predictions of order 0 to 2.

Ids are cut into blocks.  Before each id, an order-2 model (the two ids before)
and an order-1 model (the id before) each name the id that last followed; the
order-0 model knows how frequent every id is.  The coder's range is divided
between the three in proportion to how often each has been right lately, given
how sure the two are, and the part that holds the real id is coded.

The coder is an asymmetric numeral system: a block's state is one number that takes
in its ids from the last to the first, and gives them back from the first on.

Every block starts from an empty state and carries a checksum.  Since blocks don't
depend on each other, all blocks of a section advance together, one id of each per step.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4096
_TABLE_BITS = 11
_SHARE_BITS = 8
_MASK = (1 << _TABLE_BITS) - 1
_SPREAD = 1237
_LEAST_STATE = 1 << 31
_WORD = np.uint64(32)
_AT_ONCE = 32
"""Steps whose parts of the range are worked out together."""


def id_frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct ids, their slots (at least one each) and the number of bits of the slot total."""
    present, counts = np.unique(ids, return_counts=True)
    bits = max(16, int(len(present) - 1).bit_length() + 1)
    spare = (1 << bits) - len(present)
    slots = 1 + counts * spare // counts.sum()
    slots[np.argmax(slots)] += (1 << bits) - slots.sum()
    return present.astype("<u4"), slots.astype("<u4"), bits


class _Predictor:
    """The adaptive state of all blocks, order 2 in the first row of each array and order 1 in the second.

    A table entry holds the id that last followed a context and, in its two low
    bits, how often in a row it was right.  A chance is kept in 1/65536 per pair of
    such bits and moves a sixteenth of the way to each outcome.
    """

    def __init__(self, blocks: int):
        orders = np.arange(2)[:, None]
        self.table = np.zeros(2 * blocks << _TABLE_BITS, dtype=np.int32)
        self.base = (np.arange(blocks) + orders * blocks) << _TABLE_BITS
        self.chance = np.full(2 * blocks << 4, 16384, dtype=np.int32)
        self.row = (np.arange(blocks) + orders * blocks) << 4
        self.near = np.zeros((2, blocks), dtype=np.int64)
        self.last = np.zeros(blocks, dtype=np.int32)

    def keep(self, blocks: int) -> None:
        """Go on with the first ``blocks`` blocks only."""
        self.base, self.row, self.near, self.last = (x[..., :blocks].copy() for x in (self.base, self.row, self.near, self.last))

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids named by order 2 and order 1, and the share of the range of each in 1/256."""
        self.at = (self.near & _MASK) + self.base
        self.entry = self.table.take(self.at)
        named, sure = self.entry >> 2, self.entry & 3
        self.context = self.row + ((sure[0] << 2) + sure[1])
        self.right = self.chance.take(self.context)
        two = (self.right[0] >> 8) + 1
        one = ((((254 - two) * self.right[1]) >> 16) + 1) * (named[0] != named[1])
        return named, two, one

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in the real ids; returns where order 2 was right, and where only order 1 was."""
        fresh = ids << 2
        times = (self.entry - fresh).view(np.uint32)  # below 4 where the entry names the id
        hit = times < 4
        self.table[self.at] = fresh + np.minimum(times + np.uint32(1), np.uint32(3)).view(np.int32) * hit
        hit[1] &= ~hit[0]
        self.chance[self.context] = self.right + ((hit * np.int32(65000) - self.right) >> 4)
        np.multiply(ids, _SPREAD, out=self.near[1], dtype=np.int64)
        np.add(self.near[1], self.last, out=self.near[0])
        self.last = ids
        return hit[0], hit[1]


def _lengths(total: int) -> np.ndarray:
    return np.diff(np.append(np.arange(0, total, BLOCK_IDS), total))


def _ranks(present: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The place of each id among the distinct ones."""
    if present[-1] >= 1 << 24:
        return np.searchsorted(present, ids).astype(np.int32)
    rank = np.zeros(int(present[-1]) + 1, dtype=np.int32)  # looking up is many times as fast as searching
    rank[present] = np.arange(len(present), dtype=np.int32)
    return rank.take(ids)


def encode_blocks(ids: np.ndarray) -> bytes:
    """Code a section of ids; :func:`decode_blocks` gives them back."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if not len(ids):
        return b""
    present, slots, bits = id_frequencies(ids)
    if bits + _SHARE_BITS > 31:
        raise ValueError("a section holds at most 4,194,304 different ids")
    slots64 = slots.astype(np.int64)
    below = np.cumsum(slots64) - slots64
    lengths = _lengths(len(ids))
    steps, blocks = int(lengths[0]), len(lengths)
    grid = np.zeros(blocks * BLOCK_IDS, dtype=np.int32)
    grid[: len(ids)] = _ranks(present, ids)
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK_IDS).T[:steps])

    # each id's part of the range: order 2 comes first, then order 1, then the slots of order 0
    model, use = _Predictor(blocks), blocks
    shares = np.zeros((2, steps, blocks), dtype=np.uint8)
    right = np.zeros((2, steps, blocks), dtype=bool)
    for step in range(steps):
        if step == lengths[-1]:
            use = blocks - 1
            model.keep(use)
        _, shares[0, step, :use], shares[1, step, :use] = model.predict()
        right[0, step, :use], right[1, step, :use] = model.learn(grid[step, :use])

    total = bits + _SHARE_BITS
    words, given = np.zeros((steps, blocks), dtype="<u4"), np.zeros((steps, blocks), dtype=bool)
    state = np.full(blocks, _LEAST_STATE, dtype=np.uint64)
    for end in range(steps, 0, -_AT_ONCE):
        some = slice(max(0, end - _AT_ONCE), end)
        two, one = shares[:, some].astype(np.int64)
        rest = 256 - two - one
        start, width = ((two + one) << bits) + below.take(grid[some]) * rest, slots64.take(grid[some]) * rest
        for hit, before, share in ((right[1, some], two, one), (right[0, some], 0, two)):
            np.copyto(start, before << bits, where=hit)
            np.copyto(width, share << bits, where=hit)
        start, width = start.view(np.uint64), width.view(np.uint64)
        for step in range(some.stop - 1, some.start - 1, -1):
            use = blocks if step < lengths[-1] else blocks - 1
            now, part = state[:use], width[step - some.start, :use]
            full = np.greater_equal(now, part << np.uint64(63 - total), out=given[step, :use])
            words[step, :use] = now
            now = now >> (full * _WORD)
            times = now // part
            state[:use] = (times << np.uint64(total)) + (now - times * part) + start[step - some.start, :use]
    sums = [zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS]) for i in range(blocks)]
    head = np.array([len(ids), len(present), bits, blocks], dtype="<u4")
    table = np.column_stack([given.sum(axis=0), sums]).astype("<u4")
    frequencies = zlib.compress(np.concatenate([present, slots]).tobytes(), 1)
    payload = words.T[given.T]
    return b"".join([head.tobytes(), np.uint32(len(frequencies)).tobytes(), frequencies, table.tobytes(), state.astype("<u8").tobytes(), payload.tobytes()])


def decode_blocks(data: bytes) -> np.ndarray:
    """The ids of a section; raises ValueError when a block fails its checksum."""
    if not data:
        return np.empty(0, dtype="<u4")
    count, distinct, bits, blocks, packed = (int(v) for v in np.frombuffer(data, "<u4", 5))
    at = 20 + packed
    frequencies = np.frombuffer(zlib.decompress(data[20:at]), "<u4")
    present, slots = frequencies[:distinct], frequencies[distinct:].astype(np.int64)
    table = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(blocks, 2)
    state = np.frombuffer(data, "<u8", blocks, at + 8 * blocks).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u4", offset=at + 16 * blocks), np.uint32(0)).astype(np.int64)
    rank_at = np.repeat(np.arange(distinct, dtype=np.int32), slots)
    below, slots = np.append(np.cumsum(slots) - slots, 0), np.append(slots, 1 << bits)  # the last is for guessed ids
    lengths = _lengths(count)
    feed = np.cumsum(table[:, 0].astype(np.int64)) - table[:, 0]

    model, use = _Predictor(blocks), blocks
    grid = np.zeros((BLOCK_IDS, blocks), dtype=np.int32)
    total = bits + _SHARE_BITS
    for step in range(int(lengths[0])):
        if step == lengths[-1]:
            use = blocks - 1
            model.keep(use)
            state, feed = state[:use], feed[:use]
        named, two, one = model.predict()
        point = state & ((1 << total) - 1)
        part, guessed = point >> bits, two + one
        rest = 256 - guessed
        by_two, missed = part < two, part >= guessed
        slot = (point - (guessed.astype(np.int64) << bits)) / rest  # exact enough: both are far below 2 ** 53
        rank = rank_at.take(slot.astype(np.int64), mode="clip")
        now = grid[step, :use] = np.where(missed, rank, np.where(by_two, named[0], named[1]))
        model.learn(now)
        rank = np.where(missed, rank, distinct)
        chosen = np.where(missed, (guessed << 9) + rest, np.where(by_two, two, (two << 9) + one))
        before, share = chosen >> 9, chosen & 511  # what lies before the part that was hit, and its share
        state = (slots.take(rank) * (state >> total) - below.take(rank)) * share + point - (before.astype(np.int64) << bits)
        low = np.flatnonzero(state < _LEAST_STATE)
        state[low] = (state[low] << 32) | words.take(feed[low], mode="clip")
        feed[low] += 1
    ids = present[grid.T.reshape(-1)[:count]]
    for i in range(blocks):
        if zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS]) != table[i, 1]:
            raise ValueError(f"block {i} is damaged")
    return ids
