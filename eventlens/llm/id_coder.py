"""A range coder for token ids that learns while it codes.

Ids are coded in blocks that know nothing of each other, so any block can be
read alone.  Within a block, two predictions are kept for the next id: the one
that last followed the last two ids (order 2) and the one that last followed
the last id (order 1).  How likely each is to be right is a mix of what its own
record and the agreement of both have shown so far.  Ids that neither predicts
are coded byte by byte with the block's own frequencies (order 0).

All blocks of a batch advance together, one id per step, as columns of arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

# Ids are below 2**16; frequencies add up to 2**16.
ONE = 1 << 16
SLOTS = 1 << 10
_SLOT_SHIFT = np.uint32(22)
_U = np.uint64
_LOW16, _LOW32 = _U(ONE - 1), _U((1 << 32) - 1)
_SAME = _U(1 << 48)


class _Model:
    """What every block has learnt; the same in coding and decoding.

    Each table is one flat array with a row per block, so that a step reads
    and writes one place per block.
    """

    def __init__(self, blocks: int):
        # The id that last came after a context, times 4, plus how often in a
        # row it was right (up to 3).
        self.after = [np.zeros(blocks * SLOTS, np.uint32) for _ in range(2)]
        # Chances of a right prediction: by its record, and by both records.
        self.chance = [np.full(blocks * 16, ONE // 4, np.int32) for _ in range(4)]
        self.counts = [np.zeros((blocks, 256), np.uint32) for _ in range(2)]
        self.sums = [np.tile(np.arange(257, dtype=np.uint32) * 256, (blocks, 1)) for _ in range(2)]
        self.last = [np.zeros(blocks, np.uint32)] * 2
        self.keep(blocks)

    def keep(self, n: int) -> None:
        """Go on with the first ``n`` blocks."""
        self.blocks, rows = n, np.arange(n)
        self.slot_row, self.chance_row, self.count_row, self.sum_row = rows * SLOTS, rows * 16, rows * 256, rows * 257
        self.last = [x[:n] for x in self.last]

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both predicted ids (order 2 first) and their chances in 2**16."""
        one = self.last[0] * np.uint32(0x9E3779B1)
        both = (one ^ (self.last[1] * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)
        self.slots = [self.slot_row + (both >> _SLOT_SHIFT), self.slot_row + (one >> _SLOT_SHIFT)]
        self.old = [t.take(s) for t, s in zip(self.after, self.slots)]
        second, first = (o >> np.uint32(2) for o in self.old)
        records = [o & np.uint32(3) for o in self.old]
        pair = self.chance_row + (records[0] * np.uint32(4) + records[1])
        own = [self.chance_row + (r + np.uint32(4) * (second == first)) for r in records]
        self.contexts = [own[0], pair, own[1], pair]
        self.seen = c = [t.take(x) for t, x in zip(self.chance, self.contexts)]
        return second, first, (c[0] + c[1]) >> 1, (c[2] + c[3]) >> 1

    def learn(self, ids: np.ndarray, right2: np.ndarray, right1: np.ndarray, step: int) -> None:
        fresh = ids.astype(np.uint32) << np.uint32(2)
        for i, right in enumerate((right2, right1)):
            goal = right * np.int32(ONE - 128) + np.int32(64)
            for k in (2 * i, 2 * i + 1):
                self.chance[k][self.contexts[k]] = self.seen[k] + ((goal - self.seen[k]) >> 4)
            record = np.minimum((self.old[i] & np.uint32(3)) + np.uint32(1), np.uint32(3))
            self.after[i][self.slots[i]] = fresh + right * record
        for counts, symbols in zip(self.counts, (ids >> 8, ids & 255)):
            counts.reshape(-1)[self.count_row + symbols] += np.uint32(1)
        self.last = [fresh >> np.uint32(2), self.last[0]]
        if step & 255 == 255 or step in (15, 31, 63, 127):
            n = self.blocks
            for counts, sums in zip(self.counts, self.sums):
                share = 1 + counts[:n] * (ONE - 256.0) // (step + 1)
                sums[:n, 1:] = np.cumsum(share, axis=1)
                sums[:n, 256] = ONE

    def span(self, which: int, symbols: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each symbol; the whole range where ``skip``."""
        at, sums = self.sum_row + symbols, self.sums[which].reshape(-1)
        start = sums.take(at)
        width = sums.take(at + 1) - start
        start[skip], width[skip] = 0, ONE
        return start, width

    def symbol(self, which: int, place: np.ndarray) -> np.ndarray:
        """The symbol whose span holds ``place``."""
        sums, at = self.sums[which].reshape(-1), self.sum_row.copy()
        for jump in (128, 64, 32, 16, 8, 4, 2, 1):
            at += jump * (sums.take(at + jump) <= place)
        return at - self.sum_row


class _Range:
    """Carryless range coding of one symbol per block at a time."""

    def __init__(self, blocks: int):
        self.low, self.range = np.zeros(blocks, _U), np.full(blocks, 2**64 - 1, _U)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self.range >>= _U(16)
        self.low += self.range * start.astype(_U)
        self.range *= width.astype(_U)
        due = np.nonzero(((self.low ^ (self.low + self.range)) < _SAME) | (self.range <= _LOW32))[0]
        while len(due):
            low, wide = self.low[due], self.range[due]
            # A narrow range across a boundary is cut down to end there.
            short = (low ^ (low + wide)) >= _SAME
            wide[short] = (~low[short] + _U(1)) & _LOW32
            self.shift(due)
            low, wide = low << _U(16), wide << _U(16)
            self.low[due], self.range[due] = low, wide
            due = due[((low ^ (low + wide)) < _SAME) | (wide <= _LOW32)]


class _Writer(_Range):
    def __init__(self, blocks: int, longest: int):
        super().__init__(blocks)
        self.out, self.size = np.zeros((blocks, 3 * longest + 8), np.uint16), np.zeros(blocks, np.int64)

    def shift(self, due: np.ndarray) -> None:
        self.out[due, self.size[due]] = self.low[due] >> _U(48)
        self.size[due] += 1


class _Reader(_Range):
    def __init__(self, data: Sequence[bytes]):
        super().__init__(len(data))
        self.data = np.zeros((len(data), max(map(len, data)) // 2 + 8), np.uint16)
        for row, block in zip(self.data, data):
            row[: len(block) // 2] = np.frombuffer(block, "<u2")
        self.size = np.full(len(data), 4)
        self.code = np.zeros(len(data), _U)
        for i in range(4):
            self.code = self.code << _U(16) | self.data[:, i]

    def shift(self, due: np.ndarray) -> None:
        self.code[due] = self.code[due] << _U(16) | self.data[due, self.size[due]]
        self.size[due] += 1

    def place(self) -> np.ndarray:
        return np.minimum((self.code - self.low) // (self.range >> _U(16)), _LOW16).astype(np.uint32)


def _flag(right: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.where(right, 0, chance), np.where(right, chance, ONE - chance)


def _longest_first(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of blocks, and how many are still going on at each step."""
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """One byte string per block of ids below 2**16."""
    sizes = np.array([len(b) for b in blocks], np.int64)
    order, going = _longest_first(sizes)
    ids = np.zeros((len(going), len(blocks)), np.int64)
    for column, i in enumerate(order):
        ids[: sizes[i], column] = blocks[i]
    model, coder = _Model(len(blocks)), _Writer(len(blocks), len(going))
    low, wide = coder.low, coder.range
    for step, n in enumerate(going):
        if n < model.blocks:
            low[: len(coder.low)], wide[: len(coder.low)] = coder.low, coder.range
            model.keep(n)
            coder.low, coder.range = coder.low[:n].copy(), coder.range[:n].copy()
        now = ids[step, :n]
        second, first, chance2, chance1 = model.predict()
        right2, right1 = second == now, first == now
        coder.narrow(*_flag(right2, chance2))
        chance1[right2] = ONE
        coder.narrow(*_flag(right1 | right2, chance1))
        known = right2 | right1
        coder.narrow(*model.span(0, now >> 8, known))
        coder.narrow(*model.span(1, now & 255, known))
        model.learn(now, right2, right1, step)
    low[: len(coder.low)] = coder.low
    out = [b""] * len(blocks)
    for column, i in enumerate(order):
        end = [int(low[column]) >> s & 0xFFFF for s in (48, 32, 16, 0)]
        out[i] = np.append(coder.out[column, : coder.size[column]], end).astype("<u2").tobytes() if sizes[i] else b""
    return out


def decode_blocks(data: Sequence[bytes], sizes: Sequence[int]) -> list[np.ndarray]:
    """The ids of each block, given its byte string and number of ids."""
    sizes = np.asarray(sizes, np.int64)
    order, going = _longest_first(sizes)
    ids = np.zeros((len(going), len(data)), np.int32)
    if not len(going):
        return [ids[:0, 0] for _ in data]
    model, coder = _Model(len(data)), _Reader([data[i] for i in order])
    for step, n in enumerate(going):
        if n < model.blocks:
            model.keep(n)
            for name in ("low", "range", "code", "size"):
                setattr(coder, name, getattr(coder, name)[:n].copy())
        second, first, chance2, chance1 = model.predict()
        right2 = coder.place() < chance2
        coder.narrow(*_flag(right2, chance2))
        chance1[right2] = ONE
        known = coder.place() < chance1
        coder.narrow(*_flag(known, chance1))
        now = np.zeros(n, np.int64)
        for which in range(2):
            symbol = model.symbol(which, coder.place())
            coder.narrow(*model.span(which, symbol, known))
            now = now << 8 | symbol
        now = np.where(right2, second, np.where(known, first, now)).astype(np.int64)
        model.learn(now, right2, first == now, step)
        ids[step, :n] = now
    found = [ids[:0, 0]] * len(data)
    for column, i in enumerate(order):
        found[i] = ids[: sizes[i], column]
    return found
