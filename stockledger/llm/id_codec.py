"""Compress token ids with an adaptive context-mixing range coder.

A frame holds up to a few million 16-bit ids:

    magic "IDF2", count of ids, ids per block, bytes of the id table   (4 little-endian 32-bit fields)
    id table: zlib-packed 16-bit shares of 65,536, one per id          (order 0 at a block's start)
    per stretch of a block: weight of ids not listed                   (one 32-bit field each)
    per block: 32-bit words of its code, CRC-32 of its ids             (two 32-bit fields each)
    the blocks' code words

Inside a block the last one and two ids each predict the next one.  The coder
divides its range between the two predictions and the frequencies of all ids.
The shares of the predictions follow their success so far.  The frequencies are
a sorted list: frequent ids stand in it from the start, in proportion to the id
table, and every id that the block has shown is added at the next stretch, so
an id's frequency rises with each time it was shown.  Ids not in the list share
one more part by the id table.

Every block starts from the id table alone, so any can be decoded alone, and all
blocks of a frame are coded side by side, one id of each per step.  The last
block is filled up with its last id.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x32464449
BLOCK = 4096
TOTAL_BITS = 16
TOTAL = 1 << TOTAL_BITS
SLOTS = 1024  # remembered contexts per order and block
STATES = 4  # successes in a row that a context remembers
LEAST_TABLE_SHARE = 2048
# Bounds of a prediction's chance: both predictions and the frequencies stay codable.
LEAST_CHANCE = 32
MOST_CHANCE = TOTAL - LEAST_TABLE_SHARE - 32
RATE = 6
LISTED = 2048  # places of the frequent ids in a block's list, at most
SHORTEST, LONGEST = 128, 384  # ids of a stretch, after which a block's list takes them up
SIDE = 64  # blocks whose lists are looked up at a time: their places fit the cache
U = np.uint64
WORD = U(1 << 32)


class Predictor:
    """Order-2 and order-1 predictions of the next id (first and second half of each array), for many blocks at once."""

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.slots, self.states = np.arange(2 * blocks) * SLOTS, np.arange(2 * blocks) * STATES
        # Per order, block and context: the id seen last, and above its 16 bits its successes in a row.
        self.seen = np.zeros(2 * blocks * SLOTS, dtype=np.int32)
        # Chance that a prediction holds, by order, block and successes.
        self.chance = np.tile(np.array([2000, 16000, 30000, 45000], dtype=np.int32), 2 * blocks)
        self.context = np.zeros(2 * blocks, dtype=np.int64)
        self.ids = np.zeros(2 * blocks, dtype=np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(order-2 id, its share, order-1 id, its share) of each block."""
        self.at = self.context >> 5
        self.at &= SLOTS - 1
        self.at += self.slots
        self.found = self.seen.take(self.at)
        self.guess = self.found & (TOTAL - 1)
        self.state = self.states + (self.found >> TOTAL_BITS)
        self.odds = self.chance.take(self.state)
        high, low = self.odds[:self.blocks], self.odds[self.blocks:] >> 2
        low *= MOST_CHANCE + LEAST_CHANCE - high
        low >>= TOTAL_BITS - 2
        np.maximum(low, 1, out=low)
        return self.guess[:self.blocks], high.astype(U), self.guess[self.blocks:], low.astype(U)

    def update(self, ids: np.ndarray) -> None:
        n = self.blocks
        self.ids[:n] = self.ids[n:] = ids
        right = (self.guess == self.ids).astype(np.int32)
        step = right * (MOST_CHANCE - LEAST_CHANCE)
        step += LEAST_CHANCE
        step -= self.odds
        step >>= RATE
        step[n:] *= 1 - right[:n]  # the order-1 share is only at stake where order 2 failed
        step += self.odds
        self.chance[self.state] = step
        self.found -= self.guess
        self.found += TOTAL
        np.minimum(self.found, (STATES - 1) << TOTAL_BITS, out=self.found)
        self.found *= right
        self.found += self.ids
        self.seen[self.at] = self.found
        # The last id's product, times an odd number, stands for the id before.
        one = np.multiply(self.ids[n:], 24421, dtype=np.int64)
        np.bitwise_xor(self.context[n:] * 5, one, out=self.context[:n])
        self.context[n:] = one


class Frequencies:
    """Order 0: the sorted lists of blocks, and the id table for ids that are in none."""

    def __init__(self, shares: np.ndarray):
        places = shares * LISTED >> TOTAL_BITS
        self.size = len(shares)
        self.first = np.repeat(np.arange(self.size), places).astype(np.uint16)
        self.rare = np.where(places > 0, 0, shares)
        self.rare_start = np.cumsum(self.rare) - self.rare
        self.rare_total = max(int(self.rare.sum()), 1)
        self.rare_ids = np.append(np.repeat(np.arange(self.size), self.rare), 0)

    def lists(self, shown: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        """Lists of blocks (columns) that have shown these ids, one after the other.

        Returns the length of each list, the distinct ids, and where each of
        them begins, with the end of the last.
        """
        rows = np.empty((shown.shape[1], len(self.first) + len(shown)), dtype=np.uint16)
        rows[:, :len(self.first)] = self.first
        rows[:, len(self.first):] = shown.T
        rows.sort(axis=1, kind="stable")
        new = np.ones(rows.shape, dtype=bool)
        np.not_equal(rows[:, 1:], rows[:, :-1], out=new[:, 1:])
        starts = np.flatnonzero(new)
        return rows.shape[1], rows.ravel()[starts], np.append(starts, rows.size)

    def places(self, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in its block's list, number of places) of every id at its time; no places if it isn't listed."""
        before, own = np.zeros(grid.shape, dtype=np.uint16), np.zeros(grid.shape, dtype=np.uint16)
        for side in range(0, grid.shape[1], SIDE):
            part = grid[:, side:side + SIDE]
            blocks = np.arange(part.shape[1])
            entry = np.zeros(len(blocks) * self.size, dtype=np.int32)  # by block and id; 0 if not listed
            for t, end in stretches(len(grid)):
                length, ids, starts = self.lists(part[:t])
                if length:
                    entry[starts[:-1] // length * self.size + ids] = np.arange(1, len(ids) + 1)
                    found = entry.take(part[t:end] + blocks * self.size)
                    own[t:end, side:side + SIDE] = np.diff(starts, prepend=0).take(found)
                    before[t:end, side:side + SIDE] = np.append(0, starts).take(found) - blocks * length
        return before, own


def stretches(steps: int) -> list[tuple[int, int]]:
    """Beginning and end of each stretch of a block: short ones first, while its list changes most."""
    ends = [0]
    while ends[-1] < steps:
        ends.append(min(steps, ends[-1] + min(max(ends[-1], SHORTEST), LONGEST)))
    return list(zip(ends[:-1], ends[1:]))


def _split(width: np.ndarray, high: np.ndarray, middle: np.ndarray, total: int) -> tuple:
    """A range's parts: (end of order 2, size of order 1, end of order 1, one of order 0's ``total`` places)."""
    unit = width >> U(TOTAL_BITS)
    upto_two, of_one = unit * high, unit * middle
    upto_one = upto_two + of_one
    unit <<= U(TOTAL_BITS)
    unit -= upto_one
    unit //= U(total)
    return upto_two, of_one, upto_one, unit


def _shares(ids: np.ndarray) -> np.ndarray:
    """Shares of 65,536 for every id that occurs, at least 1 each."""
    count = np.bincount(ids, minlength=1)
    used = count > 0
    shares = np.where(used, 1 + count * (TOTAL - int(used.sum())) // max(len(ids), 1), 0)
    shares[count.argmax()] += TOTAL - int(shares.sum())
    return shares


def _unlisted_weight(length: int, own: np.ndarray) -> int:
    """Places for all ids that are not listed, in proportion to how often they occur in a stretch."""
    listed = np.count_nonzero(own)
    if listed == own.size:
        return 0
    # Bounded, so that neither they nor the listed ones become too narrow to code.
    return min(max(length * (own.size - listed) // max(listed, 1), length // 1024 + 1), 16 * (length + 1))


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """A frame of 16-bit ids in blocks of at most 60,000; none give an empty frame."""
    ids = np.asarray(ids, dtype=np.uint16)
    if not len(ids):
        return np.array([MAGIC, 0, block, 0], dtype="<u4").tobytes()
    shares = _shares(ids)
    table = zlib.compress((shares % TOTAL).astype("<u2").tobytes(), 6)  # a share of everything is stored as 0
    steps, blocks = min(block, len(ids)), -(-len(ids) // block)
    grid = np.full(blocks * steps, ids[-1], dtype=np.uint16)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(blocks, steps).T)
    model, order0 = Predictor(blocks), Frequencies(shares)
    before, own = order0.places(grid)
    low, width = np.zeros(blocks, dtype=U), np.full(blocks, (1 << 64) - 1, dtype=U)
    code = np.zeros((blocks, steps + 2), dtype="<u4")  # an id takes less than a word
    used = np.zeros(blocks, dtype=np.int64)
    weights = []

    def shift(rows: np.ndarray) -> None:
        a = low[rows]
        code[rows, used[rows]] = a >> U(32)
        used[rows] += 1
        low[rows] = a << U(32)

    for begin, end in stretches(steps):
        length = len(order0.first) + begin
        weights.append(_unlisted_weight(length, own[begin:end]))
        for t in range(begin, end):
            now = grid[t]
            two, high, one, middle = model.predict()
            upto_two, of_one, upto_one, fine = _split(width, high, middle, length + weights[-1])
            start, size = upto_one + fine * before[t], fine * own[t]
            rows = np.flatnonzero(own[t] == 0)
            if len(rows):
                rare, part = now[rows], fine[rows] * U(weights[-1]) // U(order0.rare_total)
                start[rows] = upto_one[rows] + fine[rows] * U(length) + part * order0.rare_start[rare].astype(U)
                size[rows] = part * order0.rare[rare].astype(U)
            for guess, first, whole in ((one, upto_two, of_one), (two, None, upto_two)):
                rows = np.flatnonzero(guess == now)
                start[rows] = 0 if first is None else first[rows]
                size[rows] = whole[rows]
            low += start
            rows = np.flatnonzero(low < start)
            back = used[rows] - 1
            while len(rows):  # carry into the words already written
                code[rows, back] += np.uint32(1)
                on = code[rows, back] == 0
                rows, back = rows[on], back[on] - 1
            width = size
            rows = np.flatnonzero(width < WORD)
            width[rows] <<= U(32)
            shift(rows)
            model.update(now)
    for _ in range(2):
        shift(np.arange(blocks))
    sums = [zlib.crc32(ids[k * block:(k + 1) * block].astype("<u4").tobytes()) for k in range(blocks)]
    head = np.array([MAGIC, len(ids), block, len(table)], dtype="<u4").tobytes()
    index = np.append(weights, np.stack([used, np.array(sums)], axis=1)).astype("<u4").tobytes()
    return head + table + index + code[np.arange(code.shape[1]) < used[:, None]].tobytes()


def decode(frame: bytes) -> np.ndarray:
    """The ids of a frame; raises ValueError where a block doesn't match its checksum."""
    magic, count, block, size = np.frombuffer(frame, dtype="<u4", count=4).tolist()
    if magic != MAGIC:
        raise ValueError("not a frame of token ids")
    if not count:
        return np.zeros(0, dtype=np.uint16)
    shares = np.frombuffer(zlib.decompress(frame[16:16 + size]), dtype="<u2").astype(np.int64)
    if not shares.any():
        shares[-1] = TOTAL
    steps, blocks = min(block, count), -(-count // block)
    parts = stretches(steps)
    fields = np.frombuffer(frame, dtype="<u4", offset=16 + size)
    weights, index = fields[:len(parts)].tolist(), fields[len(parts):len(parts) + 2 * blocks].reshape(-1, 2).astype(np.int64)
    words = np.append(fields[len(parts) + 2 * blocks:], np.zeros(2, dtype="<u4"))
    place = np.cumsum(index[:, 0]) - index[:, 0]
    model, order0 = Predictor(blocks), Frequencies(shares)
    width = np.full(blocks, (1 << 64) - 1, dtype=U)
    code = np.zeros(blocks, dtype=U)  # from the beginning of the range

    def shift(rows: np.ndarray) -> None:
        at = place[rows]
        code[rows] = (code[rows] << U(32)) | words.take(at, mode="clip")
        place[rows] = at + 1

    for _ in range(2):
        shift(np.arange(blocks))
    grid = np.zeros((steps, blocks), dtype=np.uint16)
    for (begin, end), weight in zip(parts, weights):
        length, listed, starts = order0.lists(grid[:begin])
        own, lists = np.diff(starts), np.arange(blocks) * length
        entry = np.repeat(np.arange(len(listed), dtype=np.int32), own)
        # Id, first place and number of places of each entry in one number.
        facts = listed + (starts[:-1] % max(length, 1) << 16) + (own << 32)
        for t in range(begin, end):
            two, high, one, middle = model.predict()
            upto_two, of_one, start, fine = _split(width, high, middle, length + weight)
            predicted = np.flatnonzero(code < start)
            shown = code - start
            shown //= fine
            shown = np.minimum(shown, U(length + weight - 1)).view(np.int64)
            rare = np.flatnonzero(shown >= length) if weight else predicted[:0]
            if length:
                found = facts.take(entry.take(lists + np.minimum(shown, length - 1)))
                now = found & (TOTAL - 1)
                found >>= 16
                start += fine * (found & (TOTAL - 1)).view(U)
                size = fine * (found >> 16).view(U)
            else:
                now, size = np.zeros(blocks, dtype=np.int64), fine.copy()
            if len(rare):
                begins = (upto_two + of_one)[rare] + fine[rare] * U(length)
                part = fine[rare] * U(weight) // U(order0.rare_total)
                now[rare] = found = order0.rare_ids.take(((code[rare] - begins) // part).view(np.int64), mode="clip")
                start[rare] = begins + part * order0.rare_start[found].astype(U)
                size[rare] = part * order0.rare[found].astype(U)
            if len(predicted):
                first = code[predicted] < upto_two[predicted]
                now[predicted] = np.where(first, two[predicted], one[predicted])
                start[predicted] = np.where(first, U(0), upto_two[predicted])
                size[predicted] = np.where(first, upto_two[predicted], of_one[predicted])
            code -= start
            width = size
            rows = np.flatnonzero(width < WORD)
            width[rows] <<= U(32)
            shift(rows)
            model.update(now)
            grid[t] = now
    ids = grid.T.ravel()[:count]
    for k, expected in enumerate(index[:, 1].tolist()):
        if zlib.crc32(ids[k * block:(k + 1) * block].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {k} is damaged")
    return ids
