"""Compress token ids with an adaptive range coder, in blocks that stand alone.

Each id is predicted from three orders at once: the id that last followed the
two ids before it, the id that last followed the one before it, and how often
ids of its level occur.  An id's level is the power of two of its count in the
segment; each block learns how common the levels are in it, and ids of a level
are alike.  How much of the coder's range each prediction gets adapts to how
often it was right.  A block starts with fresh state and has its own checksum,
so damage stays in one block and any block can be read by itself.  All blocks of
a segment advance together, one id at a time, which lets numpy carry the
arithmetic.

A segment is: 4 bytes magic, 4 bytes length of the header, the header (zlib:
counts, documents, ids with their levels, words and checksum per block), then
the blocks' 32-bit words.  All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIR2"
BLOCK = 1024  # ids in a block
CHOICE_BITS, LEVEL_BITS = 16, 14
MOST_IDS = 1 << 20  # different ids in a segment
SLOTS = 1024  # contexts that a block remembers for each order
WORD, LOW_WORD = np.uint64(32), np.uint64(0xFFFFFFFF)


class Damaged(ValueError):
    """A segment or block that doesn't match its checksum."""


class _Model:
    """What all blocks of a segment have learned so far, a row for each block."""

    def __init__(self, blocks: int, unknown: int):
        self.row = np.arange(blocks, dtype=np.int64) * SLOTS
        self.after_one = np.full(blocks * SLOTS, unknown, np.int32)
        self.after_two = self.after_one.copy()
        self.trust_one = np.full(blocks, 1 << (CHOICE_BITS - 4), np.int64)
        self.trust_two = np.full(blocks, 1 << (CHOICE_BITS - 2), np.int64)
        self.last, self.before = np.zeros((2, blocks), np.int64)
        self.unknown = unknown

    def predict(self):
        """The ids predicted from two and from one before, and the upper ends of their shares."""
        self.at_one = self.row + (self.last & (SLOTS - 1))
        self.at_two = self.row + ((self.last * 40503 + self.before * 30011 >> 4) & (SLOTS - 1))
        self.two, self.one = self.after_two[self.at_two], self.after_one[self.at_one]
        self.has_two, self.has_one = self.two != self.unknown, self.one != self.unknown
        end_two = self.trust_two * self.has_two
        return self.two, self.one, end_two, end_two + self.trust_one * (self.has_one & (self.one != self.two))

    def learn(self, now: np.ndarray) -> None:
        for trust, seen, said, most in ((self.trust_two, self.has_two, self.two, 15), (self.trust_one, self.has_one, self.one, 12)):
            aim = np.where(said == now, most << (CHOICE_BITS - 5), 64)  # together they leave a share for all other ids
            trust += (aim - trust >> 4) * seen
        self.after_two[self.at_two] = now
        self.after_one[self.at_one] = now
        self.before, self.last = self.last, now.astype(np.int64)


class _Levels:
    """The ids of each level, and the upper ends of the levels' shares in each block."""

    def __init__(self, blocks: int, level: np.ndarray):
        self.level, self.size = level.astype(np.int16), np.bincount(level, minlength=1)
        self.order = np.argsort(level, kind="stable")
        self.first = np.cumsum(self.size) - self.size
        self.place = np.zeros(len(level), np.int64)
        self.place[self.order] = np.arange(len(level)) - self.first[level[self.order]]
        n = len(self.size)
        spare, self.least = (1 << LEVEL_BITS) - n, np.arange(1, n, dtype=np.int16)[:, None]  # each level keeps a share of at least 1
        self.spare = np.int16(spare)
        tokens = np.cumsum(self.size * 2.0 ** np.arange(n))
        self.ends = np.zeros((n + 1, blocks), np.int16)  # a row for each level: numpy works along the blocks
        self.ends[1:] = (np.arange(1, n + 1) + np.floor(tokens / max(1.0, tokens[-1]) * spare))[:, None]
        self.ends[-1] = 1 << LEVEL_BITS

    def learn(self, now: np.ndarray) -> None:
        """Move each block's shares towards the level of its id."""
        inner = self.ends[1:-1]
        aim = (self.least > self.level[now]) * self.spare
        aim += self.least
        aim -= inner
        aim >>= 5
        inner += aim


def encode(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: documents with their numbers of ids, and all their ids in a row."""
    seen = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    known = np.flatnonzero(seen)
    if len(known) > MOST_IDS:
        raise ValueError("too many different ids for one segment")
    level, dense = np.frexp(seen[known])[1].astype(np.uint8), np.cumsum(seen > 0, dtype=np.int32)[ids.astype(np.int64)] - 1
    blocks = -(-len(ids) // BLOCK)
    steps = np.zeros(blocks * BLOCK, np.int32)
    steps[: len(ids)] = dense
    steps = np.ascontiguousarray(steps.reshape(blocks, BLOCK).T)
    model, levels = _Model(blocks, len(known)), _Levels(blocks, level)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out, used = np.zeros((blocks, BLOCK * 2 + 4), np.uint32), np.zeros(blocks, np.int64)

    def settle() -> None:
        at = np.flatnonzero(width <= LOW_WORD)
        a, w = low[at], width[at]
        out[at, used[at]] = a >> WORD
        used[at] += 1
        room = (LOW_WORD - (a & LOW_WORD)) + np.uint64(1)  # never carry into words already written
        low[at], width[at] = a << WORD, np.minimum(w, room) << WORD

    for now in steps[: min(BLOCK, len(ids))]:
        two, one, end_two, end_one = model.predict()
        is_two = (two == now) & (end_two > 0)
        is_one = (one == now) & (end_one > end_two) & ~is_two
        begin = np.where(is_two, 0, np.where(is_one, end_two, end_one)).astype(np.uint64)
        end = np.where(is_two, end_two, np.where(is_one, end_one, 1 << CHOICE_BITS)).astype(np.uint64)
        part = width >> np.uint64(CHOICE_BITS)
        low += part * begin
        width = part * (end - begin)
        settle()
        other = np.flatnonzero(~(is_two | is_one))
        kind = now[other]
        its = levels.level[kind]
        begin, end = levels.ends[its, other].astype(np.uint64), levels.ends[its + 1, other].astype(np.uint64)
        part = width[other] >> np.uint64(LEVEL_BITS)
        low[other] += part * begin
        width[other] = part * (end - begin)
        settle()
        part = width[other] // levels.size[its].astype(np.uint64)
        low[other] += part * levels.place[kind].astype(np.uint64)
        width[other] = part
        settle()
        levels.learn(now)
        model.learn(now)
    for word in (low >> WORD, low & LOW_WORD):
        out[np.arange(blocks), used] = word
        used += 1
    raw = ids.astype("<u4").tobytes()
    sums = np.array([zlib.crc32(raw[k : k + 4 * BLOCK]) for k in range(0, len(raw), 4 * BLOCK)], "<u4")
    parts = [doc_ids.astype("<i8"), lengths.astype("<i8"), known.astype("<u4"), used.astype("<u4"), sums, level]
    head = zlib.compress(struct.pack("<QQQ", len(doc_ids), len(ids), len(known)) + b"".join(x.tobytes() for x in parts), 1)
    words = out[np.arange(out.shape[1]) < used[:, None]].astype("<u4")
    return MAGIC + struct.pack("<I", len(head)) + head + words.tobytes()


def decode(segment: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents, their numbers of ids and all ids; raises Damaged if a checksum fails."""
    doc_ids, lengths, blocks = read_blocks(segment)
    if bad := [k for k, ids in blocks.items() if ids is None]:
        raise Damaged(f"damaged blocks: {bad}")
    return doc_ids, lengths, np.concatenate([np.zeros(0, "<u4"), *blocks.values()])


def read_blocks(segment: bytes, only: list[int] | None = None) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray | None]]:
    """The documents, their numbers of ids, and the ids of all or `only` some blocks by number.

    Block k holds the ids from k * BLOCK on.  A damaged block is None; the others don't depend on it.
    """
    if segment[:4] != MAGIC:
        raise Damaged("not a segment of token ids")
    size = struct.unpack_from("<I", segment, 4)[0]
    try:
        head = zlib.decompress(segment[8 : 8 + size])
    except zlib.error as e:
        raise Damaged("the header is damaged") from e
    docs, total, kinds = struct.unpack_from("<QQQ", head)
    every, at, parts = -(-total // BLOCK), 24, []
    for n, kind in ((docs, "<i8"), (docs, "<i8"), (kinds, "<u4"), (every, "<u4"), (every, "<u4"), (kinds, "u1")):
        parts.append(np.frombuffer(head, kind, n, at))
        at += n * int(kind[-1])
    doc_ids, lengths, known, used, sums, level = parts
    numbers = np.arange(every) if only is None else np.array(only, np.int64)
    blocks = len(numbers)
    words = np.zeros(int(used.sum()) + 4, np.uint64)  # words that are missing count as 0
    there = np.frombuffer(segment, "<u4", (len(segment) - 8 - size) // 4, 8 + size)[: len(words)]
    words[: len(there)] = there
    place = (np.cumsum(used.astype(np.int64)) - used)[numbers]
    model, levels = _Model(blocks, kinds), _Levels(blocks, level)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    ahead = (words[place] << WORD) | words[place + 1]  # the coded number less `low`
    place += 2

    def settle() -> None:
        at = np.flatnonzero(width <= LOW_WORD)
        a, w = low[at], width[at]
        ahead[at] = (ahead[at] << WORD) | words[np.minimum(place[at], len(words) - 1)]
        place[at] += 1
        room = (LOW_WORD - (a & LOW_WORD)) + np.uint64(1)
        low[at], width[at] = a << WORD, np.minimum(w, room) << WORD

    steps, target = np.zeros((BLOCK, blocks), np.int32), np.zeros(blocks, np.int16)
    for now in steps[: min(BLOCK, total)] if blocks else ():
        two, one, end_two, end_one = model.predict()
        part = width >> np.uint64(CHOICE_BITS)
        seen = np.minimum(ahead // part, np.uint64((1 << CHOICE_BITS) - 1)).astype(np.int64)
        is_two, is_other = seen < end_two, seen >= end_one
        begin = np.where(is_two, 0, np.where(is_other, end_one, end_two)).astype(np.uint64)
        end = np.where(is_two, end_two, np.where(is_other, 1 << CHOICE_BITS, end_one)).astype(np.uint64)
        low += part * begin
        ahead -= part * begin
        width = part * (end - begin)
        settle()
        other = np.flatnonzero(is_other)
        part = width[other] >> np.uint64(LEVEL_BITS)
        target[other] = np.minimum(ahead[other] // part, np.uint64((1 << LEVEL_BITS) - 1))
        its = (levels.ends[1:-1] <= target).view(np.int8).sum(0, np.int8)[other].astype(np.int64)
        begin, end = levels.ends[its, other].astype(np.uint64), levels.ends[its + 1, other].astype(np.uint64)
        low[other] += part * begin
        ahead[other] -= part * begin
        width[other] = part * (end - begin)
        settle()
        many = np.maximum(levels.size[its], 1)  # only damage leads to a level without ids
        part = width[other] // many.astype(np.uint64)
        index = np.minimum(ahead[other] // part, (many - 1).astype(np.uint64))
        low[other] += part * index
        ahead[other] -= part * index
        width[other] = part
        settle()
        now[:] = np.where(is_two, two, one)
        now[other] = levels.order[np.minimum(levels.first[its] + index.astype(np.int64), kinds - 1)]
        levels.learn(now)
        model.learn(now)
    found = known[np.minimum(steps.T, kinds - 1)] if total else steps.T
    out: dict[int, np.ndarray | None] = {}
    for k, ids in zip(numbers.tolist(), found, strict=True):
        ids = ids[: total - k * BLOCK].astype("<u4")
        out[k] = ids if zlib.crc32(ids.tobytes()) == sums[k] else None
    return doc_ids, lengths, out
