"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  Pieces are dealt at random over groups of bounded size, and each
group is packed by itself: best fit gives a first arrangement, then a local
search exchanges pieces between underfull sequences (one for one, two for one,
or plain moves) so that the sum of squared fills grows until the emptiest
sequences dissolve.  Only (id, length) rows are shuffled, never texts.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.flat import small_batches
from aerolake.shipping import ship_aerolake
from aerolake.storage import stored
from aerolake.llm.token_ids import SharedTokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Tokenize `doc_id, text`, end each document with `end_id`, cut at every `size` tokens.

    A null or empty text is the end token alone.  Other columns are ignored;
    repeated rows and rows with a null doc_id are kept as they come.
    """
    ship_aerolake(docs.sparkSession)
    shared = SharedTokenizer(docs.sparkSession, tokenizer)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.encoder()
        for batch in small_batches(batches):
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    piece = ids[at : at + 4 * size]
                    rows.append((row, k, k * size, len(piece) // 4, zlib.crc32(piece)))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, size: int = 2048, group_rows: int = 50_000) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length` of at most `size`.

    Each group of about `group_rows` rows is packed in one task, and wastes at
    most part of one sequence against packing everything at once.
    """
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_rows))
    columns = [f"`{c}` {t}" for c, t in pieces.dtypes if c not in ("sequence_id", "offset")]

    def place(rows: pa.Table) -> pa.Table:
        number, offset = arrange(rows.column("length").to_numpy(), size)
        first = rows.column("_group")[0].as_py() << 32
        return rows.drop_columns("_group").append_column("sequence_id", pa.array(number + first)).append_column("offset", pa.array(offset))

    kept = pieces.drop("sequence_id", "offset")
    dealt = kept.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, ", ".join([*columns, "sequence_id long", "offset long"]))


def arrange(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, in few sequences of at most `size`."""
    bins = improve(best_fit(lengths, size), lengths, size)
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k, items in enumerate(bins):
        number[items] = k
        offset[items] = np.cumsum([0, *lengths[items][:-1]])
    return number, offset


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that still has room for it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a sequence has exactly r free places
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[k].append(item)
        else:
            room, k = size, len(bins)
            bins.append([item])
        if left := room - need:
            by_room[left].append(k)
            rooms |= 1 << left
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, size: int, near: int = 512) -> list[list[int]]:
    """Dissolve underfull sequences by exchanges within neighbourhoods of up to `near` of them.

    Each neighbourhood gets emptier and fuller sequences alike.  One whose free
    places don't add up to a sequence can't lose any and is left as it is.
    """
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    underfull = [k for k in np.argsort(fill, kind="stable").tolist() if fill[k] < size]
    parts = -(-len(underfull) // near)
    out = [b for b, f in zip(bins, fill, strict=True) if f >= size]
    for part in range(parts):
        out += exchange([bins[k] for k in underfull[part::parts]], lengths, size)
    return out


def exchange(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Give one or two pieces, for one or none, to sequences at least as full until that gains nothing.

    Every exchange carries tokens to the fuller side, so the sum of squared
    fills grows.  Each sequence in turn gives away what it can, emptiest first.
    It ends when as few sequences are left as their tokens need, or when a whole
    round brings no exchange.
    """
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    least, left = -(-int(fill.sum()) // size), len(bins)
    returns = np.full((len(bins), 2 + max(map(len, bins), default=0)), size + 1)  # what each could give back; size + 1: nothing there

    def note(k: int) -> None:
        nonlocal returns
        if len(bins[k]) >= returns.shape[1]:
            returns = np.pad(returns, ((0, 0), (0, len(bins[k]))), constant_values=size + 1)
        returns[k] = size + 1
        returns[k, 0] = 0
        returns[k, 1 : len(bins[k]) + 1] = lengths[bins[k]]

    for k in range(len(bins)):
        note(k)
    moved = True
    while moved and left > least:
        moved = False
        for donor in np.argsort(fill, kind="stable").tolist():
            while bins[donor] and left > least:
                takers = np.flatnonzero((fill >= fill[donor]) & (fill < size))
                takers = takers[takers != donor]
                found = best_exchange(lengths[bins[donor]], returns[takers], size - fill[takers], fill[takers] - fill[donor])
                if not found:
                    break
                give, row, back = found
                taker, moved = int(takers[row]), True
                given = [bins[donor][x] for x in give]
                taken = [bins[taker].pop(back - 1)] if back else []
                bins[taker] += given
                bins[donor] = [x for x in bins[donor] if x not in given] + taken
                for k in (donor, taker):
                    fill[k] = lengths[bins[k]].sum()
                    note(k)
                left -= not bins[donor]
    return [b for b in bins if b]


def best_exchange(own: np.ndarray, returns: np.ndarray, room: np.ndarray, ahead: np.ndarray) -> tuple[tuple[int, ...], int, int] | None:
    """Places of the pieces to give, the taker's row and the column of what it returns, for the largest growth of squares."""
    _, kinds = np.unique(own, return_index=True)
    gifts = {int(own[a]): (int(a),) for a in kinds}
    for i, a in enumerate(own.tolist()):
        for j in range(i + 1, len(own)):
            gifts.setdefault(a + int(own[j]), (i, j))
    best, found = 0, None
    for total, give in gifts.items() if len(room) else ():
        gain = total - returns
        growth = np.where((gain > 0) & (gain <= room[:, None]), gain * (gain + ahead[:, None]), 0)
        at = int(growth.argmax())
        if growth.flat[at] > best:
            best, found = int(growth.flat[at]), (give, *divmod(at, returns.shape[1]))
    return found
