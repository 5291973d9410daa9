"""Cut every byte that lies in a long string which also starts somewhere else.

The corpus is parsed the way prefix-free parsing does it: wherever a rolling
hash of eight bytes hits a set value, a phrase starts, so equal strings are cut
alike wherever they stand.  For repeats of at least `length` bytes the parse
need only be ordered as far as that reaches, and of that order only the runs of
equals matter, so equal digests replace the sorted arrays:

1. Each phrase start owns the windows (strings of `length` bytes) in which it is
   the first one, in bundles of up to BUNDLE neighbours.  What all windows of a
   bundle have in common is looked up first: if it occurs once in the corpus,
   none of them repeats.  Most text ends here.
2. For the rest, the whole stretch of text under a bundle is compared.
   Equal stretches repeat with all their windows.
3. Only where a group has different stretches, at the edges of repeats, are
   single windows compared, of one stretch of each kind.

Digests have 64 bits.  Texts travel to their marks once, and those with marks
once more to be cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.flat import small_batches, text_slices
from aerolake.llm.shingles import mixed, powers
from aerolake.shipping import ship_aerolake
from aerolake.storage import stored

GRAM = 8
PHRASE_BITS = 6  # a phrase starts at one in 64 places
BUNDLE = 80
_random = np.random.default_rng(404)
BYTE = _random.integers(0, 2**64, 256, np.uint64)
BASE = int(_random.integers(0, 2**62)) * 4 + 1
STRETCHES = "near long, stretch long, doc_id long, low int, high int"
_POWERS: list[np.ndarray] = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


class Digests:
    """Digests of any parts of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        if len(_POWERS[0]) <= len(data):
            _POWERS[:] = powers(BASE, len(data) + 1), powers(pow(BASE, -1, 2**64), len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE[data] * _POWERS[0][: len(data)], out=self.total[1:])

    def of(self, start, end) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * _POWERS[1][start] + np.asarray(end - start).astype(np.uint64))


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """near, known, stretch, text number, first and last window for each bundle of windows.

    `near` is the digest of what the bundle's windows have in common.  Windows
    in which no phrase starts have none (`known` is false).
    """
    digests = Digests(data)
    place = np.arange(max(0, len(data) - GRAM + 1))
    at = place[digests.of(place, place + GRAM) >> np.uint64(64 - PHRASE_BITS) == 0] if len(place) else place
    text = np.searchsorted(ends, at, "right") - 1
    at, text = at[at + GRAM <= ends[text + 1]], text[at + GRAM <= ends[text + 1]]
    top = ends[1:] - length
    before = np.concatenate([[-1], at[:-1]])
    before = np.where(np.concatenate([[-1], text[:-1]]) == text, before, ends[text] - 1)
    last = ends[:-1] - 1
    last[text] = at  # the last phrase start of each text stays
    every = np.arange(len(top))
    parts = []
    for near in range(0, length - GRAM + 1, BUNDLE):  # by how far before the phrase start the windows begin
        far = min(near + BUNDLE - 1, length - GRAM)
        parts.append((text, np.maximum(before + 1, at - far), at - near, at - near, at - far + length))
    parts += [(text, before + 1, at + GRAM - length - 1, None, None), (every, last + 1, top, None, None)]
    out = []
    for k, (number, low, high, start, end) in enumerate(parts):
        high = np.minimum(high, top[number])
        real = low <= high
        number, low, high = number[real], low[real], high[real]
        near = digests.of(start[real], end[real]) + np.uint64(k) if start is not None else np.zeros(len(low), np.uint64)
        out.append((near, np.full(len(low), start is not None), digests.of(low, high + length), number, low - ends[number], high - ends[number]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """`doc_id, low, high, sure, open`: windows that repeat for sure, and those to compare one by one."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in text_slices(batch.column("text")):
                near, known, stretch, text, low, high = stretches(data, ends, length)
                columns = [pa.array(near.view(np.int64), mask=~known), pa.array(stretch.view(np.int64)), batch.column("doc_id").take(pa.array(first + text))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], ["near", "stretch", "doc_id", "low", "high"])

    parsed = docs.mapInArrow(parse, STRETCHES)
    again = parsed.where("near is not null").groupBy("near").agg(F.count("*").alias("n")).where("n > 1").select("near")
    found = stored(parsed.where("near is not null").join(again, "near"), "stretches")
    kinds = found.groupBy("near", "stretch").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    groups = kinds.groupBy("near").agg(F.count("*").alias("kinds"))
    judged = found.join(kinds, ["near", "stretch"]).join(groups, "near").select(
        "doc_id", "low", "high", (F.col("copies") > 1).alias("sure"), ((F.col("kinds") > 1) & ((F.col("copies") == 1) | (F.col("doc_id") == F.col("first")))).alias("open")
    )
    alone = parsed.where("near is null").select("doc_id", "low", "high", F.lit(False).alias("sure"), F.lit(True).alias("open"))
    return judged.where("sure or open").union(alone)


def repeated_windows(marked: DataFrame, length: int) -> DataFrame:
    """`doc_id, low, high` of the open windows that occur more than once."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows: list[tuple] = []
            for doc_id, text, marks in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.unique(np.concatenate([np.arange(m["low"], m["high"] + 1) for m in marks if m["open"]]))
                at = at[at + length <= len(data)]
                keys, first, which, n = np.unique(Digests(data).of(at, at + length), return_index=True, return_inverse=True, return_counts=True)
                rows.append((keys.view(np.int64), np.zeros(len(keys), bool), np.full(len(keys), doc_id), at[first], at[first]))
                twice = at[n[which] > 1]  # repeats within the text are known at once
                cut = np.flatnonzero(np.diff(twice) != 1) + 1
                low, high = twice[np.concatenate([[0], cut])[: len(twice)]], twice[np.concatenate([cut, [len(twice)]]) - 1] if len(twice) else twice
                rows.append((np.zeros(len(low), np.int64), np.ones(len(low), bool), np.full(len(low), doc_id), low, high))
            key, sure, doc, low, high = (np.concatenate(x) for x in zip(*rows, strict=True))
            columns = [pa.array(key, mask=sure), pa.array(doc), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "low", "high"])

    opened = marked.where(F.exists("marks", lambda m: m["open"])).select("doc_id", "text", "marks")
    found = stored(opened.mapInArrow(windows, "window long, doc_id long, low int, high int"), "windows")
    again = found.where("window is not null").groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return found.join(again, "window").drop("window").union(found.where("window is null").drop("window"))


def cut_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """For each row of `doc_id, text`: n_bytes, n_removed, n_spans, kept_sha256, spans and kept (binary).

    Every byte goes that a string of `length` bytes covers which also starts at
    another place, in the same text or any other; strings never span texts.
    `spans` has the removed runs as (start, length) in bytes, `kept` the rest
    where something went, else null.  A null text is empty.  Document ids
    should differ; rows with a null id are not compared and lose nothing.
    """
    ship_aerolake(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    marks = repeated_stretches(docs.where(f"doc_id is not null and octet_length(text) >= {length}"), length)
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "sure", "open")).alias("marks"))
    joined = docs.join(marks, "doc_id", "left")
    plain = F.col("marks").isNull()
    sized = joined.select("doc_id", "marks", F.octet_length("text").cast("long").alias("n_bytes"), F.when(~plain, F.col("text")).alias("text"), F.when(plain, F.sha2(F.col("text").cast("binary"), 256)).alias("whole"))
    marked = stored(sized, "marked")
    more = repeated_windows(marked, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("more"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, marks, more in zip(*(batch.column(c).to_pylist() for c in ("text", "marks", "more")), strict=True):
                data = text.encode()
                edge = np.zeros(len(data) + 1, np.int64)
                for m in [m for m in marks if m["sure"]] + (more or []):
                    edge[m["low"]] += 1
                    edge[min(m["high"] + length, len(data))] -= 1
                inside = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
                turns = np.flatnonzero(inside[1:] != inside[:-1])
                kept = np.frombuffer(data, np.uint8)[~inside[1:-1]].tobytes()
                spans = [{"start": int(a), "length": int(b - a)} for a, b in zip(turns[::2], turns[1::2], strict=True)]
                rows.append((len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), spans, kept if spans else None))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])), pa.binary())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), *columns], RESULT_COLUMNS)

    opened = marked.where("marks is not null").select("doc_id", "n_bytes", "text", "marks").join(more, "doc_id", "left")
    whole = marked.where("marks is null").selectExpr("doc_id", "n_bytes", "0L", "0L", "whole", "cast(array() as array<struct<start:long,length:long>>)", "cast(null as binary)")
    return opened.mapInArrow(cut, RESULT).union(whole)


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,length:long>>, kept binary"
RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"]
