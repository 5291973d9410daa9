"""Remove passages that texts share, keeping the earliest copy.

Two kinds of passages are compared over the whole corpus: sentences and lines of
at least a few words, with runs of shorter ones, and all longer runs of words,
which may start and end anywhere.  Case, marks and spacing don't matter.  A
repeated passage stays where it comes first (by document id, then place) and is
cut out everywhere else, with the offsets of what went.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.contamination import words_of
from aerolake.llm.flat import small_batches
from aerolake.llm.shared_runs import Words, repeated_runs
from aerolake.shipping import ship_aerolake
from aerolake.storage import stored

#: Up to and with a line break, or marks that end a sentence and the space after them.
SENTENCE = re.compile(r"[^\n.!?]*(?:\n\s*|[.!?]+(?:\s+|$)|[.!?]+|$)")
UNITS = "digest binary, doc_id long, start int, length int, again boolean"
REMOVED = "removed array<struct<start:int,length:int>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))


def units_of(text: str, least_words: int) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, digest) of sentences with at least `least_words` words, and of runs of shorter ones.

    From every short sentence on, and back from every one, the shortest run that
    is long enough is a unit.  So texts that share a passage have the same units
    in it, whatever stands around it; units may overlap.
    """
    short: list[tuple[int, int, list[bytes]]] = []
    for sentence in SENTENCE.finditer(text):
        own = words_of(sentence[0])
        if len(own) >= least_words:
            yield from _short_runs(short, least_words)
            short = []
            yield sentence.start(), sentence.end(), xxhash.xxh3_128_digest(b" ".join(own))
        elif own:
            short.append((sentence.start(), sentence.end(), own))
    yield from _short_runs(short, least_words)


def _short_runs(short: list[tuple[int, int, list[bytes]]], least_words: int) -> Iterator[tuple[int, int, bytes]]:
    first, words = 0, 0  # the first sentence from which on there are too few words yet
    for last, (_, end, own) in enumerate(short):
        words, before = words + len(own), first
        while words >= least_words:
            words -= len(short[first][2])
            first += 1
        for k in range(min(before, first - 1), first) if first else ():
            yield short[k][0], end, xxhash.xxh3_128_digest(b" ".join(w for s in short[k : last + 1] for w in s[2]))


def repeated_units(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """`doc_id, start, length`: repeated sentences and runs of short ones, as offsets in characters."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                seen: dict[bytes, int] = {}  # where the first copy ends; what overlaps it is no repeat
                for start, end, digest in units_of(text, least_words):
                    rows.append((digest, doc_id, start, end - start, start >= seen.setdefault(digest, end)))
            kinds = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "start", "length", "again"])

    units = stored(docs.select("doc_id", "text").mapInArrow(cut, UNITS), "units")
    repeated = units.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return units.join(repeated, "digest").where("doc_id > first or again").select("doc_id", "start", "length")


def without_repeats(docs: DataFrame, least_words: int = 8, run_words: int = 25) -> DataFrame:
    """docs with the repeated passages cut from `text`, and what went in `removed`.

    Sentences count from `least_words` words on, other runs of words from
    `run_words` on.  Every row stays, if with an empty text; null texts and rows
    with a null doc_id are left as they are.  Rows with the same id count as one
    document and so don't lose what they share; an existing column `removed` is
    replaced.
    """
    ship_aerolake(docs.sparkSession)
    own = [c for c in docs.columns if c.lower() != "removed"]
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    units = repeated_units(named, least_words).groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("_units"))
    runs = repeated_runs(named, run_words).groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("_runs"))
    cuts = units.join(runs, "doc_id", "full").withColumnRenamed("doc_id", "_doc")
    marked = docs.select(*own).join(cuts, F.col("doc_id") == F.col("_doc"), "left").select(*own, "_units", "_runs")
    schema = StructType([*docs.select(*own).schema.fields, *StructType.fromDDL(REMOVED).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = own.index("text")
        for batch in small_batches(batches):
            texts, removed = [], []
            for text, units, runs in zip(*(batch.column(c).to_pylist() for c in ("text", "_units", "_runs")), strict=True):
                spans = [] if text is None else joined([(u["start"], u["start"] + u["length"]) for u in units or []] + places(text, runs or []))
                texts.append(_without(text, spans) if spans else text)
                removed.append([{"start": a, "length": b - a} for a, b in spans])
            columns = [pa.array(texts, pa.string()) if k == at else batch.column(c) for k, c in enumerate(own)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, SPANS)], [*own, "removed"])

    return marked.mapInArrow(cut, schema)


def places(text: str, runs: list[dict]) -> list[tuple[int, int]]:
    """Where runs of words, given by number, start and end in a text, with the blank after them."""
    if not runs:
        return []
    data = np.frombuffer(text.encode(), np.uint8)
    words = Words(data, np.array([0, len(data)]))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    begin, stop = chars[words.begin].tolist(), chars[words.stop].tolist()
    return [(begin[r["low"]], stop[r["high"]] + (text[stop[r["high"]] : stop[r["high"]] + 1] == " ")) for r in runs if r["high"] < len(stop)]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    ends = [0, *(end for _, end in spans)]
    return "".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)], strict=True))
