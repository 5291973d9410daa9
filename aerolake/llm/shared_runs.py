"""Find every run of words that an earlier text has, wherever it starts and ends.

All windows of `length` words are compared, without a row for each:

1. Each window is owned by the run of GRAM words in it with the smallest digest,
   so equal windows have equal owners wherever they stand.  Neighbouring windows
   with one owner form a stretch.  An owner that occurs once in the corpus has
   no repeated window, and most text ends here.
2. Equal stretches repeat with all their windows.
3. Where an owner has different stretches, at the edges of what is shared, the
   single windows of the first stretch of each kind are compared.

Case, marks and spacing don't matter.  Digests have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.contamination import FOLD
from aerolake.llm.flat import small_batches, text_slices
from aerolake.llm.repeated_bytes import Digests
from aerolake.storage import stored

GRAM = 8
_FOLD = np.frombuffer(FOLD, np.uint8)
STRETCHES = "near long, stretch long, doc_id long, low int, high int, again boolean"
WINDOWS = "window long, doc_id long, low int, again boolean"


class Words:
    """The words of some texts: where they lie in the bytes, and digests of any runs of them."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        folded = _FOLD[data]
        inside = folded != 32
        before, after = np.concatenate([[False], inside])[:-1], np.concatenate([inside, [False]])[1:]
        edges = ends[(ends > 0) & (ends < len(data))]
        before[edges], after[edges - 1] = False, False
        self.begin, self.stop = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        self.ends = np.searchsorted(self.begin, ends)
        kept = inside | before  # one space between words, whatever stands there
        place = np.concatenate([[0], np.cumsum(kept)])
        self._begin, self._stop = place[self.begin], place[self.stop]
        self._digests = Digests(folded[kept])

    def runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Digests of the runs from word `first` up to and with word `last`."""
        return self._digests.of(self._begin[first], self._stop[last])


def owners(digests: np.ndarray, span: int) -> np.ndarray:
    """For each place the first smallest of the `span` digests from there on; places with fewer are left out."""
    best, have = np.arange(len(digests)), 1
    while have < span:
        more = min(have, span - have)
        near, far = best[: max(0, len(best) - more)], best[more:]
        best, have = np.where(digests[far] < digests[near], far, near), have + more
    return best


def repeats_apart(text: np.ndarray, digest: np.ndarray, low: np.ndarray, length: int) -> np.ndarray:
    """Whether the same digest stands at least `length` words earlier in the same text."""
    order = np.lexsort((low, digest, text))
    text, digest, low = text[order], digest[order], low[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])
    again = np.zeros(len(order), bool)
    again[order] = low - low[np.flatnonzero(new)][np.cumsum(new) - 1] >= length
    return again


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """near, stretch, text number, first and last window, again: one entry for each stretch."""
    words = Words(data, ends)
    first = np.arange(max(0, len(words.begin) - GRAM + 1))
    grams = words.runs(first, first + GRAM - 1)
    owner = owners(grams, length - GRAM + 1)
    at = np.arange(len(owner))
    text = np.searchsorted(words.ends, at, "right") - 1
    whole = at + length <= words.ends[text + 1] if len(at) else at > 0
    at, text, owner = at[whole], text[whole], owner[whole]
    new = np.ones(len(at), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    low, high = at[starts], at[np.concatenate([starts[1:], [len(at)]])[: len(starts)] - 1]
    text, stretch = text[starts], words.runs(low, high + length - 1)
    return grams[owner[starts]], stretch, text, low - words.ends[text], high - words.ends[text], repeats_apart(text, stretch, low, length)


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """`doc_id, low, high`: runs of words, by number, all of whose windows an earlier place has.

    Places are ordered by `doc_id`, then position; a window that overlaps its
    own first copy is no repeat.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in text_slices(batch.column("text")):
                near, stretch, text, low, high, again = stretches(data, ends, length)
                columns = [pa.array(near.view(np.int64)), pa.array(stretch.view(np.int64)), batch.column("doc_id").take(pa.array(first + text))]
                columns += [pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(again)]
                yield pa.RecordBatch.from_arrays(columns, ["near", "stretch", "doc_id", "low", "high", "again"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, (text, marks) in enumerate(zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True)):
                data = np.frombuffer(text.encode(), np.uint8)
                words = Words(data, np.array([0, len(data)]))
                low = np.unique(np.concatenate([np.arange(m["low"], m["high"] + 1) for m in marks]))
                low = low[low + length <= len(words.begin)]
                window = words.runs(low, low + length - 1)
                again = repeats_apart(np.zeros(len(low), np.int64), window, low, length)
                columns = [pa.array(window.view(np.int64)), batch.column("doc_id").take(pa.array(np.full(len(low), row)))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(low.astype(np.int32)), pa.array(again)], ["window", "doc_id", "low", "again"])

    parsed = docs.select("doc_id", "text").mapInArrow(parse, STRETCHES)
    shared = parsed.groupBy("near").agg(F.count("*").alias("n")).where("n > 1").select("near")
    found = stored(parsed.join(shared, "near"), "stretches")
    kinds = found.groupBy("near", "stretch").agg(F.min("doc_id").alias("first"))
    several = kinds.groupBy("near").agg((F.count("*") > 1).alias("several"))
    judged = stored(found.join(kinds, ["near", "stretch"]).join(several, "near").selectExpr("doc_id", "low", "high", "doc_id > first or again as sure", "several").where("sure or several"), "judged")
    marks = judged.where("not sure").groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("marks"))
    single = stored(docs.select("doc_id", "text").join(marks, "doc_id").mapInArrow(windows, WINDOWS), "windows")
    earliest = single.groupBy("window").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    edges = single.join(earliest, "window").where("doc_id > first or again").select("doc_id", "low", F.col("low").alias("high"))
    return judged.where("sure").select("doc_id", "low", "high").union(edges).select("doc_id", "low", (F.col("high") + length - 1).alias("high"))
