"""Find benchmark items inside training texts, word for word.

Every batch of documents becomes a suffix array over its words, held as the
numbers that the benchmark's vocabulary gives them.  A word that no benchmark
item has ends every match, so only suffixes that start a long enough run of
benchmark words are kept; for ordinary text that is a tiny part.  Every window
of every item is then looked up by binary search, which gives all its places
in the batch; adjoining places merge into the longest verbatim matches.

The benchmark is sent to the executors in blocks of a set number of words, one pass
over the documents for each, so it may grow beyond what a task can hold.  Items
that are longer are cut into parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.flat import small_batches
from aerolake.shipping import ship_aerolake
from aerolake.storage import stored

#: Bytes that separate words: all of ASCII but digits and letters; capitals become lower case.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,length:long>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Benchmark:
    """The windows of some items, sorted for binary search."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        rows, lengths, owners = [np.zeros((0, window), np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, (_, text) in enumerate(items):
            words = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)], np.uint32)
            if len(words):
                length = min(window, len(words))
                found = np.lib.stride_tricks.sliding_window_view(words, length)
                rows.append(np.pad(found, ((0, 0), (0, window - length))))
                lengths.append(np.full(len(found), length))
                owners.append(np.full(len(found), k))
        table, owner = np.concatenate(rows).astype(">u4"), np.concatenate(owners)
        _, first, which = np.unique(_keys(table), return_index=True, return_inverse=True)
        self.lengths = np.concatenate(lengths)[first]
        self.shortest = int(self.lengths.min()) if len(first) else 0
        upper = table[first]
        self.low = _keys(upper)
        upper = upper.copy()
        upper[np.arange(window) >= self.lengths[:, None]] = 0xFFFFFFFF
        self.high = _keys(upper)
        order = np.argsort(which, kind="stable")
        self.owners, self.starts = owner[order], np.searchsorted(which[order], np.arange(len(first) + 1))

    def items(self, number: int) -> set[str]:
        """Names of the items that have a window."""
        return {self.names[k] for k in self.owners[self.starts[number] : self.starts[number + 1]].tolist()}

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places (window number, position) of all windows in `words`; 0 is any other word."""
        none = np.zeros(0, np.int64)
        if not len(self.low):
            return none, none
        ends = np.concatenate([np.flatnonzero(words == 0), [len(words)]])
        at = np.flatnonzero(words)
        at = at[ends[np.searchsorted(ends, at)] - at >= self.shortest]
        if not len(at):
            return none, none
        padded = np.concatenate([words, np.zeros(self.window, words.dtype)])
        suffixes = padded[at[:, None] + np.arange(self.window)]
        suffixes[np.logical_or.accumulate(suffixes == 0, axis=1)] = 0
        keys = _keys(suffixes.astype(">u4"))
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        found = np.flatnonzero(last > first)
        count = (last - first)[found]
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(found, count), at[np.repeat(first[found], count) + inside]


def _keys(table: np.ndarray) -> np.ndarray:
    """Rows as byte strings, which sort as the rows do."""
    return np.ascontiguousarray(table).view(f"S{table.shape[1] * 4}").reshape(-1)


def spans_of(hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of true values as (start, length)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def item_parts(benchmark: DataFrame, window: int, most: int) -> DataFrame:
    """`name, text, n`: items in parts of at most `most` windows, which together have all of an item's windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = words_of(text)
                for k in range(0, max(1, len(words) - window + 1) if words else 0, most):
                    part = words[k : k + most + window - 1]
                    rows.append((name, b" ".join(part).decode(), len(part)))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["name", "text", "n"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text")
    return items.mapInArrow(cut, "name string, text string, n long")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 500_000) -> DataFrame:
    """Add n_words, n_hit, items and spans to the rows of docs (which need a `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case.  A window is `window` consecutive words of an item; a shorter
    item is one window.  `n_hit` counts the document's words inside any
    occurrence of a window, `items` lists the items (`item_id`, as strings,
    sorted) with an occurrence, and `spans` has the longest verbatim runs as
    word positions.  Texts and items that are null or without words match
    nothing; repeated rows are judged alike; items without item_id are named
    by an empty string.  Columns of docs with one of the new names, in capitals or not, are
    replaced.  An index of about `block_words` words is sent to the executors at a time.
    """
    spark = docs.sparkSession
    ship_aerolake(spark)
    parts = stored(item_parts(benchmark, window, max(1, block_words // 10)), "benchmark-parts")
    blocks = max(1, -(-(parts.agg(F.sum("n")).first()[0] or 0) // block_words))
    parts = parts.withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(blocks)))
    result = docs
    for k in range(blocks):
        rows = [(r["name"], r["text"]) for r in parts.where(F.col("block") == k).toLocalIterator()]
        result = _add_hits(result, spark.sparkContext.broadcast(Benchmark(rows, window)), first=k == 0)
    return result


def _add_hits(docs: DataFrame, index, first: bool) -> DataFrame:
    """Judge by one block of items, on top of what earlier blocks have found."""
    own = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items", "spans")]
    before = [] if first else ["items", "spans"]
    schema = docs.select(*own).schema
    schema = StructType([*schema.fields, *StructType.fromDDL(FOUND).fields])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        number = known.ids.get
        for batch in small_batches(batches):
            words, ends = [], [0]
            for text in batch.column("text").to_pylist():
                words.extend([number(w, 0) for w in words_of(text)])
                words.append(0)  # no match crosses documents
                ends.append(len(words))
            shard, ends = np.array(words, np.uint32), np.array(ends, np.int64)
            which, at = known.search(shard)
            edge = np.zeros(len(shard) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + known.lengths[which], -1)
            hit = np.cumsum(edge[:-1]) > 0
            doc = np.searchsorted(ends, at, "right") - 1
            items: list[set[str]] = [set() for _ in range(len(batch))]
            for d, w in set(zip(doc.tolist(), which.tolist(), strict=True)):
                items[d].update(known.items(w))
            if not first:
                for d, (names, spans) in enumerate(zip(batch.column("items").to_pylist(), batch.column("spans").to_pylist(), strict=True)):
                    items[d].update(names)
                    for span in spans:
                        hit[ends[d] + span["start"] : ends[d] + span["start"] + span["length"]] = True
            total = np.concatenate([[0], np.cumsum(hit)])
            spans = [spans_of(hit[a:b]) if total[b] > total[a] else [] for a, b in zip(ends, ends[1:], strict=False)]
            out = batch.select(own)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            more = [
                pa.array(np.diff(ends) - 1),
                pa.array(np.diff(total[ends])),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                pa.array([[{"start": a, "length": n} for a, n in x] for x in spans], kind),
            ]
            yield pa.RecordBatch.from_arrays([*out.columns, *more], [*own, "n_words", "n_hit", "items", "spans"])

    return docs.select(*own, *before).mapInArrow(judge, schema)


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of docs in which no window of the benchmark occurs, with the columns they came with."""
    return benchmark_hits(docs, benchmark, window).where("n_hit = 0").select(*docs.columns)
