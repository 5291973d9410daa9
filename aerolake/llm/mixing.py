"""Mix sources of text to target weights, for example half of all words from one of them.

The words of each source stand one after the other and are cut into blocks of a
fixed number of words; only the last block is shorter.  The mix is a list of slots, in
shards.  How many slots of a shard each source gets is drawn at random, so that
shards differ as random samples do, while the sources' totals are met to the word.
A source's slots count through its blocks in a pseudorandom order that is
computed, not stored; another pass over the blocks has another order.  Slots and blocks
then meet in one join, on source and block number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.running_sums import sums_before
from aerolake.shipping import ship_aerolake
from aerolake.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256  # words
SHARD = 1024  # slots
GROUP = 64 * SHARD  # slots drawn by one task at a time
STRETCH = 4096  # documents whose sizes are summed together
#: Every task holds the list of sources.
MOST_SOURCES = 100_000
SLOTS = "source string, block long, shard long, place int, most int"


@dataclass
class Source:
    name: str | None
    size: int
    target: float
    blocks: int = 0  # all of them, the short one included
    rest: int = 0  # words in the short block, 0 if there is none
    slots: int = 0
    last: int = 0  # words that the last slot takes

    def __post_init__(self) -> None:
        """Count the slots that take the target's words, rounded."""
        full, self.rest = divmod(self.size, BLOCK)
        self.blocks = full + (self.rest > 0)
        passes, more = divmod(int(self.target + 0.5), max(self.size, 1))
        if more > self.rest:
            count, self.last = divmod(more - self.rest - 1, BLOCK)
            self.slots, self.last = passes * self.blocks + (self.rest > 0) + count + 1, self.last + 1
        else:
            self.slots, self.last = passes * self.blocks + (more > 0), more or BLOCK

    def block(self, slot: np.ndarray, seed: int) -> np.ndarray:
        """The block that each slot takes: in every pass the short one, then the others in their pass's order."""
        one_pass, at = np.divmod(slot, self.blocks)
        short = (at == 0) & (self.rest > 0)
        found = np.full(len(slot), self.blocks - 1, np.int64)
        found[~short] = shuffled(at[~short] - (self.rest > 0), self.blocks - (self.rest > 0), one_pass[~short] + (seed << 8))
        return found


def shuffled(index: np.ndarray, n: int, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to n - 1, one for each key, puts an index.

    Both halves of the bits are mixed in turn, which permutes a power of 4; numbers
    outside the range are mixed again until they fall inside.
    """
    half = np.uint64(max(1, -(-int(n - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in range(1, 5):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def share_out(sizes: Sequence[int], weights: Sequence[float], most: int) -> list[float]:
    """Targets that share the sum of all sizes by weight; none is over `most` times its size."""
    shares, left, free = [0.0] * len(sizes), sum(sizes), set(range(len(sizes)))
    while free:
        level = left / sum(weights[k] for k in free)
        full = {k for k in free if level * weights[k] >= most * sizes[k]}
        for k in full or free:
            shares[k] = float(most * sizes[k]) if full else level * weights[k]
        left -= sum(most * sizes[k] for k in full)
        free = free - full if full else set()
    return shares


def draw_slots(sources: list[Source], group: int, groups: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Shards of one group: their sources, drawn without replacement from the group's part of all slots."""
    rng = np.random.default_rng([seed, group])
    next_slot = np.array([s.slots * group // groups for s in sources], np.int64)
    left = np.array([s.slots * (group + 1) // groups for s in sources], np.int64) - next_slot
    most_shards = 1 + (GROUP + len(sources)) // SHARD
    for shard in range(group * most_shards, (group + 1) * most_shards):
        counts = rng.multivariate_hypergeometric(left, min(SHARD, int(left.sum())), method="marginals")
        chosen = np.flatnonzero(counts)
        if not len(chosen):
            return
        parts = []
        for k in chosen:
            slot = np.arange(next_slot[k], next_slot[k] + counts[k])
            most = np.where(slot == sources[k].slots - 1, sources[k].last, BLOCK)
            parts.append((np.full(len(slot), k), sources[k].block(slot, seed), most))
        number, block, most = (np.concatenate(p) for p in zip(*parts, strict=True))
        names = pa.array([s.name for s in sources], pa.string()).take(pa.array(number))
        places = rng.permutation(len(number)).astype(np.int32)
        columns = [names, pa.array(block), pa.array(np.full(len(number), shard)), pa.array(places), pa.array(most.astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["source", "block", "shard", "place", "most"])
        next_slot, left = next_slot + counts, left - counts


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], most: int = 3, seed: int = 0, with_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Mix `doc_id, source, text` and return (documents, mixed).

    `weigh` gets the names of all sources by code point, null last, and returns their
    weights, which are above 0.  The mix has as many words as the documents, shared by weight;
    no source is repeated more than `most` times, and others take over what it can't give.

    documents: one row for each given one, with doc_id, source, its size in words, source_size,
    target (its source's) and `at`, the place of its first word in its source.
    mixed: shard, place (in the shard), source, at, doc_id, first (word of the document, from 0), n_words, and
    with `with_text` these words as `text`.

    The same documents and seed always give the same mix.  A null text has no words.  Null and repeated ids are
    fine: source and `at` tell documents with words apart.  Null is a source of its own.  Other columns are ignored.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = docs.select("doc_id", "source", *["text"] * with_text, size.alias("size"), F.xxhash64("doc_id", "text").alias("order"))
    sized = stored(sized, "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: group them before mixing")
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    shares = share_out([r.size for r in found], list(weigh([r.source for r in found])), most) if found else []
    sources = [Source(r.source, r.size, t) for r, t in zip(found, shares, strict=True)]

    stretches = 1 + sum(r.n for r in found) // STRETCH
    named = sized.withColumns({"name": F.coalesce("source", F.lit("")), "unnamed": F.col("source").isNull(), "stretch": F.pmod("order", F.lit(stretches))})
    placed = sums_before(named, ["name", "unnamed"], "stretch", [F.col("order"), F.col("size"), F.col("doc_id")], ["size"])
    placed = stored(placed.select("doc_id", "source", *["text"] * with_text, "size", F.col("before_size").alias("at")), "placed")
    spark = docs.sparkSession
    known = spark.createDataFrame([(s.name, s.size, s.target) for s in sources], "source string, source_size long, target double")
    documents = placed.drop("text").join(F.broadcast(known), placed["source"].eqNullSafe(known["source"])).drop(known["source"])

    ship_aerolake(spark)
    groups = 1 + sum(s.slots for s in sources) // GROUP
    wanted = [s for s in sources if s.slots]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column("id").to_pylist():
                yield from draw_slots(wanted, group, groups, seed)

    slots = spark.range(groups).repartition(min(groups, 10_000), "id").mapInArrow(draw, SLOTS)
    pieces = blocks(placed)
    same = slots["source"].eqNullSafe(pieces["source"]) & (slots["block"] == pieces["block"])
    # Spark can't tell how many slots come out of a group, so it must not take them for a small table.
    taken = slots.join(pieces.hint("merge"), same).where("low < most")
    n_words = F.least("high", "most") - F.col("low")
    columns = ["shard", "place", pieces["source"], "at", "doc_id", "first", n_words.alias("n_words")]
    if with_text:
        columns.append(F.array_join(F.slice("words", F.lit(1), n_words.cast("int")), " ").alias("text"))
    return documents, taken.select(*columns)


def blocks(placed: DataFrame) -> DataFrame:
    """What each block holds: words `first` and on of a document, as words `low` to `high` of the block."""
    last = F.floor((F.col("at") + F.col("size") - 1) / BLOCK)
    cut = placed.where("size > 0").withColumn("all_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))) if "text" in placed.columns else placed.where("size > 0")
    cut = cut.select("*", F.explode(F.sequence(F.floor(F.col("at") / BLOCK), last)).alias("block"))
    start = F.col("block") * BLOCK
    first = F.greatest(start - F.col("at"), F.lit(0))
    low = F.greatest(F.col("at") - start, F.lit(0))
    high = F.least(F.col("at") + F.col("size") - start, F.lit(BLOCK))
    words = [F.slice("all_words", (first + 1).cast("int"), (high - low).cast("int")).alias("words")] if "text" in placed.columns else []
    return cut.select("source", "block", "doc_id", "at", first.alias("first"), low.alias("low"), high.alias("high"), *words)


def words_taken(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """Add `taken` to the documents: the words that the mix takes from each, repeats counted."""
    taken = mixed.groupBy(F.col("source").alias("of"), F.col("at").alias("from"), F.lit(True).alias("has_words")).agg(F.sum("n_words").alias("taken"))
    same = documents["source"].eqNullSafe(taken["of"]) & (documents["at"] == taken["from"]) & ((documents["size"] > 0) == taken["has_words"])
    return documents.join(taken, same, "left").drop("of", "from", "has_words").withColumn("taken", F.coalesce("taken", F.lit(0)))
