"""Link texts whose sets of word shingles are alike, exactly and without comparing all pairs.

Texts with the same set are one class, and only one of them is compared.  The
shingles of a set are ordered rare first.  Two sets can only be alike enough if
they share one of their first few shingles, so only those are joined.  Pairs
are then ruled out by their lengths, by where the shared shingle stands, and by
how the rest of each set spreads over parts of the hash range; what is left is
verified on the texts.

A shingle that very many texts share is not expanded into all their pairs:
first each of them is compared with the most typical one of the group, its hub,
and texts that are connected by then need no further comparison.  A text that is
not alike enough to the hub can only be alike to another one of the group if both
also share shingles that the hub lacks, or if both lie almost wholly within a
longer hub.  So a second join, on the rarest shingles beyond the hub, finds all
remaining pairs, and no link between components is lost.  In small groups, the
remaining pairs are few and compared as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.flat import small_batches
from aerolake.llm.shingles import shingle_sets
from aerolake.operators.components import connected_components
from aerolake.shipping import ship_aerolake
from aerolake.storage import stored

#: Shingles are counted by this many low bits of their hash.  Counts only order
#: the shingles, so sharing a counter costs time at worst, never a result.
COUNTER_BITS = 20
#: Key of texts that lie almost wholly within their hub.  A shingle with the same hash only adds a comparison.
INSIDE = 0
#: Up to so many texts that share a shingle, their pairs are less work than keys beyond the hub; both find the same links.
SMALL_GROUP = 64
#: Hash values of ids by which texts are chosen before they are shuffled: a table of at most so many rows is broadcast.
ID_HASHES = 1 << 18
#: Parts of the hash range for the spread of a set.
PARTS = 128


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, on a log scale in one byte each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in small_batches(batches):
            for found in shingle_sets(batch.column("text")):
                np.add.at(total, (found & np.uint64(len(total) - 1)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        for k in range(0, len(used), 1 << 16):
            part = used[k : k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    scale = np.zeros(1 << COUNTER_BITS, np.uint8)
    table = counts.select("counter", F.least(F.lit(255), F.round(F.log2("n") * 8)).cast("int").alias("n")).toArrow()
    scale[table.column("counter").to_numpy()] = table.column("n").to_numpy()
    return scale


def _rare_first(found: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Shingles in the one order that all sets share."""
    return found[np.lexsort((found, scale[(found & np.uint64(len(scale) - 1)).astype(np.int64)]))]


def profiles(docs: DataFrame, counts: Broadcast[np.ndarray], percent: int) -> DataFrame:
    """For each text its set's size, digest, first shingles (rare first) and spread."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = counts.value
        for batch in small_batches(batches):
            sizes, digests, firsts, spreads, typical = [], [], [], [], []
            for found in shingle_sets(batch.column("text")):
                common = scale[(found & np.uint64(len(scale) - 1)).astype(np.int64)]
                typical.append(float(common.mean()) if len(found) else 0.0)  # an original has fewer words of its own than its edited copies
                least = -(-percent * len(found) // 100)  # of any set that is alike enough, as many are shared
                firsts.append(_rare_first(found, scale)[: len(found) - least + 1].view(np.int64) if len(found) else np.zeros(0, np.int64))
                sizes.append(len(found))
                digests.append(np.array([found.sum(dtype=np.uint64), (found * (found >> np.uint64(7))).sum(dtype=np.uint64)]).tobytes())
                parts = np.bincount((found >> np.uint64(57)).astype(np.int64), minlength=PARTS)
                spreads.append(np.minimum(parts, 127).astype(np.int8))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(firsts, pa.list_(pa.int64())), pa.array(spreads, pa.list_(pa.int8())), pa.array(typical, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "size", "digest", "first", "spread", "typical"])

    return docs.mapInArrow(profile, "doc_id long, size long, digest binary, first array<long>, spread array<byte>, typical double")


def _may_match(percent: int) -> Column:
    """The length filter, and a bound on what two sets share from how they spread over the hash range."""
    a, b = F.col("size_a"), F.col("size_b")
    alike = F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y).cast("long"))
    shared = F.aggregate(alike, F.lit(0).cast("long"), lambda total, n: total + n)
    full = F.greatest(F.array_max("spread_a"), F.array_max("spread_b")) == 127  # parts of huge sets may have more
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (full | ((100 + percent) * shared >= percent * (a + b)))


def _most_shared(size_a: Column, size_b: Column) -> Column:
    """The positional filter: how many members two ordered sets can share that have one in common at place_a and place_b."""
    return F.least("place_a", "place_b") + F.least(size_a - F.col("place_a"), size_b - F.col("place_b"))


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add text_a and text_b to pairs, shuffling little more than the texts that occur in them."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(ID_HASHES))
    likely = docs.withColumn("hashed", hashed).join(F.broadcast(ids.select(hashed.alias("hashed")).distinct()), "hashed", "left_semi")
    texts = stored(likely.join(ids, "doc_id", "left_semi").select("doc_id", "text"), "texts")
    return pairs.join(_side(texts, "a", "text"), "a").join(_side(texts, "b", "text"), "b")


def verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs `a, b` whose sets share at least `percent` of their union."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(small_batches(batches, "text_a"), "text_b"):
            keep = []
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(with_texts(pairs, docs).mapInArrow(exact, "a long, b long").distinct(), "links")


def beyond_hubs(pairs: DataFrame, docs: DataFrame, counts: Broadcast[np.ndarray], percent: int) -> DataFrame:
    """The keys by which texts of one hub can still find each other.

    For each pair of a hub `a` and a text `b`, with `least` the size of the hub's
    smallest text: the shingles of b that the hub lacks, rare first, as many as
    must hold one that an alike text has too.  A text that may be alike to another
    by what both share with the hub alone has the key INSIDE besides.
    `within` and `beyond` count b's shingles in the hub and outside it.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = counts.value
        for batch in small_batches(small_batches(batches, "text_a"), "text_b"):
            found = []
            sets = zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), batch.column("least").to_pylist(), strict=True)
            for hub, own, least in sets:
                rest = _rare_first(np.setdiff1d(own, hub, assume_unique=True), scale)
                within = len(own) - len(rest)
                other = max(least, -(-percent * len(own) // 100))  # no alike text is smaller
                needed = -(-percent * (len(own) + other) // (100 + percent)) - within
                first = rest[: max(0, len(rest) - max(1, needed) + 1)].view(np.int64)
                found.append((len(own), within, len(rest), needed <= 0, first))
            size, within, beyond, inside, first = zip(*found, strict=True) if found else ([],) * 5
            columns = [pa.array(size, pa.int64()), pa.array(within, pa.int64()), pa.array(beyond, pa.int64()), pa.array(inside, pa.bool_()), pa.array(first, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns], ["hub", "doc_id", "size", "within", "beyond", "inside", "first"])

    found = with_texts(pairs, docs).mapInArrow(keys, "hub long, doc_id long, size long, within long, beyond long, inside boolean, first array<long>")
    traits = ["hub", "doc_id", "size", "within", "beyond"]
    by_shingle = found.select(*traits, F.posexplode("first").alias("place", "key"))
    return by_shingle.union(found.where("inside").select(*traits, F.lit(0).alias("place"), F.lit(INSIDE).alias("key")))


def _side(table: DataFrame, name: str, *columns: str) -> DataFrame:
    return table.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """`doc_id, n_shingles, component_id` for each row of `doc_id, text`.

    Words are runs without white space, with A-Z in lower case; a shingle is
    five of them, or a whole shorter text.  Texts link if they share at least
    `percent` of their shingles; `component_id` is the smallest id that links
    lead to.  A null text, or one without words, links with nothing.  Rows with
    a null doc_id get a null component; rows with the same id are one document.
    """
    ship_aerolake(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))
    known = stored(profiles(docs, counts, percent), "profiles")
    named = known.where("doc_id is not null and size > 0")
    classes = named.groupBy("digest", "size").agg(F.min("doc_id").alias("class"))
    member = stored(named.select("doc_id", "digest", "size").join(classes, ["digest", "size"]).select("doc_id", "class"), "classes")
    alone = known.join(member.where("doc_id = class").select("doc_id").distinct(), "doc_id", "left_semi")

    first = alone.select("doc_id", F.posexplode("first").alias("place", "shingle"))
    again = first.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(first.join(again, "shingle"), "shared")
    traits = alone.select("doc_id", "size", "spread", "typical")
    traits = stored(traits.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "traits")

    hub = F.max_by(F.struct("doc_id", "place"), "typical")
    hubs = shared.join(traits.select("doc_id", "typical"), "doc_id").groupBy("shingle").agg(hub.alias("hub"))
    asked = shared.join(hubs, "shingle").where("doc_id <> hub.doc_id").groupBy(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))
    places = F.struct(F.col("hub.place").alias("place_a"), F.col("place").alias("place_b"))
    asked = stored(asked.agg(F.min(places).alias("at"), F.max("n").alias("n")).select("a", "b", "n", "at.*"), "asked")
    a, b = F.col("size_a"), F.col("size_b")
    enough = lambda most: (100 + percent) * most >= percent * (a + b)
    pairs = asked.join(_side(traits, "a", "size", "spread"), "a").join(_side(traits, "b", "size", "spread"), "b")
    pairs = pairs.where(enough(_most_shared(a, b)) & _may_match(percent))
    links = verified(pairs.select("a", "b"), docs, percent)
    parts = stored(connected_components(links), "parts")

    parts_of = lambda ids, k: ids.join(parts.select(F.col("node").alias(k), F.col("component").alias(f"component_{k}")), k, "left").withColumn(
        f"component_{k}", F.coalesce(f"component_{k}", k)
    )
    apart, close = F.col("component_a") != F.col("component_b"), F.least(a, b) * 100 >= F.greatest(a, b) * percent
    sides = lambda table, keys, *columns: [table.select(*keys, *[F.col(c).alias(f"{c}_{k}") for c in ("doc_id", "size", "place", "component", *columns)]) for k in "ab"]

    few = shared.where(F.col("n") <= SMALL_GROUP).withColumnRenamed("doc_id", "a")
    few = parts_of(few, "a").withColumnsRenamed({"a": "doc_id", "component_a": "component"})
    mixed = few.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    left, right = sides(few.join(mixed, "shingle").join(traits.select("doc_id", "size"), "doc_id"), ["shingle"])
    near = left.join(right, "shingle").where((F.col("doc_id_a") < F.col("doc_id_b")) & apart & close & enough(_most_shared(a, b)))

    many = parts_of(parts_of(asked.where(F.col("n") > SMALL_GROUP).select("a", "b"), "a"), "b")
    many = many.select("a", "b", apart.alias("apart"), F.col("component_b").alias("component"))
    many = stored(many.join(traits.select(F.col("doc_id").alias("b"), "size"), "b"), "grouped")
    hubs = many.groupBy("a").agg(F.min("size").alias("least"), F.max("apart").alias("apart")).where("apart").select("a", "least")
    keys = beyond_hubs(many.join(hubs, "a").select("a", "b", "least"), docs, counts, percent)
    keys = stored(keys.join(many.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), "apart", "component"), ["hub", "doc_id"]), "keys")
    left, right = sides(keys, ["hub", "key"], "within", "beyond", "apart")
    most = F.least("within_a", "within_b") + _most_shared(F.col("beyond_a"), F.col("beyond_b"))
    far = left.where("apart_a").join(right, ["hub", "key"]).where(apart & close & enough(most))

    ends = [F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")]
    crossed = near.select(*ends).union(far.select(*ends)).distinct()
    crossed = crossed.join(_side(traits, "a", "size", "spread"), "a").join(_side(traits, "b", "size", "spread"), "b").where(_may_match(percent))
    for x, y in (("a", "b"), ("b", "a")):
        crossed = crossed.join(asked.select(F.col("a").alias(x), F.col("b").alias(y)), ["a", "b"], "left_anti")
    more = verified(crossed.select("a", "b"), docs, percent)
    parts = connected_components(links.union(more)) if more.take(1) else parts

    found = member.join(parts.withColumnRenamed("node", "class"), "class", "left")
    found = found.select("doc_id", F.coalesce("component", "class").alias("component_id")).distinct()
    return known.select("doc_id", F.col("size").alias("n_shingles")).join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
