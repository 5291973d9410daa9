"""Which openings conversations share, and how many words a cache of them saves.

Every distinct sequence of first turns is a node of a trie; the root has none.
Identical conversations are collapsed into one weighted sequence first, so a
conversation that was stored a million times is followed once.  Sequences that
no other one goes on from are the leaves.  Each node then adds up the weights
of the sequences that pass through it.

A node is known by a digest of its turns.  Digests are running sums, taken
within stretches of a conversation and carried over between them, so that even
a very long conversation is spread over many tasks.  Texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.running_sums import sums_before
from aerolake.storage import stored

#: Turn numbers, or conversation ids, that are worked on together.
STRETCH = 1024
WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """Add `position`, from 0, to the turns of each conversation: by `turn`, null first, then by `ties`."""
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62)))
    rows = turns.withColumns({"stretch": stretch, "one": F.lit(1).cast("long")})
    rows = sums_before(rows, ["conv_id"], "stretch", [F.asc_nulls_first("turn"), *map(F.asc_nulls_first, ties)], ["one"])
    return rows.withColumnRenamed("before_one", "position").drop("one", "stretch")


def openings(turns: DataFrame) -> DataFrame:
    """`conv_id, depth, node, parent, n_words` of every opening of one turn or more."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    placed = numbered_turns(said, ["a", "b"])
    digests = {"a": F.xxhash64("position", "a", "b"), "b": F.xxhash64("b", "a", "position")}
    halves = {f"{c}{k}": F.shiftrightunsigned(d, 32 * k).bitwiseAND(0xFFFFFFFF) for c, d in digests.items() for k in (0, 1)}
    placed = placed.withColumns(halves | {"stretch": F.floor(F.col("position") / STRETCH)})
    summed = sums_before(placed, ["conv_id"], "stretch", [F.col("position")], [*halves])
    before = [F.col(f"before_{h}") for h in halves]
    up_to = [F.col(f"before_{h}") + F.col(h) for h in halves]
    depth = F.col("position") + 1
    return summed.select("conv_id", depth.alias("depth"), node(depth, up_to).alias("node"), node(depth - 1, before).alias("parent"), "n_words")


def node(depth: Column, sums: list[Column]) -> Column:
    """Digest of an opening from the sums over its turns' digests."""
    return F.md5(F.concat_ws(",", depth, *sums).cast("binary"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in `conv_id, turn, role, text`.

    `conversations` may list further `conv_id`s, which have no turns.  Returned are
    conv_id (the smallest of the opening's conversations), depth (its turns),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves, saved_tokens (words
    that need no second look in the subtree, when each node's last turn is kept)
    and ends_sha256 (of the ids of conversations that end here, ascending, joined by commas).

    Turns are ordered by number, null first; equal numbers by a digest of what
    was said, and repeated rows count as turns of their own.  A null role or text counts as
    empty.  Without any conversation there is no row.  Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    nothing = [F.lit(0).cast("long")] * 4
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), node(F.lit(0), nothing).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("n_words"))
    paths = stored(openings(turns).union(roots), "openings")

    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    last = stored(last, "whole-conversations")
    inner = paths.select(F.col("parent").alias("node")).where("node is not null").distinct()
    sequences = last.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = sequences.join(leaves, "conv_id", "left").select("conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf"))
    nodes = paths.join(sequences, "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        ((F.sum("weight") - 1) * F.first("n_words")).alias("saved"),
    )
    nodes = stored(nodes, "nodes")

    # Every node belongs to the sequence it has its conv_id from.  A subtree saves what the nodes of all
    # sequences through its top save, less what those of its own sequence save above it.
    totals = stored(nodes.groupBy("conv_id").agg(F.sum("saved").alias("total")), "savings")
    through = paths.select("conv_id", "node").join(totals, "conv_id").groupBy("node").agg(F.sum("total").alias("through"))
    placed = sums_before(nodes.withColumn("stretch", F.floor(F.col("depth") / STRETCH)), ["conv_id"], "stretch", [F.col("depth")], ["saved"])

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = placed.join(through, "node").join(children, "node", "left").join(ends(last), "node", "left")
    whole = stored(whole, "nodes").join(above, "parent", "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (F.col("through") - F.col("before_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def ends(last: DataFrame) -> DataFrame:
    """`node, ends_sha256` from the `conv_id`s that end at each node.

    Ids are joined in ranges of bounded size and hashed one range after the
    other, so no list of a node's ids is ever held.
    """
    ranges = last.groupBy("node", F.floor(F.col("conv_id") / STRETCH).alias("stretch"))
    texts = ranges.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, so_far = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name == at:
                    so_far.update(b"," + ids.encode())
                    continue
                if at is not None:
                    done.append((at, so_far.hexdigest()))
                at, so_far = name, hashlib.sha256(ids.encode())
            yield rows_of(done)
        if at is not None:
            yield rows_of([(at, so_far.hexdigest())])

    def rows_of(done: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["node", "ends_sha256"])

    return texts.repartition("node").sortWithinPartitions("node", "stretch").mapInArrow(digest, "node string, ends_sha256 string")
