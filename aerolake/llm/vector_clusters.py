"""Cluster vectors exactly, looking again only at those that may have changed sides.

Vectors become whole numbers, so sums, centroids and distances are exact and the
result doesn't depend on how the rows lie.  When a vector is assigned, the gap between its
nearest and second nearest centroid says how far centroids may move before it
needs another look.  Each block of vectors keeps one heap of these gaps for each
cluster.  Gaps are offset by the way that centroids have come so far, so nothing in
a heap changes when they move: what has expired is popped from the top, measured against all
centroids, and pushed back.  Every other vector stays where it is, unseen.

The vectors are written once, in buckets.  The heaps are a small table of their own, written in
each round in the same buckets, so that joining the two needs no shuffle and a
lost executor costs no more than its share of one round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.shipping import ship_aerolake
from aerolake.storage import new_path, stored

BLOCK = 1024  # vectors
BUCKET_BYTES = 64 << 20
#: Larger components give squared distances that 64 bits can't hold.
LARGEST = 1 << 27
#: Bounds are kept this much (relatively) on the safe side of rounding errors.
SLACK = 1e-9

VECTORS = "block long, ids array<long>, vectors binary"
HEAPS = "block long, members binary, keys binary, sizes array<int>, change array<long>"


def whole_vectors(rows: DataFrame, dims: int, scale: int) -> DataFrame:
    """`vec_id, vector`: embeddings of `dims` finite components, each as floor(scale * component)."""
    usable = (F.size("embedding") == dims) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.where(F.coalesce(usable, F.lit(False))).select("vec_id", vector.alias("vector"))


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as rows of up to BLOCK of them."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            values = part.column("vector").flatten().to_numpy()
            if len(values) and max(values.max(), -values.min()) > LARGEST:
                raise ValueError("vectors have components too large for 64-bit distances: scale them down")
            ids = pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([block]), ids, pa.array([values.astype("<i4").tobytes()])], ["block", "ids", "vectors"])
            block += 1


class Heaps:
    """For each cluster of one block, its vectors in order of the drift at which they expire.

    A sorted run is a heap from which any number of least entries can be popped at once.
    One more heap, the last, holds the vectors that have no cluster yet.
    """

    def __init__(self, members: np.ndarray, keys: np.ndarray, sizes: np.ndarray):
        self.members, self.keys, self.sizes = members, keys, sizes

    def clusters(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Remove and return the vectors whose keys the drift has reached, and their clusters."""
        cluster = self.clusters()
        gone = np.zeros(len(self.keys), bool)
        start = 0
        for c, size in enumerate(self.sizes):
            gone[start : start + np.searchsorted(self.keys[start : start + size], drift[c], "right")] = True
            start += size
        popped = self.members[gone], cluster[gone]
        self.members, self.keys = self.members[~gone], self.keys[~gone]
        self.sizes = np.bincount(cluster[~gone], minlength=len(self.sizes))
        return popped

    def push(self, members: np.ndarray, cluster: np.ndarray, keys: np.ndarray) -> None:
        every = np.concatenate([self.clusters(), cluster])
        self.members, self.keys = np.concatenate([self.members, members]), np.concatenate([self.keys, keys])
        order = np.lexsort((self.keys, every))
        self.members, self.keys, self.sizes = self.members[order], self.keys[order], np.bincount(every, minlength=len(self.sizes))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row for each vector, one column for each centroid."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for c, centroid in enumerate(centroids):
        apart = vectors - centroid
        out[:, c] = np.einsum("ij,ij->i", apart, apart)
    return out


def reassign(vectors: np.ndarray, heaps: Heaps, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Look again at the expired vectors; what clusters gain by it: sums of components, and counts."""
    k, dims = centroids.shape
    change = np.zeros((k, dims + 1), np.int64)
    members, before = heaps.pop_expired(drift)
    if not len(members):
        return change
    seen = vectors[members].astype(np.int64)
    apart = squared_distances(seen, centroids)
    cluster = apart.argmin(axis=1)  # the smaller number of equally near ones
    row = np.arange(len(members))
    nearest = np.sqrt(apart[row, cluster].astype(np.float64))
    apart[row, cluster] = np.iinfo(np.int64).max
    second = np.sqrt(apart.min(axis=1).astype(np.float64))
    heaps.push(members, cluster, (second - nearest) - SLACK * second + drift[cluster])
    for c in range(k):
        for sign, rows in ((1, (cluster == c) & (before != c)), (-1, (before == c) & (cluster != c))):
            change[c, :dims] += sign * seen[rows].sum(axis=0)
            change[c, dims] += sign * int(rows.sum())
    return change


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The k vectors whose ids, with the seed, have the smallest digests."""
    rank = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id").cast("binary"), 256)
    return [r.vector for r in vectors.where("vec_id is not null").orderBy(rank, "vector").limit(k).collect()]


def cluster_vectors(rows: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 0) -> DataFrame:
    """Assign the vectors in `vec_id, embedding` to k clusters by `rounds` of Lloyd's algorithm.

    Components become floor(scale * component).  The first centroids are vectors chosen by a digest of seed and id.
    In each round every vector goes to the nearest centroid (squared Euclidean distance, the smaller
    number of equals), and every centroid that has vectors moves to their floored mean.

    Returned are vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over the
    cluster and over all) and centroid_sha256 (of the centroid's components, joined by commas).  Null embeddings and those with
    another number of components, null, NaN or infinite ones are left out.  Repeated rows count each; with fewer
    than k vectors there are fewer clusters, and without any no row.  Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_aerolake(spark)
    kept = whole_vectors(rows, dims, scale)
    start = first_centroids(kept, k, seed)
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids, k = np.array(start, np.int64), len(start)

    blocks = stored(kept.mapInArrow(in_blocks, VECTORS), "vectors")
    n_blocks = blocks.count()
    buckets = max(min(n_blocks, spark.sparkContext.defaultParallelism), n_blocks * BLOCK * dims * 4 // BUCKET_BYTES)
    tables = [bucketed(blocks.repartition(buckets, "block"), "vectors", buckets)]
    sums, drift = np.zeros((k, dims + 1), object), np.zeros(k)
    for done in range(rounds + 1):
        known = spark.table(tables[0])
        if done:
            heaps = spark.table(tables[-1]).where("block is not null").drop("change")
            known = known.join(heaps.hint("shuffle_hash"), "block")
        tables.append(bucketed(known.drop("ids").mapInArrow(one_round(centroids, drift), HEAPS), "heaps", buckets))
        if done == rounds:
            break
        gained = spark.table(tables[-1]).where("block is null").select(F.posexplode("change")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("n"))
        for r in gained.collect():
            sums[divmod(r.pos, dims + 1)] += int(r.n)
        moved = np.array([[s // row[-1] for s in row[:-1]] if row[-1] else list(c) for row, c in zip(sums, centroids, strict=True)], np.int64)
        way = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(np.float64)) * (1 + SLACK)
        if not way.any():
            break
        others = [max(np.delete(way, c), default=0.0) for c in range(k)]
        centroids, drift = moved, drift + way + others

    heaps = spark.table(tables[-1]).where("block is not null").drop("change", "keys")
    whole = spark.table(tables[0]).join(heaps.hint("shuffle_hash"), "block")
    found = stored(whole.mapInArrow(distances(centroids), "vec_id long, cluster int, distance long"), "clusters")
    for table in tables:  # the files stay in the checkpoint folder
        spark.sql(f"DROP TABLE {table}")
    listed = spark.createDataFrame([(c, ",".join(map(str, v))) for c, v in enumerate(centroids.tolist())], "cluster int, components string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(F.broadcast(listed), "cluster")
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    digest = F.sha2(F.col("components").cast("binary"), 256).alias("centroid_sha256")
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def bucketed(df: DataFrame, name: str, buckets: int) -> str:
    """Write a table in buckets of its blocks; returns its name in the catalog."""
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.bucketBy(buckets, "block").option("path", new_path(df.sparkSession, name)).saveAsTable(table)
    return table


def one_round(centroids: np.ndarray, drift: np.ndarray):
    """A function over blocks and their heaps, if they have any; a last row without a block has the task's changes."""
    k, dims = centroids.shape
    drift = np.append(drift, np.inf)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], "<i4").reshape(-1, dims)
                heaps = heaps_of(row) if "keys" in row else Heaps(np.arange(len(vectors)), np.zeros(len(vectors)), np.array([0] * k + [len(vectors)]))
                change += reassign(vectors, heaps, centroids, drift)
                out.append((row["block"], heaps.members.astype("<i4").tobytes(), heaps.keys.astype("<f8").tobytes(), heaps.sizes.tolist(), None))
            yield table_of(out)
        yield table_of([(None, None, None, None, change.ravel().tolist())])

    return look


def heaps_of(row: dict) -> Heaps:
    return Heaps(np.frombuffer(row["members"], "<i4"), np.frombuffer(row["keys"], "<f8"), np.array(row["sizes"]))


def table_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, ["block", "members", "keys", "sizes", "change"])


def distances(centroids: np.ndarray):
    """A function over blocks and their heaps: each vector's cluster and squared distance."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], "<i4").reshape(len(row["ids"]), -1).astype(np.int64)
                cluster = np.zeros(len(vectors), np.int32)
                members = np.frombuffer(row["members"], "<i4")
                cluster[members] = np.repeat(np.arange(len(row["sizes"])), row["sizes"])
                apart = vectors - centroids[cluster]
                columns = [pa.array(row["ids"], pa.int64()), pa.array(cluster), pa.array(np.einsum("ij,ij->i", apart, apart))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return measure
