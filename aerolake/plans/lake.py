"""A folder of parquet tables, registered in the session catalog.

* ``landing``: both raw feeds, partitioned by feed and landing date;
* ``meteo``, ``pollution``: staging, replaced by every round;
* ``weather_rejects``, ``pollution_rejects``: quarantined answers of the last round;
* ``locations``: the registry, once it has been completed;
* ``meteo_pollution_data``: history, partitioned by ``run_bucket``.

Nothing that readers see is overwritten.  Results go to a new folder, and once
that is complete the catalog's table, or the partitions that changed, are pointed to it.  Whoever reads
meanwhile, and everyone after a stop half way, sees the old rows or the new ones, never a part.
Replaced folders stay until they are cleaned up with the checkpoint folder.

The root should be a shared folder (the cluster's checkpoint folder is used
when none is given), never a machine-local one.  Tables that outlive the session need
a catalog that does, and a namespace with a name.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.columns import utc_date

HISTORY = "meteo_pollution_data"
RUN_BUCKETS = 64


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def new_lake_root(spark: SparkSession, name: str = "lake") -> str:
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def run_bucket(run_id) -> F.Column:
    """History partition of a run; legacy rows without run go to bucket -1."""
    return F.when(run_id.isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(run_id), F.lit(RUN_BUCKETS))).cast("int")


def with_run_bucket(rows: DataFrame) -> DataFrame:
    """History rows in stored order, with their partition."""
    return rows.select(*schemas.HISTORY_COLUMNS, run_bucket(F.col("run_id")).alias("run_bucket"))


def clustered_for_write(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by the partition columns of a partitioned write.

    Without it every task writes one file per partition value it holds, so the
    file count grows with tasks times values.  The rebalance hint lets adaptive
    execution coalesce small groups and split a hot value over several tasks,
    so files stay near the advisory size whatever the skew.
    """
    return df.hint("rebalance", *cols)


class Lake:
    """Tables of one deployment, stored as parquet folders under `root`."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace or f"aerolake_{uuid.uuid4().hex[:8]}"

    # -- folders -------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def written(self, token: str, table: str) -> str:
        """Where `stage` puts a step's result."""
        return f"{self.root}/written/{token}/{table}"

    def _folder(self, path: str):
        """A path and its file system, as Spark's JVM sees them."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, table: str) -> bool:
        path, fs = self._folder(self.path(table))
        return self.spark.catalog.tableExists(self.name(table)) or fs.exists(path)

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    # -- namespace and tables -------------------------------------------------
    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION '{self.root}'")

    _DECLARED = {
        HISTORY: (schemas.HISTORY_DDL + ", run_bucket INT", "run_bucket"),
        "landing": (schemas.LANDING_DDL + ", fetch_date DATE", "feed, fetch_date"),
        "meteo": (schemas.METEO_DDL, None),
        "pollution": (schemas.POLLUTION_DDL, None),
        "weather_rejects": (schemas.REJECT_DDL, None),
        "pollution_rejects": (schemas.REJECT_DDL, None),
        "locations": (schemas.LOCATIONS_DDL, None),
        "dust_summaries": (schemas.DUST_SUMMARY_DDL, None),
        "registry_violations": (schemas.REGISTRY_VIOLATION_DDL, None),
        "value_violations": (schemas.VALUE_VIOLATION_DDL, None),
    }

    def _register(self, table: str, folder: str | None = None) -> None:
        """Make the table visible to SQL as namespace.table (an external parquet table)."""
        if self.spark.catalog.tableExists(self.name(table)):
            return
        ddl, parts = self._DECLARED[table]
        partitioned = f" PARTITIONED BY ({parts})" if parts else ""
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({ddl}) USING parquet{partitioned} LOCATION '{folder or self.path(table)}'")
        if parts:
            path, fs = self._folder(self.path(table))
            fs.mkdirs(path)
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def read(self, table: str, ddl: str) -> DataFrame:
        """The rows that a table has now, with the columns of `ddl` in order."""
        self._register(table)
        return self.spark.table(self.name(table)).select(*schemas.columns_of(ddl))

    def stage(self, token: str, table: str, df: DataFrame) -> DataFrame:
        """Write df to a new folder and return it read back (a lineage cut)."""
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.written(token, table))
        return self.spark.read.schema(df.schema).parquet(self.written(token, table))

    def publish(self, token: str, table: str) -> None:
        """Point a table to what `stage` has written under the same names."""
        folder = self.written(token, table)
        self._register(table, folder)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table with df, which may be read from it, and return it."""
        token = uuid.uuid4().hex[:12]
        self.stage(token, table, df)
        self.publish(token, table)
        return self.read(table, self._DECLARED[table][0])

    def discard(self, token: str, table: str) -> None:
        """Delete what `stage` has written, once nothing reads it any more."""
        path, fs = self._folder(self.written(token, table))
        fs.delete(path, True)

    # -- history ------------------------------------------------------------------
    def ensure_history(self) -> None:
        """Create the history table if absent; existing rows are kept."""
        self._register(HISTORY)

    def history(self) -> DataFrame:
        return self.read(HISTORY, schemas.HISTORY_DDL)

    def history_buckets(self, buckets: set[int]) -> DataFrame:
        """The rows of some partitions of history; the others are not read."""
        self._register(HISTORY)
        rows = self.spark.table(self.name(HISTORY)).where(F.col("run_bucket").isin(buckets))
        return rows.select(*schemas.HISTORY_COLUMNS)

    def seed_history(self, rows: DataFrame) -> None:
        """Load an existing history table (for example one written by earlier loads)."""
        self.replace_history(rows)

    def append_history(self, rows: DataFrame) -> None:
        self._register(HISTORY)
        clustered_for_write(with_run_bucket(rows), "run_bucket").write.insertInto(self.name(HISTORY))

    def replace_history(self, rows: DataFrame) -> None:
        """Replace all rows of the history table, which `rows` may be read from."""
        self._register(HISTORY)
        self.replace_history_buckets(rows, self._buckets())

    def replace_history_buckets(self, rows: DataFrame, buckets: set[int]) -> None:
        """Replace the history partitions `buckets`, which hold all of `rows`; the others are left alone.

        Each partition is switched to its new folder, or dropped if no rows are left for it.
        """
        folder = self.written(uuid.uuid4().hex[:12], HISTORY)
        clustered_for_write(with_run_bucket(rows), "run_bucket").write.partitionBy("run_bucket").parquet(folder)
        path, fs = self._folder(folder)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        new = {int(name.partition("=")[2]) for name in names if name.startswith("run_bucket=")}
        old, table = self._buckets(), self.name(HISTORY)
        for bucket in sorted(new):
            place = f"PARTITION (run_bucket = {bucket})"
            at = f"LOCATION '{folder}/run_bucket={bucket}'"
            self.spark.sql(f"ALTER TABLE {table} {place} SET {at}" if bucket in old else f"ALTER TABLE {table} ADD {place} {at}")
        for bucket in sorted((buckets & old) - new):
            self.spark.sql(f"ALTER TABLE {table} DROP PARTITION (run_bucket = {bucket})")
        self.spark.catalog.refreshTable(table)

    def _buckets(self) -> set[int]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(HISTORY)}").collect()
        return {int(r.partition.partition("=")[2]) for r in rows}

    # -- landing ----------------------------------------------------------------
    def land(self, feed_rows: DataFrame) -> None:
        """Append raw rows (feed first) that the landing table lacks.

        Exact repeats land once; landing the same input twice changes nothing.
        Only the landing dates present in the input are compared.
        """
        incoming = feed_rows.withColumn("fetch_date", utc_date(F.col("fetched_at")))
        token = uuid.uuid4().hex[:12]
        if self.exists("landing"):
            existing = self.spark.read.schema(schemas.LANDING_DDL + ", fetch_date DATE").parquet(self.path("landing"))
            dates = incoming.select("feed", "fetch_date").distinct()
            existing = existing.join(F.broadcast(dates), ["feed", "fetch_date"], "left_semi")
            # The days are few.  The subtraction also drops repeats, in the same shuffle.
            incoming = self.stage(token, "landing", incoming.subtract(existing.select(*incoming.columns)))
            incoming = clustered_for_write(incoming, "feed", "fetch_date")
        else:
            # Ranges keep repeats together and days apart, so one shuffle serves both distinct and the write.
            incoming = incoming.repartitionByRange("feed", "fetch_date", "run_id", "location_id").distinct()
        incoming.write.option("compression", "zstd").mode("append").partitionBy("feed", "fetch_date").parquet(self.path("landing"))
        self._register("landing")
        self.spark.sql(f"MSCK REPAIR TABLE {self.name('landing')}")
        self.spark.catalog.refreshTable(self.name("landing"))
        self.discard(token, "landing")

    def landing(self) -> DataFrame:
        return self.read("landing", schemas.LANDING_DDL)
