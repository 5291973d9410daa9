"""Compare the stored history with what the raw answers give now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators.combine import JOIN_KEYS, with_keys

COMPARED = [c for c in schemas.HISTORY_COLUMNS if c != "id"]


def reconcile_history(current: DataFrame, history: DataFrame) -> DataFrame:
    """Runs and sites on which the two disagree, and how: missing, orphan or changed.

    `current` has one row for each run and site, history may hold several.  Equal copies are counted first.  Each
    different row is then compared column by column, NULL being equal to NULL, and one flag for each column is kept, so no list of
    a site's rows is ever built.  Rows of history without a run are left out.
    """
    stored = with_keys(history.where(F.col("run_id").isNotNull()).select(*COMPARED))
    stored = stored.groupBy(*JOIN_KEYS, *[F.col(c).alias(f"old_{c}") for c in COMPARED]).agg(F.count("*").alias("copies"))
    now = with_keys(current).select(*JOIN_KEYS, *[F.col(c).alias(f"new_{c}") for c in COMPARED], F.lit(True).alias("given"))
    both = stored.join(now, JOIN_KEYS, "full")
    differs = {c: F.bool_or(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))) for c in COMPARED}
    found = both.groupBy(*JOIN_KEYS).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("n_history"),
        F.bool_or("given").alias("given"),
        F.filter(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()]), lambda c: c.isNotNull()).alias("changed"),
    )
    status = (
        F.when(F.col("n_history") == 0, "missing")
        .when(F.col("given").isNull(), "orphan")
        .when(F.size("changed") > 0, "changed")
    )
    found = found.withColumn("status", status).where(F.col("status").isNotNull())
    return found.select(*JOIN_KEYS, "status", "n_history", F.when(F.col("status") == "changed", F.col("changed")).alias("changed_columns"))
