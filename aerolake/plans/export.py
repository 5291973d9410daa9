"""Export joined history as files partitioned by UTC observation date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.columns import utc_date
from aerolake.plans.lake import clustered_for_write


def export_by_day(history: DataFrame, target: str) -> None:
    """Write history under target/obs_date=.../, replacing only the dates it covers.

    Dynamic partition overwrite leaves partitions of other dates untouched, so
    re-exporting the same rows gives the same folder.  Rows with a NULL
    dt_meteo go to the default NULL partition.
    """
    out = history.select(*schemas.HISTORY_COLUMNS, utc_date(F.col("dt_meteo")).alias("obs_date"))
    (clustered_for_write(out, "obs_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("obs_date")
        .parquet(target))
