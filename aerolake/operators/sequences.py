"""Ordered per-site computations that stay balanced when one site is hot.

A window partitioned by site alone would send every observation of a busy
site to one task.  The helpers here partition by site *and* a time bucket, and
bridge bucket edges through small per-(site, bucket) summaries, whose number is
bounded by sites times buckets in the span, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SITE = ["lat_key", "lon_key"]
BUCKET_SECONDS = 3600


def bucket_of(ts: Column, seconds: int = BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("bigint")


def previous_in_order(df: DataFrame, order: list[str], carry: list[str], time_col: str,
                      keys: list[str] = SITE, prefix: str = "prev_") -> DataFrame:
    """Add prefix+carry columns from the row just before each row, per `keys`, in `order`.

    `order` must start with `time_col` and make rows of a key totally ordered.
    """
    b = "_bucket"
    df = df.withColumn(b, bucket_of(F.col(time_col)))
    ordkey = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in carry])
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    with_lag = df.withColumn("_prev_in", F.lag(payload).over(w_in)).withColumn(
        "_first_in_bucket", F.row_number().over(w_in) == 1)
    # last row of every (key, bucket), then the closest earlier non-empty bucket
    last_per_bucket = df.groupBy(*keys, b).agg(F.max_by(payload, ordkey).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy(b)
    bridge = last_per_bucket.select(*keys, b, F.lag("_last").over(w_b).alias("_prev_bucket_last"))
    joined = with_lag.join(bridge, on=[*keys, b], how="left")
    prev = F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_last")).otherwise(F.col("_prev_in"))
    out = joined.withColumn("_prev", prev)
    return out.select(*df.columns, *[F.col(f"_prev.{c}").alias(prefix + c) for c in carry]).drop(b)


def greatest_before(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the greatest `value` of the rows of a key that come earlier, NULL where none has one.

    `bucket` numbers ranges of rows in their order; only one row for each range is ordered by `keys` as a whole.
    The keys must not be NULL.
    """
    earlier = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges_before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    tops = df.groupBy(*keys, bucket).agg(F.max(value).alias("_top"))
    carried = tops.select(*keys, bucket, F.max("_top").over(ranges_before).alias("_carried"))
    inside = df.withColumn("_inside", F.max(value).over(earlier))
    return inside.join(carried, [*keys, bucket]).select(*df.columns, F.greatest("_inside", "_carried").alias(name))
