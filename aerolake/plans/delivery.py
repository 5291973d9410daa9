"""Deliver history to a store that belongs to others, in any format that Spark can append to and read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake import schemas

DELIVERED = [c for c in schemas.HISTORY_COLUMNS if c != "run_id"]


def plain_decimal(value: Column) -> Column:
    """A number as text without exponent: the fewest decimals, one at least, that read back as the same number."""
    tries = [value.cast(f"decimal(38,{places})") for places in range(1, 31)]
    return F.coalesce(*[F.when(t.cast("double") == value, t.cast("string")) for t in tries], value.cast("string"))


def delivered_layout(history: DataFrame) -> DataFrame:
    """History in the store's layout: coordinates as text, and no run."""
    return history.select(*DELIVERED).withColumns({c: plain_decimal(F.col(c)) for c in ("lon", "lat")})


def deliver(history: DataFrame, fmt: str, options: dict[str, str]) -> DataFrame:
    """Append the rows whose id the store lacks, and return the store.

    `options` say where the store is and how it is written.  What it has stays as it is, so a delivery can be repeated,
    also after one that stopped half way.
    """
    spark, rows = history.sparkSession, delivered_layout(history)
    append = lambda df: df.write.format(fmt).options(**options).mode("append").save()
    append(spark.createDataFrame([], rows.schema))  # makes a store that isn't there yet
    reader = spark.read.format(fmt).options(**options)
    store = lambda: (reader if fmt == "jdbc" else reader.schema(StructType(rows.schema.fields))).load().select(*DELIVERED)
    append(rows.join(store().select("id"), "id", "left_anti").select(*DELIVERED))
    return store()
