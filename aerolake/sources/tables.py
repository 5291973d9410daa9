"""Read the input tables of a data folder, checking declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake import schemas


class SchemaMismatch(ValueError):
    """Input columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def check_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Return df in declared column order, or raise SchemaMismatch; never coerces."""
    declared = StructType.fromDDL(ddl)
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    if actual != wanted:
        missing = sorted(set(wanted) - set(actual))
        extra = sorted(set(actual) - set(wanted))
        wrong = sorted(n for n in set(wanted) & set(actual) if wanted[n] != actual[n])
        raise SchemaMismatch(f"missing={missing} extra={extra} wrong_type={wrong}")
    return df.select(*[f.name for f in declared.fields])


def read_raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A raw answer feed ('weather' or 'pollution'), schema-checked."""
    if feed not in ("weather", "pollution"):
        raise ValueError(f"unknown feed {feed!r}")
    return check_schema(read_table(spark, data_dir, f"{feed}_responses"), schemas.RAW_DDL)


def both_feeds(weather_raw: DataFrame, pollution_raw: DataFrame) -> DataFrame:
    """Both raw feeds in one DataFrame with a leading feed column."""
    return weather_raw.select(F.lit("weather").alias("feed"), *schemas.RAW_COLUMNS).unionByName(
        pollution_raw.select(F.lit("pollution").alias("feed"), *schemas.RAW_COLUMNS)
    )
