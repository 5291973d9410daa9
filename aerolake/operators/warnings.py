"""Periods under an official weather warning, joined from the warnings that single answers repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.payload import STRICT, bind, last_value, members, parse_object
from aerolake.operators import ingest
from aerolake.operators.sequences import SITE, bucket_of, greatest_before

#: First and last second of the years 1 to 9999.
INSTANTS = (-62_135_596_800, 253_402_300_799)
WEEK = 7 * 86_400


def _alerts(body: Column) -> Column:
    """JSON texts of the entries of a body's top-level array `alerts` (the last one of that name)."""
    value = F.get(F.reverse(F.filter(parse_object(body), lambda m: m["key"] == "alerts=")), F.lit(0))["value"]
    return F.transform(F.array(value), lambda v: F.when(v.startswith("[") & ~v.endswith("="), F.from_json(v, "array<string>", STRICT)))[0]


def warnings(raw: DataFrame) -> DataFrame:
    """One row per warning of each accepted answer: site, event, start_s, end_s and `answer`, its raw row's digest."""
    # A key can only be spelled differently with escapes, so answers without either need no parsing.
    rows = raw.where(F.col("body").contains("alerts") | F.col("body").contains("\\u"))
    rows = ingest.accepted(ingest.parse_answers(rows, "weather"))
    whole_row = F.struct(*[F.unix_micros(c).alias(c) if c == "fetched_at" else F.col(c) for c in schemas.RAW_COLUMNS])
    rows = rows.select(*SITE, F.md5(F.to_json(whole_row).cast("binary")).alias("answer"), F.explode(_alerts(F.col("body"))).alias("entry"))
    rows = rows.select(*SITE, "answer", F.explode(F.array(F.reverse(members("entry")))).alias("entry"))
    field = lambda name: last_value(F.col("entry.key"), F.col("entry.value"), name)
    start, end = (F.when(fits, bound) for bound, fits in (bind(field(n), "whole", "bigint") for n in ("start", "end")))
    found = rows.select(*SITE, "answer", bind(field("event"), "text", "string")[0].alias("event"), start.alias("start_s"), end.alias("end_s"))
    return found.where(F.col("start_s").between(INSTANTS[0], F.col("end_s")) & (F.col("end_s") <= INSTANTS[1])).distinct()


def warning_periods(found: DataFrame) -> DataFrame:
    """Join warnings of one site and event that overlap or touch, directly or through others.

    Warnings are ordered within weeks; what reaches over from earlier weeks is one number for each.  So a site
    with very many warnings is worked on by many tasks, and equal warnings are counted before they are ordered.
    """
    # An answer counts once in a period.  It is left out where its own previous warning lies in the same one.
    of_answer = Window.partitionBy("answer", "event", *SITE).orderBy("start_s", "end_s")
    found = found.withColumns({"before_s": F.lag("start_s").over(of_answer), "named": F.col("event").isNotNull(), "event": F.coalesce("event", F.lit(""))})
    keys = [*SITE, "named", "event"]
    spans = found.groupBy(*keys, "start_s", "end_s", "before_s").agg(F.count("*").alias("n"))
    spans = spans.withColumn("week", bucket_of(F.timestamp_seconds("start_s"), WEEK))
    order = ["start_s", "end_s", "before_s"]
    spans = greatest_before(spans, keys, "week", order, "end_s", "reach")
    opens = F.when(F.col("reach").isNull() | (F.col("start_s") > F.col("reach")), F.col("start_s"))
    spans = greatest_before(spans.withColumn("opens", opens), keys, "week", order, "opens", "opened")
    spans = spans.withColumn("period", F.coalesce("opens", "opened"))
    new = F.col("before_s").isNull() | (F.col("before_s") < F.col("period"))
    periods = spans.groupBy(*keys, "period").agg(F.max("end_s").alias("end_s"), F.sum(F.when(new, F.col("n")).otherwise(0)).alias("n_answers"))
    return periods.select(
        *SITE,
        F.when(F.col("named"), F.col("event")).alias("event"),
        F.timestamp_seconds("period").alias("start_at"),
        F.timestamp_seconds("end_s").alias("end_at"),
        "n_answers",
    )
