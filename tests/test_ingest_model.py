"""Staging, rejects and the join checked against the brute-force Python model."""

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import ingest


def _raw_dicts(df):
    return [r.asDict() for r in df.withColumn("fetched_at", F.unix_micros("fetched_at")).collect()]


def _spark_rows(df, ts_cols):
    return [r.asDict() for r in df.withColumns({c: F.unix_seconds(c) for c in ts_cols}).collect()]


@pytest.mark.parametrize("feed", ["weather", "pollution"])
def test_answer_with_text_behind_it_is_malformed(spark, feed):
    """An answer cut into the next one, as a broken proxy would leave it; made up for the test."""
    body = '{"coord":{"lon":1.5,"lat":2.5}}'
    rows = [(k, 1, 1, None, None, None, 200, b, None) for k, b in enumerate((body, body + " ", body + body, body + " trailing"))]
    parsed = ingest.parse_answers(spark.createDataFrame(rows, schemas.RAW_DDL), feed)
    assert [r.reason for r in parsed.orderBy("run_id").collect()] == [None, None, "malformed", "malformed"]
