"""Maintenance of the history table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.plans.lake import Lake


def dedupe_rows(history: DataFrame) -> DataFrame:
    """One row per distinct content (all columns but id): the smallest id, with n_copies.

    NULL equals NULL in the grouping, so rows with missing values still match.
    """
    content = [c for c in schemas.HISTORY_COLUMNS if c != "id"]
    g = history.groupBy(*content).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies"))
    return g.select(*schemas.HISTORY_COLUMNS, "n_copies")


def dedupe_history(lake: Lake) -> DataFrame:
    """Replace the history table with its de-duplicated rows; return them with n_copies."""
    token = uuid.uuid4().hex[:12]
    cleaned = lake.stage(token, "deduped_history", dedupe_rows(lake.history()))
    lake.replace_history(cleaned.select(*schemas.HISTORY_COLUMNS))
    return cleaned
