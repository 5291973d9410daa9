"""Turn raw documents into training sequences.

Toxic documents go, one document of each group of near copies stays, passages
that documents still share are cut from all but the first, documents that hold
benchmark text go, and the rest is packed into sequences.  Each stage is
written and read again before the next, so a stage that fails can be repeated
by itself and no stage recomputes an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import contamination, jobs, packing, repeated_passages, similar_texts, toxicity
from aerolake.storage import stored


def keeping_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `work` leaves of docs, with all their columns: only doc_id and text go by names that it knows."""
    aside = {c: f"_column_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    left = work(docs.withColumnsRenamed(aside))
    return left.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; null and empty texts do."""
    model = jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels"))
    return keeping_columns(docs, lambda d: toxicity.score(d, model).where(F.col("score") < jobs.TOXIC_FROM))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; those without an id stay."""
    groups = similar_texts.similar_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages that an earlier one has; documents of which nothing is left go.

    Null texts and those that were empty before stay.  `n_chars` follows the text where there is such a column.
    """
    kept = keeping_columns(docs, lambda d: repeated_passages.without_repeats(d).where("size(removed) = 0 or trim(text) <> ''"))
    lengths = {c: F.length("text").cast(t) for c, t in docs.dtypes if c == "n_chars"}
    return kept.withColumns(lengths) if lengths else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no run of benchmark words occurs; null and empty texts hold none."""
    return keeping_columns(docs, lambda d: contamination.clean_documents(d, jobs.read(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each remaining document goes in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
