"""Corpus jobs over a folder of parquet tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import contamination, language, mixing, packing, repeated_bytes, repeated_passages, similar_texts, token_files, toxicity, url_rules, vector_clusters
from aerolake.storage import new_path

#: Host, path and verdict of the crawl's standing rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read(spark, data_dir, "documents")))


def documents_in_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents read back from them."""
    path = new_path(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, word for word, and from which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.benchmark_hits(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every crawled page, and the rule that decided."""
    rule = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rule)))
    return url_rules.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the texts outside the held-out quarter."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))).select("text", "lang"))
    judged = language.predict(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


#: Scores from here on mark a text as toxic.
TOXIC_FROM = 0.3


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the held-out quarter."""
    return toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    judged = toxicity.score(docs, toxicity_model(docs, read(spark, data_dir, "labels")))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "hits")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_texts.similar_groups(read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the passages that an earlier one has already."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    kept = repeated_passages.without_repeats(docs)
    return kept.select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur elsewhere."""
    return repeated_bytes.cut_repeated_bytes(read(spark, data_dir, "documents")).drop("spans", "kept")


def source_weights(names: list[str | None]) -> list[int]:
    """Sources weigh 5, 2 and 1 in turn."""
    return [(5, 2, 1)[k % 3] for k in range(len(names))]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, repeats counted."""
    documents, mixed = mixing.mix(read(spark, data_dir, "documents"), source_weights)
    return mixing.words_taken(documents, mixed).select("doc_id", "size", "source_size", "target", "taken", "source")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, and how tight the clusters are."""
    return vector_clusters.cluster_vectors(read(spark, data_dir, "embeddings"), seed=3)
