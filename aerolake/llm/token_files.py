"""Token files: all documents' ids in ascending document order, compressed and checksummed.

Documents are range-partitioned by id, so each output file holds a range of
them, and every file is a run of segments (see `id_codec`).  Segments are
stored as binary values of a parquet table: Spark's writer commits them, so a
lost executor leaves no half-written file, and any file system Spark knows
will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm import id_codec
from aerolake.shipping import ship_aerolake
from aerolake.llm.token_ids import SharedTokenizer

SEGMENTS = "file int, segment int, n_ids long, payload binary"
#: Ids gathered before a segment is written: memory per task is a small multiple of it.
SEGMENT_IDS = 4 << 20


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Tokenize `doc_id, text`, end each document with `end_id`, and write the files to a new folder.

    A null or empty text is the end id alone.  Rows with the same doc_id stay
    next to each other; rows with a null doc_id have no place in the order and
    are left out.
    """
    ship_aerolake(docs.sparkSession)
    shared = SharedTokenizer(docs.sparkSession, tokenizer)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, file, number = shared.encoder(), TaskContext.get().partitionId(), 0
        names: list[int] = []
        texts: list[bytes] = []
        size = 0

        def written() -> pd.DataFrame:
            lengths = np.array([len(x) // 4 for x in texts], np.int64)
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = (file, number, len(ids), id_codec.encode(np.array(names, np.int64), lengths, ids))
            return pd.DataFrame([row], columns=["file", "segment", "n_ids", "payload"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(doc_id)
                texts.append(encoder.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield written()
                    names, texts, size, number = [], [], 0, number + 1
        if names:
            yield written()

    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(segments, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids.

    `start` counts the ids of all documents before it.  Only segment sizes,
    not payloads, are read to work that out.
    """
    ship_aerolake(spark)
    stored = spark.read.schema(SEGMENTS).parquet(path)
    files = stored.groupBy("file").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.select("file", "segment", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("segment_start"))
        .join(files, "file")
        .select("file", "segment", (F.col("file_start") + F.col("segment_start")).alias("before"))
    )
    columns = "file int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                doc_ids, lengths, ids = id_codec.decode(row.payload)
                ends, raw = np.cumsum(lengths), ids.astype("<u4").tobytes()
                begins = ends - lengths
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                out = pd.DataFrame({"file": row.file, "segment": row.segment, "doc_id": doc_ids, "at": begins, "n_tokens": lengths, "ids_crc32": sums})
                if with_ids:
                    out["ids"] = [ids[a:b].astype(np.int64) for a, b in zip(begins, ends, strict=True)]
                yield out

    decoded = stored.select("file", "segment", "payload").mapInPandas(documents, columns)
    more = ["ids"] if with_ids else []
    return decoded.join(starts, ["file", "segment"]).select("doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *more)
