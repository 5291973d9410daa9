"""Tell the language of texts with error-correcting output codes.

Every language gets a codeword of bits that differs from all others in many
places.  For each bit, a binary classifier over byte trigrams learns which half
of the languages a text belongs to.  A text's answers need not spell a codeword
exactly: the language whose codeword loses least, each bit weighted by how
reliable its classifier was, is chosen, and a close second marks the text as
ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.flat import small_batches, text_slices
from aerolake.shipping import ship_aerolake

BUCKETS = 1 << 13
#: Letters a-z and all non-ASCII bytes have numbers of their own; anything else parts words.
KIND = np.array([b - 96 if 97 <= b <= 122 else b - 100 if b >= 128 else 0 for b in range(256)], np.int32)
LETTER = re.compile(r"[^\W\d_]")  # and some other numbers, such as fractions
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bucket of the trigram around each byte, ends); -1 where no letter is in the middle."""
    for first, data, ends in text_slices(pc.utf8_lower(texts)):
        kind = KIND[data]
        before, after = np.concatenate([[0], kind[:-1]]), np.concatenate([kind[1:], [0]])
        if len(kind):
            inner = ends[1:-1]
            before[inner[inner < len(kind)]] = 0
            after[inner[inner > 0] - 1] = 0
        bucket = (before * 5281 + kind * 419 + after * 31) & (BUCKETS - 1)
        bucket[kind == 0] = -1
        yield first, bucket, ends


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each class.

    Up to five classes take every way to split them; more take the random
    code, of many tried, whose nearest two rows lie farthest apart.
    """
    if classes <= 5:
        splits = np.arange(1, max(2, 1 << (classes - 1)))
        return np.where(splits >> np.arange(classes)[:, None] & 1, 1, -1)
    bits, random = int(np.ceil(10 * np.log2(classes))), np.random.default_rng(seed)
    tried = (np.where(random.random((classes, bits)) < 0.5, -1, 1) for _ in range(200))
    return max(tried, key=lambda c: -np.max(c @ c.T - bits * 2 * np.eye(classes)))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # buckets x bits
    bias: np.ndarray  # bits
    trust: np.ndarray  # bits

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the language, its share of belief, and whether the second comes close."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.code) @ self.trust
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        best = belief.argmax(axis=1)
        ordered = np.sort(belief, axis=1)
        second = ordered[:, -2] if len(self.languages) > 1 else np.zeros(len(best))
        return best, ordered[:, -1], second > ordered[:, -1] / 2


def train(labelled: DataFrame, sample_rows: int = 2000, rounds: int = 200) -> LanguageModel:
    """Learn from `text, lang`; rows without text or language are passed over.

    Every language gives equally many different texts, those with the smallest
    hashes, or all if it has fewer.  About `sample_rows` texts, or one of each
    language if those are more, reach the driver as trigram counts.  That bound
    is all that keeps the fit small; neither copies nor partitioning change the choice.
    """
    spark = labelled.sparkSession
    ship_aerolake(spark)
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where("text is not null and lang is not null")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1), np.float32), np.zeros(1), np.ones(1))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    least = rows.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= max(1, sample_rows // len(languages)))
    chosen = rows.join(F.broadcast(least.select("lang", "hash")), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for _, bucket, ends in trigrams(batch.column("text")):
                found += [np.unique(x[x >= 0], return_counts=True) for x in np.split(bucket, ends[1:-1])]
            lists = [pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), *lists], ["lang", "bucket", "n"])

    counts = chosen.mapInArrow(counted, "lang string, bucket array<long>, n array<long>")
    sample = sorted((r for r in counts.toLocalIterator() if r["bucket"]), key=lambda r: (r["lang"], r["bucket"], r["n"]))
    number = {lang: k for k, lang in enumerate(languages)}
    return fit(languages, [number[r["lang"]] for r in sample], [(r["bucket"], r["n"]) for r in sample], rounds)


def fit(languages: list[str], lang: list[int], grams: list[tuple[list[int], list[int]]], rounds: int) -> LanguageModel:
    """One logistic classifier for each bit, all by the same gradient steps."""
    code = codewords(len(languages))
    bits = code.shape[1]
    weights, bias = np.zeros((BUCKETS, bits)), np.zeros(bits)
    if not grams:
        return LanguageModel(languages, code, weights.astype(np.float32), bias, np.ones(bits))
    row = np.repeat(np.arange(len(grams)), [len(b) for b, _ in grams])
    bucket = np.concatenate([b for b, _ in grams])
    share = np.concatenate([np.array(n) / sum(n) for _, n in grams])
    table = np.zeros((len(grams), BUCKETS), np.float32)
    table[row, bucket] = share
    aim = code[lang]
    size = 30 / np.maximum(1e-3, np.sqrt((table**2).sum(axis=0)))[:, None]  # rare trigrams take larger steps
    for k in range(rounds):
        error = aim / (1 + np.exp(aim * (table @ weights + bias)))
        step = table.T @ error / len(grams) - 1e-6 * weights
        weights += size * step
        bias += error.mean(axis=0)
    right = ((table @ weights + bias) * aim > 0).mean(axis=0)
    return LanguageModel(languages, code, weights.astype(np.float32), bias, np.clip(2 * right - 1, 0.05, 1))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to rows that have a `text`.

    A text that is null or has no letters is `und` with score 0, as is every
    text if nothing was learned.  Whole texts count, whatever their length.
    Columns with one of the new names, in capitals or not, are replaced.
    """
    spark = docs.sparkSession
    ship_aerolake(spark)
    shared = spark.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "ambiguous")]
    schema = docs.select(*own).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = np.vstack([known.weights, np.zeros((1, known.weights.shape[1]), np.float32)])  # row -1: no trigram
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in small_batches(batches):
            margins, seen = np.zeros((len(batch), table.shape[1])), np.zeros(len(batch))
            for first, bucket, ends in trigrams(batch.column("text")):
                full = np.flatnonzero(np.diff(ends))
                if len(full):
                    margins[first + full] = np.add.reduceat(table[bucket], ends[full], axis=0, dtype=np.float64)
                    seen[first + full] = np.add.reduceat(bucket >= 0, ends[full], dtype=np.int64)
            letters = np.array([has_letter(t or "") for t in batch.column("text").to_pylist()], bool) & (len(known.languages) > 0)
            best, score, close = np.full(len(batch), len(names) - 1), np.zeros(len(batch)), np.zeros(len(batch), bool)
            if letters.any():
                best[letters], score[letters], close[letters] = known.decode(margins[letters] / np.maximum(1, seen[letters])[:, None] + known.bias)
            more = [pa.array(names[best], pa.string()), pa.array(score), pa.array(close)]
            yield pa.RecordBatch.from_arrays([*batch.select(own).columns, *more], [*own, "lang_pred", "score", "ambiguous"])

    return docs.select(*own).mapInArrow(judge, schema)
