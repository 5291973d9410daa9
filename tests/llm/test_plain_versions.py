"""Corpus operators against plain Python versions and on held-out rows; short texts are made up for the tests."""

import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake.llm import contamination, jobs, language, toxicity, url_rules


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_words", [500_000, 60])
def test_benchmark_hits_are_those_of_all_windows(spark, block_words):
    """Few different words, so that windows overlap, repeat within an item and belong to several."""
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choices(["a", "B", "é1", "2", "x-y"], weights=[6, 2, 1, 1, 1], k=n))
    items = [(k, text(n)) for k, n in enumerate([1, 2, 3, 4, 5, 7, 9, 80, 200])] + [(9, None), (10, " .,"), (None, "b b")]
    docs = [(k, text(rng.randrange(40))) for k in range(60)] + [(60, None), (61, ""), (61, items[7][1])]
    windows = defaultdict(set)
    for name, item in items:
        words = item_words(item)
        for k in range(max(1, len(words) - 4 + 1) if words else 0):
            windows[tuple(words[k : k + 4])].add("" if name is None else str(name))
    want = []
    for k, doc in docs:
        words, hit, names = item_words(doc), set(), set()
        for n in range(1, 5):
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at : at + n])):
                    hit |= set(range(at, at + n))
                    names |= found
        want.append((k, len(words), len(hit), sorted(names), "mine"))
    docs = spark.createDataFrame([(*d, "mine", "gone") for d in docs], "doc_id long, text string, size string, Spans string")
    found = contamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"), 4, block_words)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r["size"]) for r in found.collect()) == sorted(want)
    assert all(sum(s.length for s in r.spans) == r.n_hit for r in found.collect())


def test_url_rules_by_trying_every_rule(spark):
    rng = random.Random(3)
    hosts = ["com", "a.com", "b.a.com", "ba.com", "a.com.net", "net", "a"]
    paths = ["/", "/x/", "/x/y", "/x", ""]
    rules = {(rng.choice(hosts), rng.choice(paths[:4])): rng.choice(["allow", "block"]) for _ in range(12)}
    urls = [f"http://{rng.choice(['', 'www.'])}{rng.choice(hosts).title()}{rng.choice(paths)}{rng.choice(['', 'z', '?/x/', '#/x/'])}" for _ in range(300)]
    want = []
    for url in urls:
        host, path = re.fullmatch(r"http://([^/?#]*)([^?#]*).*", url).groups()
        host = host.lower()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
        want.append((host, path, best and best[0] + best[1], rules.get(best, None)))
    table = spark.createDataFrame([(*r, v) for r, v in rules.items()], "host string, path string, verdict string")
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "k int, url string"), table).orderBy("k").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [w[:3] for w in want]
    assert all(r.verdict == w[3] for r, w in zip(found, want, strict=True) if w[3])


def test_languages_learn_from_few_texts_however_many_copies(spark):
    """One language is a single text in a thousand copies, another has one row."""
    rows = [("der die und das ein", "bb")] * 1000 + [(f"the of and {w} in", "aa") for w in ("to", "it", "is", "on")] + [("les des une est pour", "cc")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language.train(labelled, sample_rows=3)
    assert model.languages == ["aa", "bb", "cc"]
    asked = spark.createDataFrame([("die das und",), ("of the and",), ("des les une",), ("½ ² 12",), ("½ das und",)], "text string").withColumn("Score", F.lit("old"))
    assert [r.lang_pred for r in language.predict(asked, model).collect()] == ["bb", "aa", "cc", "und", "bb"]
    again = language.train(labelled.repartition(7), sample_rows=3)
    assert (again.weights == model.weights).all()


def test_held_out_languages(spark, small_dir):
    found = jobs.document_languages(spark, small_dir)
    known = jobs.read(spark, small_dir, "documents").where("lang is not null and text is not null").select("doc_id", "lang")
    right, n = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.9
    assert [t for _, t in found.dtypes[:4]] == ["bigint", "boolean", "string", "double"]


def test_held_out_toxicity(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    found = jobs.document_toxicity(spark, data_dir).where("held_out")
    labels = jobs.read(spark, data_dir, "labels").select("doc_id", "toxic")
    table = {(r.toxic, r.predicted): r["count"] for r in found.join(labels, "doc_id").where("toxic is not null").groupBy(F.col("toxic").cast("int").alias("toxic"), "predicted").count().collect()}
    hit, missed, wrong = (table.get(k, 0) for k in ((1, 1), (1, 0), (0, 1)))
    assert hit > 20 and hit / (hit + missed) > 0.8 and hit / (hit + wrong) > 0.8


def test_copies_with_different_labels_count_once(spark):
    """The word is made up for the test; each text has copies of which most are toxic, or none."""
    docs = [(10 * k + c, f"{'zorgle' if k % 2 else 'garden'} number {'abcdefghijklmnopqrstuvwxyz'[k]}") for k in range(26) for c in range(3)]
    labels = [(i, int(i // 10 % 2 and i % 10 > 0)) for i, _ in docs]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    models = [toxicity.train(docs.repartition(n), labels) for n in (1, 5)]
    assert models[0].weights == models[1].weights and any("zorgle".startswith(t.rstrip("*")) for t in models[0].weights)
    assert not any("garden".startswith(t.rstrip("*")) for t in models[0].weights)
