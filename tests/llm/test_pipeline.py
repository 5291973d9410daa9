"""The corpus pipeline's stages on documents made up for the test, with columns named like the stages' own."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, score string, Hits string, removed string, items string, n_words string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def words(rng, n):
    return " ".join("".join(rng.choice("bdfgklmn") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents and the folder with the other tables: a toxic text, near and exact copies, a shared passage, benchmark text, odd rows."""
    rng = random.Random(3)
    passage, item = words(rng, 60) + ".", words(rng, 30)
    base = words(rng, 200)
    texts = {
        1: words(rng, 50), 2: "you are an idiot, you stupid idiot " + words(rng, 20), 3: base, 4: base + " more", 5: base,
        6: f"{words(rng, 20)}. {passage} {words(rng, 20)}", 7: f"{words(rng, 30)}. {passage} {words(rng, 30)}", 8: f"{words(rng, 20)} {item} {words(rng, 20)}",
        9: None, 10: "", 11: "a b",
    }
    rows = [(k, t, "s", "h", "r", "i", "w", len(t or "")) for k, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame(rows, DOCS), folder


@pytest.mark.parametrize("name, gone", [("toxicity", {2}), ("near copies", {4, 5}), ("repeated passages", {4, 5}), ("benchmark decontamination", {8})])
def test_stage_keeps_clean_rows_and_all_columns(spark, corpus, name, gone):
    docs, folder = corpus
    left = STAGES[name](spark, docs, folder)
    assert left.dtypes == docs.dtypes
    rows = {r.doc_id: r for r in left.collect()}
    before = {r.doc_id: r for r in docs.collect()}
    shortened = {7} if name == "repeated passages" else set()
    if name == "repeated passages":
        gone = gone - rows.keys()  # a copy may keep a few words of its own
        assert 5 in gone and rows[7].n_chars == len(rows[7].text) < before[7].n_chars - 300
        shortened |= {4} & rows.keys()
    assert rows.keys() == before.keys() - gone
    assert all(rows[k][:7] == before[k][:7] for k in rows.keys() - shortened)
    assert all(tuple(r)[2:7] == ("s", "h", "r", "i", "w") for r in rows.values())


def test_whole_pipeline_with_repeated_rows_and_without_any(spark, corpus):
    docs, folder = corpus
    docs.union(docs.where("doc_id = 1")).select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} >= {1, 3, 6, 7, 9, 10, 11}
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
