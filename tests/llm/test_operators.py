"""The corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm import contamination, id_codec, language, packing, repeated_bytes, repeated_passages, shared_runs, similar_texts, spot_signatures, token_files, toxicity, url_rules
from aerolake.llm.token_ids import IdEncoder, default_tokenizer
from aerolake.storage import new_path

DOCS = "doc_id long, text string, size string, digest string"  # the last two names clash with inner ones


def words(rng, n):
    return [f"{rng.choice('bcdfgklmn')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, one-word, empty, null and long texts."""
    rng = random.Random(5)
    base = [" ".join(words(rng, n)) for n in (300, 300, 120, 40, 12, 3, 1)]
    near = base[0].split()
    near[100] = "Edited"
    shared = " ".join(words(rng, 90)) + "."
    return [*base, base[1], base[1].upper(), " ".join(near), f"Own start. {shared} Own end", f"Other. {shared}", "", None, " \t\n", "ab " * 700, "é" * 500, "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "a", "b") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_ids_equal_the_tokenizer():
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = IdEncoder(f.read())
    odd = ["It's a test, isn't it?!", "a\x1cb c", "x<|endoftext|>y", "É́ ΑΣ Σς", "12½ ²³ ...", "ÀÉ ñ ß\xa0µ*. a**b", "", None, "can't.\nWON'T,"]
    for text in odd:
        want = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
@pytest.mark.parametrize("kinds", [1, 300, 49_000])
def test_codec_round_trip(n, kinds):
    ids = np.random.default_rng(n).integers(0, kinds, n).astype("<u4")
    segment = id_codec.encode(np.array([7, 9]), np.array([n, 0]), ids)
    doc_ids, lengths, back = id_codec.decode(segment)
    assert (doc_ids.tolist(), lengths.tolist(), back.tolist()) == ([7, 9], [n, 0], ids.tolist())
    if n > 1000 and kinds > 1:
        with pytest.raises(id_codec.Damaged):
            id_codec.decode(segment[:-40] + bytes(40))


def test_a_damaged_block_leaves_the_others_readable():
    ids = np.random.default_rng(3).geometric(0.01, 5000).astype("<u4")
    segment = id_codec.encode(np.array([1]), np.array([5000]), ids)
    broken = segment[:-500] + bytes([segment[-500] ^ 255]) + segment[-499:]
    blocks = id_codec.read_blocks(broken)[2]
    assert blocks[4] is None and np.concatenate([blocks[k] for k in range(4)]).tolist() == ids[:4096].tolist()
    assert {k: b.tolist() for k, b in id_codec.read_blocks(segment, [3, 1])[2].items()} == {k: ids[1024 * k : 1024 * (k + 1)].tolist() for k in (3, 1)}
    with pytest.raises(id_codec.Damaged):
        id_codec.decode(broken)


def test_shares_follow_each_blocks_own_frequencies():
    """Blocks of rare ids only cost less than the segment's frequencies would give them."""
    rng = np.random.default_rng(4)
    ids = np.concatenate([rng.integers(0, 16, 200 * 1024), rng.integers(16, 4112, 4 * 1024)]).astype("<u4")
    mixed = rng.permutation(ids)
    size = [len(id_codec.encode(np.array([1]), np.array([len(x)]), x)) for x in (ids, mixed)]
    assert size[0] < 0.97 * size[1]
    assert id_codec.decode(id_codec.encode(np.array([1]), np.array([len(ids)]), ids))[2].tolist() == ids.tolist()


def test_token_files(spark, docs, none, texts):
    path = new_path(spark, "token-files")
    token_files.write_token_files(docs, path)
    rows = token_files.read_token_files(spark, path, with_ids=True).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for r, text in zip(rows, texts, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert r.ids == want and r.n_tokens == len(want) and r.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
    path = new_path(spark, "token-files")
    token_files.write_token_files(none, path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing(docs, none):
    rows = packing.pack(packing.token_pieces(docs, size=64), size=64).collect()
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 64 and len(fill) <= -(-sum(fill.values()) // 64) + 1
    assert packing.pack(packing.token_pieces(none)).count() == 0


def test_similar_groups(docs, none, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    want = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    want[a] = want[b] = min(want[a], want[b])
    rows = similar_texts.similar_groups(docs).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), w) for s, w in zip(sets, want, strict=True)]
    assert similar_texts.similar_groups(none).count() == 0


@pytest.mark.parametrize("small_group", [1, 64])
def test_similar_groups_of_edited_copies(spark, monkeypatch, small_group):
    """Copies of one text, edited and cut so much that many are like each other but not like the original."""
    monkeypatch.setattr(similar_texts, "SMALL_GROUP", small_group)
    rng = random.Random(3)
    base, rows = words(rng, 60), []
    for _ in range(150):
        start, own = rng.choice((0, 0, 0, 10, 15, 20)), list(base)
        for _ in range(rng.randrange(5)):
            own[rng.randrange(60)] = rng.choice("abcdef")
        rows.append(own[start : 60 - rng.choice((0, 0, 5, 20))])
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in rows]
    want, before = list(range(len(rows))), None
    while want != before:
        before = list(want)
        for a, x in enumerate(sets):
            for b in range(a):
                if 100 * len(x & sets[b]) >= 75 * len(x | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(rows)], "doc_id long, text string")
    found = similar_texts.similar_groups(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == want and 5 < len(set(want)) < 100


def test_repeated_bytes(docs, none, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    rows = repeated_bytes.cut_repeated_bytes(docs).orderBy("doc_id").collect()
    for d, r in zip(data, rows, strict=True):
        gone = {b for k in range(len(d) - 399) if seen[d[k : k + 400]] > 1 for b in range(k, k + 400)}
        kept = bytes(x for k, x in enumerate(d) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(d), len(gone), hashlib.sha256(kept).hexdigest())
    assert repeated_bytes.cut_repeated_bytes(none).count() == 0


def test_repeated_passages(docs, none, texts):
    rows = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    assert len(rows) == len(texts) and rows[13].text is None
    assert rows[10].text == texts[10] and len(rows[11].text) < 20  # the first copy of a passage stays
    assert rows[7].text == "" and rows[1].text == texts[1]
    assert repeated_passages.without_repeats(none).count() == 0


def test_passages_shared_inside_sentences(spark):
    """A passage without marks, one with marks and one of short sentences, each amid other words."""
    rng = random.Random(8)
    plain, marked = " ".join(words(rng, 40)), f"{' '.join(words(rng, 15))}. É {' '.join(words(rng, 12))}. {' '.join(words(rng, 15))}"
    short = " ".join(f"{' '.join(words(rng, n))}." for n in (3, 2, 4, 1, 2))
    rows, want = [], []
    for k, passage in enumerate((plain, marked, short) * 3):
        before, after = " ".join(words(rng, 5 + k)), " ".join(words(rng, 6))
        before += f". {words(rng, 1)[0]} no. " if passage == short else " "
        rows.append((k, f"{before}{passage} {after}"))
        want.append(rows[-1][1] if k < 3 else f"{before}{after}")
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == want
    assert all(len(r.removed) == (k > 2) for k, r in enumerate(found))


def test_shared_runs_are_those_of_equal_windows(spark):
    rng = random.Random(4)
    pool = [words(rng, 60) for _ in range(4)]
    rows = []
    for k in range(40):
        parts = [p[a : a + rng.randrange(5, 50)] for p in rng.choices(pool, k=3) for a in [rng.randrange(30)]]
        rows.append([w for p in parts for w in [*p, *words(rng, rng.randrange(3))]] if k % 8 else words(rng, 3) * 20)
    first, want = {}, set()
    for k, text in enumerate(rows):
        for at in range(len(text) - 11):
            doc, low = first.setdefault(tuple(text[at : at + 12]), (k, at))
            if k > doc or at - low >= 12:
                want |= {(k, w) for w in range(at, at + 12)}
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(rows)], "doc_id long, text string")
    found = shared_runs.repeated_runs(docs, 12).collect()
    assert {(r.doc_id, w) for r in found for w in range(r.low, r.high + 1)} == want


def test_contamination(spark, docs, none, texts):
    items = [(1, " ".join(texts[0].split()[20:45])), (2, texts[5]), (3, ""), (4, None), (None, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one = {r.doc_id: r for r in contamination.benchmark_hits(docs, benchmark).collect()}
    blocks = {r.doc_id: r for r in contamination.benchmark_hits(docs, benchmark, block_words=10).collect()}
    assert one == blocks
    assert (one[0].n_hit, one[0].items, one[0].spans[0].start) == (25, ["1"], 20)
    assert (one[5].n_hit, one[5].items) == (3, ["", "2"]) and one[13].n_words == 0 and one[2].n_hit == 0
    assert contamination.clean_documents(none, benchmark).count() == 0


def test_language(spark, none):
    rng = random.Random(1)
    kinds = {"aa": "the of and to in", "bb": "der die und das ein", "cc": "les des une est pour"}
    rows = [(" ".join(rng.choices(v.split(), k=30)), k) for k, v in kinds.items() for _ in range(30)]
    model = language.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    asked = spark.createDataFrame([("und das ein der",), ("of the and to",), ("123 !",), (None,), ("",)], "text string")
    found = language.predict(asked, model).collect()
    assert [r.lang_pred for r in found] == ["bb", "aa", "und", "und", "und"] and all(0 <= r.score <= 1 for r in found)
    assert language.predict(none, model).count() == 0
    assert language.predict(asked, language.train(none.select("text", F.col("size").alias("lang")))).where("lang_pred <> 'und'").count() == 0


def test_toxicity(spark, none):
    """The insults are made up for the test."""
    model = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    said = ["you are an idiot", "you idoit", 'he wrote the word "idiot" in his report', "a fine day", "", None]
    rows = toxicity.score(spark.createDataFrame([(t,) for t in said], "text string"), model).collect()
    score = [r.score for r in rows]
    assert score[0] > score[1] > score[3] and score[0] > score[2] > score[3] == score[4] == score[5]


def test_misspellings_are_those_within_one_edit():
    trie = toxicity.Trie(["loser", "scum"])
    assert all(trie.match(w) == "loser" for w in ("loser", "losr", "looser", "lozer", "lsoer", "oser"))
    assert all(trie.match(w) is None for w in ("lowest", "lsre", "scam", "resol"))


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow")], "host string, path string, verdict string")
    urls = ["http://a.com/x/1?q", "https://B.A.com/x/#t", "http://ba.com/x/", "http://a.org/x/", "a.com/x/", None, "http://com"]
    found = url_rules.judge_urls(spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "k int, url string, host string"), rules).orderBy("k").collect()
    assert [r.rule for r in found] == ["a.com/x/", "b.a.com/x/", "com/", None, None, None, None]
    assert found[0].verdict == "block" and found[4].host == ""


def test_spot_signatures(spark, docs, texts):
    found = [r[0] for r in docs.orderBy("doc_id").select(spot_signatures.spot_signatures(F.col("text"))).collect()]
    assert found[1] == found[7] == found[8] and found[12] == found[13] and all(found)
    pair = spark.createDataFrame([([1, 2, 3], [2, 3, 4])], "a array<long>, b array<long>")
    assert pair.select(spot_signatures.likeness(F.col("a"), F.col("b"))).first()[0] == 0.5


def test_signatures_of_texts_with_few_anchors_stay_alike(spark):
    """One edit takes away one anchor after another; the rest of the text stays."""
    rng = random.Random(6)
    parts = [" ".join(words(rng, 4)) for _ in range(9)]
    rows = [(n, " ".join(f"{'the' if k < n else 'some'} {p}" for k, p in enumerate(parts))) for n in range(10)]
    rows += [(n, " ".join(parts[0].split()[: n - 10])) for n in (12, 13, 14)]
    found = spark.createDataFrame(rows, "n int, text string").select("n", spot_signatures.spot_signatures(F.col("text")).alias("s"))
    found = {r.n: set(r.s) for r in found.collect()}
    assert all(len(found[n] & found[n + 1]) > 0.6 * len(found[n] | found[n + 1]) for n in range(9))
    assert found[12] & found[13] and found[13] & found[14]
