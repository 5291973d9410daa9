"""Mixes against word counts and the texts themselves.  The documents are made up for the test."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolake.llm import mixing

DOCS = "doc_id long, source string, text string, size string, block string"  # the last two names clash with inner ones


@pytest.fixture(scope="module")
def rows():
    """Every word occurs once.  One source has most words, one very few, one none; ids repeat or are missing."""
    sizes = {"a": [3000, *range(40)] * 2, "b": [700, 1, 0], "c": [5], "": [300, 20], None: [256] * 3, "empty": [0, 0]}
    docs = [(s, n) for s, counts in sizes.items() for n in counts]
    rows = [(k, s, "\n ".join(f"{k}_{w}" for w in range(n)) or None, "x", "y") for k, (s, n) in enumerate(docs)]
    return [*rows, (3, "a", "again 3 x\t", "", ""), (None, "b", "no id", "", "")]


def test_mix_takes_whole_passes_and_meets_its_targets(spark, rows):
    weigh = lambda names: [{"a": 1, "b": 6}.get(n, 1) for n in names]
    documents, mixed = mixing.mix(spark.createDataFrame(rows, DOCS), weigh, with_text=True)
    found = mixing.words_taken(documents, mixed).collect()
    pieces = mixed.collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter((i, s, len((t or "").replace(" ", "").split())) for i, s, t, *_ in rows)
    by_source, words = defaultdict(list), Counter(w for p in pieces for w in p.text.split(" "))
    for r in found:
        by_source[r.source].append(r)
        assert r.size * int(r.target // max(r.source_size, 1)) <= r.taken <= 3 * r.size
    for docs in by_source.values():
        assert sum(r.size for r in docs) == docs[0].source_size and abs(sum(r.taken for r in docs) - docs[0].target) <= 0.5
    assert by_source["b"][0].target == 3 * by_source["b"][0].source_size and by_source["c"][0].target == 15
    assert sum(words.values()) == sum(r.taken for r in found) and max(words.values()) <= 3
    assert all(len(p.text.split(" ")) == p.n_words for p in pieces)
    filled = Counter()
    for p in pieces:
        filled[p.shard, p.place] += p.n_words
    assert max(filled.values()) <= mixing.BLOCK


def test_reruns_agree_and_seeds_differ(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    even = lambda names: [1] * len(names)
    once, again, other = (sorted(map(str, mixing.mix(d, even, seed=s)[1].collect())) for d, s in ((docs, 1), (docs.repartition(5), 1), (docs, 2)))
    assert once == again != other


def test_nothing_to_mix(spark, rows):
    for docs in (spark.createDataFrame([], DOCS), spark.createDataFrame([r for r in rows if r[2] is None], DOCS)):
        documents, mixed = mixing.mix(docs, lambda names: [1] * len(names))
        assert mixing.words_taken(documents, mixed).where("taken = 0").count() == docs.count() and mixed.count() == 0


def test_excess_goes_to_sources_with_room():
    assert mixing.share_out([10, 10, 80], [8, 1, 1], 3) == [30, 30, 40]
    assert mixing.share_out([100, 100], [3, 1], 3) == [150, 50]
    assert mixing.share_out([0, 0], [1, 1], 3) == [0, 0] and mixing.share_out([], [], 3) == []


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1000, 4097])
def test_shuffled_is_a_permutation(n):
    first, second = (mixing.shuffled(np.arange(n), n, np.full(n, key)) for key in (0, 1))
    assert sorted(first.tolist()) == sorted(second.tolist()) == list(range(n))
    assert n < 10 or (first != second).any()


def test_shards_differ_like_samples():
    """Counts over shards scatter as in a random draw, and all slots are given out."""
    sources = [mixing.Source("a", 10**8, 3.0 * 10**7), mixing.Source("b", 10**8, 10.0**7)]
    groups = 1 + sum(s.slots for s in sources) // mixing.GROUP
    counts = [Counter(b.column("source").to_pylist()) for g in range(groups) for b in mixing.draw_slots(sources, g, groups, 0)]
    assert sum((c["a"] for c in counts)) == sources[0].slots and sum(c["b"] for c in counts) == sources[1].slots
    spread = np.std([c["a"] for c in counts if c.total() == mixing.SHARD])
    assert 0.7 < spread / (mixing.SHARD * 0.75 * 0.25) ** 0.5 < 1.3
