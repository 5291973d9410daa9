"""Packing against the tokenizer's own ids and against plain best fit, on lengths and texts made up for the tests."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolake.llm import packing
from aerolake.llm.token_ids import default_tokenizer


def test_pieces_hold_the_tokenizers_ids(spark):
    texts = ["Plain words, and some more.", "", None, "É a 12½ " * 40, "one two three " * 50]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = sorted(packing.token_pieces(docs, size=64).collect(), key=lambda r: (r.doc_id, r.piece))
    tokenizer, want = Tokenizer.from_file(default_tokenizer()), []
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(k, at // 64, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for at in range(0, len(ids), 64)]
    assert [tuple(r) for r in rows] == want


def test_repeated_rows_and_null_ids_are_packed_as_they_come(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "no id")], "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs)).collect()
    assert len(rows) == 3 and len({r.sequence_id for r in rows}) == 1
    assert sorted(r.offset for r in rows)[0] == 0 and len({r.offset for r in rows}) == 3


@pytest.mark.parametrize(("low", "high", "saved"), [(500, 1000, 0.03), (400, 900, 0.02), (300, 1100, 0.005)])
def test_exchanges_save_sequences_over_best_fit(low, high, saved):
    plain = found = 0
    for seed in range(4):
        lengths = np.random.default_rng(seed).integers(low, high + 1, 400)
        bins = packing.best_fit(lengths, 2048)
        plain += len(bins)
        bins = packing.improve(bins, lengths, 2048)
        found += len(bins)
        assert sorted(x for b in bins for x in b) == list(range(400)) and max(lengths[b].sum() for b in bins) <= 2048
    assert found <= (1 - saved) * plain


def test_few_pieces_need_hardly_more_than_the_least_number():
    """Against all ways of packing eight pieces."""

    def least(items, size):
        if not items:
            return 0
        first, rest = items[0], items[1:]
        fitting = [c for n in range(len(rest) + 1) for c in combinations(range(len(rest)), n) if first + sum(rest[k] for k in c) <= size]
        return 1 + min(least([x for k, x in enumerate(rest) if k not in c], size) for c in fitting)

    rng, extra = np.random.default_rng(2), 0
    for _ in range(20):
        lengths = rng.integers(15, 60, 8)
        number, _ = packing.arrange(lengths, 100)
        extra += len(set(number.tolist())) - least(lengths.tolist(), 100)
    assert 0 <= extra <= 1
