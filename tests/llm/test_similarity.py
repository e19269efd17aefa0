"""Near copies by shingles against a comparison of all pairs."""

import random

import numpy as np
import pytest

from marketlens.llm import similarity
from marketlens.llm.common import likely_wanted
from marketlens.llm.similarity import near_copies


def compared(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    for _ in texts:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(texts))]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("few", [similarity.FEW, 0])
def test_near_copies_against_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(similarity, "FEW", few)
    monkeypatch.setattr(similarity, "TILE", 4 if few == 0 else similarity.TILE)
    choose = random.Random(4)
    texts = [None, "", "  ", "One", "one", "one two three four five", "one two three four", "a b c d e f g h", "a b c d e f g h i", "x" * 90_000]
    passage = [f"p{i}" for i in range(60)]
    for size in (8, 12, 20, 60, 150, 400, 1500):
        for _ in range(4):
            base = [f"w{choose.randrange(10**6)}" for _ in range(size)]
            texts.append(" ".join(base + passage))
            for _ in range(8):
                copy = list(base)
                for _ in range(choose.randint(0, max(1, size // 30))):
                    copy[choose.randrange(len(copy))] = "changed"
                texts.append(" ".join(copy[: choose.randint(size * 4 // 5, size)]))
    texts += texts[-3:]
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id int, text string, size int, node int").repartition(3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents).collect()} == compared(texts)


def test_similar_sets_share_a_signature():
    choose = np.random.default_rng(6)
    counts = choose.integers(0, 3, similarity.COUNTERS)
    for size in [*range(4, 80), 100, 127, 128, 200, 511, 900, 3000]:
        for _ in range(12):
            whole = choose.integers(0, 2**64, size, np.uint64)
            # All changes within a similarity of 0.8: members left out, and others put in.
            gone = int(choose.integers(0, size // 5 + 1))
            new = int(choose.integers(0, (100 * (size - gone) - 80 * size) // 80 + 1))
            other = np.unique(np.concatenate((whole[gone:], choose.integers(0, 2**64, new, np.uint64))))
            whole = np.unique(whole)
            assert similarity.similar(whole, other)
            if len(whole) != len(other) or (whole != other).any():
                assert np.intersect1d(similarity.signatures(whole, counts), similarity.signatures(other, counts)).size, (size, gone, new)


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_shingles_reach_the_driver_in_few_rows(spark, monkeypatch):
    # Made-up texts: nine copies of one long text make each of its 12,000 shingles common.
    text = " ".join(f"w{i}" for i in range(12_004))
    documents = spark.createDataFrame([(i, text) for i in range(9)], "doc_id long, text string").coalesce(1)
    collected, collect = [], type(documents).collect
    monkeypatch.setattr(type(documents), "collect", lambda frame: collected.append(collect(frame)) or collected[-1])
    grouped = near_copies(documents)
    assert max(map(len, collected)) <= 1024
    assert {tuple(row) for row in grouped.select("n_shingles", "component_id").toLocalIterator()} == {(12_000, 0)}


def test_few_rows_without_a_partner_are_left_for_a_join(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, id) as key", "cast(id as string) as text")
    wanted = rows.where("key is null or key % 100 = 0").select("key")
    left = {row.key for row in likely_wanted(rows, "key", wanted).collect()}
    assert left >= {row.key for row in wanted.collect()} and len(left) < 250
