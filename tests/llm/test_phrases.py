"""Phrase collocations against plain counting of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from marketlens.llm import phrases
from marketlens.llm.phrases import collocations


def counted(rows, least, most):
    found = []
    for lang in {lang or "und" for lang, _ in rows}:
        counts, n = Counter(), 0
        for own, text in rows:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or "") if (own or "und") == lang else []:
                words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
                n += len(words)
                counts.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        scored = []
        for phrase, a in counts.items():
            longer = [p for p in counts if len(p) == 3 > len(phrase) and phrase in (p[:2], p[1:]) and counts[p] >= least] if len(phrase) == 2 else []
            if len(phrase) > 1 and a >= least and not any(100 * counts[p] >= 50 * a for p in longer):
                cuts = [(1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(found)


def test_phrases_against_plain_counting(spark, monkeypatch):
    choose = random.Random(2)
    words = ["New", "york", "city", "of", "the", "über", "日本", "a b", "state", "bank"]
    odd = [(None, None), ("en", ""), ("en", "   "), (None, "New York. " * 30), ("en", "x" * 50_000), ("de", "eins zwei drei\n" * 12)]
    rows = odd + [(("en", "de")[i % 2], "".join(choose.choices(words, range(10, 0, -1))[0] + choose.choice("    \t.\n") for _ in range(60))) for i in range(60)]
    rows += rows[-3:]
    documents = spark.createDataFrame([(*row, "web", 1) for row in rows], "lang string, text string, word string, n int").repartition(3)
    for run, most in ((phrases.RUN, 2000), (40, 25)):
        monkeypatch.setattr(phrases, "RUN", run)
        assert sorted(map(tuple, collocations(documents, most=most).collect())) == counted(rows, 10, most)


def test_tiles_count_like_sorting(monkeypatch):
    monkeypatch.setattr(phrases, "EDGE", 4)
    monkeypatch.setattr(phrases, "DENSE", 10)
    choose = np.random.default_rng(3)
    codes = np.minimum(choose.geometric(0.2, 5000), 30).astype(np.uint64)
    frequent = phrases.Ranking([np.arange(1, 14, dtype=np.uint64)])
    found = Counter()
    for table in phrases.pairs_in(codes, frequent.ranks(codes), frequent):
        for first, second, n in zip(*table.columns, table.counts, strict=True):
            found[int(first), int(second)] += int(n)
    assert found == Counter(zip(codes[:-1].tolist(), codes[1:].tolist(), strict=True))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
