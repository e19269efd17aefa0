"""A text quality score from an additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one per chosen pair of features,
each over bins. Boosting goes round the features, and each step adds a small tree that
splits one feature's bins, so every feature explains only what it can on its own. Then
the pairs that explain most of the rest get tables in the same way. A score adds up one cell
of each table, so it can be read and takes no tree walks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from marketlens.llm.common import sampled_by_hash
from marketlens.llm.words import runs_of

BYTES_PER_PASS = 1 << 20
FEATURES = (
    "log_characters",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "sentence_ends",
    "distinct_words",
    "repeated_words",
    "words_per_line",
    "distinct_lines",
)
ORDINARY_MARKS = frozenset(".,;:!?'\"()-")


def text_features(text: str) -> list[float]:
    """The features of one text; shares are 0 where there is nothing to share."""
    words = text.split()
    n, characters = max(len(words), 1), max(len(text), 1)
    lines = [line for line in text.split("\n") if line]
    data = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    kinds = np.bincount(data, minlength=256)
    # Characters beyond Latin-1 arrive as question marks; as letters they tell nothing here.
    beyond = 0 if text.isascii() else len(text) - len(text.encode("latin-1", "ignore"))
    of = kinds @ KINDS
    letters = max(of[0], 1)
    return [
        float(np.log1p(len(text))),
        (len(text) - of[4]) / n,
        of[1] / letters,
        of[2] / characters,
        of[3] / characters,
        kinds[ord("!")] / n,
        (kinds[ord(".")] + kinds[ord("?")] - beyond) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        float(np.log1p(n / max(len(lines), 1))),
        len(set(lines)) / max(len(lines), 1),
    ]


def _kinds() -> np.ndarray:
    """For each Latin-1 character: letter, capital, digit, symbol, white space."""
    every = [chr(c) for c in range(256)]
    symbol = [not (c.isalnum() or c.isspace() or c in ORDINARY_MARKS) for c in every]
    return np.array([[c.isalpha(), c.isupper(), c.isdigit(), s, c.isspace()] for c, s in zip(every, symbol, strict=True)], np.int64)


KINDS = _kinds()


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per feature and the tables to add up, in log-odds."""

    edges: tuple[np.ndarray, ...]
    intercept: float
    single: np.ndarray  # feature x bin
    pairs: tuple[tuple[int, int], ...]
    joint: np.ndarray  # pair x bin x bin

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T, strict=True)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        bins = self.bins(features)
        total = self.intercept + sum(table[b] for table, b in zip(self.single, bins, strict=True))
        for (one, other), table in zip(self.pairs, self.joint, strict=True):
            total = total + table[bins[one], bins[other]]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, smoothing: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total, weights = gradient.sum(), weight.sum()
    gains = g**2 / (w + smoothing) + (total - g) ** 2 / (weights - w + smoothing) - total**2 / (weights + smoothing)
    at = int(gains.argmax())
    return float(gains[at]), at + 1


def _small_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smoothing: float) -> np.ndarray:
    """Each bin's step, from a tree with up to so many leaves."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(gradient[a:b], weight[a:b], smoothing), a, b) for a, b in parts if b - a > 1]
        if not cuts or (best := max(cuts))[0] <= 1e-9:
            break
        _, at, a, b = best
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    step = np.empty(len(gradient))
    for a, b in parts:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + smoothing)
    return step


def fit(features: np.ndarray, good: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.15, leaves: int = 3, pairs: int = 5, smoothing: float = 5.0) -> QualityModel:
    """Learn the tables. Without rows of both kinds, every score is the rows' average."""
    edges = tuple(np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0) for column in features.T)
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = QualityModel(edges, float(np.log(share / (1 - share))), np.zeros((features.shape[1], bins)), (), np.zeros((0, bins, bins)))
    if good.min(initial=1) == good.max(initial=0):
        return model
    placed = model.bins(features)
    total = np.full(len(good), model.intercept)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(rounds):
        for feature, at in enumerate(placed):
            gradient, weight = (np.bincount(at, x, bins) for x in pull())
            step = rate * _small_tree(gradient, weight, leaves, smoothing)
            model.single[feature] += step
            total += step[at]
    gradient, weight = pull()
    gains = {}
    for one, other in combinations(range(len(placed)), 2):
        cell = placed[one] // 4 * bins + placed[other] // 4
        gains[one, other] = (np.bincount(cell, gradient) ** 2 / (np.bincount(cell, weight) + smoothing)).sum()
    chosen = tuple(sorted(gains, key=gains.__getitem__, reverse=True)[:pairs])
    joint = np.zeros((len(chosen), bins, bins))
    for _ in range(rounds):
        for table, (one, other) in zip(joint, chosen, strict=True):
            cell = placed[one] * bins + placed[other]
            gradient, weight = (np.bincount(cell, x, bins * bins).reshape(bins, bins) for x in pull())
            _, cut = _best_cut(gradient.sum(axis=1), weight.sum(axis=1), smoothing)
            step = np.empty((bins, bins))
            for rows in (slice(0, cut), slice(cut, bins)):
                step[rows] = rate * _small_tree(gradient[rows].sum(axis=0), weight[rows].sum(axis=0), 2, smoothing)
            table += step
            total += step.ravel()[cell]
    return QualityModel(edges, model.intercept, model.single, chosen, joint)


def _features_of(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(text) for some in runs_of(texts, BYTES_PER_PASS) for text in some]).reshape(len(texts), len(FEATURES))


@arrow_udf(ArrayType(DoubleType()))
def _measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.FixedSizeListArray.from_arrays(pa.array(_features_of(batch).ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from labelled documents; labels are 1 for good quality and 0 for poor.

    About `sample_rows` labels, spread by a hash of the key, are used. The model itself is
    fitted on the driver, from that many rows of features.
    """
    known = labels.where(labels[key].isNotNull() & labels[label].isin(0, 1)).select(labels[key].alias("key"), labels[label].alias("label"))
    sample = F.broadcast(sampled_by_hash(known, F.col("key"), sample_rows, seed=2))
    rows = documents.select(documents[key].alias("key"), documents[text].alias("text")).join(sample, "key")
    found = rows.select("label", _measure("text").alias("features")).toPandas()
    features = np.array(found["features"].tolist(), float).reshape(len(found), len(FEATURES))
    order = np.lexsort((*features.T, found["label"]))
    return fit(features[order], found["label"].to_numpy(float)[order])


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add `quality_score`, the probability of good quality, replacing a column of this name.

    Every text gets a score; one that is NULL is scored as an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.score(_features_of(batch)))

    return documents.withColumn("quality_score", score(documents[text]))
