"""Language identification, also within mixed-language texts.

Every word gets a score per language from the letters it is made of; the script it is
written in narrows the languages to choose from. The Viterbi path over a text's words,
which pays a penalty for each change of language, then labels spans of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.common import free_name, sampled_by_hash
from marketlens.llm.words import runs_of, slices_of

UNDETERMINED = "und"

#: Code point ranges of the scripts, ends included. Letters outside all are one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPTS) + 1
#: Letter triples are counted by hash in so many buckets, which fixes the model's size.
BUCKETS = 1 << 16
#: A language uses a script if it holds this share of the language's letters.
SCRIPT_SHARE = 0.01
#: Log-likelihood that a word loses in a language that doesn't use its script.
OTHER_SCRIPT_PENALTY = 50.0
#: Bytes of text scored at a time and labelled at a time; they bound a task's memory.
SCORED_PER_PASS = 1 << 19
LABELLED_PER_PASS = 1 << 22

SPANS = "array<struct<start:int,end:int,lang:string>>"


@cache
def _script_of() -> np.ndarray:
    """The script number of every code point; 0 if it is no letter."""
    script = np.zeros(0x110000, np.uint8)
    script[[c for c in range(0x110000) if chr(c).isalpha()]] = OTHER_SCRIPT
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            part = script[first : last + 1]
            part[part > 0] = number
    return script


def _lowered(text: str) -> str:
    """Lower case with every character in its old place."""
    lowered = text.lower()
    if len(lowered) == len(text):
        return lowered
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


@dataclass(frozen=True)
class Words:
    """The words of several texts: runs of letters, with the letters' triples."""

    buckets: np.ndarray  # of each letter with its neighbours
    first: np.ndarray  # each word's first letter, as a position in `buckets`
    start: np.ndarray  # each word's first character
    length: np.ndarray
    script: np.ndarray


def _words(texts: list[str]) -> Words:
    """Words of the texts joined by a line break; `start` counts in the joined text."""
    codes = np.frombuffer("\n".join(map(_lowered, texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _script_of()[codes]
    at = np.flatnonzero(script)
    letters = np.zeros(len(codes) + 2, np.uint32)
    letters[at + 1] = codes[at]
    mixed = letters[at] * np.uint32(0x9E3779B1) + letters[at + 1] * np.uint32(0x85EBCA77) + letters[at + 2] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    buckets = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    return Words(buckets, first, at[first], np.diff(first, append=len(at)), script[at[first]])


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of letter triples per language, and the scripts each one uses."""

    languages: tuple[str, ...]
    log_share: np.ndarray  # bucket x language
    script_cost: np.ndarray  # script x language

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.log_share[words.buckets], words.first, axis=0) - self.script_cost[words.script]


def train(documents: DataFrame, sample_rows: int = 20_000, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from the rows that have a text and a language.

    About `sample_rows` rows, spread over the table by a hash of the key, are read.
    """
    known = documents.select(documents[text].alias("text"), documents[lang].alias("lang"), documents[key].alias("key")).where("text is not null and lang is not null")
    sample = sampled_by_hash(known, F.col("key"), sample_rows, seed=1).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(BUCKETS + OTHER_SCRIPT + 1, np.int64)
                for some in runs_of(pa.array(texts, pa.string()), SCORED_PER_PASS):
                    words = _words(some)
                    counts[:BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)
                    counts[BUCKETS:] += np.bincount(words.script, words.length, OTHER_SCRIPT + 1).astype(np.int64)
                found = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": name, "feature": found, "n": counts[found]})

    totals = sample.mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(totals["lang"].unique()))
    counts = np.zeros((BUCKETS + OTHER_SCRIPT + 1, len(languages)))
    counts[totals["feature"], totals["lang"].map({name: i for i, name in enumerate(languages)}).astype(int)] = totals["n"]
    triples, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    unused = scripts < SCRIPT_SHARE * scripts.sum(axis=0)
    unused[unused.all(axis=1)] = False
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), (unused * OTHER_SCRIPT_PENALTY).astype(np.float32))


def best_paths(scores: np.ndarray, counts: np.ndarray, switch_penalty: float) -> np.ndarray:
    """The best language of each word, over texts that have `counts` words one after another.

    Maximises the sum of the words' scores less the penalty for each change of language
    within a text. All texts advance by one word at a time, the longest ones first in line.
    """
    order = np.argsort(-counts, kind="stable")
    offset = (np.cumsum(counts) - counts)[order]
    longest_first = counts[order]
    active = np.searchsorted(-longest_first, -np.arange(longest_first[0] if len(counts) else 0), "left")
    path = np.zeros(len(scores), np.int8 if scores.shape[1] < 128 else np.int16)
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), path.dtype)
    total = np.zeros((len(counts), scores.shape[1]), np.float64)
    for step, n in enumerate(active):
        at, now = offset[:n] + step, total[:n]
        if step:
            best = now.argmax(axis=1)
            changed = now[np.arange(n), best][:, None] - switch_penalty
            source[at], switched[at] = best, changed > now
            np.maximum(now, changed, out=now)
        now += scores[at]
    last = total.argmax(axis=1).astype(path.dtype)
    for step in range(len(active) - 1, -1, -1):
        at = offset[: active[step]] + step
        label = last[: len(at)]
        path[at] = label
        last[: len(at)] = np.where(switched[at, label], source[at], label)
    return path


def _label(texts: pa.Array, model: LanguageModel, switch_penalty: float) -> pa.StructArray:
    """Language, its share of the letters, and the spans of each text."""
    scores, start, length, counts = [], [], [], []
    for some in runs_of(texts, SCORED_PER_PASS):
        words = _words(some)
        begins = np.cumsum([0] + [len(text) + 1 for text in some])
        scores.append(model.word_scores(words))
        owner = np.searchsorted(begins, words.start, "right") - 1
        start.append(words.start - begins[owner])
        length.append(words.length)
        counts.append(np.bincount(owner, minlength=len(some)))
    scores, start, length, counts = (np.concatenate(x) for x in (scores, start, length, counts))
    path = best_paths(scores, counts, switch_penalty).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    letters = np.bincount(owner * len(model.languages) + path, length, len(texts) * len(model.languages)).reshape(len(texts), -1)
    winner, total = letters.argmax(axis=1), letters.sum(axis=1)
    names = pa.array([*model.languages, UNDETERMINED], pa.string())
    label = names.take(pa.array(np.where(total > 0, winner, len(model.languages))))
    share = letters.max(axis=1) / np.maximum(total, 1)
    begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
    ends = np.append(begins[1:], len(path))[: len(begins)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(start[begins].astype(np.int32)), pa.array((start + length)[ends].astype(np.int32)), names.take(pa.array(path[begins]))], ["start", "end", "lang"]
    )
    offsets = np.searchsorted(owner[begins], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([label, pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)], ["pred", "score", "spans"])


def label_languages(documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `lang_score` and `lang_spans`, replacing columns of these names.

    `lang_spans` lists (start, end, lang) in characters, end excluded, for every stretch of
    words in one language. `lang_pred` is the language with most letters (ties: the first by
    name) and `lang_score` its share of them. A text that is NULL or has no letters, and any
    text if the model knows no language, is `und` with score 0 and no spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(f"struct<pred:string,score:double,spans:{SPANS}>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            parts = [_label(some, known, switch_penalty) for some in slices_of(batch, LABELLED_PER_PASS)] if known.languages else []
            yield pa.concat_arrays(parts) if parts else _undetermined(len(batch))

    found = free_name(documents, "language")
    labelled = documents.withColumn(found, label(documents[text]))
    return labelled.withColumns(
        {"lang_pred": F.col(f"{found}.pred"), "lang_score": F.col(f"{found}.score"), "lang_spans": F.col(f"{found}.spans")}
    ).drop(found)


def _undetermined(rows: int) -> pa.StructArray:
    spans = pa.array([[]] * rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))
    return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * rows, pa.string()), pa.array([0.0] * rows, pa.float64()), spans], ["pred", "score", "spans"])
