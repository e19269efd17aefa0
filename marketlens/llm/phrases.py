"""Phrase collocations: word pairs and triples that stand together more than chance explains.

Each task counts word pairs in numpy. Words are ranked by frequency, and the square of all
pairs of ranks is cut into tiles. A tile that many of a run's pairs fall into is counted by
direct address, with one `bincount` over its cells; pairs in thin tiles, or with words
outside the ranking, are sorted and counted as (first, second, count). Pairs that turn out
frequent are ranked in turn and take the place of the first word, which counts triples in
the same way. The phrases go on in blocks by hash, whose counts are summed by sorting; Spark
joins and scores the frequent ones.

What every task receives has a fixed size: the ranking of the most frequent words or pairs,
and one bit per hash value of those that are frequent enough to be in a phrase at all. Both
only save work; counts don't depend on them. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from marketlens.llm.blocks import by_block, packed
from marketlens.llm.common import stored
from marketlens.llm.words import slices_of

#: Words (or pairs) with a rank, over all languages.
RANKED = 1 << 16
#: Ranks along one side of a tile.
EDGE = 1 << 10
#: A tile with so many pairs in a run is counted by direct address.
DENSE = EDGE * EDGE // 16
#: Distinct phrases or words that a task holds.
HELD = 1 << 20
#: Words of the corpus for each block in which phrases are counted.
WORDS_PER_BLOCK = 1 << 22
#: Bits that tell frequent from rare, and bits in one row while they are collected.
BITS, ROW_BITS = 1 << 24, 1 << 15
#: Bytes of text split into words in one go.
RUN = 1 << 23

ENDS = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + b"." * 10)
BLANK, END = b" ."
GAP = re.compile(rb"[ .]")


def split_words(text: bytes, end: int = END) -> pa.DictionaryArray:
    """The words between blanks; each `end` is a word of its own."""
    letters = np.frombuffer(text, np.uint8)
    inside = letters != BLANK
    ends = letters == end
    starts = ends.copy()
    starts[:1] = True
    starts[1:] |= ends[:-1] | ~inside[:-1]
    packed = letters[inside]
    offsets = np.append(np.flatnonzero(starts[inside]), len(packed)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).dictionary_encode()


def runs_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """The words of all texts, some megabytes of one language at a time; `.` ends each text."""
    waiting: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        first = 0
        for some in slices_of(batch.column(1), RUN):
            languages = batch.column(0).slice(first, len(some)).to_pylist()
            first += len(some)
            for lang, text in zip(languages, some.cast(pa.binary()).to_pylist(), strict=True):
                text, start = text.lower().translate(ENDS), 0
                while start < len(text):
                    gap = GAP.search(text, start + RUN)
                    end = gap.start() if gap else len(text)
                    waiting.setdefault(lang, []).append(text[start:end])
                    sizes[lang] += end - start
                    start = end
                    if sizes[lang] > RUN:
                        yield lang, split_words(b"".join(waiting.pop(lang)))
                        del sizes[lang]
                waiting.setdefault(lang, []).append(b".")
            while len(waiting) > 1 and sizes.total() > 4 * RUN or len(waiting) > 1000:
                lang = next(iter(waiting))
                yield lang, split_words(b"".join(waiting.pop(lang)))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield lang, split_words(b"".join(texts))


def word_codes(words: list[bytes], lang: str) -> np.ndarray:
    """A code for each word, other ones in each language; never zero."""
    digest, seed = xxhash.xxh64_intdigest, xxhash.xxh64_intdigest(lang.encode())
    return np.maximum(np.fromiter((digest(word, seed) for word in words), np.uint64, len(words)), np.uint64(1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts by language; the row without a word counts all words."""
    counts: dict[str, pa.Table] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, table in counts.items():
            words, times = table["word"].to_pylist(), table["n"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * (len(words) + 1), pa.string()),
                    pa.array([*words, None], pa.binary()).cast(pa.string()),
                    pa.array([*word_codes(words, lang).view(np.int64).tolist(), 0], pa.int64()),
                    pa.array([*times, sum(times)], pa.int64()),
                ],
                ["lang", "word", "code", "n"],
            )
        counts.clear()

    for lang, run in runs_by_language(batches):
        times = np.bincount(run.indices, minlength=len(run.dictionary))
        table = pa.table({"word": run.dictionary, "n": times}).filter(pc.field("word") != b".")
        if lang in counts:
            table = pa.concat_tables([counts[lang], table]).group_by("word").aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        counts[lang] = table
        if sum(map(len, counts.values())) > HELD or len(counts) > 1000:
            yield from rows()
    yield from rows()


def mixed(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of codes."""
    key = columns[0].copy()
    for column in columns[1:]:
        key = (key ^ (key >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + column
    return (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Table(NamedTuple):
    """Phrases as columns of word codes, and how often each occurs."""

    columns: list[np.ndarray]
    counts: np.ndarray


def summed(columns: list[np.ndarray], counts: np.ndarray | None = None) -> Table:
    """Equal rows brought together by sorting."""
    key = mixed(columns)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    sums = np.diff(np.append(starts, len(key))) if counts is None else np.add.reduceat(counts[order], starts) if len(key) else counts
    return Table([column[order[starts]] for column in columns], sums)


class Ranking:
    """Ranks of frequent words or pairs of one language, most frequent first."""

    def __init__(self, columns: list[np.ndarray]) -> None:
        self.columns = columns
        keys = mixed(columns) if len(columns) > 1 else columns[0]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def count_tiles(firsts: Ranking, seconds: Ranking, first: np.ndarray, second: np.ndarray, columns: list[np.ndarray]) -> list[Table]:
    """Count pairs, given their two ranks and their word codes."""
    across = -(-max(len(seconds.keys), 1) // EDGE)
    ranked = (first >= 0) & (second >= 0)
    tile = np.where(ranked, first // EDGE * across + second // EDGE, -1)
    found, sizes = [], np.bincount(tile[ranked])
    left = np.ones(len(tile), bool)
    for dense in np.flatnonzero(sizes >= DENSE):
        inside = tile == dense
        left &= ~inside
        counts = np.bincount(first[inside] % EDGE * EDGE + second[inside] % EDGE)
        cells = np.flatnonzero(counts)
        top, side = dense // across * EDGE + cells // EDGE, dense % across * EDGE + cells % EDGE
        found.append(Table([*(c[top] for c in firsts.columns), seconds.columns[0][side]], counts[cells]))
    found.append(summed([column[left] for column in columns]))
    return found


class Frequent:
    """What tasks know about frequent words or pairs: rankings by language, and one bit per hash."""

    def __init__(self, rows: DataFrame, codes: list[str], key: str) -> None:
        """`rows` has the columns `lang` and `n`, the codes, and the hash `key`."""
        self.rankings: dict[str, Ranking] = {}
        ranked: dict[str, list[list[int]]] = {}
        for row in rows.orderBy(F.desc("n"), key).select("lang", *codes).limit(RANKED).collect():
            ranked.setdefault(row.lang, []).append(list(row)[1:])
        for lang, some in ranked.items():
            self.rankings[lang] = Ranking([np.array(column, np.int64).view(np.uint64) for column in zip(*some, strict=True)])
        self.none = Ranking([np.zeros(0, np.uint64)] * len(codes))
        bit = F.col(key).bitwiseAND(F.lit(BITS - 1))
        bits = rows.groupBy(F.floor(bit / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits"))
        self.bits = np.zeros((BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
        for row in bits.collect():
            self.bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
        self.bits = self.bits.ravel()

    def ranking(self, lang: str) -> Ranking:
        return self.rankings.get(lang, self.none)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False for most keys that aren't frequent, and for no others."""
        bit = (keys & np.uint64(BITS - 1)).astype(np.int64)
        return self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def pairs_in(codes: np.ndarray, ranks: np.ndarray, words: Ranking) -> list[Table]:
    """Counts of all pairs of neighbouring words, given their codes and ranks."""
    at = np.flatnonzero((codes[:-1] != 0) & (codes[1:] != 0))
    return count_tiles(words, words, ranks[at], ranks[at + 1], [codes[at], codes[at + 1]])


def triples_in(codes: np.ndarray, ranks: np.ndarray, words: Ranking, pairs: Frequent, lang: str) -> list[Table]:
    """Counts of all triples whose two pairs may be frequent."""
    keys = mixed([codes[:-1], codes[1:]])
    good = (codes[:-1] != 0) & (codes[1:] != 0) & pairs.may_hold(keys)
    at = np.flatnonzero(good[:-1] & good[1:])
    ranking = pairs.ranking(lang)
    return count_tiles(ranking, words, ranking.ranks(keys[at]), ranks[at + 2], [codes[at + i] for i in range(3)])


def _columns(width: int) -> list[str]:
    return [*(f"c{i + 1}" for i in range(width)), "n"]


def _merged(tables: list[Table]) -> Table:
    return summed([np.concatenate(columns) for columns in zip(*(t.columns for t in tables), strict=True)], np.concatenate([t.counts for t in tables]))


def _phrase_counter(words: Frequent, blocks: int, pairs: Frequent | None = None) -> Callable:
    """A function for `mapInArrow` that counts all pairs, or triples of frequent pairs."""
    reach = 2 if pairs else 1

    def sent(table: Table) -> pa.RecordBatch:
        return packed(mixed(table.columns), [*table.columns, table.counts], blocks)

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        found: list[Table] = []
        for lang, run in runs_by_language(batches):
            ranking = words.ranking(lang)
            names = run.dictionary.to_pylist()
            known = word_codes(names, lang)
            known[~words.may_hold(known) | np.array([name == b"." for name in names], bool)] = 0
            at = run.indices.to_numpy()
            # The last words before a run may belong to phrases that reach into it.
            codes, ranks = known[at], ranking.ranks(known)[at]
            if lang in before:
                codes, ranks = (np.concatenate(both) for both in zip(before[lang], (codes, ranks), strict=True))
            before[lang] = codes[-reach:], ranks[-reach:]
            found += triples_in(codes, ranks, ranking, pairs, lang) if pairs else pairs_in(codes, ranks, ranking)
            if sum(len(table.counts) for table in found) > HELD:
                found = [_merged(found)]
                if len(found[0].counts) > HELD // 2:
                    yield sent(found.pop())
        if found:
            yield sent(_merged(found))

    return count_phrases


@arrow_udf(LongType())
def _pair_key(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(mixed([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in (first, second)]).view(np.int64))


def _score(whole: str, left: str, right: str) -> Column:
    """floor(1,000,000 whole² / (left right)), exactly; counts may have 14 digits."""
    count = "cast({} as decimal(14,0))".format
    return F.expr(f"{count(whole)} * {count(whole)} * cast(1000000 as decimal(7,0)) div ({count(left)} * {count(right)})")


def collocations(documents: DataFrame, least: int = 10, most: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `most` strongest phrases of two or three words of each language.

    Returns `lang`, `rank` (from 1), `phrase`, `a` (its occurrences, `least` or more), `l` and
    `r` (those of its parts), `n` (all words of the language) and `score`, the millionths of
    a² / (l r). Of the ways to cut a triple, the one with the lowest score counts, then the
    earlier one. A pair is left out if a triple around it makes up half its occurrences.
    Equal scores are ordered by occurrences and then by phrase.

    Upper-case ASCII letters count as lower-case ones. Words end at blanks and tabs, and
    phrases don't reach over `.,;:!?` or line breaks. Documents without a language count as
    `und`; NULL and empty texts hold no words. Repeated rows count each time.
    """
    rows = documents.select(F.coalesce(documents[lang], F.lit("und")).alias("lang"), F.coalesce(documents[text], F.lit("")).alias("text"))
    counted = rows.mapInArrow(_count_words, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
    counted = stored(counted.where(F.col("word").isNull() | (F.col("n") >= least)))
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    words = counted.where("word is not null").select("lang", "code", "word", "n")
    known = Frequent(words, ["code"], "code")

    blocks = 64 + totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0] // WORDS_PER_BLOCK

    def often(columns: list[np.ndarray]) -> list[np.ndarray]:
        table = summed([column.view(np.uint64) for column in columns[:-1]], columns[-1])
        return [column[table.counts >= least] for column in (*table.columns, table.counts)]

    def frequent(width: int, pairs: Frequent | None = None) -> DataFrame:
        found = by_block(rows, _phrase_counter(known, blocks, pairs), often, _columns(width), width + 1)
        return found.join(words.select("lang", F.col("code").alias("c1")), "c1")

    pairs = stored(frequent(2).withColumn("key", _pair_key("c1", "c2")))
    triples = stored(frequent(3, Frequent(pairs, ["c1", "c2"], "key")))

    def with_count(frame: DataFrame, name: str, *codes: str) -> DataFrame:
        """Add how often the word or pair with these codes occurs."""
        source, columns = (words, ["code"]) if len(codes) == 1 else (pairs, ["c1", "c2"])
        part = source.select("lang", *(F.col(c).alias(code) for c, code in zip(columns, codes, strict=True)), F.col("n").alias(name))
        return frame.join(part, ["lang", *codes])

    around = triples.select("lang", "c1", "c2", "n").unionByName(triples.select("lang", F.col("c2").alias("c1"), F.col("c3").alias("c2"), "n"))
    around = around.groupBy("lang", "c1", "c2").agg(F.max("n").alias("longer"))
    two = pairs.join(around, ["lang", "c1", "c2"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("n") * 50, F.lit(True)))
    two = with_count(with_count(two, "l", "c1"), "r", "c2").select("lang", "c1", "c2", F.lit(None).cast("long").alias("c3"), "n", "l", "r", _score("n", "l", "r").alias("score"))
    three = with_count(with_count(with_count(with_count(triples, "n1", "c1"), "n23", "c2", "c3"), "n12", "c1", "c2"), "n3", "c3")
    early, late = _score("n", "n1", "n23"), _score("n", "n12", "n3")
    three = three.select(
        "lang", "c1", "c2", "c3", "n", F.when(early <= late, F.col("n1")).otherwise(F.col("n12")).alias("l"),
        F.when(early <= late, F.col("n23")).otherwise(F.col("n3")).alias("r"), F.least(early, late).alias("score"),
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    top = two.unionByName(three).withColumn("place", F.rank().over(best)).where(F.col("place") <= most)
    for i in range(1, 4):
        top = top.join(words.select("lang", F.col("code").alias(f"c{i}"), F.col("word").alias(f"w{i}")), ["lang", f"c{i}"], "left")
    last = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return (
        top.withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3")).withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
    )
