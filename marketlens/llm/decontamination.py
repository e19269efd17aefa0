"""Benchmark items in training texts, also with other numbers, names and units.

Texts and items are reduced to templates: every number, name and unit becomes a typed
placeholder. Windows of template words are joined by their content and show where a text may
hold an item. There the two are compared word by word: the text holds the item if stretches of
matching words cover most of it in order and every name always became the same name, as it
does when a question is given new parameters. Equal numbers may have become different ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import free_name, identity, sent_if_small, stored
from marketlens.llm.words import WordTable, runs_of

#: Units of measure that count as placeholders.
UNITS = frozenset(
    "mm cm km kg mg lb lbs oz ml mph kmh second seconds minute minutes hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros pound pounds inch inches foot feet yard yards mile miles meter "
    "meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms liter liters litre "
    "litres gallon gallons degree degrees percent".split()
)
#: A capitalised word that starts a sentence is either a name or a plain word.
LITERAL, NUMBER, NAME, UNIT, EITHER = range(5)
NAMES = (NAME, EITHER)
PLACEHOLDERS = {NUMBER: "<number>", NAME: "<name>", UNIT: "<unit>"}
#: A number or word, with the sentence end before it, if there is one.
WORD = re.compile(r"(?:[.!?\n][^\w]*)?(?:\d+(?:[.,]\d+)*|[^\W\d_]+)")
LEADING_MARKS = re.compile(r"^\W+")
BYTES_PER_PASS = 1 << 20
#: The windows of all items are marked in so many bits, whatever their number. Windows that
#: are marked by chance drop out in the join.
FILTER_BITS = 1 << 26
PROBES = 3

WINDOWS = "hash long, position int, size int"


def template_word(found: str) -> tuple[int, str]:
    """Kind of a word and its template form. `found` may start with a sentence end.

    A capital letter makes a name, unless the word is all capitals. At the start of a sentence
    it leaves the choice, and the form is that of a plain word.
    """
    starts_sentence = not found[0].isalnum()
    word = LEADING_MARKS.sub("", found) if starts_sentence else found
    lower = word.lower()
    if word[0].isdigit():
        return NUMBER, PLACEHOLDERS[NUMBER]
    if lower in UNITS:
        return UNIT, PLACEHOLDERS[UNIT]
    if word[0].isupper() and not word.isupper():
        return (EITHER, lower) if starts_sentence else (NAME, PLACEHOLDERS[NAME])
    return LITERAL, lower


def slot_value(found: str) -> str:
    """The number, name or unit that a placeholder stands for."""
    return LEADING_MARKS.sub("", found).lower()


def _describe(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct word's kind, and the hashes of its template form and of the word itself."""
    rows = np.empty((len(words), 3), np.int32)
    for row, found in zip(rows, words, strict=True):
        kind, form = template_word(found)
        row[0], row[1:] = kind, np.array([_code(form), _code(slot_value(found))], np.uint32).view(np.int32)
    return rows.ravel(), np.full(len(words), 3)


@cache
def _described() -> WordTable:
    return WordTable(_describe)


def _code(form: str) -> int:
    return xxhash.xxh32_intdigest(form)


@cache
def _name_code() -> np.uint64:
    return np.uint64(_code(PLACEHOLDERS[NAME]))


def _mixed(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hashes of windows that go on with one more word each."""
    hashes = (hashes ^ codes) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(29)


def _marks(hashes: np.ndarray, probe: int) -> np.ndarray:
    """The bit that each window has in the filter for one probe."""
    return (hashes * np.uint64(2 * probe + 1) >> np.uint64(11 * probe + 5)) & np.uint64(FILTER_BITS - 1)


def _hashes(codes: np.ndarray, kinds: np.ndarray, at: np.ndarray, size: int, most_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows at these places, in each reading that says enough.

    `codes` has the hashes of all template forms, and those of the words themselves.
    """
    slots, either = (kinds != LITERAL) & (kinds != EITHER), kinds == EITHER
    n = len(kinds) - size + 1
    hashes, sure, unsure = np.zeros(n, np.uint64), np.zeros(n, np.int16), np.zeros(n, np.int16)
    for k in range(size):
        hashes = _mixed(hashes, codes[0, k : k + n])
        sure += slots[k : k + n]
        unsure += either[k : k + n]
    plain = at[sure[at] <= most_slots]
    # A window goes on as two where a word may be a name.
    named = at[(unsure[at] > 0) & (sure[at] < most_slots)]
    named_hashes, names, used = np.zeros(len(named), np.uint64), np.zeros(len(named), np.int16), sure[named]
    for k in range(size):
        twice = np.flatnonzero(either[named + k] & (names + used < most_slots))
        code = np.concatenate((codes[0, named + k], np.full(len(twice), _name_code())))
        named_hashes = _mixed(np.concatenate((named_hashes, named_hashes[twice])), code)
        names, used, named = np.concatenate((names, names[twice] + 1)), np.concatenate((used, used[twice])), np.concatenate((named, named[twice]))
    named, named_hashes = named[names > 0], named_hashes[names > 0]
    dense = at[sure[at] + unsure[at] > most_slots]
    dense_hashes = np.ones(len(dense), np.uint64)
    for k in range(size):
        dense_hashes = _mixed(dense_hashes, codes[1, dense + k])
    return np.concatenate((plain, named, dense)), np.concatenate((hashes[plain], named_hashes, dense_hashes))


def _windows(texts: list[str], sizes: list[int], literals: int, whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's hash, text, position in the text and size."""
    words = [WORD.findall("\n" + text) for text in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    first_word = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    described = _described().look_up([word for of_text in words for word in of_text])[0].reshape(-1, 3)
    kinds, codes = described[:, 0], np.ascontiguousarray(described[:, 1:].T).view(np.uint32).astype(np.uint64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
    for size in sizes:
        if len(owner) >= size:
            inside = owner[: len(owner) - size + 1] == owner[size - 1 :]
            if whole and size < max(sizes):
                inside &= lengths[owner[: len(inside)]] == size
            at, hashes = _hashes(codes, kinds, np.flatnonzero(inside), size, size - literals)
            found.append((at, hashes, np.full(len(at), size, np.int32)))
    at, hashes, size_of = map(np.concatenate, zip(*found, strict=True))
    return hashes, owner[at], (at - first_word[owner[at]]).astype(np.int32), size_of


def template_windows(
    texts: DataFrame, key: str, text: str, sizes: list[int], literals: int, marked: np.ndarray | None = None
) -> DataFrame:
    """Template windows of each text: its `key`, its hash, position and size in words.

    A window with fewer than `literals` plain words stands for just these words, any other one
    for its template. With `marked`, only windows that are marked there; without, windows of
    less than the largest size only where they are the whole text.
    """
    shared = None if marked is None else texts.sparkSession.sparkContext.broadcast(marked)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in runs_of(batch["text"], BYTES_PER_PASS):
                hashes, owner, position, size = _windows(some, sizes, literals, whole=shared is None)
                for probe in range(PROBES if shared else 0):
                    bits = _marks(hashes, probe)
                    kept = np.flatnonzero(shared.value[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63)) & np.uint64(1))
                    hashes, owner, position, size = hashes[kept], owner[kept], position[kept], size[kept]
                found = {
                    "key": batch["key"].take(pa.array(done + owner)),
                    "hash": pa.array(hashes.view(np.int64)),
                    "position": pa.array(position),
                    "size": pa.array(size),
                }
                yield pa.RecordBatch.from_pydict(found)
                done += len(some)

    rows = texts.where(texts[text].isNotNull()).select(texts[key].alias("key"), texts[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(find, f"key {kind}, {WINDOWS}")


def _filter_of(windows: DataFrame) -> np.ndarray:
    """The bits that the windows set; the array's size is fixed."""
    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.concatenate([_marks(batch["hash"].to_numpy().view(np.uint64), probe) for probe in range(PROBES)])
            yield pd.DataFrame({"cell": (bits >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (bits & np.uint64(63))).view(np.int64)})

    marks = windows.select("hash").distinct().mapInPandas(positions, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    marked = np.zeros(FILTER_BITS // 64, np.uint64)
    marked[marks["cell"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64).view(np.uint64)
    return marked


class Template:
    """The words of a text with their kinds, template forms and values."""

    def __init__(self, text: str) -> None:
        found = WORD.findall("\n" + text)
        self.kinds, self.forms = zip(*map(template_word, found), strict=True) if found else ((), ())
        self.values = [slot_value(word) for word in found]


@dataclass(frozen=True)
class Match:
    """Stretches of an item's words that a text holds in order, up to the item's word `end`."""

    end: int
    first_shift: int
    covered: int
    unchanged: int
    names: dict[str, str]


def _stretches(item: Template, text: Template, shift: int, shortest: int) -> Iterator[tuple[int, int]]:
    """First word and end of each long enough stretch of the item that matches at this shift.

    Different words that start sentences match as names, if each always became the same one.
    """
    first = start = max(0, -shift)
    end = max(first, min(len(item.forms), len(text.forms) - shift))
    became: dict[str, set[str]] = {}
    for i in range(first, end):
        if item.kinds[i] in NAMES and text.kinds[i + shift] in NAMES:
            became.setdefault(item.values[i], set()).add(text.values[i + shift])

    def matches(i: int) -> bool:
        if item.forms[i] == text.forms[i + shift]:
            return True
        return item.kinds[i] in NAMES and text.kinds[i + shift] in NAMES and (item.values[i] == text.values[i + shift] or len(became[item.values[i]]) == 1)

    for i in range(first, end + 1):
        if i == end or not matches(i):
            if i - start >= shortest:
                yield start, i
            start = i + 1


def _joined(before: Match, item: Template, text: Template, first: int, end: int, shift: int) -> Match | None:
    """The match continued by a stretch, or nothing if one name would become two."""
    names, unchanged = dict(before.names), before.unchanged
    for i in range(first, end):
        value = text.values[i + shift]
        unchanged += item.values[i] == value
        if item.kinds[i] == text.kinds[i + shift] == NAME and names.setdefault(item.values[i], value) != value:
            return None
    return Match(end, before.first_shift, before.covered + end - first, unchanged, names)


def best_match(item: Template, text: Template, shifts: list[int], shortest: int, slack: int) -> Match | None:
    """The match that covers most of the item; of equal ones, the one with most words unchanged.

    `shifts` are the places of the item's start in the text that are looked at.
    """
    stretches = sorted((first, end, shift) for shift in shifts for first, end in _stretches(item, text, shift, shortest))
    ended: dict[int, list[Match]] = {}
    best = None
    for first, end, shift in stretches:
        options = [_joined(Match(first, shift, 0, 0, {}), item, text, first, end, shift)]
        for near in range(shift - slack, shift + slack + 1):
            for before in ended.get(near, ()):
                # Neither a word of the item nor one of the text counts twice.
                start = max(first, before.end, before.end + near - shift)
                if start < end and abs(shift - before.first_shift) <= slack:
                    options.append(_joined(before, item, text, start, end, shift))
        options = [match for match in options if match]
        if options:
            longest = max(options, key=lambda match: (match.covered, match.unchanged))
            ended.setdefault(shift, []).append(longest)
            best = max(filter(None, (best, longest)), key=lambda match: (match.covered, match.unchanged))
    return best


def _compared(window_words: int, min_coverage: float, slack: int):
    """For each text, those of its possible items that it holds."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, coverage, changed = [], [], [], []
            for row in range(len(batch)):
                text = Template(batch["text"][row].as_py())
                for place, possible in enumerate(batch["possible"][row]):
                    item = Template(possible["item_text"].as_py())
                    size = len(item.forms)
                    match = best_match(item, text, possible["shifts"].as_py(), min(window_words, size), slack)
                    if match and match.covered >= min_coverage * size:
                        rows.append(row)
                        items.append(batch["possible"].offsets[row].as_py() + place)
                        coverage.append(match.covered / size)
                        changed.append(match.unchanged < match.covered)
            every = batch["possible"].values.field("item")
            yield pa.RecordBatch.from_pydict(
                {
                    "document": batch["document"].take(pa.array(rows, pa.int64())),
                    "item": every.take(pa.array(items, pa.int64())),
                    "coverage": pa.array(coverage, pa.float64()),
                    "reparameterised": pa.array(changed, pa.bool_()),
                }
            )

    return compare


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 5,
    min_coverage: float = 0.8,
    most_slots: int = 2,
    slack: int = 8,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: the two keys, `coverage` (share of the item's words that lie in matching stretches
    of `window_words` or more) and `reparameterised` (whether some number, name or unit
    differs). Words may be missing or added as long as the match stays within `slack` words of
    its place. Windows with more than `most_slots` placeholders say too little as templates, so
    an item without any other window is found only where one of its windows stands unchanged.
    An item shorter than `window_words` is one window. NULL and empty texts match nothing, and
    rows with the same key count as one document.
    """
    items = benchmark.where(benchmark[item_key].isNotNull()).select(benchmark[item_key].alias("item"), benchmark[item_text].alias("item_text")).distinct()
    numbered = stored(items.where("item_text is not null").withColumn("number", F.monotonically_increasing_id()))
    literals = window_words - most_slots
    theirs = stored(template_windows(numbered, "number", "item_text", [*range(1, window_words + 1)], literals))
    sizes = [row[0] for row in theirs.select("size").distinct().collect()]
    ours = template_windows(documents, key, text, sizes, literals, _filter_of(theirs))
    item_windows = theirs.select(F.col("key").alias("number"), F.col("position").alias("item_position"), "hash", "size")
    places = ours.withColumnRenamed("key", "document").join(sent_if_small(item_windows), ["hash", "size"])
    shifts = places.groupBy("document", "number").agg(F.collect_set(F.col("position") - F.col("item_position")).alias("shifts"))
    possible = stored(shifts.join(numbered, "number").groupBy("document").agg(F.collect_list(F.struct("item", "item_text", "shifts")).alias("possible")))
    texts = documents.where(documents[text].isNotNull()).select(documents[key].alias("key"), documents[text].alias("text"))
    same = F.col("key").eqNullSafe(F.col("document"))
    # Few texts hold any window, so only they are moved.
    chosen = texts.join(sent_if_small(possible.select("document")), same, "left_semi")
    document_kind, item_kind = possible.schema["document"].dataType.simpleString(), numbered.schema["item"].dataType.simpleString()
    return (
        chosen.join(possible, same)
        .select("document", "text", "possible")
        .mapInArrow(_compared(window_words, min_coverage, slack), f"document {document_kind}, item {item_kind}, coverage double, reparameterised boolean")
        .groupBy("document", "item")
        .agg(F.max(F.struct("coverage", (~F.col("reparameterised")).alias("same"))).alias("best"))
        .select(F.col("document").alias(key), F.col("item").alias(item_key), "best.coverage", (~F.col("best.same")).alias("reparameterised"))
    )


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns unchanged."""
    columns = documents.columns
    name = free_name(documents, "identity")
    known = documents.withColumn(name, identity(documents))
    found = stored(find_benchmark_items(known, benchmark, key=name).select(name).distinct())
    return known.join(sent_if_small(found), name, "left_anti").select(*columns)
