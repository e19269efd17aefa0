"""Splitting text as tokenizers do, and results kept per distinct word.

Running text repeats its words, so whatever depends on one word alone (its token ids, the
token counts of its prefixes) is worked out once per distinct word and then looked up.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

#: Distinct words kept by one Python process, by the table that it used last, unless the table
#: sets another number. With more, it starts afresh.
WORDS_KEPT = 300_000


BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")
#: What tokenizers take for white space. Python also counts U+001C to U+001F.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Unicode has letters and numbers up to here only.
LAST_LETTER = 0x33FFF
#: Kinds of characters that words consist of; `UNKNOWN` ones are settled by a tokenizer only.
SPACE, LETTER, NUMBER, MARK, UNKNOWN = range(5)
#: The pattern by which `distinct_words` splits texts.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def newer_characters(category: str) -> set[str]:
    """Characters that only the tokenizer library's newer tables put in the category."""
    unknown = "".join(c for c in map(chr, range(LAST_LETTER + 1)) if unicodedata.category(c) == "Cn")
    found = Split(Regex(rf"\p{{{category}}}+"), "removed", invert=True).pre_tokenize_str(unknown)
    return {character for piece, _ in found for character in piece}


@cache
def character_class(category: str, last: int) -> str:
    """The inside of a regular expression's class: the category's code points up to `last`."""
    newer = newer_characters(category)
    ranges: list[list[int]] = []
    for code in range(last + 1):
        if unicodedata.category(chr(code)).startswith(category) or chr(code) in newer:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"{re.escape(chr(first))}-{re.escape(chr(end))}" for first, end in ranges)


class TextPattern:
    r"""A pattern with `\p{L}`, `\p{N}` and `\s` as tokenizers read them.

    Python looks up characters of 16 bits in a table but others range by range, so texts
    without any of those get a pattern without their ranges.
    """

    def __init__(self, pattern: str) -> None:
        self.short, self.full = (re.compile(self._spelled(pattern, last)) for last in (0xFFFF, 0x10FFFF))

    @staticmethod
    def _spelled(pattern: str, last: int) -> str:
        def spell(found: re.Match[str]) -> str:
            inside = re.sub(r"\\p\{(\w+)\}|\\s", lambda m: character_class(m[1], last) if m[1] else WHITE_SPACE, found[0])
            return inside if found[0][0] == "[" else f"[{inside}]"

        return re.sub(r"\[[^\]]*\]|\\p\{\w+\}|\\s", spell, pattern)

    def for_text(self, text: str) -> re.Pattern[str]:
        return self.short if text.isascii() or not BEYOND_16_BITS.search(text) else self.full

    def findall(self, text: str) -> list[str]:
        return self.for_text(text).findall(text)


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point. A newer library may know those that are `UNKNOWN` here."""
    known = {"L": LETTER, "N": NUMBER}
    kinds = np.full(0x110000, UNKNOWN, np.uint8)
    for code in range(LAST_LETTER + 1):
        category = unicodedata.category(chr(code))
        if category != "Cn":
            kinds[code] = known.get(category[0], MARK)
    kinds[[ord(character) for character in WHITE_SPACE]] = SPACE
    return kinds


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def distinct_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of all texts, each word's place among them, and how many each text has.

    Words are what `WORDS` finds in texts without `UNKNOWN` characters.
    """
    # The blanks at the end leave room to look for endings.
    letters = code_points("\n".join([*texts, "\n\n"]))
    kinds = character_kinds()[letters]
    starts = kinds == NUMBER
    starts[1:] |= kinds[1:] != kinds[:-1]
    starts[0] = True
    apostrophes = np.flatnonzero((letters == ord("'")) & starts)
    for ending in ENDINGS:
        found = apostrophes
        for place, letter in enumerate(ending, 1):
            found = found[letters[found + place] == ord(letter)]
        starts[found + 1] = False
        starts[found + 1 + len(ending)] = True
    inside = kinds != SPACE
    starts &= inside
    inner = letters[inside]
    # Short strings are quicker to tell apart, so the words are looked up in UTF-8.
    widths = 1 + (inner > 0x7F).view(np.uint8) + (inner > 0x7FF) + (inner > 0xFFFF)
    offsets = np.append(0, np.cumsum(widths, dtype=np.int64))[np.append(np.flatnonzero(starts[inside]), len(inner))]
    data = pa.py_buffer(inner.tobytes().decode("utf-32-le").encode())
    words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]).dictionary_encode()
    ends = np.cumsum([len(text) + 1 for text in texts])
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), np.diff(np.searchsorted(np.flatnonzero(starts), ends), prepend=0)


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class _Numbered(dict[str, int]):
    """Numbers words as they come and remembers which are new."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordTable:
    """An array of numbers for each distinct word, from `work_out(words)`.

    `work_out` returns the arrays of all the words end to end, and their lengths.
    """

    in_use: WordTable | None = None

    def __init__(self, work_out: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], keep: int = WORDS_KEPT) -> None:
        self.work_out, self.keep = work_out, keep
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbered()
        self.values = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)

    def look_up(self, words: list[str], places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The words' arrays end to end, and the length of each; with `places`, of the words at these."""
        if len(self.numbers) > self.keep:
            self._clear()
        if WordTable.in_use is not self:
            if WordTable.in_use:
                WordTable.in_use._clear()
            WordTable.in_use = self
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            values, lengths = self.work_out(self.numbers.new)
            self.values = np.concatenate((self.values, values.astype(np.int32)))
            self.lengths = np.concatenate((self.lengths, lengths.astype(np.int32)))
            self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
            self.numbers.new = []
        if places is not None:
            at = at[places]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths, dtype=np.int64)
        shift = np.repeat(self.starts[at] - ends + lengths, lengths)
        shift += np.arange(len(shift))
        return self.values[shift], lengths


def sums_by(lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of the values; a run may be empty."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(lengths, dtype=np.int64)
    return total[ends] - total[ends - lengths]


def slices_of(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in runs of about `size` bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(first, last - first)
        first = last


def runs_of(texts: pa.Array, size: int) -> Iterator[list[str]]:
    """The same runs as Python strings, one run at a time. NULL reads as empty."""
    for some in slices_of(texts, size):
        yield [text or "" for text in some.to_pylist()]
