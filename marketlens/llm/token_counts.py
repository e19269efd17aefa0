"""Exact token counts at every prefix of a text, for byte-level BPE tokenizers.

A prefix's encoding is the encoding of a shorter prefix and one last token, so the counts
follow one from another: `count[i] = count[i - length of last token] + 1`. The last token
is the one that the tokenizer leaves beside the shorter prefix's last token when it encodes
the two together. With a count at every prefix, how many tokens a cut text has and where to
cut it for a budget are lookups, without encoding again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from marketlens.llm.words import WHITE_SPACE, TextPattern, WordTable, byte_letters, runs_of, sums_by

#: Bytes of text counted at a time; bounds a task's memory.
BYTES_PER_PASS = 1 << 20
#: Neighbouring tokens remembered as left apart or merged.
PAIRS_KEPT = 400_000
#: Distinct words whose counts are remembered; working them out is most of the cost.
UNITS_KEPT = 700_000
#: Runs of white space whose counts are remembered.
SPACES_KEPT = 1_000
#: White space with the word, number or marks after it; how it splits depends on nothing else.
UNIT = r"\s*(?:(?<! )'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+"
CONTRACTION = r"'(?:[stmd]|re|ve|ll)"


class PrefixCounter:
    """Token counts of all prefixes of a text, as the tokenizer in `definition` gives them."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        described = json.loads(definition)
        split = described["pre_tokenizer"] or {}
        if described["normalizer"] or split.get("type") != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer are counted by prefix")
        self.specials = sorted((token["content"] for token in described["added_tokens"]), key=len, reverse=True)
        self.model = tokenizer.model
        self.ids = {letters: number for letters, number in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.letters = {number: letters for letters, number in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.byte_letters = byte_letters()
        self.apart: dict[tuple[int, int], bool] = {}
        self.spaces: dict[str, list[int]] = {}
        self.recent: tuple[str, list[int], list[int]] = "", [0], [-1]
        self.ordinary_unit = TextPattern(UNIT)
        special = "|".join(map(_escaped, self.specials))
        self.unit = TextPattern(rf"\s*[^\s\p{{L}}\p{{N}}]*?(?:{special})|{UNIT}") if special else self.ordinary_unit
        self.contraction = re.compile(CONTRACTION)
        self.table = WordTable(self._work_out, UNITS_KEPT)

    def _stays_apart(self, before: int, token: int) -> bool:
        """Whether both tokens remain when their letters are encoded together; -1: no token."""
        if len(self.apart) >= PAIRS_KEPT:
            self.apart.clear()
        letters = self.letters.get(before, "") + self.letters[token]
        found = [x.id for x in self.model.tokenize(letters)]
        known = self.apart[before, token] = found == ([token] if before < 0 else [before, token])
        return known

    def piece_counts(self, piece: str) -> list[int]:
        """Counts at the prefixes of a piece that the tokenizer doesn't split before merging."""
        letters = piece if piece.isalpha() and piece.isascii() else piece.encode("utf-8", "replace").decode("latin-1").translate(self.byte_letters)
        size = len(letters)
        # What the piece shares with the one before it is known already.
        before, counts, last = self.recent
        shared = 0
        for one, other in zip(letters, before, strict=False):
            if one != other:
                break
            shared += 1
        counts, last = counts[: shared + 1], last[: shared + 1]
        token_of, apart = self.ids.get, self.apart.get
        for end in range(shared + 1, size + 1):
            for start in range(end - self.longest if end > self.longest else 0, end):
                token = token_of(letters[start:end])
                if token is not None:
                    fits = apart((last[start], token))
                    if fits or fits is None and self._stays_apart(last[start], token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        self.recent = letters, counts, last
        if size == len(piece):
            return counts[1:]
        ends = np.cumsum([len(c.encode("utf-8", "replace")) for c in piece])
        return [counts[end] for end in ends]

    def unit_counts(self, unit: str) -> list[int]:
        """Counts at the prefixes of white space and what follows it."""
        for special in self.specials:
            if unit.endswith(special):
                counts = [0]
                for part in self.ordinary_unit.findall(unit):
                    counts += [counts[-1] + n for n in self.unit_counts(part)] if part != unit or special not in part else self._plain_counts(part)
                return [*counts[1:-1], counts[len(unit) - len(special)] + 1]
        return self._plain_counts(unit)

    def _plain_counts(self, unit: str) -> list[int]:
        word = unit.lstrip(WHITE_SPACE)
        space = unit[: len(unit) - len(word)]
        if not space:
            if len(unit) > 1 and self.contraction.fullmatch(unit):
                mark, whole = self.piece_counts("'")[0], self.piece_counts(unit)[-1]
                return [mark, *(mark + n for n in self.piece_counts(unit[1:])[:-1]), whole]
            return self.piece_counts(unit)
        counts = self.spaces.get(space)
        if counts is None:
            if len(self.spaces) >= SPACES_KEPT:
                self.spaces.clear()
            counts = self.spaces[space] = self.piece_counts(space)
        if not word:
            return counts
        # The last white space stands alone, or with the word if it is a blank.
        before = counts[-2] if len(space) > 1 else 0
        if space[-1] == " ":
            return counts + [before + n for n in self.piece_counts(" " + word)[1:]]
        before += self.piece_counts(space[-1])[-1]
        return counts + [before + n for n in self._plain_counts(word)]

    def _work_out(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        in_order = sorted(range(len(units)), key=units.__getitem__)
        found: list[list[int]] = [[]] * len(units)
        for at in in_order:
            found[at] = self.unit_counts(units[at])
        return np.array([n for counts in found for n in counts], np.int32), np.fromiter(map(len, found), np.int32, len(found))

    def prefix_counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts at all prefixes of all texts end to end, and the texts' lengths."""
        units = [self.unit.findall(text) for text in texts]
        counts, lengths = self.table.look_up([unit for of_text in units for unit in of_text])
        whole = counts[np.cumsum(lengths, dtype=np.int64) - 1]
        of_text = np.fromiter(map(len, units), np.int64, len(units))
        before = np.cumsum(whole, dtype=np.int64) - whole
        first = np.cumsum(of_text) - of_text
        before -= np.repeat(before[np.minimum(first, len(before) - 1)] if len(before) else first, of_text)
        return counts + np.repeat(before, lengths).astype(np.int32), sums_by(of_text, lengths)


def _escaped(text: str) -> str:
    return "".join(c if c.isalnum() else f"\\{c}" for c in text)


@cache
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def count_prefix_tokens(documents: DataFrame, tokenizer: str | os.PathLike, text: str = "text") -> DataFrame:
    """Add `prefix_tokens`: the token count of the text's first 1, 2, 3, ... characters.

    `tokenizer` is the path of a `tokenizers` JSON file. No tokens are added at either end;
    special tokens' strings within a text count as these tokens. The list is empty for a
    text that is NULL or empty. A column named `prefix_tokens` is replaced; all others stay.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.drop("prefix_tokens")
    at = rows.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            done = 0
            for some in runs_of(batch.column(at), BYTES_PER_PASS):
                counts, lengths = counter.prefix_counts(some)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), pa.array(counts))
                part = batch.slice(done, len(some))
                done += len(some)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "prefix_tokens"])

    return rows.mapInArrow(count, StructType([*rows.schema.fields]).add("prefix_tokens", ArrayType(IntegerType())))


def tokens_in(prefix_tokens: Column, characters: Column | int | None = None) -> Column:
    """The number of tokens of the text, or of its first so many characters."""
    if characters is None:
        return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0))
    upto = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(prefix_tokens))
    return F.when(upto > 0, F.get(prefix_tokens, upto - 1)).otherwise(0)


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """The length of the longest prefix that has at most `budget` tokens."""
    from_end = F.array_position(F.transform(F.reverse(prefix_tokens), lambda n: n <= budget), True)
    return F.when(from_end > 0, F.size(prefix_tokens) - from_end + 1).otherwise(0).cast("int")
