"""Token ids of a corpus as Parquet files, in order, for selective reads.

One row per document holds its ids as a list, in ascending order of the document's key.
The ids are dictionary-encoded and the sorted columns delta-encoded. Row groups and pages
have set sizes, and page indexes let a reader fetch the ids of a range of documents, or
the metadata alone, without the rest. A small second table holds where each part starts
in the whole sequence of ids.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from marketlens.llm.words import UNKNOWN, WORDS, WordTable, byte_letters, character_kinds, code_points, distinct_words, runs_of, sums_by

BYTES_PER_PASS = 1 << 20
OWN_COLUMNS = ("part", "start", "n_tokens", "ids")
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


class TextEncoder:
    """Token ids of texts, without any that mark beginning or end.

    If the tokenizer lower-cases and splits text into words first, each distinct word is
    encoded once. Texts with special tokens' strings or with characters that this
    Python's character data doesn't settle are encoded whole, as with other tokenizers.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        described = json.loads(definition)
        self.specials = [token["content"] for token in described["added_tokens"]]
        steps = (described["pre_tokenizer"] or {}).get("pretokenizers", [])
        normal = [step["type"] for step in (described["normalizer"] or {}).get("normalizers", [])]
        self.by_word = (
            [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and (steps[0]["behavior"], steps[0]["invert"], steps[1]["use_regex"]) == ("Removed", True, False)
            and steps[0]["pattern"] == {"Regex": WORDS}
            and bool(described["model"].get("end_of_word_suffix"))
            and normal == ["NFC", "Replace", "Lowercase"]
            and described["normalizer"]["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
        )
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = CharDelimiterSplit(" ")
        self.letters = "".join((byte_letters() | {ord(" "): " "}).values())
        if self.by_word:
            vocabulary, suffix = described["model"]["vocab"], described["model"]["end_of_word_suffix"]
            self.last = np.zeros(1 + max(vocabulary.values()), bool)
            self.last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.table = WordTable(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, encoded in one go; the last one of each word tells that it is."""
        letters = codecs.charmap_decode(" ".join(words).encode("utf-8"), "strict", self.letters)[0]
        ids = np.array(self.words.encode_batch_fast([letters], add_special_tokens=False)[0].ids, np.int32)
        return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def _splits(self, text: str) -> bool:
        if not self.by_word or any(special in text for special in self.specials):
            return False
        return text.isascii() or "Σ" not in text and not (character_kinds()[code_points(text)] == UNKNOWN).any()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of each text's ids."""
        whole = {at: text for at, text in enumerate(texts) if not self._splits(text)}
        words, places, of_text = distinct_words(["" if at in whole else unicodedata.normalize("NFC", text).lower() for at, text in enumerate(texts)])
        ids, lengths = self.table.look_up(words, places)
        counts = sums_by(of_text, lengths)
        if not whole:
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for at, found in zip(whole, self.tokenizer.encode_batch_fast(list(whole.values()), add_special_tokens=False), strict=True):
            parts[at] = np.array(found.ids, np.int32)
            counts[at] = len(parts[at])
        return np.concatenate(parts), counts


@cache
def _encoder(definition: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share the machine's cores already
    return TextEncoder(definition)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with one more after each text."""
    ends = np.cumsum(counts + 1) - 1
    filled = np.full(len(ids) + len(counts), end_id, np.int32)
    inside = np.ones(len(filled), bool)
    inside[ends] = False
    filled[inside] = ids
    return filled, counts + 1


def write_tokens(documents: DataFrame, tokenizer: str | os.PathLike, end_id: int, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode the texts and write them to a new folder.

    Every document ends with `end_id`; one that is NULL or empty holds nothing else. All
    columns but the text are kept as metadata, unless named like one of the format's own
    (`part`, `start`, `n_tokens`, `ids`). Rows without a key come first, and rows with the
    same key stand side by side, in order of their texts.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    kept = [c for c in documents.columns if c != text and c.lower() not in OWN_COLUMNS]
    rows = documents.select(*kept, documents[text].alias("text_") if text in kept else documents[text])
    rows = rows.repartitionByRange(rows[key]).sortWithinPartitions(rows[key], rows.columns[-1]).withColumn("part", F.spark_partition_id())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = _encoder(definition.value), 0
        for batch in batches:
            done = 0
            for some in runs_of(batch.column(len(kept)), BYTES_PER_PASS):
                ids, counts = with_end(*encoder.encode(some), end_id)
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids))
                part = batch.slice(done, len(some))
                columns = [*part.columns[: len(kept)], part.column(len(kept) + 1), pa.array(start + ends - counts), pa.array(counts.astype(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *OWN_COLUMNS])
                start, done = start + int(ends[-1]), done + len(some)

    schema = StructType([f for f in rows.schema.fields if f.name in kept])
    schema = schema.add("part", IntegerType()).add("start", LongType()).add("n_tokens", LongType()).add("ids", ArrayType(IntegerType()))
    sorted_columns = {f"parquet.enable.dictionary#{c}": "false" for c in (key, "start")}
    rows.mapInArrow(encode, schema).write.options(
        **{"parquet.writer.version": "PARQUET_2_0", "parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.size": str(PAGE_BYTES), **sorted_columns}
    ).parquet(f"{folder}/documents")
    sizes = spark.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", before.alias("part_start")).coalesce(1).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: metadata, `start`, `n_tokens` and `ids`.

    `start` is the number of ids of all documents before this one. Only columns that are
    used are read, and a filter on the key skips the pages of other documents.
    """
    documents, parts = spark.read.parquet(f"{folder}/documents"), spark.read.parquet(f"{folder}/parts")
    columns = [F.col("start") + F.col("part_start") if c == "start" else F.col(c) for c in documents.columns if c != "part"]
    names = [c for c in documents.columns if c != "part"]
    return documents.join(parts, "part").select(*(c.alias(n) for c, n in zip(columns, names, strict=True)))
