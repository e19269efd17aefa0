"""The corpus operators applied to stored tables; each job takes (spark, folder).

Tokenizer files are looked up in the folder that `TOKENIZER_DIR` names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from marketlens.llm import decontamination, language, mixing, neighbours, phrases, quality, secrets, shards, similarity, simhash, token_counts, token_store
from marketlens.llm.common import new_folder

TOKEN_LIMIT = 1024
MIX_WEIGHTS = (5.0, 2.0, 1.0)
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predicted_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 2 of 4."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.train(documents.where(~held_out))
    return language.label_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.size("lang_spans").alias("spans")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_prefix_tokens(documents, tokenizer_file("byte_bpe_50k.json"))
    n_tokens = token_counts.tokens_in(F.col("prefix_tokens")).cast("long")
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    sizes = mixing.document_sizes(_table(spark, folder, "documents"))
    plan = mixing.mixing_plan(sizes, mixing.cycled_weights(MIX_WEIGHTS))
    taken = mixing.with_copies(sizes, plan, key="key")
    return taken.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


@arrow_udf(LongType())
def _ids_crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """CRC-32 of each list of ids, written as unsigned 32-bit integers, lowest byte first."""
    for lists in batches:
        values, ends = np.asarray(lists.values).astype("<u4", copy=False), np.asarray(lists.offsets)
        data = memoryview(np.ascontiguousarray(values)).cast("B")
        yield pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.int64())


def stored_tokens(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents' token ids, written to files in the shared folder and read back."""
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(documents, tokenizer_file("word_bpe_49k.json"), END_ID, folder)
    return token_store.read_tokens(spark, folder)


def token_id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's stored token ids."""
    tokens = stored_tokens(spark, _table(spark, folder, "documents").select("doc_id", "text"))
    return tokens.select("doc_id", "start", "n_tokens", _ids_crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels outside fold 1 of 3."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    scored = quality.score_quality(documents, quality.train(documents, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal size, equal texts together where sizes allow."""
    return shards.shard_documents(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents, shown by its first characters and a digest."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "place", F.substring("value", 1, 4).alias("begins"), F.sha2("value", 256).alias("digest"), "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return phrases.collocations(_table(spark, folder, "documents"), least=10, most=2000)


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of five-word shingles, and group of near copies, of every document."""
    return similarity.near_copies(_table(spark, folder, "documents"), shingle_words=5)
