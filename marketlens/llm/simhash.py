"""SimHash near-duplicates: 64-bit text fingerprints, linked at a small bit distance.

A fingerprint holds, for each of 64 bits, whether more than half of the text's word
shingles have that bit set in their hash, so texts that share most shingles get
fingerprints that differ in few bits. Links are found by multi-index hashing: the
fingerprint is cut into segments, and two fingerprints within `max_distance` bits must
agree up to a smaller distance in one segment. Every fingerprint is stored under its own
segment values and looked up under all values in a small Hamming ball around them; the
whole distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.common import free_name, identity, sent_if_small, stored
from marketlens.llm.graph import connected_components
from marketlens.llm.words import runs_of

FINGERPRINT_BITS = 64
SEED = 42
#: Shingle hashes that one pass of bit counting holds; bounds a task's memory.
HASHES_PER_PASS = 1 << 18
#: Bytes of text held as Python strings at a time.
BYTES_PER_PASS = 1 << 20
#: Eight counters of eight bits each fit a 64-bit word, so a run may hold 255 hashes.
RUN = 255


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of every shingle of the text; the whole text is one if it has fewer words."""
    words = text.lower().split()
    if not words:
        return []
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    last = shingle_words - 1
    return [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)]


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set, lowest bit first."""
    runs = np.arange(0, len(hashes), RUN)
    counts = np.empty((8, 8), np.int64)
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, runs).astype("<u8").view(np.uint8).reshape(-1, 8)
        counts[:, shift] = sums.sum(axis=0, dtype=np.int64)
    return counts.ravel()


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned integer; zero for a text without words."""
    hashes = np.array(shingle_hashes((text or "").encode("utf-8", "replace"), shingle_words), np.uint64)
    if not len(hashes):
        return 0
    counts = sum(set_bits(hashes[i : i + HASHES_PER_PASS]) for i in range(0, len(hashes), HASHES_PER_PASS))
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, text: str = "text") -> Column:
    """The fingerprint of each text as a signed 64-bit integer, zero without words.

    Upper-case ASCII letters count as lower-case ones, and ASCII white space parts words.
    """

    @arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            each = (text_fingerprint(t, shingle_words) for some in runs_of(texts, BYTES_PER_PASS) for t in some)
            yield pa.array(np.fromiter(each, np.uint64, len(texts)).view(np.int64))

    return fingerprint(documents[text])


def near_fingerprints(fingerprints: DataFrame, max_distance: int, segments: int = 2) -> DataFrame:
    """Pairs (`a`, `b`) of different fingerprints at most `max_distance` bits apart.

    `fingerprints` has one column, `fingerprint`, without repeats. Two fingerprints within
    the distance agree up to `max_distance // segments` bits in one segment at least, so
    a lookup of all values in that ball finds every pair. Long segments keep chance
    matches rare in very large corpora; the rows grow with the number of fingerprints.
    Raises if the balls are so wide that a lookup would need more than 10,000 rows.
    """
    width = FINGERPRINT_BITS // segments
    radius = max_distance // segments
    masks = _ball(width, radius)
    if len(masks) * segments > 10_000:
        raise ValueError("use more segments for so large a distance")
    at = F.explode(F.array(*(F.lit(s) for s in range(segments)))).alias("segment")
    low_bits = F.lit((1 << width) - 1)

    def segment_value(name: str) -> Column:
        return F.expr(f"shiftrightunsigned({name}, segment * {width})").bitwiseAND(low_bits)

    table = fingerprints.select(F.col("fingerprint").alias("b"), at).withColumn("value", segment_value("b"))
    # Either partner's ball holds the other's value. The one whose lowest differing bit is
    # unset looks the other up, which halves the lookups.
    value = F.col("own")
    lookups = (
        fingerprints.select(F.col("fingerprint").alias("a"), at)
        .withColumn("own", segment_value("a"))
        .withColumn("mask", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))))
        .where(value.bitwiseAND(F.col("mask")).bitwiseAND(F.negative(F.col("mask"))) == 0)
        .select("a", "segment", value.bitwiseXOR(F.col("mask")).alias("value"), (F.col("mask") == 0).alias("same"))
    )
    return (
        lookups.join(table, ["segment", "value"])
        .where(F.when(F.col("same"), F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b")))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
    )


def _ball(width: int, radius: int) -> list[int]:
    """All bit masks of `width` bits with at most `radius` bits set."""
    masks = [0]
    edge = [(0, 0)]
    for _ in range(radius):
        edge = [(mask | 1 << bit, bit + 1) for mask, start in edge for bit in range(start, width)]
        masks += [mask for mask, _ in edge]
    return masks


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row per document: its key, `fingerprint` (16 hex digits) and `component_id`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits;
    `component_id` is the smallest key that can be reached over links. Texts that are NULL,
    empty or without words have fingerprint zero and are linked like any others. Repeated
    rows stay repeated. Documents without a key are linked too, and a component without
    any key has a NULL `component_id`. An empty table gives an empty result.

    Equal fingerprints are one node, so a large group of copies never makes pairs.
    """
    rows = stored(documents.select(documents[key].alias("key"), fingerprints(documents, shingle_words, text).alias("fingerprint")))
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("first_key")))
    components = connected_components(near_fingerprints(nodes.select("fingerprint"), max_distance))
    linked = nodes.join(components, nodes["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_key", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first_key").alias("component_id"))
    labels = linked.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; columns unchanged.

    Documents without an id are told apart by their texts and stay only if nothing in their
    group has an id. Of rows with the same id and fingerprint, one stays.
    """
    columns = documents.columns
    name = free_name(documents, "identity")
    known = documents.withColumn(name, identity(documents))
    groups = stored(near_duplicates(known, shingle_words, max_distance, key=name))
    others = groups.where(F.col(name) != F.col("component_id")).select(name).distinct()
    left = known.join(sent_if_small(stored(others)), name, "left_anti")
    if groups.count() > groups.select(name).distinct().count():
        left = left.dropDuplicates([name])
    return left.select(*columns)
