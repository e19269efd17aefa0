"""Documents that share most of their word shingles, found by PartEnum signatures.

Two sets with a Jaccard similarity of 0.8 have sizes within a factor of 0.8 and differ in a
quarter of the smaller set at most. So sets are compared within bands of sizes. In each band
the domain of all shingles is cut into partitions by hash, about as many as a set has
members, and a set's shingles in one partition are one token. A difference spoils one token
only, so two similar sets share all but few of their tokens. A signature is a subset of
partitions with the tokens in them: pairs of partitions in bands of small sets, single ones
in others. With the tokens in one order for all sets, it is enough to enumerate the subsets
of the first tokens: k + 1 (for pairs, k + 2), where k is the number of tokens that may be
spoilt. The order puts rare tokens first, so that a passage which many documents share
seldom makes a signature. Sets that share a signature are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from marketlens.llm.blocks import by_block, packed
from marketlens.llm.common import likely_wanted, stored, written
from marketlens.llm.graph import connected_components
from marketlens.llm.phrases import mixed, split_words
from marketlens.llm.words import slices_of

#: Two sets are similar if they share so many hundredths of all their members.
SIMILAR = 80
#: Bytes of text split into words in one go.
RUN = 1 << 22
#: Counters that tell common shingles from rare ones, how many of them are summed up together,
#: and the least count that a task reports.
COUNTERS, SUMMED, COMMON = 1 << 22, 1 << 12, 8
#: Bands of smaller sets have partitions of one possible shingle each, and the smallest ones pairs.
PARTITIONED, PAIRED = 64, 16
#: Signatures that a task sends at once, and words of the corpus for each block of signatures.
SENT, WORDS_PER_BLOCK = 1 << 20, 1 << 23
#: Larger groups are compared in tiles of at most so many sets by so many.
FEW, TILE = 8, 1 << 11
SKETCH_BITS = 1 << 10

BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; of all its words, if it has fewer."""
    for some in slices_of(texts, RUN):
        lowered = ((text or b"").lower().translate(BLANKS) for text in some.cast(pa.binary()).to_pylist())
        words = split_words(b"\n".join(lowered) + b"\n", end=ord("\n"))
        names = words.dictionary.to_pylist()
        codes = np.fromiter((xxhash.xxh64_intdigest(name) for name in names), np.uint64, len(names))[words.indices.to_numpy()]
        shingles = mixed([codes[i : len(codes) - width + 1 + i] for i in range(width)]) if len(codes) >= width else codes[:0]
        start = 0
        for end in np.flatnonzero(words.indices.to_numpy() == names.index(b"\n")).tolist():
            if end - start >= width:
                yield np.unique(shingles[start : end - width + 1])
            else:
                yield mixed([codes[i : i + 1] for i in range(start, end)]) if end > start else codes[:0]
            start = end + 1


def listed_counts(counts: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The counters of common shingles, as packed lists of places and counts, and each list's number."""
    common = np.flatnonzero(counts >= COMMON)
    lists, starts = np.unique(common // SUMMED, return_index=True)
    pairs = np.stack((common % SUMMED, counts[common]), axis=1)
    return lists.tolist(), [part.tobytes() for part in np.split(pairs, starts[1:])] if len(lists) else []


def common_levels(counted: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, in one byte: eight levels to every doubling.

    `counted` has the packed lists of all tasks (`sketch`) by their number (`counter`). They
    are summed up where they are, so that only the levels reach the driver.
    """

    def sum_up(lists: pa.Table) -> pa.Table:
        pairs = np.frombuffer(b"".join(lists["sketch"].to_pylist()), np.int64).reshape(-1, 2)
        sums = np.bincount(pairs[:, 0], pairs[:, 1], SUMMED)
        levels = np.minimum(8 * np.log2(1 + sums), 255).astype(np.uint8)
        return pa.table({"counter": lists["counter"].slice(0, 1), "levels": pa.array([levels.tobytes()], pa.binary())})

    levels = np.zeros((COUNTERS // SUMMED, SUMMED), np.uint8)
    for row in counted.groupBy("counter").applyInArrow(sum_up, "counter long, levels binary").collect():
        levels[row["counter"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PartEnum signatures of one sorted set, given how common each hash value is."""
    size, found = len(shingles), []
    band = 1 << size.bit_length() >> 1
    # Sets at the upper end of a band may be similar to some of the next band.
    for least in (band, 2 * band):
        if size < 4 or 100 * size < SIMILAR * least:
            continue
        tokens, common = shingles, counts[shingles & np.uint64(COUNTERS - 1)]
        if least >= PARTITIONED:
            part = shingles >> np.uint64(65 - least.bit_length())
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            tokens, common = np.add.reduceat(mixed([shingles]), starts), np.minimum.reduceat(common, starts)
        chosen = 2 if least < PAIRED else 1
        first = tokens[np.lexsort((tokens, common))[: size // 4 + chosen]]
        subsets = np.array(list(combinations(range(len(first)), 2))).T if chosen == 2 else [np.arange(len(first))]
        found.append(mixed([np.full(len(subsets[0]), least, np.uint64), *(first[i] for i in subsets)]))
    return np.concatenate(found) if found else shingles[:0]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR * (len(a) + len(b) - shared)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of some hash values, whether an odd number of members has it.

    Two sketches differ in no more bits than the sets have different members.
    """
    bits = np.bincount((shingles >> np.uint64(20) & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(bits & 1).tobytes()


def near_copies(documents: DataFrame, shingle_words: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, `n_shingles` and `component_id`.

    Documents are linked if their sets of word shingles have a Jaccard similarity of 0.8 or
    more; `component_id` is the smallest key that can be reached over links. A text with
    fewer words is one shingle. NULL and empty texts and those without words have no
    shingles and are linked with nothing. Documents without a key are linked too; a component
    without any key has a NULL `component_id`. Repeated rows stay repeated.

    Upper-case ASCII letters count as lower-case ones, and ASCII white space parts words.
    Shingles and sets are told apart by 64-bit hashes. Equal sets are compared once.
    """
    identity = F.struct(documents[key].isNull().alias("unnamed"), documents[key].alias("key"), F.xxhash64(documents[text]).alias("hash"))
    rows = documents.select(identity.alias("key"), documents[text].alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's set as a hash and its size; then how often common shingles occur."""
        names, counts = ["key", "node", "size", "counter", "sketch"], np.zeros(COUNTERS, np.int64)
        kind = None
        for batch in batches:
            kind, nodes, sizes, sketches = batch.schema[0].type, [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                nodes.append(xxhash.xxh64_intdigest(shingles.tobytes()))
                sizes.append(len(shingles))
                sketches.append(parity_sketch(shingles))
                np.add.at(counts, shingles & np.uint64(COUNTERS - 1), 1)
            none = pa.nulls(len(nodes), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), none, pa.array(sketches, pa.binary())], names)
        lists, packed_counts = listed_counts(counts)
        if kind is not None and lists:
            none = pa.nulls(len(lists), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(lists), kind), none, none, pa.array(lists, pa.int64()), pa.array(packed_counts, pa.binary())], names)

    schema = StructType([StructField("key", rows.schema["key"].dataType), *(StructField(name, LongType()) for name in ("node", "size", "counter")), StructField("sketch", BinaryType())])
    measured = written(rows.mapInArrow(measure, schema), "shingle-sets")
    counts = common_levels(measured.where("counter is not null").select("counter", "sketch"))
    found = measured.where("counter is null").drop("counter")
    nodes = written(found.where("size > 0").groupBy("node", "size").agg(F.min("key").alias("first_key"), F.first("sketch").alias("sketch")), "distinct-sets")
    blocks = 64 + (nodes.agg(F.sum("size")).first()[0] or 0) // WORDS_PER_BLOCK

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        signed: list[tuple[np.ndarray, int]] = []

        def sent() -> pa.RecordBatch:
            owners = np.repeat(np.array([node for _, node in signed], np.uint64), [len(s) for s, _ in signed])
            keys = np.concatenate([s for s, _ in signed])
            signed.clear()
            return packed(keys, [keys, owners], blocks)

        waiting = 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), shingle_words):
                node = xxhash.xxh64_intdigest(shingles.tobytes())
                if node in seen:
                    continue
                if len(seen) > SENT:
                    seen.clear()
                seen.add(node)
                signed.append((signatures(shingles, counts), node))
                waiting += len(signed[-1][0])
                if waiting > SENT:
                    yield sent()
                    waiting = 0
        if signed:
            yield sent()

    def shared(columns: list[np.ndarray]) -> list[np.ndarray]:
        """Signatures of two or more sets, with each of these."""
        keys, owners = columns
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])))
        keys, owners = keys[new], owners[new]
        again = keys[1:] == keys[:-1]
        often = np.concatenate((again, [False])) | np.concatenate(([False], again))
        return [keys[often], owners[often]]

    groups = written(by_block(rows.select("text"), sign, shared, ["signature", "node"], 2), "signature-groups")
    links = _verified_links(rows, nodes, groups, shingle_words)
    linked = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = linked.groupBy("component").agg(F.min("first_key").alias("component_id"))
    labels = linked.join(smallest, "component").select("node", "component_id")
    return found.join(labels, "node", "left").select(
        F.col("key.key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("size") == 0, F.col("key.key")).otherwise(F.col("component_id.key")).alias("component_id")
    )


def _verified_links(rows: DataFrame, nodes: DataFrame, groups: DataFrame, shingle_words: int) -> DataFrame:
    """Links between similar sets, enough to join all that are linked.

    Large groups mostly hold near copies, so each of their sets is first compared with the one
    in their middle. Sets of a group that are still apart then are compared with one another,
    those of large groups by sketches first.
    """
    candidates = stored(groups.select("node").distinct().join(nodes, "node").select("node", "first_key"))
    shared = likely_wanted(rows, "key", candidates.select("first_key"))
    texts = written(shared.join(candidates, F.col("key") == F.col("first_key")).select("node", "text"), "similar-texts")

    @arrow_udf(BooleanType())
    def alike(first: pa.Array, second: pa.Array) -> pa.Array:
        sets = zip(shingle_sets(first, shingle_words), shingle_sets(second, shingle_words), strict=True)
        return pa.array([similar(a, b) for a, b in sets], pa.bool_())

    @arrow_udf(BooleanType())
    def close(a: pa.Array, b: pa.Array, both: pa.Array) -> pa.Array:
        first, second = (np.frombuffer(b"".join(c.to_pylist()), np.uint64).reshape(len(c), SKETCH_BITS // 64) for c in (a, b))
        return pa.array(_may_be_similar(first, second, both.to_numpy()))

    def similar_pairs(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar; texts are fetched only for those with close sizes and sketches."""
        sketches = nodes.select("node", "size", "sketch")
        both = pairs.distinct().join(sketches.toDF("a", "size_a", "sketch_a"), "a").join(sketches.toDF("b", "size_b", "sketch_b"), "b")
        near = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * SIMILAR
        likely = stored(both.where(near).where(close("sketch_a", "sketch_b", F.col("size_a") + F.col("size_b"))).select("a", "b"))
        first, second = (likely_wanted(texts, "node", likely.select(side)).toDF(side, f"text_{side}") for side in ("a", "b"))
        compared = likely.join(first, "a").join(second, "b")
        return stored(compared.where(alike("text_a", "text_b")).select("a", "b"))

    # A set's signatures are common if it is close to the middle of its near copies.
    sizes = groups.groupBy("signature").agg(F.count("*").alias("sets"))
    central = groups.join(sizes, "signature").groupBy("node").agg(F.sum("sets").alias("central"))
    placed = groups.join(central, "node")
    middle = placed.groupBy("signature").agg(F.count("*").alias("sets"), F.max(F.struct("central", "node")).alias("middle"))
    near = placed.join(middle.where(F.col("sets") > FEW), "signature").groupBy("node").agg(F.max("middle")["node"].alias("b"))
    links = similar_pairs(near.where("node != b").select(F.col("node").alias("a"), "b"))
    # Then with the closest one that is still apart, and at last with all of those.
    for closest in (True, False):
        left = written(_labelled(groups, links), "groups-apart")
        sizes = left.groupBy("signature").agg(F.count("*").alias("sets"))
        small = left.join(sizes.where(F.col("sets") <= FEW), "signature").drop("sets")
        one, other = small.toDF("signature", "a", "of_a"), small.toDF("signature", "b", "of_b")
        pairs = one.join(other, "signature").where("of_a < of_b").select("a", "b")
        large = left.join(sizes.where(F.col("sets") > FEW), "signature").join(nodes.select("node", "size", "sketch"), "node")
        pairs = _close_in_tiles(large, True) if closest else pairs.unionByName(_close_in_tiles(large, False))
        links = stored(links.unionByName(similar_pairs(pairs)))
    return links


def _may_be_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sketches differ in no more bits than similar sets with these sizes in sum can."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return apart * (100 + SIMILAR) <= sizes * (100 - SIMILAR)


def _close_in_tiles(groups: DataFrame, closest: bool) -> DataFrame:
    """Pairs of sets in large groups that are apart, and may be similar by size and sketch.

    A group is dealt into slots, and each pair of slots is one tile with a task's work. Only
    pairs whose sketches are close leave it; with `closest`, one for each set.
    """
    slots = F.ceil(F.col("sets") / TILE).cast("int")
    dealt = groups.withColumn("slot", F.pmod(F.xxhash64("node"), slots).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), slots - 1)))
    tiles = dealt.select("signature", F.least("slot", "with").alias("low"), F.greatest("slot", "with").alias("high"), "slot", "node", "component", "size", "sketch")

    def compare(tile: pa.Table) -> pa.Table:
        low, high, slot, node, component, size = (tile[name].to_numpy() for name in ("low", "high", "slot", "node", "component", "size"))
        sketch = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(len(node), SKETCH_BITS // 64)
        rows, columns = np.flatnonzero(slot == low[0]), np.flatnonzero(slot == high[0])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for i in rows:
            # Within one slot, each pair is looked at once.
            others = columns[columns > i] if low[0] == high[0] and not closest else columns
            others = others[component[others] != component[i]]
            others = others[_may_be_similar(sketch[others], sketch[i], size[others] + size[i])]
            if closest and len(others):
                apart = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64)
                others = others[np.argmin(apart)][None]
            found.append((np.full(len(others), node[i]), node[others]))
        a, b = (np.concatenate(part) if part else node[:0] for part in zip(*found, strict=True)) if found else (node[:0], node[:0])
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return tiles.groupBy("signature", "low", "high").applyInArrow(compare, "a long, b long")


def _labelled(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The component of each set in each group that still holds several components."""
    labelled = groups.join(connected_components(links), "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    several = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return labelled.join(several.select("signature"), "signature")
