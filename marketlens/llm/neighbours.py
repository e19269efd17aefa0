"""Approximate nearest neighbours by largest inner product, over a neighbour graph.

NN-descent builds the graph: neighbours of a neighbour are likely neighbours, so each pass
compares all vectors that share a neighbour and keeps the best found for each. A query then
walks the graph greedily: it keeps a pool of the best vectors seen and looks at the
neighbours of those it hasn't visited yet, until all of the pool is visited.

Both work on one signed byte per component; the scores that are returned come from the
original vectors. Spark joins move the vectors, and tasks compare blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.common import sent_if_small, stored, written

#: Vectors compared with each other at a time; larger groups are split by hash.
BLOCK = 64
#: Cells of a task's comparison tables.
CELLS_PER_PASS = 1 << 21
#: Blocks that a task scores at a time.
BLOCKS_PER_PASS = 1_000


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns `id` and `vector` (doubles) of the vectors that can be compared.

    Left out are vectors without a key, NULL or zero ones, those with NULL or non-finite
    components, and those of another length than most; of equally frequent lengths, the
    largest counts.
    """
    rows = vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(finite & F.exists("vector", lambda x: x != 0))
    usual = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.col("count").desc(), F.col("length").desc()).first()
    return valid.where(F.size("vector") == (usual["length"] if usual else 0))


def _inner(one: Column | str, other: Column | str) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _codes(vectors: DataFrame) -> DataFrame:
    """Columns `id`, `code` and `query`: each vector as bytes, as a point and as a query.

    A point gets one more component that makes all points equally long; a query has 0 there.
    So points that are near each other serve the same queries, however long their vectors.
    """
    longest, largest = vectors.agg(F.sqrt(F.max(_inner("vector", "vector"))), F.max(F.array_max(F.transform("vector", F.abs)))).first()

    def coded(as_query: bool):
        @arrow_udf("binary")
        def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                rows = np.asarray(batch.flatten()).reshape(len(batch), -1) / longest
                scale = 127 * longest / largest
                rest = np.zeros(len(rows)) if as_query else np.sqrt(np.maximum(0, 1 - (rows**2).sum(axis=1)))
                if as_query:
                    rows = rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))
                both = np.clip(np.rint(np.column_stack((rows, rest)) * scale), -127, 127).astype(np.int8)
                yield pa.array([row.tobytes() for row in both], pa.binary())

        return code

    return vectors.select("id", coded(False)("vector").alias("code"), coded(True)("vector").alias("query"))


def _as_rows(codes: pa.Array) -> np.ndarray:
    data = b"".join(codes.to_pylist())
    return np.frombuffer(data, np.int8).reshape(len(codes), -1).astype(np.float32)


def _compared(most: int):
    """For each member of a block, the `most` nearest others that pass its bar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            members, sizes = lists.flatten(), np.diff(np.asarray(lists.offsets))
            ids, bars = np.asarray(members.field("id")), np.asarray(members.field("bar"))
            first = np.cumsum(sizes) - sizes
            by_size = np.argsort(sizes, kind="stable")
            done = 0
            while done < len(by_size):
                upto = len(by_size)
                while upto > done + 1 and (upto - done) * int(sizes[by_size[upto - 1]]) ** 2 > CELLS_PER_PASS:
                    upto = done + max(1, (upto - done) // 2)
                some, done = by_size[done:upto], upto
                width = int(sizes[some].max())
                if width < 2:
                    continue
                at = first[some][:, None] + np.arange(width)
                real = np.arange(width) < sizes[some][:, None]
                at[~real] = 0
                wanted = np.flatnonzero(real.ravel())
                codes = _as_rows(members.field("code").take(pa.array(at.ravel()[wanted])))
                rows = np.zeros((at.size, codes.shape[1]), np.float32)
                rows[wanted] = codes
                rows = rows.reshape(*at.shape, -1)
                near = rows @ rows.transpose(0, 2, 1)
                near[~np.broadcast_to(real[:, None, :], near.shape)] = -np.inf
                near[:, np.arange(width), np.arange(width)] = -np.inf
                keep = min(most, width - 1)
                best = np.argpartition(-near, keep - 1, axis=2)[:, :, :keep]
                near = np.take_along_axis(near, best, 2)
                block, member, place = np.nonzero((near > bars[at][:, :, None]) & real[:, :, None])
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": pa.array(ids[at[block, member]]),
                        "near": pa.array(near[block, member, place]),
                        "id": pa.array(ids[at[block, best[block, member, place]]]),
                    }
                )

    return compare


def _blocks(members: DataFrame, group: str) -> DataFrame:
    """Gather `id`, `bar` and `code` by group, large groups in several blocks."""
    large = members.groupBy(group).agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK)
    blocks = stored(large.select(group, F.ceil(F.col("rows") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("id", group), F.coalesce("blocks", F.lit(1))).alias("block")
    return (
        members.join(sent_if_small(blocks), group, "left")
        .select(group, block, F.struct("id", "bar", "code").alias("member"))
        .groupBy(group, "block")
        .agg(F.collect_list("member").alias("members"))
    )


def _nearest(found: DataFrame, codes: DataFrame, degree: int) -> DataFrame:
    """Each node's nearest neighbours among those found, with its own code and bar."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("near", "id")), asc=False), 1, degree)
    nodes = found.groupBy("node").agg(best.alias("neighbours"))
    bar = F.when(F.size("neighbours") >= degree, F.element_at("neighbours", -1)["near"]).otherwise(float("-inf"))
    return stored(
        codes.join(nodes, codes["id"] == nodes["node"], "left").select("id", "code", "neighbours", F.coalesce(bar, F.lit(float("-inf"))).cast("float").alias("bar"))
    )


def _around(graph: DataFrame) -> DataFrame:
    """For each `node`: itself, its neighbours, and the nodes that it is a neighbour of."""
    edges = graph.select(F.col("id").alias("node"), F.explode("neighbours.id").alias("other"))
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    return both.join(graph.select(F.col("id"), "bar", "code"), F.col("other") == F.col("id")).select("node", "id", "bar", "code")


def neighbour_graph(codes: DataFrame, degree: int = 32, passes: int = 5, starts: int = 4) -> DataFrame:
    """The `degree` nearest neighbours found for each vector: `id`, `code`, `neighbours`, `bar`.

    The first neighbours come from blocks of vectors on the same side of random planes,
    and from one random grouping, which ties distant regions together.
    """
    count = codes.count()
    planes = max(0, int(np.ceil(np.log2(max(1, count) / BLOCK))))

    @arrow_udf("array<bigint>")
    def sides(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = _as_rows(batch)
            normals = np.random.default_rng(7).standard_normal((rows.shape[1], starts, planes)).astype(np.float32)
            bits = np.tensordot(rows, normals, 1) > 0
            yield pa.array((bits @ (1 << np.arange(planes)) * starts + np.arange(starts)).astype(np.int64).tolist(), pa.list_(pa.int64()))

    at_random = F.array(-1 - F.pmod(F.xxhash64("id"), F.lit(max(1, count // BLOCK))))
    lowest = F.lit(float("-inf")).cast("float").alias("bar")
    start = codes.select(F.explode(F.concat(sides("code"), at_random)).alias("group"), "id", lowest, "code")
    found = _blocks(start, "group").mapInArrow(_compared(degree), "node long, near float, id long")
    graph = _nearest(found, codes, degree)
    for _ in range(passes):
        known = graph.select(F.col("id").alias("node"), F.explode("neighbours").alias("n")).select("node", "n.near", "n.id")
        found = _blocks(_around(graph), "node").mapInArrow(_compared(degree // 2), "node long, near float, id long")
        graph = _nearest(known.unionByName(found), codes, degree)
    return graph


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's ids and codes as two strings of bytes, which pass quickly from join to task."""
    for batch in batches:
        lists = batch["members"]
        members, ends = lists.flatten(), np.asarray(lists.offsets) - lists.offsets[0].as_py()
        ids, codes = np.asarray(members.field("id")), members.field("code").to_pylist()
        spans = list(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
        packed = {"node": batch["node"], "ids": [ids[a:b].tobytes() for a, b in spans], "codes": [b"".join(codes[a:b]) for a, b in spans]}
        yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in packed.items()})


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inner product of a query with each member of a block, if it passes the query's bar."""
    for batch in batches:
        for first in range(0, len(batch), BLOCKS_PER_PASS):
            some = batch.slice(first, BLOCKS_PER_PASS)
            packed = some["ids"].to_pylist()
            ids = np.frombuffer(b"".join(packed), np.int64)
            owner = np.repeat(np.arange(len(some)), [len(block) // 8 for block in packed])
            codes = np.frombuffer(b"".join(some["codes"].to_pylist()), np.int8).reshape(len(ids), -1).astype(np.float32)
            near = np.einsum("ij,ij->i", codes, _as_rows(some["query"])[owner])
            queries = np.asarray(some["query_id"])[owner]
            kept = np.flatnonzero((near > np.asarray(some["bar"])[owner]) & (ids != queries))
            yield pa.RecordBatch.from_pydict({"query_id": pa.array(queries[kept]), "near": pa.array(near[kept]), "id": pa.array(ids[kept])})


def search(graph: DataFrame, queries: DataFrame, pool: int = 256, step: int = 64, passes: int = 12) -> DataFrame:
    """Columns `query_id`, `near` and `id`: the best `pool` vectors found for each query.

    `queries` has `id` and `query`; each must be a node of the graph, where its walk starts.
    Every pass visits the best `step` vectors of each pool that it hasn't visited yet.
    """
    around = _blocks(_around(graph), "node").mapInArrow(_packed, "node long, ids binary, codes binary").repartition("node").sortWithinPartitions("node").persist()
    asked = queries.select(F.col("id").alias("query_id"), "query")
    lowest = F.lit(float("-inf")).cast("float")
    pools = asked.select("query_id", F.array().cast("array<struct<near:float,id:bigint,visited:boolean>>").alias("pool"))
    visits = asked.select("query_id", F.col("query_id").alias("node"), lowest.alias("bar"))
    for _ in range(passes):
        found = (
            visits.join(asked, "query_id")
            .join(around, "node")
            .select("query_id", "query", "bar", "ids", "codes")
            .mapInArrow(_scored, "query_id long, near float, id long")
        )
        before = pools.select("query_id", F.explode("pool").alias("p")).select("query_id", "p.near", "p.id", "p.visited")
        visited = visits.select("query_id", F.col("node").alias("id"), F.lit(True).alias("now"))
        before = before.join(visited, ["query_id", "id"], "left").select("query_id", "near", "id", (F.col("visited") | F.coalesce("now", F.lit(False))).alias("visited"))
        every = found.withColumn("visited", F.lit(False)).unionByName(before).repartition("query_id")
        once = every.groupBy("query_id", "id").agg(F.max("near").alias("near"), F.max("visited").alias("visited"))
        best = F.slice(F.sort_array(F.collect_list(F.struct("near", "id", "visited")), asc=False), 1, pool)
        # Files, unlike checkpoints, don't carry on what the planner has inferred so far.
        pools = written(once.groupBy("query_id").agg(best.alias("pool")), "pools")
        bar = F.when(F.size("pool") >= pool, F.element_at("pool", -1)["near"]).otherwise(lowest).alias("bar")
        open_ones = F.slice(F.filter("pool", lambda p: ~p["visited"]), 1, step)
        visits = pools.select("query_id", F.explode(open_ones).alias("v"), bar).select("query_id", F.col("v.id").alias("node"), "bar")
        if not visits.limit(1).count():
            break
    around.unpersist()
    return pools.select("query_id", F.explode("pool").alias("p")).select("query_id", "p.near", "p.id")


def nearest_vectors(vectors: DataFrame, is_query: Column, most: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `most` nearest vectors found for each query: `query_id`, `rank`, `vec_id`, `score`.

    Queries are the rows of `vectors` for which `is_query`, a condition on the key column,
    holds; they are not their own neighbours. The score is the inner product of the original
    vectors; equal scores rank the smaller id first. Vectors that can't be compared
    take no part. Of rows with the same id, one counts.

    The graph holds each distinct vector once, so that copies don't crowd out other neighbours.
    """
    content = F.md5(F.array_join(F.transform("vector", lambda x: F.when(x == 0, 0.0).otherwise(x).cast("string")), " "))
    usable = stored(usable_vectors(vectors, key, vector).dropDuplicates(["id"]).withColumn("content", content))
    if not usable.limit(1).count():
        return usable.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    repeated = stored(usable.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1").select("content", "first"))
    known = stored(usable.join(sent_if_small(repeated), "content", "left").select("id", "vector", "first", F.coalesce("first", "id").alias("node")))
    distinct = known.where("id = node").select("id", "vector")
    codes = stored(_codes(distinct))
    graph = neighbour_graph(codes.select("id", "code"))
    asked = stored(known.select(F.col("id").alias(key), "node").where(is_query).select(F.col(key).alias("query_id"), "node"))
    starts = stored(codes.select("id", "query").join(asked.select(F.col("node").alias("id")).distinct(), "id"))
    found = search(graph, starts, pool=max(256, 4 * most)).select("query_id", "id")
    # A query's own vector counts for the copies of it.
    found = found.unionByName(starts.select(F.col("id").alias("query_id"), "id"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    closest = (
        found.join(distinct, "id")
        .join(distinct.select(F.col("id").alias("query_id"), F.col("vector").alias("query_vector")), "query_id")
        .select("query_id", "id", _inner("query_vector", "vector").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most + 1)
    )
    # One more than asked for, as the query itself may be among them.
    place = F.row_number().over(Window.partitionBy("first").orderBy("id"))
    copies = known.where("first is not null").select("first", "id").withColumn("place", place).where(F.col("place") <= most + 1)
    copies = stored(copies.groupBy("first").agg(F.collect_list("id").alias("ids")))
    each = closest.join(sent_if_small(copies), closest["id"] == copies["first"], "left").select(
        F.col("query_id").alias("node"), "score", F.explode(F.coalesce("ids", F.array("id"))).alias("vec_id")
    )
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, most + 1)
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, most)
    return (
        each.groupBy("node").agg(best.alias("best"))
        .join(sent_if_small(asked), "node")
        .select("query_id", F.posexplode(others).alias("place", "b"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.below")).alias("score"))
    )
