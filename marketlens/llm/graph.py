"""Connected components by repeated joins, for links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node` and `component`, its smallest reachable node, for all linked nodes.

    `links` has two columns of the same ordered type; direction, repeats, self-links and
    NULLs don't matter. Each pass ties every node's larger neighbours to its smallest
    one, then every node to the smallest below it, until each component is a star.
    The number of passes grows with the logarithm of a component's diameter. A node with
    very many links is aggregated before the shuffle, and its join can be split.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where((F.col(a) != F.col(b)) & F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct()
    )
    state = _checksum(edges)
    while state[0]:
        edges = stored(_tie_below(_tie_above(edges)))
        state, before = _checksum(edges), state
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _tie_above(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("smallest"))
    return (
        both.join(smallest, "high").where("low > high")
        .select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _tie_below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    others = edges.join(smallest, "high").where("low > smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return others.unionByName(smallest.select("high", F.col("smallest").alias("low"))).distinct()


def _checksum(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]
