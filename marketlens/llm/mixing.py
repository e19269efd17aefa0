"""Mixing sources to target weights by repeating or thinning out their documents.

A source's repetition rate is its target over its size, both in words. Each document is
taken floor(rate) times, and once more if a draw that depends on its id and a seed falls
below the rate's fraction. Among a few seeds, each source uses the one that brings its words
closest to the target, so small sources and sources with a few huge documents come near too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import free_name, sent_if_small, stored

#: Draws that each source chooses from.
SEEDS = 32


def words_in(text: Column) -> Column:
    """Number of words: runs without ASCII white space. 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _draw(key: Column, seed: int | Column) -> Column:
    """A number from 0 to 1 that the key and the seed decide."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed) if isinstance(seed, int) else seed), 11) * F.lit(2.0**-53)


def cycled_weights(weights: tuple[float, ...]) -> Column:
    """The weights in turn over the sources in code point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return F.get(F.array(*map(F.lit, weights)), (rank - 1) % len(weights)).cast("double")


def source_targets(sizes: DataFrame, weight: Column, most_repeats: float) -> DataFrame:
    """Columns `source`, `source_size` and `target` from rows of `source` and `size`.

    The sources share the total size by weight. A target stops at `most_repeats` times its
    source's size, and the others share the excess by weight. One row per source; the
    targets need all of them in order, so this last step runs over that small table.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    most = F.col("source_size") * float(most_repeats)
    fill = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # If the sources before this one stand at their most, the rest share what remains at this
    # level. It rises up to the first source that stays below its most, and falls after it.
    full = F.coalesce(F.sum(most).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least(most, F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def mixing_plan(sizes: DataFrame, weight: Column, most_repeats: float = 3.0) -> DataFrame:
    """Per source: `source`, `source_size`, `target`, `rate` and `seed`.

    `sizes` has a row per document with `key`, `source` and `size`. A source without words
    has rate 0.
    """
    targets = source_targets(sizes, weight, most_repeats).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    targets = sent_if_small(stored(targets))
    fraction = F.col("rate") % 1
    tried = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source")
        .agg(F.array(*(F.sum(F.when(_draw(F.col("key"), seed) < fraction, F.col("size")).otherwise(0)) for seed in range(SEEDS))).alias("extra"))
        .withColumnRenamed("source", "of")
    )
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    off = F.transform("extra", lambda words: F.abs(words - missing))
    return stored(
        targets.join(tried, F.col("source").eqNullSafe(F.col("of")))
        .select("source", "source_size", "target", "rate", (F.array_position(off, F.array_min(off)) - 1).cast("int").alias("seed"))
    )


def with_copies(documents: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Add `source_size`, `target` and `copies`: how often the mix takes each document.

    Rows with the same key in one source share the draw. Documents with a NULL source are a
    source of their own.
    """
    renamed = {column: free_name(documents, f"plan_{column}") for column in plan.columns}
    known = sent_if_small(plan.withColumnsRenamed(renamed))
    of, size, target, rate, seed = (F.col(renamed[c]) for c in ("source", "source_size", "target", "rate", "seed"))
    copies = F.floor(rate) + F.when(_draw(documents[key], seed) < rate % 1, 1).otherwise(0)
    return (
        documents.join(known, documents[source].eqNullSafe(of))
        .withColumns({"source_size": size, "target": target, "copies": copies.cast("int")})
        .drop(*renamed.values())
    )


def document_sizes(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Key, source and number of words of every document, computed once."""
    return stored(documents.select(documents[key].alias("key"), documents[source].alias("source"), words_in(documents[text]).alias("size")))


def mix(documents: DataFrame, weights: tuple[float, ...], most_repeats: float = 3.0) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, columns unchanged."""
    plan = mixing_plan(document_sizes(documents), cycled_weights(weights), most_repeats)
    columns = documents.columns
    taken = with_copies(documents, plan).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)
