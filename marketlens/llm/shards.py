"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. All start in shards that a hash gives them. Then, pass
by pass, the documents of a group move to the shard that already holds most of the
group, as far as that shard has room. Documents without links come last and fill what is
left, from the largest to the smallest, so the shards end up almost equally large.

The documents of a group that start in one shard move together as a part. So the passes
work on a few small rows per group, even for a group that holds a third of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

GROUP = ["text_hash", "text_crc32"]
#: Rows that share one running sum; their number per bucket doesn't grow with the table.
BUCKET_ROWS = 20_000


def _share(*columns: Column | str, seed: int) -> Column:
    """A number from 0 to 1 that the columns and the seed decide."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) * F.lit(2.0**-53)


def _by_shard(rows: DataFrame, shards: int, amount: str, column: str = "shard") -> list[float]:
    """The sum of an amount for each shard; as many numbers as shards come to the driver."""
    found = {row[0]: float(row[1]) for row in rows.groupBy(column).agg(F.sum(amount)).collect()}
    return [found.get(shard, 0.0) for shard in range(shards)]


def _lookup(values: list[float], index: Column | str) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.col(index) if isinstance(index, str) else index)


def propagate(parts: DataFrame, shards: int, quota: float, passes: int = 8) -> DataFrame:
    """Move each group's parts towards the shard that holds most of the group.

    `parts` has the group's columns, `part`, `size` and `shard`. No shard takes in more than
    its `quota` leaves room for: if more wants in, hash-chosen groups move first and others
    try again later.
    """
    for number in range(passes):
        held = parts.groupBy(*GROUP, "shard").agg(F.sum("size").alias("size"))
        tie = F.xxhash64(*GROUP, "shard")
        goal = held.groupBy(*GROUP).agg(F.max_by("shard", F.struct("size", tie)).alias("goal"))
        wishes = stored(parts.join(goal, GROUP))
        movers = wishes.where("shard != goal")
        wanted = _by_shard(movers, shards, "size", "goal")
        if not any(wanted):
            break
        room = [max(0.0, quota - size) for size in _by_shard(wishes, shards, "size")]
        chance = [min(1.0, free / wish) if wish else 1.0 for free, wish in zip(room, wanted, strict=True)]
        moves = (F.col("shard") != F.col("goal")) & (_share(*GROUP, seed=number) < _lookup(chance, "goal")) & (F.col("size") <= _lookup(room, "goal"))
        if not wishes.where(moves).limit(1).count():
            break
        parts = wishes.withColumn("shard", F.when(moves, F.col("goal")).otherwise(F.col("shard"))).drop("goal")
    return stored(parts)


def _within_quota(parts: DataFrame, shards: int, quota: float) -> DataFrame:
    """Parts without those that hash order puts beyond a shard's quota."""
    for number in range(20):
        held = _by_shard(parts, shards, "size")
        if all(size <= quota for size in held):
            break
        kept = [min(1.0, quota / size) if size else 1.0 for size in held]
        parts = stored(parts.where(_share(*GROUP, "part", seed=100 + number) < _lookup(kept, "shard")))
    return parts


def _numbered(rows: DataFrame, of: str, amount: Column, name: str) -> DataFrame:
    """Add the running sum of the amount over rows with the same `of`, bucket by bucket."""
    totals = rows.groupBy(of, "bucket").agg(F.sum(amount).alias("total"))
    before = F.sum("total").over(Window.partitionBy(of).orderBy("bucket")) - F.col("total")
    within = Window.partitionBy(of, "bucket").orderBy("key", *GROUP).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn(name, F.sum(amount).over(within))
    return placed.join(totals.select(of, "bucket", before.alias("before")), [of, "bucket"]).withColumn(name, F.col(name) + F.col("before")).drop("before")


def _fill(free: DataFrame, shards: int, held: list[float], target: float) -> DataFrame:
    """Give each row a `shard` so that all shards come close to the target size.

    Rows are laid out along a line, class by class from the largest size, and each shard gets
    a stretch in proportion to the room it has left. What a cut leaves uneven, the
    smaller classes even out.
    """
    free = stored(_numbered(free.withColumn("class", F.floor(F.log2("size"))), "class", F.col("size"), "reach"))
    classes = {row[0]: float(row[1]) for row in free.groupBy("class").agg(F.sum("size")).collect()}
    shard = F.lit(None).cast("int")
    held = list(held)
    for number in sorted(classes, reverse=True):
        room = [max(0.0, target - size) for size in held]
        scale = classes[number] / (sum(room) or 1.0)
        cuts, total = [], 0.0
        for one in room[:-1]:
            total += one * scale
            cuts.append(total)
        middle = F.col("reach") - F.col("size") / 2
        stretch = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= middle)) if cuts else F.lit(0)
        for at, size in enumerate(_by_shard(free.where(F.col("class") == number).withColumn("shard", stretch), shards, "size")):
            held[at] += size
        shard = F.when(F.col("class") == number, stretch).otherwise(shard)
    return free.withColumn("shard", shard).drop("class", "reach")


def shard_documents(documents: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the text's UTF-8 bytes plus 1, and 1 for NULL, which counts as an empty text.
    `slot` numbers the documents of a shard from 0. Groups of equal texts stay in one shard
    where sizes allow; groups larger than a shard are split. Repeated rows stay repeated.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    content = F.coalesce(documents[text], F.lit(""))
    rows = documents.select(
        documents[key].alias("key"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.xxhash64(content).alias("text_hash"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
    )
    rows = stored(rows.withColumn("part", F.floor(_share("key", *GROUP, seed=1) * shards).cast("int")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    target = total / shards
    buckets = max(1, count // (BUCKET_ROWS * shards))

    grouped = rows.groupBy(*GROUP, "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    linked = grouped.groupBy(*GROUP).agg(F.sum("rows").alias("rows")).where("rows > 1").select(*GROUP)
    parts = stored(grouped.drop("rows").join(linked, GROUP).withColumn("shard", F.col("part")))
    parts = _within_quota(propagate(parts, shards, target), shards, target)

    known = rows.withColumn("bucket", F.floor(_share("key", *GROUP, seed=2) * buckets))
    settled = stored(known.join(parts.select(*GROUP, "part", "shard"), [*GROUP, "part"], "left"))
    held = _by_shard(settled.where("shard is not null"), shards, "size")
    filled = _fill(settled.where("shard is null").drop("shard"), shards, held, target)
    every = stored(settled.where("shard is not null").unionByName(filled))
    return _numbered(every, "shard", F.lit(1), "slot").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot")
    )
