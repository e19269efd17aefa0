"""Helpers that several operators share."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Make checkpoints go to the folder that `spark.checkpoint.dir` names.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is not None:
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(folder)


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the checkpoint folder."""
    use_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def sampled_by_hash(rows: DataFrame, key: Column, most: int, seed: int) -> DataFrame:
    """About `most` rows (all, if there are fewer), the same ones on every run."""
    share = most / max(most, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))


#: Up to so many small rows go to every task, so that the other side needs no shuffle.
MOST_SENT = 200_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """Mark rows of a few short columns for broadcasting, if there are few enough."""
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


#: Bits that tell wanted keys from others, and how many `bitmap_construct_agg` puts in one row.
WANTED_BITS, ROW_BITS = 1 << 25, 1 << 15


def likely_wanted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows without most of those whose key isn't in the only column of `wanted`.

    A join with the wanted keys finds the same rows as before, but fewer of them go through
    its shuffle. Tasks get one bit for each hash value, however many keys there are.
    """
    bit = F.pmod(F.xxhash64(wanted.columns[0]), F.lit(WANTED_BITS))
    table = np.zeros((WANTED_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in wanted.groupBy(F.floor(bit / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits")).collect():
        table[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    bits = rows.sparkSession.sparkContext.broadcast(table.ravel())

    @arrow_udf(BooleanType())
    def marked(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array(bits.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return rows.where(marked(F.pmod(F.xxhash64(key), F.lit(WANTED_BITS))))


def identity(documents: DataFrame, key: str = "doc_id", text: str = "text") -> Column:
    """The key, NULLs ordered last, and for documents without one a digest of the text."""
    digest = F.when(documents[key].isNull(), F.coalesce(F.md5(documents[text].cast("binary")), F.lit("")))
    return F.struct(documents[key].isNull().alias("unnamed"), documents[key].alias("key"), digest.alias("digest"))


def free_name(frame: DataFrame, name: str) -> str:
    """A column name like `name` that no column of the frame has, whatever its case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no one uses yet, in the folder that all machines share."""
    use_checkpoint_folder(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from Parquet files in the shared folder."""
    folder = new_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
