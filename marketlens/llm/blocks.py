"""Many small numbers on their way through a shuffle, packed into lists by hash.

Rows of a few numbers cost the JVM far more to shuffle and group than numpy takes to sort
them. So tasks send lists of them, each for one block of hash values, and the receiving
tasks work on whole blocks. The number of blocks grows with the data, which keeps each
block small enough for one task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows in one list.
LISTED = 1 << 10


def packed(keys: np.ndarray, columns: list[np.ndarray], blocks: int) -> pa.RecordBatch:
    """Lists of the columns' rows, by the block that each row's hash puts it in."""
    block = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    order = np.argsort(block, kind="stable")
    block = block[order]
    starts = np.union1d(np.flatnonzero(np.diff(block)) + 1, np.arange(0, len(block), LISTED)).astype(np.int64)
    offsets = pa.array(np.append(starts, len(block)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(column.view(np.int64)[order])) for column in columns]
    return pa.RecordBatch.from_arrays([pa.array(block[starts].astype(np.int64)), *lists], ["block", *(f"c{i}" for i in range(len(columns)))])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of one block after another; the lists must come in the order of the blocks."""
    parts: list[list[np.ndarray]] = []
    last = None
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in pairwise(edges if len(blocks) else []):
            if parts and blocks[start] != last:
                yield [np.concatenate(columns) for columns in zip(*parts, strict=True)]
                parts = []
            last = blocks[start]
            parts.append([column.slice(start, end - start).flatten().to_numpy() for column in batch.columns[1:]])
    if parts:
        yield [np.concatenate(columns) for columns in zip(*parts, strict=True)]


def by_block(
    rows: DataFrame, send: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], work: Callable[[list[np.ndarray]], list[np.ndarray]], names: list[str], sent: int
) -> DataFrame:
    """Run `work` on each block of the `sent` columns that `send` packs from the rows.

    The results are columns of 64-bit integers with these names.
    """

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array(column.view(np.int64)) for column in work(columns)], names)

    lists = rows.mapInArrow(send, f"block long, {', '.join(f'c{i} array<long>' for i in range(sent))}")
    return lists.repartition("block").sortWithinPartitions("block").mapInArrow(receive, ", ".join(f"{name} long" for name in names))
