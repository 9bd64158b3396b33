"""Links between similar rows that share a bucket.

Similarity searches first put rows into buckets so that similar rows meet in
at least one, then compare within buckets.  Comparing visits each bucket
once, sorted, and yields only as many links as connect what is similar, so a
bucket of many alike rows gives a chain of links rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.frames import Scratch

#: Rows of a bucket that one task compares; larger buckets are cut in blocks.
BLOCK_ROWS = 20_000

#: Finds links among rows: (bucket starts, columns) -> (left rows, right rows).
Linker = Callable[[np.ndarray, dict[str, pa.Array]], tuple[np.ndarray, np.ndarray]]


def links(rows: DataFrame, sizes: DataFrame, linker: Linker, scratch: Scratch,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (``a``, ``b``) between the ``node`` values of similar rows.

    ``rows`` has ``bucket``, ``node`` (both long) and what the linker reads;
    ``sizes`` has ``bucket`` and about how many rows it holds.  A bucket
    beyond ``block_rows`` is dealt into blocks by hash, and every two of its
    blocks meet in a task of their own, so no comparison is left out and no
    task holds a whole hot bucket.
    """
    hot = scratch.store(sizes.filter(F.col("rows") > block_rows).select(
        "bucket", F.ceil(F.col("rows") / block_rows).cast("int").alias("blocks")))
    if hot.isEmpty():
        dealt, keys = rows, ["bucket"]
    else:
        own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
        dealt = rows.join(hot, "bucket", "left").withColumn("own", F.coalesce(own, F.lit(0))) \
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks"), F.lit(1)) - 1))) \
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")) \
            .drop("blocks", "own", "other")
        keys = ["bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            columns = {name: table.column(name).combine_chunks() for name in table.column_names}
            left, right = linker(starts, columns)
            node = columns["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[left]), pa.array(node[right])], ["a", "b"])
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete key groups from sorted batches, with the row at
    which each group starts; groups of one row are left out."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool):
        differs = np.zeros(max(table.num_rows - 1, 0), bool)
        for key in keys:
            values = table.column(key).to_numpy()
            differs |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(differs) + 1])
        end = table.num_rows if last else int(starts[-1])
        starts = starts if last else starts[:-1]
        sizes = np.diff(np.append(starts, end))
        keep = np.repeat(sizes > 1, sizes)
        shared = table.slice(0, end).filter(pa.array(keep))
        sizes = sizes[sizes > 1]
        return shared, np.cumsum(sizes) - sizes, table.slice(end)
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[0].column(k)[0] == batch.column(k)[-1] for k in keys):
            held.append(batch)  # still the same group: only joined once it ends
            continue
        shared, starts, rest = cut(pa.Table.from_batches([*held, batch]), False)
        held = rest.combine_chunks().to_batches()
        if len(starts):
            yield shared, starts
    if held:
        shared, starts, _ = cut(pa.Table.from_batches(held), True)
        if len(starts):
            yield shared, starts


def spread(size: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is similar among ``size`` rows.

    From a first row, all rows similar to it are linked and taken out, then
    those similar to each of them, until none is left to reach; then the next
    row starts.  A row is compared with the rows not yet reached only, which
    keeps every connection and gives fewer links than rows.
    """
    rest = np.arange(size)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            row = reached.pop()
            near = similar(row, rest)
            for other in rest[near].tolist():
                yield row, other
                reached.append(other)
            rest = rest[~near]
