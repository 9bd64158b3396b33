"""Connected components by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.frames import Scratch


def _union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each batch of links: one link from every node to the
    smallest node that the batch connects it with."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            root = x
            while (up := parent.setdefault(root, root)) != root:
                root = up
            while parent[x] != root:
                parent[x], x = root, parent[x]
            return root
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        pairs = [(x, find(x)) for x in list(parent)]
        pairs = [(x, root) for x, root in pairs if x != root]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)],
                                         ["node", "root"])


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every
    node of ``edges`` (two long columns) that is not a root itself.

    Tasks first union the links they hold.  Then rounds of two steps hang
    each node's larger neighbours, and next its smaller ones, below the
    smallest node it knows, until nothing moves; the rounds grow with the
    logarithm of a component's length.  A node with very many links is only
    ever grouped by partial minima and joined, never gathered.
    """
    tree = scratch.store(edges.mapInArrow(_union, "node long, root long").distinct())
    before = None
    while True:
        state = tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if state == before or not state[0]:
            return tree
        before = state
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"),
                                                                       F.col("least").alias("root")).distinct()
        larger = scratch.store(larger)
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root != least") \
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        tree = scratch.store(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct())
