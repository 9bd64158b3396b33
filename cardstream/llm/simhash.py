"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits are found by pigeonring filtering: of d bits
dealt over the ring of m segments of a fingerprint, some chain of consecutive
segments keeps within d/m bits per segment at every one of its lengths.  The
first two steps of the chain make the bucket keys, the others prune a
bucket's candidates, and only what is left is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.llm.buckets import links, spread
from cardstream.llm.components import components
from cardstream.llm.frames import Scratch

HASH_SEED = 42

#: Buckets up to this size are compared pair by pair, all at once.
SMALL_BUCKET = 12


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles of a text: bit i is 1 if it
    is set in over half of the shingles' XXH64 values.  No words give 0."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        words = [b" ".join(words)]
        shingle = 1
    total, ones = len(words) - shingle + 1, np.zeros(64, "int64")
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    for done in range(0, total, 1 << 16):
        n = min(1 << 16, total - done)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
        ones += np.unpackbits(hashes.view("u1").reshape(n, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, shingle: int = 4) -> Column:
    """Fingerprints of a text column, over ASCII-lower-cased words."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return of(F.col(text) if isinstance(text, str) else text)


class Ring:
    """The segments of a 64-bit fingerprint for a maximum distance."""

    def __init__(self, max_distance: int):
        self.max_distance, self.segments = max_distance, max_distance + 1
        edges = np.linspace(0, 64, self.segments + 1).round().astype(int)
        self.shift, self.bits = edges[:-1], np.diff(edges)
        mask = [((1 << int(b)) - 1) << int(s) for s, b in zip(self.shift, self.bits)]
        #: chain[i][n]: the bits of the n + 1 segments from segment i on.
        self.chain = np.array([[sum(mask[(i + k) % self.segments] for k in range(n + 1))
                                for n in range(self.segments)] for i in range(self.segments)], "u8")
        #: Differing bits that a chain of n + 1 segments may have.
        self.budget = [(n + 1) * max_distance // self.segments for n in range(self.segments)]

    def keys(self, prints: np.ndarray, neighbours: bool) -> tuple[np.ndarray, np.ndarray]:
        """(row, bucket) of fingerprints: for every start segment, its value
        and the next one's.  With ``neighbours``, rows whose next segment has
        an even number of ones also visit the buckets one bit away there.  Two
        values a bit apart differ in that parity, so one of them visits the
        other and no pair within the first two budgets (0 and 1) is missed."""
        rows, out = [], []
        index = np.arange(len(prints))
        for i in range(self.segments):
            j = (i + 1) % self.segments
            first, second = ((prints >> np.uint64(self.shift[k])) & np.uint64((1 << int(self.bits[k])) - 1)
                             for k in (i, j))
            rows.append(index)
            out.append(self._bucket(i, first, second))
            if neighbours:
                even = np.bitwise_count(second) % 2 == 0
                for bit in range(self.bits[j]):
                    rows.append(index[even])
                    out.append(self._bucket(i, first[even], second[even] ^ np.uint64(1 << bit)))
        return np.concatenate(rows), np.concatenate(out)

    @staticmethod
    def _bucket(start: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The start segment in the top 6 bits over a hash of both values;
        should two buckets fall together, near() still tells them apart."""
        mixed = first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)
        return np.uint64(start << 58) | (mixed ^ (mixed >> np.uint64(31))) >> np.uint64(6)

    def near(self, start: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs are near: first by chains from segment ``start`` that
        outgrow no budget, then by all bits."""
        differ = a ^ b
        left = np.arange(len(differ))
        for n in range(2, self.segments):
            chain = self.chain[start[left], n]
            left = left[np.bitwise_count(differ[left] & chain) <= self.budget[n]]
        near = np.zeros(len(differ), bool)
        near[left[np.bitwise_count(differ[left]) <= self.max_distance]] = True
        return near


def _linker(ring: Ring):
    def link(starts: np.ndarray, columns: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        prints = columns["node"].to_numpy().view("u8")
        segment = (columns["bucket"].to_numpy().view("u8") >> np.uint64(58)).astype(int)
        sizes = np.diff(np.append(starts, len(prints)))
        ends = np.repeat(starts + sizes, sizes)
        ends[np.repeat(sizes > SMALL_BUCKET, sizes)] = 0
        left, right = [], []
        for step in range(1, SMALL_BUCKET):
            a = np.flatnonzero(np.arange(len(prints)) + step < ends)
            a = a[ring.near(segment[a], prints[a], prints[a + step])]
            left.append(a)
            right.append(a + step)
        for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            own, of = prints[start:start + size], np.full(size, segment[start])
            pairs = np.array(list(spread(size, lambda row, rest: ring.near(
                of[:len(rest)], own[row], own[rest]))), int).reshape(-1, 2)
            left.append(start + pairs[:, 0])
            right.append(start + pairs[:, 1])
        return np.concatenate(left), np.concatenate(right)
    return link


def print_links(prints: DataFrame, max_distance: int, scratch: Scratch) -> DataFrame:
    """Links among distinct fingerprints (one long column ``node``) that join
    all that differ in ``max_distance`` bits or fewer."""
    ring = Ring(max_distance)

    def dealt(neighbours: bool) -> DataFrame:
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                node = batch.column(0).to_numpy()
                rows, keys = ring.keys(node.view("u8"), neighbours)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(node[rows])],
                                                 ["bucket", "node"])
        return prints.mapInArrow(deal, "bucket long, node long")
    sizes = dealt(False).groupBy("bucket").agg(F.count("*").alias("rows"))
    return links(dealt(True), sizes, _linker(ring), scratch)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id that a chain of fingerprints at most ``max_distance`` bits
    apart reaches, of every document.

    Documents with equal fingerprints meet once, as one fingerprint, so copies
    cost no comparisons.  Null and empty texts share fingerprint 0.  Rows with
    a null id take part; a group of only such rows has a null component.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.store(docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                                         fingerprints(F.col(f"`{text_col}`"), shingle).alias("node")))
        prints = scratch.store(rows.groupBy("node").agg(F.min("doc_id").alias("first")))
        if max_distance:
            tree = components(print_links(prints.select("node"), max_distance, scratch), scratch)
            prints = scratch.store(prints.join(tree, "node", "left")
                                   .withColumn("root", F.coalesce("root", "node")))
        else:
            prints = prints.withColumn("root", F.col("node"))
        least = prints.groupBy("root").agg(F.min("first").alias("component_id"))
        return scratch.result(rows.join(prints.join(least, "root").select("node", "component_id"), "node").select(
            "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id"))
