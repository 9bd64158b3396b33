"""Near-duplicate documents by the overlap of their word shingles.

A document is its set of word shingles.  MinHash signatures of the sets are
joined by Hamming distance through several indexes: a signature is cut into
chunks, and of two signatures that differ in few places some chunk differs in
one at most.  Each chunk is therefore indexed once for every place that may be
wrong, without that place.  What meets in an index is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.bitset import members_maybe
from cardstream.llm.buckets import links, spread
from cardstream.llm.components import components
from cardstream.llm.frames import Scratch, row_slices
from cardstream.llm.words import BY_SPACE, utf8, words

#: A signature has so many chunks of so many places, of 16 bits each.  All pairs
#: that differ in less than 2 * CHUNKS places meet.  At a similarity of 0.85 a place
#: differs with a probability of 0.15, and all chunks in two places or more with 1e-6.
CHUNKS, PLACES = 9, 6

#: Documents whose words a task holds at once.
ROWS_AT_ONCE = 256

#: Distinct sets that a task remembers as sent.
SENT = 1 << 16

#: Sets of a bucket that one task compares; larger buckets are cut in blocks.
BLOCK_SETS = 4096

_random = np.random.default_rng(11)
_PERMUTE = _random.integers(0, 1 << 63, CHUNKS * PLACES, "u8") * np.uint64(2) + np.uint64(1)
_WEIGHT = _random.integers(0, 1 << 63, (CHUNKS, PLACES), "u8") * np.uint64(2) + np.uint64(1)
_INDEX = _random.integers(0, 1 << 63, (CHUNKS, PLACES), "u8")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.  A text of
    fewer words is one shingle; one without words has none."""
    if not text:
        return np.empty(0, "u8")
    h = np.concatenate([np.fromiter(map(xxhash.xxh3_64_intdigest, part), "u8", len(part))
                        for part in words(text, BY_SPACE)])
    width = min(width, len(h))
    if not width:
        return h
    total = len(h) - width + 1
    joined = np.full(total, width, "u8")
    for at in range(width):
        joined = _mixed(joined * np.uint64(0x9E3779B97F4A7C15) + h[at:at + total])
    return np.unique(joined)


def set_id(shingles: np.ndarray) -> int:
    """Signed 64-bit id of a set; equal sets share it."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view("i8"))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets: the last 16 bits of the least hash
    under each of many permutations."""
    joined = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    least = np.stack([np.minimum.reduceat(joined * factor, starts) for factor in _PERMUTE], 1)
    return _mixed(least) & np.uint64(0xFFFF)


def index_keys(signs: np.ndarray) -> np.ndarray:
    """Keys of every signature, one for each chunk and place: a hash of the
    chunk's other places."""
    weighted = (signs.reshape(-1, CHUNKS, PLACES) + np.uint64(1)) * _WEIGHT
    others = weighted.sum(2, keepdims=True, dtype="u8") - weighted
    return _mixed(others ^ _INDEX).reshape(len(signs), -1)


def _signed(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in row_slices(b, ROWS_AT_ONCE)):
            sets = [shingle_set(text, width) for text in utf8(batch.column(1))]
            full = [s for s in sets if len(s)]
            keys = iter(index_keys(signatures(full)).view("i8") if full else ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "node", "n_shingles", "keys"])
    return sign


def _wanted_sets(width: int, wanted):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in (part for b in batches for part in row_slices(b, ROWS_AT_ONCE)):
            sets = {set_id(s): s for text in utf8(batch.column(0)) if len(s := shingle_set(text, width))}
            node = np.array([n for n in sets if n not in sent], "i8")
            node = node[wanted(node)].tolist()
            sent = sent.union(node) if len(sent) < SENT else set(node)
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(
                [sets[n].view("i8") for n in node], pa.list_(pa.int64()))], ["node", "shingles"])
    return find


def _similar_sets(percent: int):
    def link(starts: np.ndarray, columns: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        tree, sets = columns["tree"].to_numpy(), columns["shingles"]
        values, edges = sets.flatten().to_numpy(), sets.offsets.to_numpy().astype("i8")
        edges, left, right = edges - edges[0], [], []
        sizes = np.diff(edges)
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(tree)]):
            def similar(row: int, rest: np.ndarray) -> np.ndarray:
                # What is connected already needs no comparison.
                near = tree[start + rest] == tree[start + row]
                own, other = sizes[start + row], sizes[start + rest]
                fits = 100 * np.minimum(own, other) >= percent * np.maximum(own, other)
                for k in np.flatnonzero(fits & ~near).tolist():
                    at = start + rest[k]
                    both = len(np.intersect1d(values[edges[start + row]:edges[start + row + 1]],
                                              values[edges[at]:edges[at + 1]], assume_unique=True))
                    near[k] = 100 * both >= percent * (own + other[k] - both)
                return near
            for a, b in spread(end - start, similar):
                left.append(start + a)
                right.append(start + b)
        return np.array(left, int), np.array(right, int)
    return link


def set_links(signed: DataFrame, texts: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` of every distinct set that is linked to a smaller
    one.  ``signed`` has ``node`` and ``keys``; ``texts`` has one text column.

    First every set of a bucket is compared with the bucket's least one, which
    connects most copies.  Only buckets that are still in several parts are then
    compared in full.
    """
    keyed = scratch.store(signed.filter("node is not null").dropDuplicates(["node"]))
    rows = keyed.select("node", F.explode("keys").alias("bucket"))
    shared = scratch.store(rows.groupBy("bucket").agg(F.min("node").alias("least"), F.count("*").alias("rows"))
                           .filter("rows > 1"))
    members = scratch.store(rows.join(shared, "bucket"))
    sets = scratch.store(texts.mapInArrow(_wanted_sets(width, members_maybe(members, "node")),
                                          "node long, shingles array<long>")
                         .join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]))
    pairs = members.filter("node != least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both, size = F.size(F.array_intersect("a_set", "b_set")), F.size("a_set") + F.size("b_set")
    near = scratch.store(pairs.join(side("b"), "b").join(side("a"), "a")
                         .filter(100 * both >= percent * (size - both)).select("a", "b"))
    tree = components(near, scratch)
    apart = scratch.store(members.filter("rows > 2").join(tree, "node", "left")
                          .select("bucket", "node", F.coalesce("root", "node").alias("tree")))
    split = apart.groupBy("bucket").agg(F.min("tree").alias("low"), F.max("tree").alias("high"),
                                        F.count("*").alias("rows"), F.bit_xor(F.xxhash64("node")).alias("members")) \
        .filter("low < high")
    # The same sets often share several buckets, of which one is enough.
    split = scratch.store(split.groupBy("members", "rows").agg(F.min("bucket").alias("bucket")))
    if split.isEmpty():
        return tree
    more = links(apart.join(split.select("bucket"), "bucket", "left_semi").join(sets, "node"),
                 split.select("bucket", "rows"), _similar_sets(percent), scratch, BLOCK_SETS)
    return components(tree.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more), scratch)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of the document's set), ``component_id``
    and ``kept`` of every document.

    Words lie between white space and are compared with A-Z in lower case.
    Documents are linked if their sets share at least ``percent`` hundredths of
    their union, and ``component_id`` is the smallest id that a chain of links
    reaches.  Copies count as one set until the end, so they cost no comparisons.
    Null and empty texts have no shingles and are linked with nothing.

    ``kept`` holds where ``doc_id`` is the ``component_id``; rows that repeat
    this id all stay.  Rows with a null id take part, and a group of only such
    rows has a null component and stays.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.store(texts.mapInArrow(
            _signed(shingle), f"doc_id {id_type}, node long, n_shingles long, keys array<long>"))
        tree = set_links(rows.select("node", "keys"), texts.select("text"), shingle, percent, scratch)
        groups = rows.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first")) \
            .join(tree, "node", "left").withColumn("root", F.coalesce("root", "node"))
        groups = scratch.store(groups)
        least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
        found = rows.join(groups.join(least, "root").select("node", "component_id"), "node") \
            .select("doc_id", "n_shingles", "component_id") \
            .unionByName(rows.filter("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
        return scratch.result(found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
