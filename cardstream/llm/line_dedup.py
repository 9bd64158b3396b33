"""Fuzzy dedup of lines: of all lines that say nearly the same, one stays.

Lines are sets of character shingles.  MinHash signatures of the lines are
cut into bands, lines that agree on a band are compared by their exact
Jaccard similarity, and similar lines are joined into components.  Each
component keeps its first line, by document id and then by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.llm.bitset import members_maybe
from cardstream.llm.buckets import links, spread, whole_groups
from cardstream.llm.components import components
from cardstream.llm.frames import Scratch, free_name, row_slices

#: Characters of a shingle: long enough that unrelated lines share few.
SHINGLE = 8

#: Signature bands and rows in each: lines at a similarity of 0.8 share a band
#: with a probability of 1 - (1 - 0.8 ** 4) ** 9 = 0.99, at 0.5 with 0.44.
BANDS, BAND_ROWS = 9, 4

#: Lines of a bucket that are hashed at once for their comparison.
LINES_AT_ONCE = 500

#: Lines of a bucket from which on numbering its shingles pays off.
FEW_LINES = 6

#: Documents whose lines a task holds at once, and characters that it hashes at once.
ROWS_AT_ONCE, CHARS_AT_ONCE = 256, 1 << 17

#: Distinct lines that a task remembers as handed on.
LINES_SENT = 1 << 16


def normal(line: str) -> str:
    """What lines are compared by: lower case, single blanks."""
    line = line.lower().strip()
    return line if line.isprintable() and "  " not in line else " ".join(line.split())


def line_hash(line: str) -> int:
    """Signed 64-bit id of a normalized line."""
    value = xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every line's character shingles, in one array, and where each
    line's begin; a line shorter than a shingle is one shingle."""
    sizes = np.array([max(len(x), SHINGLE) for x in lines])
    text = "".join(x if len(x) >= SHINGLE else x.ljust(SHINGLE, "\0") for x in lines)
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
    width, factor = 1, 0x9E3779B97F4A7C15
    while width < SHINGLE:  # the hash of 2n characters from those of n
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    ends = np.cumsum(sizes)
    inside = np.ones(len(text), bool)
    for back in range(1, SHINGLE):
        inside[ends - back] = False
    counts = sizes - SHINGLE + 1
    return h[inside[:len(h)]], np.cumsum(counts) - counts


def bands(lines: list[str]) -> np.ndarray:
    """One bucket per line and band.

    The signature is MinHash with one permutation: every shingle's hash falls
    into one of the signature's places, which keeps the least.  A place that no
    shingle fell into takes the value of the next filled one.
    """
    hashes, starts = shingle_hashes(lines)
    places = BANDS * BAND_ROWS
    line = np.repeat(np.arange(len(lines)), np.diff(np.append(starts, len(hashes))))
    at = line * places + ((hashes >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype("i8")
    empty = np.uint64((1 << 64) - 1)
    least = np.full(len(lines) * places, empty)
    np.minimum.at(least, at, hashes * np.uint64(0xD6E8FEB86659FD93))
    least = least.reshape(-1, places)
    while (gaps := least == empty).any():
        least = np.where(gaps, np.roll(least, -1, 1), least)
    key = np.broadcast_to(np.arange(BANDS, dtype="u8"), (len(lines), BANDS))
    for row in range(BAND_ROWS):
        key = (key ^ least[:, row::BAND_ROWS]) * np.uint64(0x94D049BB133111EB)
        key = key ^ (key >> np.uint64(31))
    return key


def _new_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Normalized lines with their hashes, in lists of bounded size, without
    those that the task had lately."""
    sent: set[int] = set()
    for batch in (part for b in batches for part in row_slices(b, ROWS_AT_ONCE)):
        held, node, chars = [], [], 0
        for line in {normal(x) for text in batch.column(0).to_pylist() if text for x in text.split("\n")} - {""}:
            if (own := line_hash(line)) in sent:
                continue
            held.append(line)
            node.append(own)
            chars += len(line)
            if chars > CHARS_AT_ONCE:
                yield held, np.array(node, "i8")
                sent.update(node)
                held, node, chars = [], [], 0
        if held:
            yield held, np.array(node, "i8")
            sent.update(node)
        if len(sent) > LINES_SENT:
            sent.clear()


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines, node in _new_lines(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(bands(lines).view("i8").ravel()), pa.array(np.repeat(node, BANDS))], ["bucket", "node"])


def _shared_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the buckets with two or more different lines.  ``members``
    hashes a bucket's set of lines: the same few lines often share several
    buckets, of which one is enough."""
    for table, starts in whole_groups(batches, ["bucket"]):
        bucket, node = (table.column(c).to_numpy() for c in ("bucket", "node"))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(node))))
        new = np.ones(len(node), bool)
        new[1:] = (node[1:] != node[:-1]) | (group[1:] != group[:-1])
        bucket, node, group = bucket[new], node[new], group[new]
        mixed = (node.view("u8") ^ (node.view("u8") >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        size = np.bincount(group, minlength=len(starts))
        total = np.add.reduceat(mixed ^ (mixed >> np.uint64(27)), np.cumsum(size) - size)
        keep = size[group] > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep]) for x in (bucket, node, total[group].view("i8"))], ["bucket", "node", "members"])


def _bitmaps(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """1024 bits for each line, with those of its shingles' hashes set."""
    line = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
    bit = hashes & np.uint64(1023)
    out = np.zeros(len(starts) * 16, "u8")
    np.bitwise_or.at(out, line * 16 + (bit >> np.uint64(6)).astype("i8"), np.uint64(1) << (bit & np.uint64(63)))
    return out.reshape(-1, 16)


class _ShingleSets:
    """The distinct shingles of some lines, numbered, in one array."""

    def __init__(self, hashes: list[np.ndarray]):
        line = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")  # a line's equal shingles come to lie together
        new = np.append(True, np.diff(joined[order]) != 0)
        number = np.empty(len(order), "i8")
        number[order] = np.cumsum(new) - 1
        first = np.empty(len(order), bool)
        first[order] = new | np.append(True, np.diff(line[order]) != 0)
        self.number, self.sizes = number[first], np.bincount(line[first], minlength=len(hashes))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.own = np.zeros(np.count_nonzero(new), bool)

    def similar(self, row: int, others: np.ndarray, similarity: float) -> np.ndarray:
        """Which of ``others`` have at least this Jaccard similarity to ``row``."""
        mine = self.number[self.starts[row]:self.starts[row] + self.sizes[row]]
        sizes = self.sizes[others]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - begins, sizes)
        self.own[mine] = True
        both = np.add.reduceat(self.own[self.number[at]], begins, dtype="i8")
        self.own[mine] = False
        return both >= similarity * (len(mine) + sizes - both) - 1e-9


def _similar_lines(similarity: float):
    def link(starts: np.ndarray, columns: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        lines, hashes, maps = columns["line"], [], []
        for at in range(0, len(lines), LINES_AT_ONCE):
            found, begins = shingle_hashes(lines.slice(at, LINES_AT_ONCE).to_pylist())
            hashes += np.split(found, begins[1:])
            maps.append(_bitmaps(found, begins))
        counts, maps = np.array([len(h) for h in hashes]), np.concatenate(maps)
        unlike = (1 - similarity) / (1 + similarity)
        left, right = [], []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(lines)]):
            sets: list[_ShingleSets] = []  # made once two lines of the bucket may be alike

            def similar(i: int, rest: np.ndarray) -> np.ndarray:
                # Similar lines differ in few shingles, so in no more bits.
                bits = np.bitwise_count(maps[start + i] ^ maps[start + rest]).sum(1)
                near = bits <= unlike * (counts[start + i] + counts[start + rest]) + 1e-9
                if near.any() and end - start < FEW_LINES:
                    own = set(hashes[start + i].tolist())
                    for k in np.flatnonzero(near).tolist():
                        other = set(hashes[start + rest[k]].tolist())
                        both = len(own & other)
                        near[k] = both >= similarity * (len(own) + len(other) - both) - 1e-9
                elif near.any():
                    if not sets:
                        sets.append(_ShingleSets(hashes[start:end]))
                    near[near] = sets[0].similar(i, rest[near], similarity)
                return near
            for a, b in spread(end - start, similar):
                left.append(start + a)
                right.append(start + b)
        return np.array(left, int), np.array(right, int)
    return link


def similar_lines(texts: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` of every distinct line (by :func:`line_hash`) that
    is linked to a smaller one; ``texts`` has one text column."""
    shared = scratch.store(texts.mapInArrow(_band_rows, "bucket long, node long").repartition("bucket")
                           .sortWithinPartitions("bucket", "node")
                           .mapInArrow(_shared_bands, "bucket long, node long, members long"))
    shared = scratch.store(shared.join(shared.groupBy("members").agg(F.min("bucket").alias("bucket")),
                                       ["members", "bucket"], "left_semi").select("bucket", "node"))
    wanted = members_maybe(shared, "node")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, node in _new_lines(batches):
            keep = np.flatnonzero(wanted(node))
            yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array([held[i] for i in keep], pa.string())],
                                             ["node", "line"])
    text = texts.mapInArrow(lines, "node long, line string").dropDuplicates(["node"])
    return components(links(shared.join(text, "node"), shared.groupBy("bucket").agg(F.count("*").alias("rows")),
                            _similar_lines(similarity), scratch), scratch)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for b in batches for part in row_slices(b, ROWS_AT_ONCE)):
        row, line, node = [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for n, x in enumerate(text.split("\n") if text else ()):
                if x := normal(x):
                    row.append(i)
                    line.append(n)
                    node.append(line_hash(x))
        of = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(of), batch.column("doc").take(of),
                                          pa.array(line, pa.int32()), pa.array(node, pa.int64())],
                                         ["doc_id", "doc", "line", "node"])


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def rest(text: str | None, gone: list[int] | None) -> str | None:
        if text is None or gone is None:
            return text
        out = set(gone)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in out)
    parts = []
    for at in range(0, len(texts), ROWS_AT_ONCE):
        pairs = zip(texts.slice(at, ROWS_AT_ONCE).to_pylist(), removed.slice(at, ROWS_AT_ONCE).to_pylist())
        parts.append(pa.array([rest(*pair) for pair in pairs], texts.type))
    return pa.concat_arrays(parts) if parts else texts


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 similarity: float = 0.8) -> DataFrame:
    """``docs`` with the repeated lines cut from the text, and
    ``removed_lines``, their 0-based numbers (null if none).

    Lines are compared in lower case with white space collapsed; blank lines
    always stay.  Lines at or over ``similarity`` are linked, links join into
    components, and the first line of each component by (id, line) stays,
    wherever in the table the others lie.  Null and empty texts stay as they
    are.  Rows that repeat an id are documents of their own: of rows that
    repeat the text too, one keeps its lines.  A text may end up empty when all
    its lines occur earlier.
    """
    row, new = free_name(docs, "row_number"), free_name(docs, "removed_lines")
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.numbered(docs, row)
        tree = similar_lines(rows.select(F.col(f"`{text_col}`").alias("text")), similarity, scratch)
        id_type = docs.schema[id_col].dataType.simpleString()
        seen = scratch.store(
            rows.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(row).alias("doc"),
                        F.col(f"`{text_col}`").alias("text"))
            .mapInArrow(_occurrences, f"doc_id {id_type}, doc long, line int, node long"))
        place = F.struct("doc_id", "doc", "line")
        lines = seen.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("times")) \
            .join(tree, "node", "left").withColumn("root", F.coalesce("root", "node"))
        lines = scratch.store(lines)
        repeated = lines.groupBy("root").agg(F.min("first").alias("kept"), F.sum("times").alias("times")) \
            .filter("times > 1").drop("times")
        extra = seen.join(lines.select("node", "root").join(repeated, "root"), "node") \
            .filter(~F.col("kept").eqNullSafe(place))
        gone = scratch.result(extra.groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("gone")))
    joined = rows.join(gone.withColumnsRenamed({"doc": row, "gone": new}), row, "left")
    return joined.select(*[_without(F.col(f"`{c}`"), F.col(new)).alias(c) if c == text_col else F.col(f"`{c}`")
                           for c in docs.columns], new)
