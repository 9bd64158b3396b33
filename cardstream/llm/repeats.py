"""Exact removal of long repeated passages.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else.  Equal strings are found as a suffix array would: sorting all
suffixes by their first ``length`` bytes, most significant digits first, puts
equal ones in one group, and deeper order is never needed.

Sorting a suffix per byte of a corpus is avoided by sampling.  In every
window of ``length`` bytes the substring of :data:`GRAM` bytes with the
smallest hash is its anchor.  Equal windows have equal anchors at equal
places, so the first digit of the sort is the anchor, one row stands for the
run of neighbouring windows that share it, and only windows whose anchor
occurs twice are looked at further.  Most of those lie in runs equal as a
whole; the rest are sorted by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.bitset import members_maybe
from cardstream.llm.buckets import whole_groups
from cardstream.llm.frames import Scratch, free_name, row_key

#: Bytes of an anchor: about one in 50 positions of a text becomes one.
GRAM = 100

#: Bytes that a task hashes at once; positions within them fit PLACE_BITS.
BYTES_AT_ONCE, PLACE_BITS = 1 << 17, 18

#: Runs that share an anchor and are sorted by one task.
GROUP_RUNS = 50_000


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every position, by doubling."""
    powers = [(1, data.astype("u8"), 0x9E3779B97F4A7C15)]
    while powers[-1][0] * 2 <= size:
        width, h, factor = powers[-1]
        powers.append((width * 2, h[:-width] * np.uint64(factor) + h[width:], factor * factor % (1 << 64)))
    done, out = 0, np.zeros(len(data) - size + 1, "u8")
    for width, h, factor in reversed(powers):
        if size - done >= width:
            out = out * np.uint64(factor) + h[done:done + len(out)]
            done += width
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` neighbours from every position, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _parts(texts: list[str | None], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, place in its text, bytes) of texts, in lists of bounded size.
    A long text is cut so that each of its windows lies in one part."""
    held, total = [], 0
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if text else b""
        for at in range(0, max(len(data) - length + 1, 0), BYTES_AT_ONCE - length + 1):
            part = data[at:at + BYTES_AT_ONCE]
            if total + len(part) > BYTES_AT_ONCE and held:
                yield held
                held, total = [], 0
            held.append((row, at, part))
            total += len(part)
    if held:
        yield held


def runs(texts: list[str | None], length: int) -> Iterator[dict[str, list | np.ndarray]]:
    """Runs of neighbouring windows with one anchor: the anchor's hash, a hash
    of all bytes that the run's windows cover, the row, the run's first and
    last window, and those bytes."""
    for parts in _parts(texts, length):
        data = np.frombuffer(b"".join(p for _, _, p in parts), "u1")
        sizes = np.array([len(p) for _, _, p in parts])
        begins = np.cumsum(sizes) - sizes
        grams = _gram_hashes(data, GRAM)
        place = np.uint64((1 << PLACE_BITS) - 1)
        ranked = (grams & ~place) | np.arange(len(grams), dtype="u8")
        anchor = (_window_minima(ranked, length - GRAM + 1) & place).astype("i8")
        windows = sizes - length + 1
        at = np.arange(windows.sum()) + np.repeat(begins - (np.cumsum(windows) - windows), windows)
        part = np.repeat(np.arange(len(parts)), windows)
        change = np.flatnonzero((np.diff(anchor[at]) != 0) | (np.diff(part) != 0)) + 1
        first = np.concatenate([[0], change])
        last = np.append(change, len(at)) - 1
        low, high, part = at[first], at[last], part[first]
        raw = memoryview(data)
        covered = [raw[a:b] for a, b in zip(low.tolist(), (high + length).tolist())]
        shift = np.array([at for _, at, _ in parts])[part] - begins[part]
        yield {"gram": grams[anchor[low]].view("i8"),
               "span": np.fromiter(map(xxhash.xxh3_64_intdigest, covered), "u8", len(covered)).view("i8"),
               "row": np.array([row for row, _, _ in parts])[part], "low": low + shift, "high": high + shift,
               "covered": covered}


def repeated_windows(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the ``starts`` whose ``length`` bytes of ``data`` equal those
    of another start in the same group.

    A radix sort, most significant digit first, of 8-byte digits: each pass
    splits the groups by the next digit and drops suffixes left alone; after
    ``length`` bytes the groups are the repeated windows.  Groups that agree
    on a digit, as most do behind a common anchor, are not sorted for it.
    """
    digits = np.zeros(len(data), "u8")
    padded = np.append(data, np.zeros(8, "u1"))
    for i in range(8):
        digits = digits << np.uint64(8) | padded[i:i + len(data)]
    alive = np.arange(len(starts))  # in the order of their groups, which lie together
    for depth in range(0, length, 8):
        digit = digits[starts[alive] + min(depth, length - 8)]  # the last may overlap the one before
        new = np.append(True, group[1:] != group[:-1])
        first = np.flatnonzero(new)
        differs = digit != np.repeat(digit[first], np.diff(np.append(first, len(group))))
        if differs.any():
            split = np.repeat(np.logical_or.reduceat(differs, first), np.diff(np.append(first, len(group))))
            order = np.flatnonzero(split)
            order = order[np.lexsort((digit[order], group[order]))]
            alive[split], digit[split] = alive[order], digit[order]
            new[1:] |= digit[1:] != digit[:-1]
        group = np.cumsum(new)
        shared = ~(new & np.append(new[1:], True))
        alive, group = alive[shared], group[shared]
        if not len(alive):
            break
    return alive


def _sorted_out(length: int):
    """Repeated windows of runs that share an anchor but differ as a whole."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["gram"]):
            low, high = (table.column(c).to_numpy() for c in ("low", "high"))
            covered = table.column("covered").to_pylist()
            count = high - low + 1
            base = np.cumsum([0, *map(len, covered)])[:-1]
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(low))))
            found = np.sort(repeated_windows(np.frombuffer(b"".join(covered), "u1"), np.repeat(base, count) + inner,
                                             np.repeat(group, count), length))
            run = np.repeat(np.arange(len(low)), count)[found]
            window = low[run] + inner[found]
            edge = np.append(True, (np.diff(run) != 0) | (np.diff(window) != 1)) if len(found) else np.zeros(0, bool)
            first, last = np.flatnonzero(edge), np.append(np.flatnonzero(edge)[1:], len(found)) - 1
            last = last[:len(first)]
            yield pa.RecordBatch.from_arrays(
                [table.column("doc").combine_chunks().take(pa.array(run[first])), pa.array(window[first]),
                 pa.array(window[last])], ["doc", "low", "high"])
    return sort


def _cut(length: int):
    """Texts without their removed bytes; ``low`` and ``high`` are lists of the
    first and last windows of repeated stretches."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            texts, gone = (batch.column(c).to_pylist() for c in ("text", "gone"))
            for text, stretches in zip(texts, gone):
                data = (text or "").encode("utf-8", "surrogatepass")
                parts, end, covered, count = [], 0, 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in stretches or ()):
                    if low > end or not count:
                        parts.append(data[end:low])
                        count += 1
                        begin = low
                    else:
                        begin = end
                    covered += max(0, high + length - begin)
                    end = max(end, high + length)
                kept.append(b"".join([*parts, data[end:]]))
                sizes.append(len(data))
                removed.append(covered)
                spans.append(count)
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return cut


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document's bytes without its repeated passages.

    Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes; a cut may split a
    character), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_sha256``.  Passages are judged on the input as a whole: all
    copies go, also within one document, and none crosses documents.  A null
    text counts as empty.  A row repeated with its id is a copy like any other.
    ``length`` is at least :data:`GRAM` bytes.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select(row_key(f"`{id_col}`", f"`{text_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text"))

        def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in runs(batch.column(0).to_pylist(), length):
                    yield pa.RecordBatch.from_arrays([pa.array(r["gram"]), pa.array(r["span"])], ["gram", "span"])
        shared = scratch.store(texts.select("text").mapInArrow(anchors, "gram long, span long").groupBy("gram").agg(
            F.count("*").alias("runs"), F.min("span").alias("least"), F.max("span").alias("most"))
            .filter("runs > 1").select("gram", "runs", (F.col("least") != F.col("most")).alias("mixed")))
        twice, mixed = members_maybe(shared, "gram"), members_maybe(shared.filter("mixed"), "gram")

        def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in runs(batch.column("text").to_pylist(), length):
                    keep = np.flatnonzero(twice(r["gram"]))
                    bytes_of = [bytes(r["covered"][i]) if m else None for i, m in zip(keep, mixed(r["gram"][keep]))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(r["gram"][keep]), batch.column("doc").take(pa.array(r["row"][keep])),
                         pa.array(r["low"][keep]), pa.array(r["high"][keep]), pa.array(bytes_of, pa.binary())],
                        ["gram", "doc", "low", "high", "covered"])
        schema = "gram long, doc long, low long, high long, covered binary"
        found = scratch.store(texts.mapInArrow(repeated, schema).join(shared, "gram"))
        small = found.filter(f"mixed and runs <= {GROUP_RUNS}").select("gram", "doc", "low", "high", "covered")
        window = F.substring("covered", F.col("at") + 1, length)
        large = found.filter(f"mixed and runs > {GROUP_RUNS}").select(
            "doc", "low", "covered", F.explode(F.sequence(F.lit(0), (F.col("high") - F.col("low")).cast("int")))
            .alias("at")).select("doc", (F.col("low") + F.col("at")).alias("low"), F.struct(F.xxhash64(window), F.xxhash64(F.lit(1), window)).alias("window"))
        equal = large.groupBy("window").agg(F.count("*").alias("times")).filter("times > 1")
        stretches = found.filter("not mixed").select("doc", "low", "high") \
            .unionByName(small.repartition("gram").sortWithinPartitions("gram")
                         .mapInArrow(_sorted_out(length), "doc long, low long, high long")) \
            .unionByName(large.join(equal, "window").select("doc", "low", F.col("low").alias("high")))
        gone = scratch.result(stretches.groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("gone")))
    key = free_name(docs, "doc_key")
    return docs.withColumn(key, row_key(f"`{id_col}`", f"`{text_col}`")) \
        .join(gone.withColumnRenamed("doc", key), key, "left") \
        .select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"), "gone") \
        .mapInArrow(_cut(length), f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long, "
                                  "kept_sha256 string")
