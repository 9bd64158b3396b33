"""Ranked lexical search: the best documents for each of many queries.

Documents are indexed in segments of bounded size, each with one posting list
per query term.  Sparse tables over the lists give the largest impact within any
interval of documents in constant time, and the sum of these over a query's
terms bounds every score in the interval.  The search takes the interval with
the highest bound, scores the document of its largest impact, and goes on with
the intervals on either side until no bound reaches the results found.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.llm.frames import Scratch, row_slices
from cardstream.llm.words import BY_LETTER, utf8, words

#: Queries that are searched in one pass over the documents.
QUERIES_AT_ONCE = 5000

#: Documents whose words a task holds at once, and postings of a segment.
ROWS_AT_ONCE = 256
SEGMENT_POSTINGS = 1 << 18

#: Intervals with so few postings of a query are scored in full.
FEW_POSTINGS = 1024


class Queries:
    """Queries as term numbers from 1 on, with how often each term occurs."""

    def __init__(self, texts: list[str | None]):
        self.number: dict[bytes, int] = {}
        self.terms: list[tuple[np.ndarray, np.ndarray]] = []
        for text in texts:
            own = [self.number.setdefault(w, len(self.number) + 1)
                   for part in words((text or "").encode(), BY_LETTER) for w in part]
            self.terms.append(np.unique(np.array(own, "i8"), return_counts=True))

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of every text, then row and term number of each
        occurrence of a query term."""
        sizes, counts, found = [], [], []
        for text in utf8(texts):
            size, before = 0, len(found)
            for part in words(text or b"", BY_LETTER):
                size += len(part)
                found += filter(None, map(self.number.get, part))
            sizes.append(size)
            counts.append(len(found) - before)
        return np.array(sizes, "i8"), np.repeat(np.arange(len(sizes)), counts), np.array(found, "i8")


class Statistics:
    """Figures of the whole collection: documents with a term, all their terms,
    and an integer weight for each query term."""

    def __init__(self, texts: DataFrame, queries: Queries):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Place 0 counts documents with a term, the last one all terms.
            held = np.zeros(len(queries.number) + 2, "i8")
            for batch in (part for b in batches for part in row_slices(b, ROWS_AT_ONCE)):
                sizes, rows, terms = queries.occurrences(batch.column(0))
                once = np.unique(terms * len(sizes) + rows) // max(len(sizes), 1)
                held[:-1] += np.bincount(once, minlength=len(held) - 1)
                held[0] += np.count_nonzero(sizes)
                held[-1] += sizes.sum()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["term", "n"])
        held = np.zeros(len(queries.number) + 2, "i8")
        for term, n in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
            held[term] = n
        self.documents, self.terms = int(held[0]), int(held[-1])
        self.weight = np.array([0] + [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1)))
                                      for df in held[1:-1]], "i8")

    def impact(self, tf: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term that occurs ``tf`` times adds per unit of its weight in a
        document of so many terms: at most 1,000,000."""
        length = 75 + 25 * sizes * self.documents // max(self.terms, 1)
        return 1_000_000_000 * tf // (1000 * tf + 12 * length)


class Segment:
    """Posting lists of some documents, ordered by document id."""

    def __init__(self, ids: pa.Array, sizes: np.ndarray, rows: np.ndarray, terms: np.ndarray, statistics: Statistics):
        order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
        rank = np.empty(len(order), "i8")
        rank[order] = np.arange(len(order))
        self.ids = [(i is None, i) for i in ids.take(pa.array(order)).to_pylist()]
        # A list's postings lie together, so one table serves all lists.
        self.key, tf = np.unique(terms * len(order) + rank[rows], return_counts=True)
        self.document = self.key % len(order)
        self.impact = statistics.impact(tf, sizes[order][self.document])
        starts = np.searchsorted(self.key, np.arange(len(statistics.weight) + 1) * len(order))
        self.starts, self.weight = starts, statistics.weight
        longest = int(np.diff(starts).max(initial=1))
        self.log = np.frexp(np.arange(longest + 1))[1] - 1
        #: most[j, i]: the first posting with the largest impact of the 2 ** j from i on.
        self.most = np.empty((max(longest, 1).bit_length(), len(self.key)), "i4")
        self.most[0] = np.arange(len(self.key))
        for j in range(1, len(self.most)):
            half = 1 << (j - 1)
            self.most[j] = self.most[j - 1]
            a, b = self.most[j - 1, :-half], self.most[j - 1, half:]
            self.most[j, :-half] = np.where(self.impact[b] > self.impact[a], b, a)

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting with the largest impact in each non-empty range."""
        level = self.log[end - start]
        a, b = self.most[level, start], self.most[level, end - (1 << level)]
        return np.where(self.impact[b] > self.impact[a], b, a)

    def search(self, terms: np.ndarray, times: np.ndarray, best: list[tuple], k: int) -> None:
        """Merge this segment's documents into ``best``, the at most ``k`` best
        (-score, id) so far, in order."""
        weight = self.weight[terms] * times
        held = (self.starts[terms] < self.starts[terms + 1]) & (weight > 0)
        terms, weight = terms[held], weight[held]
        waiting: list[tuple] = []

        def offer(score: int, document: int) -> None:
            entry = (-score, self.ids[document])
            if score > 0 and (len(best) < k or entry < best[-1]):
                insort(best, entry)
                del best[k:]

        def wait(first: int, start: np.ndarray, end: np.ndarray) -> None:
            """Add the interval of documents from ``first`` on, whose postings
            lie between ``start`` and ``end``."""
            some = np.flatnonzero(start < end)
            if len(some):
                top = self.largest(start[some], end[some])
                most = weight[some] * self.impact[top]
                bound = (-int(most.sum()), self.ids[first])
                if len(best) < k or bound < best[-1]:
                    heapq.heappush(waiting, (*bound, first, start, end, int(self.document[top[most.argmax()]])))
        wait(0, self.starts[terms], self.starts[terms + 1])
        while waiting:
            bound, lowest, first, start, end, split = heapq.heappop(waiting)
            if len(best) == k and (bound, lowest) > best[-1]:
                if bound > best[-1][0]:
                    break
                continue
            sizes = end - start
            if sizes.sum() <= FEW_POSTINGS:
                at = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
                # Sums stay far below 2 ** 53, so they are exact as doubles.
                scores = np.bincount(self.document[at] - first, np.repeat(weight, sizes) * self.impact[at])
                least = -best[-1][0] if len(best) == k else 1
                for document in np.flatnonzero(scores >= least).tolist():
                    offer(int(scores[document]), first + document)
                continue
            middle = np.searchsorted(self.key, terms * len(self.ids) + split)
            after = np.searchsorted(self.key, terms * len(self.ids) + split, "right")
            has = middle < after
            offer(int((weight[has] * self.impact[middle[has]]).sum()), split)
            wait(first, start, middle)
            if split + 1 < len(self.ids):
                wait(split + 1, after, end)


def _searched(queries: Queries, statistics: Statistics, k: int, id_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.terms]
        held: list[tuple] = []

        def index() -> None:
            sizes = [len(x[1]) for x in held]
            rows = np.concatenate([x[2] + at for x, at in zip(held, np.cumsum([0, *sizes[:-1]]))])
            segment = Segment(pa.concat_arrays([x[0] for x in held]), np.concatenate([x[1] for x in held]), rows,
                              np.concatenate([x[3] for x in held]), statistics)
            for own, found in zip(queries.terms, best):
                segment.search(*own, found, k)
            held.clear()
        for batch in (part for b in batches for part in row_slices(b, ROWS_AT_ONCE)):
            sizes, rows, terms = queries.occurrences(batch.column(1))
            if len(terms):
                held.append((batch.column(0), sizes, rows, terms))
            if sum(len(x[3]) for x in held) >= SEGMENT_POSTINGS:
                index()
        if held:
            index()
        found = [(q, i, -score) for q, own in enumerate(best) for score, (_, i) in own]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], id_type),
                                          pa.array([f[2] for f in found], pa.int64())], ["query", "doc_id", "score"])
    return search


def top_documents(queries: DataFrame, docs: DataFrame, k: int = 20, query_id: str = "item_id",
                  query_text: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k``
    best documents for every query.

    Terms are runs of letters, digits and characters beyond ASCII, with only A-Z
    in lower case.  A document scores the sum over the query's terms, repeats
    included, of an integer weight for rare terms times a saturating function of
    the term's occurrences and the document's length.  Equal scores rank by
    ascending document id, null ids last.

    Null and empty texts match nothing, so queries without a term, or whose
    terms no document has, have no rows.  Queries or documents that repeat an id
    are ranked as rows of their own.  Queries go through the driver in blocks of
    :data:`QUERIES_AT_ONCE`, each with its own pass over the documents.
    """
    asked = queries.select(F.col(f"`{query_id}`").alias("item_id"), F.col(f"`{query_text}`").alias("text"))
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spark, rows, results = docs.sparkSession, asked.toLocalIterator(), []
    arrow_id = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    with Scratch(spark) as scratch:
        while block := list(islice(rows, QUERIES_AT_ONCE)):
            own = Queries([row.text for row in block])
            found = docs.mapInArrow(_searched(own, Statistics(docs.select("text"), own), k, arrow_id),
                                    f"query int, doc_id {id_type}, score long")
            ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(block)],
                                          f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
            results.append(scratch.store(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")))
        if not results:
            return spark.createDataFrame([], f"item_id {asked.schema['item_id'].dataType.simpleString()}, rank int, "
                                             f"doc_id {id_type}, score long")
        whole = results[0]
        for part in results[1:]:
            whole = whole.unionByName(part)
        return scratch.result(whole)
