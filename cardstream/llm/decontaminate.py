"""Finding benchmark items in training text.

Items go to an inverted index with BM25 weights.  Every passage of every
document queries it with block-max WAND, which skips items that cannot reach
the threshold, and what is retrieved counts as a leak only if the passage
holds both the item's question and its answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")

#: BM25's saturation and length weight.
K1, B = 1.2, 0.75

#: Least share of an item's own BM25 score that a passage must reach.
THRESHOLD = 0.75

#: Words of a shingle, and the share of them that must occur in the passage.
SHINGLE, OVERLAP = 5, 0.8

#: Share of an item's score held by the heavy terms that a passage is tried
#: for before it queries the index.
HEAVY = 0.6

#: Postings in a block with a maximum of its own.
BLOCK = 32

#: Items in one index; a larger benchmark is searched index by index.
INDEX_ITEMS = 20_000

HITS = "array<struct<item_id bigint, score double, question double, answer double>>"


def words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words up to its last sentence, and those of that sentence.
    An item of one sentence is question and answer at once."""
    parts = [w for s in re.split(r"(?<=[.!?])\s+|\n", text) if (w := words(s))]
    question = [w for s in parts[:-1] for w in s]
    return (question, parts[-1]) if question else (parts[-1], parts[-1]) if parts else ([], [])


def overlap(part: list[str], text: list[str]) -> float:
    """Share of the shingles of ``part`` that occur in ``text``; a part
    shorter than a shingle counts as one."""
    n = min(SHINGLE, len(part))
    own = {tuple(part[i:i + n]) for i in range(len(part) - n + 1)}
    return len(own & set(zip(*(text[i:] for i in range(n))))) / len(own)


class ItemIndex:
    """BM25 postings of benchmark items, each weight a share of the score
    that its item's own text gets, so that one threshold fits all items."""

    def __init__(self, items: list[tuple[int, str]], frequency: dict[str, int], total: int, mean_words: float):
        self.items = [(item_id, *question_and_answer(text)) for item_id, text in items]
        self.longest = 1
        self.postings: dict[str, tuple[list[int], list[float], list[float], float]] = {}
        self.heavy: dict[str, list[tuple[int, float]]] = {}
        self.needed: list[float] = []
        lists: dict[str, list[tuple[int, float]]] = {}
        for number, (_, text) in enumerate(items):
            own = words(text)
            self.longest = max(self.longest, len(own))
            norm = K1 * (1 - B + B * len(own) / mean_words)
            weights = {}
            for w in set(own):
                tf = own.count(w)
                idf = math.log(1 + (total - frequency[w] + 0.5) / (frequency[w] + 0.5))
                weights[w] = idf * tf * (K1 + 1) / (tf + norm)
            score, held = sum(weights.values()), 0.0
            for w, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
                lists.setdefault(w, []).append((number, weight / score))
                if held < HEAVY:
                    self.heavy.setdefault(w, []).append((number, weight / score))
                    held += weight / score
            self.needed.append(held - (1 - THRESHOLD) - 1e-9)
        for w, posting in lists.items():
            numbers, weights = [n for n, _ in posting], [x for _, x in posting]
            blocks = [max(weights[i:i + BLOCK]) for i in range(0, len(weights), BLOCK)]
            self.postings[w] = numbers, weights, blocks, max(blocks)

    def hopeful(self, terms: set[str]) -> bool:
        """Whether a passage may reach the threshold for any item.  It can
        lack terms worth 1 - threshold at most, so of an item's heavy terms it
        must hold those worth all but that."""
        held: dict[int, float] = {}
        for w in self.heavy.keys() & terms:
            for number, weight in self.heavy[w]:
                held[number] = held.get(number, 0.0) + weight
        return any(weight >= self.needed[number] for number, weight in held.items())

    def search(self, terms: set[str], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """(item, score) of all items that score ``threshold`` or more for
        the terms of a passage, by block-max WAND."""
        lists = [[p[0][0], 0, p] for t in terms if (p := self.postings.get(t))]
        found, threshold = [], threshold - 1e-9
        while lists:
            lists.sort(key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for pivot, cursor in enumerate(lists):
                bound += cursor[2][3]
                if bound >= threshold:
                    break
            else:
                break
            target = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == target:
                pivot += 1
            head, bound, beyond = lists[:pivot + 1], 0.0, math.inf
            for cursor in head:
                at = bisect_left(cursor[2][0], target, cursor[1])
                if at < len(cursor[2][0]):
                    block = at // BLOCK
                    bound += cursor[2][2][block]
                    beyond = min(beyond, cursor[2][0][min((block + 1) * BLOCK, len(cursor[2][0])) - 1] + 1)
            if bound >= threshold:
                score, beyond = 0.0, target + 1
                for cursor in head:
                    at = bisect_left(cursor[2][0], target, cursor[1])
                    if at < len(cursor[2][0]) and cursor[2][0][at] == target:
                        score += cursor[2][1][at]
                if score >= threshold:
                    found.append((target, score))
            elif pivot + 1 < len(lists):
                beyond = min(beyond, lists[pivot + 1][0])
            for cursor in head:
                cursor[1] = bisect_left(cursor[2][0], beyond, cursor[1])
                cursor[0] = cursor[2][0][cursor[1]] if cursor[1] < len(cursor[2][0]) else -1
            lists = [c for c in lists if c[0] >= 0]
        return found

    def leaks(self, text: str | None) -> list[dict[str, object]]:
        """Items found in a text.  Passages are twice as long as the longest
        item and overlap by half, so an item lies whole in one of them."""
        own = words(text)
        best: dict[int, dict[str, object]] = {}
        for at in range(0, max(len(own) - self.longest, 1), self.longest):
            passage = own[at:at + 2 * self.longest]
            terms = set(passage)
            if not self.hopeful(terms):
                continue
            for number, score in self.search(terms):
                item_id, question, answer = self.items[number]
                shares = overlap(question, passage), overlap(answer, passage)
                if min(shares) >= OVERLAP and (number not in best or best[number]["score"] < score):
                    best[number] = {"item_id": item_id, "score": score, "question": shares[0], "answer": shares[1]}
        return [best[n] for n in sorted(best)]


def item_indexes(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[ItemIndex]:
    """Indexes of up to :data:`INDEX_ITEMS` items each, with the document
    frequencies of the whole benchmark.  Items without a word are left out."""
    items = benchmark.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")) \
        .filter(F.col("text").rlike(r"(?U)\w"))
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))
    total, mean = items.agg(F.count("*"), F.avg(F.size(found))).first()
    counts = items.select("id", "text", F.explode(F.array_distinct(found)).alias("word"))
    frequency = counts.groupBy("word").count()
    rows = counts.join(frequency, "word").groupBy("id", "text") \
        .agg(F.collect_list(F.struct("word", "count")).alias("words"))
    held, known = [], {}
    for row in rows.toLocalIterator():
        held.append((row.id, row.text))
        known.update((w.word, w["count"]) for w in row.words)
        if len(held) == INDEX_ITEMS:
            yield ItemIndex(held, _Frequency(known), total, mean)
            held, known = [], {}
    if held:
        yield ItemIndex(held, _Frequency(known), total, mean)


class _Frequency(dict):
    """Word counts; a word that Java and Python lower or split differently
    counts as seen once."""

    def __missing__(self, word: str) -> int:
        return 1


def benchmark_leaks(text: Column | str, benchmark: DataFrame, id_col: str = "item_id",
                    text_col: str = "text") -> Column:
    """The benchmark items that a text column holds, as an array of
    (item_id, score, question, answer): the share of the item's own BM25 score
    and the shares of its question and answer found in one passage.

    A null or empty text holds none, nor does anything with an empty
    benchmark.  Items repeated under several ids are all reported.
    """
    def finder(index: ItemIndex):
        @F.pandas_udf(HITS)
        def find(texts: pd.Series) -> pd.Series:
            return pd.Series([index.leaks(t) for t in texts], dtype=object)
        return find
    text = F.col(text) if isinstance(text, str) else text
    parts = [finder(index)(text) for index in item_indexes(benchmark, id_col, text_col)]
    return F.concat(*parts) if parts else F.array().cast(HITS)
