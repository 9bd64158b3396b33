"""Grouping spelling variants: rare words a character away from a frequent one.

The vocabulary is a minimised acceptor.  Composed with a transducer that makes
one edit, and with the acceptor again, it accepts exactly the pairs of words
that are one edit apart.  The composition is dealt over tasks by its initial
states: words that agree on all but one window reach the same state before the
edit and leave it by the same path, so only their windows are composed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.buckets import whole_groups
from cardstream.llm.frames import Scratch, row_slices

#: Letters of the Latin languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Documents whose words a task holds at once, and the distinct words it counts
#: before it hands them on.
ROWS_AT_ONCE, WORDS_HELD = 256, 1 << 16

#: Characters of a text beyond which its words are read one by one.
LONG_TEXT = 1 << 20

#: Words and characters of a window that one automaton takes; beyond these, the
#: window is halved.
GROUP_WORDS, WINDOW = 2000, 16


class Acceptor:
    """The minimised acceptor of sorted, distinct words, composed with one edit
    and itself.  A state is its outgoing arcs and whether a word ends there, so
    equal right sides share one."""

    def __init__(self, words: list[str]):
        self.words, self.known = words, {}
        self.states: list[tuple[bool, tuple[tuple[str, int], ...]]] = []
        self.edited: dict[int, list[tuple[str, str]]] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.start = self._state(0, len(words), 0)

    def _state(self, at: int, end: int, depth: int) -> int:
        final, arcs = len(self.words[at]) == depth, []
        at += final
        while at < end:
            first, char = at, self.words[at][depth]
            while at < end and self.words[at][depth] == char:
                at += 1
            arcs.append((char, self._state(first, at, depth + 1)))
        state = (final, tuple(arcs))
        if state not in self.known:
            self.known[state] = len(self.states)
            self.states.append(state)
        return self.known[state]

    def both(self, a: int, b: int) -> list[str]:
        """What follows from two states alike: the composition after its edit."""
        a, b = min(a, b), max(a, b)
        if (found := self.shared.get((a, b))) is None:
            final, arcs = self.states[a]
            other_final, other = self.states[b][0], dict(self.states[b][1])
            found = [""] if final and other_final else []
            found += [char + rest for char, to in arcs if char in other for rest in self.both(to, other[char])]
            self.shared[a, b] = found
        return found

    def pairs(self, state: int) -> list[tuple[str, str]]:
        """What follows from a state with one edit between both sides: a
        character that is replaced, or one that the second side has more."""
        if (found := self.edited.get(state)) is None:
            found, arcs = [], self.states[state][1]
            for n, (char, to) in enumerate(arcs):
                found += [(char + a, char + b) for a, b in self.pairs(to)]
                found += [(rest, char + rest) for rest in self.both(state, to)]
                for other, beside in arcs[n + 1:]:
                    found += [(char + rest, other + rest) for rest in self.both(to, beside)]
            self.edited[state] = found
        return found


def word_counts(texts: DataFrame, letters: str, min_chars: int) -> DataFrame:
    """``word`` and ``n``, its occurrences, over one text column.  Words are
    matches of ``letters`` with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = re.compile(letters), Counter()

        def handed() -> pa.RecordBatch:
            kept = {w: n for w, n in held.items() if len(w) >= min_chars}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])
        for batch in (part for b in batches for part in row_slices(b, ROWS_AT_ONCE)):
            for text in batch.column(0).to_pylist():
                text = (text or "").encode().lower().decode()  # as bytes, so only A-Z
                held.update(run.findall(text) if len(text) < LONG_TEXT else (m[0] for m in run.finditer(text)))
            if len(held) > WORDS_HELD:
                yield handed()
        yield handed()
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _windows(words: DataFrame) -> DataFrame:
    """Every word (``word``, ``n``) with the windows that an edit may lie in.

    ``size`` is the length of the shorter of two words; a word can be it, or
    the one with a character ``more``.  The edit lies in either half.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    return words.withColumn("more", F.explode(F.array(F.lit(0), F.lit(1)))) \
        .withColumn("size", F.length("word") - F.col("more")).filter("size > 0") \
        .withColumn("low", F.explode(F.array(F.lit(0), half))) \
        .withColumn("high", F.when(F.col("low") < half, half).otherwise(F.col("size")))


def _halved(windows: DataFrame) -> DataFrame:
    """Windows cut in two; an edit lies in one of them."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    return windows.withColumn("cut", F.explode(F.array(F.struct(F.col("low").alias("low"), middle.alias("high")),
                                                       F.struct(middle.alias("low"), F.col("high").alias("high"))))) \
        .withColumn("low", F.col("cut.low")).withColumn("high", F.col("cut.high")).drop("cut")


def _with_states(windows: DataFrame) -> DataFrame:
    """``state`` is what words must agree on for their windows to be composed,
    and ``part`` the window itself."""
    end = F.col("high") + F.col("more")
    return windows.withColumn("state", F.concat_ws(" ", "size", "low", "high", F.substr("word", F.lit(1), F.col("low")),
                                                   F.substr("word", end + 1))) \
        .withColumn("part", F.substr("word", F.col("low") + 1, end - F.col("low")))


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, ["state"]):
        parts, more = table.column("part").to_pylist(), table.column("more").to_pylist()
        left, right = [], []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(parts)]):
            at = {parts[i]: i for i in range(start, end)}
            automaton = Acceptor(sorted(at))
            for a, b in automaton.pairs(automaton.start):
                if not more[at[a]]:  # two words with a character more meet elsewhere, as words of equal length
                    left.append(at[a])
                    right.append(at[b])
        sides = [table.select(["word", "n"]).take(pa.array(side, pa.int64())).combine_chunks() for side in (left, right)]
        yield from pa.Table.from_arrays([c for side in sides for c in side.columns], ["a", "a_n", "b", "b_n"]).to_batches()


def near_words(words: DataFrame, scratch: Scratch, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of a vocabulary (distinct
    ``word`` with its count ``n``) that are one edit apart, in both directions."""
    windows = scratch.store(_with_states(_windows(words)))
    while True:
        large = scratch.store(windows.groupBy("state").agg(F.count("*").alias("rows"), F.max(F.col("high") - F.col("low")).alias("chars"))
                              .filter((F.col("rows") > 1) & (F.col("chars") > 1)
                                      & ((F.col("rows") > group_words) | (F.col("chars") > WINDOW))).select("state"))
        if large.isEmpty():
            break
        cut = _with_states(_halved(windows.join(large, "state", "left_semi").drop("state", "part")))
        windows = scratch.store(windows.join(large, "state", "left_anti").unionByName(cut))
    pairs = windows.select("state", "part", "more", "word", "n").repartition("state").sortWithinPartitions("state") \
        .mapInArrow(_composed, "a string, a_n long, b string, b_n long")
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))).distinct()


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``, the last of its forms.  Every round doubles how
    far a word has come; counts grow along the way, so it ends soon."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.store(forms.join(onward, "root", "left"))
        forms = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            return forms


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_chars: int = 6,
                      min_count: int = 5, times: int = 5) -> DataFrame:
    """The words of a text column with the more frequent word each is a variant of.

    Words are the runs of ``letters`` in whole texts, with A-Z in lower case, of
    at least ``min_chars`` characters and ``min_count`` occurrences ``n``.  Two
    are near if one inserted, deleted or replaced character turns one into the
    other.  ``form`` is a word's most frequent near word (the first in code-point
    order of several), if that is at least ``times`` as frequent, else null;
    ``form_n`` is its count and ``n_near`` the number of near words.  ``root`` is
    where following the forms ends, the word itself without one.

    Null and empty texts have no words; an empty table gives no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        words = scratch.store(word_counts(docs.select(F.col(f"`{text_col}`")), letters, min_chars).filter(F.col("n") >= min_count))
        best = near_words(words, scratch).groupBy("word").agg(
            F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
        found = F.col("n") * times <= -F.col("best.rank")
        known = scratch.store(words.join(best, "word", "left").select(
            "word", F.when(found, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(found, -F.col("best.rank")).alias("form_n")))
        roots = _roots(known.filter("form is not null").select("word", F.col("form").alias("root")), scratch)
        return scratch.result(known.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
