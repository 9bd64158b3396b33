"""Quality rules as a short-circuit cascade.

Every document is measured (words, symbols, repeated lines and word windows)
and must pass two base rules; the further rules run in the order of what
they reject per second of work, estimated on a small sample, and the first
rule that rejects a document ends its evaluation.  The order changes the
cost only: a document is kept when no rule rejects it, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.llm.frames import free_name

#: ASCII white space, which separates words.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Rows that are timed to order the rules.
SAMPLE_ROWS = 400

#: Times the sample is evaluated, so that most of it runs as compiled code, and
#: the nanoseconds below which a rule's time is mostly that of reading the clock.
PASSES, CLOCK = 8, 4096

#: Rules count as equally dear when each takes at most this many times the next cheaper one's time.
ALIKE = 1.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def default_rules(text: Column, m: dict[str, Column]) -> dict[str, Column]:
    """Conditions under which a document is rejected, by name.  ``text`` is
    the document and ``m`` its measures; limits are shares of words or
    letters, set well outside what running prose of any language shows."""
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    return {
        "symbols": m["n_symbols"] * 10 > m["n_words"],
        "word_length": (m["word_chars"] > m["n_words"] * 12) | (m["word_chars"] < m["n_words"] * 2),
        "repeated_lines": m["n_dup_lines"] * 2 > F.regexp_count(text, F.lit("\n")) + 1,
        "shouting": (F.length(text) - without(r"\p{Lu}+")) * 2 > m["word_chars"],
        "exclamations": F.regexp_count(text, F.lit("!")) * 4 > m["n_words"],
        "few_letters": without(r"[\p{L}\p{M}\x20\x09-\x0D]+") * 2 > m["word_chars"],
    }


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    """Columns ``row`` (the document), ``text`` and one for each measure."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    words = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = words.withColumn("windows", F.slice(
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
        F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    return windows.select(
        "row", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words("windows"))
        .otherwise(F.lit(0)).cast("long").alias("n_repeat_words"))


def _repeated_words(windows: str) -> Column:
    """Words covered by the windows whose value occurs more than once: sort
    (value, position), keep positions with an equal neighbour, and let each
    cover up to three words, fewer when the next one begins earlier."""
    ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    equal = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    positions = _with(ordered, lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: equal(x, F.get(s, i - 1)) | equal(x, F.get(s, i + 1))),
        lambda x: x["at"])))
    return _with(positions, lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3), F.get(p, i + 1) - x)),
        F.lit(0), lambda total, x: total + x))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def judge(docs: DataFrame, text_col: str = "text", rules=default_rules, min_words: int = 50,
          max_repeat_percent: int = 50, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, ``base_failed``
    (fewer than ``min_words`` words, or more than ``max_repeat_percent`` % of
    them repeated) and ``kept``.

    Measures: ``n_words`` words between white space, ``word_chars`` their code
    points, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with
    a word that equal an earlier line, ``n_repeat_words`` words covered by a
    three-word window that occurs twice or more in the text (windows are
    compared by 64-bit hashes within one document).

    Null and empty texts fail the base rules.  All rows come back, repeated
    ones each with the same verdict; a column of ``docs`` already named
    ``quality`` stays, and the new one gets an underscore.
    """
    measured = _measured(docs, text_col)
    m = {k: F.col(k) for k in MEASURES}
    failed = (m["n_words"] < min_words) | (m["n_repeat_words"] * 100 > m["n_words"] * max_repeat_percent)
    kept = F.when(failed, False)
    conditions = rules(F.col("text"), m)
    for name in rule_order(measured, conditions, ~failed, sample_rows):
        kept = kept.when(conditions[name], False)
    verdict = F.struct(*MEASURES, failed.alias("base_failed"), kept.otherwise(True).alias("kept"))
    # explode() of one struct: a later filter on it runs on finished values
    # and is not pushed down, where it would measure every text again.
    return measured.select(*[F.col(f"row.`{c}`") for c in docs.columns],
                           F.explode(F.array(verdict)).alias(free_name(docs, "quality")))


def rule_order(measured: DataFrame, rules: dict[str, Column], reached: Column, rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by documents rejected per second, on those of
    ``rows`` rows that are ``reached`` by them.

    One job reads the clock between any two rules of each document, so the
    time of starting jobs does not count.  A rule's cost is its median time.
    Rules of about the same cost count as equal, so that they keep their order
    from run to run: by documents rejected, then by name.
    """
    needed = measured.drop("row")
    sample = measured.sparkSession.createDataFrame(needed.take(rows), needed.schema).filter(reached)
    again = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
    clock = lambda: F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    steps = [clock().alias("t0")]
    for i, condition in enumerate(rules.values()):
        steps += [condition.alias(f"c{i}"), clock().alias(f"t{i + 1}")]
    found = again.select(*steps).agg(*[x for i in range(len(rules)) for x in (
        F.count_if(f"c{i}"), F.median(F.col(f"t{i + 1}") - F.col(f"t{i}")))]).first()
    costs = sorted((max(found[2 * i + 1] or 0, CLOCK), found[2 * i] // PASSES, name) for i, name in enumerate(rules))
    worth, shared, last = {}, 0, 0
    for cost, rejected, name in costs:
        if cost > ALIKE * last:
            shared = cost
        last = cost
        worth[name] = (rejected + 1) / shared
    return sorted(rules, key=lambda name: (-worth[name], name))
