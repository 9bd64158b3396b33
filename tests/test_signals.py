"""Signals and control jobs against DuckDB statements and brute force, and the
faults that a made-up landing must show."""

import datetime as dt
import random

import pytest

from cardstream.operators.rates import attach_last_quote


def last_quote(quotes, at):
    """The quote that a plain search finds."""
    if at is None or not quotes:
        return (None, None, None)
    early = [q for q in quotes if q[1] <= at]
    return max(early, key=lambda q: (q[1], q[0])) if early else min(quotes, key=lambda q: (q[1], -q[0]))


def test_last_quote_equals_brute_force_over_gaps_of_days(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 3)
    hours = [rng.choice([0, 1, 2, 30, 31, 24 * 9, 24 * 9 + 5, 24 * 20]) + rng.random() for _ in range(25)] + [48, 48, 48]
    timeline = [(i, start + dt.timedelta(hours=h), 24000.0 + i, rng.random() < 0.3) for i, h in enumerate(hours)]
    times = [None] + [start + dt.timedelta(hours=h) for h in (-999, -1, 0, 48, 24 * 21, 9999)]
    times += [q[1] + dt.timedelta(microseconds=d) for q in timeline for d in (-1, 0, 1)]
    times += [start + dt.timedelta(hours=rng.uniform(-30, 24 * 25)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(times)), "n int, at timestamp")
    schema = "fetch_id long, valid_from timestamp, usd_transfer double, is_default boolean"
    for own in (timeline, timeline[:1], []):
        quotes = [q[:3] for q in own if not q[3]]
        got = attach_last_quote(rows, spark.createDataFrame(own, schema), "at").collect()
        assert len(got) == len(times)
        assert {r.n: tuple(r)[2:] for r in got} == {n: last_quote(quotes, at) for n, at in enumerate(times)}
