import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardstream.operators import ordered

BLOCK_US = 10 * 60 * 1_000_000  # ten-minute blocks, so small inputs cross many
BASE = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),            # key
              st.integers(min_value=0, max_value=240),      # minute
              st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 2)))),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(k, BASE + dt.timedelta(minutes=m), i, v) for i, (k, m, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, ts timestamp, offset long, v double")
    return df.withColumn(ordered.BLOCK, ordered.time_block("ts", BLOCK_US)), data


def _sorted_by_key(data):
    out = {}
    for r in sorted(data, key=lambda r: (r[1], r[2])):
        out.setdefault(r[0], []).append(r)
    return out


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_running_sum_count_and_max_match_brute_force(spark, rows):
    df, data = _frame(spark, rows)
    r = ordered.running(df, ["k"], ["ts", "offset"], F.col("v"), "s")
    r = ordered.running(r, ["k"], ["ts", "offset"], F.lit(1), "n", how="count", inclusive=False)
    r = ordered.running(r, ["k"], ["ts", "offset"], F.col("ts"), "mx", how="max", inclusive=False)
    got = {x["offset"]: (x["s"], x["n"], x["mx"]) for x in r.collect()}
    for key_rows in _sorted_by_key(data).values():
        total, seen, mx = None, 0, None
        for k, ts, off, v in key_rows:
            if v is not None:
                total = v if total is None else total + v
            s, n, m = got[off]
            assert (s is None and total is None) or abs(s - total) < 1e-6
            assert n == seen and m == mx
            seen += 1
            mx = ts if mx is None else max(mx, ts)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_previous_row_matches_brute_force(spark, rows):
    df, data = _frame(spark, rows)
    r = ordered.previous(df, ["k"], ["ts", "offset"], ["offset"])
    got = {x["offset"]: (x["_prev"]["offset"] if x["_prev"] else None) for x in r.collect()}
    for key_rows in _sorted_by_key(data).values():
        prev = None
        for _, _, off, _ in key_rows:
            assert got[off] == prev
            prev = off


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.sampled_from([1, 5, 10]))
def test_lookback_count_matches_brute_force(spark, rows, minutes):
    df, data = _frame(spark, rows)
    r = ordered.lookback_count(df.drop(ordered.BLOCK), ["k"], "ts", minutes * 60_000_000, "n",
                               block_us=BLOCK_US)
    got = {x["offset"]: x["n"] for x in r.collect()}
    assert len(got) == len(data)
    for k, ts, off, _ in data:
        want = sum(1 for k2, ts2, _, _ in data
                   if k2 == k and ts - dt.timedelta(minutes=minutes) <= ts2 <= ts)
        assert got[off] == want


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_strictly_earlier_rows_only(spark, rows):
    df, data = _frame(spark, rows)
    df = df.withColumn("_t", F.unix_micros("ts"))
    r = ordered.running_many(df, ["k"], ["ts", "offset"], [(F.lit(1), "n", "count")],
                             strictly_before="_t")
    got = {x["offset"]: x["n"] for x in r.collect()}
    for k, ts, off, _ in data:
        assert got[off] == sum(1 for k2, ts2, _, _ in data if k2 == k and ts2 < ts)
