import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardstream.functions.eventtime import calendar_columns, event_time
from cardstream.functions.values import parse_usd, transaction_type
from cardstream.plans import rates as rate_jobs
from cardstream.schemas import decoded_name
from tests import rules_by_row as ref


def _messages(data_dir):
    return pq.read_table(os.path.join(data_dir, "txn_messages.parquet")).to_pylist()


AMOUNT_CASES = [
    ("$100.00", "No", 100.0, "LOW_VALUE"),
    ("$100.01", "No", 100.01, "MEDIUM_VALUE"),
    ("$500.00", "No", 500.0, "MEDIUM_VALUE"),
    ("$500.01", "No", 500.01, "HIGH_VALUE"),
    ("$900.00", "Yes", 900.0, "FRAUD"),
    ("$900.00", "yes", 900.0, "HIGH_VALUE"),
    ("$-770.00", "No", -770.0, "LOW_VALUE"),
    ("$$5", None, 5.0, "LOW_VALUE"),
    (" $5.00", "No", 5.0, "LOW_VALUE"),
    ("$1,234.56", "No", None, "LOW_VALUE"),
    ("$1e3", "No", 1000.0, "HIGH_VALUE"),
    ("$12e0", "No", 12.0, "LOW_VALUE"),
    ("n/a", "No", None, "LOW_VALUE"),
    ("", "No", None, "LOW_VALUE"),
    (None, "Yes", None, "FRAUD"),
]


def test_amount_and_class_golden(spark):
    df = spark.createDataFrame([(a, f) for a, f, _, _ in AMOUNT_CASES], "a string, f string")
    got = df.select(parse_usd(F.col("a")).alias("usd"),
                    transaction_type(F.col("f"), parse_usd(F.col("a"))).alias("t")).collect()
    for (a, f, usd, cls), g in zip(AMOUNT_CASES, got):
        assert (g["usd"], g["t"]) == (usd, cls), a


TIME_CASES = [
    ("2024", "3", "3", "06:21", "03/03/2024", "06:21:00", 1),
    ("2024", "03", "09", "00:00", "09/03/2024", "00:00:00", 7),
    ("2024", "2", "29", "23:59", "29/02/2024", "23:59:00", 5),
    ("2023", "2", "29", "10:00", None, None, None),
    ("2024", "4", "31", "10:00", None, None, None),
    ("2024", "3", "3", "24:00", None, None, None),
    ("2024", "3", "3", "6:21", None, None, None),
    ("2024", "3", "3", "", None, None, None),
    ("2024", None, "3", "06:21", None, None, None),
    ("", "3", "3", "06:21", None, None, None),
]


def test_event_time_golden(spark):
    df = spark.createDataFrame([c[:4] for c in TIME_CASES], "y string, m string, d string, t string")
    ts = event_time(F.col("y"), F.col("m"), F.col("d"), F.col("t"))
    cal = calendar_columns(ts)
    got = df.select(cal["transaction_date"], cal["transaction_time"], cal["day_of_week"]).collect()
    for case, g in zip(TIME_CASES, got):
        assert tuple(g) == case[4:], case


def test_error_filter_and_default_rate(spark):
    from cardstream.operators.enrich import enrich
    from cardstream.schemas import RAW_FIELDS
    # Made-up messages for the test: an error, a blank error, a space error.
    cols = [decoded_name(f) for f in RAW_FIELDS]
    base = {c: None for c in cols}
    rows = []
    for i, (err, fraud) in enumerate([(None, "No"), ("", "Yes"), (" ", "Yes"), ("Declined", "No")]):
        r = dict(base, User="7", Amount="$10.00", errors=err, is_fraud=fraud,
                 Year="2024", Month="1", Day="2", Time="10:00")
        rows.append((0, i, dt.datetime(2024, 1, 2, 10, 0), *[r[c] for c in cols]))
    schema = "partition int, offset long, kafka_timestamp timestamp, " + ", ".join(
        f"`{c}` string" for c in cols)
    df = spark.createDataFrame(rows, schema)
    empty = spark.createDataFrame([], "fetch_id long, source string, valid_from timestamp, "
                                      "valid_to timestamp, usd_transfer double, is_default boolean")
    out = enrich(df, empty).orderBy("offset").collect()
    assert [r["offset"] for r in out] == [0, 1]
    assert all(r["exchange_rate"] == 24000.0 and r["Amount_VND"] == 240000.0 for r in out)


def test_fixed_rate_conversion(spark, small):
    from cardstream.operators.enrich import enrich
    from cardstream.plans import inputs
    out = enrich(inputs.decoded(spark, small), None, fixed_rate=25000.0)
    bad = out.where("Amount_USD is not null and abs(Amount_VND - Amount_USD * 25000.0) > 1e-6")
    assert bad.count() == 0
    assert out.where("exchange_rate != 25000.0").count() == 0


def test_csv_backfill_converts_at_event_time(spark, odd):
    from cardstream.plans import landing
    t = rate_jobs.usd_rate_timeline(spark, odd).collect()
    look = ref.RateLookup([(r["fetch_id"], r["valid_from"], r["valid_to"], r["usd_transfer"],
                            r["is_default"]) for r in t])
    rows = pq.read_table(os.path.join(odd, "card_txn_rows.parquet")).to_pylist()
    got = {(r["src_file"], r["line_no"]): r for r in landing.enrich_csv_backfill(spark, odd).collect()}
    kept = [r for r in rows if r["errors"] in (None, "")]
    assert len(got) == len(kept)
    for r in kept:
        g = got[(r["src_file"], r["line_no"])]
        ts = ref.event_time(r["year"], r["month"], r["day"], r["time"])
        naive = ts.replace(tzinfo=None) if ts else None
        usd = ref.parse_usd(r["amount"])
        assert g["transaction_datetime"] == naive and g["Amount_USD"] == usd
        assert g["exchange_rate"] == look.rate(naive)
        assert g["transaction_type"] == ref.classify(r["is_fraud"], usd)


def test_default_rate_usage_and_event_time_conversion(spark, odd):
    from cardstream.plans import reports
    t = rate_jobs.usd_rate_timeline(spark, odd).collect()
    look = ref.RateLookup([(r["fetch_id"], r["valid_from"], r["valid_to"], r["usd_transfer"],
                            r["is_default"]) for r in t])
    days = {}
    conv = {}
    for m in _messages(odd):
        d = ref.decode(m["value"]) or {f: None for f in ref.FIELDS}
        if d["Errors?"] not in (None, ""):
            continue
        ts = m["timestamp"].replace(tzinfo=None)
        hit = look.find(ts)
        day = days.setdefault(ts.date(), [0, 0, 0])
        day[0] += 1
        day[1] += hit is None
        day[2] += hit is not None and hit[4]
        ev = ref.event_time(d["Year"], d["Month"], d["Day"], d["Time"])
        conv[(m["partition"], m["offset"])] = look.rate(ev.replace(tzinfo=None) if ev else None)
    got = {r["msg_date"]: [r["n_rows"], r["n_no_rate"], r["n_snapshot_default"]]
           for r in reports.default_rate_usage(spark, odd).collect()}
    assert got == days
    rows = reports.event_time_conversion(spark, odd).collect()
    assert {(r["partition"], r["offset"]): r["rate_event"] for r in rows} == conv
    for r in rows:
        if r["Amount_USD"] is not None:
            assert math.isclose(r["vnd_event"], r["Amount_USD"] * r["rate_event"])
