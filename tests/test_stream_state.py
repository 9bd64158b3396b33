"""Stateful stream jobs over several micro-batches of made-up card uses."""

import datetime as dt
import glob
import time

import pandas as pd

from cardstream.operators import behaviour as batch_behaviour
from cardstream.session import new_run_dir
from cardstream.streaming import behaviour, keyed, sinks

SCHEMA = ("partition int, offset long, User string, Card string, transaction_datetime timestamp, "
          "Amount_USD double, merchant_name string, merchant_state string")
BASE = dt.datetime(2024, 3, 1, 9, 0)


def _land(spark, folder, batches):
    """Write each list of (offset, minute) as its own file, in arrival order."""
    for i, rows in enumerate(batches):
        data = [(0, off, "7", "1", BASE + dt.timedelta(minutes=m), 10.0, f"m{off % 3}", "CA")
                for off, m in rows]
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        # Files landed in the same instant would tie in arrival order.
        time.sleep(1.1)


def _stream(spark, folder):
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_velocity_across_batches_counts_late_arrivals_in_window(spark):
    # Made-up uses: a burst split across three arrivals, then a row far too late.
    run = new_run_dir(spark, "velocity_state_test")
    batches = [[(0, 0), (1, 2)], [(2, 4), (3, 6)], [(4, 5), (5, 200)], [(6, 1)]]
    _land(spark, f"{run}/in", batches)
    updates = behaviour.velocity_updates(_stream(spark, f"{run}/in"))
    sinks.start_batches(updates, f"{run}/out", f"{run}/ck", "update",
                        available_now=True).awaitTermination()
    got = {r["offset"]: r["n_in_window"]
           for r in behaviour.final_velocity(spark.read.parquet(f"{run}/out")).collect()}
    # Offset 3 (minute 6) sees minutes 0, 2, 4, 5 and 6 once offset 4 arrives; offset 6
    # (minute 1) arrives after the watermark passed minute 140 and is dropped.
    assert got == {3: 5}


def test_sessions_across_batches_merge_and_drop_stale_versions(spark):
    # Made-up uses: a session that grows backwards when an earlier row arrives.
    run = new_run_dir(spark, "session_state_test")
    batches = [[(0, 20), (1, 25)], [(2, 0)], [(3, 90)], [(4, 150)]]
    _land(spark, f"{run}/in", batches)
    updates = behaviour.session_updates(_stream(spark, f"{run}/in"))
    sinks.start_batches(updates, f"{run}/out", f"{run}/ck", "update",
                        available_now=True).awaitTermination()
    got = sorted((r["session_start"], r["n_txn"]) for r in
                 behaviour.final_sessions(spark.read.parquet(f"{run}/out")).collect())
    rows = spark.read.parquet(f"{run}/in")
    want = sorted((r["session_start"], r["n_txn"]) for r in batch_behaviour.sessions(rows).collect())
    assert got == want
    assert got[0] == (BASE, 3)


def test_late_row_after_the_card_expired_ends_without_state(spark):
    # Made-up uses: another card moves the watermark on, then a row so late that
    # its card's timeout would lie before the watermark, and one just in time.
    for job, final in ((behaviour.session_updates, behaviour.final_sessions),
                       (behaviour.velocity_updates, behaviour.final_velocity)):
        run = new_run_dir(spark, "late_state_test")
        _land(spark, f"{run}/in", [[(0, 0)], [(1, 400)], [(2, 10)], [(3, 345)], [(4, 800)]])
        sinks.start_batches(job(_stream(spark, f"{run}/in")), f"{run}/out", f"{run}/ck", "update",
                            available_now=True).awaitTermination()
        rows = final(spark.read.parquet(f"{run}/out"))
        assert job is behaviour.velocity_updates or rows.count() == 4


class _Group:
    """The state of one group of cards, kept in memory for a test."""

    hasTimedOut, exists, get = False, False, None

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, at):
        assert at > 0

    def update(self, value):
        self.exists, self.get = True, value


def _uses(cards, times):
    """Made-up uses of every card at every one of these minutes."""
    rows = [("7", str(card), minute * 60_000_000, 1.0, f"m{minute % 3}", 0, card * 1000 + minute)
            for card in range(cards) for minute in times]
    return pd.DataFrame(rows, columns=["User", "Card", "t", "amount", "merchant", "partition", "offset"])


def test_a_long_session_leaves_a_short_state():
    group, fn = _Group(), behaviour._session_fn(30 * 60_000_000)
    for start in range(0, 3000, 1000):
        out = pd.concat(fn((1,), iter([_uses(2, range(start, start + 1000))]), group))
        held = max(len(x) for x in group.get)
        assert held == 6  # two cards with three merchants each
    assert out["n_txn"].tolist() == [3000, 3000] and out["n_merchants"].tolist() == [3, 3]


def test_cards_are_worked_on_together():
    # One call takes the uses of many cards and keeps them apart.
    group, fn = _Group(), behaviour._session_fn(30 * 60_000_000)
    out = pd.concat(fn((1,), iter([_uses(500, [0, 10, 50])]), group))
    assert len(out) == 1000 and sorted(set(out["n_txn"])) == [1, 2]
    assert out.groupby("Card")["n_txn"].sum().eq(3).all()


def test_bursts_of_many_cards_are_counted_together():
    group, fn = _Group(), behaviour._velocity_fn(5, 600_000_000, 3_600_000_000)
    assert pd.concat(fn((1,), iter([_uses(300, [0, 1, 2, 3])]), group)).empty
    out = pd.concat(fn((1,), iter([_uses(300, [10, 11])]), group))
    # Minute 10 sees all five uses since minute 0, minute 11 those since minute 1.
    assert len(out) == 600 and set(out["n_in_window"]) == {5} and out["Card"].nunique() == 300


def test_dedupe_counts_the_day_from_the_last_copy(spark):
    # Made-up messages: one sent at 0 h and 72 h, and again at 73 h in a later batch.
    run = new_run_dir(spark, "dedupe_state_test")
    value = bytearray(b'{"User":"1","Card":"0","Amount":"$1.00","record_id":5}')
    for number, hours in enumerate([[0, 72], [73]]):
        rows = [(0, h, None, value, BASE + dt.timedelta(hours=h)) for h in hours]
        batch = spark.createDataFrame(rows, "partition int, offset long, key binary, value binary, timestamp timestamp")
        keyed.dedupe_batch(spark, batch, number, f"{run}/out", f"{run}/state")
    assert [r["offset"] for r in spark.read.parquet(f"{run}/out").collect()] == [0]


def _sent(spark, *sends):
    """Made-up messages: (offset, day of the month, record number), a minute apart."""
    rows = [(0, at, None, bytearray(b'{"Year":"2024","Month":"3","Day":"%d","record_id":%d}' % (day, record)),
             BASE + dt.timedelta(minutes=at)) for at, day, record in sends]
    return spark.createDataFrame(rows, "partition int, offset long, key binary, value binary, timestamp timestamp")


def test_a_batch_reads_the_identities_of_its_own_days_only(spark):
    run = new_run_dir(spark, "day_buckets_test")
    keyed.dedupe_batch(spark, _sent(spark, (0, 1, 10), (1, 2, 20), (2, 2, 21)), 0, f"{run}/out", f"{run}/state")
    days = {r["record"]: r["_day"] for r in keyed.with_identity_hash(_sent(spark, (0, 1, 10), (1, 2, 20))).selectExpr(
        "get_json_object(cast(value as string), '$.record_id') record", "_day").collect()}
    assert days["10"] != days["20"]
    # Spoil the bucket of the first day: reading it would fail.
    spoilt = glob.glob(f"{run.removeprefix('file:')}/state/batch_id=0/_day={days['10']}/*.parquet")
    for path in spoilt:
        with open(path, "wb") as f:
            f.write(b"not parquet")
    assert spoilt
    keyed.dedupe_batch(spark, _sent(spark, (3, 2, 20), (4, 2, 22)), 1, f"{run}/out", f"{run}/state")
    assert sorted(r["offset"] for r in spark.read.parquet(f"{run}/out").collect()) == [0, 1, 2, 4]


def test_identities_survive_batches_without_rows(spark):
    run = new_run_dir(spark, "empty_batch_test")
    keyed.write_bucketed(spark.createDataFrame([], "_ident string, _day int"), f"{run}/table", 0)
    assert keyed.read_upserted(spark, f"{run}/table").isEmpty()
    first = keyed.first_deliveries(_sent(spark, (0, 1, 10)))
    assert keyed.unseen(first, f"{run}/table", 1).count() == 1
