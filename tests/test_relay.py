"""Landed files to consolidated transactions, stopped and started again."""

import csv
import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from cardstream.plans import streams
from cardstream.schemas import TXN_CELLS
from cardstream.sources.tables import read_table
from cardstream.streaming import consumer, relay

START = dt.datetime(2024, 3, 1, 12, tzinfo=dt.UTC)


def land(folder, number):
    """A made-up landed file of six lines, one of them with an error."""
    path = f"{folder}/landing/day/batch_{number}.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        out = csv.writer(file)
        out.writerow(TXN_CELLS)
        for line in range(6):
            out.writerow([number % 2, line, 2024, 2, 3, "10:00", f"${line}.50", "Swipe", 'A "b", c', "", "", "", "5411",
                          "Bad PIN" if line == 4 else "", "Yes" if line == 5 else "No"])
    landed_at = START + dt.timedelta(minutes=20 * number)
    os.utime(path, (landed_at.timestamp(),) * 2)


@pytest.fixture
def pass_on(spark):
    timeline = spark.createDataFrame([(1, START.replace(tzinfo=None) + dt.timedelta(minutes=30),
                                       START.replace(tzinfo=None) + dt.timedelta(minutes=90), 25000.0, False)],
                                     "fetch_id long, valid_from timestamp, valid_to timestamp, usd_transfer double, is_default boolean")

    def run(folder):
        relay.run_relay(spark, f"{folder}/landing", lambda _: timeline, f"{folder}/topic", f"{folder}/output",
                        f"{folder}/checkpoint", stats_table=f"{folder}/stats", files_per_batch=2, available_now=True)
    return run


def results(spark, folder):
    stats = consumer.read_statistics(spark, f"{folder}/stats")
    return (sorted(map(str, relay.read_transactions(spark, f"{folder}/output").collect())), sorted(map(str, stats.collect())))


def test_files_pass_through_once_however_the_run_is_stopped(spark, tmp_path, monkeypatch, pass_on):
    whole, stopped = f"{tmp_path}/whole", f"{tmp_path}/stopped"
    for number in range(7):
        land(whole, number)
    pass_on(whole)
    want = results(spark, whole)
    rows = relay.read_transactions(spark, f"{whole}/output").collect()
    assert sorted((r.src_file, r.record_id) for r in rows) == [(f"day/batch_{n}.csv", i) for n in range(7) for i in (0, 1, 2, 3, 5)]
    for r in rows:
        number = int(r.src_file[-5])
        assert r.processed_at == START.replace(tzinfo=None) + dt.timedelta(minutes=20 * number)
        assert r.exchange_rate == (25000.0 if number in (2, 3, 4) else 24000.0) and r.merchant_name == 'A "b", c'

    def failing(patch, module, name, times):
        """Let a step do its work and then fail, as if the job was killed there."""
        step, calls = getattr(module, name), []

        def wrapped(*args, **kw):
            result = step(*args, **kw)
            calls.append(1)
            if len(calls) == times:
                raise RuntimeError("stopped here")
            return result
        patch.setattr(module, name, wrapped)
    land(stopped, 0)
    land(stopped, 1)
    pass_on(stopped)
    for number in range(2, 7):
        land(stopped, number)
    for module, name, times in ((relay, "write_once", 2), (consumer, "add_statistics", 1)):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            failing(patch, module, name, times)
            pass_on(stopped)
    pass_on(stopped)
    pass_on(stopped)
    assert results(spark, stopped) == want


def test_a_batch_rewrites_only_the_days_it_touches(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "User string, processed_at timestamp, Amount_VND double, is_fraud string")
    noon = [dt.datetime(2024, 3, day, 12) for day in (1, 2, 3)]
    table = f"{tmp_path}/stats"
    consumer.add_statistics(spark, batch(("a", noon[0], 2.0, "No"), ("a", noon[1], None, "Yes")), 0, table)
    second = batch(("a", noon[1], 4.0, "No"), (None, noon[1], 1.0, "No"), ("b", noon[2], 8.0, "No"))
    for _ in range(2):  # the second time as after a crash
        assert sorted(consumer.add_statistics(spark, second, 1, table)) == [noon[1].date(), noon[2].date()]
    assert sorted(os.listdir(f"{table}/day=2024-03-01")) == ["batch_id=0"]
    got = {(r.User, r.window_start.day): tuple(r)[3:] for r in consumer.read_statistics(spark, table).collect()}
    assert got == {("a", 1): (1, 2.0, 2.0, 0), ("a", 2): (2, 4.0, 4.0, 1), (None, 2): (1, 1.0, 1.0, 0), ("b", 3): (1, 8.0, 8.0, 0)}
