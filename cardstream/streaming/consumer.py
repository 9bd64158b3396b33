"""The consumer: one lineage from the topic to three sinks.

* transactions: the 24 enriched columns appended to a CSV folder every
  30 seconds;
* monitor: the same rows printed for a person to watch;
* user_statistics: per user and one-minute window, count, VND total and
  mean, and fraud count, as a complete-output table every minute.

:func:`run_consumer` converts every micro-batch at the rates known when the
batch starts, so rates fetched while it runs count in all three sinks.
:func:`start_transactions` and :func:`start_statistics` are single sinks over
a stream that was joined to a finished timeline, for topics that are read to
their end.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardstream.operators.decode import decode_messages
from cardstream.operators.enrich import enrich
from cardstream.schemas import ENRICHED_NAMES
from cardstream.session import path_exists, remove_folder
from cardstream.streaming import sinks
from cardstream.streaming.refresh import BatchRates

log = logging.getLogger(__name__)

STATS_QUERY = "user_statistics"
ROW_TRIGGER = "30 seconds"
STATS_TRIGGER = "1 minute"


def enriched_stream(envelopes: DataFrame, timeline: DataFrame,
                    keep: tuple[str, ...] = (), rate_at: str = "kafka_timestamp",
                    clock: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode, enrich and filter a stream (or batch) of envelopes.

    The rate is the one in force at the broker time, which stands for the
    processing time; ``processed_at`` is the micro-batch clock unless ``clock``
    gives another time.  ``carry`` names further columns of the envelope that
    ``keep`` may hold.
    """
    return enrich(decode_messages(envelopes, carry), timeline, rate_at=rate_at, clock=clock,
                  keep=keep)


def minute_stats(enriched: DataFrame, time_col: str = "processed_at",
                 duration: str = "1 minute") -> DataFrame:
    """Per (window, User): count of all rows, VND total and mean, fraud count.

    Windows are half-open and aligned to whole minutes; a null user is its
    own group.  ``time_col`` picks processing time (the default) or any
    other time column.
    """
    g = enriched.groupBy(F.window(time_col, duration).alias("window"), "User").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("Amount_VND").alias("total_amount_vnd"),
        F.avg("Amount_VND").alias("avg_amount_vnd"),
        F.count_if(F.col("is_fraud") == "Yes").alias("fraud_count"))
    return g.select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "User", "transaction_count",
                    "total_amount_vnd", "avg_amount_vnd", "fraud_count")


def start_transactions(enriched: DataFrame, output: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    return sinks.start_csv(enriched.select(*ENRICHED_NAMES), f"{output}/transactions",
                           f"{checkpoint}/transactions", ROW_TRIGGER, available_now,
                           name="transactions")


def start_statistics(stats: DataFrame, checkpoint: str, table: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Complete-output statistics named ``user_statistics``: printed, or
    written per batch to ``table`` when given."""
    if table is None:
        return sinks.start_console(stats, STATS_TRIGGER, mode="complete", name=STATS_QUERY,
                                   available_now=available_now,
                                   checkpoint=f"{checkpoint}/{STATS_QUERY}")
    return sinks.start_batches(stats, table, f"{checkpoint}/{STATS_QUERY}", "complete",
                               STATS_TRIGGER, available_now, name=STATS_QUERY)


STATS_KEY = ["window_start", "window_end", "User"]
STATS_SUMS = ["transaction_count", "total_amount_vnd", "fraud_count", "amount_count"]
STATS_SCHEMA = ("window_start timestamp, window_end timestamp, User string, transaction_count long, "
                "total_amount_vnd double, fraud_count long, amount_count long, day date, batch_id long")


def _last_statistics(spark: SparkSession, table: str, before: int | None = None,
                     days: list[dt.date] | None = None) -> DataFrame:
    """The rows of each day as the last batch that touched it left them."""
    rows = spark.read.schema(STATS_SCHEMA).parquet(table)
    if before is not None:
        rows = rows.where((F.col("batch_id") < before) & F.col("day").isin(days))
    last = rows.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["day", "batch_id"]).select(*STATS_KEY, *STATS_SUMS)


def add_statistics(spark: SparkSession, enriched: DataFrame, batch_id: int, table: str,
                   time_col: str = "processed_at") -> list[dt.date]:
    """Add a batch to the statistics per user and minute, and return the days
    that it touched.

    The table has a folder for each day and, in it, one for each batch that
    touched the day, with all the day's rows after that batch.  So a batch
    rewrites its own days only, and a retried batch starts from what the batches
    before it left, so that no row counts twice.
    """
    window = F.window(time_col, "1 minute")
    stats = enriched.groupBy(window.start.alias("window_start"), window.end.alias("window_end"), "User").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("Amount_VND").alias("total_amount_vnd"),
        F.count_if(F.col("is_fraud") == "Yes").alias("fraud_count"),
        F.count("Amount_VND").alias("amount_count")).persist()
    try:
        days = [row[0] for row in stats.select(F.to_date("window_start")).distinct().collect()]
        if days and path_exists(spark, table):
            held = _last_statistics(spark, table, batch_id, days)
            merged = held.unionByName(stats).groupBy(*STATS_KEY).agg(*[F.sum(c).alias(c) for c in STATS_SUMS])
        else:
            merged = stats
        (merged.withColumns({"day": F.to_date("window_start"), "batch_id": F.lit(batch_id)})
         .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(table))
    finally:
        stats.unpersist()
    return days


def read_statistics(spark: SparkSession, table: str) -> DataFrame:
    """The statistics after the last batch, with the columns of :func:`minute_stats`."""
    mean = F.try_divide("total_amount_vnd", "amount_count").alias("avg_amount_vnd")
    return _last_statistics(spark, table).select(*STATS_KEY, *STATS_SUMS[:2], mean, "fraud_count")


def run_consumer(spark: SparkSession, envelopes: DataFrame, rates: BatchRates, output: str,
                 checkpoint: str, stats_table: str | None = None, monitor: bool = True,
                 available_now: bool = False, stats_time: str = "processed_at", clock: Column | None = None,
                 labels: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> list[StreamingQuery]:
    """Start the three queries over one topic and run them until one stops.

    ``rates`` is asked for the timeline of every micro-batch.  Each sink
    writes under the batch's id, so a retried batch replaces its own output.
    Without ``stats_table`` the statistics are kept beside the checkpoint and
    printed (:func:`read_statistics` reads them).  Of each day's statistics, the
    last two versions of a run are kept.
    ``clock`` stands for the processing time, if given, and the columns
    ``labels`` come before the 24 columns of the transactions (``carry`` names
    those that are columns of the envelope).

    When a query stops normally the others are stopped too; when one fails,
    the others are stopped and the failure is raised.  With
    ``available_now`` every query reads what is available and the function
    waits for all of them.
    """
    keep = (*labels, *(["kafka_timestamp"] if stats_time == "kafka_timestamp" else []))
    table = stats_table or f"{checkpoint}/{STATS_QUERY}_table"
    made: dict[dt.date, list[str]] = {}

    def enriched(batch: DataFrame) -> DataFrame:
        return enriched_stream(batch, rates(batch), keep=keep, clock=clock, carry=carry)

    def write_rows(batch: DataFrame, batch_id: int) -> None:
        (enriched(batch).select(*labels, *ENRICHED_NAMES).write.mode("overwrite").options(**sinks.CSV_OPTIONS)
         .csv(f"{output}/transactions/batch_id={batch_id}"))

    def show_rows(batch: DataFrame, batch_id: int) -> None:
        print(f"Transactions, batch {batch_id}")
        enriched(batch).select(*labels, *ENRICHED_NAMES).show(truncate=False)

    def write_statistics(batch: DataFrame, batch_id: int) -> None:
        for day in add_statistics(spark, enriched(batch), batch_id, table, stats_time):
            versions = made.setdefault(day, [])
            versions.append(f"{table}/day={day}/batch_id={batch_id}")
            if len(versions) > 2:
                remove_folder(spark, versions.pop(0))
        if stats_table is None:
            print(f"Statistics, batch {batch_id}")
            read_statistics(spark, table).show(truncate=False)

    def start(name: str, write, trigger: str) -> StreamingQuery:
        return sinks.start_writer(envelopes, write, f"{checkpoint}/{name}", trigger=trigger,
                                  available_now=available_now, name=name)
    queries = [start("transactions", write_rows, ROW_TRIGGER)]
    try:
        if monitor:
            queries.append(start("monitor", show_rows, ROW_TRIGGER))
        queries.append(start(STATS_QUERY, write_statistics, STATS_TRIGGER))
        if available_now:
            for q in queries:
                q.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return queries
