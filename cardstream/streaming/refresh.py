"""Rates for long-running queries, which must pick up newly fetched ones.

A stream-to-static join reads its static side once, when the query starts.
Here each micro-batch rebuilds the rate timeline from the rate tables as
they are when the batch starts, restricted to fetches near the batch's own
message times (a rate is in force for at most an hour, so fetches more than
two hours away cannot matter).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.operators import rates
from cardstream.operators.decode import decode_messages
from cardstream.operators.enrich import enrich
from cardstream.streaming import sinks

MARGIN = dt.timedelta(hours=2)
COLUMNS = ["partition", "offset", "User", "transaction_datetime", "Amount_USD", "exchange_rate",
           "Amount_VND", "transaction_type"]

#: Gives the rate timeline for a micro-batch of envelopes.
BatchRates = Callable[[DataFrame], DataFrame]


def timeline_near(fetches: DataFrame, pages: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    near = (F.col("fetched_at") >= F.lit(lo - MARGIN)) & (F.col("fetched_at") <= F.lit(hi + MARGIN))
    f = fetches.where(near)
    p = pages.join(f.select("fetch_id"), "fetch_id", "left_semi")
    choice = rates.snapshot_choice(f, p)
    return rates.usd_rate_timeline(rates.usd_quote(choice, rates.snapshot_quotes(choice)))


def current_rates(spark: SparkSession, fetches_path: str, pages_path: str) -> BatchRates:
    """Rates from the two tables as they are at each call.  A batch without
    any message time gets the timeline of 1970, which is as good as none."""
    def timeline(batch: DataFrame) -> DataFrame:
        lo, hi = batch.select(F.min("timestamp"), F.max("timestamp")).first()
        never = dt.datetime(1970, 1, 2)
        return timeline_near(spark.read.parquet(fetches_path), spark.read.parquet(pages_path),
                             lo or never, hi or never)
    return timeline


def start_refresh(envelopes: DataFrame, out: str, checkpoint: str, fetches_path: str,
                  pages_path: str, available_now: bool = False, trigger: str | None = "30 seconds"):
    """Enrich the stream into ``out``, one folder for each batch id, so that a
    retried batch replaces its own output."""
    timeline = current_rates(envelopes.sparkSession, fetches_path, pages_path)
    write = sinks.batch_writer(out)

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(decode_messages(batch), timeline(batch), keep=("partition", "offset"))
        write(rows.select(*COLUMNS), batch_id)
    return sinks.start_writer(envelopes, enrich_batch, checkpoint, trigger=trigger, available_now=available_now)
