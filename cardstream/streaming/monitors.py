"""Stream monitors: fraud alerts, running totals, throughput, quarantine,
and event-time statistics with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.operators.decode import decode_messages, payload_status
from cardstream.streaming.consumer import minute_stats

WATERMARK = "1 hour"


def fraud_alerts(enriched: DataFrame) -> DataFrame:
    """One alert per error-free transaction labelled fraud, stamped with the
    micro-batch clock.  Stateless: rows flow straight through."""
    return (enriched.where(F.col("transaction_type") == "FRAUD")
            .select("partition", "offset", "User", "Card", "transaction_datetime",
                    "Amount_USD", "Amount_VND", "merchant_name", "merchant_city",
                    F.current_timestamp().alias("alert_at")))


def running_totals(enriched: DataFrame) -> DataFrame:
    """An always-current total per user over all time (update output).

    State is one small row per user; a stream with unbounded users should
    set a state store provider that spills (RocksDB).
    """
    return enriched.groupBy("User").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("Amount_VND").alias("total_vnd"),
        F.count_if(F.col("is_fraud") == "Yes").alias("n_fraud"),
        F.max("transaction_datetime").alias("last_txn"))


def throughput(envelopes: DataFrame) -> DataFrame:
    """Messages and payload bytes per partition and broker minute."""
    g = envelopes.groupBy("partition", F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
        F.max("offset").alias("max_offset"))
    return g


def error_quarantine(envelopes: DataFrame) -> DataFrame:
    """Every message the enrichment does not keep, with the reason: the
    payload check first, then ``error_flag`` for a non-empty error cell."""
    d = decode_messages(envelopes.withColumn("_status", payload_status(F.col("value"))),
                        carry=("_status", "value"))
    reason = F.coalesce(F.col("_status"),
                        F.when(F.col("errors").isNotNull() & (F.col("errors") != ""),
                               F.lit("error_flag")))
    return (d.select("partition", "offset", reason.alias("reason"), "errors",
                     F.col("value").cast("string").alias("raw_value"))
            .where(F.col("reason").isNotNull()))


def event_time_stats(enriched: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Per user and one-minute window of transaction time, with a watermark:
    state for a window is dropped once the watermark passes its end, and
    rows older than the watermark are dropped, not failed."""
    timed = enriched.where(F.col("transaction_datetime").isNotNull()).withWatermark(
        "transaction_datetime", delay)
    return minute_stats(timed, "transaction_datetime")
