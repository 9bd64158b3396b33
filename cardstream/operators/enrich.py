"""Decoded transactions to the 24 enriched columns.

The same function serves the batch job, the streaming consumer and the CSV
backfill; only the input columns and the instant at which the rate is taken
differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.functions.eventtime import calendar_columns, event_time
from cardstream.functions.values import is_error, parse_usd, transaction_type
from cardstream.operators.rates import attach_rate
from cardstream.schemas import ENRICHED_NAMES


def drop_errors(df: DataFrame, errors: str = "errors") -> DataFrame:
    """Keep rows whose error cell is null or empty; ``' '`` is an error."""
    return df.where(~is_error(F.col(errors)))


def prepare(decoded: DataFrame) -> DataFrame:
    """Amount, event time and class columns (no rate yet)."""
    ts = event_time(F.col("Year"), F.col("Month"), F.col("Day"), F.col("Time"))
    df = decoded.withColumns({
        "Amount_USD": parse_usd(F.col("Amount")),
        "transaction_datetime": ts,
    })
    return df.withColumns({
        **calendar_columns(F.col("transaction_datetime")),
        "transaction_type": transaction_type(F.col("is_fraud"), F.col("Amount_USD")),
    })


def enrich(decoded: DataFrame, timeline: DataFrame | None,
           rate_at: Column | str = "kafka_timestamp", clock: Column | None = None,
           keep: tuple[str, ...] = ("partition", "offset"), keep_match: bool = False,
           fixed_rate: float | None = None) -> DataFrame:
    """Enrich decoded messages and drop rows that carry an error.

    ``rate_at`` names the instant whose rate converts the amount: the broker
    time standing for processing time, or the event time for backfills.
    With ``fixed_rate`` (and no timeline) every row uses that one rate, a
    literal Spark folds into the plan.  ``clock`` stamps ``processed_at``
    (default: the current batch time).  Columns in ``keep`` are placed
    first, then the 24 enriched columns.
    """
    clock = F.current_timestamp() if clock is None else clock
    kept = drop_errors(decoded)
    if fixed_rate is not None:
        rated = prepare(kept).withColumn("exchange_rate", F.lit(float(fixed_rate)))
        keep_match = False
    else:
        rated = attach_rate(prepare(kept), timeline, rate_at, keep_match=keep_match)
    out = rated.withColumns({
        "Amount_VND": F.col("Amount_USD") * F.col("exchange_rate"),
        "processed_at": clock,
    }).withColumn("processing_date", F.to_date(F.col("processed_at")))
    extra = ["rate_fetch_id", "rate_is_default"] if keep_match else []
    return out.select(*keep, *ENRICHED_NAMES, *extra)
