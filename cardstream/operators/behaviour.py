"""Per-card behaviour in transaction-time order: running balances, bursts,
state hops and sessions.

Each works on rows with non-null User, Card and transaction_datetime and
orders a card's rows by (transaction_datetime, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.operators import ordered

c = F.col
CARD = ["User", "Card"]
ORDER = ["transaction_datetime", "partition", "offset"]

BURST_SIZE = 5
BURST_SECONDS = 600
HOP_SECONDS = 3600
SESSION_GAP_SECONDS = 30 * 60


def _epoch(ts: str) -> Column:
    return F.unix_micros(c(ts))


def _blocked(df: DataFrame, block_us: int) -> DataFrame:
    return df.withColumn(ordered.BLOCK, ordered.time_block("transaction_datetime", block_us))


def running_balance(df: DataFrame, block_us: int = ordered.HOUR_US) -> DataFrame:
    """Running USD spend per card; null amounts count as 0, refunds reduce it.

    Computed per (card, block of ``block_us`` of time) with the card's
    earlier blocks carried in, so a busy card is spread over many tasks; a
    smaller block spreads a very hot card further.
    """
    b = ordered.running_many(_blocked(df, block_us), CARD, ORDER, [
        (F.lit(1), "seq", "count"),
        (F.coalesce(c("Amount_USD"), F.lit(0.0)), "running_usd", "sum")])
    return b.select("partition", "offset", "User", "Card", "transaction_datetime",
                    c("seq").cast("long").alias("seq"), "running_usd")


def velocity(df: DataFrame, size: int = BURST_SIZE, seconds: int = BURST_SECONDS,
             block_us: int = ordered.HOUR_US) -> DataFrame:
    """Rows that complete a burst: ``size`` or more uses of the card within
    the ``seconds`` up to and including the row's time (equal times count).
    ``block_us`` may be as small as the look-back."""
    r = ordered.lookback_count(
        df.select("partition", "offset", "User", "Card", "transaction_datetime"),
        CARD, "transaction_datetime", seconds * 1_000_000, "n_in_window", block_us)
    return r.where(c("n_in_window") >= size)


def state_hops(df: DataFrame, seconds: int = HOP_SECONDS,
               block_us: int = ordered.HOUR_US) -> DataFrame:
    """Consecutive uses of a card in different states less than an hour apart."""
    b = _blocked(df.select("User", "Card", "partition", "offset", "merchant_state",
                           "transaction_datetime"), block_us)
    r = ordered.previous(b, CARD, ORDER, ["partition", "offset", "merchant_state",
                                          "transaction_datetime"])
    apart = (_epoch("transaction_datetime") - F.unix_micros(c("_prev.transaction_datetime"))) / 1_000_000
    r = r.where(c("_prev").isNotNull() & (c("_prev.merchant_state") != c("merchant_state"))
                & (apart < seconds))
    return r.select("User", "Card", c("_prev.partition").alias("prev_partition"),
                    c("_prev.offset").alias("prev_offset"),
                    c("partition").alias("next_partition"), c("offset").alias("next_offset"),
                    c("_prev.merchant_state").alias("prev_state"),
                    c("merchant_state").alias("next_state"),
                    F.floor(apart / 60).cast("long").alias("minutes_apart"))


def sessions(df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
             block_us: int = ordered.HOUR_US) -> DataFrame:
    """Sessions per card: a gap of ``gap_seconds`` or more starts a new one.

    A row starts a session when its card's previous row is that far back; the
    session number is the running count of starts.  Both are computed per
    (card, hour) with earlier hours carried in, then sessions are plain
    aggregates (combined map-side, however long a session runs).
    """
    b = _blocked(df, block_us)
    b = ordered.previous(b, CARD, ORDER, ["transaction_datetime"])
    prev = F.unix_micros(c("_prev.transaction_datetime"))
    start = (c("_prev").isNull() | ((_epoch("transaction_datetime") - prev)
                                    >= gap_seconds * 1_000_000)).cast("long")
    b = ordered.running(b.withColumn("_start", start), CARD, ORDER, c("_start"), "_sid")
    g = b.groupBy(*CARD, "_sid").agg(
        F.min("transaction_datetime").alias("session_start"),
        F.max("transaction_datetime").alias("session_end"),
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("Amount_USD").alias("total_usd"),
        F.count_distinct("merchant_name").alias("n_merchants"))
    return g.select("User", "Card", "session_start", "session_end", "n_txn", "total_usd",
                    "n_merchants")
