"""Approximate reports and samples over the enriched transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.operators.sketches import distinct_sketch, heavy_hitters, seeded_fraction
from cardstream.plans import inputs
from cardstream.session import materialize

c = F.col
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_merchants_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchants per user from a HyperLogLog sketch (about 1%
    relative error; its size grows with the user's merchants, up to 16 KB)."""
    e = inputs.enriched(spark, data_dir).where(c("User").isNotNull())
    return e.groupBy("User").agg(
        F.hll_sketch_estimate(distinct_sketch(c("merchant_name"))).alias("est_merchants"),
        F.count(F.lit(1)).alias("n_txn"))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users and cards from HyperLogLog++ sketches."""
    e = inputs.enriched(spark, data_dir).where(c("transaction_datetime").isNotNull())
    card = F.when(c("User").isNotNull() & c("Card").isNotNull(), F.struct("User", "Card"))
    return e.groupBy(F.to_date("transaction_datetime").alias("event_date")).agg(
        F.approx_count_distinct("User", DISTINCT_RSD).alias("est_users"),
        F.approx_count_distinct(card, DISTINCT_RSD).alias("est_cards"),
        F.count(F.lit(1)).alias("n_txn"))


def approx_amount_quantiles_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of USD amount per merchant category,
    from a quantile summary with rank error 1 / 10000."""
    e = inputs.enriched(spark, data_dir).where(c("Amount_USD").isNotNull())
    q = F.percentile_approx("Amount_USD", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = e.groupBy("MCC").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("MCC", "n", c("_q")[0].alias("p50"), c("_q")[1].alias("p90"),
                    c("_q")[2].alias("p99"))


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with a share of at least 1% of transactions, from one pass of
    bounded heavy-hitter summaries."""
    e = inputs.enriched(spark, data_dir)
    hh = heavy_hitters(e, "merchant_name", 0.01,
                       materialize=lambda df: materialize(spark, df, "heavy_hitters"))
    return hh.select(c("key").alias("merchant_name"), c("est_count").cast("long").alias("est_count"))


def stratified_transaction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A review sample: every fraud row and about 1% of each other class,
    chosen by a seeded hash so the same seed gives the same sample."""
    e = inputs.enriched(spark, data_dir)
    keep = (c("transaction_type") == "FRAUD") | seeded_fraction(
        [c("partition"), c("offset")], SAMPLE_FRACTION, SAMPLE_SEED)
    return e.where(keep).select("partition", "offset", "transaction_type", "User", "Amount_USD",
                                "transaction_datetime")
