"""Reports over the enriched transactions.

All of them start from the consumer's enrichment (error rows dropped,
repeats kept) and are plain aggregates or windows, so Catalyst prunes the
enrichment to the columns each report reads and combines aggregates
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstream.operators import behaviour, rates
from cardstream.operators.numbering import rank_within
from cardstream.plans import inputs
from cardstream.session import materialize

c = F.col


def _rows(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return inputs.enriched(spark, data_dir, **kw)


def _fraud() -> F.Column:
    return F.count_if(c("is_fraud") == "Yes")


def top_merchants_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three merchants with the largest USD spend."""
    e = _rows(spark, data_dir).where(
        c("User").isNotNull() & c("merchant_name").isNotNull() & c("Amount_USD").isNotNull())
    g = e.groupBy("User", "merchant_name").agg(F.sum("Amount_USD").alias("total_usd"),
                                               F.count(F.lit(1)).alias("n_txn"))
    w = Window.partitionBy("User").orderBy(c("total_usd").desc(), c("merchant_name").asc())
    r = g.withColumn("rank", F.row_number().over(w)).where(c("rank") <= 3)
    return r.select("User", c("rank").cast("int").alias("rank"), "merchant_name", "total_usd",
                    "n_txn")


def top_users_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred users with the largest total VND spend."""
    e = _rows(spark, data_dir).where(c("User").isNotNull() & c("Amount_VND").isNotNull())
    g = e.groupBy("User").agg(F.sum("Amount_VND").alias("total_vnd"),
                              F.count(F.lit(1)).alias("n_txn"))
    order = [c("total_vnd").desc(), c("User").asc()]
    top = g.orderBy(*order).limit(100)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "User", "total_vnd", "n_txn")


def user_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, active days, merchants and first and last use per card."""
    e = _rows(spark, data_dir)
    return e.groupBy("User", "Card").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count_distinct(F.to_date("transaction_datetime")).alias("active_days"),
        F.count_distinct("merchant_name").alias("n_merchants"),
        F.min("transaction_datetime").alias("first_seen"),
        F.max("transaction_datetime").alias("last_seen"),
        F.sum("Amount_USD").alias("total_usd"))


def monthly_user_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by USD spend within each calendar month.

    Ranks come from a range-partitioned sort (see ``rank_within``), so a
    month with very many users is spread over many tasks."""
    e = _rows(spark, data_dir).where(c("User").isNotNull() & c("transaction_datetime").isNotNull()
                                     & c("Amount_USD").isNotNull())
    g = e.groupBy("transaction_year", "transaction_month", "User").agg(
        F.sum("Amount_USD").alias("total_usd"))
    month = ["transaction_year", "transaction_month"]
    totals = g.groupBy(*month).agg(F.sum("total_usd").alias("_month_total"))
    ranked = rank_within(spark, g, month, "total_usd", "spend_rank")
    # One row per month: always small enough to broadcast.
    j = ranked.join(F.broadcast(totals), month)
    return j.select(*month, "User", "total_usd", "spend_rank",
                    F.when(c("_month_total") != 0, c("total_usd") / c("_month_total"))
                    .alias("pct_of_month"))


CARD_COLUMNS = ["partition", "offset", "User", "Card", "transaction_datetime", "Amount_USD",
                "merchant_name", "merchant_state"]


def _timed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with a user, card and time, narrowed to the columns the
    per-card jobs read and checkpointed once: those jobs read their input
    in several branches, and the decode should run only once."""
    e = _rows(spark, data_dir).where(c("User").isNotNull() & c("Card").isNotNull()
                                     & c("transaction_datetime").isNotNull())
    return materialize(spark, e.select(*CARD_COLUMNS))


def running_card_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running USD spend per card in transaction-time order."""
    return behaviour.running_balance(_timed_cards(spark, data_dir))


def first_merchant_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user first used each merchant, and how often since."""
    e = _rows(spark, data_dir).where(c("User").isNotNull() & c("merchant_name").isNotNull()
                                     & c("transaction_datetime").isNotNull())
    first = F.min(F.struct("transaction_datetime", "partition", "offset")).alias("_f")
    g = e.groupBy("User", "merchant_name").agg(
        first, F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct(F.to_date("transaction_datetime")).alias("days_active"))
    return g.select("User", "merchant_name", c("_f.transaction_datetime").alias("first_seen"),
                    c("_f.partition").alias("first_partition"),
                    c("_f.offset").alias("first_offset"), "n_visits", "days_active")


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions more than three standard deviations from the user's mean.

    The narrow input is written once and read by both branches.  Per-user
    statistics are an aggregate; joining them back is a join with a table of
    one row per user, which adaptive execution broadcasts when it is small
    and splits by skew otherwise.
    """
    e = materialize(spark, _rows(spark, data_dir).where(
        c("User").isNotNull() & c("Amount_USD").isNotNull()).select(
        "partition", "offset", "User", "Amount_USD"), "outlier_input")
    stats = (e.groupBy("User").agg(F.avg("Amount_USD").alias("mean_usd"),
                                   F.stddev_samp("Amount_USD").alias("sd_usd"),
                                   F.count(F.lit(1)).alias("_n"))
             .where((c("_n") >= 10) & (c("sd_usd") != 0)))
    j = e.select("partition", "offset", "User", "Amount_USD").join(stats, "User")
    z = (c("Amount_USD") - c("mean_usd")) / c("sd_usd")
    return (j.withColumn("z", z).where(F.abs(c("z")) > 3)
            .select("partition", "offset", "User", "Amount_USD", "mean_usd", "sd_usd", "z"))


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card uses that complete five or more uses within ten minutes."""
    return behaviour.velocity(_timed_cards(spark, data_dir))


def card_state_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive uses of a card in different states under an hour apart."""
    e = _timed_cards(spark, data_dir).where(c("merchant_state").isNotNull()
                                            & (c("merchant_state") != ""))
    return behaviour.state_hops(e)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card sessions separated by thirty minutes or more of inactivity."""
    return behaviour.sessions(_timed_cards(spark, data_dir))


def default_rate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often transactions were converted at the fallback rate, per day."""
    e = _rows(spark, data_dir, keep_match=True, keep=("partition", "offset", "kafka_timestamp"))
    in_force = c("rate_fetch_id").isNotNull()
    g = e.groupBy(F.to_date("kafka_timestamp").alias("msg_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~in_force).alias("n_no_rate"),
        F.count_if(in_force & c("rate_is_default")).alias("n_snapshot_default"))
    return g.withColumn("share_defaulted",
                        (c("n_no_rate") + c("n_snapshot_default")) / c("n_rows"))


def event_time_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction converted at the rate in force when it happened,
    against the conversion at processing time."""
    timeline = inputs.rate_timeline(spark, data_dir)
    e = _rows(spark, data_dir, timeline=timeline)
    r = rates.attach_rate(e, timeline, "transaction_datetime", rate_col="rate_event")
    vnd_event = c("Amount_USD") * c("rate_event")
    return r.select("partition", "offset", "transaction_datetime", "Amount_USD",
                    c("exchange_rate").alias("rate_processing"), "rate_event",
                    vnd_event.alias("vnd_event"), (vnd_event - c("Amount_VND")).alias("vnd_diff"))


def vnd_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD and VND totals with the implied average rate."""
    e = _rows(spark, data_dir).where(c("transaction_datetime").isNotNull()
                                     & c("Amount_USD").isNotNull())
    g = e.groupBy(F.to_date("transaction_datetime").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("Amount_USD").alias("total_usd"),
        F.sum("Amount_VND").alias("total_vnd"), F.count_distinct("User").alias("n_users"))
    implied = F.when(c("total_usd") != 0, c("total_vnd") / c("total_usd"))
    return g.select("event_date", "n_txn", "total_usd", "total_vnd", implied.alias("implied_rate"),
                    "n_users")


def fraud_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts in USD bands, split by fraud label."""
    a = c("Amount_USD")
    band = (F.when(a.isNull(), "null").when(a < 0, "refund").when(a <= 10, "0-10")
            .when(a <= 100, "10-100").when(a <= 500, "100-500").otherwise("500+"))
    fraud = F.coalesce(c("is_fraud") == "Yes", F.lit(False))
    e = _rows(spark, data_dir)
    return e.groupBy(band.alias("band"), fraud.alias("is_fraud")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("Amount_USD").alias("total_usd"))


def user_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spending per user by event date."""
    e = _rows(spark, data_dir).where(c("transaction_datetime").isNotNull())
    return e.groupBy("User", F.to_date("transaction_datetime").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("Amount_USD").alias("total_usd"),
        F.sum("Amount_VND").alias("total_vnd"), _fraud().alias("n_fraud"),
        F.count_distinct("Card").alias("n_cards"))


def _window_stats(df: DataFrame, time_col: str, duration: str) -> DataFrame:
    g = df.groupBy(F.window(time_col, duration).alias("w"), "User").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("Amount_VND").alias("total_amount_vnd"),
        F.avg("Amount_VND").alias("avg_amount_vnd"),
        _fraud().alias("fraud_count"))
    return g.select(c("w.start").alias("window_start"), c("w.end").alias("window_end"), "User",
                    "transaction_count", "total_amount_vnd", "avg_amount_vnd", "fraud_count")


def user_event_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics job on one-minute windows of transaction time."""
    e = _rows(spark, data_dir).where(c("transaction_datetime").isNotNull())
    return _window_stats(e, "transaction_datetime", "1 minute")


def user_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics job in batch: one-minute windows of processing time,
    with each message's broker time standing for the processing time."""
    e = _rows(spark, data_dir, keep=("kafka_timestamp",))
    return _window_stats(e, "kafka_timestamp", "1 minute")


def user_hourly_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user spend in one-hour windows sliding every fifteen minutes."""
    e = _rows(spark, data_dir).where(c("transaction_datetime").isNotNull())
    g = e.groupBy(F.window("transaction_datetime", "1 hour", "15 minutes").alias("w"), "User").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("Amount_VND").alias("total_vnd"),
        F.max("Amount_USD").alias("max_usd"), _fraud().alias("n_fraud"))
    return g.select(c("w.start").alias("window_start"), c("w.end").alias("window_end"), "User",
                    "n_txn", "total_vnd", "max_usd", "n_fraud")


def merchant_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending and fraud per merchant location."""
    e = _rows(spark, data_dir)
    return e.groupBy("merchant_name", "merchant_city", "merchant_state").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_distinct("User").alias("n_users"),
        F.sum("Amount_USD").alias("total_usd"), _fraud().alias("n_fraud"),
        F.min("transaction_datetime").alias("first_seen"),
        F.max("transaction_datetime").alias("last_seen"))


def mcc_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and typical amount per merchant category code."""
    e = _rows(spark, data_dir)
    g = e.groupBy("MCC").agg(F.count(F.lit(1)).alias("n_txn"), _fraud().alias("n_fraud"),
                             F.avg("Amount_USD").alias("avg_usd"),
                             F.count_if(c("transaction_type") == "HIGH_VALUE").alias("n_high"))
    return g.select("MCC", "n_txn", "n_fraud", (c("n_fraud") / c("n_txn")).alias("fraud_rate"),
                    "avg_usd", "n_high")


def channel_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and spending by card channel and month."""
    e = _rows(spark, data_dir)
    g = e.groupBy("use_chip", "transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("n_txn"), _fraud().alias("n_fraud"),
        F.sum("Amount_VND").alias("total_vnd"))
    return g.select("use_chip", "transaction_year", "transaction_month", "n_txn", "n_fraud",
                    (c("n_fraud") / c("n_txn")).alias("fraud_rate"), "total_vnd")


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, VND totals and fraud by weekday and hour."""
    e = _rows(spark, data_dir).where(c("transaction_datetime").isNotNull())
    return e.groupBy("day_of_week", "transaction_hour").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("Amount_VND").alias("total_vnd"),
        _fraud().alias("n_fraud"))


def state_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per merchant state or country, online purchases apart."""
    e = _rows(spark, data_dir)
    region = F.when(c("merchant_city") == "ONLINE", F.lit("ONLINE")).otherwise(c("merchant_state"))
    g = e.groupBy(region.alias("region")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_distinct("User").alias("n_users"),
        F.sum("Amount_USD").alias("total_usd"))
    # One row per region: a window over all of them is small.
    grand = F.sum("total_usd").over(Window.partitionBy())
    return g.withColumn("share_usd", F.try_divide(c("total_usd"), grand))


def daily_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and value of each transaction class."""
    e = _rows(spark, data_dir)
    return e.groupBy(F.to_date("transaction_datetime").alias("event_date"), "transaction_type").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("Amount_VND").alias("total_vnd"),
        F.count_if(c("Amount_USD").isNull()).alias("n_null_amount"))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds against purchases per user."""
    e = _rows(spark, data_dir).where(c("Amount_USD").isNotNull())
    a = c("Amount_USD")
    g = e.groupBy("User").agg(
        F.count_if(a > 0).alias("n_purchases"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("purchase_usd"),
        F.count_if(a < 0).alias("n_refunds"),
        F.coalesce(F.sum(F.when(a < 0, -a)), F.lit(0.0)).alias("refund_usd"))
    return g.withColumn("refund_ratio",
                        F.when(c("purchase_usd") != 0, c("refund_usd") / c("purchase_usd")))


def merchant_hourly_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and hour of transaction time: distinct cards, uses and
    USD spend.  Many different cards at one merchant within an hour, each
    spending little, is the pattern of card testing."""
    e = _rows(spark, data_dir).where(c("merchant_name").isNotNull()
                                     & c("transaction_datetime").isNotNull())
    card = F.when(c("User").isNotNull() & c("Card").isNotNull(), F.struct("User", "Card"))
    return e.groupBy("merchant_name",
                     F.date_trunc("hour", "transaction_datetime").alias("hour_start")).agg(
        F.count_distinct(card).alias("n_cards"), F.count(F.lit(1)).alias("n_txn"),
        F.sum("Amount_USD").alias("total_usd"), F.max("Amount_USD").alias("max_usd"))
