"""Review signals about cards: where they were compromised, and when they
first went abroad."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.plans import duckdb_sql, inputs
from cardstream.session import materialize

c = F.col
CARD = ["User", "Card"]

#: Domestic use that must lie behind a card's first foreign one.
DOMESTIC_SINCE = dt.timedelta(days=30)


def _timed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched transactions with a time, of known cards."""
    return inputs.enriched(spark, data_dir).where(
        c("transaction_datetime").isNotNull() & (c("User") != "") & (c("Card") != ""))


def fraud_common_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants that later defrauded cards had used more often than others.

    A compromised card counts at a merchant only if it was there before its
    first fraud.  Its earliest use of each merchant decides that, so rows are
    reduced to one per card and merchant before anything is joined.
    """
    fraud_at = F.when(c("is_fraud") == "Yes", c("transaction_datetime"))
    visits = materialize(spark, _timed_cards(spark, data_dir).groupBy(*CARD, "merchant_name").agg(
        F.min("transaction_datetime").alias("first_use"), F.min(fraud_at).alias("fraud_at")), "card_merchants")
    frauds = visits.groupBy(*CARD).agg(F.min("fraud_at").alias("cut_off")).where("cut_off is not null")
    exposed = (visits.where("merchant_name is not null").join(frauds, CARD, "left")
               .where("cut_off is null or first_use < cut_off")
               .select(*CARD, "merchant_name", c("cut_off").isNotNull().alias("compromised")))
    cards = exposed.select(*CARD, "compromised").distinct()
    base = cards.select(F.count_if("compromised") / F.count(F.lit(1))).scalar()
    found = exposed.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("n_cards"),
                                                 F.count_if("compromised").alias("n_compromised"))
    return (found.where("n_compromised > 0").withColumn("share", c("n_compromised") / c("n_cards"))
            .withColumn("base_share", base).withColumn("lift", c("share") / c("base_share")))


def _domestic(state: Column) -> Column:
    return state.rlike("^[A-Za-z]{2}$")


def card_first_foreign_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's first transaction abroad, if it had been used at home for at
    least thirty days.

    Rows are reduced to one per card and day, with the day's first domestic and
    first foreign use; a second pass over these counts the days at home.
    """
    at, state = c("transaction_datetime"), F.regexp_replace("merchant_state", r"^\s+|\s+$", "")
    rows = _timed_cards(spark, data_dir).withColumn("country", state).where("country != ''")
    use = F.struct(at.alias("foreign_at"), "partition", "offset", "country", "Amount_USD", "transaction_type")
    days = materialize(spark, rows.groupBy(*CARD, F.to_date(at).alias("day")).agg(
        F.min(F.when(_domestic(c("country")), at)).alias("domestic_at"),
        F.min(F.when(~_domestic(c("country")), use)).alias("foreign")), "card_days")
    first = (days.groupBy(*CARD).agg(F.min("domestic_at").alias("domestic_since"), F.min("foreign").alias("foreign"))
             .where(c("foreign.foreign_at") >= c("domestic_since") + F.lit(DOMESTIC_SINCE)))
    before = (days.select(*CARD, "domestic_at").join(first, CARD).where(c("domestic_at") < c("foreign.foreign_at"))
              .groupBy(*CARD).agg(F.count(F.lit(1)).alias("domestic_days")))
    return first.join(before, CARD).select(
        *CARD, "foreign.partition", "foreign.offset", "foreign.foreign_at", "foreign.country", "domestic_since",
        "domestic_days", "foreign.Amount_USD", "foreign.transaction_type")


# DuckDB statements of what the jobs above return.

_CARD_ROWS = f"""
{duckdb_sql.DECODED_CTE},
card_rows AS (
  SELECT "User", "Card", merchant_name, is_fraud, partition, "offset",
         regexp_replace(merchant_state, '^\\s+|\\s+$', '', 'g') AS country,
         {duckdb_sql.usd_sql('"Amount"')} AS usd,
         {duckdb_sql.event_time_sql('"Year"', '"Month"', '"Day"', '"Time"')} AS used_at
  FROM decoded WHERE coalesce(errors, '') = '' AND "User" != '' AND "Card" != '' AND used_at IS NOT NULL)
"""

FRAUD_COMMON_MERCHANTS_SQL = f"""
WITH {_CARD_ROWS},
frauds AS (SELECT "User", "Card", min(used_at) AS cut_off FROM card_rows WHERE is_fraud = 'Yes' GROUP BY ALL),
exposed AS (
  SELECT DISTINCT r."User", r."Card", merchant_name, cut_off IS NOT NULL AS compromised
  FROM card_rows r LEFT JOIN frauds f ON r."User" = f."User" AND r."Card" = f."Card"
  WHERE merchant_name IS NOT NULL AND (cut_off IS NULL OR used_at < cut_off)),
base AS (SELECT count(*) FILTER (compromised) / count(*) AS base_share
         FROM (SELECT DISTINCT "User", "Card", compromised FROM exposed))
SELECT merchant_name, count(*) AS n_cards, count(*) FILTER (compromised) AS n_compromised,
       n_compromised / n_cards AS share, any_value(base_share) AS base_share,
       (n_compromised / n_cards) / any_value(base_share) AS lift
FROM exposed, base GROUP BY merchant_name HAVING n_compromised > 0
"""

CARD_FIRST_FOREIGN_USE_SQL = f"""
WITH {_CARD_ROWS},
located AS (SELECT *, regexp_matches(country, '^[A-Za-z]{{2}}$') AS domestic FROM card_rows WHERE country != ''),
abroad AS (SELECT * FROM located WHERE NOT domestic
           QUALIFY row_number() OVER (PARTITION BY "User", "Card" ORDER BY used_at, partition, "offset") = 1)
SELECT f."User", f."Card", f.partition, f."offset", f.used_at AS foreign_at, f.country, min(d.used_at) AS domestic_since,
       count(DISTINCT d.used_at::DATE) AS domestic_days, f.usd AS "Amount_USD",
       CASE WHEN f.is_fraud = 'Yes' THEN 'FRAUD' WHEN f.usd > 1000 THEN 'HIGH_VALUE' WHEN f.usd > 100 THEN 'MEDIUM_VALUE'
            ELSE 'LOW_VALUE' END AS transaction_type
FROM abroad f JOIN located d ON d.domestic AND d."User" = f."User" AND d."Card" = f."Card" AND d.used_at < f.used_at
GROUP BY ALL HAVING f.used_at >= min(d.used_at) + INTERVAL 30 DAY
"""
