"""Jobs over the fetched exchange-rate documents.

Rate tables are bounded by the fetch schedule (about one attempt an hour),
not by transaction volume.  Orderings over the whole timeline (gaps, moves)
run per hour with the previous hour's last row carried in; everything keyed
by snapshot runs per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.operators import ordered, rates
from cardstream.plans import inputs
from cardstream.schemas import QUOTE_SCHEMA

BOARD_SIZE = 5
FETCH_BLOCK = 1000


def build_rate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per currency quote of every fetch attempt's snapshot: the XML
    sheet when it is well-formed, else the rendered page's rate table."""
    return rates.snapshot_quotes(inputs.snapshot_choice(spark, data_dir))


def fetches_without_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts where both the XML feed and the page failed."""
    c = inputs.snapshot_choice(spark, data_dir)
    return c.where(F.col("source").isNull()).select("fetch_id", "fetched_at", "http_status",
                                                    "html_present")


def usd_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable USD/VND transfer rate and the interval it applies to."""
    return inputs.rate_timeline(spark, data_dir)


def usd_quote_per_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The USD quote of every fetch attempt, or the default quote."""
    c = inputs.snapshot_choice(spark, data_dir)
    u = rates.usd_quote(c, rates.snapshot_quotes(c))
    return u.select("fetch_id", "source", "buy", "transfer", "sell", "is_default")


MAP_TYPE = T.MapType(T.StringType(), QUOTE_SCHEMA)


def snapshot_currency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot with its quotes as a code -> quote map."""
    c = inputs.snapshot_choice(spark, data_dir)
    q = rates.snapshot_quotes(c)
    entry = F.struct("code", F.struct("name", "buy", "transfer", "sell").alias("q"))
    per = q.groupBy("fetch_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_m"),
        F.sort_array(F.collect_list(F.struct("pos", "code"))).alias("_o"))
    snaps = c.where(F.col("source").isNotNull()).select("fetch_id", "snapshot_at", "source")
    j = snaps.join(per, "fetch_id", "left")
    currencies = F.coalesce(F.col("_m"), F.create_map().cast(MAP_TYPE)).cast(MAP_TYPE)
    return j.select(
        "fetch_id", "snapshot_at", "source", currencies.alias("currencies"),
        F.size(currencies).cast("int").alias("n_currencies"),
        F.coalesce(F.transform("_o", lambda s: s["code"]),
                   F.array().cast("array<string>")).alias("codes_in_order"))


def _whole(col):
    return F.format_number(F.round(col, 0), 0)


def rate_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate check report: per snapshot the first five currencies in
    document order and the USD quote, as whole numbers with thousands
    separators.  A snapshot without USD shows the default quote."""
    c = inputs.snapshot_choice(spark, data_dir)
    q = rates.snapshot_quotes(c)
    w = Window.partitionBy("fetch_id").orderBy("pos")
    first = (q.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= BOARD_SIZE)
             .select("fetch_id", F.lit(False).alias("is_usd"), "pos", "code", "buy", "transfer",
                     "sell"))
    u = rates.usd_quote(c, q).where(F.col("source").isNotNull())
    usd_pos = q.where(F.col("code") == "USD").select("fetch_id", F.col("pos").alias("_upos"))
    usd = (u.join(usd_pos, "fetch_id", "left")
           .select("fetch_id", F.lit(True).alias("is_usd"),
                   F.when(~F.col("is_default"), F.col("_upos")).alias("pos"),
                   F.lit("USD").alias("code"), "buy", "transfer", "sell"))
    rows = first.unionByName(usd)
    return rows.select("fetch_id", "is_usd", F.col("pos").cast("int").alias("pos"), "code",
                       _whole(F.col("buy")).alias("buy_text"),
                       _whole(F.col("transfer")).alias("transfer_text"),
                       _whole(F.col("sell")).alias("sell_text"))


def xml_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote of every well-formed XML sheet, fallback or not."""
    return rates.xml_quotes_of(inputs.parsed_sheets(spark, data_dir))


def html_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote row of every rendered page's rate table."""
    return rates.html_quotes_of(inputs.parsed_pages(spark, data_dir))


def rate_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of the rate feed."""
    c = inputs.snapshot_choice(spark, data_dir)
    u = rates.usd_quote(c, rates.snapshot_quotes(c)).select("fetch_id", "is_default")
    j = c.join(u, "fetch_id")
    s = F.col("http_status")
    ok = s.between(200, 299)
    return j.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(s.isNull()).alias("n_timeout"),
        F.count_if(s.isNotNull() & ~ok).alias("n_http_error"),
        F.count_if(ok & ~F.col("xml_ok")).alias("n_bad_xml"),
        F.count_if(F.col("source") == "API").alias("n_api"),
        F.count_if(F.col("source") == "WebScraping").alias("n_webscraping"),
        F.count_if(F.col("source").isNull()).alias("n_none"),
        F.count_if(F.col("source").isNotNull() & ~F.col("is_default")).alias("n_with_usd"))


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with no rate in force, when conversions use the default.

    Timeline intervals never overlap (each ends by the next snapshot), so
    the uncovered periods are the spaces between consecutive non-empty
    intervals.  The previous interval is found per hour of the timeline,
    with the last interval of earlier hours carried in.
    """
    t = inputs.rate_timeline(spark, data_dir).where(F.col("valid_to") > F.col("valid_from"))
    t = t.withColumn(ordered.BLOCK, ordered.time_block("valid_from"))
    p = ordered.previous(t, [], ["valid_from", "fetch_id"], ["valid_to"])
    g = p.select(F.col("_prev.valid_to").alias("gap_start"), F.col("valid_from").alias("gap_end"))
    g = g.where(F.col("gap_start") < F.col("gap_end"))
    return g.select("gap_start", "gap_end",
                    F.floor((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1_000_000)
                    .cast("long").alias("gap_seconds"))


def _dated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    q = rates.snapshot_quotes(inputs.snapshot_choice(spark, data_dir))
    return q.where(F.col("code") != "").withColumn("rate_date", F.to_date("snapshot_at"))


def currency_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close transfer rate per currency."""
    q = _dated_quotes(spark, data_dir).where(F.col("transfer") > 0)
    order = F.struct("snapshot_at", "fetch_id")
    return q.groupBy("code", "rate_date").agg(
        F.min_by("transfer", order).alias("open"),
        F.max("transfer").alias("high"),
        F.min("transfer").alias("low"),
        F.max_by("transfer", order).alias("close"),
        F.count(F.lit(1)).alias("n_quotes"))


def currency_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and largest sell-minus-buy margin relative to the transfer rate."""
    q = _dated_quotes(spark, data_dir).where(
        (F.col("buy") > 0) & (F.col("transfer") > 0) & (F.col("sell") > 0))
    spread = (F.col("sell") - F.col("buy")) / F.col("transfer")
    return q.groupBy("code", "rate_date").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.avg(spread).alias("avg_spread"),
        F.max(spread).alias("max_spread"))


def usd_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive changes of the quoted USD transfer rate."""
    t = inputs.rate_timeline(spark, data_dir).where(~F.col("is_default"))
    t = t.withColumn(ordered.BLOCK, ordered.time_block("valid_from"))
    p = ordered.previous(t, [], ["valid_from", "fetch_id"], ["fetch_id", "usd_transfer", "valid_from"])
    m = p.where(F.col("_prev").isNotNull()).select(
        "fetch_id", "valid_from", F.col("usd_transfer").alias("rate"),
        F.col("_prev.fetch_id").alias("prev_fetch_id"),
        F.col("_prev.usd_transfer").alias("prev_rate"),
        F.col("_prev.valid_from").alias("_prev_from"))
    change = F.col("rate") - F.col("prev_rate")
    return m.select("fetch_id", "prev_fetch_id", "prev_rate", "rate", change.alias("change"),
                    (change / F.col("prev_rate")).alias("pct_change"),
                    ((F.unix_micros("valid_from") - F.unix_micros("_prev_from")) / 3.6e9)
                    .alias("hours_apart"))


def currency_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names each currency code carries across XML sheets."""
    q = rates.xml_quotes_of(inputs.parsed_sheets(spark, data_dir))
    g = q.groupBy("code", "name").agg(F.count(F.lit(1)).alias("n_quotes"),
                                      F.min("fetch_id").alias("first_fetch_id"),
                                      F.max("fetch_id").alias("last_fetch_id"))
    return g.withColumn("n_names", F.count(F.lit(1)).over(Window.partitionBy("code")))


def xml_html_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer rates of the XML sheet and the page of the same fetch."""
    def last(q):
        return (q.where(F.col("code") != "").groupBy("fetch_id", "code")
                .agg(F.max_by("transfer", "pos").alias("transfer")))
    x = last(rates.xml_quotes_of(inputs.parsed_sheets(spark, data_dir))).withColumnRenamed(
        "transfer", "xml_transfer")
    h = last(rates.html_quotes_of(inputs.parsed_pages(spark, data_dir))).withColumnRenamed(
        "transfer", "html_transfer")
    j = x.join(h, ["fetch_id", "code"])
    diff = F.col("html_transfer") - F.col("xml_transfer")
    return j.select("fetch_id", "code", "xml_transfer", "html_transfer", diff.alias("diff"),
                    (diff == 0).alias("agree"))


def hourly_usd_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The USD rate in force at the start of every hour of the timeline."""
    t = inputs.rate_timeline(spark, data_dir)
    span = t.agg(F.unix_micros(F.date_trunc("hour", F.min("valid_from"))).alias("a"),
                 F.unix_micros(F.date_trunc("hour", F.max("valid_to"))).alias("b")).first()
    if span["a"] is None:
        return spark.createDataFrame([], "hour_start timestamp, rate double, fetch_id bigint, "
                                         "has_quote boolean")
    n_hours = (span["b"] - span["a"]) // 3_600_000_000 + 1
    hours = spark.range(n_hours).select(
        F.timestamp_micros(F.lit(span["a"]) + F.col("id") * F.lit(3_600_000_000)).alias("hour_start"))
    r = rates.attach_rate(hours, t, "hour_start", rate_col="rate", keep_match=True)
    return r.select("hour_start", "rate", F.col("rate_fetch_id").alias("fetch_id"),
                    F.coalesce(~F.col("rate_is_default"), F.lit(False)).alias("has_quote"))


def rate_source_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive fetch attempts served by the same source (API,
    WebScraping, or none): how long the XML feed was out and the fallback
    carried the rate, with first and last attempt of each run."""
    c = inputs.snapshot_choice(spark, data_dir).select(
        "fetch_id", "fetched_at", F.coalesce(F.col("source"), F.lit("none")).alias("source"))
    # Attempt ids increase with time: blocks of ids keep each window small.
    c = c.withColumn(ordered.BLOCK, F.floor(F.col("fetch_id") / FETCH_BLOCK).cast("long"))
    p = ordered.previous(c, [], ["fetch_id"], ["source"])
    change = (F.col("_prev").isNull() | (F.col("_prev.source") != F.col("source"))).cast("long")
    runs = ordered.running(p.withColumn("_change", change), [], ["fetch_id"], F.col("_change"), "_run")
    return runs.groupBy("source", "_run").agg(
        F.min("fetch_id").alias("first_fetch_id"), F.max("fetch_id").alias("last_fetch_id"),
        F.min("fetched_at").alias("run_start"), F.max("fetched_at").alias("run_end"),
        F.count(F.lit(1)).alias("n_attempts")).drop("_run")
