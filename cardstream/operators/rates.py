"""Exchange-rate snapshots and the USD/VND rate timeline.

A fetch attempt first asks the bank's XML feed; if that gives no
well-formed document, the rendered HTML page stands in.  The snapshot of a
fetch is therefore chosen per attempt, never per currency: a well-formed
sheet with no quotes still wins over a good page.

The USD transfer rate of each usable snapshot is in force from its
``snapshot_at`` for at most one hour, or until the next usable snapshot.
Transactions pick up the rate in force at a given instant through an as-of
join on hour buckets (see :func:`attach_rate`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstream.functions.markup import parse_html_page, parse_xml_sheet
from cardstream.functions.values import DEFAULT_RATE, clean_rate

# Raise when the rules that turn rate documents into the timeline change, so
# that timelines stored by an earlier version are rebuilt.
RULES_VERSION = 1
RATE_LIFETIME_SECONDS = 3600

QUOTE_COLUMNS = ["code", "name", "buy", "transfer", "sell"]


def _numbers(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "buy": clean_rate(F.col("buy_text")),
        "transfer": clean_rate(F.col("transfer_text")),
        "sell": clean_rate(F.col("sell_text")),
    })


def _spread(df: DataFrame) -> DataFrame:
    """Spread rate documents over every core before parsing them.  Rate
    tables hold one row per fetch attempt (about one an hour), so this
    shuffle is always small, while a table landed as one file would
    otherwise be parsed by a single task."""
    return df.repartition(max(1, df.sparkSession.sparkContext.defaultParallelism))


def parse_xml_fetches(fetches: DataFrame) -> DataFrame:
    """Per fetch: ``xml_ok`` (2xx status and a well-formed body) and the
    parsed quote array.  Only the columns needed are read."""
    ok_status = F.col("http_status").between(200, 299)
    parsed = parse_xml_sheet(F.when(ok_status, F.col("body")))
    return (_spread(fetches.select("fetch_id", "fetched_at", "http_status", "body"))
            .select("fetch_id", "fetched_at", "http_status",
                    parsed.alias("_x"))
            .select("fetch_id", "fetched_at", "http_status",
                    F.coalesce(F.col("_x.well_formed"), F.lit(False)).alias("xml_ok"),
                    F.col("_x.quotes").alias("xml_quotes")))


def parse_html_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``html_ok`` (a table body was found) and its quote array."""
    parsed = parse_html_page(F.col("html"))
    return (_spread(pages.select("fetch_id", "rendered_at", "html"))
            .select("fetch_id", "rendered_at", parsed.alias("_h"))
            .select("fetch_id", "rendered_at",
                    F.coalesce(F.col("_h.has_tbody"), F.lit(False)).alias("html_ok"),
                    F.col("_h.quotes").alias("html_quotes")))


def xml_rate_quotes(fetches: DataFrame) -> DataFrame:
    """Every quote of every well-formed XML sheet, in document order."""
    return xml_quotes_of(parse_xml_fetches(fetches))


def xml_quotes_of(parsed: DataFrame) -> DataFrame:
    """Quote rows of :func:`parse_xml_fetches` output."""
    rows = parsed.where("xml_ok").select("fetch_id", F.posexplode("xml_quotes").alias("pos", "q"))
    return _numbers(rows.select("fetch_id", F.col("pos").cast("int").alias("pos"), "q.*")).select(
        "fetch_id", "pos", "code", "name", "buy_text", "transfer_text", "sell_text",
        "buy", "transfer", "sell")


def html_rate_quotes(pages: DataFrame) -> DataFrame:
    """Every quote row of every rendered page's rate table, in row order."""
    return html_quotes_of(parse_html_pages(pages))


def html_quotes_of(parsed: DataFrame) -> DataFrame:
    """Quote rows of :func:`parse_html_pages` output."""
    rows = parsed.where("html_ok").select("fetch_id", F.posexplode("html_quotes").alias("pos", "q"))
    return _numbers(rows.select("fetch_id", F.col("pos").cast("int").alias("pos"), "q.*")).select(
        "fetch_id", "pos", "code", "buy_text", "transfer_text", "sell_text",
        "buy", "transfer", "sell")


def snapshot_choice(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per fetch attempt with the source its snapshot comes from.

    Columns: fetch_id, fetched_at, http_status, xml_ok, html_present,
    source ('API', 'WebScraping' or null), snapshot_at, and the chosen quote
    array ``raw_quotes``.  Both rate inputs are small and bounded (one row
    per fetch attempt), so the page side joins by fetch id directly.
    """
    return choose_snapshots(parse_xml_fetches(fetches), parse_html_pages(pages))


def choose_snapshots(x: DataFrame, h: DataFrame) -> DataFrame:
    """:func:`snapshot_choice` from already parsed sheets and pages."""
    j = x.join(h, "fetch_id", "left")
    source = (F.when(F.col("xml_ok"), F.lit("API"))
              .when(F.coalesce(F.col("html_ok"), F.lit(False)), F.lit("WebScraping")))
    return j.select(
        "fetch_id", "fetched_at", "http_status", "xml_ok",
        F.col("rendered_at").isNotNull().alias("html_present"),
        source.alias("source"),
        F.when(F.col("xml_ok"), F.col("fetched_at"))
         .when(F.col("html_ok"), F.col("rendered_at")).alias("snapshot_at"),
        F.when(F.col("xml_ok"), F.col("xml_quotes"))
         .when(F.col("html_ok"), F.col("html_quotes")).alias("raw_quotes"),
    )


def snapshot_quotes(choice: DataFrame) -> DataFrame:
    """One row per (snapshot, code): a repeated code keeps the position of
    its first appearance and the values of its last, as a dictionary would.

    Columns: fetch_id, snapshot_at, source, pos, code, name, buy, transfer, sell.
    """
    rows = (choice.where(F.col("source").isNotNull())
            .select("fetch_id", "snapshot_at", "source",
                    F.posexplode("raw_quotes").alias("pos", "q"))
            .select("fetch_id", "snapshot_at", "source",
                    F.col("pos").cast("int").alias("pos"), "q.*"))
    rows = _numbers(rows)
    last = F.max_by(F.struct(*QUOTE_COLUMNS[1:]), F.col("pos"))
    return (rows.groupBy("fetch_id", "snapshot_at", "source", "code")
            .agg(F.min("pos").alias("pos"), last.alias("_q"))
            .select("fetch_id", "snapshot_at", "source", "pos", "code",
                    "_q.name", "_q.buy", "_q.transfer", "_q.sell"))


def usd_quote(choice: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per fetch attempt: its snapshot's USD quote, or the default quote.

    A quote of 0.0 is returned as it is; only a missing snapshot or a
    snapshot without USD gives 24000.0 with ``is_default`` true.
    """
    usd = quotes.where(F.col("code") == "USD").select(
        "fetch_id", F.col("buy").alias("_b"), F.col("transfer").alias("_t"),
        F.col("sell").alias("_s"))
    j = choice.select("fetch_id", "source", "snapshot_at").join(usd, "fetch_id", "left")
    missing = F.col("_t").isNull()
    d = F.lit(DEFAULT_RATE)
    return j.select(
        "fetch_id", "source", "snapshot_at",
        F.when(missing, d).otherwise(F.col("_b")).alias("buy"),
        F.when(missing, d).otherwise(F.col("_t")).alias("transfer"),
        F.when(missing, d).otherwise(F.col("_s")).alias("sell"),
        missing.alias("is_default"),
    )


def _hour_bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(RATE_LIFETIME_SECONDS * 1_000_000)).cast("long")


def usd_rate_timeline(usd: DataFrame) -> DataFrame:
    """The USD/VND transfer rate timeline.

    Input: :func:`usd_quote` rows.  Snapshots whose transfer rate is 0.0 are
    unusable and dropped; fetches without a snapshot have none.  Each usable
    snapshot applies on ``[valid_from, valid_to)`` where ``valid_to`` is the
    earlier of the next usable snapshot and one hour on.  Equal times are
    ordered by fetch id; the earlier one gets an empty interval.

    The next snapshot only matters when it is under an hour away, so it lies
    in the same or the next hour bucket.  Each snapshot is also copied into
    the previous bucket, and the "next" row is found by a window over each
    bucket alone: many small partitions instead of one global sort.
    """
    usable = (usd.where(F.col("snapshot_at").isNotNull() & (F.col("transfer") != 0.0))
              .select("fetch_id", "source", F.col("snapshot_at").alias("valid_from"),
                      F.col("transfer").alias("usd_transfer"), "is_default")
              .withColumn("bucket", _hour_bucket(F.col("valid_from"))))
    own = usable.withColumn("is_copy", F.lit(False))
    copies = usable.withColumn("bucket", F.col("bucket") - 1).withColumn("is_copy", F.lit(True))
    both = own.unionByName(copies)
    w = Window.partitionBy("bucket").orderBy("valid_from", "fetch_id")
    nxt = both.withColumn("_next", F.lead("valid_from").over(w)).where(~F.col("is_copy"))
    expiry = F.col("valid_from") + F.expr(f"INTERVAL {RATE_LIFETIME_SECONDS} SECONDS")
    return nxt.select(
        "fetch_id", "source", "valid_from",
        F.least(F.coalesce(F.col("_next"), expiry), expiry).alias("valid_to"),
        "usd_transfer", "is_default",
    )


def _timeline_buckets(timeline: DataFrame) -> DataFrame:
    """Each non-empty interval once per hour bucket it touches (one or two)."""
    last = F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND")
    return (timeline.where(F.col("valid_to") > F.col("valid_from"))
            .withColumn("_bucket", F.explode(F.sequence(_hour_bucket(F.col("valid_from")),
                                                        _hour_bucket(last))))
            .select("_bucket", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                    F.col("fetch_id").alias("rate_fetch_id"),
                    F.col("usd_transfer").alias("_rate"),
                    F.col("is_default").alias("rate_is_default")))


def attach_rate(df: DataFrame, timeline: DataFrame, at: Column | str,
                rate_col: str = "exchange_rate", keep_match: bool = False) -> DataFrame:
    """As-of join: the rate in force at instant ``at`` for every row.

    Rows at an instant no interval covers (or with a null instant) get the
    default 24000.0.  Intervals never overlap, so a row matches at most one
    and the row count never changes.  The join is an equality on the hour
    bucket plus the range test, never a nested loop.  Spark
    broadcasts the timeline or shuffles, by its size.
    With ``keep_match`` the matched fetch id and default flag are kept as
    ``rate_fetch_id`` and ``rate_is_default`` (null when nothing matched).
    """
    at_col = F.col(at) if isinstance(at, str) else at
    buckets = _timeline_buckets(timeline)
    left = df.withColumn("_at", at_col).withColumn("_at_bucket", _hour_bucket(F.col("_at")))
    cond = ((F.col("_at_bucket") == F.col("_bucket"))
            & (F.col("_from") <= F.col("_at")) & (F.col("_at") < F.col("_to")))
    j = left.join(buckets, cond, "left")
    out = j.withColumn(rate_col, F.coalesce(F.col("_rate"), F.lit(DEFAULT_RATE)))
    drop = ["_at", "_at_bucket", "_bucket", "_from", "_to", "_rate"]
    if not keep_match:
        drop += ["rate_fetch_id", "rate_is_default"]
    return out.drop(*drop)


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")


def attach_last_quote(df: DataFrame, timeline: DataFrame, at: str) -> DataFrame:
    """As-of join without a time limit: ``quote_fetch_id``, ``quoted_at`` and
    ``quoted_rate`` of the last rate really quoted at or before ``at``, however
    old, or of the first one if none is that early.

    Default rates are no quotes.  Of quotes of one instant the largest fetch id
    counts.  All three are null where ``at`` is, or when nothing was quoted.

    Every quote holds until the next one.  Its interval is cut at midnight, so
    rows meet it by their day, also over gaps of many days, and rows before the
    first or after the last quoted day count as that day's.
    """
    quote = F.struct(F.col("fetch_id").alias("quote_fetch_id"), F.col("valid_from").alias("quoted_at"),
                     F.col("usd_transfer").alias("quoted_rate"))
    quotes = (timeline.where(~F.col("is_default")).groupBy("valid_from")
              .agg(F.max_by(quote, "fetch_id").alias("_quote")).withColumn("_day", _day(F.col("valid_from"))))
    first, last = quotes.select(F.min("_day"), F.max("_day")).first()
    if first is None:
        return df.withColumns({"quote_fetch_id": F.lit(None).cast("long"), "quoted_at": F.lit(None).cast("timestamp"),
                               "quoted_rate": F.lit(None).cast("double")})
    later = F.lead("valid_from").over(Window.partitionBy("_day").orderBy("valid_from"))
    own = quotes.select("_day", F.col("valid_from").alias("_from"), later.alias("_to"), "_quote")
    # One row per day with quotes: the last one holds until the next such day's first.
    days = quotes.groupBy("_day").agg(F.min("valid_from").alias("_first"), F.max_by("_quote", "valid_from").alias("_quote"),
                                      F.min_by("_quote", "valid_from").alias("_opening"))
    order, none = Window.orderBy("_day"), F.lit(None).cast("timestamp")
    until = F.lead("_day").over(order)
    carried = (days.withColumn("_until", until).withColumn("_next", F.lead("_first").over(order)).where("_until is not null")
               .withColumn("_day", F.explode(F.sequence(F.col("_day") + 1, F.col("_until"))))
               .select("_day", none.alias("_from"), F.when(F.col("_day") == F.col("_until"), F.col("_next")).alias("_to"), "_quote"))
    opening = days.where(F.col("_day") == first).select("_day", none.alias("_from"), F.col("_first").alias("_to"),
                                                        F.col("_opening").alias("_quote"))
    spans = own.unionByName(carried).unionByName(opening).withColumnRenamed("_day", "_quote_day")
    day = F.greatest(F.lit(first), F.least(F.lit(last), _day(F.col(at))))
    cond = ((F.when(F.col(at).isNotNull(), day) == F.col("_quote_day"))
            & (F.col("_from").isNull() | (F.col("_from") <= F.col(at))) & (F.col("_to").isNull() | (F.col(at) < F.col("_to"))))
    return df.join(spans, cond, "left").select(*df.columns, "_quote.*")
