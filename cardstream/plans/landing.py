"""Jobs over landed transaction CSV lines: numbering, hygiene, publishing
and the batch backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.functions.eventtime import calendar_columns, event_time
from cardstream.functions.values import parse_usd, transaction_type
from cardstream.operators import dedupe, quality
from cardstream.operators.decode import encode_key
from cardstream.operators.enrich import drop_errors
from cardstream.operators.numbering import dense_sequence
from cardstream.operators.rates import attach_rate
from cardstream.plans import inputs, duckdb_sql
from cardstream.schemas import CSV_CELLS, CSV_TO_FIELD

c = F.col
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.landed(spark, data_dir, "card_txn_rows")


def record_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense sequence number for every landed line in file order, and its
    position within its own file."""
    n = dense_sequence(spark, lines(spark, data_dir).select("src_file", "line_no"),
                       ["src_file", "line_no"], group="src_file")
    return n.select("src_file", "line_no", "seq", c("group_seq").alias("file_seq"))


def dedupe_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first occurrence of every distinct landed line."""
    d = dedupe.dedupe_lines(lines(spark, data_dir), CSV_CELLS)
    return d.select("src_file", "line_no", "user", "amount", "n_copies")


def validate_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with at least one problem, with every reason."""
    v = quality.line_problems(lines(spark, data_dir))
    return v.where(F.size("reasons") > 0).select("src_file", "line_no", "reasons")


def clean_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines without any problem: the ones fit to publish."""
    v = quality.line_problems(lines(spark, data_dir))
    return v.where(F.size("reasons") == 0).drop("reasons")


def message_value(clock: Column, record_id: Column) -> Column:
    """The message value: the 15 cells under their original names (a null
    cell written as ''), the ingest stamp and the record number."""
    cells = [F.coalesce(c(n), F.lit("")).alias(CSV_TO_FIELD[n]) for n in CSV_CELLS]
    body = F.struct(*cells, F.date_format(clock, ISO_MICROS).alias("processing_timestamp"),
                    record_id.alias("record_id"))
    return F.to_json(body).cast("binary")


def to_messages(rows: DataFrame, clock: Column | None = None) -> DataFrame:
    """Numbered lines (``record_id``) to keyed JSON messages."""
    clock = F.current_timestamp() if clock is None else clock
    return rows.select("src_file", "line_no", "record_id",
                       encode_key(c("user")).alias("key"),
                       message_value(clock, c("record_id")).alias("value"))


def publish_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer: every landed line as a keyed JSON message, numbered
    densely from 0 within its file by line number."""
    rows = lines(spark, data_dir)
    numbered = dense_sequence(spark, rows, ["src_file", "line_no"], group="src_file")
    return to_messages(numbered.withColumn("record_id", c("group_seq")))


def enrich_lines(rows: DataFrame, timeline: DataFrame) -> DataFrame:
    """Enrich landed lines directly, converting each at the rate in force at
    its own event time (24000.0 when none, or when the time is null)."""
    kept = drop_errors(rows, "errors")
    ts = event_time(c("year"), c("month"), c("day"), c("time"))
    df = kept.withColumns({"Amount_USD": parse_usd(c("amount")), "transaction_datetime": ts})
    cal = calendar_columns(c("transaction_datetime"))
    df = df.withColumns({
        "transaction_hour": cal["transaction_hour"], "day_of_week": cal["day_of_week"],
        "transaction_type": transaction_type(c("is_fraud"), c("Amount_USD")),
    })
    r = attach_rate(df, timeline, "transaction_datetime")
    return r.select("src_file", "line_no", "user", "card", "transaction_datetime",
                    "transaction_hour", "day_of_week", "amount", "Amount_USD", "exchange_rate",
                    (c("Amount_USD") * c("exchange_rate")).alias("Amount_VND"),
                    "merchant_name", "mcc", "is_fraud", "transaction_type")


def enrich_csv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch backfill of landed lines at event-time rates."""
    return enrich_lines(lines(spark, data_dir), inputs.rate_timeline(spark, data_dir))


# DuckDB statements of what the jobs above return.

_CELLS = ", ".join(CSV_CELLS)

RECORD_NUMBERING_SQL = """
SELECT src_file, line_no,
       row_number() OVER (ORDER BY src_file, line_no) - 1 AS seq,
       row_number() OVER (PARTITION BY src_file ORDER BY line_no) - 1 AS file_seq
FROM card_txn_rows
"""

DEDUPE_CSV_LINES_SQL = f"""
SELECT f.s AS src_file, f.l AS line_no, "user", amount, n_copies
FROM (SELECT arg_min({{'s': src_file, 'l': line_no}}, {{'s': src_file, 'l': line_no}}) AS f,
             "user", amount, count(*) AS n_copies
      FROM card_txn_rows GROUP BY {_CELLS})
"""

VALIDATE_CSV_ROWS_SQL = f"""
WITH r AS (
  SELECT src_file, line_no, list_sort(list_distinct(list_filter([
    CASE WHEN "user" = 'User' AND card = 'Card' THEN 'header_as_data' END,
    CASE WHEN mcc IS NULL OR errors IS NULL OR is_fraud IS NULL THEN 'short_row' END,
    CASE WHEN "user" IS NULL OR "user" = '' THEN 'empty_user' END,
    CASE WHEN ({duckdb_sql.usd_sql('amount')}) IS NULL THEN 'bad_amount' END,
    CASE WHEN ({duckdb_sql.event_time_sql('"year"', 'month', '"day"', '"time"')}) IS NULL
         THEN 'bad_datetime' END,
    CASE WHEN is_fraud IS NULL OR is_fraud NOT IN ('Yes', 'No') THEN 'bad_fraud_label' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM card_txn_rows)
SELECT * FROM r WHERE len(reasons) > 0
"""
