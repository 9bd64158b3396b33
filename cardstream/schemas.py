"""Column names and schemas of the transaction and rate data."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen transaction cells, in the order the landed CSV header lists them.
TXN_CELLS = [
    "User", "Card", "Year", "Month", "Day", "Time", "Amount", "Use Chip",
    "Merchant Name", "Merchant City", "Merchant State", "Zip", "MCC",
    "Errors?", "Is Fraud?",
]

# The producer adds these two fields to every message value.
INGEST_FIELDS = ["processing_timestamp", "record_id"]

# All seventeen fields of a message value, read as nullable strings.
RAW_FIELDS = TXN_CELLS + INGEST_FIELDS
RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_FIELDS])

# Column names that are awkward in SQL are renamed once decoded.
RENAMED = {
    "Use Chip": "use_chip",
    "Merchant Name": "merchant_name",
    "Merchant City": "merchant_city",
    "Merchant State": "merchant_state",
    "Errors?": "errors",
    "Is Fraud?": "is_fraud",
}


def decoded_name(field: str) -> str:
    return RENAMED.get(field, field)


# Lower-case cell names of the landed CSV rows, mapped to message field names.
CSV_CELLS = [
    "user", "card", "year", "month", "day", "time", "amount", "use_chip",
    "merchant_name", "merchant_city", "merchant_state", "zip", "mcc",
    "errors", "is_fraud",
]
CSV_TO_FIELD = dict(zip(CSV_CELLS, TXN_CELLS))
CSV_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TXN_CELLS])

# The message envelope as a stream source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# The 24 columns of an enriched transaction, in output order.
ENRICHED_COLUMNS = [
    ("User", T.StringType()),
    ("Card", T.StringType()),
    ("transaction_date", T.StringType()),
    ("transaction_time", T.StringType()),
    ("transaction_datetime", T.TimestampType()),
    ("transaction_year", T.IntegerType()),
    ("transaction_month", T.IntegerType()),
    ("transaction_day", T.IntegerType()),
    ("transaction_hour", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("Amount", T.StringType()),
    ("Amount_USD", T.DoubleType()),
    ("Amount_VND", T.DoubleType()),
    ("exchange_rate", T.DoubleType()),
    ("use_chip", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_city", T.StringType()),
    ("merchant_state", T.StringType()),
    ("Zip", T.StringType()),
    ("MCC", T.StringType()),
    ("is_fraud", T.StringType()),
    ("transaction_type", T.StringType()),
    ("processed_at", T.TimestampType()),
    ("processing_date", T.DateType()),
]
ENRICHED_NAMES = [n for n, _ in ENRICHED_COLUMNS]
ENRICHED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ENRICHED_COLUMNS])

# One currency quote of a rate snapshot.
QUOTE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("buy", T.DoubleType(), True),
    T.StructField("transfer", T.DoubleType(), True),
    T.StructField("sell", T.DoubleType(), True),
])
