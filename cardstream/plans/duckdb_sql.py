"""Shared pieces of the DuckDB statements kept beside the jobs.

Each statement says in plain SQL what a job returns, over the same parquet
tables registered as views under their table names; tests run both and
compare.  Only jobs that need no XML or HTML parsing have one.
"""

from __future__ import annotations

from cardstream.schemas import RAW_FIELDS, decoded_name

# The message value as text, null when it is null or not UTF-8.
VALUE_TEXT = "TRY(decode(value))"


def _field(name: str) -> str:
    return (f"CASE WHEN json_type(j) = 'OBJECT' "
            f"THEN json_extract_string(j, '$.\"{name}\"') END AS \"{decoded_name(name)}\"")


# Messages with the value as text (``v``) and as valid JSON text (``j``, null
# when the text is not valid JSON), so JSON functions only see valid input.
VALUES = (f"(SELECT *, CASE WHEN json_valid(v) THEN v END AS j "
          f"FROM (SELECT *, {VALUE_TEXT} AS v FROM txn_messages))")

# Every message with its key text, its 17 decoded fields and the broker time
# (a naive UTC timestamp, as Spark returns it in a UTC session).
DECODED_CTE = (
    "decoded AS (SELECT partition, \"offset\", decode(key) AS key, "
    + ", ".join(_field(f) for f in RAW_FIELDS)
    + ", timezone('UTC', \"timestamp\") AS kafka_timestamp, v, j, value"
    + f" FROM {VALUES})"
)

# The fifteen transaction keys, for the no-fields check.
TXN_KEYS_LIST = "[" + ", ".join(f"'{f}'" for f in RAW_FIELDS[:15]) + "]"

# A plain decimal or exponent number, as the amount and rate rules read it.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def usd_sql(col: str) -> str:
    s = f"regexp_replace(replace({col}, '$', ''), '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({s}, '{NUMBER_RE}') THEN TRY_CAST({s} AS DOUBLE) END"


def event_time_sql(y: str, m: str, d: str, t: str) -> str:
    date = f"{y} || '-' || {m} || '-' || {d}"
    ok = (f"regexp_matches({date}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
          f"AND regexp_matches({t}, '^([01][0-9]|2[0-3]):[0-5][0-9]$')")
    return f"CASE WHEN {ok} THEN try_strptime({date} || ' ' || {t}, '%Y-%m-%d %H:%M') END"
