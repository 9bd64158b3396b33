"""Message envelopes to flat transaction columns, and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.schemas import RAW_FIELDS, RAW_SCHEMA, TXN_CELLS, decoded_name

# A JSON text whose first token opens an object (JSON white space allowed).
_OBJECT_START = r"^[ \t\r\n]*[{]"

DECODED_COLUMNS = (["partition", "offset", "key"]
                   + [decoded_name(f) for f in RAW_FIELDS] + ["kafka_timestamp"])


def value_text(value: Column) -> Column:
    return value.cast("string")


def _items(value: Column) -> Column:
    """The value as the text of a JSON array around it; null if not UTF-8.
    Parsers stop at the end of the first JSON value, so text after an object
    only shows when the parser has to find the array's end."""
    return F.concat(F.lit("["), F.try_validate_utf8(value_text(value)), F.lit("]"))


def payload_status(value: Column) -> Column:
    """Why a message value is not a transaction object, or null when it is.

    ``null_value``, ``not_json`` (not one UTF-8 JSON value: truncated text,
    text after it and single-quoted keys included), ``not_object`` (an array,
    number or string), or ``no_fields`` (an object with none of the fifteen
    transaction keys, matched case-sensitively).
    """
    items = F.from_json(_items(value), T.ArrayType(T.StringType()), {"allowSingleQuotes": "false"})
    keys = F.json_object_keys(value_text(value))
    wanted = F.array(*[F.lit(k) for k in TXN_CELLS])
    return (F.when(value.isNull(), "null_value")
            .when(F.coalesce(F.size(items), F.lit(0)) != 1, "not_json")
            .when(~value_text(value).rlike(_OBJECT_START) | keys.isNull(), "not_object")
            .when(~F.arrays_overlap(keys, wanted), "no_fields"))


def is_object(value: Column) -> Column:
    """True when the value is one UTF-8 JSON object (of any keys)."""
    return decode_fields(value).isNotNull()


def decode_fields(value: Column) -> Column:
    """The seventeen raw fields as a struct; null unless the value is one JSON
    object and nothing else.

    Keys match exactly and case-sensitively, the last of a repeated key counts,
    unknown keys are ignored and
    JSON numbers keep their text (``7`` reads as ``'7'``).  With an
    all-string schema no field can fail conversion, so a malformed text, an
    array or a scalar yields only null fields: one parse per message.
    """
    items = F.from_json(_items(value), T.ArrayType(RAW_SCHEMA), {"allowSingleQuotes": "false"})
    return F.get(F.transform(F.array(items), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))),
                 F.lit(0))


def decode_messages(envelopes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flatten envelopes: key text, the 17 value fields, and the broker time.

    One row per message, repeats included.  Columns awkward in SQL are
    renamed (``Use Chip`` to ``use_chip`` and so on).  Columns named in
    ``carry`` are passed through after the broker time.

    The fields come out of an explode of one item, below which Spark moves no
    filter on them.  A filter moved there would parse each message again.
    """
    d = envelopes.select(
        "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.explode_outer(F.array(decode_fields(F.col("value")))).alias("_v"),
        F.col("timestamp").alias("kafka_timestamp"),
        *carry,
    )
    return d.select(
        "partition", "offset", "key",
        *[F.col("_v").getField(f).alias(decoded_name(f)) for f in RAW_FIELDS],
        "kafka_timestamp", *carry,
    )


def encode_key(user: Column) -> Column:
    """The message key: UTF-8 bytes of the JSON string of the user, quotes
    included (user 7 gives the three bytes ``"7"``); null when the user is
    empty or null."""
    return F.when(user.isNotNull() & (user != ""),
                  F.to_json(user.cast("variant")).cast("binary"))
