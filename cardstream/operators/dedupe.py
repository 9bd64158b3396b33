"""Identity of a sent transaction, and removal of replayed copies.

A sender rerun resends a whole run with the same record numbers and new
send times; a retry resends identical bytes at a later offset.  Both give
messages whose decoded fields, ``record_id`` included, are equal.  The
ingest stamp and the key are ignored.

Grouping uses an aggregate whose buffer is one small struct, so Spark
combines copies map-side before the shuffle, and a hot identity never
gathers all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.operators.decode import decode_fields
from cardstream.schemas import TXN_CELLS, decoded_name

IDENTITY_FIELDS = TXN_CELLS + ["record_id"]


def identity_fields(decoded: str) -> list[Column]:
    """The fields, of a column that :func:`decode_fields` gave, that are equal
    (null equal to null) in all copies of a sent message."""
    return [F.col(decoded).getField(f).alias(f"_id{i}") for i, f in enumerate(IDENTITY_FIELDS)]


def with_identity(messages: DataFrame) -> DataFrame:
    """``messages`` with the columns of :func:`identity_names`.

    Each value is decoded once, in a step of its own.  Values that are not JSON
    objects are each their own identity: they carry their own partition and
    offset, which no other message shares.
    """
    other = F.col("_v").isNull()
    return (messages.withColumn("_v", decode_fields(F.col("value")))
            .select(*messages.columns, *identity_fields("_v"), F.when(other, F.col("partition")).alias("_id_p"),
                    F.when(other, F.col("offset")).alias("_id_o")))


def identity_names() -> list[str]:
    return [f"_id{i}" for i in range(len(IDENTITY_FIELDS))] + ["_id_p", "_id_o"]


def copy_groups(messages: DataFrame, extra_aggs: list[Column] | None = None,
                envelope: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """One row per identity: the first delivery (smallest timestamp,
    partition, offset) as struct ``first`` with its ``envelope`` columns, and
    the group size ``n_copies``."""
    first = F.min(F.struct("timestamp", "partition", "offset", *envelope)).alias("first")
    return (with_identity(messages).groupBy(*identity_names())
            .agg(first, F.count(F.lit(1)).alias("n_copies"), *(extra_aggs or [])))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of each sent transaction, envelope unchanged,
    with the size of its group of copies."""
    g = copy_groups(messages)
    return g.select("first.partition", "first.offset", "first.key", "first.value",
                    "first.timestamp", "n_copies")


def dedupe_decoded(messages: DataFrame) -> DataFrame:
    """The first delivery of each sent transaction with its decoded fields.

    The fields are those of the identity, so values are not shuffled beside it;
    the key and the ingest stamp, which copies don't share, are left out.
    """
    fields = [F.col(f"_id{i}").alias(decoded_name(f)) for i, f in enumerate(IDENTITY_FIELDS)]
    return copy_groups(messages, envelope=()).select(
        "first.partition", "first.offset", *fields, F.col("first.timestamp").alias("kafka_timestamp"))


def duplicate_report(messages: DataFrame) -> DataFrame:
    """Groups of two or more copies: who, how many, and how far apart."""
    g = copy_groups(messages, [
        F.count_distinct("value").alias("n_distinct_values"),
        F.max("timestamp").alias("last_ts"),
    ]).where(F.col("n_copies") >= 2)
    return g.select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        F.col("_id0").alias("User"),
        F.col(f"_id{len(IDENTITY_FIELDS) - 1}").alias("record_id"),
        F.col("n_copies").alias("n_messages"),
        "n_distinct_values",
        F.col("first.timestamp").alias("first_ts"),
        "last_ts",
        F.floor((F.unix_micros("last_ts") - F.unix_micros("first.timestamp")) / 1_000_000)
         .cast("long").alias("spread_seconds"),
    )


def dedupe_lines(rows: DataFrame, cells: list[str]) -> DataFrame:
    """Landed CSV lines: keep the first (src_file, line_no) of each group of
    equal cell tuples (null equal to null), with the group size."""
    first = F.min(F.struct("src_file", "line_no")).alias("first")
    g = rows.groupBy(*cells).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return g.select("first.src_file", "first.line_no", *cells, "n_copies")
