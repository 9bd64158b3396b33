"""Keyed stream jobs written per micro-batch in ``foreachBatch``.

Replayed and retried sends are removed, and the enriched table is merged
insert-only, by keeping the identities already seen in a table of their
own.  Every batch writes its output and its new identities under a folder
named for its batch id, overwriting only that folder, and ignores its own
folder when it looks up earlier identities: a retried batch gives the same
result and never a second copy.

Identities are the SHA-256 of the canonical JSON of the identity fields
(values that are not JSON objects use their own partition and offset, so
they always pass).  State lookups are joins on that hash, which Spark
shuffles or broadcasts by size like any other join.

All copies of a send carry the same transaction day, and a batch holds few
days, so identities are stored in buckets by that day: a batch looks its
messages up in the buckets of its own days and leaves the others unread.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.operators.decode import decode_fields, decode_messages
from cardstream.operators.dedupe import identity_fields
from cardstream.operators.enrich import enrich
from cardstream.session import path_exists

DEDUPE_RETENTION = dt.timedelta(hours=24)

#: Buckets of the stored identities, and the offsets of a partition that share
#: one where a message has no transaction day.
DAY_BUCKETS, BUCKET_OFFSETS = 1024, 1_000_000


def with_identity_hash(messages: DataFrame) -> DataFrame:
    """``messages`` with their identity as ``_ident`` and its bucket as ``_day``;
    each value is decoded once."""
    raw = F.concat(F.lit("raw:"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string"))
    sent = F.sha2(F.to_json(F.struct(*identity_fields("_v"))), 256)
    day = F.xxhash64("_v.Year", "_v.Month", "_v.Day")
    near = F.xxhash64("partition", F.floor(F.col("offset") / BUCKET_OFFSETS))
    decoded = F.col("_v").isNotNull()
    return messages.withColumn("_v", decode_fields(F.col("value"))).select(
        *messages.columns, F.when(decoded, sent).otherwise(raw).alias("_ident"),
        F.pmod(F.when(decoded, day).otherwise(near), F.lit(DAY_BUCKETS)).cast("int").alias("_day"))


def first_deliveries(batch: DataFrame) -> DataFrame:
    """Within one batch, the first delivery of each identity (by timestamp,
    partition, offset), with ``_ident``, ``_day`` and the time of the last, ``_last``."""
    b = with_identity_hash(batch)
    first = F.min(F.struct("timestamp", "partition", "offset", "key", "value")).alias("_f")
    return b.groupBy("_ident", "_day").agg(first, F.max("timestamp").alias("_last")).select(
        "_ident", "_day", "_last", "_f.timestamp", "_f.partition", "_f.offset", "_f.key", "_f.value")


def unseen(first: DataFrame, path: str, batch_id: int, since: dt.datetime | None = None) -> DataFrame:
    """Rows of ``first`` whose identity no batch before ``batch_id`` wrote under
    ``path`` (optionally counting only those seen at or after ``since``).  Only
    the buckets that ``first`` has rows in are read."""
    spark = first.sparkSession
    if not path_exists(spark, path):
        return first
    days = [r["_day"] for r in first.select("_day").distinct().collect()]  # DAY_BUCKETS at most
    seen = (spark.read.schema("_ident string, timestamp timestamp, batch_id long, _day int").parquet(path)
            .where((F.col("batch_id") < batch_id) & F.col("_day").isin(days)))
    if since is not None:
        seen = seen.where(F.col("timestamp") >= F.lit(since))
    return first.join(seen.select("_ident"), "_ident", "left_anti")


def write_bucketed(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's identities under ``path``, each bucket in few files."""
    rows.hint("rebalance", "_day").write.mode("overwrite").partitionBy("_day").parquet(f"{path}/batch_id={batch_id}")


def dedupe_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, state: str,
                 retention: dt.timedelta = DEDUPE_RETENTION) -> None:
    """Pass the first delivery of each identity not seen within ``retention``
    of message time before this batch; record the batch's identities with
    the time of their last copy, from which the retention counts."""
    first = first_deliveries(batch).persist()
    try:
        lo = first.select(F.min("timestamp")).first()[0]
        if lo is None:
            return
        (unseen(first, state, batch_id, lo - retention)
        .select("partition", "offset", "key", "value", "timestamp")
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
        write_bucketed(first.select("_ident", "_day", F.col("_last").alias("timestamp")), state, batch_id)
    finally:
        first.unpersist()


def start_dedupe(envelopes: DataFrame, out: str, state: str, checkpoint: str,
                 available_now: bool = False, trigger: str | None = None):
    spark = envelopes.sparkSession
    w = (envelopes.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda b, i: dedupe_batch(spark, b, i, out, state)))
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


UPSERT_SCHEMA = ("partition int, offset long, User string, Card string, transaction_datetime timestamp, "
                 "Amount_USD double, exchange_rate double, Amount_VND double, transaction_type string")
UPSERT_COLUMNS = [column.split()[0] for column in UPSERT_SCHEMA.split(", ")]


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str,
                 timeline: DataFrame) -> None:
    """Merge one batch into the keyed target: insert the enriched first
    delivery of each identity the target does not hold; never change rows."""
    first = first_deliveries(batch).persist()
    try:
        new = decode_messages(unseen(first, target, batch_id), carry=("_ident", "_day"))
        rows = enrich(new, timeline, keep=("partition", "offset", "_ident", "_day"))
        write_bucketed(rows.select(*UPSERT_COLUMNS, "_ident", "_day"), target, batch_id)
    finally:
        first.unpersist()


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(UPSERT_SCHEMA).parquet(target).select(*UPSERT_COLUMNS)


def start_upsert(envelopes: DataFrame, target: str, checkpoint: str, timeline: DataFrame,
                 available_now: bool = False, trigger: str | None = None):
    spark = envelopes.sparkSession
    w = (envelopes.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda b, i: upsert_batch(spark, b, i, target, timeline)))
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()

