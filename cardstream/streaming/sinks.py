"""Sinks shared by the stream jobs.

Row sinks append files with the query's checkpoint as the commit log.
Updating tables (complete or update output) are written per micro-batch in
``foreachBatch`` under a folder named for the batch id, with overwrite, so a
retried batch replaces its own output and never adds a second copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# CSV options that round-trip values exactly: no trimming, microsecond
# timestamps, quotes doubled, and quoted line breaks read back whole.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "quote": '"',
}
# Nulls are written as unquoted empty cells and empty strings as "".  Reading
# with a null marker no cell holds makes only the unquoted empty cell null,
# so the two stay apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST",
                    "nullValue": "\u0000"}


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start_csv(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "30 seconds",
              available_now: bool = False, name: str | None = None,
              partition_by: list[str] | None = None) -> StreamingQuery:
    """Append rows as CSV files with a header (unpartitioned by default)."""
    w = df.writeStream.outputMode("append").format("csv").options(**CSV_OPTIONS)
    w = w.option("path", path).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, trigger, available_now).start()


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def start_parquet(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                  available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Append rows as parquet files."""
    w = (df.writeStream.outputMode("append").format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger, available_now).start()


def start_console(df: DataFrame, trigger: str | None = "30 seconds", mode: str = "append",
                  name: str | None = None, available_now: bool = False,
                  checkpoint: str | None = None) -> StreamingQuery:
    """Print rows without cutting cells, for a person to watch."""
    w = df.writeStream.outputMode(mode).format("console").option("truncate", "false")
    if name:
        w = w.queryName(name)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return _trigger(w, trigger, available_now).start()


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``,
    overwriting that folder alone: a retried batch replaces its own output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def start_writer(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                 mode: str = "append", trigger: str | None = None, available_now: bool = False,
                 name: str | None = None) -> StreamingQuery:
    """Hand every micro-batch and its id to ``write``."""
    w = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger, available_now).start()


def start_batches(df: DataFrame, path: str, checkpoint: str, mode: str,
                  trigger: str | None = None, available_now: bool = False,
                  name: str | None = None) -> StreamingQuery:
    """Write every micro-batch of an updating table (``complete`` or
    ``update`` output) idempotently by batch id."""
    return start_writer(df, batch_writer(path), checkpoint, mode, trigger, available_now, name)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def final_complete(spark: SparkSession, path: str) -> DataFrame:
    """The last batch of a complete-output table: the table's final state."""
    b = read_batches(spark, path)
    last = b.select(F.max("batch_id")).scalar()
    return b.where(F.col("batch_id") == last).drop("batch_id")


def final_updates(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The last value of every key of an update-output table."""
    b = read_batches(spark, path)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return b.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")
