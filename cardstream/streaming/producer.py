"""The producer as a stream: landed CSV lines to keyed JSON messages.

Each landed file arrives whole in one micro-batch (the file source lists
whole files).  A batch numbers its lines densely within each file by line
number (without a per-file sort in one task; see
:mod:`cardstream.operators.numbering`) and publishes them: to the broker
topic, acknowledged by all replicas with retries, or to a folder under its
batch id when no broker is used.  The source checkpoint records which files
were published, so a restart never sends a file twice to the folder sink;
broker writes are at-least-once on a retried batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.operators.numbering import dense_sequence
from cardstream.plans.landing import to_messages
from cardstream.schemas import CSV_CELLS, CSV_SCHEMA, CSV_TO_FIELD
from cardstream.streaming.sources import TOPIC


def kafka_sink_options(broker: str, topic: str = TOPIC) -> dict[str, str]:
    return {"kafka.bootstrap.servers": broker, "topic": topic, "kafka.acks": "all",
            "kafka.retries": "3"}


def landed_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed CSV files, also in folders below ``folder``, as a stream of
    all-string rows in the order of their arrival; the header is checked
    against the schema.  ``src_file`` is the file path and ``landed_at`` when it
    was written; each micro-batch numbers the lines from their place in the
    file's blocks (see :func:`number_landed_lines`)."""
    reader = (spark.readStream.schema(CSV_SCHEMA).option("header", "true").option("recursiveFileLookup", "true")
              .option("enforceSchema", "false").option("escape", '"'))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(folder)
    return rows.select(F.col("_metadata.file_path").alias("src_file"),
                       F.col("_metadata.file_modification_time").alias("landed_at"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       *[F.coalesce(F.col(f"`{CSV_TO_FIELD[c]}`"), F.lit("")).alias(c)
                         for c in CSV_CELLS])


def number_landed_lines(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """``line_no`` for rows of :func:`landed_csv_stream`: data rows in file
    order, after the header on line 1 (records hold no line breaks)."""
    batch = batch.withColumn("_mid", F.monotonically_increasing_id())
    n = dense_sequence(spark, batch, ["src_file", "_block", "_mid"], group="src_file")
    return n.withColumn("line_no", F.col("group_seq") + 2).drop("_block", "_mid", "seq",
                                                                 "group_seq")


def publish_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str | None,
                  broker: str | None = None, topic: str = TOPIC) -> None:
    if "line_no" not in batch.columns:
        batch = number_landed_lines(spark, batch)
    numbered = dense_sequence(spark, batch, ["src_file", "line_no"], group="src_file")
    msgs = to_messages(numbered.withColumn("record_id", F.col("group_seq")))
    if broker:
        msgs.select("key", "value").write.format("kafka").options(
            **kafka_sink_options(broker, topic)).save()
    if out:
        msgs.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def start_publish(lines: DataFrame, out: str | None, checkpoint: str, broker: str | None = None,
                  topic: str = TOPIC, available_now: bool = False, trigger: str | None = None):
    spark = lines.sparkSession
    w = (lines.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda b, i: publish_batch(spark, b, i, out, broker, topic)))
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()
