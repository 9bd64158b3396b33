"""Producer and consumer as one job: landed CSV files to enriched transactions.

Two checkpointed streams are chained through a topic folder.  The first turns
each landed file, in order of arrival, into keyed messages, and adds a batch to
the topic whole or not at all.  The second is the consumer with its three sinks.
Either may be stopped at any moment and started again on its checkpoint: a batch
that is repeated replaces or finds its own output, so no line is lost or sent
twice, however the files fall into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardstream.operators.decode import encode_key
from cardstream.plans.landing import message_value
from cardstream.schemas import ENRICHED_SCHEMA, ENVELOPE_SCHEMA
from cardstream.session import path_exists, write_once
from cardstream.sources.tables import stream_folder
from cardstream.streaming import consumer, sinks
from cardstream.streaming.producer import landed_csv_stream, number_landed_lines
from cardstream.streaming.refresh import BatchRates

#: Landed files, and files of the topic, that one micro-batch reads at most.
LANDED_FILES, TOPIC_FILES = 16, 64

#: Messages carry the file that their line came from.
SENT_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("src_file", T.StringType())])
LABELS = ("src_file", "record_id")


def _below(spark: SparkSession, folder: str, path: str) -> F.Column:
    """A file's path below ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    return F.substring(path, F.instr(path, root) + F.lit(len(root)), F.length(path))


def start_sending(spark: SparkSession, landing: str, topic: str, checkpoint: str,
                  arrivals: Callable[[], DataFrame] | None = None, files_per_batch: int = LANDED_FILES,
                  available_now: bool = False, trigger: str | None = None) -> StreamingQuery:
    """Send every line of the CSV files in ``landing`` to the folder ``topic``.

    The moment a file landed is the time of all its messages.  ``arrivals`` gives
    a log of these (``src_file`` below ``landing``, ``landed_at``), which is read
    anew for every batch; files that it lacks have the time they were written.
    """
    def send(batch: DataFrame, batch_id: int) -> None:
        path = f"{topic}/batch-{batch_id:09d}"
        if path_exists(spark, path):  # sent before the stream was stopped
            return
        lines = number_landed_lines(spark, batch).withColumn("src_file", _below(spark, landing, "src_file"))
        if arrivals:
            known = arrivals().select("src_file", F.col("landed_at").alias("_logged"))
            lines = lines.join(known, "src_file", "left").withColumn("landed_at", F.coalesce("_logged", "landed_at"))
        write_once(lines.select(encode_key(F.col("user")).alias("key"),
                                message_value(F.col("landed_at"), F.col("line_no") - 2).alias("value"),
                                F.col("landed_at").alias("timestamp"), "src_file"), path)
    return sinks.start_writer(landed_csv_stream(spark, landing, files_per_batch), send, f"{checkpoint}/sending",
                              trigger=trigger, available_now=available_now, name="sending")


def run_relay(spark: SparkSession, landing: str, rates: BatchRates, topic: str, output: str, checkpoint: str,
              arrivals: Callable[[], DataFrame] | None = None, stats_table: str | None = None, monitor: bool = True,
              files_per_batch: int = LANDED_FILES, available_now: bool = False) -> None:
    """Run both streams until one stops, or with ``available_now`` until all
    landed files have passed through both.

    Transactions are appended to ``output/transactions`` (see
    :func:`read_transactions`), converted at the rate in force when their file
    landed, as far as ``rates`` knows it when the batch starts.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jvm_path)
    sending = start_sending(spark, landing, topic, checkpoint, arrivals, files_per_batch, available_now,
                            None if available_now else consumer.ROW_TRIGGER)
    try:
        if available_now:
            sending.awaitTermination()
        consumer.run_consumer(spark, stream_folder(spark, topic, SENT_SCHEMA, TOPIC_FILES, nested=True), rates, output,
                              checkpoint, stats_table, monitor, available_now, clock=F.col("kafka_timestamp"),
                              labels=LABELS, carry=("src_file",))
    finally:
        if sending.isActive:
            sending.stop()
    if sending.exception() is not None:
        raise sending.exception()


def read_transactions(spark: SparkSession, output: str) -> DataFrame:
    """What the relay wrote: file and number of the line, then the 24 columns of
    a transaction, whose ``processed_at`` is when the file landed."""
    labels = [T.StructField(name, T.StringType()) for name in LABELS]
    rows = sinks.read_csv(spark, f"{output}/transactions", T.StructType([*labels, *ENRICHED_SCHEMA.fields]))
    return rows.withColumn("record_id", F.col("record_id").cast("long")).drop("batch_id")
