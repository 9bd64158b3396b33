"""Jobs that write their results: quarantine tables, deduplicated and
backfilled tables, and the producer's topic.

The functions of ``(spark, data_dir)`` write to a fresh folder under the
session's shared folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.operators import quality
from cardstream.operators.numbering import dense_sequence
from cardstream.plans import inputs, landing, messages
from cardstream.session import new_run_dir
from cardstream.streaming.producer import kafka_sink_options
from cardstream.streaming.sources import TOPIC


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a parquet table; an existing table at ``path`` is an error
    unless the caller picks another ``mode``."""
    df.write.mode(mode).parquet(path)


def publish(messages_df: DataFrame, broker: str | None = None, topic: str = TOPIC,
            path: str | None = None) -> None:
    """Send keyed messages to the topic (acknowledged by all replicas, with
    retries) and/or land the same envelope as parquet."""
    if broker:
        messages_df.select("key", "value").write.format("kafka").options(
            **kafka_sink_options(broker, topic)).save()
    if path:
        write_table(messages_df, path)


def quarantine_messages(spark: SparkSession, data_dir: str, quarantine_path: str,
                        passed_path: str) -> None:
    """Write undecodable messages with their reason to a quarantine table and
    the rest, unchanged, to a table of their own."""
    m = inputs.messages(spark, data_dir)
    write_table(quality.quarantine(m), quarantine_path)
    write_table(quality.passing(m), passed_path)


def dedupe_to_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the first delivery of every sent transaction."""
    write_table(messages.dedupe_replayed_messages(spark, data_dir), path)


def backfill_to_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the event-time backfill in order of event time, so that later
    reads of a few days skip the other files.  Lines of one instant, or of
    none, may spread over several files."""
    order = ["transaction_datetime", "src_file", "line_no"]
    write_table(landing.enrich_csv_backfill(spark, data_dir).repartitionByRange(*order)
                .sortWithinPartitions(*order), path)


def validate_and_publish(spark: SparkSession, data_dir: str, quarantine_path: str,
                         broker: str | None = None, topic: str = TOPIC,
                         topic_path: str | None = None) -> None:
    """Quarantine malformed landed lines with every reason, and publish only
    the lines without problems as keyed messages."""
    write_table(landing.validate_csv_rows(spark, data_dir), quarantine_path)
    clean = landing.clean_csv_rows(spark, data_dir)
    numbered = dense_sequence(spark, clean, ["src_file", "line_no"], group="src_file")
    publish(landing.to_messages(numbered.withColumn("record_id", F.col("group_seq"))), broker,
            topic, topic_path)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of the topic, after sorting its messages."""
    run = new_run_dir(spark, "quarantined_messages")
    quarantine_messages(spark, data_dir, f"{run}/quarantine", f"{run}/passed")
    return spark.read.parquet(f"{run}/quarantine")


def deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of first deliveries."""
    path = new_run_dir(spark, "deduplicated_messages") + "/table"
    dedupe_to_table(spark, data_dir, path)
    return spark.read.parquet(path)


def backfilled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfilled table of enriched landed lines."""
    path = new_run_dir(spark, "backfilled_transactions") + "/table"
    backfill_to_table(spark, data_dir, path)
    return spark.read.parquet(path)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of the landed lines, after publishing the others."""
    run = new_run_dir(spark, "quarantined_lines")
    validate_and_publish(spark, data_dir, f"{run}/quarantine", topic_path=f"{run}/topic")
    return spark.read.parquet(f"{run}/quarantine")


def published_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages landed by the producer: one for every landed line."""
    path = new_run_dir(spark, "published_lines") + "/topic"
    publish(landing.publish_csv_to_topic(spark, data_dir), path=path)
    return spark.read.parquet(path)
