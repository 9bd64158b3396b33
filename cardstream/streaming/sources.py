"""Stream sources: the transaction topic on a broker, or the same envelope
landed as parquet files when no broker is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardstream.schemas import ENVELOPE_SCHEMA
from cardstream.sources.tables import stream_folder, stream_table

TOPIC = "card_txn"


def kafka_source_options(broker: str, topic: str = TOPIC,
                         max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options of the broker source: from the earliest offsets, tolerating
    offsets lost to retention, with the consumer's session and request
    timeouts."""
    opts = {
        "kafka.bootstrap.servers": broker,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "kafka.session.timeout.ms": "30000",
        "kafka.request.timeout.ms": "40000",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_topic(spark: SparkSession, broker: str, topic: str = TOPIC, **kw) -> DataFrame:
    """The topic as a stream of envelopes (needs the spark-sql-kafka package)."""
    return spark.readStream.format("kafka").options(**kafka_source_options(broker, topic, **kw)).load()


def landed_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes landed as parquet files in a folder, read as a stream."""
    return stream_folder(spark, path, ENVELOPE_SCHEMA, max_files_per_trigger)


def topic_table(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The captured topic table ``txn_messages`` read as a stream."""
    return stream_table(spark, data_dir, "txn_messages", max_files_per_trigger)
