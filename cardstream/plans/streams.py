"""Stream jobs run over the captured topic table until it is drained.

Each job reads ``txn_messages`` as a stream (``availableNow``), writes to a
fresh folder under the session's shared checkpoint folder, and returns the
sink's final content as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.plans import inputs
from cardstream.schemas import ENRICHED_SCHEMA
from cardstream.session import new_run_dir, use_utc
from cardstream.sources.consolidated import consolidate, read_consolidated
from cardstream.sources.tables import stream_table, table_path
from cardstream.streaming import behaviour, consumer, keyed, monitors, producer, refresh, sinks
from cardstream.streaming.sources import landed_topic


#: Files of the captured topic that one micro-batch reads at most.
FILES_PER_BATCH = 64

#: A replay in time order: messages of a file, files of a micro-batch, and the
#: fewest micro-batches.
SLICE_ROWS, SLICE_FILES, LEAST_BATCHES = 1_000_000, 8, 6


def enrich_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's main job: the enriched topic appended to a CSV folder,
    read back with the 24-column schema."""
    use_utc(spark)
    run = new_run_dir(spark, "enrich_messages_stream")
    rows = consumer.enriched_stream(topic_table(spark, data_dir),
                                    inputs.rate_timeline(spark, data_dir))
    consumer.start_transactions(rows, f"{run}/output", f"{run}/checkpoint",
                                available_now=True).awaitTermination()
    return sinks.read_csv(spark, f"{run}/output/transactions", ENRICHED_SCHEMA)


def consolidate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of the consumer's small transaction files, consolidated
    into one table by processing date (the date of a message's broker time)."""
    use_utc(spark)
    run = new_run_dir(spark, "consolidate_transactions")
    rows = consumer.enriched_stream(topic_table(spark, data_dir), inputs.rate_timeline(spark, data_dir),
                                    clock=F.col("kafka_timestamp"))
    consumer.start_transactions(rows, f"{run}/output", f"{run}/checkpoint", available_now=True).awaitTermination()
    consolidate_folder(spark, f"{run}/output/transactions", f"{run}/table")
    return control_totals(read_consolidated(spark, f"{run}/table", ENRICHED_SCHEMA))


def consolidate_folder(spark: SparkSession, transactions: str, table: str) -> int:
    """Take what the consumer has appended to its folder since the last call."""
    read = lambda files: sinks.read_csv(spark, files, ENRICHED_SCHEMA).select(*ENRICHED_SCHEMA.names)
    return consolidate(spark, read(transactions).inputFiles(), read, table, "processing_date")


def control_totals(transactions: DataFrame) -> DataFrame:
    """Per processing date: rows, users, frauds, amounts and first and last time."""
    return transactions.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("User").alias("n_users"),
        F.count_if(F.col("is_fraud") == "Yes").alias("n_fraud"), F.sum("Amount_USD").alias("total_amount_usd"),
        F.sum("Amount_VND").alias("total_amount_vnd"), F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"))


def user_minute_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics job: per user and one-minute window of processing time
    (the broker time of each message), as a complete-output table."""
    use_utc(spark)
    run = new_run_dir(spark, "user_minute_stats_stream")
    rows = consumer.enriched_stream(topic_table(spark, data_dir),
                                    inputs.rate_timeline(spark, data_dir),
                                    keep=("kafka_timestamp",))
    stats = consumer.minute_stats(rows, "kafka_timestamp")
    consumer.start_statistics(stats, f"{run}/checkpoint", f"{run}/stats",
                              available_now=True).awaitTermination()
    return sinks.final_complete(spark, f"{run}/stats")


def consumer_three_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer entry point with all three sinks over one lineage; the
    result is the final statistics table."""
    use_utc(spark)
    run = new_run_dir(spark, "consumer_three_sinks")
    rates = refresh.current_rates(spark, table_path(data_dir, "rate_xml_fetches"),
                                  table_path(data_dir, "rate_html_pages"))
    consumer.run_consumer(spark, topic_table(spark, data_dir), rates, f"{run}/output", f"{run}/checkpoint",
                          stats_table=f"{run}/stats", available_now=True, stats_time="kafka_timestamp")
    return consumer.read_statistics(spark, f"{run}/stats")


def _drain(spark: SparkSession, job: str, build, mode: str, key: list[str] | None = None,
           sink: str = "batches") -> DataFrame:
    """Run ``build(run_dir)`` as a stream to the end of its input and return
    the sink's final content: the last complete table, the last value per
    key of an update table, or the appended rows."""
    use_utc(spark)
    run = new_run_dir(spark, job)
    df = build(run)
    if sink == "parquet":
        sinks.start_parquet(df, f"{run}/out", f"{run}/checkpoint", available_now=True,
                            name=job).awaitTermination()
        return spark.read.parquet(f"{run}/out")
    sinks.start_batches(df, f"{run}/out", f"{run}/checkpoint", mode, available_now=True,
                        name=job).awaitTermination()
    if mode == "complete":
        return sinks.final_complete(spark, f"{run}/out")
    if mode == "update":
        return sinks.final_updates(spark, f"{run}/out", key)
    return sinks.read_batches(spark, f"{run}/out").drop("batch_id")


def _enriched_topic(spark: SparkSession, data_dir: str, keep=("partition", "offset"),
                    replay: str | None = None) -> DataFrame:
    """The enriched topic; in message-time order, laid out under ``replay``, if given."""
    topic = replayed_topic(spark, data_dir, replay) if replay else topic_table(spark, data_dir)
    return consumer.enriched_stream(topic, inputs.rate_timeline(spark, data_dir), keep=keep)


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud alerts appended to their own sink as messages are read."""
    return _drain(spark, "stream_fraud_alerts",
                  lambda run: monitors.fraud_alerts(_enriched_topic(spark, data_dir)),
                  "append", sink="parquet")


def stream_user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Always-current totals per user (update output, last value per user)."""
    return _drain(spark, "stream_user_running_totals",
                  lambda run: monitors.running_totals(_enriched_topic(spark, data_dir)),
                  "update", key=["User"])


def stream_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic throughput per partition and broker minute (complete output)."""
    return _drain(spark, "stream_throughput_per_minute",
                  lambda run: monitors.throughput(topic_table(spark, data_dir)), "complete")


def stream_error_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message the enrichment drops, with its reason, in its own sink."""
    return _drain(spark, "stream_error_quarantine",
                  lambda run: monitors.error_quarantine(topic_table(spark, data_dir)),
                  "append", sink="parquet")


def event_time_stats_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user one-minute statistics on transaction time with a one-hour
    watermark (update output, last value per window and user)."""
    return _drain(spark, "event_time_stats_watermark",
                  lambda run: monitors.event_time_stats(
                      _enriched_topic(spark, data_dir, keep=(), replay=f"{run}/topic")),
                  "update", key=["window_start", "User"])


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays and retries dropped as messages arrive, with identities kept
    for at least a day of message time."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_dedupe_messages")
    keyed.start_dedupe(replayed_topic(spark, data_dir, f"{run}/topic"), f"{run}/out", f"{run}/state",
                       f"{run}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/out").drop("batch_id")


def upsert_enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched transactions merged insert-only into a keyed table, so that
    replays and reruns never add a second row for one sent transaction."""
    use_utc(spark)
    run = new_run_dir(spark, "upsert_enriched_transactions")
    keyed.start_upsert(replayed_topic(spark, data_dir, f"{run}/topic"), f"{run}/table", f"{run}/checkpoint",
                       inputs.rate_timeline(spark, data_dir), available_now=True).awaitTermination()
    return keyed.read_upserted(spark, f"{run}/table")


def stream_rate_refresh_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment that rebuilds the rate timeline for every micro-batch from
    the rate tables as they are when the batch starts."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_rate_refresh_enrich")
    refresh.start_refresh(topic_table(spark, data_dir), f"{run}/out", f"{run}/checkpoint",
                          table_path(data_dir, "rate_xml_fetches"),
                          table_path(data_dir, "rate_html_pages"),
                          available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/out").drop("batch_id")


def stream_publish_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer as a stream over landed lines: each landed file's lines
    published once as keyed messages."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_publish_csv_files")
    lines = stream_table(spark, data_dir, "card_txn_rows")
    producer.start_publish(lines, f"{run}/topic", f"{run}/checkpoint",
                           available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/topic").drop("batch_id")


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card sessions in the stream with a one-hour watermark."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_session_windows")
    rows = _enriched_topic(spark, data_dir, replay=f"{run}/topic")
    sinks.start_batches(behaviour.session_updates(rows), f"{run}/out", f"{run}/checkpoint",
                        "update", available_now=True).awaitTermination()
    return behaviour.final_sessions(spark.read.parquet(f"{run}/out"))


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for cards reaching five uses within ten minutes, in the stream."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_velocity_alerts")
    rows = _enriched_topic(spark, data_dir, replay=f"{run}/topic")
    sinks.start_batches(behaviour.velocity_updates(rows), f"{run}/out", f"{run}/checkpoint",
                        "update", available_now=True).awaitTermination()
    return behaviour.final_velocity(spark.read.parquet(f"{run}/out"))


def topic_table(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The captured topic read as a stream, ``files_per_batch`` files a batch."""
    return stream_table(spark, data_dir, "txn_messages", files_per_batch)


def replayed_topic(spark: SparkSession, data_dir: str, folder: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The captured topic as a stream in message-time order: laid out under
    ``folder``, of which a micro-batch reads :data:`SLICE_FILES` files."""
    lay_out_by_time(spark, data_dir, folder, slice_rows)
    return landed_topic(spark, folder, SLICE_FILES)


def lay_out_by_time(spark: SparkSession, data_dir: str, folder: str, slice_rows: int = SLICE_ROWS) -> list[str]:
    """Sort the captured topic by message time into files under ``folder``, and
    return their paths in that order.

    Files of a capture are in no order of time.  Streams read files by their
    age, so the new ones are dated in order.  Each has about ``slice_rows``
    messages, so their number grows with the topic.
    """
    messages = inputs.messages(spark, data_dir)
    files = max(LEAST_BATCHES * SLICE_FILES, messages.count() // slice_rows)
    order = ["timestamp", "partition", "offset"]
    messages.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = sorted(fs.globStatus(path(f"{folder}/part-*")), key=lambda status: status.getPath().getName())
    first = max((status.getModificationTime() for status in written), default=0) - 1000 * len(written)
    for place, status in enumerate(written):
        fs.setTimes(status.getPath(), first + 1000 * place, -1)
    return [str(status.getPath()) for status in written]
