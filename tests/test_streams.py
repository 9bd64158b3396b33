from pyspark.sql import functions as F

from cardstream.plans import landing, reports, streams

ENRICHED_CHECKED = ["User", "Card", "transaction_date", "transaction_time", "transaction_datetime",
                    "transaction_year", "transaction_month", "transaction_day", "transaction_hour",
                    "day_of_week", "Amount", "Amount_USD", "Amount_VND", "exchange_rate",
                    "use_chip", "merchant_name", "merchant_city", "merchant_state", "Zip", "MCC",
                    "is_fraud", "transaction_type"]


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_statistics_stream_equals_batch(spark, odd):
    _same(streams.user_minute_stats_stream(spark, odd), reports.user_minute_stats(spark, odd))


def test_watermarked_event_time_stats_lose_late_rows_only(spark, odd):
    key = ["window_start", "User"]
    stream = streams.event_time_stats_watermark(spark, odd)
    assert stream.groupBy(*key).count().where("count > 1").isEmpty()
    batch = reports.user_event_minute_stats(spark, odd).select(*key, F.col("transaction_count").alias("most"))
    both = stream.join(batch, (stream.User.eqNullSafe(batch.User)) & (stream.window_start == batch.window_start))
    assert both.count() == stream.count() and both.where("transaction_count > most").isEmpty()
    assert both.where("transaction_count = most").count() > 0.5 * batch.count()


def test_stream_sessions_equal_batch_for_cards_without_late_rows(spark, odd):
    def per_card(sessions, name):
        return sessions.groupBy("User", "Card").agg(F.sum("n_txn").alias(name))
    stream, batch = streams.stream_session_windows(spark, odd), reports.user_sessions(spark, odd)
    totals = per_card(stream, "got").join(per_card(batch, "most"), ["User", "Card"])
    assert totals.count() > 0 and totals.where("got > most").isEmpty()
    whole = totals.where("got = most").select("User", "Card").checkpoint()
    assert whole.count() > 0
    columns = ["User", "Card", "session_start", "session_end", "n_txn", "n_merchants"]
    _same(stream.join(whole, ["User", "Card"]).select(columns), batch.join(whole, ["User", "Card"]).select(columns))


def test_stream_producer_equals_batch_producer(spark, odd):
    a = streams.stream_publish_csv_files(spark, odd)
    b = landing.publish_csv_to_topic(spark, odd)
    _same(a.drop("value"), b.drop("value"))
    decoded = a.select(F.from_json(F.col("value").cast("string"), "`Amount` string, record_id long")
                       .alias("v"), "record_id")
    assert decoded.where("v.record_id != record_id").count() == 0


def test_three_sink_consumer_statistics_equal_batch(spark, odd):
    _same(streams.consumer_three_sinks(spark, odd), reports.user_minute_stats(spark, odd))


def test_velocity_alerts_are_batch_bursts_short_of_late_rows(spark):
    import os
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    key = ["partition", "offset"]
    batch = reports.velocity_bursts(spark, sf01).select(*key, F.col("n_in_window").alias("most"))
    both = streams.stream_velocity_alerts(spark, sf01).join(batch, key, "left")
    assert both.count() > 0 and both.where("most is null or n_in_window > most").isEmpty()
