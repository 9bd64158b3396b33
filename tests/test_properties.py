"""Plan checks and round-trip properties."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardstream.operators.decode import decode_messages
from cardstream.plans import landing
from cardstream.schemas import CSV_CELLS, CSV_TO_FIELD, decoded_name
from cardstream.streaming.producer import kafka_sink_options
from cardstream.streaming.sources import kafka_source_options


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_kafka_options():
    src = kafka_source_options("b:9092", "card_txn", max_offsets_per_trigger=1000)
    assert src["startingOffsets"] == "earliest" and src["failOnDataLoss"] == "false"
    assert src["kafka.session.timeout.ms"] == "30000" and src["maxOffsetsPerTrigger"] == "1000"
    sink = kafka_sink_options("b:9092", "card_txn")
    assert sink["kafka.acks"] == "all" and sink["topic"] == "card_txn"


# Made-up cell text for the round trip: any Unicode, quotes, commas, blanks.
cell = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(*[cell] * len(CSV_CELLS)), min_size=1, max_size=8))
def test_encode_then_decode_returns_every_cell(spark, lines):
    data = [("f.csv", i + 2, i, *cells) for i, cells in enumerate(lines)]
    schema = "src_file string, line_no long, record_id long, " + ", ".join(
        f"{c} string" for c in CSV_CELLS)
    msgs = landing.to_messages(spark.createDataFrame(data, schema))
    env = msgs.select("key", "value", F.lit(0).alias("partition"),
                      F.col("line_no").alias("offset"), F.current_timestamp().alias("timestamp"))
    got = {r["offset"]: r for r in decode_messages(env).collect()}
    keys = {r["line_no"]: r["key"] for r in msgs.collect()}
    for src, line, rid, *cells in data:
        g = got[line]
        for c, v in zip(CSV_CELLS, cells):
            assert g[decoded_name(CSV_TO_FIELD[c])] == ("" if v is None else v)
        assert g["record_id"] == str(rid)
        user = cells[0]
        if not user:
            assert keys[line] is None
        else:
            key = keys[line].decode("utf-8")
            assert key.startswith('"') and json.loads(key) == user
