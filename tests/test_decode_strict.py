"""Golden payloads: what counts as one JSON object.  All made up for the test."""

import pytest
from pyspark.sql import functions as F

from cardstream.operators import decode, sketches

PAYLOADS = [
    (b'{"User":"1"}', None, "1"), (b' {"User":7} ', None, "7"), (b'{}', "no_fields", None),
    (b'{"User":"1"} x', "not_json", None), (b'{"User":"1"},{"User":"2"}', "not_json", None),
    (b'{"User":"1"}{"User":"2"}', "not_json", None), (b"{'User':'1'}", "not_json", None),
    (b'{"User":"\xff"}', "not_json", None), (b'{"User":"1"', "not_json", None), (b"", "not_json", None),
    (b"[]", "not_object", None), (b'[{"User":"1"}]', "not_object", None), (b"7", "not_object", None),
    (None, "null_value", None), (b'{"User":"1","User":"2"}', None, "2"), (b'{"a":1,"a":2}', "no_fields", None),
    (b"null", "not_object", None), (b'"{x"', "not_object", None), (b'{"User":"1"},', "not_json", None),
]


@pytest.mark.parametrize("payload, status, user", PAYLOADS)
def test_one_rule_for_decoding_identity_and_quarantine(spark, payload, status, user):
    value = F.col("value")
    row = spark.createDataFrame([(payload,)], "value binary").select(
        decode.payload_status(value), decode.decode_fields(value)["User"], decode.is_object(value)).first()
    assert tuple(row) == (status, user, status in (None, "no_fields"))


def test_heavy_hitters_miss_no_key_at_the_share(spark):
    # One key just over 1 % among keys that wear its counter down.
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 99 == 0, "common").otherwise(F.col("id").cast("string")).alias("key")).coalesce(1)
    found = {r["key"] for r in sketches.heavy_hitters(rows, "key", 0.01).collect()}
    assert "common" in found
