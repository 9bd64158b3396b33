import math

import pytest
from pyspark.sql import functions as F

from cardstream.operators import dedupe
from cardstream.operators import models as features
from cardstream.operators.decode import decode_messages
from cardstream.operators.sketches import distinct_sketch
from cardstream.plans import inputs, models, sketches


@pytest.fixture(scope="module")
def enriched_rows(spark, sf001):
    return inputs.enriched(spark, sf001).collect()


def test_fraud_model_held_out_auc(spark, sf001):
    r = {x["split"]: x for x in models.fraud_classifier_train(spark, sf001).collect()}
    assert r["test"]["auc"] >= 0.70
    assert r["train"]["n_rows"] > r["test"]["n_rows"] > 0


def test_decoded_first_deliveries_equal_decoded_messages(spark, odd):
    topic = inputs.messages(spark, odd)
    got = dedupe.dedupe_decoded(topic)
    want = decode_messages(dedupe.dedupe_messages(topic)).select(got.columns)
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_features_carry_only_what_the_model_needs(spark, small):
    rows = inputs.enriched(spark, small).where("transaction_datetime is not null")
    feats = features.features(rows)
    assert feats.columns == ["partition", "offset", "transaction_datetime", *features.NUMERIC, *features.CATEGORICAL]
    assert feats.count() == rows.count()


def test_scores_are_probabilities_for_every_timed_row(spark, sf001, enriched_rows):
    s = models.fraud_scoring(spark, sf001)
    timed = sum(1 for r in enriched_rows if r["transaction_datetime"] is not None)
    assert s.count() == timed
    assert s.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0


def test_segments_are_a_kmeans_fixed_point(spark, sf001):
    rows = models.user_spend_segments(spark, sf001).collect()
    assert {r["segment"] for r in rows} == set(range(5))
    pts = {r["User"]: (r["z1"], r["z2"], r["z3"]) for r in rows}
    seg = {r["User"]: r["segment"] for r in rows}
    centres = {}
    for s in range(5):
        members = [pts[u] for u in pts if seg[u] == s]
        centres[s] = tuple(sum(p[i] for p in members) / len(members) for i in range(3))
    for u, p in pts.items():
        d = {s: sum((p[i] - c[i]) ** 2 for i in range(3)) for s, c in centres.items()}
        assert math.sqrt(d[seg[u]]) <= math.sqrt(min(d.values())) + 1e-9


def test_distinct_estimates_within_bounds(spark, sf001, enriched_rows):
    exact = {}
    for r in enriched_rows:
        if r["User"] is not None:
            exact.setdefault(r["User"], set())
            if r["merchant_name"] is not None:
                exact[r["User"]].add(r["merchant_name"])
    got = {r["User"]: r["est_merchants"] for r in
           sketches.approx_distinct_merchants_per_user(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = sum(1 for u in exact if abs(got[u] - len(exact[u])) <= max(1, 0.1 * len(exact[u])))
    assert close >= 0.95 * len(exact)
    assert all(abs(got[u] - len(exact[u])) <= max(2, 0.25 * len(exact[u])) for u in exact)


def test_sketches_of_few_texts_are_small_and_count_empty_ones(spark):
    rows = spark.range(3000).selectExpr("id % 1000 as k", "case id div 1000 when 0 then '' when 1 then 'a' end as text")
    sketch = distinct_sketch(F.col("text"))
    got = rows.groupBy("k").agg(F.hll_sketch_estimate(sketch).alias("n"), F.length(sketch).alias("size"))
    assert got.where("n = 2 and size < 100").count() == 1000
    assert rows.where("text is null").agg(F.hll_sketch_estimate(sketch)).first()[0] == 0


def test_quantiles_within_rank_error(spark, sf001, enriched_rows):
    by_mcc = {}
    for r in enriched_rows:
        if r["Amount_USD"] is not None:
            by_mcc.setdefault(r["MCC"], []).append(r["Amount_USD"])
    for r in sketches.approx_amount_quantiles_by_mcc(spark, sf001).collect():
        values = by_mcc[r["MCC"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(x < v for x in values) <= math.ceil(q * n) + 0.01 * n
            assert sum(x <= v for x in values) >= math.ceil(q * n) - 0.01 * n


def test_heavy_hitters_within_bounds(spark, sf001, enriched_rows):
    counts = {}
    for r in enriched_rows:
        if r["merchant_name"] is not None:
            counts[r["merchant_name"]] = counts.get(r["merchant_name"], 0) + 1
    n = sum(counts.values())
    got = {r["merchant_name"]: r["est_count"] for r in sketches.approx_top_merchants(spark, sf001).collect()}
    assert all(m in got for m, c in counts.items() if c >= 0.01 * n)
    assert all(counts[m] >= 0.005 * n for m in got)
    assert all(abs(got[m] - counts[m]) <= 0.005 * n for m in got)


def test_sample_is_seeded_and_keeps_all_fraud(spark, sf001, enriched_rows):
    a = sketches.stratified_transaction_sample(spark, sf001)
    b = sketches.stratified_transaction_sample(spark, sf001)
    assert a.exceptAll(b).count() == 0
    fraud = sum(1 for r in enriched_rows if r["transaction_type"] == "FRAUD")
    assert a.where("transaction_type = 'FRAUD'").count() == fraud
    for t in ("LOW_VALUE", "MEDIUM_VALUE", "HIGH_VALUE"):
        m = sum(1 for r in enriched_rows if r["transaction_type"] == t)
        k = a.where(F.col("transaction_type") == t).count()
        assert abs(k - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1


def test_daily_users_and_cards_within_bounds(spark, sf001, enriched_rows):
    users, cards, n = {}, {}, {}
    for r in enriched_rows:
        if r["transaction_datetime"] is None:
            continue
        d = r["transaction_datetime"].date()
        n[d] = n.get(d, 0) + 1
        if r["User"] is not None:
            users.setdefault(d, set()).add(r["User"])
            if r["Card"] is not None:
                cards.setdefault(d, set()).add((r["User"], r["Card"]))
    got = {r["event_date"]: r for r in sketches.approx_distinct_users_per_day(spark, sf001).collect()}
    assert set(got) == set(n)

    def ok(est, exact):
        return abs(est - exact) <= (1 if exact < 20 else 0.05 * exact)
    for d in n:
        assert got[d]["n_txn"] == n[d]
        assert ok(got[d]["est_users"], len(users.get(d, ())))
        assert ok(got[d]["est_cards"], len(cards.get(d, ())))
