"""Grouped reports over enriched rows, checked with pandas on the same rows."""

import math

import pandas as pd
import pytest

from cardstream.plans import inputs, reports


@pytest.fixture(scope="module")
def rows(spark, odd):
    return inputs.enriched(spark, odd).toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_top_users_by_spend(spark, odd, rows):
    r = rows[rows.User.notna() & rows.Amount_VND.notna()]
    g = r.groupby("User").agg(total_vnd=("Amount_VND", "sum"), n_txn=("Amount_VND", "size"))
    g = g.reset_index().sort_values(["total_vnd", "User"], ascending=[False, True]).head(100)
    got = reports.top_users_by_spend(spark, odd).orderBy("rank").collect()
    assert [x["User"] for x in got] == list(g.User)
    assert all(_close(x["total_vnd"], y) for x, y in zip(got, g.total_vnd))


def test_refund_summary(spark, odd, rows):
    r = rows[rows.Amount_USD.notna()]
    got = {x["User"]: x for x in reports.refund_summary(spark, odd).collect()}
    for user, g in r.groupby(r.User.fillna("\0")):
        x = got[None if user == "\0" else user]
        pos, neg = g.Amount_USD[g.Amount_USD > 0], g.Amount_USD[g.Amount_USD < 0]
        assert x["n_purchases"] == len(pos) and x["n_refunds"] == len(neg)
        assert _close(x["purchase_usd"], float(pos.sum())) and _close(x["refund_usd"], float(-neg.sum()))
        ratio = None if pos.sum() == 0 else float(-neg.sum() / pos.sum())
        assert _close(x["refund_ratio"], ratio)
    assert len(got) == r.User.fillna("\0").nunique()


def test_monthly_rank(spark, odd, rows):
    r = rows[rows.User.notna() & rows.transaction_datetime.notna() & rows.Amount_USD.notna()]
    g = r.groupby(["transaction_year", "transaction_month", "User"]).Amount_USD.sum().reset_index()
    g["rank"] = g.groupby(["transaction_year", "transaction_month"]).Amount_USD.rank(
        method="min", ascending=False)
    got = {(x["transaction_year"], x["transaction_month"], x["User"]): x
           for x in reports.monthly_user_rank(spark, odd).collect()}
    assert len(got) == len(g)
    for _, w in g.iterrows():
        x = got[(w.transaction_year, w.transaction_month, w.User)]
        assert x["spend_rank"] == int(w["rank"]) and _close(x["total_usd"], w.Amount_USD)


def test_daily_type_mix_and_bands_cover_every_row(spark, odd, rows):
    mix = reports.daily_type_mix(spark, odd).collect()
    assert sum(x["n_txn"] for x in mix) == len(rows)
    assert sum(x["n_null_amount"] for x in mix) == int(rows.Amount_USD.isna().sum())
    bands = reports.fraud_amount_bands(spark, odd).collect()
    assert sum(x["n_txn"] for x in bands) == len(rows)
    fraud = sum(x["n_txn"] for x in bands if x["is_fraud"])
    assert fraud == int((rows.is_fraud == "Yes").sum())


def test_merchant_hourly_cards(spark, odd, rows):
    r = rows[rows.merchant_name.notna() & rows.transaction_datetime.notna()].copy()
    r["hour"] = pd.to_datetime(r.transaction_datetime).dt.floor("h")
    r["card"] = list(zip(r.User, r.Card))
    r.loc[r.User.isna() | r.Card.isna(), "card"] = None
    g = r.groupby(["merchant_name", "hour"]).agg(n_cards=("card", "nunique"), n_txn=("card", "size"))
    got = {(x["merchant_name"], pd.Timestamp(x["hour_start"])): (x["n_cards"], x["n_txn"])
           for x in reports.merchant_hourly_cards(spark, odd).collect()}
    assert got == {k: (v.n_cards, v.n_txn) for k, v in g.iterrows()}
