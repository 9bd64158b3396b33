import datetime as dt
import math

import pytest

from cardstream.operators import behaviour
from cardstream.plans import reports


def _session(user, card, rows):
    amounts = [r["Amount_USD"] for r in rows if r["Amount_USD"] is not None]
    return (user, card, rows[0]["transaction_datetime"], rows[-1]["transaction_datetime"],
            len(rows), round(sum(amounts), 6) if amounts else None,
            len({r["merchant_name"] for r in rows if r["merchant_name"] is not None}))


def test_velocity_on_made_up_card(spark):
    # Made-up uses of one card: six within ten minutes, then a lone one.
    base = dt.datetime(2024, 1, 1, 9, 55)
    minutes = [0, 2, 4, 6, 8, 10, 10, 40]
    rows = [(0, i, "7", "1", base + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "partition int, offset long, User string, Card string, "
                                     "transaction_datetime timestamp")
    got = {r["offset"]: r["n_in_window"] for r in behaviour.velocity(df).collect()}
    assert got == {4: 5, 5: 7, 6: 7}


def _rounded(df):
    from pyspark.sql import functions as F
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_small_blocks_give_the_same_results(spark, odd):
    rows = reports._timed_cards(spark, odd)
    five_min = 5 * 60 * 1_000_000
    for fn in (behaviour.running_balance, behaviour.sessions, behaviour.state_hops):
        # Sums may add their terms in another order: compare to six decimals.
        a, b = _rounded(fn(rows)), _rounded(fn(rows, block_us=five_min))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ten_min = 10 * 60 * 1_000_000
    a, b = behaviour.velocity(rows), behaviour.velocity(rows, block_us=ten_min)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
