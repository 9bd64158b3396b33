"""Per-card behaviour in the stream, on transaction time with a watermark:
sessions and velocity bursts.

Both emit updates (a session grows, a burst count rises) that a batch-id
folder sink keeps; the final content is the last version of each session or
alert.  State per card covers only the watermark delay plus the look-back,
so it stays bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardstream.operators import ordered
from cardstream.operators.behaviour import BURST_SECONDS, BURST_SIZE, SESSION_GAP_SECONDS
from cardstream.streaming.monitors import WATERMARK

SESSION_COLUMNS = ["User", "Card", "session_start", "session_end", "n_txn", "total_usd",
                   "n_merchants"]


def _timed_cards(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("User").isNotNull() & F.col("Card").isNotNull()
                          & F.col("transaction_datetime").isNotNull())


#: Cards are dealt out by hash to so many groups.  A group's cards are worked on
#: together, so that a micro-batch costs by its rows and not by its cards.
CARD_GROUPS = 128


def _card_groups(cards: DataFrame) -> GroupedData:
    return cards.withColumn("card_group", F.pmod(F.xxhash64("User", "Card"), F.lit(CARD_GROUPS))).groupBy("card_group")


def _card_numbers(rows: pd.DataFrame) -> np.ndarray:
    return rows.groupby(["User", "Card"], sort=False).ngroup().to_numpy(dtype=np.int64)


SESSION_STATE = ("users array<string>, cards array<string>, starts array<bigint>, ends array<bigint>, "
                 "counts array<bigint>, totals array<double>, merchant_of array<bigint>, merchants array<string>")
SESSION_OUT = ("User string, Card string, session_start timestamp, session_end timestamp, "
               "n_txn bigint, total_usd double, n_merchants bigint")


def _merge_sessions(parts: pd.DataFrame, merchants: pd.DataFrame,
                    gap_us: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Join the parts of sessions (single uses, or sessions so far) that lie
    under ``gap_us`` apart on one card.

    ``merchants`` has a row for each merchant of a part, by the part's place
    (``of``).  The merged sessions come back with their distinct merchants.
    """
    card, start = _card_numbers(parts), parts["start"].to_numpy(dtype=np.int64)
    order = np.lexsort((start, card))
    rows, card, start = parts.iloc[order], card[order], start[order]
    reach = rows["end"].groupby(card).cummax().to_numpy(dtype=np.int64)
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (card[1:] != card[:-1]) | (start[1:] - reach[:-1] >= gap_us)
    number = np.cumsum(first) - 1
    g = rows.groupby(number)
    merged = pd.DataFrame({
        "User": rows["User"].to_numpy()[first], "Card": rows["Card"].to_numpy()[first], "start": start[first],
        "end": g["end"].max(), "n": g["n"].sum(), "total": g["total"].sum(min_count=1), "new": g["new"].any()})
    session_of = np.empty(len(rows), dtype=np.int64)
    session_of[order] = number
    found = pd.DataFrame({"of": session_of[merchants["of"].to_numpy(dtype=np.int64)],
                          "merchant": merchants["merchant"].to_numpy()}).drop_duplicates()
    return merged, found


def _session_fn(gap_us: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        wm = state.getCurrentWatermarkMs() * 1000
        uses = pd.concat(list(batches), ignore_index=True)
        uses = uses[uses["t"] >= wm].reset_index(drop=True)
        if uses.empty and not state.exists:
            return
        parts = pd.DataFrame({"User": uses["User"], "Card": uses["Card"], "start": uses["t"], "end": uses["t"],
                              "n": 1, "total": uses["amount"].astype("float64"), "new": True})
        merchants = pd.DataFrame({"of": uses.index, "merchant": uses["merchant"]}).dropna()
        if state.exists:
            users, cards, starts, ends, counts, totals, merchant_of, names = map(list, state.get)
            held = pd.DataFrame({"User": users, "Card": cards, "start": starts, "end": ends, "n": counts,
                                 "total": np.array(totals, dtype="float64"), "new": False})
            seen = pd.DataFrame({"of": np.array(merchant_of, dtype=np.int64) + len(parts), "merchant": names})
            parts = pd.concat([parts, held], ignore_index=True)
            merchants = pd.concat([merchants, seen], ignore_index=True)
        sessions, merchants = _merge_sessions(parts, merchants, gap_us)
        n_merchants = np.bincount(merchants["of"], minlength=len(sessions))
        out = sessions[sessions["new"]]
        yield pd.DataFrame({
            "User": out["User"], "Card": out["Card"],
            "session_start": pd.to_datetime(out["start"], unit="us", utc=True),
            "session_end": pd.to_datetime(out["end"], unit="us", utc=True),
            "n_txn": out["n"].astype("int64"), "total_usd": out["total"],
            "n_merchants": n_merchants[sessions["new"]].astype("int64")})
        still_open = (sessions["end"] + gap_us > wm).to_numpy()
        if not still_open.any():
            state.remove()  # a timeout must lie after the watermark
            return
        held = sessions[still_open]
        place = np.cumsum(still_open) - 1
        merchants = merchants[still_open[merchants["of"]]]
        state.update((held["User"].tolist(), held["Card"].tolist(), held["start"].tolist(), held["end"].tolist(),
                      held["n"].tolist(), [None if np.isnan(x) else x for x in held["total"].tolist()],
                      place[merchants["of"]].tolist(), merchants["merchant"].tolist()))
        state.setTimeoutTimestamp(int(held["end"].max() + gap_us) // 1000 + 1)
    return fn


def session_updates(enriched: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                    delay: str = WATERMARK) -> DataFrame:
    """Card sessions kept in state while the watermark has not passed their end
    plus the gap; every batch writes the sessions its rows touched (update
    output).  Rows older than the watermark are dropped.  The state holds a
    session's figures and distinct merchants, however many uses it has."""
    t = (_timed_cards(enriched).withWatermark("transaction_datetime", delay)
         .select("User", "Card", "transaction_datetime",
                 F.unix_micros("transaction_datetime").alias("t"),
                 F.col("Amount_USD").alias("amount"), F.col("merchant_name").alias("merchant")))
    return _card_groups(t).applyInPandasWithState(
        _session_fn(gap_seconds * 1_000_000), SESSION_OUT, SESSION_STATE, "update",
        GroupStateTimeout.EventTimeTimeout)


def final_sessions(updates: DataFrame) -> DataFrame:
    """Resolve written session updates to the final sessions.

    A session's later versions supersede earlier ones with the same start;
    when a session grew backwards (an earlier row joined it), the older
    version lies inside the newer one.  Final sessions never overlap, so a
    version contained in an earlier-starting or longer one is dropped.
    """
    key = ["User", "Card", "session_start"]
    last = (updates.groupBy(*key).agg(F.max_by(F.struct(*SESSION_COLUMNS[3:]), "batch_id").alias("v"))
            .select(*key, "v.*"))
    # The furthest end among the card's earlier-starting sessions, per hour
    # of session start with earlier hours carried in.
    b = last.withColumn(ordered.BLOCK, ordered.time_block("session_start"))
    r = ordered.running(b, ["User", "Card"], [F.col("session_start"), F.col("session_end").desc()],
                        F.col("session_end"), "_reach", how="max", inclusive=False)
    return (r.where(F.col("_reach").isNull() | (F.col("session_end") > F.col("_reach")))
            .select(*SESSION_COLUMNS))


VELOCITY_STATE = ("users array<string>, cards array<string>, times array<bigint>, parts array<int>, "
                  "offs array<bigint>")
VELOCITY_OUT = ("partition int, offset bigint, User string, Card string, "
                "transaction_datetime timestamp, n_in_window bigint")


def _velocity_fn(size: int, window_us: int, keep_us: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        wm = state.getCurrentWatermarkMs() * 1000
        uses = pd.concat(list(batches), ignore_index=True)
        uses = uses.loc[uses["t"] >= wm, ["User", "Card", "t", "partition", "offset"]].assign(new=True)
        if state.exists:
            held = pd.DataFrame(dict(zip(["User", "Card", "t", "partition", "offset"], map(list, state.get))))
            uses = pd.concat([held.assign(new=False), uses], ignore_index=True)
        if uses.empty:
            return
        card, t = _card_numbers(uses), uses["t"].to_numpy(dtype=np.int64)
        order = np.lexsort((t, card))
        uses, card, t = uses.iloc[order], card[order], t[order]
        # Card and time as one ascending number, so that a look-back is a range of places.
        times = np.unique(np.concatenate([t, t - window_us]))
        at = card * len(times) + np.searchsorted(times, t)
        first = np.searchsorted(at, card * len(times) + np.searchsorted(times, t - window_us))
        end = np.searchsorted(at, at, side="right")
        arrived = np.concatenate([[0], np.cumsum(uses["new"])])
        hit = (end - first >= size) & (arrived[end] > arrived[first])
        out = uses[hit]
        yield pd.DataFrame({
            "partition": out["partition"].astype("int32"), "offset": out["offset"].astype("int64"),
            "User": out["User"], "Card": out["Card"],
            "transaction_datetime": pd.to_datetime(out["t"], unit="us", utc=True),
            "n_in_window": (end - first)[hit].astype("int64")})
        expiry = (int(t.max()) + keep_us + window_us) // 1000
        if expiry <= state.getCurrentWatermarkMs():
            state.remove()  # no later row can look back this far
        else:
            keep = uses[t >= max(wm, int(t.max()) // 1000 * 1000 - keep_us) - window_us]
            state.update(tuple(keep[x].tolist() for x in ["User", "Card", "t", "partition", "offset"]))
            state.setTimeoutTimestamp(expiry)
    return fn


def velocity_updates(enriched: DataFrame, size: int = BURST_SIZE, seconds: int = BURST_SECONDS,
                     delay_seconds: int = 3600) -> DataFrame:
    """Per card, rows whose ten-minute look-back holds ``size`` or more uses.

    Rows are counted as they arrive and recounted when a later-arriving row
    falls in their look-back, so the last written count of each row is its
    full count over the non-late rows.  Rows older than the watermark are
    dropped.  The state keeps only the last hour plus the look-back.
    """
    t = (_timed_cards(enriched).withWatermark("transaction_datetime", f"{delay_seconds} seconds")
         .select("User", "Card", "partition", "offset", "transaction_datetime",
                 F.unix_micros("transaction_datetime").alias("t")))
    fn = _velocity_fn(size, seconds * 1_000_000, delay_seconds * 1_000_000)
    return _card_groups(t).applyInPandasWithState(
        fn, VELOCITY_OUT, VELOCITY_STATE, "update", GroupStateTimeout.EventTimeTimeout)


def final_velocity(updates: DataFrame) -> DataFrame:
    """The last (largest) count written for every alerted row."""
    return (updates.groupBy("partition", "offset")
            .agg(F.max_by(F.struct("User", "Card", "transaction_datetime", "n_in_window"),
                          "n_in_window").alias("v"))
            .select("partition", "offset", "v.*"))

