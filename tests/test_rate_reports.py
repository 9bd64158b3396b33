"""Rate reports checked against snapshots rebuilt row by row in Python."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from cardstream.functions.markup import html_quotes
from cardstream.plans import rates as jobs
from tests import rules_by_row as ref


@pytest.fixture(scope="module")
def snapshots(sf001):
    """fetch_id -> (source, snapshot_at, {code: (first_pos, name, buy, transfer, sell)}) or None,
    plus the fetch rows."""
    fetches = pq.read_table(os.path.join(sf001, "rate_xml_fetches.parquet")).to_pylist()
    pages = {r["fetch_id"]: r for r in
             pq.read_table(os.path.join(sf001, "rate_html_pages.parquet")).to_pylist()}
    out = {}
    for f in fetches:
        snap = None
        status = f["http_status"]
        if status is not None and 200 <= status <= 299 and f["body"] is not None:
            try:
                root = ElementTree.fromstring(f["body"].encode("utf-8"))
            except ElementTree.ParseError:
                root = None
            if root is not None:
                cur, pos = {}, 0
                for el in root.findall(".//Exrate"):
                    code = el.get("CurrencyCode")
                    if not code:
                        continue
                    first = cur[code][0] if code in cur else pos
                    cur[code] = (first, el.get("CurrencyName", ""),
                                 ref.clean_rate(el.get("Buy", "0")),
                                 ref.clean_rate(el.get("Transfer", "0")),
                                 ref.clean_rate(el.get("Sell", "0")))
                    pos += 1
                snap = ("API", f["fetched_at"], cur)
        if snap is None:
            page = pages.get(f["fetch_id"])
            if page is not None and page["html"] is not None:
                ok, quotes = html_quotes(page["html"])
                if ok:
                    cur = {}
                    for pos, q in enumerate(quotes):
                        first = cur[q["code"]][0] if q["code"] in cur else pos
                        cur[q["code"]] = (first, None, ref.clean_rate(q["buy_text"]),
                                          ref.clean_rate(q["transfer_text"]),
                                          ref.clean_rate(q["sell_text"]))
                    snap = ("WebScraping", page["rendered_at"], cur)
        out[f["fetch_id"]] = snap
    return out, fetches


def _naive(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo else t


def test_currency_maps(spark, sf001, snapshots):
    snaps, _ = snapshots
    got = {r["fetch_id"]: r for r in jobs.snapshot_currency_maps(spark, sf001).collect()}
    want = {k: v for k, v in snaps.items() if v is not None}
    assert set(got) == set(want)
    for fid, (source, at, cur) in want.items():
        g = got[fid]
        assert g["source"] == source and g["n_currencies"] == len(cur)
        assert g["codes_in_order"] == sorted(cur, key=lambda c: cur[c][0])
        for code, (_, name, buy, transfer, sell) in cur.items():
            q = g["currencies"][code]
            assert (q["name"], q["buy"], q["transfer"], q["sell"]) == (name, buy, transfer, sell)


def test_usd_quote_per_fetch(spark, sf001, snapshots):
    snaps, fetches = snapshots
    got = {r["fetch_id"]: r for r in jobs.usd_quote_per_fetch(spark, sf001).collect()}
    assert len(got) == len(fetches)
    for fid, snap in snaps.items():
        g = got[fid]
        usd = snap[2].get("USD") if snap else None
        if usd is None:
            assert (g["buy"], g["transfer"], g["sell"], g["is_default"]) == (24000.0,) * 3 + (True,)
        else:
            assert (g["buy"], g["transfer"], g["sell"], g["is_default"]) == usd[2:] + (False,)


def _whole(x):
    return f"{int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP)):,}"


def test_rate_board(spark, sf001, snapshots):
    snaps, _ = snapshots
    want = set()
    for fid, snap in snaps.items():
        if snap is None:
            continue
        cur = snap[2]
        for code in sorted(cur, key=lambda c: cur[c][0])[:5]:
            p, _, b, t, s = cur[code]
            want.add((fid, False, p, code, _whole(b), _whole(t), _whole(s)))
        if "USD" in cur:
            p, _, b, t, s = cur["USD"]
            want.add((fid, True, p, "USD", _whole(b), _whole(t), _whole(s)))
        else:
            want.add((fid, True, None, "USD", "24,000", "24,000", "24,000"))
    got = {tuple(r) for r in jobs.rate_board(spark, sf001).collect()}
    assert got == want


def test_fetch_health(spark, sf001, snapshots):
    snaps, fetches = snapshots
    want = {}
    for f in fetches:
        day = f["fetched_at"].date()
        w = want.setdefault(day, [0] * 8)
        s = f["http_status"]
        snap = snaps[f["fetch_id"]]
        w[0] += 1
        w[1] += s is None
        w[2] += s is not None and not 200 <= s <= 299
        w[3] += s is not None and 200 <= s <= 299 and (snap is None or snap[0] != "API")
        w[4] += snap is not None and snap[0] == "API"
        w[5] += snap is not None and snap[0] == "WebScraping"
        w[6] += snap is None
        w[7] += snap is not None and "USD" in snap[2]
    got = {r["fetch_date"]: list(r)[1:] for r in jobs.rate_fetch_health(spark, sf001).collect()}
    assert got == want


def test_daily_ohlc(spark, sf001, snapshots):
    snaps, _ = snapshots
    days = {}
    for fid, snap in snaps.items():
        if snap is None:
            continue
        for code, (_, _, _, t, _) in snap[2].items():
            if code != "" and t > 0:
                days.setdefault((code, snap[1].date()), []).append(((snap[1], fid), t))
    want = {}
    for k, quotes in days.items():
        quotes.sort()
        ts = [t for _, t in quotes]
        want[k] = (quotes[0][1], max(ts), min(ts), quotes[-1][1], len(ts))
    got = {(r["code"], r["rate_date"]): (r["open"], r["high"], r["low"], r["close"], r["n_quotes"])
           for r in jobs.currency_daily_ohlc(spark, sf001).collect()}
    assert got == want


def test_source_runs_partition_the_fetches(spark, sf001, snapshots):
    snaps, fetches = snapshots
    seq = [(f["fetch_id"], snaps[f["fetch_id"]][0] if snaps[f["fetch_id"]] else "none")
           for f in sorted(fetches, key=lambda f: f["fetch_id"])]
    want = []
    for fid, source in seq:
        if want and want[-1][0] == source:
            want[-1][2] = fid
            want[-1][3] += 1
        else:
            want.append([source, fid, fid, 1])
    got = sorted([r["source"], r["first_fetch_id"], r["last_fetch_id"], r["n_attempts"]]
                 for r in jobs.rate_source_runs(spark, sf001).collect())
    assert got == sorted(want)


def test_usd_rate_moves(spark, sf001):
    t = sorted((r for r in jobs.usd_rate_timeline(spark, sf001).collect() if not r["is_default"]),
               key=lambda r: (r["valid_from"], r["fetch_id"]))
    want = {b["fetch_id"]: (a["fetch_id"], a["usd_transfer"], b["usd_transfer"],
                            (b["valid_from"] - a["valid_from"]).total_seconds() / 3600)
            for a, b in zip(t, t[1:])}
    got = {r["fetch_id"]: (r["prev_fetch_id"], r["prev_rate"], r["rate"], r["hours_apart"])
           for r in jobs.usd_rate_moves(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (pf, pr, rate, hours) in want.items():
        g = got[k]
        assert g[:3] == (pf, pr, rate) and abs(g[3] - hours) < 1e-9


@pytest.fixture(scope="module")
def xml_rows(sf001):
    """Every XML quote row, parsed with ElementTree as the rules state."""
    out = []
    for f in pq.read_table(os.path.join(sf001, "rate_xml_fetches.parquet")).to_pylist():
        s = f["http_status"]
        if s is None or not 200 <= s <= 299 or f["body"] is None:
            continue
        try:
            root = ElementTree.fromstring(f["body"].encode("utf-8"))
        except ElementTree.ParseError:
            continue
        pos = 0
        for el in root.findall(".//Exrate"):
            code = el.get("CurrencyCode")
            if not code:
                continue
            texts = [el.get("Buy", "0"), el.get("Transfer", "0"), el.get("Sell", "0")]
            out.append((f["fetch_id"], pos, code, el.get("CurrencyName", ""), *texts,
                        *[ref.clean_rate(t) for t in texts]))
            pos += 1
    return out


def test_xml_quote_rows(spark, sf001, xml_rows):
    got = sorted(tuple(r) for r in jobs.xml_rate_quotes(spark, sf001).collect())
    assert got == sorted(xml_rows)


def test_name_variants(spark, sf001, xml_rows):
    pairs = {}
    for fid, _, code, name, *_ in xml_rows:
        p = pairs.setdefault((code, name), [0, fid, fid])
        p[0] += 1
        p[1], p[2] = min(p[1], fid), max(p[2], fid)
    names = {}
    for code, name in pairs:
        names[code] = names.get(code, 0) + 1
    want = {(c, n): (v[0], v[1], v[2], names[c]) for (c, n), v in pairs.items()}
    got = {(r["code"], r["name"]): (r["n_quotes"], r["first_fetch_id"], r["last_fetch_id"], r["n_names"])
           for r in jobs.currency_name_variants(spark, sf001).collect()}
    assert got == want


def test_spread(spark, sf001, snapshots):
    snaps, _ = snapshots
    days = {}
    for snap in snaps.values():
        if snap is None:
            continue
        for code, (_, _, b, t, s) in snap[2].items():
            if code != "" and b > 0 and t > 0 and s > 0:
                days.setdefault((code, snap[1].date()), []).append((s - b) / t)
    got = {(r["code"], r["rate_date"]): r for r in jobs.currency_spread(spark, sf001).collect()}
    assert set(got) == set(days)
    for k, v in days.items():
        g = got[k]
        assert g["n_quotes"] == len(v)
        assert abs(g["avg_spread"] - sum(v) / len(v)) < 1e-12 and g["max_spread"] == max(v)


def test_xml_html_agreement(spark, sf001, xml_rows):
    xml_last = {}
    for fid, pos, code, _, _, _, _, _, t, _ in sorted(xml_rows, key=lambda r: r[1]):
        xml_last[(fid, code)] = t
    html_last = {}
    for p in pq.read_table(os.path.join(sf001, "rate_html_pages.parquet")).to_pylist():
        ok, quotes = html_quotes(p["html"])
        for q in quotes:
            if q["code"] != "":
                html_last[(p["fetch_id"], q["code"])] = ref.clean_rate(q["transfer_text"])
    want = {k: (xml_last[k], html_last[k]) for k in xml_last if k in html_last}
    got = {(r["fetch_id"], r["code"]): (r["xml_transfer"], r["html_transfer"], r["agree"])
           for r in jobs.xml_html_agreement(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (x, h) in want.items():
        assert got[k] == (x, h, h - x == 0)
