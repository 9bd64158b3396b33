import math
import os
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from cardstream.functions.markup import html_quotes, xml_quotes
from cardstream.plans import rates as rate_jobs
from tests import rules_by_row as ref

# Made-up rate documents for the parser tests.
XML_DOC = """<?xml version="1.0" encoding="utf-8"?>
<Rates>
  <Exrate CurrencyCode="EUR" CurrencyName="EURO" Buy="-" Transfer="26,410.25"/>
  <!-- a comment -->
  <Group><Exrate CurrencyCode="USD" CurrencyName="US DOLLAR " Buy="24,470.00" Transfer="24,500.00" Sell="24,840.00"/></Group>
  <Exrate CurrencyCode="" Buy="1"/>
  <Exrate Buy="1"/>
</Rates>"""

HTML_DOC = """<html><body>
<table><tbody><tr><td>decoy</td><td>a</td><td>b</td><td>c</td><td>d</td></tr></tbody></table>
<div class="box table-responsive"><table><thead><tr><th>x</th></tr></thead><tbody>
  <tr><td> <b>USD</b> </td><td>US DOLLAR</td><td>24,470.00</td><td>24,500.00</td><td>24,840.00</td></tr>
  <tr><td colspan="5">too few cells, skipped</td></tr>
  <tr><td>
    EUR&nbsp;</td><td>Euro</td><td>-</td><td>26 410</td><td>n/a</td></tr>
  <tr><td></td><td>x</td><td>1</td><td>2</td><td>3</td></tr>
</tbody></table></div></body></html>"""


def test_xml_quotes_any_depth_and_defaults():
    ok, quotes = xml_quotes(XML_DOC)
    assert ok
    assert [q["code"] for q in quotes] == ["EUR", "USD"]
    assert quotes[0]["sell_text"] == "0" and quotes[0]["buy_text"] == "-"
    assert quotes[1]["name"] == "US DOLLAR "


def test_xml_malformed_and_empty():
    assert xml_quotes(XML_DOC[:200]) == (False, [])
    assert xml_quotes(None) == (False, [])
    assert xml_quotes("<RateSheet></RateSheet>") == (True, [])


def test_html_picks_responsive_body_and_strips_cells():
    ok, quotes = html_quotes(HTML_DOC)
    assert ok
    assert [q["code"] for q in quotes] == ["USD", "EUR", ""]
    assert quotes[1]["transfer_text"] == "26 410"
    assert quotes[0]["name"] is None


def test_html_without_tbody_and_plain_tbody():
    assert html_quotes("<html><body><p>maintenance</p></body></html>") == (False, [])
    page = "<table><tbody><tr><td>JPY</td><td>Yen</td><td>1</td><td>2</td><td>3</td></tr></tbody></table>"
    ok, quotes = html_quotes(page)
    assert ok and quotes[0]["code"] == "JPY"


@pytest.mark.parametrize("text,value", [
    ("25,110.50", 25110.5), ("25 110", 25110.0), ("25.110,50", 25.1105), ("-5", -5.0),
    ("-", 0.0), ("", 0.0), ("n/a", 0.0), ("5d", 0.0), (None, 0.0), ("nan", 0.0), ("1_000", 0.0),
    ("1e3", 1000.0),
])
def test_clean_rate(spark, text, value):
    from pyspark.sql import functions as F
    from cardstream.functions.values import clean_rate
    got = spark.createDataFrame([(text,)], "t string").select(clean_rate(F.col("t"))).first()[0]
    assert got == value


def _python_snapshots(data_dir):
    """Snapshot per fetch, built row by row the way the rules state."""
    fetches = pq.read_table(os.path.join(data_dir, "rate_xml_fetches.parquet")).to_pylist()
    pages = {r["fetch_id"]: r for r in
             pq.read_table(os.path.join(data_dir, "rate_html_pages.parquet")).to_pylist()}
    snaps = {}
    for f in fetches:
        snap = None
        status = f["http_status"]
        if status is not None and 200 <= status <= 299 and f["body"] is not None:
            try:
                root = ElementTree.fromstring(f["body"].encode("utf-8"))
            except ElementTree.ParseError:
                root = None
            if root is not None:
                cur = {}
                for el in root.findall(".//Exrate"):
                    code = el.get("CurrencyCode")
                    if not code:
                        continue
                    cur[code] = ref.clean_rate(el.get("Transfer", "0"))
                snap = ("API", f["fetched_at"], cur)
        if snap is None:
            page = pages.get(f["fetch_id"])
            if page is not None and page["html"] is not None:
                ok, quotes = html_quotes(page["html"])
                if ok:
                    cur = {}
                    for q in quotes:
                        cur[q["code"]] = ref.clean_rate(q["transfer_text"])
                    snap = ("WebScraping", page["rendered_at"], cur)
        snaps[f["fetch_id"]] = snap
    return snaps


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_timeline_matches_row_by_row_rules(spark, request, which):
    data_dir = request.getfixturevalue(which)
    snaps = _python_snapshots(data_dir)
    rows = []
    for fid, s in snaps.items():
        if s is None:
            continue
        rate = s[2].get("USD")
        rows.append((fid, s[1], 24000.0 if rate is None else rate, rate is None))
    want = {r[0]: r for r in ref.timeline(rows)}
    got = {r["fetch_id"]: r for r in
           rate_jobs.usd_rate_timeline(spark, data_dir).collect()}
    assert set(got) == set(want)
    for fid, (_, start, end, rate, dflt) in want.items():
        g = got[fid]
        assert g["valid_from"].replace(tzinfo=ref.UTC) == start
        assert g["valid_to"].replace(tzinfo=ref.UTC) == end
        assert g["usd_transfer"] == rate and g["is_default"] == dflt
    sources = {r["fetch_id"]: r["source"] for r in
               rate_jobs.usd_quote_per_fetch(spark, data_dir).collect()}
    assert sources == {k: (v[0] if v else None) for k, v in snaps.items()}


def test_snapshot_quotes_keep_first_position_last_values(spark, sf001):
    q = rate_jobs.build_rate_snapshots(spark, sf001)
    dup = q.where("code = 'USD' and source = 'API'").collect()
    snaps = _python_snapshots(sf001)
    for r in dup[:500]:
        assert r["transfer"] == snaps[r["fetch_id"]][2]["USD"]
    assert q.groupBy("fetch_id", "code").count().where("count > 1").count() == 0


def test_rate_board_formats_whole_numbers(spark, sf001):
    board = rate_jobs.rate_board(spark, sf001)
    per = board.where("not is_usd").groupBy("fetch_id").count()
    assert per.agg({"count": "max"}).first()[0] <= 5
    usd = board.where("is_usd").collect()
    assert all(r["code"] == "USD" for r in usd)
    assert all("." not in r["transfer_text"] for r in usd)
    default = board.where("is_usd and pos is null").select("transfer_text").distinct().collect()
    assert [r[0] for r in default] in ([], ["24,000"])


def test_rate_gaps_cover_complement(spark, sf001):
    t = [r for r in rate_jobs.usd_rate_timeline(spark, sf001).collect()
         if r["valid_to"] > r["valid_from"]]
    t.sort(key=lambda r: r["valid_from"])
    want = []
    reach = t[0]["valid_to"]
    for r in t[1:]:
        if r["valid_from"] > reach:
            want.append((reach, r["valid_from"]))
        reach = max(reach, r["valid_to"])
    got = sorted((r["gap_start"], r["gap_end"]) for r in rate_jobs.rate_gaps(spark, sf001).collect())
    assert got == want


def test_hourly_rate_uses_interval_at_hour_start(spark, sf001):
    t = rate_jobs.usd_rate_timeline(spark, sf001).collect()
    look = ref.RateLookup([(r["fetch_id"], r["valid_from"], r["valid_to"], r["usd_transfer"],
                            r["is_default"]) for r in t])
    for r in rate_jobs.hourly_usd_rate(spark, sf001).collect():
        assert math.isclose(r["rate"], look.rate(r["hour_start"]))
