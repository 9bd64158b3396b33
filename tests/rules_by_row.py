"""Plain-Python versions of the rules, row by row, to check the Spark jobs.

They follow the written rules directly (dictionaries, sorting, bisect) and
share no code with the library beyond the document parsers' outputs.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json
import re

FIELDS = ["User", "Card", "Year", "Month", "Day", "Time", "Amount", "Use Chip",
          "Merchant Name", "Merchant City", "Merchant State", "Zip", "MCC", "Errors?",
          "Is Fraud?", "processing_timestamp", "record_id"]
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
UTC = dt.timezone.utc


def decode(value: bytes | None) -> dict | None:
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, str):
            out[f] = v
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        else:
            out[f] = json.dumps(v)
    return out


def parse_usd(amount):
    if amount is None:
        return None
    s = amount.replace("$", "").strip()
    return float(s) if NUMBER.fullmatch(s) else None


def clean_rate(text):
    if text is None:
        return 0.0
    s = text.replace(",", "").replace(" ", "").strip()
    return float(s) if NUMBER.fullmatch(s) else 0.0


def event_time(y, m, d, t):
    if None in (y, m, d, t):
        return None
    if not (re.fullmatch(r"\d{4}", y) and re.fullmatch(r"\d{1,2}", m)
            and re.fullmatch(r"\d{1,2}", d) and re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d", t)):
        return None
    try:
        return dt.datetime(int(y), int(m), int(d), int(t[:2]), int(t[3:]), tzinfo=UTC)
    except ValueError:
        return None


def classify(is_fraud, usd):
    if is_fraud == "Yes":
        return "FRAUD"
    if usd is not None and usd > 500:
        return "HIGH_VALUE"
    if usd is not None and usd > 100:
        return "MEDIUM_VALUE"
    return "LOW_VALUE"


def timeline(snapshots):
    """snapshots: list of (fetch_id, snapshot_at, usd_transfer, is_default)."""
    usable = sorted((s for s in snapshots if s[2] != 0.0), key=lambda s: (s[1], s[0]))
    out = []
    hour = dt.timedelta(hours=1)
    for i, (fid, at, rate, dflt) in enumerate(usable):
        end = at + hour
        if i + 1 < len(usable):
            end = min(end, usable[i + 1][1])
        out.append((fid, at, end, rate, dflt))
    return out


class RateLookup:
    def __init__(self, intervals):
        live = sorted((i for i in intervals if i[2] > i[1]), key=lambda i: i[1])
        self.starts = [i[1] for i in live]
        self.live = live

    def find(self, t):
        if t is None:
            return None
        k = bisect.bisect_right(self.starts, t) - 1
        if k >= 0 and self.live[k][1] <= t < self.live[k][2]:
            return self.live[k]
        return None

    def rate(self, t):
        hit = self.find(t)
        return 24000.0 if hit is None else hit[3]
