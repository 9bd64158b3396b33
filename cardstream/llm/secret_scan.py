"""Secret scan: patterns of known kinds, and random-looking strings found by
their Shannon entropy."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Named patterns with the group whose length counts and its least length.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

#: An assignment needs one of these; texts without them skip the slow pattern.
KEYWORDS = ("passw", "secret", "token", "api")

#: Strings that may be random keys: a maximal run of key characters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20

#: Bits per character that a 20-character window must reach, by the smallest
#: class holding the candidate.  Random windows average about 3.4 bits in
#: hexadecimal, 3.7 in letters of one case and 4.0 in the largest classes.
#: Digits alone are numbers and never count.  Words and names reach the entropy
#: of random letters, so classes of mostly letters have a second limit: how many
#: of a window's 19 pairs may be in :data:`WORD_PAIRS`.
LIMITS = ((re.compile(r"[0-9]+"), math.inf, None), (re.compile(r"[0-9a-fA-F]+"), 3.2, None),
          (re.compile(r"[a-z]+|[A-Z]+"), 3.3, 8), (re.compile(r"[A-Za-z]+"), 3.5, 8),
          (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.5, 8), (re.compile(r"[A-Za-z0-9]+"), 3.8, None),
          (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.85, None))

#: The 150 most frequent letter pairs of words in prose and program names.
#: Words have most of their pairs here, random letters under a quarter.
WORD_PAIRS = frozenset((
    "ab ac ad ae ai al am an ap ar as at au be bl ca ce ch ci co ct da de di do ds dt ea ec ed ee ei el "
    "em en eo ep er es et eu ex fi fo ga ge ha he hh hi hn ho hs ht ia ic id ie ig il im in io is it ke "
    "la le li ll lo ly ma me mi mo mp na nb nc nd ne ng nh ni nl nn no nr ns nt oc od of oi ol om on op "
    "or os ot ou pa pe pl po pr pt qu ra re ri rn ro rr rs rt sa sc se sh si so sp ss st su ta te th ti "
    "to tr ts tt ty ue ul un ur us ut ux va ve vi wh xe yp "
).split())

#: Well-formed strings that look random but are not secret.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    re.compile(r"(sha(1|256|384|512)|md5)[-=_].*"),                      # named digests
    re.compile(r"([A-Za-z]+[-_/=+])*[A-Za-z]+[-_/=+]?[0-9]{0,8}"),       # words, paths, dated names
    re.compile(r"[-_=+/0-9]*"),                                          # numbers and rules
)

Span = tuple[int, int, int]

_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def entropy_spans(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of candidate strings whose sliding windows are all at or over
    the limits of the string's character class.

    The window's entropy is log2(w) - sum(c log2 c) / w over its character
    counts c; moving it by one changes two counts, so each step is constant
    work.  Overlapping windows join into one stretch.
    """
    for match in CANDIDATE.finditer(text):
        s = match.group()
        limit, most_pairs = next(limits for kind, *limits in LIMITS if kind.fullmatch(s))
        if limit == math.inf or most_pairs is None and any(p.fullmatch(s) for p in ALLOWED):
            continue
        pairs = None  # how many word pairs begin before each place
        if most_pairs is not None:
            low = s.lower()
            pairs = list(accumulate((low[i:i + 2] in WORD_PAIRS for i in range(len(s) - 1)), initial=0))
        most = (math.log2(WINDOW) - limit) * WINDOW
        counts = Counter(s[:WINDOW])
        total = sum(_PLOGP[c] for c in counts.values())
        begin = end = -1
        for at in range(len(s) - WINDOW + 1):
            if at:
                old, new = s[at - 1], s[at + WINDOW - 1]
                total += _PLOGP[counts[old] - 1] - _PLOGP[counts[old]]
                counts[old] -= 1
                total += _PLOGP[counts[new] + 1] - _PLOGP[counts[new]]
                counts[new] += 1
            if total <= most + 1e-9 and (pairs is None or pairs[at + WINDOW - 1] - pairs[at] <= most_pairs):
                if at > end:
                    if begin >= 0:
                        yield match.start() + begin, match.start() + end
                    begin = at
                end = at + WINDOW
        if begin >= 0:
            yield match.start() + begin, match.start() + end


def find_secrets(text: str | None) -> list[Span]:
    """(start, kind, end) of every secret by position; ``kind`` indexes
    :data:`KINDS`.  Entropy spans are added where no pattern matched."""
    if not text:
        return []
    found: list[Span] = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += ((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        found += ((m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20)
    found += ((m.start(), 2, m.end()) for m in HEX.finditer(text))
    found.sort()
    starts, furthest = [s for s, _, _ in found], list(accumulate((e for _, _, e in found), max, initial=0))
    for start, end in entropy_spans(text):
        if furthest[bisect_left(starts, end)] <= start:  # no match that begins before the end reaches the start
            found.append((start, 3, end))
    return sorted(found)


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                        T.StructField("end", T.IntegerType())])))
def _scan(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t)])


def secret_spans(text: Column | str) -> Column:
    """Secrets of a text column as an array of (kind, start, end), by start
    and then by kind as in :data:`KINDS`; offsets are code points and the end
    is exclusive.  A null or empty text has an empty array."""
    return _scan(F.col(text) if isinstance(text, str) else text)
