"""Word-set near-duplicates, ranked search and spelling variants against
brute-force versions, on small made-up tables with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardstream.llm import lexical, minhash, spelling, words
from cardstream.llm.frames import Scratch

SCHEMA = "doc_id long, text string, keys string, node int, rank string, root int"
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    """Invented prose with copies, near copies of two bases, and odd texts."""
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices(["Ka", "lo", "mi", "É", "st", "un", "ra"], k=rng.randint(2, 4))) for _ in range(120)]
    texts = [None, "", " \n\t ", "one", "One", "two words", "two  words", "!!! ###", "a a a a a a a", "x" * 3000, "é É"]
    bases = [rng.choices(vocabulary, k=n) for n in (80, 80, 12, 5000)]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(40)]
    for base in bases:
        for changes in (0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 8):
            own = list(base)
            for at in rng.sample(range(len(own)), changes):
                own[at] = f"new{rng.randrange(99)}"
            texts.append("\n".join(own))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "k", 1, "r", 2) for i, t in enumerate(made_up_texts())]
    rows += [(None, rows[60][1], "k", 1, "r", 2), (None, "no id here at all", "k", 1, "r", 2), (7, rows[7][1], "k", 1, "r", 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_long_texts_are_split_in_pieces(monkeypatch):
    text = " ".join(made_up_texts()[-1].split()).encode()
    whole = list(words.words(text, words.BY_SPACE))
    monkeypatch.setattr(words, "PIECE", 100)
    parts = list(words.words(text, words.BY_SPACE))
    assert len(whole) == 1 < len(parts) and sum(parts, []) == whole[0] == text.decode().translate(LOW).encode().split()


@pytest.mark.parametrize("block", [minhash.BLOCK_SETS, 3])
def test_similar_documents_equal_brute_force(docs, empty, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)  # also with every bucket treated as a hot one
    assert minhash.near_duplicates(empty).count() == 0
    rows = docs.collect()
    sets = []
    for r in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOW))
        sets.append({tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r.doc_id for r, own in zip(rows, group) if own == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, len(s), first[g], r.doc_id == first[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, minhash.near_duplicates(docs).collect())) == want
    assert len(set(group)) < len(rows) - 20


def test_signatures_that_differ_in_few_places_share_a_key():
    rng = np.random.default_rng(1)
    signs = rng.integers(0, 1 << 16, (200, minhash.CHUNKS * minhash.PLACES), "u8")
    other = signs.copy()
    for row in other:
        row[rng.choice(len(row), 2 * minhash.CHUNKS - 1, replace=False)] ^= np.uint64(1)
    assert (minhash.index_keys(signs) == minhash.index_keys(other)).any(1).all()
    assert not (minhash.index_keys(signs[:100]) == minhash.index_keys(signs[100:])).any()


@pytest.mark.parametrize("postings, few", [(lexical.SEGMENT_POSTINGS, 0), (500, 40), (1, lexical.FEW_POSTINGS)])
def test_ranked_search_equals_scoring_every_document(spark, docs, empty, monkeypatch, postings, few):
    monkeypatch.setattr(lexical, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(lexical, "FEW_POSTINGS", few)
    monkeypatch.setattr(lexical, "ROWS_AT_ONCE", 16)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 4)
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    texts = made_up_texts()
    asked = [(1, texts[20]), (2, texts[60]), (3, None), (4, "..."), (5, "nowhere"), (6, "one One two"), (None, texts[25])]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    rows = [(r.doc_id, Counter(term.findall((r.text or "").translate(LOW)))) for r in docs.collect()]
    sizes = [own.total() for _, own in rows]
    documents, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(w for _, own in rows for w in own)
    want = []
    for item_id, text in asked:
        scores = []
        for (doc_id, own), n in zip(rows, sizes):
            score = sum(times * math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1)))
                        * (10**9 * own[w] // (1000 * own[w] + 12 * (75 + 25 * n * documents // total)))
                        for w, times in Counter(term.findall((text or "").translate(LOW))).items() if own[w])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        want += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(str, map(tuple, lexical.top_documents(queries, docs, 5).collect()))) == sorted(map(str, want))
    assert lexical.top_documents(queries, empty).count() == lexical.top_documents(queries.limit(0), docs).count() == 0


def apart_by_one(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("window", [spelling.WINDOW, 1])
def test_spelling_variants_equal_brute_force(spark, empty, monkeypatch, window):
    monkeypatch.setattr(spelling, "WINDOW", window)
    rng = random.Random(2)
    base = ["aabbaab", "colour", "àéîõüß", "abcdefghij", "z" * 400, "short"]
    counts = Counter({"longeran": 700, "longeram": 130, "longerem": 20})
    for word in base:
        counts[word] += 700
        for _ in range(12):
            at = rng.randrange(len(word))
            near = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abz") + word[at:],
                               word[:at] + rng.choice("abz") + word[at + 1:]])
            counts[near] += rng.choice([2, 5, 20, 130])
    texts = [((w.upper() if w.isascii() else w) + ", ") * n for w, n in counts.items()] + [None, "", "1 2 3"]
    rows = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if v != w and apart_by_one(v, w)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    got = spelling.spelling_variants(rows).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert any(v in form for v in form.values())  # some words lead to their root through another
    assert spelling.spelling_variants(empty).count() == 0


def test_hot_states_are_cut_into_smaller_windows(spark):
    rng = random.Random(5)
    vocabulary = sorted({"".join(rng.choices("ab", k=rng.randint(6, 8))) for _ in range(300)})
    rows = spark.createDataFrame([(w, 9) for w in vocabulary], "word string, n long")
    want = {(a, b, 9) for a in vocabulary for b in vocabulary if a != b and apart_by_one(a, b)}
    for size in (spelling.GROUP_WORDS, 3):
        with Scratch(spark) as scratch:
            got = [tuple(r) for r in spelling.near_words(rows, scratch, size).collect()]
        assert len(got) == len(want) and set(got) == want
