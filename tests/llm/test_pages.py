"""Web-page operators: an exact round trip through archives, and held-out
accuracy of the block labeller.  Pages are made up for the test."""

import numpy as np

from cardstream.llm import html_text, warc
from cardstream.session import new_run_dir

PAGE = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li>'
        '</ul></nav><div class="cookie-notice"><p>We use cookies.</p></div><article><h1>Title &amp; more</h1>'
        '<p><b>First\n  words.<br><p>Second&nbsp;part.</p><section class="comments"><p>I disagree.</p></section>'
        '</article><form><label>Mail</label></form><footer>&copy; someone</footer>')


def test_archives_round_trip(spark):
    rows = [(1, "http://a/x y\r\n", PAGE), (2, "http://b/", PAGE), (3, None, None), (4, "u", ""), (5, "u", "é" * 9000),
            (6, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"), (None, "u", "no id"), (None, "u", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = new_run_dir(spark, "warc_test") + "/archives"
    warc.write_archives(pages, path, segment_bytes=700)
    read = warc.read_archives(spark, path).collect()
    assert len(read) == len(rows) and all(r.intact for r in read)
    html = {i: (h or "").encode() for i, _, h in rows[:6]}
    for r in read:
        if r.page_id is None:
            continue
        own = html[r.page_id]
        same = max(i for i, h in html.items() if h == own)
        assert (r.payload_bytes, r.payload_digest) == (len(own), warc.payload_digest(own))
        assert (r.record_type, r.refers_to) == (("response", None) if same == r.page_id else ("revisit", same))
        assert r.payload == (own if same == r.page_id else None)
    assert warc.unchunked(warc.chunked(b"x" * 20000)) == b"x" * 20000


def test_labeller_on_held_out_pages(spark):
    labeller = html_text.BlockLabeller()
    labeller.fit(list(html_text.training_pages([PAGE] * 5)))
    held_out = list(html_text.training_pages([PAGE.replace("words", "others")], 900))[801:]
    right = total = 0
    for vectors, labels in held_out:
        known = labels >= 0
        score = labeller.scores(*html_text.padded([vectors]))[1][:, 0]
        right, total = right + int(((score > 0) == labels)[known].sum()), total + int(np.sum(known))
    assert right > 0.97 * total


def test_main_text(spark):
    rows = [(1, PAGE, "t"), (2, None, "t"), (3, "", "t"), (4, "<p>", "t"), (5, PAGE * 40, "t")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r[0]: r[1] for r in pages.select("page_id", html_text.main_text("html", pages)).collect()}
    assert got[1] == "Title & more\nFirst words.\nSecond part."
    assert got[2] == got[3] == got[4] == "" and got[5].count("Second part.") >= 1
    empty = spark.createDataFrame([], "html string")
    assert empty.select(html_text.main_text("html", empty)).count() == 0


def test_articles_are_whole_in_other_layouts():
    # Made-up pages: wrapped in a form, with a class about comments, without any names, and one that is a form.
    article = "<h1>Head line</h1><p>One two three. Four.</p><p>More words here.</p><p>And the last ones.</p>"
    around = '<div class="menu"><a href="/">Home</a></div>{}<div class="footer">(c) someone</div>'
    layouts = [f'<form id="form1">{around.format(f"<article>{article}</article>")}</form>',
               around.format(f'<article class="post has-comments">{article}</article>'),
               around.format(f"<div><div>{article}</div></div>"), around.format(f"<div>{article}</div>")]
    labeller = html_text.BlockLabeller()
    labeller.fit(list(html_text.training_pages([PAGE] * 5)))
    assert labeller.texts(layouts) == ["Head line\nOne two three. Four.\nMore words here.\nAnd the last ones."] * 4
    assert labeller.texts(["<form><label>Mail</label><button>Send it</button></form>"]) == [""]


def test_long_pages_are_labelled_alone(monkeypatch):
    labeller = html_text.BlockLabeller()
    labeller.fit(list(html_text.training_pages([PAGE] * 5, 200)))
    pages = [PAGE * n for n in (1, 30, 2, 9)] + [None]
    whole = labeller.texts(pages)
    monkeypatch.setattr(html_text, "BLOCKS_AT_ONCE", 50)
    assert labeller.texts(pages) == whole
