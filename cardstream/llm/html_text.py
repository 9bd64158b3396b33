"""Main text of web pages by a recurrent block labeller.

A page is read as its sequence of leaf blocks, the stretches of text between
block-level tags.  A bidirectional LSTM sees each block's tag path and words
as hashed vectors and decides, knowing all blocks before and after it, which
belong to the article.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tags within running text; every other tag begins a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby"
                   " rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset(("script", "style", "template", "noscript", "svg"))
#: Elements that end where the next one of the same kind begins.
CLOSING = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
           "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

#: Names of elements, classes and ids that say what a part of a page is for.
#: They label the training pages only.
ARTICLE = frozenset("article main content post entry story body-text".split())
OTHER = frozenset("nav menu header footer aside sidebar form button select head title ad ads advert advertisement "
                  "banner promo sponsor cookie consent notice alert popup modal dialog comment comments reply "
                  "discussion respond related share social newsletter subscribe breadcrumb breadcrumbs copyright "
                  "login search pagination".split())

#: Classes that begin so say what a part has, not what it is.
STATES = frozenset("has no not is with without show hide open closed".split())

PATH_DIMS, WORD_DIMS = 128, 16
DIMS, HIDDEN_UNITS = PATH_DIMS + WORD_DIMS + 4, 16

#: Pages of the table whose texts and layouts the labeller is trained with.
SAMPLE_PAGES = 200
EPOCHS, BATCH = 16, 32

#: Blocks, padding included, that are labelled at once; one longer page is labelled alone.
BLOCKS_AT_ONCE = 1 << 15

Block = tuple[tuple[str, ...], str, float]


class _Blocks(HTMLParser):
    """Collects (elements, text, share of linked text) of a page's blocks.
    An element is its names, which are its tag and the words of its class, id
    and role, and for forms a number that tells them apart."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], int]] = []
        self.found: list[tuple[list[tuple[str, tuple[str, ...], int]], str, float]] = []
        self.text: list[str] = []
        self.linked = self.links = self.hidden = self.forms = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((list(self.open), text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if closes := CLOSING.get(tag):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in closes:
                    del self.open[i:]
                    break
                if self.open[i][0] in ("ul", "ol", "table", "dl", "select", "div", "article", "section"):
                    break
        if tag in VOID:
            return
        self.hidden += tag in HIDDEN
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        words = [own for name in named.split() if (own := re.findall(r"[a-z]+", name)) and own[0] not in STATES]
        self.forms += tag == "form"
        self.open.append((tag, (tag, *(w for own in words for w in own)), self.forms if tag == "form" else 0))

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.hidden -= sum(t in HIDDEN for t, *_ in self.open[i:])
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page: names along the tag path, text, share of links.

    Some sites wrap the whole page in a form.  One that holds over half of the
    text, paragraphs or an article among it, is no form to fill in, and its names
    don't count.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    held, prose = Counter(), set()
    for elements, text, _ in parser.found:
        own = {form for _, _, form in elements if form}
        held.update(dict.fromkeys(own, len(text)))
        if own and any(tag in ("p", "article", "main") for tag, *_ in elements):
            prose |= own
    total = sum(len(text) for _, text, _ in parser.found)
    around = {form for form in prose if 2 * held[form] > total}
    return [(tuple(name for _, names, form in elements if form not in around for name in names), text, linked)
            for elements, text, linked in parser.found]


def vectors(page: list[Block]) -> np.ndarray:
    """One row for each block: its path's and its words' names, counted in
    hashed places, and its length, link share, sentence ends and place."""
    out = np.zeros((len(page), DIMS), "f4")
    of_path: dict[tuple[str, ...], np.ndarray] = {}
    for i, (path, text, linked) in enumerate(page):
        if path not in of_path:
            names = np.array([zlib.crc32(name.encode()) for name in path], "i8") % PATH_DIMS
            of_path[path] = np.bincount(names, minlength=PATH_DIMS).clip(max=1)
        out[i, :PATH_DIMS] = of_path[path]
        words = text.lower().encode("utf-8", "replace").split()
        places = np.fromiter(map(zlib.crc32, words), "i8", len(words)) % WORD_DIMS
        out[i, PATH_DIMS:-4] = np.bincount(places, minlength=WORD_DIMS) / max(1, len(words))
        out[i, -4:] = np.log1p(len(text)) / 8, linked, min(1, text.count(".") / 4), (i + 1) / len(page)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 0):
        random, h = np.random.default_rng(seed), HIDDEN_UNITS
        self.weights = {"out": random.normal(0, 0.1, 2 * h).astype("f4"), "bias": np.zeros(1, "f4")}
        for way in "fb":
            self.weights |= {f"x{way}": random.normal(0, DIMS ** -0.5, (DIMS, 4 * h)).astype("f4"),
                             f"h{way}": random.normal(0, h ** -0.5, (h, 4 * h)).astype("f4"),
                             f"b{way}": np.repeat(np.array([0, 1, 0, 0], "f4"), h)}

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
        """States after each block, over (block, page, dims); ``trace`` keeps
        what training needs.  Gates: input, forget, output, candidate."""
        n = HIDDEN_UNITS
        inputs = x @ self.weights[f"x{way}"] + self.weights[f"b{way}"]
        h = c = np.zeros((x.shape[1], n), "f4")
        states = np.empty((*x.shape[:2], n), "f4")
        for t in range(len(x)):
            z = inputs[t] + h @ self.weights[f"h{way}"]
            gates, g = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            before, c = c, (f * c + i * g) * mask[t]
            squashed = np.tanh(c)
            if trace is not None:
                trace.append((h, before, i, f, o, g, squashed))
            h = o * squashed * mask[t]
            states[t] = h
        return states

    def _learn(self, way: str, x: np.ndarray, mask: np.ndarray, trace: list, error: np.ndarray,
               gradient: dict[str, np.ndarray]) -> None:
        """Back-propagation through time of the states' ``error``."""
        n = HIDDEN_UNITS
        dz = np.zeros((*x.shape[:2], 4 * n), "f4")
        dh = dc = np.zeros((x.shape[1], n), "f4")
        recurrent = np.zeros_like(self.weights[f"h{way}"])
        for t in range(len(x) - 1, -1, -1):
            h, before, i, f, o, g, squashed = trace[t]
            dh = (dh + error[t]) * mask[t]
            dc = (dc + dh * o * (1 - squashed ** 2)) * mask[t]
            dz[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                    dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], 1)
            recurrent += h.T @ dz[t]
            dh, dc = dz[t] @ self.weights[f"h{way}"].T, dc * f
        gradient[f"x{way}"] = np.einsum("tbd,tbg->dg", x, dz, optimize=True)
        gradient[f"h{way}"], gradient[f"b{way}"] = recurrent, dz.sum((0, 1))

    def scores(self, x: np.ndarray, mask: np.ndarray, traces: dict[str, list] | None = None):
        traces = traces or {}
        states = np.concatenate([self._read("f", x, mask, traces.get("f")),
                                 self._read("b", x[::-1], mask[::-1], traces.get("b"))[::-1]], 2)
        return states, states @ self.weights["out"] + self.weights["bias"]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = 0.01) -> None:
        """Adam on the logistic loss; labels are 1, 0, or -1 for unknown."""
        random = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(pages))
            for at in range(0, len(order), BATCH):
                own = [pages[i] for i in order[at:at + BATCH]]
                x, mask = padded([v for v, _ in own])
                label = np.full(mask.shape[:2], -1.0, "f4")
                for i, (_, y) in enumerate(own):
                    label[:len(y), i] = y
                traces: dict[str, list] = {"f": [], "b": []}
                states, score = self.scores(x, mask, traces)
                error = np.where(label < 0, 0, _sigmoid(score) - label) / max(1, (label >= 0).sum())
                spread = error[..., None] * self.weights["out"]
                gradient = {"out": np.einsum("tb,tbh->h", error, states), "bias": error.sum(keepdims=True)[0]}
                self._learn("f", x, mask, traces["f"], spread[..., :HIDDEN_UNITS], gradient)
                self._learn("b", x[::-1], mask[::-1], traces["b"], spread[::-1, :, HIDDEN_UNITS:], gradient)
                step += 1
                for k, g in gradient.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)

    def texts(self, pages: list[str | None]) -> list[str]:
        """Main text of each page: its article blocks, one a line."""
        parsed = [blocks(p) for p in pages]
        out = [""] * len(pages)
        order = sorted((i for i, p in enumerate(parsed) if p), key=lambda i: len(parsed[i]))
        while order:
            # The longest page comes last, so those before it need no more room than it.
            own = order[-max(1, min(BATCH, BLOCKS_AT_ONCE // len(parsed[order[-1]]))):]
            del order[-len(own):]
            _, score = self.scores(*padded([vectors(parsed[i]) for i in own]))
            for column, i in enumerate(own):
                out[i] = "\n".join(b[1] for b, s in zip(parsed[i], score[:, column]) if s > 0)
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (block, page, dims), and a mask of the blocks that exist."""
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), DIMS), "f4"), np.zeros((longest, len(pages), 1), "f4")
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, 1
    return x, mask


def label(path: tuple[str, ...]) -> int:
    """1 or 0 where a path's names say that a block is of the article or not,
    else -1."""
    names = set(path)
    return 0 if names & OTHER else 1 if names & ARTICLE else -1


def training_pages(examples: list[str | None], count: int = 800) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labelled pages: the examples as they are, and arrangements of their
    blocks in layouts that name other parts, such as comments or forms in
    and around the article, which itself may lie in elements without a name.  Texts change places between parts, so that the
    labeller learns from structure rather than from wording."""
    pages = [b for html in examples if (b := blocks(html))]
    for page in pages:
        yield vectors(page), np.array([label(path) for path, _, _ in page])
    random = np.random.default_rng(2)
    texts = sorted({text for page in pages for _, text, _ in page}) or ["Some text.", "More of it, and longer. So."]
    draw = lambda: texts[random.integers(len(texts))]
    around = sorted(OTHER - {"head", "title"})
    for _ in range(count):
        root = ("html", "body", *([("div",), ("div", "wrapper"), ()][random.integers(3)]))
        inner = (*root, *[("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "post"),
                          ("section", "div", "entry"), ("div",), ("div", "div")][random.integers(8)])

        def other(base: tuple[str, ...]) -> list[Block]:
            name = around[random.integers(len(around))]
            part = (*base, name) if random.random() < 0.4 else (*base, ("div", "section")[random.integers(2)], name)
            tail = [(), ("p",), ("ul", "li"), ("div",), ("h3",)][random.integers(5)]
            return [((*part, *tail), draw(), float(tail == ("ul", "li"))) for _ in range(random.integers(1, 6))]
        page: list[Block] = [(("html", "head", "title"), draw(), 0.0)]
        article: set[int] = set()
        for _ in range(random.integers(0, 4)):
            page += other(root)
        article.add(len(page))
        page.append(((*inner, "h1"), draw(), 0.0))
        for _ in range(random.integers(1, 12)):
            tail = [("p",), ("p",), ("p",), ("h2",), ("ul", "li"), ("blockquote", "p"), ("table", "tr", "td"),
                    ("pre",), ()][random.integers(9)]
            article.add(len(page))
            page.append(((*inner, *tail), draw(), 0.0))
            if random.random() < 0.12:
                page += other(inner)
        for _ in range(random.integers(0, 4)):
            page += other(inner if random.random() < 0.5 else root)
        yield vectors(page), np.array([i in article for i in range(len(page))], int)


def main_text(html: Column | str, pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Column:
    """The main text of a column of web pages: article blocks in page order,
    one a line, with white space inside a block as one blank.

    ``pages`` has the column ``html`` by name and gives up to
    ``sample_pages`` pages to train the labeller on; all pages are then read
    in whole, very long ones one at a time.  A null or empty page, or one without
    an article, has an empty text.
    """
    column = F.col(html) if isinstance(html, str) else html
    labeller = BlockLabeller()
    labeller.fit(list(training_pages([row[0] for row in pages.select(column).take(sample_pages)])))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([t for at in range(0, len(batch), 256)
                             for t in labeller.texts(batch.iloc[at:at + 256].tolist())], dtype=object)
    return extract(column)
