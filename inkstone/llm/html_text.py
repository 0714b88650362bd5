"""Main text of web pages by a graphical model on the tree of elements.

Each element and each run of text is a variable: part of the article or not.
Its own look (tag, names, length, links) gives a local score, and parents and
children influence each other by a small table of scores. Messages pass once up and
once down the tree, which gives exact marginals; runs of text that more likely
than not belong to the article are its blocks. All scores are learned from
labelled example pages.

Tags within a line, such as links and emphasis, don't part a block; white space
in a block becomes one space, and blocks are joined by line ends in page order.
Scripts, styles and other things that browsers don't show are never text. Null
pages count as empty and give an empty text; rows may repeat.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.corpus import map_batches, slices
from inkstone.llm.page_examples import example_page
from inkstone.sources.tables import read_table

EXAMPLE_PAGES, TRAINING_STEPS = 300, 50

#: Elements of a line, which don't part blocks of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that can stand in a head.
IN_HEAD = frozenset({"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"})
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas audio video select datalist textarea".split())
#: What a new element ends if it is still open: same rule for the elements of a line of the table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS_PARAGRAPH = INLINE | {"button", "label", "input", "select", "textarea", "script", "style", "noscript", "template", "svg", "object", "iframe"}
LIMITS = frozenset("table ul ol dl div section article main aside nav header footer form body".split())

TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption label button".split())
TAGS = "body div section article main p h1 h2 h3 h4 ul ol li dl table tr td blockquote pre figure figcaption nav header footer aside form label button".split()
#: Parts of class names, ids and roles that pages use for their sections.
NAMES = (
    "content main article post entry story text body "
    "nav menu breadcrumb header footer copyright sidebar side related share social ad ads advert banner sponsor promo "
    "cookie notice consent alert popup modal newsletter subscribe login comment repl disqus tag"
).split()
_NAME_PARTS = re.compile(r"[A-Za-z][a-z]*")
_WIDTH = len(TAGS) + len(NAMES) + 1
_RUN_WIDTH = 8


class Page(HTMLParser):
    """The tree of a page: for each node its parent, and a tag with names or a run of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.labels = [-1], ["body"], [""], [False]
        self.texts: list[str | None] = [None]
        self.linked = [0]
        self.open = [0]
        self.hidden: list[str] = []
        self.run: list[str] = []
        self.links = self.run_linked = 0
        self.feed(html)
        self.close()
        self._end_run()

    def _add(self, tag: str, names: str, text: str | None, linked: int, label: bool) -> None:
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        self.labels.append(label)

    def _end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self._add("", "", text, self.run_linked, self.labels[self.open[-1]])
        self.run, self.run_linked = [], 0

    def _end_open(self, tags, limits=LIMITS) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self._end_run()
                del self.open[depth:]
                return
            if tag in limits:
                return

    def handle_starttag(self, tag, attrs):
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden.clear()  # its end may be left out, and so may the start of the body
        if self.hidden:
            if tag == self.hidden[-1] or self.hidden == ["head"] and tag not in VOID:
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            if not self.hidden:
                self.hidden.append(tag)
            return
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.run.append(" ")
        if tag == "body" and ("data-main", "1") in attrs:
            self.labels[0] = True
        if tag in INLINE or tag in ("html", "body") or tag in VOID:
            return
        if tag not in KEEPS_PARAGRAPH:
            self._end_open({"p"})
        if tag in ENDS:
            self._end_open(ENDS[tag], LIMITS - {tag})
        self._end_run()
        own = dict(attrs)
        names = " ".join(str(own.get(k) or "") for k in ("class", "id", "role"))
        self._add(tag, names, None, 0, own.get("data-main") == "1")
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self._end_open({tag}, ())

    def handle_data(self, data):
        if not self.hidden:
            self.run.append(data)
            if self.links:
                self.run_linked += len(data.strip())


@functools.lru_cache(maxsize=50_000)
def look(tag: str, names: str) -> tuple[int, ...]:
    """The features of an element: its tag and what its names hint at."""
    parts = {p.lower() for p in _NAME_PARTS.findall(names)}
    hints = [len(TAGS) + i for i, n in enumerate(NAMES) if n in parts or len(n) > 3 and any(p.startswith(n) for p in parts)]
    return (*([TAGS.index(tag)] if tag in TAGS else ()), *hints, _WIDTH - 1)


def features(page: Page) -> np.ndarray:
    """A row for each node: tag and names of elements, then length, links and ending of runs of text."""
    rows = np.zeros((len(page.tags), _WIDTH + _RUN_WIDTH))
    for i, text in enumerate(page.texts):
        if text is None:
            rows[i, list(look(page.tags[i], page.names[i]))] = 1
        else:
            n, share = len(text), min(1.0, page.linked[i] / len(text))
            rows[i, _WIDTH:] = (1, n < 20, n < 80, n > 200, share > 0.3, share > 0.8, text[-1] in ".!?:", "©" in text)
    return rows


def node_kinds(page: Page) -> list[int]:
    """0 for elements that hold others, 1 for elements of text, 2 for runs of text."""
    return [2 if text is not None else int(tag in TEXT_ELEMENTS) for tag, text in zip(page.tags, page.texts)]


class ContentModel:
    """Local scores by feature, and scores of (kind of child, label of parent, label of child)."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def beliefs(self, parents: list[int], kinds: list[int], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By messages up and down the tree: each node's chance to be inside, and each pair's chances together."""
        n, pairs = len(rows), np.exp(self.pairs).tolist()
        # Chances for (outside, inside); a parent comes before its children.
        own = [_normal(1.0, e) for e in np.exp(np.clip(rows @ self.weights, -25, 25)).tolist()]
        up: list[tuple[float, float]] = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            (a, b), (p, q) = own[i], pairs[kinds[i]]
            up[i] = _normal(p[0] * a + p[1] * b, q[0] * a + q[1] * b)
            x, y = own[parents[i]]
            own[parents[i]] = _normal(x * up[i][0], y * up[i][1])
        together = np.zeros((n, 2, 2))
        for i in range(1, n):
            (x, y), (u, v), (a, b), (p, q) = own[parents[i]], up[i], own[i], pairs[kinds[i]]
            x, y = _normal(x / u, y / v)  # what the parent knows without this child
            together[i] = (x * p[0] * a, x * p[1] * b), (y * q[0] * a, y * q[1] * b)
            own[i] = _normal(a * (x * p[0] + y * q[0]), b * (x * p[1] + y * q[1]))
        return np.array(own)[:, 1], together / np.maximum(together.sum((1, 2), keepdims=True), 1e-300)

    def marginals(self, page: Page) -> np.ndarray:
        return self.beliefs(page.parents, node_kinds(page), features(page))[0]

    def text(self, html: str | None) -> str:
        page = Page(html or "")
        if len(page.tags) == 1:
            return ""
        inside = self.marginals(page)
        return "\n".join(t for t, p in zip(page.texts, inside) if t is not None and p > 0.5)


def _normal(a: float, b: float) -> tuple[float, float]:
    total = a + b
    return max(a / total, 1e-12), max(b / total, 1e-12)


def fit(pages: list[str], steps: int = TRAINING_STEPS) -> ContentModel:
    """Scores that make the labels of example pages most likely.

    The gradient is what the labels hold less what the model expects, for
    features and for pairs alike.
    """
    trees = [Page(html) for html in pages]
    given = [(t.parents, node_kinds(t), features(t)) for t in trees]
    labels = [np.array(t.labels, int) for t in trees]
    found = np.zeros(_WIDTH + _RUN_WIDTH), np.zeros((3, 2, 2))
    mean, square = [np.zeros_like(w) for w in found], [np.zeros_like(w) for w in found]
    for step in range(1, steps + 1):
        model = ContentModel(*found)
        grads = [-0.5 * w for w in found]
        for (parents, kinds, rows), own in zip(given, labels):
            inside, together = model.beliefs(parents, kinds, rows)
            grads[0] += rows.T @ (own - inside)
            together = -together[1:]
            together[np.arange(len(own) - 1), own[parents[1:]], own[1:]] += 1
            np.add.at(grads[1], kinds[1:], together)
        for k, g in enumerate(grads):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.95 * square[k] + 0.05 * g**2
            found[k][...] += 0.3 * (1.05 - step / steps) * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.95**step)) + 1e-8)
    return ContentModel(*found)


@functools.lru_cache(maxsize=1)
def trained_model(pages: int = EXAMPLE_PAGES, seed: int = 3) -> ContentModel:
    """The model fitted to a bounded number of example pages; equal for equal arguments."""
    chance = random.Random(seed)
    return fit([example_page(chance) for _ in range(pages)])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page's whole ``html``."""
    model = pages.sparkSession.sparkContext.broadcast(trained_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [model.value.text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return map_batches(pages.select(F.col("page_id").cast("long"), "url", "html"), run, "page_id long, url string, text string")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
