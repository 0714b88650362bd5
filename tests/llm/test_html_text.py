"""Main text: exact marginals, held-out pages, and pages whose text is plain to see."""

from __future__ import annotations

import itertools
import os
import random
import re
from html import unescape

import numpy as np
import pytest

from inkstone.llm.html_text import Page, extract_text, features, main_text, node_kinds, trained_model
from inkstone.llm.page_examples import example_page

# Made-up pages and what they say.
CASES = [
    (None, ""), ("", ""), ("   ", ""), ("<p>", ""), ("<nav><a href=/>Home</a></nav>", ""),
    ("<nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>A  title</h1><p>One &amp; <b>two</b>,\n three.<p>Next &eacute;</article><footer>&copy; us</footer>", "A title\nOne & two, three.\nNext é"),
    ("<div class=sidebar><p>See our other long articles about many things here.</p></div><main><p>A long enough paragraph of the story.</p><script>var x='<p>no</p>'</script><div class=ad>Buy this now.</div><p>The end comes here.</p></main><section id=comments><p>I think that this is great, thanks a lot.</p></section>", "A long enough paragraph of the story.\nThe end comes here."),
]


@pytest.mark.parametrize("html, text", CASES)
def test_plain_cases(html, text):
    assert trained_model().text(html) == text


def test_marginals_are_exact():
    model = trained_model()
    page = Page("<div><p>One two three.</p><nav>x</nav></div><p>More text</p>")
    local, n = features(page) @ model.weights, len(page.tags)
    weight = np.zeros(2)
    inside = np.zeros(n)
    for labels in itertools.product((0, 1), repeat=n):
        p = np.exp(np.dot(local, labels))
        for i in range(1, n):
            p *= np.exp(model.pairs[node_kinds(page)[i], labels[page.parents[i]], labels[i]])
        weight[0] += p
        inside += p * np.array(labels)
    assert np.allclose(model.marginals(page), inside / weight[0], atol=1e-6)


def test_held_out_pages():
    chance, right, total = random.Random(77), 0, 0
    for _ in range(200):
        page = Page(example_page(chance))
        inside = trained_model().marginals(page) > 0.5
        for i, text in enumerate(page.texts):
            if text is not None:
                right, total = right + len(text) * (inside[i] == page.labels[i]), total + len(text)
    assert right / total > 0.95


def test_articles_of_the_pages_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in main_text(spark, folder).collect():
        article = re.search(r"(?s)<article>(.*)</article>", pages[row.page_id])[1]
        blocks = re.split(r"</?(?:p|h1)\b[^>]*>", re.sub("<br>", " ", article))
        blocks = [" ".join(unescape(re.sub(r"</?b>", "", b)).split()) for b in blocks]
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (None, "u", "<p>" * 3000 + "deep", "y")], "page_id long, url string, html string, text string")
    assert extract_text(table).count() == 3
    assert extract_text(table.limit(0)).count() == 0


def test_heads_end_where_the_body_starts(spark):
    head = "<html><head><meta charset=utf-8><title>A <b> title</title><style>p {}</style><noscript><link></noscript>"
    article = "<article><h1>News</h1><p>The first words of this article are here.</p><p>More words follow them in a second one.</p></article>"
    pages = [head + "</head><body>" + article, head + article, head + "<body>" + article, head + "</head>" + article]
    found = extract_text(spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()
    assert len(found) == 4 and {r.text for r in found} == {found[0].text} and "first words" in found[0].text and "title" not in found[0].text
