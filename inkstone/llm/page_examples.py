"""Labelled example pages, made up from common layouts.

Each page is built from parts in random order and nesting. ``data-main`` says
for an element whether its text belongs to the article; only training reads it.
"""

from __future__ import annotations

import random

MAIN_WRAPPERS = (
    "article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'div class="entry-content"',
    'section class="story"', 'div class="article-text"', 'td class="text"', "div",
)
#: Parts around and inside articles that aren't article text: element, what it holds.
OTHER_PARTS = (
    ("nav", "links"), ('ul class="menu"', "links"), ('div class="breadcrumbs"', "links"), ("header", "short"), ('div id="header"', "short"),
    ("footer", "short"), ('div class="footer"', "links"), ('div class="copyright"', "short"), ("aside", "text"), ('div class="sidebar"', "text"),
    ('div class="related"', "links"), ('div class="ad"', "text"), ('div class="advert banner"', "text"), ('div class="sponsored"', "text"), ('div class="cookie-notice"', "text"),
    ('div role="alert" class="notice"', "text"), ('div class="share social"', "links"), ("form", "form"), ('div class="newsletter subscribe"', "form"),
    ('section class="comments"', "comments"), ('div id="comments"', "comments"), ('div class="popup modal"', "text"), ('div class="promo"', "short"),
    ('ol class="comment-list"', "comments"), ('div class="login"', "form"), ('div class="tags"', "links"), ('div id="disqus_thread" class="replies"', "comments"),
)


def _words(chance: random.Random, least: int, most: int) -> str:
    words = ["".join(chance.choices("etaoinshrdlu", k=chance.randint(1, 9))) for _ in range(chance.randint(least, most))]
    return " ".join(words).capitalize() + chance.choice(".....!?")


def _element(opening: str, inner: str, main: bool) -> str:
    return f'<{opening} data-main="{int(main)}">{inner}</{opening.split()[0]}>'


def _other(chance: random.Random) -> str:
    opening, kind = chance.choice(OTHER_PARTS)
    paragraph = lambda least, most: _element("p", _words(chance, least, most), False)
    link = lambda: f'<a href="/{chance.random()}">{_words(chance, 1, 4)}</a>'
    listed = lambda: "".join(_element("li", link(), False) for _ in range(chance.randint(2, 8)))
    inner = {
        "links": lambda: listed() if opening.startswith(("ul", "ol")) else chance.choice((lambda: _element("ul", listed(), False), lambda: " | ".join(link() for _ in range(4))))(),
        "short": lambda: chance.choice((_words(chance, 2, 12), "&copy; 2020 " + _words(chance, 1, 6), paragraph(2, 8))),
        "text": lambda: chance.choice((_words(chance, 4, 40), paragraph(4, 60), _element("h3", _words(chance, 1, 4), False) + paragraph(5, 50))),
        "form": lambda: _element("label", _words(chance, 1, 3), False) + "<input>" + _element("button", _words(chance, 1, 2), False),
        "comments": lambda: "".join(_element(chance.choice(("div", "li", "article", 'div class="comment"')), paragraph(5, 60) * chance.randint(1, 2), False) for _ in range(chance.randint(1, 5))),
    }[kind]()
    return _element(opening, inner, False)


def _article(chance: random.Random, wrapped: bool) -> str:
    text = lambda opening, least, most: _element(opening, _words(chance, least, most), True)
    parts = [text("h1", 2, 12)] if chance.random() < 0.8 else []
    for _ in range(chance.randint(1, 9)):
        parts.append(chance.choices((
            lambda: text("p", 1, 120),
            lambda: text(chance.choice(("h2", "h3", "h4")), 1, 8),
            lambda: _element(chance.choice(("ul", "ol")), "".join(text("li", 2, 25) for _ in range(chance.randint(2, 6))), True),
            lambda: text("blockquote", 5, 50),
            lambda: text("pre", 3, 30),
            lambda: _element("p", f"{_words(chance, 5, 40)} <a href='/x'>{_words(chance, 1, 5)}</a> {_words(chance, 3, 30)}", True),
            lambda: _element("figure", "<img>" + text("figcaption", 3, 15), True),
            lambda: _element("table", _element("tr", text("td", 1, 5) * 3, True) * 2, True),
            lambda: _words(chance, 10, 80),
            lambda: _other(chance),
        ), (12, 2, 2, 1, 1, 3, 1, 1, 1, 1.5))[0]())
    inner = "".join(parts)
    if chance.random() < 0.3:
        inner = _element(chance.choice(("div", "section", 'div class="text"')), inner, True)
    return _element(chance.choice(MAIN_WRAPPERS), inner, True) if wrapped else inner


def example_page(chance: random.Random) -> str:
    """One made-up page; without an element around the article, the page's body counts as part of it."""
    wrapped = chance.random() < 0.85
    before = "".join(_other(chance) for _ in range(chance.randint(0, 4)))
    after = "".join(_other(chance) for _ in range(chance.randint(0, 5)))
    body = before + _article(chance, wrapped) + after
    if wrapped and chance.random() < 0.4:
        body = _element(chance.choice(("div", 'div class="page"', 'div id="wrapper"')), body, False)
    return f'<html><head><title>{_words(chance, 1, 6)}</title></head><body data-main="{int(not wrapped)}">{body}</body></html>'
