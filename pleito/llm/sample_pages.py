"""Invented web pages of many layouts, whose main text is known: what a block labeller learns from."""

from __future__ import annotations

import numpy as np

_SYLLABLES = "an be ca de er fi go ha in jo ka le ma no or pe qui ra so te un va we xi yo za é ü ñ ß".split()

#: (opening tag, its inner parts, phrases) of what surrounds a page's main text.
_AROUND = {
    "menu": (["nav", "div class=menu", "div id=navbar", "ul class='nav navbar'", "div role=navigation", "div class=breadcrumb"],
             "li", ["Home", "About", "Contact", "Log in", "Search"]),
    "header": (["header", "div class=header", "div id=masthead", "div class='site header'", "div class=banner"],
               "p", ["Welcome", "Menu", "Subscribe now"]),
    "footer": (["footer", "div class=footer", "div id=footer", "div role=contentinfo", "section class='site footer'"],
               "p", ["© 2024", "All rights reserved", "Privacy policy", "Terms of use"]),
    "sidebar": (["aside", "div class=sidebar", "div id=sidebar", "aside class=widget", "div class='related links'", "section class=related"],
                "li", ["Related articles", "Most read", "Popular", "Tags"]),
    "notice": (["div class=cookie", "div class='cookie notice'", "div id=consent", "div class=notice", "div role=alert", "div class=popup", "div class='gdpr banner'", "div class='cookie bar'", "div class=modal", "section class=notice", "p class=notice"],
               "p", ["We use cookies", "Accept all", "This site uses cookies to improve your visit"]),
    "advert": (["div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div id='ad banner'", "aside class=ad", "div class=sponsored", "div class=promo", "section class=ads", "p class=ad"],
               "", ["Advertisement", "Sponsored", "Buy now"]),
    "form": (["form", "form class=newsletter", "div class=newsletter", "form id=search", "div class=signup"],
             "p", ["Your email", "Send", "Subscribe to our newsletter"]),
    "comments": (["div class=comments", "section id=comments", "div id=disqus", "section class='comments area'", "ol class='comment list'", "div class=comment", "div class=replies", "section class='reader comments'", "div class=discussion", "div class=responses"],
                 "p", ["Reply", "3 comments", "Leave a comment", "says:"]),
    "share": (["div class=share", "div class='social share'", "ul class=social"], "li", ["Share", "Tweet", "Print"]),
}

_CONTAINERS = ["article", "article", "article", "main", "article class=post", "div class=content", "div id=content",
               "div class='article body'", "div class='post content'", "main id=main", "div role=main", "section class=entry",
               "div class=story", "div class='text'"]


def _tag(opening: str, inner: str) -> str:
    return f"<{opening}>{inner}</{opening.split()[0]}>"


def sample_page(random: np.random.Generator) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks."""
    pick = lambda given: given[random.integers(len(given))]
    word = lambda: "".join(pick(_SYLLABLES) for _ in range(random.integers(1, 5)))
    main: set[str] = set()

    def prose(most: int) -> str:
        # A number keeps every block's text apart from all others.
        n = int(most ** random.random())
        return " ".join([word().capitalize(), *(word() for _ in range(n)), str(random.integers(10**9))]) + "."

    def around(kind: str) -> str:
        openings, part, phrases = _AROUND[kind]
        texts = [pick(phrases) if random.random() < 0.5 else prose(60 if kind in ("comments", "advert", "notice") else 8)
                 for _ in range(1 if not part else random.integers(1, 7))]
        linked = random.random() < (0.9 if part == "li" else 0.2)
        texts = [f"<a href='/{word()}'>{t}</a>" if linked else t for t in texts]
        if part == "p" and random.random() < 0.3:
            part = "div"
        inner = "".join(_tag(part, t) if part else t for t in texts)
        return _tag(pick(openings), _tag("ul", inner) if part == "li" and random.random() < 0.7 else inner)

    def body_block() -> str:
        text = prose(120)
        main.add(text)
        form = random.random()
        if form < 0.68:
            return f"<p>{text}" + ("</p>" if random.random() < 0.9 else "")
        if form < 0.74:
            return f"<p><b>{text}<br>"
        if form < 0.82:
            return _tag(pick(["h2", "h3"]), text)
        if form < 0.90:
            items = [prose(15) for _ in range(random.integers(1, 5))]
            main.update(items)
            return _tag(pick(["ul", "ol"]), "".join(_tag("li", t) for t in [text, *items]))
        return _tag(pick(["blockquote", "pre", "div", "figcaption"]), text) if form < 0.97 else _tag(
            "table", _tag("tr", _tag("td", text)))

    title = prose(12)
    body = []
    if random.random() < 0.9:
        main.add(title)
        body.append(_tag("h1", title))
    body += [body_block() for _ in range(int(25 ** random.random()))]
    inside = [k for k in ("advert", "share", "comments", "sidebar", "form", "notice") if random.random() < 0.15]
    for kind in inside:
        body.insert(len(body) if kind == "comments" else random.integers(1, len(body) + 1), around(kind))
    article = _tag(pick(_CONTAINERS), "".join(body))
    if random.random() < 0.3:
        article = _tag(pick(["div class=wrapper", "div id=page", "div class=container", "section"]), article)
    before = [around(k) for k in ("notice", "header", "menu", "advert", "sidebar", "form") if random.random() < 0.45]
    after = [around(k) for k in ("share", "comments", "advert", "sidebar", "form", "footer", "notice") if random.random() < 0.45]
    head = _tag("head", _tag("title", f"{word()} {random.integers(10**9)}") + "<style>p{margin:0}</style>")
    return f"<!DOCTYPE html><html>{head}<body>{''.join(before)}{article}{''.join(after)}</body></html>", main
