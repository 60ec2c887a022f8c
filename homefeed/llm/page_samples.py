"""Made-up web pages with a label for every block, to teach the block labeller.

No page is copied from anywhere: words are random syllables, and layouts are drawn from the elements and
class words that web pages commonly give to their parts. Some parts get class words that mean nothing, so
that the labeller also learns from order, neighbours and the look of the text.
"""

from __future__ import annotations

import numpy as np

# Elements and class words that each part of a page goes by.
PARTS = {
    "menu": (("nav", "ul", "div"), ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "tabs", "links")),
    "header": (("header", "div"), ("header", "masthead", "top", "topbar", "banner", "logo", "brand", "site-header")),
    "footer": (("footer", "div"), ("footer", "bottom", "copyright", "legal", "site-footer", "colophon")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "aside", "widget", "related", "trending", "popular", "recommended", "more")),
    "notice": (("div", "section", "aside"), ("cookie", "consent", "notice", "gdpr", "alert", "privacy", "popup", "modal", "paywall", "newsletter")),
    "advert": (("div", "aside", "section", "ins"), ("ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "banner-ad")),
    "form": (("form",), ("form", "search", "login", "signup", "subscribe", "contact", "newsletter")),
    "comments": (("div", "section", "ol"), ("comments", "comment", "replies", "reply", "discussion", "responses", "disqus", "reader-comments")),
}
ARTICLE = (("article", "main", "div", "section"), ("article", "content", "post", "entry", "story", "body", "main", "text", "entry-content", "post-body", "article-body"))
_SYLLABLES = "an ba ce de el fi go hu in ja ke lo mi na or pe qu ri so ta un ve wi xa yo zu ä é ñ ст 文".split()


class PageMaker:
    """Draws pages from a seed. A page is its HTML and the label of each block: 1 for main text."""

    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)
        sizes = self.rng.integers(1, 5, 5_000)
        self.vocabulary = ["".join(_SYLLABLES[i] for i in self.rng.integers(0, len(_SYLLABLES), n)) for n in sizes]

    def pick(self, options: tuple[str, ...]) -> str:
        """One of the options."""
        return options[self.rng.integers(len(options))]

    def words(self, least: int, most: int) -> str:
        """Some made-up words."""
        chosen = self.rng.integers(0, len(self.vocabulary), self.rng.integers(least, most + 1))
        return " ".join([self.vocabulary[i] for i in chosen.tolist()])

    def sentences(self) -> str:
        """A stretch of prose, at times very short."""
        return " ".join(self.words(2, 14).capitalize() + "." for _ in range(self.rng.integers(1, 5)))

    def attributes(self, names: tuple[str, ...], certain: bool = False) -> str:
        """A class or an id, at times one without meaning, at times none."""
        chance = 0.0 if certain else self.rng.random()
        name = self.pick(names) if chance < 0.8 else self.words(1, 1)
        return "" if chance > 0.9 else f' {self.pick(("class", "class", "id"))}="{name}"'

    def part(self, kind: str) -> tuple[str, list[int]]:
        """A part other than the article, and the labels of its blocks."""
        elements, names = PARTS[kind]
        element = self.pick(elements)
        items = []
        for _ in range(self.rng.integers(1, 7 if kind in ("menu", "comments", "sidebar") else 3)):
            if kind in ("menu", "sidebar", "footer", "header") and self.rng.random() < 0.7:
                inner = self.pick(("li", "div", "p", "li"))
                items.append(f'<{inner}><a href="/{self.words(1, 1)}">{self.words(1, 4)}</a></{inner}>')
            elif kind == "form":
                items.append(f'<{self.pick(("label", "p", "button", "div"))}>{self.words(1, 4)}</p></label></button></div>'
                             if self.rng.random() < 0.2 else f"<p>{self.words(1, 5)}</p>")
            else:
                inner = self.pick(("p", "div", "p", "li"))
                items.append(f"<{inner}>{self.sentences()}</{inner}>")
        bare = len(items) == 1 and self.rng.random() < 0.5
        html = self.words(1, 12) if bare else "".join(items)
        certain = element in ("div", "section", "ul", "ol")
        return f"<{element}{self.attributes(names, certain)}>{html}</{element}>", [0] * len(items)

    def plain(self) -> tuple[str, list[int]]:
        """An article that nothing encloses but a layout table at times, of as little as one paragraph."""
        inner = self.pick(("p", "p", "div", "td"))
        texts = [self.sentences() if self.rng.random() < 0.8 else self.words(1, 6) + "." for _ in range(self.rng.integers(1, 7))]
        if inner == "td":
            html = f"<table>{''.join(f'<tr><td>{text}</td></tr>' for text in texts)}</table>"
        elif self.rng.random() < 0.3:
            html = f"<table><tr><td>{''.join(f'<{inner}>{text}</{inner}>' for text in texts)}</td></tr></table>"
        else:
            html = "".join(f"<{inner}>{text}</{inner}>" for text in texts)
        if self.rng.random() < 0.4:
            return f"<h1>{self.words(1, 9)}</h1>{html}", [1] * (len(texts) + 1)
        return html, [1] * len(texts)

    def article(self) -> tuple[str, list[int]]:
        """The article, at times with an advert, a notice or comments inside."""
        element = self.pick(ARTICLE[0])
        parts, labels = [], []
        if self.rng.random() < 0.85:
            parts.append(f"<h1>{self.words(1, 9)}</h1>")
            labels.append(1)
        for _ in range(self.rng.integers(1, 12)):
            if self.rng.random() < 0.06:
                html, own = self.part(self.pick(("advert", "notice", "sidebar", "form")))
                parts.append(html)
                labels += own
            if self.rng.random() < 0.08:
                n = int(self.rng.integers(2, 6))
                items = [self.words(1, 9) if self.rng.random() < 0.6 else self.sentences() for _ in range(n)]
                parts.append(f"<ul>{''.join(f'<li>{item}</li>' for item in items)}</ul>")
                labels += [1] * n
            inner = self.pick(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "div", "td", "pre"))
            text = self.words(1, 6) if inner == "h2" else self.sentences()
            if self.rng.random() < 0.15:
                text = f'<b>{text}</b> <a href="/x">{self.words(1, 3)}</a>'
            parts.append(f"<{inner}>{text}</{inner}>")
            labels.append(1)
        if self.rng.random() < 0.1:
            html, own = self.part("comments")
            parts.append(html)
            labels += own
        return f"<{element}{self.attributes(ARTICLE[1], element in ('div', 'section'))}>{''.join(parts)}</{element}>", labels

    def page(self) -> tuple[str, list[int]]:
        """A whole page: some parts, the article, and more parts. Some pages are nothing but text."""
        if self.rng.random() < 0.1:
            html, labels = self.plain()
            return (f"<html><body>{html}</body></html>" if self.rng.random() < 0.7 else html), labels
        before = [k for k in ("header", "menu", "notice", "advert", "form", "sidebar") if self.rng.random() < 0.45]
        after = [k for k in ("comments", "sidebar", "advert", "form", "notice", "menu", "footer") if self.rng.random() < 0.45]
        made = [self.part(k) for k in before] + [self.plain() if self.rng.random() < 0.05 else self.article()] + [self.part(k) for k in after]
        body = "".join(html for html, _ in made)
        if self.rng.random() < 0.3:
            body = f'<div class="{self.pick(("wrapper", "page", "container", "layout"))}">{body}</div>'
        return f"<html><body>{body}</body></html>", [label for _, labels in made for label in labels]
