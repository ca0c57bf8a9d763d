"""Labelled pages that teach the text extractor how sites are usually laid out.

The pages are generated: their words mean nothing, but their regions are marked, nested and filled
like those of real sites.  Each page comes with its main text, one line for each block.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape

LETTERS = "aaaabcdeeeeefghiiijklmnnooopqrrsssttttuuvwxyzéñüß"

# Elements and names that sites give to the region that holds the article.
ARTICLE = (
    ("article", "main", "div", "section"),
    ("article", "content", "main", "post", "entry", "story", "text", "body", "post-content", "article-body", "entry-content", "page-content", "blog-post"),
)

# The same for regions that aren't part of it, and what fills them.
REGIONS = {
    "menu": (("nav", "ul", "div"), ("nav", "menu", "navigation", "navbar", "breadcrumbs", "tabs", "main-menu", "pagination", "skip-links"), "links"),
    "header": (("header", "div"), ("header", "masthead", "topbar", "branding", "logo", "site-header", "site-title", "page-header"), "mixed"),
    "footer": (("footer", "div"), ("footer", "copyright", "legal", "colophon", "site-footer", "credits", "bottom"), "mixed"),
    "sidebar": (("aside", "div"), ("sidebar", "widget", "related", "popular", "recommended", "trending", "more-stories", "tags", "archive", "side"), "mixed"),
    "notice": (("div", "section"), ("cookie", "cookies", "notice", "consent", "alert", "banner", "message", "popup", "modal", "gdpr", "paywall", "disclaimer"), "sentences"),
    "advert": (("div", "aside", "ins", "section"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "sponsor", "adsense", "banner-ad"), "sentences"),
    "form": (("form", "div"), ("form", "search", "newsletter", "subscribe", "signup", "login", "contact-form"), "fields"),
    "share": (("div", "ul"), ("share", "social", "follow", "share-buttons", "social-links"), "links"),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "discussion", "replies", "responses", "disqus", "user-comments", "respond"), "comments"),
}
BEFORE = ("header", "menu", "notice", "advert", "sidebar", "form")
INSIDE = ("advert", "share", "form", "sidebar", "notice", "menu", "comments")
AFTER = ("share", "comments", "sidebar", "advert", "form", "menu", "notice")


class Page:
    """One page in the making; ``bare`` pages have no telling elements or names."""

    def __init__(self, chance: random.Random):
        self.chance = chance
        self.bare = chance.random() < 0.05
        self.lines: list[str] = []

    def words(self, least: int, most: int) -> str:
        word = lambda: "".join(self.chance.choices(LETTERS, k=self.chance.randint(1, 9)))
        return " ".join(word() for _ in range(self.chance.randint(least, most)))

    def sentences(self, least: int, most: int) -> str:
        return " ".join(self.words(3, 18).capitalize() + self.chance.choice(".....?!") for _ in range(self.chance.randint(least, most)))

    def region(self, tags: tuple[str, ...], names: tuple[str, ...], inner: str) -> str:
        tag, name = self.chance.choice(tags), self.chance.choice(names)
        if self.bare:
            return f"<div>{inner}</div>"
        # An element that tells its purpose often has no name.
        if tag not in ("div", "section", "ul", "ol") and self.chance.random() < 0.6:
            return f"<{tag}>{inner}</{tag}>"
        return f'<{tag} {self.chance.choice(("class", "class", "id"))}="{name}">{inner}</{tag}>'

    def links(self) -> str:
        found = [f'<a href="/{k}">{self.words(1, 4)}</a>' for k in range(self.chance.randint(2, 7))]
        if self.chance.random() < 0.3:
            return self.chance.choice((" ", " | ", " &middot; ", "")).join(found)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in found) + "</ul>"

    def other(self, kind: str) -> str:
        """A region that isn't main text."""
        tags, names, filling = REGIONS[kind]
        if filling == "mixed":
            filling = self.chance.choice(("links", "sentences", "title"))
        if filling == "links":
            inner = self.links()
        elif filling == "sentences":
            inner = self.chance.choice(("{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>")).format(self.sentences(1, 3))
        elif filling == "title":
            inner = self.chance.choice(("{}", "<h1>{}</h1>", "<h2>{}</h2>", "&copy; {} &middot; 2024", "<p>{}</p>")).format(self.words(1, 8))
        elif filling == "fields":
            inner = f"<p>{self.sentences(1, 1)}</p><label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        else:
            one = lambda: f'<div class="comment"><b>{self.words(1, 2)}</b><p>{self.sentences(1, 5)}</p></div>'
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(one() for _ in range(self.chance.randint(1, 5)))
        return self.region(tags, names, inner)

    def block(self) -> str:
        """A block of main text."""
        shape = self.chance.choice(("<p>{}</p>",) * 9 + ("<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<h3>{}</h3>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"))
        text = self.words(1, 6) if shape.startswith("<h") or self.chance.random() < 0.2 else self.sentences(1, 8)
        self.lines.append(text)
        if self.chance.random() < 0.2:
            first, _, rest = text.partition(" ")
            return shape.format(f'<a href="/">{escape(first)}</a> {escape(rest)}')
        return shape.format(escape(text))

    def html(self) -> str:
        some = lambda kinds, most: [self.other(kind) for kind in self.chance.sample(kinds, self.chance.randint(1, most))]
        title = self.words(2, 9)
        self.lines.append(title)
        parts = [self.chance.choice(("<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>")).format(title)]
        for _ in range(self.chance.choice((1, 2, 4, 8, 15))):
            parts.append(self.block())
            if self.chance.random() < 0.2:
                parts.append(self.other(self.chance.choice(INSIDE)))
        if self.chance.random() < 0.03:  # nothing but the text
            return "".join(parts)
        article = self.region(*ARTICLE, "".join(parts))
        if self.chance.random() < 0.3:
            article = self.region(("main", "div"), ("main", "content", "wrapper", "container", "page"), article + "".join(some(AFTER, 2)))
        body = "".join([*some(BEFORE, 4), article, *some(AFTER, 3), self.other("footer")])
        return f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 600, seed: int = 1) -> Iterator[tuple[str, str]]:
    """``count`` pages with their main texts; a seed always gives the same ones."""
    chance = random.Random(seed)
    for _ in range(count):
        page = Page(chance)
        html = page.html()
        yield html, "\n".join(page.lines)
