"""Pages with known main text, made up in many layouts, from which the HTML extractor learns.

What matters is structure, so the words are meaningless. Every element of the main text
carries ``MARK``, which the extractor reads as the label and never as a feature.
"""

from __future__ import annotations

import random

MARK = "data-main-text"

#: Names that sites give to the parts of a page, in class and id attributes.
NAMES = {
    "main": ["article", "content", "post", "entry", "story", "main", "body-text", "article-body", "post-content", "text"],
    "menu": ["nav", "menu", "navbar", "breadcrumb", "navigation", "topnav", "tabs", "pagination"],
    "header": ["header", "masthead", "site-header", "branding", "banner", "topbar"],
    "footer": ["footer", "site-footer", "copyright", "legal", "colophon", "bottom"],
    "sidebar": ["sidebar", "widget", "related", "recommended", "aside", "most-read", "trending", "tags"],
    "notice": ["cookie", "notice", "consent", "gdpr", "alert", "popup", "modal", "subscribe", "newsletter"],
    "advert": ["ad", "ads", "advert", "sponsored", "promo", "banner-ad", "advertisement", "promotion"],
    "form": ["search", "login", "signup", "contact-form", "form"],
    "comments": ["comments", "comment-list", "discussion", "replies", "disqus", "comment", "respond"],
    "share": ["share", "social", "toolbar", "byline-tools", "print"],
}
#: Elements made for a part, besides a plain ``div``.
ELEMENTS = {"main": "article", "menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section"}


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        n = self.random.randint(least, self.random.randint(least, most))
        text = " ".join("x" * self.random.randint(1, 11) + self.random.choice(["", "", "", "", "", ",", "."]) for _ in range(n))
        return text + self.random.choice(["", ".", "."])

    def links(self, n: int) -> str:
        items = [f'<li><a href="/">{self.words(1, 4)}</a></li>' for _ in range(n)]
        return f"<ul>{''.join(items)}</ul>" if self.random.random() < 0.7 else "".join(items).replace("li>", "span>")

    def part(self, kind: str, inner: str, mark: str = "") -> str:
        """``inner`` in an element that tells its kind by its tag, its names, or both."""
        tag = ELEMENTS.get(kind, "div") if self.random.random() < 0.6 else "div"
        named = tag == "div" or self.random.random() < 0.5
        names = self.random.sample(NAMES[kind], self.random.randint(1, 2)) if named else []
        attribute = f' {self.random.choice(["class", "class", "id"])}="{" ".join(names)}"' if names else ""
        return f"<{tag}{attribute}{mark}>{inner}</{tag}>"

    def prose(self, tag: str = "p", mark: str = "") -> str:
        inner = self.words(1, 120)
        style = self.random.random()
        if style < 0.15:
            inner = f"<b{mark}>{inner}</b>"
        elif style < 0.3:
            inner += f' <a href="/"{mark}>{self.words(1, 5)}</a> {self.words(1, 20)}'
        return f"<{tag}{mark}>{inner}</{tag}>"

    def other(self, kind: str) -> str:
        """A part that does not belong to the main text."""
        if kind in ("menu", "share"):
            inner = self.links(self.random.randint(2, 12))
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            inner = "".join(f'<div class="comment">{self.prose()}</div>' for _ in range(self.random.randint(1, 8)))
        elif kind in ("sidebar", "header"):
            inner = f"<h3>{self.words(1, 4)}</h3>" + self.random.choice([self.links(5), self.prose()])
        else:
            inner = self.random.choice([self.words(3, 30), self.prose(), self.words(2, 8) + self.links(3)])
        return self.part(kind, inner)

    def main(self) -> str:
        mark = f' {MARK}="1"'
        blocks = [f"<h1{mark}>{self.words(1, 12)}</h1>"] if self.random.random() < 0.8 else []
        for _ in range(self.random.choice([0, 1, 1, 2, 5, 10, 30])):
            kind = self.random.random()
            if kind < 0.8:
                blocks.append(self.prose(mark=mark))
            elif kind < 0.9:
                blocks.append(self.prose(self.random.choice(["h2", "h3", "blockquote", "pre", "figcaption"]), mark))
            else:
                items = "".join(self.prose("li", mark) for _ in range(self.random.randint(1, 6)))
                blocks.append(f"<ul{mark}>{items}</ul>")
            if self.random.random() < 0.06:
                blocks.append(self.other(self.random.choice(["advert", "share", "notice", "form", "sidebar"])))
        if self.random.random() < 0.1:
            blocks.append(self.other("comments"))
        return self.part("main", "".join(blocks), mark) if blocks else ""

    def page(self) -> str:
        mark = f' {MARK}="1"'
        before = [self.other(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if self.random.random() < 0.45]
        after = [self.other(k) for k in ("comments", "sidebar", "advert", "notice", "menu", "footer") if self.random.random() < 0.45]
        self.random.shuffle(before)
        main = self.main()
        while main and self.random.random() < 0.4:
            beside = self.other(self.random.choice(["sidebar", "advert"])) if self.random.random() < 0.4 else ""
            main = f"<div{self.random.choice(['', ' class=wrapper', ' class=container', ' id=page'])}{mark}>{main}{beside}</div>"
        return f"<html{mark}><body{mark}>{''.join([*before, main, *after])}</body></html>"
