"""Main text of web pages, chosen by gradient-boosted trees over the nodes of the page's tree.

Every element is described by its tag and the words in its attributes, those of the elements
around it, the text density of its subtree, its depth and its siblings. Boosted trees, trained
here on pages made up in many layouts, turn that into log-odds of belonging to the main
text. The choice is then made for the whole page at once, from the leaves up: an element can be
kept only with all elements around it, and what is kept has the greatest total log-odds. So
no kept element lies within a dropped one.

Character references are decoded, white space becomes single spaces, and blocks are joined
by a space. Null, empty and markup-only pages have an empty text. Unclosed and stray tags are
read as browsers read them; a page without tags is all main text if the model takes it so.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.html_training import MARK, PageMaker

#: Elements within a line of text; all others start and end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text to read.
UNREAD = set("script style noscript template svg iframe object textarea select title".split())
#: Open elements that the start of another one of a kind ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A comment or declaration, or a tag: its slash, name and attributes. Only a quote after an equals sign opens a value.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
SENTENCE = re.compile(r"[.,;:!?](?:\s|$)")
FEATURES = 16
#: Pages handled at once.
BATCH = 100


@lru_cache(maxsize=10_000)
def described(attributes: str) -> tuple[tuple[str, ...], bool]:
    """The words that name an element, and whether it is marked as main text."""
    found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
    words = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    return tuple(sorted({w.lower() for w in NAME.findall(unescape(words))})), MARK in found


class Page:
    """The elements of a page in order, and the pieces of text with the element that holds each."""

    def __init__(self, html: str):
        self.tags, self.parents, self.names, self.labels = ["#page"], [0], [()], [True]
        self.pieces: list[tuple[int, str]] = []
        self.open, at = [0], 0
        last = html.rfind(">") + 1  # nothing after it is a tag, however many are begun there
        while found := TAG.search(html, at, last):
            if found.start() > at:
                self._read(html[at : found.start()])
            at, (slash, tag, attributes) = found.end(), found.groups()
            if not tag:
                if found.group().startswith("<!--") and not found.group().endswith("-->"):
                    at = len(html)  # a comment without an end
                continue
            if (tag := tag.lower()) in UNREAD and not slash:
                end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(html, at, last)
                at = end.end() if end else len(html)
            elif tag in VOID:
                if tag not in ("wbr", "img"):
                    self.pieces.append((self.open[-1], " "))
            elif slash:
                self._end(tag)
            else:
                self._start(tag, attributes)
        self._read(html[at:].partition("<!--")[0])

    def _read(self, data: str) -> None:
        self.pieces.append((self.open[-1], unescape(data) if "&" in data else data))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._end_before(tag)
            self.pieces.append((self.open[-1], " "))
        names, label = described(attributes) if attributes else ((), False)
        self.open.append(len(self.tags))
        self.parents.append(self.open[-2])
        self.tags.append(tag)
        self.names.append(names)
        self.labels.append(label)

    def _end_before(self, tag: str) -> None:
        """End what the start of a block leaves open by rule: a paragraph, or a neighbour of its kind."""
        ended = ENDED_BY.get(tag, ())
        for at in range(len(self.open) - 1, 0, -1):
            own = self.tags[self.open[at]]
            if own == "p" or own in ended:
                del self.open[at:]
                return
            if own not in INLINE:
                return

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        for at in range(len(self.open) - 1, 0, -1):
            own = self.tags[self.open[at]]
            if own == tag:
                del self.open[at:]
                return
            if (tag in INLINE or tag == "p") and own not in INLINE:
                return  # a stray end tag

    def text(self, kept: list[bool]) -> str:
        return " ".join("".join(piece if kept[node] else " " for node, piece in self.pieces).split())


class Evidence(dict):
    """How much each tag or name speaks for main text: smoothed log-odds, 0 for unknown ones."""

    def __missing__(self, name: str) -> float:
        return 0.0

    @classmethod
    def learned(cls, pages: list[Page]) -> Evidence:
        held, main = Counter(), Counter()
        for page in pages:
            for tag, names, label in zip(page.tags, page.names, page.labels, strict=True):
                held.update([f"<{tag}", *names])
                main.update([f"<{tag}", *names] if label else ())
        return cls({k: float(np.log((main[k] + 1) / (n - main[k] + 1))) for k, n in held.items() if n >= 3})


def features(page: Page, evidence: Evidence) -> np.ndarray:
    """One row per element."""
    n = len(page.tags)
    chars, marks, linked, size, children = ([0] * n for _ in range(5))
    tag = [evidence[f"<{t}"] for t in page.tags]
    named = [sum(evidence[w] for w in names) for names in page.names]
    depth, least, most, place = [0] * n, [0.0] * n, [0.0] * n, [0] * n
    for i in range(1, n):
        up = page.parents[i]
        depth[i] = depth[up] + 1
        own = named[up] + (tag[up] if page.tags[up] not in ("div", "p", "#page", "html", "body") else 0)
        least[i], most[i] = min(least[up], own), max(most[up], own)
        place[i] = children[up]
        children[up] += 1
    for node, piece in page.pieces:
        if piece != " " and (length := len(piece.strip())):
            chars[node] += length
            marks[node] += len(SENTENCE.findall(piece))
            linked[node] += length * (page.tags[node] == "a")
    direct, before, seen = chars[:], [0] * n, 0
    for i in range(n):
        before[i] = seen
        seen += direct[i]
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        size[i] += 1
        for total in (chars, marks, linked, size):
            total[up] += total[i]
    whole, up = max(seen, 1), np.array(page.parents)
    chars_, size_, children_ = np.array(chars, "f4"), np.array(size, "f4") + 1, np.array(children, "f4")
    return np.column_stack([
        tag, named, least, most, depth, np.log1p(chars_), np.log1p(direct), chars_ / size_, np.array(linked) / np.maximum(chars_, 1),
        np.array(marks) / np.maximum(chars_, 1), chars_ / whole, np.array(before) / whole, children_, place,
        children_[up], (chars_[up] - chars_) / np.maximum(children_[up] - 1, 1),
    ]).astype("f4")


class BoostedTrees:
    """Binary classification by boosted trees of a fixed depth, split at quantiles of the features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 5, rate: float = 0.3, cuts: int = 31):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, cuts + 2)[1:-1])) for column in x.T]
        bins = np.column_stack([np.searchsorted(e, column) for e, column in zip(self.edges, x.T, strict=True)])
        self.depth, self.trees = depth, []
        total = np.zeros(len(x))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            splits, leaves, at = self._grow(bins, p - y, p * (1 - p), cuts + 1)
            self.trees.append((splits, leaves * rate))
            total += leaves[at] * rate

    def _grow(self, bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, width: int) -> tuple[list, np.ndarray, np.ndarray]:
        """Splits (feature, bin) of each level's nodes, leaf values, and the leaf of each row."""
        at, splits, n = np.zeros(len(bins), int), [], bins.shape[1]
        for level in range(self.depth):
            cell = (at[:, None] * n + np.arange(n)) * width + bins
            sums = [
                np.bincount(cell.ravel(), np.repeat(w, n), (n * width) << level).reshape(-1, n, width).cumsum(axis=2) for w in (slope, curve)
            ]
            value = lambda g, h: g**2 / (h + 1)
            (g, h), whole = sums, [s[:, :, -1:] for s in sums]
            gain = (value(g, h) + value(whole[0] - g, whole[1] - h)).reshape(len(g), -1)
            feature, cut = np.divmod(gain.argmax(axis=1), width)
            splits.append((feature, cut))
            at = 2 * at + (bins[np.arange(len(bins)), feature[at]] > cut[at])
        leaves = -np.bincount(at, slope, 2**self.depth) / (np.bincount(at, curve, 2**self.depth) + 1)
        return splits, leaves, at

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        bins = np.column_stack([np.searchsorted(e, column) for e, column in zip(self.edges, x.T, strict=True)])
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for splits, leaves in self.trees:
            at = np.zeros(len(x), int)
            for feature, cut in splits:
                at = 2 * at + (bins[rows, feature[at]] > cut[at])
            total += leaves[at]
        return total


def choose(parents: list[int], log_odds: list[float]) -> list[bool]:
    """The set of elements with the greatest total log-odds in which each has its parent; the page itself is always in."""
    worth = list(log_odds)
    for i in range(len(worth) - 1, 0, -1):
        if worth[i] > 0:
            worth[parents[i]] += worth[i]
    kept = [True] * len(worth)
    for i in range(1, len(worth)):
        kept[i] = kept[parents[i]] and worth[i] > 0
    return kept


class Extractor:
    """Learns from ``pages`` made-up pages, then extracts the text of any."""

    def __init__(self, pages: int = 500, seed: int = 1):
        maker = PageMaker(seed)
        known = [Page(maker.page()) for _ in range(pages)]
        self.evidence = Evidence.learned(known)
        labels = np.concatenate([page.labels for page in known]).astype(float)
        self.model = BoostedTrees(np.concatenate([features(page, self.evidence) for page in known]), labels)

    def texts(self, pages: list[str | None]) -> list[str]:
        trees = [Page(html or "") for html in pages]
        rows = [features(page, self.evidence) for page in trees]
        odds = np.split(self.model.log_odds(np.concatenate([np.zeros((0, FEATURES), "f4"), *rows])), np.cumsum([len(r) for r in rows])[:-1])
        return [page.text(choose(page.parents, own.tolist())) for page, own in zip(trees, odds, strict=False)]


def extract_text(pages: DataFrame, extractor: Extractor, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the page."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            found = [text for at in range(0, len(html), BATCH) for text in extractor.texts(html.iloc[at : at + BATCH].tolist())]
            yield pd.Series(found, dtype="object")

    return pages.withColumn("text", extract(F.col(html_col)))
