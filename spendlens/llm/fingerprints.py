"""Document fingerprints: a Merkle tree over a text's sections, paragraphs and phrases.

The root is a hash of the tree, so equal roots mean equal texts. Where roots differ, the
trees are compared from the top: branches with equal hashes are alike whatever they
hold, and only the others are opened, which locates an edit without the old text.

A paragraph is a line. A section ends with a paragraph whose own hash says so (one in
eight), so an inserted paragraph changes its own section and not all that follow. A phrase
has up to five words and ends with its sentence. Null texts are empty; all empty texts
have one fingerprint and are fully alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to five words, fewer where a sentence ends.
PHRASE = re.compile(r"(?:[^\s.!?]{1,100}\s+){0,4}\S{1,100}\s*|\s+")
#: One paragraph in this many ends a section.
SECTION = 8


class Node(NamedTuple):
    hash: bytes
    chars: int
    below: tuple[Node, ...] = ()


def _hash(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def _join(below: list[Node]) -> Node:
    return Node(_hash(b"".join([n.hash for n in below])), sum([n.chars for n in below]), tuple(below))


@lru_cache(maxsize=8)
def merkle_tree(text: str) -> Node:
    """The tree of a text: its root's children are sections, theirs paragraphs, theirs phrases."""
    sections, section = [], []
    for line in text.splitlines(keepends=True):
        leaves = [Node(_hash(s.encode("utf-8", "surrogatepass")), len(s)) for s in PHRASE.findall(line)]
        section.append(_join(leaves))
        if section[-1].hash[0] % SECTION == 0:
            sections.append(_join(section))
            section = []
    return _join([*sections, _join(section)] if section else sections)


def _unlike(ours: list[Node], theirs: list[Node]) -> tuple[list[Node], list[Node]]:
    """Both lists without the nodes that they share."""
    left, ours_only = Counter(n.hash for n in theirs), []
    for node in ours:
        if left[node.hash] > 0:
            left[node.hash] -= 1
        else:
            ours_only.append(node)
    theirs_only = []
    for node in reversed(theirs):
        if left[node.hash] > 0:
            left[node.hash] -= 1
            theirs_only.append(node)
    return ours_only, theirs_only


def likeness(a: Node, b: Node) -> float:
    """The share of both texts' characters that lies in branches they have in common (0 to 1)."""
    ours, theirs = [a], [b]
    for _ in range(4):
        ours, theirs = _unlike(ours, theirs)
        if not ours or not theirs:
            break
        ours = [n for node in ours for n in node.below or (node,)]
        theirs = [n for node in theirs for n in node.below or (node,)]
    ours, theirs = _unlike(ours, theirs)
    return 1 - sum(n.chars for n in ours + theirs) / max(a.chars + b.chars, 1)


def changes(old: Node, new: Node) -> list[tuple[int, int]]:
    """Where the new text differs: (start, end) in characters of each run of phrases that the old one lacks."""
    known, spans, at = set(), [], 0

    def know(node: Node) -> None:
        known.add(node.hash)
        for n in node.below:
            know(n)

    def walk(node: Node) -> None:
        nonlocal at
        if node.hash not in known and node.below:
            for n in node.below:
                walk(n)
            return
        if node.hash not in known:
            if spans and spans[-1][1] == at:
                spans[-1] = spans[-1][0], at + node.chars
            else:
                spans.append((at, at + node.chars))
        at += node.chars

    know(old)
    walk(new)
    return spans


COMPARED = "fingerprint string, edited_fingerprint string, near_edited double, near_next double, changed array<struct<start:int,end:int>>"


def compare_versions(texts: DataFrame, text_col: str = "text", edited_col: str = "edited", next_col: str = "next_text") -> DataFrame:
    """``texts`` without its three text columns, with both versions' fingerprints and how alike they are.

    ``near_next`` compares the text with the unrelated one in ``next_col``; ``changed`` is where
    the edited version differs, in characters.
    """

    @F.pandas_udf(COMPARED)
    def compare(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for own, edited, other in zip(*columns, strict=True):
                trees = [merkle_tree(t or "") for t in (own, edited, other)]
                spans = [{"start": a, "end": b} for a, b in changes(*trees[:2])]
                near = [likeness(trees[0], t) for t in trees[1:]]
                rows.append((trees[0].hash.hex(), trees[1].hash.hex(), *near, spans))
            yield pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next", "changed"])

    out = texts.withColumn("_compared", compare(text_col, edited_col, next_col)).drop(text_col, edited_col, next_col)
    return out.select(*out.columns[:-1], "_compared.*")
