"""Finding benchmark items inside training documents.

A document is read through windows as long as each benchmark item, and as a whole where it is
shorter than an item. Every window gets a
SimHash over its runs of five words, which is looked up among the items' through
multi-index Hamming blocks: the 64 bits are cut into eight blocks, and two fingerprints within
23 bits of each other differ in at most two bits of some block, so looking up every block's
neighbours within two bits misses none of them. What is found is then verified by exact
similarity over the runs, each weighted by how often it occurs: the sum of the lesser counts
over that of the greater ones. Case and punctuation do not count.

Fingerprints only estimate similarity. Those of a window and an item that are 0.8 similar
differ in about ten bits, and very rarely in more than 23; such a window is missed.

A window with too few runs that occur in any item cannot reach the threshold and is passed
over before it is fingerprinted, so documents without benchmark text cost one pass.

Null texts have no passages. Items with null texts or under five words are not searched for.
Repeated items are found each under its own id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.shingles import word_hashes, word_runs
from spendlens.llm.simhash import majority

WORDS = 5
#: Bits in which fingerprints may differ: fewer than three for each of the eight blocks.
RADIUS = 23
#: Changes of at most two bits in a block.
NEIGHBOURS = np.array([change for change in range(2**8) if change.bit_count() <= 2])
#: Items searched for in one pass over the documents.
ITEMS = 5_000
#: Documents handled at once.
BATCH = 50

PASSAGES = "array<struct<item_id:{},first_word:int,words:int,similarity:double>>"


class Items:
    """Benchmark items, indexed by the blocks of their fingerprints."""

    def __init__(self, ids: list, texts: list[str]):
        own, owner = word_runs(texts, WORDS)
        lengths = word_hashes(texts)[1]
        found = [(ids[i], own[owner == i]) for i in np.flatnonzero(lengths >= WORDS)]
        self.ids = [i for i, _ in found]
        self.runs = [Counter(own.tolist()) for _, own in found]
        self.lengths = np.array([len(own) for _, own in found], int)
        self.sizes = np.unique(self.lengths)
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(own for _, own in found)]))
        self.held = [np.unique(own) for _, own in found]
        holder = np.repeat(np.arange(len(found)), [len(own) for own in self.held])
        every = np.concatenate([np.zeros(0, np.uint64), *self.held])
        self.holders = holder[np.argsort(every, kind="stable")]
        self.first_holder = np.searchsorted(np.sort(every), self.known)
        self.likely = np.zeros(2**20, bool)
        self.likely[self.known >> np.uint64(44)] = True
        self.prints = np.array([majority(own) for _, own in found], np.uint64)
        blocks = self.prints.view(np.uint8).reshape(-1, 8)
        self.order = [np.argsort(own, kind="stable") for own in blocks.T]
        self.starts = [np.searchsorted(own[order], np.arange(2**8 + 1)) for own, order in zip(blocks.T, self.order, strict=True)]

    def holds(self, own: np.ndarray) -> np.ndarray:
        """Which runs occur in any item: most are told by their first bits, the rest by a search."""
        found = self.likely[own >> np.uint64(44)]
        found[found] = np.isin(own[found], self.known)
        return found

    def sharing(self, own: np.ndarray) -> np.ndarray:
        """The items that have any of these runs, each of which occurs in some item."""
        places = np.searchsorted(self.known, np.unique(own))
        ends = np.append(self.first_holder, len(self.holders))
        return np.unique(np.concatenate([self.holders[:0], *(self.holders[ends[k] : ends[k + 1]] for k in places)]))

    def near(self, prints: np.ndarray) -> np.ndarray:
        """(fingerprint, item) numbers, by columns, of all that differ in at most ``RADIUS`` bits."""
        found = [np.zeros((2, 0), int)]
        for at in range(0, len(prints), 2000):
            for k, (order, starts) in enumerate(zip(self.order, self.starts, strict=True)):
                blocks = (prints[at : at + 2000] >> np.uint64(8 * k) & np.uint64(0xFF)).astype(int)
                values = NEIGHBOURS ^ blocks[:, None]
                held = starts[values + 1] - starts[values]
                some = np.nonzero(held)
                n, first = held[some], starts[values[some]]
                own = np.repeat(some[0] + at, n)
                item = order[np.arange(len(own)) + np.repeat(first - np.cumsum(n) + n, n)]
                close = np.bitwise_count(prints[own] ^ self.prints[item]) <= RADIUS
                found.append(np.stack([own[close], item[close]]))
        window, item = np.concatenate(found, axis=1)
        return np.stack(np.divmod(np.unique(window * len(self.ids) + item), len(self.ids)))

    def passages(self, own: np.ndarray, known: np.ndarray, threshold: float) -> dict[int, tuple]:
        """For each item in a document, given by its runs, the most similar window: (similarity, first run, runs)."""
        longest, hits = int(self.sizes[-1]), np.concatenate([[0], np.cumsum(known)])
        every = np.arange(len(own))
        place = np.flatnonzero(hits[np.minimum(every + longest, len(own))] > hits[np.maximum(every - longest, 0)])
        own, known = own[place], known[place]
        hits = np.concatenate([[0], np.cumsum(known)])
        bits = np.zeros((len(own) + 1, 64), np.int32)
        np.cumsum(own[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1), axis=0, out=bits[1:])
        starts, sizes, prints = [], [], []
        for size in np.unique(np.minimum(self.sizes, len(own))).tolist():
            at = np.flatnonzero((hits[size:] - hits[:-size] >= threshold * size) & (place[size - 1 :] - place[: len(own) - size + 1] == size - 1))
            starts.append(at)
            sizes.append(np.full(len(at), size))
            prints.append(np.packbits(2 * (bits[at + size] - bits[at]) > size, axis=1, bitorder="little").view(np.uint64)[:, 0])
        start, size, prints = np.concatenate(starts), np.concatenate(sizes), np.concatenate(prints)
        window, item = self.near(prints)
        best: dict[int, tuple] = {}
        for i in self.sharing(own[known]).tolist():
            own_windows = window[item == i]
            at, n = start[own_windows], size[own_windows]
            # The runs that the item has at all, repeated ones too: no window shares more.
            common = np.concatenate([[0], np.cumsum(np.isin(own, self.held[i]))])
            shared = np.minimum(common[at + n] - common[at], self.lengths[i])
            most = shared / (n + self.lengths[i] - shared)
            for k in np.argsort(-most, kind="stable").tolist():
                if most[k] < threshold or most[k] <= best.get(i, (0,))[0]:
                    break
                similarity = weighted_similarity(Counter(own[at[k] : at[k] + n[k]].tolist()), self.runs[i])
                if similarity >= threshold and similarity > best.get(i, (0,))[0]:
                    best[i] = similarity, int(place[at[k]]), int(n[k])
        return best


def weighted_similarity(a: Counter, b: Counter) -> float:
    shared = sum(min(n, b[run]) for run, n in a.items())
    return shared / (a.total() + b.total() - shared)


def _passages(docs: DataFrame, items: Items, item_type: str, threshold: float, text_col: str) -> DataFrame:
    @F.pandas_udf(PASSAGES.format(item_type))
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for at in range(0, len(texts), BATCH):
                some = [text or "" for text in texts.iloc[at : at + BATCH]]
                own, owner = word_runs(some, WORDS)
                known = items.holds(own)
                passages: list[list] = [[] for _ in some]
                for i in np.unique(owner[known]):
                    inside = slice(*np.searchsorted(owner, [i, i + 1]))
                    passages[i] = [
                        {"item_id": items.ids[item], "first_word": first, "words": size + WORDS - 1, "similarity": s}
                        for item, (s, first, size) in sorted(items.passages(own[inside], known[inside], threshold).items())
                    ]
                found += passages
            yield pd.Series(found, dtype=object)

    return docs.withColumn("_found", find(F.col(text_col)))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``passages``: each benchmark item found there, its most similar window and the similarity.

    Items are read in blocks of ``ITEMS``; each block is searched for in one pass over the documents.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    rows = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).dropna(subset=["text"])
    out = docs.drop("passages").withColumn("passages", F.array().cast(PASSAGES.format(kind)))
    block: list = []

    def searched(out: DataFrame) -> DataFrame:
        items = Items([r["id"] for r in block], [r["text"] for r in block])
        if not items.ids:
            return out
        found = _passages(out, items, kind, threshold, text_col)
        return found.withColumn("passages", F.concat("passages", "_found")).drop("_found")

    for row in rows.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS:
            out, block = searched(out), []
    return searched(out)
