"""Grouping spelling variants: words one edit apart, and the common form of each.

Two words are near if one inserted, deleted or replaced letter makes them equal. Such words share their
first half or their last half (of the shorter, rounded down), so every word is listed under both halves,
the last one read backwards, and only words of one list are compared. Each list is sorted. Words that
follow each other then share their first letters, and with them the rows of the edit-distance matrix: a row
is worked out once for all words that share a prefix, three values wide, and the whole range of words
is skipped once that prefix is more than one edit away. Lists too long for one task are dealt in parts,
such that any two of their words meet once.

Words may repeat in no table given here; null words and words shorter than two letters are left out.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import checkpointed

#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: Words of one list that are compared in one task, and words that are compared with a list at once.
LISTED, COMPARED = 100_000, 4096
#: Bytes of Latin-1 text in lower case, other characters than letters as spaces.
LOWER_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 0xC0 else 32 for b in range(256))


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text_col: str = "text") -> DataFrame:
    """``(word, n)`` of every run of the letters A-Z, a-z and U+00C0 to U+00FF, in lower case as far as A-Z goes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update((text or "").encode("latin-1", "replace").translate(LOWER_LETTERS).split())
                if len(found) > COUNTED:
                    yield table(found)
                    found.clear()
        yield table(found)

    def table(found: Counter[bytes]) -> pd.DataFrame:
        long = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= least_letters]
        return pd.DataFrame(long, columns=["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def listed_by_half(words: DataFrame, largest: int) -> DataFrame:
    """Every word under its halves: ``half`` letters of ``read``, the word or its reverse, name the list."""
    size = F.length("word")
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2))).cast("array<int>")
    both = words.where(size > 1).select("word", "n", F.explode(halves).alias("half")).where("half > 0")
    rows = both.select("n", "half", F.posexplode(F.array("word", F.reverse("word"))).alias("backwards", "read"))
    rows = rows.withColumn("shared", F.substring("read", F.lit(1), F.col("half")))
    name = ["half", "backwards", "shared"]
    sizes = rows.groupBy(*name).agg(F.count("*").alias("words")).where(F.col("words") > largest)
    parts = F.coalesce(F.ceil(F.col("words") / largest), F.lit(1)).cast("int")
    rows = rows.join(sizes, name, "left").withColumn("parts", parts)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("read"), "parts").cast("int"))
    dealt = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(*name, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "read", "n")


def near_pairs(letters: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (earlier, later) of rows one edit apart within each list.

    ``letters`` holds the rows' code points, sorted and filled up with zeros; ``first`` marks where lists begin.
    """
    n, width = letters.shape
    new, cuts = first.copy(), []  # where words stop sharing their first letters, for each number of letters
    for depth in range(width):
        new[1:] |= letters[1:, depth] != letters[:-1, depth]
        cuts.append(np.append(np.flatnonzero(new), n))
    cuts.append(np.arange(n + 1))
    padded = np.zeros((n, width + 3), letters.dtype)
    padded[:, 1:-2] = letters
    lists = np.append(np.flatnonzero(first), n)
    own = np.cumsum(first) - 1
    found = [_scan(np.arange(at, min(at + COMPARED, n)), lists, own, cuts, padded, sizes) for at in range(0, n, COMPARED)]
    return tuple(np.concatenate([np.zeros((2, 0), int), *found], axis=1))


def _scan(word: np.ndarray, lists: np.ndarray, own: np.ndarray, cuts: list[np.ndarray], letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compare some words with the later ones of their lists, range by range."""
    # The words from low to high share a prefix; its matrix row for ``word`` is kept just before, on and after the diagonal.
    low, high, found = word, lists[own[word] + 1], []
    before, on, after = np.full(len(word), 2, np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
    for depth, cut in enumerate(cuts):
        at = np.searchsorted(cut, np.maximum(low, word), "right") - 1
        pieces = np.searchsorted(cut, high) - at
        copy = np.repeat(np.arange(len(word)), pieces)
        piece = np.repeat(at - np.cumsum(pieces) + pieces, pieces) + np.arange(len(copy))
        word, low, high, before, on, after = word[copy], cut[piece], cut[piece + 1], before[copy], on[copy], after[copy]
        ended = sizes[low] == depth
        rest = sizes[word] - depth
        apart = np.select([rest == 0, rest == 1, rest == -1], [on, after, before], 2)
        hit = ended & (apart == 1) & (low > word)
        found.append(np.stack([word[hit], low[hit]]))
        letter = letters[low, np.minimum(depth + 1, letters.shape[1] - 1)]
        before = np.minimum(before + (letter != letters[word, depth]), on + 1)
        on = np.minimum(np.minimum(on + (letter != letters[word, depth + 1]), after + 1), before + 1)
        after = np.minimum(after + (letter != letters[word, depth + 2]), on + 1)
        near = ~ended & (np.minimum(np.minimum(before, on), after) <= 1)
        word, low, high, before, on, after = (x[near] for x in (word, low, high, before, on, after))
    return np.concatenate(found, axis=1)


def nearest(rows: pd.DataFrame) -> pd.DataFrame:
    """For whole lists of one ``half``: each word's number of near words there, and the most frequent of them."""
    half, read = int(rows["half"].iloc[0]), rows["read"].to_numpy()
    words = np.array([r[::-1] if back else r for r, back in zip(read, rows["backwards"], strict=True)], dtype=str)
    sizes = np.char.str_len(words)
    rest = np.array([r[half:] for r in read], dtype=str)
    width = max(rest.dtype.itemsize // 4, 1)
    letters = rest.astype(f"U{width}").view(np.uint32).reshape(len(rest), width)
    place = rows[["backwards", "shared", "low", "high"]]
    first = np.append(True, (place.iloc[1:].to_numpy() != place.iloc[:-1].to_numpy()).any(axis=1))
    a, b = near_pairs(letters, sizes - half, first)
    # Each pair counts in one list only: that of the shorter word's half, the first half if both are equal, and one part.
    start = pd.factorize(np.array([w[:half] for w in words]))[0]
    part, low, high, back = (rows[c].to_numpy() for c in ("part", "low", "high", "backwards"))
    once = (np.minimum(sizes[a], sizes[b]) // 2 == half) & ((back[a] == 0) | (start[a] != start[b]))
    once &= (low[a] == high[a]) | (part[a] != part[b])
    a, b = np.concatenate([a[once], b[once]]), np.concatenate([b[once], a[once]])
    order = np.lexsort((words, -rows["n"].to_numpy()))
    rank, best = np.argsort(order), np.full(len(rows), len(rows))
    np.minimum.at(best, a, rank[b])
    near = np.bincount(a, minlength=len(rows))
    held = np.flatnonzero(near)
    form = order[best[held]]
    return pd.DataFrame({"word": words[held], "near": near[held], "form": words[form], "form_n": rows["n"].to_numpy()[form]})


def near_words(words: DataFrame, largest: int = LISTED) -> DataFrame:
    """For every word with near ones: their number, and the most frequent (of equals, the first in code-point order)."""
    place = ["half", "backwards", "shared", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held[place] == held[place].iloc[-1]).all(axis=1)
            for _, lists in held[~last].groupby("half"):
                yield nearest(lists)
            held = held[last]  # the last list may go on
        if held is not None:
            yield nearest(held)

    lists = listed_by_half(words, largest).repartition(*place).sortWithinPartitions(*place, "read")
    found = lists.mapInPandas(compare, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def spelling_variants(words: DataFrame, times: int = 2, largest: int = LISTED) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words(word, n)``, whose words are distinct.

    A word's form is its most frequent near word, if that occurs at least ``times`` as often (2 or more).
    Following forms from word to word ends at the root, which is the word itself if it has no form.
    """
    words = checkpointed(words.select("word", "n").where("word is not null"))
    near = words.join(near_words(words, largest), "word", "left")
    common = F.col("form_n") >= times * F.col("n")
    near = checkpointed(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"),
    ))
    # Every pass doubles the forms followed. Counts at least double on the way, so few passes reach every root.
    links, moved = near.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = checkpointed(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not links.where("moved").isEmpty()
        links = links.drop("moved")
    roots = near.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return roots.select("word", "form", "root", "n", "n_near", "form_n")
