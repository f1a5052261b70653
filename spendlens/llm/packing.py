"""Packing documents into training sequences of a fixed number of tokens.

The packing is solved on the histogram of piece lengths, which has at most one
entry for each length whatever the corpus holds. Dominance reduction first fixes
small sets of pieces that no other filling of their sequence can beat; best fit in
decreasing order packs the rest. Tokenizing, ranking pieces of equal length and giving
each its place run on the cluster.

Null texts are empty documents (their end token alone). Repeated rows are documents
of their own, null ids stay null, and columns besides the id are left out. An empty
table packs into no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.tokens import encoder
from spendlens.session import checkpointed

#: A group of equal sequences: how many, and (piece length, pieces) in the order they lie in each.
Filling = tuple[int, list[tuple[int, int]]]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids, its end token last, cut into pieces of at most ``capacity``.

    ``part`` and ``nth`` number the pieces of one length within the task that made them.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen, own_encoder = TaskContext.get().partitionId(), Counter(), encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], map(own_encoder.encode, batch["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, crc32(own), part, seen[length]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})
        own_encoder.clear()  # the worker may go on to other work that needs the room

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(cut, schema)


def fix_dominant(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Take out of ``counts`` the sets that dominate every other filling of a sequence with their first piece.

    For a piece of length j, the longest partner k that fits dominates when it fills the
    sequence, when no two other pieces fit beside j, or when at most two do and are
    together no longer than k: whatever lay beside j can then take k's old place.
    """
    fixed: list[Filling] = []
    for j in range(capacity, 0, -1):
        while counts[j]:
            counts[j] -= 1
            present = np.flatnonzero(counts[: capacity - j + 1])
            if not len(present):
                counts[j] += 1
                fixed.append((int(counts[j]), [(j, 1)]) if 2 * j > capacity else (1, [(j, 1)]))
                counts[j] -= fixed[-1][0]
                continue
            k = int(present[-1])
            least = np.repeat(present[:3], np.minimum(counts[present[:3]], 3))[:3]
            dominant = k == capacity - j or len(least) < 2 or least[:2].sum() > capacity - j
            if not dominant and (len(least) < 3 or least.sum() > capacity - j):
                dominant = k >= _longest_pair(present, counts, capacity - j)
            counts[j] += 1
            if not dominant:
                break
            times = int(counts[j] // 2 if j == k else min(counts[j], counts[k]))
            fixed.append((times, [(j, 2)] if j == k else [(j, 1), (k, 1)]))
            counts[j] -= times
            counts[k] -= times
    return fixed


def _longest_pair(present: np.ndarray, counts: np.ndarray, room: int) -> int:
    """The greatest total length of two pieces that fit into ``room`` together."""
    most = 0
    for a in present:
        others = present[(present <= room - a) & ((present != a) | (counts[present] > 1))]
        if len(others):
            most = max(most, int(a + others[-1]))
    return most


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Longest first, put every piece where the least room remains; equal sequences are handled together."""
    open_: dict[int, list[Filling]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, filling: Filling) -> None:
        if not open_[room]:
            insort(rooms, room)
        open_[room].append(filling)

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            room, (times, held) = (rooms[at], open_[rooms[at]].pop()) if at < len(rooms) else (capacity, (left, []))
            if at < len(rooms) and not open_[room]:
                rooms.pop(at)
            each = min(room // length, left)
            filled = min(times, left // each)
            put(room - each * length, (filled, [*held, (length, each)]))
            if held and filled < times:
                put(room, (times - filled, held))
            left -= filled * each
    return [filling for fillings in open_.values() for filling in fillings]


def places(fillings: list[Filling]) -> pd.DataFrame:
    """For runs of pieces of one length, by rank: the first sequence, pieces in each, and the offset there."""
    rows, used, sequence = [], Counter(), 0
    for times, held in fillings:
        offset = 0
        for length, each in held:
            rows.append((length, used[length], sequence, each, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence_id", "each", "offset"], dtype="int64")


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document, with the sequence that holds it and its offset there.

    Only documents longer than ``capacity`` are cut. ``start`` counts the document's ids
    before the piece; ``ids_crc32`` is over the piece's little-endian 32-bit ids.
    """
    pieces = checkpointed(token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col))
    made = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, "int64")
    for length, n in made.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    plan = places(fix_dominant(counts, capacity) + best_fit(counts, capacity)).sort_values(["length", "rank"])
    width = int(plan["rank"].max() if len(plan) else 0) + int(1e12)
    keys = plan["length"].to_numpy() * width + plan["rank"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = plan.iloc[np.searchsorted(keys, batch["length"] * width + batch["rank"], "right") - 1]
            past = batch["rank"].to_numpy() - run["rank"].to_numpy()
            batch["sequence_id"] = run["sequence_id"].to_numpy() + past // run["each"].to_numpy()
            batch["offset"] = run["offset"].to_numpy() + past % run["each"].to_numpy() * batch["length"].to_numpy()
            yield batch.drop(columns="rank")

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = made.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank")
    )
    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInPandas(place, schema)
