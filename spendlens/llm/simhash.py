"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

Fingerprints that differ in few bits are found without comparing all of them. The
anchors are the words of a Hamming code on 63 of the 64 bits: no fingerprint is more than
one bit from an anchor there. Two fingerprints within ``t`` bits have a point halfway,
so both lie within ``1 + t/2`` bits (rounded up) of the anchor nearest that point. Each
distinct fingerprint is therefore copied to every anchor in that reach (32 for t = 2), and
only fingerprints at one anchor are compared. An anchor has at most 4,034 fingerprints in
reach (for t = 2), so no group grows with the data, and no pair is missed.

Null texts are empty. Texts without words have fingerprint zero and are linked like any
other. Repeated rows share a component; a component whose ids are all null has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.session import checkpointed

SEED = 42
#: Shingle hashes whose bits are counted together: eight counts share a 64-bit word, so each must stay below 256.
COUNTED = 255
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words (of the whole sequence if it is shorter), A-Z lower-cased."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= size:
        return np.array([digest(line, SEED)], np.uint64)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-size] + 1]).tolist()
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)], np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set where over half the hashes set them."""
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), COUNTED)
    for bit in range(8 if len(hashes) else 0):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, blocks)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits((2 * counts > len(hashes)).reshape(-1), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)``: each text's fingerprint as a signed 64-bit number."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([majority(shingle_hashes(t or "", shingle)) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": found.view(np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(make, "doc_id string, fp long").withColumn("doc_id", F.col("doc_id").cast(kind))


def anchor_masks(reach: int) -> list[np.ndarray]:
    """For each syndrome of the Hamming code, the flips of at most ``reach`` bits that lead to an anchor."""
    masks: list[list[int]] = [[] for _ in range(64)]
    for flipped in range(reach + 1):
        for bits in combinations(range(1, 64), flipped):
            syndrome = 0
            for b in bits:
                syndrome ^= b
            masks[syndrome].append(sum(1 << (b - 1) for b in bits))
    return [np.array(m, np.uint64) for m in masks]


def anchors_in_reach(fps: np.ndarray, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every (anchor, fingerprint) pair within the reach that ``masks`` was made for."""
    syndrome = np.zeros(len(fps), np.uint64)
    for b in range(1, 64):
        syndrome ^= (fps >> np.uint64(b - 1) & np.uint64(1)) * np.uint64(b)
    anchors, copies = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for s in np.unique(syndrome):
        own = fps[syndrome == s]
        anchors.append(((own & np.uint64(2**63 - 1))[:, None] ^ masks[int(s)]).reshape(-1))
        copies.append(np.repeat(own, len(masks[int(s)])))
    return np.concatenate(anchors), np.concatenate(copies)


def links_at_anchors(anchors: np.ndarray, fps: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest that connects what links within each run of equal anchors: (fingerprint, one linked to it)."""
    root = np.arange(len(fps))
    at, lag = np.arange(len(fps)), 1
    while len(at := at[at + lag < len(fps)]) and len(at := at[anchors[at] == anchors[at + lag]]):
        near = at[np.bitwise_count(fps[at] ^ fps[at + lag]) <= max_distance]
        _join(root, near, near + lag)
        lag += 1
    child = np.flatnonzero(root != np.arange(len(fps)))
    return fps[child], fps[root[child]]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of a[i] and b[i] for every i; afterwards ``root`` of these points at their trees' roots."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(flat := root[root], root):
            root[:] = flat
        a, b = a[apart], b[apart]


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents linked, directly or through others, share a component.

    Two documents link if their fingerprints differ in at most ``max_distance`` bits. The
    component's id is its smallest document id.
    """
    masks = anchor_masks(1 + (max_distance + 1) // 2)

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            anchors, fps = anchors_in_reach(batch["fp"].to_numpy().view(np.uint64), masks)
            yield pd.DataFrame({"anchor": anchors.view(np.int64), "fp": fps.view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, batch[["anchor", "fp"]].to_numpy().T], axis=1)
            whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0  # the last anchor may go on
            yield linked(held[:, :whole])
            held = held[:, whole:]
        yield linked(held)

    def linked(rows: np.ndarray) -> pd.DataFrame:
        a, b = links_at_anchors(rows[0], np.ascontiguousarray(rows[1]).view(np.uint64), max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    marked = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    distinct = marked.select("fp").distinct()
    copies = distinct.mapInPandas(copy, "anchor long, fp long").repartition("anchor").sortWithinPartitions("anchor")
    links = copies.mapInPandas(compare, "a long, b long")
    roots = connected_components(links)
    labelled = marked.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
