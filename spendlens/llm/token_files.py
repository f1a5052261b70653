"""Token ids on disk: frequency-ranked, in one to four bytes each, lengths apart from values.

A file holds the ids of consecutive documents. Ids are replaced by their rank in the
file, most frequent first, so that most take one byte. Two bits for each rank tell how
many bytes it has; four such codes make a control byte, and all control bytes lie
together before the ranks' bytes, so numpy decodes a file by table lookup. In order:

    magic (8 bytes), numbers of documents, ids and distinct ids, bytes of ranks (4 x uint64)
    document ids (int64), 1 where the document id is null (uint8), ids in each document (uint64)
    distinct ids by rank (uint32), control bytes, bytes of ranks

Numbers are little-endian. Null and empty texts hold their end token alone; rows with
equal or null document ids are kept, null ones first. An empty table writes no file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.files import create, open_random
from spendlens.llm.tokens import encoder
from spendlens.session import checkpointed

MAGIC = b"TOKRANK1"
#: Ids after which a task closes its file and starts the next.
FILE_IDS = 4_000_000
#: For each control byte, which of the 16 bytes of four 32-bit ranks are stored.
STORED = np.array([[i % 4 <= (control >> 2 * (i // 4)) % 4 for i in range(16)] for control in range(256)])

MANIFEST = "part int, nth int, path string, documents long, ids long"


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ids`` as (distinct ids by rank, control bytes, bytes of the ranks)."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, int)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank_of[ids]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return by_rank, control, ranks.view(np.uint8).reshape(-1, 16)[STORED[control]]


def unpack_ids(by_rank: np.ndarray, control: np.ndarray, stored: np.ndarray, n: int) -> np.ndarray:
    """The inverse of :func:`pack_ids` for ``n`` ids."""
    ranks = np.zeros((len(control), 16), np.uint8)
    ranks[STORED[control]] = stored
    return by_rank[ranks.reshape(-1).view("<u4")[:n]]


def write_file(path: str, doc_ids: list, texts: list[bytes]) -> None:
    """Write documents, each given as the bytes of its 32-bit ids."""
    by_rank, control, stored = pack_ids(np.frombuffer(b"".join(texts), "<u4"))
    null = np.array([x is None for x in doc_ids], np.uint8)
    with create(path) as out:
        out.write(MAGIC)
        out.write(np.array([len(texts), sum(map(len, texts)) // 4, len(by_rank), len(stored)], "<u8").tobytes())
        out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes() + null.tobytes())
        out.write(np.array([len(x) // 4 for x in texts], "<u8").tobytes() + by_rank.tobytes())
        out.write(control.tobytes())
        out.write(stored.tobytes())


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in stored order."""
    with open_random(path) as f:
        if f.read(8) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        take = lambda kind, n: np.frombuffer(f.read(np.dtype(kind).itemsize * int(n)), kind)
        documents, n, distinct, size = take("<u8", 4)
        doc_ids, null, lengths = take("<i8", documents), take("u1", documents), take("<u8", documents).astype(int)
        ids = unpack_ids(take("<u4", distinct), take("u1", -(-int(n) // 4)), take("u1", size), int(n))
    ends = np.cumsum(lengths)
    for doc_id, missing, start, end in zip(doc_ids.tolist(), null, ends - lengths, ends, strict=True):
        yield None if missing else doc_id, ids[start:end]


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write every text's ids and end token to files in ``folder``, in ascending order of the id column.

    Returns one row per file; (part, nth) is their order. Only files listed there count:
    a task that was lost and run again leaves a file that no row names.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, nth, held_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pd.DataFrame:
            path = f"{folder}/{part:06d}-{nth:06d}-{uuid.uuid4().hex}.tok"
            write_file(path, held_ids, held)
            return pd.DataFrame({"part": [part], "nth": [nth], "path": [path], "documents": [len(held)], "ids": [size // 4]})

        for batch in batches:
            doc_ids = [None if null else int(x) for x, null in zip(batch["doc_id"], batch["no_id"], strict=True)]
            for doc_id, ids in zip(doc_ids, map(encoder(vocabulary).encode, batch["text"]), strict=True):
                held_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1])
                if size > 4 * FILE_IDS:
                    yield close()
                    nth, held_ids, held, size = nth + 1, [], [], 0
        if held:
            yield close()

    key = F.col(id_col).cast("long")
    rows = docs.select(
        F.coalesce(key, F.lit(0)).alias("doc_id"), key.isNull().alias("no_id"), F.col(text_col).alias("text")
    )
    # The text's hash spreads rows that share an id, and gives them one order.
    order = [F.desc("no_id"), F.asc("doc_id"), F.xxhash64("text")]
    return checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(write, MANIFEST))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per stored document: ``start`` counts the ids of all documents before it."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                rows = [(doc_id, len(ids), crc32(ids.tobytes())) for doc_id, ids in read_file(path)]
                out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})
                out.insert(1, "start", start + out["n_tokens"].cumsum() - out["n_tokens"])
                yield out

    # One row per file, so a single ordered pass over them is short.
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    # A count keeps Spark from merging these few rows, each of which is a file to read, into one task.
    return placed.repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
