"""Hashes of word runs, computed for many texts at once with numpy.

Words are what ASCII white space separates. Case and ASCII punctuation do not count.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

TURN = 0x9E3779B97F4A7C15
BACK = pow(TURN, -1, 2**64)
SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\f\r", np.uint8))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A random number for each byte; 0 for white space, punctuation and control characters."""
    values = np.random.default_rng(17).integers(1, 2**63, 256, np.uint64)
    values[[i for i in range(128) if not chr(i).isalnum()]] = 0
    return values


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """At least the first ``n`` powers; those of usual texts are kept."""
    return _powers(base, 2**20) if n <= 2**20 else _powers.__wrapped__(base, n)


def mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(TURN)
    x ^= x >> np.uint64(29)
    return x


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words in each text."""
    return _measured_words(texts)[:2]


def _measured_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``word_hashes`` gives, and the length of each word in bytes that count."""
    encoded = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    space = SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    # Sums of value times power up to each byte; a word's own sum, moved back to the first power, is its hash.
    values = byte_values()[data]
    place = np.cumsum(values != 0)
    sums = np.cumsum(values * powers(TURN, len(data) + 1)[place])
    before = np.maximum(starts - 1, 0)
    first = np.where(starts > 0, place[before], 0)
    hashes = mixed((sums[ends - 1] - np.where(starts > 0, sums[before], np.uint64(0))) * powers(BACK, len(data) + 1)[first])
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded])), prepend=0)
    return hashes, counts, place[ends - 1] - first


def word_runs(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` consecutive words within a text (of all its words if they are fewer), and its text."""
    return measured_runs(texts, size)[:2]


def measured_runs(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``word_runs`` gives, and the length of each run: that of its words."""
    words, counts, lengths = _measured_words(texts)
    room = np.where(counts > 0, np.maximum(counts, size), 0)  # shorter texts are filled up with zeros
    owner = np.repeat(np.arange(len(texts)), room)
    filled, long = np.zeros(len(owner), np.uint64), np.zeros(len(owner), int)
    at = np.arange(len(words)) + np.repeat(np.cumsum(room) - room - np.cumsum(counts) + counts, counts)
    filled[at], long[at] = words, lengths
    n = max(len(filled) - size + 1, 0)
    out, length = filled[:n].copy(), long[:n].copy()
    for k in range(1, size):
        out *= np.uint64(TURN)
        out += filled[k : n + k]
        length += long[k : n + k]
    whole = owner[:n] == owner[size - 1 :] if n else np.zeros(0, bool)
    return mixed(out[whole]), owner[:n][whole], length[whole]
