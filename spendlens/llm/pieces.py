"""SentencePiece ids of whole texts, and texts of ids, for merge-type (BPE) models with byte fallback.

Merging decides about each part of a text by itself: the pieces of a text that ends at a piece's end are
the first pieces of any longer one, and two neighbours are right exactly when merging
their own letters gives those two again. So every prefix has one last piece. An automaton
over all pieces finds the few that end at a letter, and the one that may follow the last piece of
what stands before it is kept. The ids are then read from the end backwards. This takes time in
proportion to the text, however long it goes on without a space.

No piece reaches from a letter to a later space, so a text is cut before its spaces, and what a cut gives is
remembered. The model's own library puts texts in its normal form, turns ids into text, and encodes
new words of usual length, many at once; the automaton is for everything else.

A null text is an empty one. An existing column named like the result is replaced; others stay. Repeated
rows give equal results, and an empty table an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Pairs of pieces, and letters of texts' parts, that a worker remembers; texts handled at once.
PAIRS, LETTERS, BATCH = 500_000, 3_000_000, 100
#: Words that the library encodes at once, and letters of the longest of them.
TOGETHER, LONGEST = 500, 100
#: A word and what follows it, of which no piece may hold both.
WORD, MARK = "[A-Za-zÀ-ÖØ-öø-ÿ]", r"[!-/:-@\[-`{-~]"


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering those of each part between spaces."""

    def __init__(self, path: str):
        from ahocorasick import Automaton

        self.library = model = piece_model(path)
        ids = range(model.get_piece_size())
        self.bytes = [i for i in ids if model.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.piece = {i: model.id_to_piece(i) for i in usual}
        self.score = {piece: model.get_score(i) for i, piece in self.piece.items()}
        self.automaton = Automaton()
        for i, piece in self.piece.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        every = "\n".join(self.score)
        if re.search(f"[^{SPACE}\n]{SPACE}", every):
            raise ValueError(f"{path} has pieces that reach over a space")
        # Characters that are in no longer piece stand alone, so texts are cut around them too.
        held = set("".join(piece for piece in self.score if len(piece) > 1))
        alone = "".join(re.escape(c) for c in map(chr, range(128)) if c not in held)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone or SPACE}]")
        self.word = re.compile("(?!)" if re.search(WORD + MARK, every) else f"({SPACE}*{WORD}+)({MARK}.*)", re.DOTALL)
        # Characters that stay as they are, in texts that get a space in front: words of these may be encoded together.
        stable = [c for c in map(chr, range(33, 256)) if model.normalize(f"a{c}a") == f"{SPACE}a{c}a"]
        self.usual = re.compile(f"{SPACE}[{''.join(map(re.escape, stable))}]{{1,{LONGEST}}}" if stable else "(?!)")
        self.opens = np.array([self.piece.get(i, "").startswith(SPACE) for i in ids])
        self.known: dict[str, bytes] = {}
        self.letters = 0
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` after joining neighbours to the best piece they make, the first of equals, as long as any do."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, last: int, piece: int) -> bool:
        """Whether ``piece`` can stand after ``last`` (after nothing it could merge with, if 0)."""
        two = [self.piece[piece]] if not last else [self.piece[last], self.piece[piece]]
        return self.merged("".join(two)) == two

    def learn(self, parts: set[str]) -> None:
        """Remember the ids of ``parts``, sorted so that each starts with what it shares with the one before."""
        words = {part: found.groups() for part in parts if (found := self.word.fullmatch(part))}
        parts = parts.difference(words).union(*words.values()).difference(self.known)
        usual = list(filter(self.usual.fullmatch, parts))
        for at in range(0, len(usual), TOGETHER):
            self.known.update(self._encoded(usual[at : at + TOGETHER]))
        self.letters += sum(map(len, usual))
        parts.difference_update(usual)
        pairs, before = self.pairs, ""
        last, sizes = [0], [0]  # id and length of the last piece of each prefix
        for part in sorted(parts):
            shared = 0
            for a, b in zip(before, part):
                if a != b:
                    break
                shared += 1
            last[shared + 1 :] = sizes[shared + 1 :] = [0] * (len(part) - shared)
            for end, (size, piece) in self.automaton.iter(part):
                if end >= shared and not last[end + 1]:
                    pair = last[end + 1 - size] << 32 | piece
                    if (fits := pairs.get(pair)) is None:
                        if len(pairs) >= PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self.follows(last[end + 1 - size], piece)
                    if fits:
                        last[end + 1], sizes[end + 1] = piece, size
            self.known[part] = self._ids(part, last, sizes)
            self.letters += len(part)
            before = part
        for part, (word, rest) in words.items():
            self.known[part] = self.known[word] + self.known[rest]
            self.letters += len(part)

    def _encoded(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words and their ids from the library; each word's first piece, and no other, starts with its space."""
        ids = np.array(self.library.encode("".join(words)[1:].replace(SPACE, " ")), "<u4")
        starts = (4 * np.flatnonzero(self.opens[ids])).tolist()
        every = ids.tobytes()
        return zip(words, (every[a:b] for a, b in zip(starts, [*starts[1:], len(every)], strict=True)), strict=True)

    def _ids(self, part: str, last: list[int], sizes: list[int]) -> bytes:
        ids, at = [], len(part)
        while at:
            if last[at]:
                ids.append(last[at])
                at -= sizes[at]
            else:  # a letter without a piece
                ids += [self.bytes[b] for b in reversed(part[at - 1].encode())]
                at -= 1
        ids.reverse()
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of some texts, which are held in parts together."""
        cut = [self.parts.findall(self.library.normalize(text or "")) for text in texts]
        if self.letters > LETTERS:
            self.known.clear()
            self.letters = 0
        self.learn(set().union(*cut).difference(self.known))
        return (b"".join(map(self.known.__getitem__, own)) for own in cut)


def slices(column: pa.Array) -> Iterator[pa.Array]:
    """A column a few rows at a time, so that only these are held as Python objects."""
    return (column.slice(at, BATCH) for at in range(0, len(column), BATCH))


@lru_cache(maxsize=1)
def piece_model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a model file."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``: those of the whole text between the model's begin and end ids, 4 bytes each."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(model)
        begin, end = (pack("<I", i) for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for texts in batches:
            for some in slices(texts):
                yield pa.array([begin + ids + end for ids in encoder.encode(some.to_pylist())], pa.binary())

    return docs.withColumn("ids", encode(F.col(text_col)))


def decode_pieces(tokens: DataFrame, model: str) -> DataFrame:
    """``tokens`` with ``decoded``, the text of the whole ``ids``."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = piece_model(model)
        for ids in batches:
            for some in slices(ids):
                yield pa.array([library.decode(np.frombuffer(own or b"", "<u4").tolist()) for own in some.to_pylist()], pa.string())

    return tokens.withColumn("decoded", decode("ids"))
