"""Token ids of whole texts, encoding each distinct word once per worker.

Vocabulary files come from the ``tokenizers`` library. Neither kind of vocabulary
used here ever merges across the gap before a word, so a text's ids are the
ids of its words in order, and a table of words already seen gives exactly the ids
of encoding the whole text at a fraction of its time.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np

#: A word with the space before it, or white space that belongs to no word.
CHUNK = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: A plain word: letters that keep to themselves when normalized, perhaps after a space and before marks.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(rf"( ?[{LETTERS}]+)([!-/:-@\[-`{{-~]*)")
#: Separators that Python counts as white space and the vocabularies do not.
UNCOMMON = re.compile("[\x1c-\x1f]")
#: White space besides spaces and line ends.
OTHER_SPACE = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Words remembered by a worker before it starts its table afresh (about 250 MB).
REMEMBERED = 1_000_000
#: Letters of the longest word worth remembering.
LONGEST = 100


def chunks(text: str) -> list[str]:
    """``text`` cut where no vocabulary merges: before each word's space, and around line ends."""
    if len(text.split()) == text.count(" ") + text.count("\n") + 1 and "\0" not in text and not OTHER_SPACE.search(text):
        # Single spaces and line ends only, which plain replacement cuts several times faster.
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
    return [text] if UNCOMMON.search(text) else CHUNK.findall(text)


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, remembering each word's.

    Special tokens in a text are plain text.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # How the vocabulary spells a letter and the space before a word, learned from the file itself.
        self.spelling = {ord(c): self._spelled(c) for c in map(chr, range(256)) if re.match(f"[{LETTERS}]", c)}
        self.spelling[ord(" ")] = self._spelled(" a").removesuffix("a")
        self.model = self.tokenizer.model

    def _spelled(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    def _word(self, word: str) -> bytes:
        """The ids of a plain word without marks straight from the vocabulary's merges, at half the time."""
        ids = [t.id for t in self.model.tokenize(word.translate(self.spelling))]
        return pack(f"<{len(ids)}I", *ids)

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN.fullmatch(word):
            # No vocabulary merges letters with marks after them, so both are looked up by themselves.
            ids = self[plain[1]] + self[plain[2]] if plain[2] else self._word(word)
        else:
            ids = self._plain(word)
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes; a null text is an empty one."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, chunks(text))) if text else b""


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
