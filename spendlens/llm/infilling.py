"""Fill-in-middle training texts: each text cut in three, its middle moved to the end.

A text is made of units, here runs of the letters A-Z and a-z, and single other characters. The two cuts
lie between units, at places that a hash of the document's id draws. To find them without a list
of all units, the text's UTF-8 bytes are looked at in blocks of fixed size. A Fenwick tree
over the blocks holds how many units and code points start in each; a descent by powers of two
leads to the block of a cut, and only that block is searched for its place.

An empty text stays as it is, and so does one that holds a marker already or that the hash leaves out; a null
text is an empty one. Repeated rows give equal results. A null id draws as an empty one. Other columns stay,
but for those named like a result, which are replaced. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text in a block.
BLOCK = 1024
LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])

RESULT = "units long, form string, prefix_chars long, middle_chars long, output string"


class Units:
    """Finds places in a text by the number of units before them."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        letter, self.leads = LETTER[codes], (codes & 0xC0) != 0x80
        self.starts = self.leads.copy()
        self.starts[1:] &= ~(letter[1:] & letter[:-1])
        blocks = np.arange(0, len(codes), BLOCK)
        held = np.zeros((len(blocks) + 1, 2), np.int64)  # units and code points up to the end of each block
        if len(blocks):
            held[1:, 0] = np.cumsum(np.add.reduceat(self.starts, blocks, dtype=np.int64))
            held[1:, 1] = np.cumsum(np.add.reduceat(self.leads, blocks, dtype=np.int64))
        node = np.arange(len(held))
        self.total = int(held[-1, 0])
        self.tree = (held - held[node - (node & -node)]).tolist()

    def place(self, units: int) -> tuple[int, int]:
        """(bytes, code points) before the end of the first ``units`` units."""
        block, before, chars = 0, 0, 0
        for step in (1 << k for k in reversed(range(len(self.tree).bit_length()))):
            if block + step < len(self.tree) and before + self.tree[block + step][0] <= units:
                block += step
                before += self.tree[block][0]
                chars += self.tree[block][1]
        at = block * BLOCK
        if at >= len(self.starts):
            return len(self.starts), chars
        inside = int(np.flatnonzero(self.starts[at : at + BLOCK])[units - before])
        return at + inside, chars + int(np.count_nonzero(self.leads[at : at + inside]))


def rearranged(text: str, draw: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """A row of the result; ``draw`` is the hexadecimal hash that decides about the text."""
    data = text.encode("utf-8", "surrogatepass")
    units = Units(data)
    first, second, share, order = (int(draw[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or share % 100 >= rate or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return units.total, "plain", None, None, text
    (start, before), (end, through) = map(units.place, sorted((first % (units.total + 1), second % (units.total + 1))))
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (data[:start], data[start:end], data[end:]))
    if order % 100 < suffix_first:
        return units.total, "spm", before, through - before, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.total, "psm", before, through - before, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the rearranged text (``output``), its ``form``, the number of units, and the lengths of prefix and middle.

    ``rate`` percent of the texts are rearranged, and ``suffix_first`` percent of those put the suffix first (``spm``,
    else ``psm``). The lengths, in code points, are null for texts left ``plain``.
    """

    @F.pandas_udf(RESULT)
    def rearrange(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, draws in batches:
            rows = [rearranged(text or "", draw, rate, suffix_first) for text, draw in zip(texts, draws, strict=True)]
            out = pd.DataFrame(rows, columns=["units", "form", "prefix_chars", "middle_chars", "output"], dtype=object)
            yield out.astype({"units": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    made = docs.withColumn("_made", rearrange(F.col(text_col), draw))
    names = ["units", "form", "prefix_chars", "middle_chars", "output"]
    return made.select(*(c for c in docs.columns if c not in names), *(F.col(f"_made.{name}") for name in names))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    # The text itself holds no marker, so each one occurs once and splits the output at its place.
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    front = F.split_part(output, F.lit(MIDDLE), F.lit(1))
    psm = F.concat(F.split_part(F.split_part(front, F.lit(SUFFIX), F.lit(1)), F.lit(PREFIX), F.lit(2)), middle, F.split_part(front, F.lit(SUFFIX), F.lit(2)))
    spm = F.concat(F.split_part(front, F.lit(PREFIX), F.lit(2)), middle, F.split_part(F.split_part(front, F.lit(PREFIX), F.lit(1)), F.lit(SUFFIX), F.lit(2)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
