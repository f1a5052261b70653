"""Infilling, SentencePiece ids and spelling variants against brute force and the tokenizer's own library.

All texts and words are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from spendlens.llm.infilling import BLOCK, fill_in_middle, restored
from spendlens.llm.pieces import decode_pieces, encode_pieces
from spendlens.llm.spelling import spelling_variants, word_counts
from spendlens.llm.tokens import vocabulary

COLUMNS = "doc_id long, text string, form string, ids int, output int, word string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(12)
    letters = ["ab c", "xyzé <P", "漢字😀 a", "12 .,\t\n", "▁ab ", "aeinrst "]
    rows: list = [(i, "".join(rng.choices(rng.choice(letters), k=rng.choice([1, 7, 40, 5 * BLOCK])))) for i in range(150)]
    rows += [(200 + i, t) for i, t in enumerate([None, "", " ", "\0", "a" * 300_000, "holds <M> already", "²x.é́", "<s> </s> <0x0A>"])]
    return [*rows, (None, "no id"), (None, None), rows[3], rows[3], (3, "other text")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "f", 1, 2, "w") for i, t in texts], COLUMNS).repartition(3)


def infilled(doc_id: int | None, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    key = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(key[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if d % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), out


def test_texts_are_cut_between_units_and_can_be_restored(docs, texts):
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "ids", "word", "units", "form", "prefix_chars", "middle_chars", "output"]
    rows = made.withColumn("again", restored(made["output"], made["form"])).collect()
    got = Counter((r["doc_id"], r["text"], r["units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in rows)
    assert got == Counter((i, t, *infilled(i, t or "")) for i, t in texts)
    assert all(r["again"] == (r["text"] or "") for r in rows)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_pieces_equal_those_of_the_library(docs, texts):
    path = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = decode_pieces(encode_pieces(docs, path), path).collect()
    got = Counter((r["doc_id"], r["text"], tuple(np.frombuffer(r["ids"], "<u4").tolist()), r["decoded"]) for r in rows)
    wanted = [(i, t, library.encode(t or "", add_bos=True, add_eos=True)) for i, t in texts]
    assert got == Counter((i, t, tuple(ids), library.decode(ids)) for i, t, ids in wanted)
    assert encode_pieces(docs.limit(0), path).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1 :])


@pytest.mark.parametrize("largest", [100_000, 7])
def test_variants_match_brute_force(spark, largest):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 8))): rng.choice([3, 3, 4, 9, 20, 50]) for _ in range(600)} | {"q" * 5000: 3, "q" * 4999: 30}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for word, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(table, largest=largest).collect()}
    assert got == {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    rows = [("Straße STRASSE, straße—Àpple àpple",), ("naïve-naïve naïve x xx",), (None,), ("",), ("ÀPPLE 漢strasse",)]
    got = dict(word_counts(spark.createDataFrame(rows, "text string"), least_count=2).collect())
    assert got == {"straße": 2, "strasse": 2, "naïve": 3, "Àpple": 2}
