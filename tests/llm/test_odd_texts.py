"""Texts that once misled the operators: odd white space, stray quotes, unclosed tags, texts without a letter. All are made up."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm.html_text import Page
from spendlens.llm.language_id import UNDETERMINED, ByteTagger, label_languages, learn_languages
from spendlens.llm.pieces import PieceEncoder
from spendlens.llm.tokens import TextEncoder, vocabulary
from spendlens.llm.toxicity import learn_toxicity


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library_whatever_the_white_space(name):
    rng, own = random.Random(2), TextEncoder(vocabulary(name))
    library = Tokenizer.from_file(vocabulary(name))
    library.encode_special_tokens = True
    texts = ["".join(rng.choices(["word", "Next", " ", " ", "\n", "\t", "\xa0", "10", "é,", "　", "\r\n"], k=12)) for _ in range(3000)]
    for text in ["10\xa0km and 5\xa0kg\n\n\nNext line", *texts]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_marks_follow_it(name, monkeypatch):
    own, library, seen = TextEncoder(vocabulary(name)), Tokenizer.from_file(vocabulary(name)), []
    word = own._word
    monkeypatch.setattr(own, "_word", lambda *args: seen.append(args) or word(*args))
    text = "A house, house. house$$$ house!? house_ house' house"
    assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(seen) == 2


def test_usual_words_are_left_to_the_library_and_others_equal_it(monkeypatch):
    own, rng = PieceEncoder(vocabulary("piece_bpe_32k.model")), random.Random(4)
    slow, follows = [], own.follows
    monkeypatch.setattr(own, "follows", lambda *pair: slow.append(pair) or follows(*pair))
    usual = " ".join("".join(rng.choices("abeinorstÀß", k=rng.randint(1, 12))) for _ in range(2000))
    odd = ["".join(rng.choices(["word", " ", " ", "▁", "10", "é,", "漢", "$$", "ﬁ", "\u0301", "<s>", "\t", "x" * 101], k=12)) for _ in range(2000)]
    ids = [np.frombuffer(found, "<u4").tolist() for found in own.encode([usual])]
    assert ids == [own.library.encode(usual)] and not slow
    assert [np.frombuffer(found, "<u4").tolist() for found in own.encode(odd)] == own.library.encode(odd)


def test_texts_are_read_once_to_learn_toxicity(spark):
    read_rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read_rows.add(len(batch))
            yield batch

    docs = spark.range(60).selectExpr("id as doc_id", "if(id % 3 = 0, concat('vile ', id), concat('fine ', id)) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic")
    learn_toxicity(docs.mapInPandas(counted, docs.schema), labels, ByteTagger(["en"]))
    assert read_rows.value == 60


def read(html: str) -> str:
    page = Page(html)
    return page.text([True] * len(page.tags))


def test_quotes_outside_values_hide_no_text():
    assert read("<p title=it's>One</p><p class='a>b'>two</p> <i \">three</i> it's") == "One two three it's"
    assert read("a<!-- x > y") == "a"
    assert read("a <b>c</b><!-- never closed") == "a c"


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "</script ", "<!-", "<p x='"])
def test_a_long_page_of_broken_tags_is_read_at_once(piece):
    start = time.monotonic()
    Page("<script>x</script>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 3


def test_texts_without_a_letter_have_no_language(spark):
    rng = random.Random(3)
    words = {"en": ["the", "and", "with"], "de": ["und", "der", "nicht"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i in range(80) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "", "en"), (92, "12 !", None), (93, "½ ²", "de")], "doc_id int, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in label_languages(docs, learn_languages(docs)).collect()}
    assert {i: v for i, v in got.items() if i >= 90} == {i: (UNDETERMINED, 0.0) for i in (90, 91, 92, 93)}
    assert {v[0] for i, v in got.items() if i < 90} == {"en", "de"}
