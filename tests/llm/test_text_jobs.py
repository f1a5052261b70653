"""Text operators against brute force, round trips and odd rows, on small made-up texts."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendlens.llm import line_dedup
from spendlens.llm.decontamination import find_passages
from spendlens.llm.fingerprints import changes, likeness, merkle_tree
from spendlens.llm.html_text import Extractor, choose
from spendlens.llm.language_id import label_languages, learn_languages
from spendlens.llm.line_dedup import remove_repeated_lines
from spendlens.llm.packing import pack_documents
from spendlens.llm.simhash import near_duplicates
from spendlens.llm.token_files import read_token_files, write_token_files
from spendlens.llm.tokens import vocabulary
from spendlens.llm.toxicity import learn_toxicity, score_toxicity
from spendlens.llm.web_archives import mark_revisits, read_archives, write_archives

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, line string, token int, score double, words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Lines with copies and near copies, and odd rows: null, empty, blank, one long word, repeated ids and rows."""
    rng = random.Random(4)
    lines = [sentence(rng, rng.choice([1, 3, 6, 30, 60])) for _ in range(60)]
    for line in lines[:30]:
        words = line.split()
        words[rng.randrange(len(words))] = "changed"
        lines.append(" ".join(words))
    rows: list = [(i, "\n".join(rng.choices(lines, k=4))) for i in range(60)]
    return [*rows, (70, None), (71, ""), (72, " \n\t"), (73, "x" * 200_000), (None, rows[3][1]), (None, None), rows[5], rows[5], (5, "other text")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), "l", 1, 0.5, "w") for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def runs(line: str) -> set[tuple]:
    words = line.lower().split()
    words += [""] * (5 - len(words))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_repeated_lines_match_brute_force(docs, texts):
    order = sorted((-(2**63) if i is None else i, t) for i, t in texts if t is not None)
    first: dict[str, tuple] = {}
    for doc, text in order:
        for number, line in enumerate(text.split("\n")):
            if line.strip():
                first[line] = min(first.get(line, (2**63, "", 0)), (doc, number))
    similar = {
        max(a, b, key=first.get) for a, b in combinations(first, 2) if len(runs(a) & runs(b)) >= 0.8 * len(runs(a) | runs(b))
    }
    got = remove_repeated_lines(docs).select("doc_id", "text").collect()
    kept = sorted(line for r in got for line in set((r["text"] or "").split("\n")) if line.strip() and r["doc_id"] != 5)
    of_repeated_rows = {line for line in first if first[line][0] == 5}
    assert kept == sorted(set(first) - similar - of_repeated_rows)
    assert len(got) == len(texts)


def test_lines_that_share_a_single_run_by_chance_take_no_further_part(spark):
    rng = random.Random(6)
    run = sentence(rng, 15).replace(" ", "", 10)  # five words, longer than any others, so in every prefix
    lines = [f"{sentence(rng, 20)} {run} {sentence(rng, 20)}" for _ in range(6)]
    close = [lines[0], f"{lines[0]} more", "Short line.", "short line"]
    texts = spark.createDataFrame(enumerate([*lines, *close[1:]]), "doc long, text string").repartition(1)
    got = {r["line"] for r in line_dedup.lines_in_company(texts, 0.8).collect()}
    assert got == {r["line"] for r in texts.where(F.col("text").isin(close)).select(F.xxhash64("text").alias("line")).collect()}


def test_repeated_lines_do_not_depend_on_how_much_a_task_gathers(docs, monkeypatch):
    usual = sorted(remove_repeated_lines(docs).select("doc_id", "text", "removed_lines").collect(), key=str)
    monkeypatch.setattr(line_dedup, "HELD", 20)
    assert sorted(remove_repeated_lines(docs).select("doc_id", "text", "removed_lines").collect(), key=str) == usual


def test_only_tokens_of_many_lines_are_split_and_all_their_lines_meet(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP", 4)
    rows = [(1, line) for line in range(-6, 7)] + [(token, line) for token in range(2, 40) for line in range(3)]
    groups: dict[tuple, set] = {}
    split = line_dedup.split_common(spark.createDataFrame(rows, "token long, line long")).collect()
    for r in split:
        groups.setdefault((r["token"], r["slot"]), set()).add(r["line"])
    met = {pair for (token, _), lines in groups.items() if token == 1 for pair in combinations(sorted(lines), 2)}
    assert met == set(combinations(range(-6, 7), 2))
    assert sum(r["token"] > 1 for r in split) == 38 * 3


def test_benchmark_items_are_found_whole_and_nearly_whole(spark, docs):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (15, 40, 60)]
    close = items[2].replace(items[2].split()[1], "changed", 1)
    rows = [(1, f"{sentence(rng, 30)} {items[0].upper()}. {sentence(rng, 9)}"), (2, close), (3, sentence(rng, 80)), (4, None), (5, items[1][: len(items[1]) // 2])]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id int, text string")
    got = {r["doc_id"]: r["passages"] for r in find_passages(spark.createDataFrame(rows, "doc_id int, text string"), benchmark).collect()}
    assert {k: [p["item_id"] for p in v] for k, v in got.items()} == {1: [0], 2: [2], 3: [], 4: [], 5: []}
    assert (got[1][0]["first_word"], got[1][0]["words"], got[1][0]["similarity"]) == (30, 15, 1.0)
    assert find_passages(docs, benchmark.limit(0)).where(F.size("passages") > 0).count() == 0


def test_items_with_one_word_changed_are_all_found(spark):
    rng = random.Random(12)
    items = [(i, sentence(rng, 50)) for i in range(1000)]
    changed = [(i, " ".join([*text.split()[:25], "changed", *text.split()[26:]])) for i, text in items]
    found = find_passages(spark.createDataFrame(changed, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert [r["doc_id"] for r in found.collect() if [p["item_id"] for p in r["passages"]] != [r["doc_id"]]] == []


def test_documents_slightly_shorter_than_every_item_are_found(spark):
    rng = random.Random(13)
    items = [(i, sentence(rng, 50)) for i in range(5)]
    rows = [(i, text.rsplit(" ", 1)[0]) for i, text in items] + [(5, items[0][1][:100])]
    found = find_passages(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {r["doc_id"]: [(p["item_id"], p["first_word"], p["words"]) for p in r["passages"]] for r in found.collect()} == {
        **{i: [(i, 0, 49)] for i in range(5)}, 5: []
    }


def test_page_text_leaves_out_all_but_the_article():
    extractor = Extractor()
    page = (
        '<html><head><title>T</title><style>p{}</style><script>"</p>"</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        '<div class="cookie notice">We use cookies.</div><article><h1>A &amp; B</h1><p><b>First</b>  part,<br>goes\non.<p>Second one.</p></article>'
        '<section class="comments"><div class="comment"><p>Nice post, thanks.</p></div></section><footer>&copy; me</footer></body></html>'
    )
    assert extractor.texts([page, None, "", "<nav></nav>"]) == ["A & B First part, goes on. Second one.", "", "", ""]
    assert choose([0, 0, 1, 0], [1, -3, 2, 1]) == [True, False, False, True]


def test_near_duplicates_match_brute_force(docs, texts):
    got = near_duplicates(docs).collect()
    prints = {r["fingerprint"] for r in got}
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (int(a, 16) ^ int(b, 16)).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    smallest: dict = {}
    for r in got:
        if r["doc_id"] is not None:
            own = group[r["fingerprint"]]
            smallest[own] = min(smallest.get(own, 10**9), r["doc_id"])
    assert len(got) == len(texts)
    assert all(r["component_id"] == smallest.get(group[r["fingerprint"]]) for r in got)


def test_packing_and_token_files_keep_every_id(docs, texts, tmp_path):
    pieces = pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=64).toPandas()
    assert pieces["length"].between(1, 64).all() and (pieces["piece"] == 0).sum() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    back = read_token_files(write_token_files(docs, str(tmp_path), vocabulary("byte_bpe_50k.json"), 2)).toPandas().sort_values("start")
    assert len(back) == len(texts) and back["start"].tolist() == [0, *back["n_tokens"].cumsum().tolist()[:-1]]
    empty = zlib.crc32((2).to_bytes(4, "little"))
    assert (back[back["doc_id"].isin([70, 71])]["ids_crc32"] == empty).all()


def test_archives_return_every_payload(spark, tmp_path):
    page = "<p>" + "é" * 100
    rows = [(1, "u", page), (2, None, page), (3, "u 3", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = read_archives(write_archives(mark_revisits(pages, "page_id", "url", "html"), str(tmp_path))).collect()
    assert sorted((r["record_id"] or 0, r["record_type"], r["refers_to"]) for r in got) == [
        (0, "revisit", 1), (1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "response", None), (5, "response", None)
    ]
    assert {r["record_id"]: bytes(r["payload"]).decode() for r in got if r["payload"] is not None} == {1: page, 3: "short", 4: "short", 5: ""}


def test_fingerprint_trees_locate_an_edit():
    old = "One two three. Four five six.\nSeven eight nine.\n" * 20
    new = old.replace("Seven eight nine.", "Seven eight ten.", 1)
    a, b = merkle_tree(old), merkle_tree(new)
    assert a.hash != b.hash and a.hash == merkle_tree(str(old)).hash and likeness(a, a) == 1 and likeness(a, b) > 0.9
    assert [new[start:end].strip() for start, end in changes(a, b)] == ["Seven eight ten."]


def test_languages_and_toxicity_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    known, held = (docs.where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1 if out else F.crc32(F.col("doc_id").cast("string")) % 3 != 1) for out in (False, True))
    languages = learn_languages(known)
    labelled = label_languages(held, languages)
    assert labelled.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = score_toxicity(labelled.select("doc_id", "text", "lang_pred"), learn_toxicity(known, labels, languages))
    found = scored.join(labels, "doc_id").where("toxic is not null").toPandas()
    both = ((found["toxic"] == 1) & (found["predicted"] == 1)).sum()
    assert both >= 0.5 * (found["toxic"] == 1).sum() and both >= 0.7 * found["predicted"].sum()


def test_toxicity_is_learned_from_every_labelled_document(spark):
    """Texts and insults are made up for the test; each insult is so rare that a sample would miss it."""
    rng = random.Random(8)
    insults = ["".join(rng.choices("pqrstuvw", k=7)) for _ in range(100)]
    rows = [(i, f"{sentence(rng, 3)} {insults[i % 4000] if i % 4000 < 100 else ''}", int(i % 4000 < 100)) for i in range(48_000)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("lang", F.lit(None).cast("string"))
    net = learn_toxicity(known, known.select("doc_id", "toxic"), learn_languages(known.limit(0)))
    asked = spark.createDataFrame([(f"{sentence(rng, 3)} {word}", None) for word in insults], "text string, lang_pred string")
    assert score_toxicity(asked, net).where("predicted = 1").count() >= 90


def test_texts_without_any_known_language_are_undetermined_and_stay(spark):
    rows = [(1, "one two", None), (2, "été", None), (3, "12 3.", None), (4, None, None), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = learn_languages(docs)
    labelled = label_languages(docs, languages)
    assert {(r["lang_pred"], r["score"]) for r in labelled.collect()} == {("und", 0.0)}
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    assert score_toxicity(labelled.drop("score"), learn_toxicity(docs, labels, languages)).where("score between 0 and 1").count() == 5
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2] and kept.columns == docs.columns


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, sentence(random.Random(1), 20)), (2, None)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs.limit(0) if empty else docs
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        rows = got.collect()
        assert bool(rows) != empty, name
        assert name == "sequence packing" or got.columns == docs.columns
