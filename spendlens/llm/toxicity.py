"""Toxicity of a text, by a convolutional network over hashed words.

A word's embedding is the sum of those of its hashed parts: the whole word, its first four
and five letters and its last four, so inflected and compounded insults are known too. Filters that span one, two and three words
run along the whole text, and the strongest answer of each, wherever it stands, decides
the score; so one insult counts the same in a short text and a long one. The network is
trained here in numpy, on every labelled document. Its embeddings start from how much more
often a part's documents are toxic than chance would have it, counted over all of them, which
spares it the search for rare words. From there each task fits a network to its own share of
the documents, and the mean of these networks is the result.

Scores are shifted for each language so that 0.7 is where toxic documents are told from
others best (by F1, on documents kept for calibration). The language is one predicted from
the text, and the thresholds come from counts over all documents kept for them. Null and empty texts score like a text of one unknown word. Rows without a label or
text are not learned from; without any labels every score is the same and below 0.7.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import deepcopy
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.language_id import ByteTagger, label_languages
from spendlens.session import shuffled, written

#: Words that a filter spans.
WIDTHS = (1, 2, 3)
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Least share of toxic documents above a language's threshold.
PRECISE = 0.7
NO_LETTER = re.compile(r"[\W\d_]+")
#: Hashed parts of a word.
PARTS = 4
#: Words whose parts a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Documents that one task fits a network to.
SHARE = 5000
#: Values of a network that are averaged together.
BLOCK = 2**14


class Words(dict):
    """Numbers words as they come and keeps the embedding rows of each one's parts; word 0 has no letters."""

    def __init__(self, rows: int):
        super().__init__()
        self.rows = rows
        self.new: list[tuple[int, ...]] = [(0,) * PARTS]
        self.parts = np.zeros((0, PARTS), np.int32)

    def __missing__(self, word: str) -> int:
        letters = word if word.isalpha() else NO_LETTER.sub("", word)
        if letters != word:  # the number of the same word without marks
            self[word] = found = self[letters]
            return found
        letters = letters.encode("utf-8", "replace")
        self[word] = found = len(self.parts) + len(self.new) if letters else 0
        if letters:
            parts = (letters, b"^" + letters[:4], b"^" + letters[:5], letters[-4:] + b"$")
            self.new.append(tuple([1 + crc32(p) % (self.rows - 1) for p in parts]))
        return found

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and where each text starts; zeros after a text keep filters within it."""
        words, starts = [], []
        for text in texts:
            starts.append(len(words))
            words += map(self.__getitem__, (text or "").lower().split())
            words += (0, 0, 0)
        self.parts = np.concatenate([self.parts, np.array(self.new, np.int32).reshape(-1, PARTS)])
        self.new = []
        return np.array(words, np.int32), np.array(starts, np.int64)


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


class ToxicityNet:
    """Embeddings, filters of several widths, maximum over positions, and a logistic output."""

    def __init__(self, rows: int = 2**17, size: int = 8, filters: int = 6, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.parts = rng.normal(0, 0.02, (rows, size)).astype("f4")
        self.parts[0] = 0
        self.filters = [rng.normal(0, 0.3, (w, size, filters)).astype("f4") for w in WIDTHS]
        for own in self.filters:
            own[0, 0] = np.abs(own[0, 0]) + 0.3
        self.out = np.full(filters * len(WIDTHS), 0.3, "f4")
        self.bias = np.full(1, -2, "f4")
        self.shifts: dict[str | None, float] = {None: 0.0}

    def embed(self, parts: np.ndarray) -> np.ndarray:
        """Word embeddings from the rows of their parts."""
        return self.parts[parts].sum(axis=1)

    def answers(self, embedded: np.ndarray) -> list[np.ndarray]:
        """For each width, every filter's answer at each place of a text."""
        found = []
        for own in self.filters:
            total = embedded @ own[0]
            for at in range(1, len(own)):
                total[:-at] += embedded[at:] @ own[at]
            found.append(total)
        return found

    def raw(self, embedded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The logit of each text, given the embeddings of all their words and where each starts."""
        strongest = [np.maximum.reduceat(a, starts, axis=0) for a in self.answers(embedded)]
        return np.tanh(np.concatenate(strongest, axis=1)) @ self.out + self.bias

    def parameters(self) -> list[np.ndarray]:
        return [self.parts, *self.filters, self.out, self.bias]

    def start_from(self, held: np.ndarray, toxic_held: np.ndarray, common: int = SHARE) -> None:
        """Set each part's first embedding value to the evidence that its documents are toxic more often than others.

        ``held`` and ``toxic_held`` count the documents and the toxic ones with each part; part 0 is in all of them.
        A part of more than ``common`` documents counts as one of so many with the same share of toxic ones:
        among very many documents the slightest difference would pass for evidence.
        """
        scale = np.minimum(1, common / np.maximum(held, 1))
        expected = held * (toxic_held[0] / held[0])
        self.parts[:, 0] = np.clip((toxic_held - expected) * scale / np.sqrt(expected * scale + 1) - 3, 0, 6) / 6
        self.parts[0] = 0

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, passes: int = 3, batch: int = 64, rate: float = 0.003) -> None:
        """Adam on the logistic loss; ``texts`` holds the parts of each text's words."""
        rng, step = np.random.default_rng(9), 0
        parameters = self.parameters()
        mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                step += 1
                for p, g, m, v in zip(parameters, self.gradients([texts[i] for i in chosen], toxic[chosen]), mean, square, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
                self.parts[0] = 0

    def gradients(self, texts: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
        """In the order of parts, filters by width, output and bias; only a filter's strongest answer passes one on."""
        n = self.filters[0].shape[2]
        embedded = [self.embed(own) for own in texts]
        answers = [self.answers(e) for e in embedded]
        places = [[a.argmax(axis=0) for a in own] for own in answers]
        strongest = np.array([np.concatenate([a.max(axis=0) for a in own]) for own in answers])
        active = np.tanh(strongest)
        wrong = (1 / (1 + np.exp(-(active @ self.out + self.bias))) - toxic) / len(texts)
        d_strongest = wrong[:, None] * self.out * (1 - active**2)
        d_parts, d_filters = np.zeros_like(self.parts), [np.zeros_like(f) for f in self.filters]
        for i, parts in enumerate(texts):
            for k, own in enumerate(self.filters):
                d = d_strongest[i, k * n : (k + 1) * n]
                for at in range(len(own)):
                    inside = places[i][k] + at < len(parts)
                    word = np.minimum(places[i][k] + at, len(parts) - 1)
                    d_filters[k][at] += embedded[i][word].T * (d * inside)
                    np.add.at(d_parts, parts[word], (own[at].T * (d * inside)[:, None])[:, None])
        return [d_parts, *d_filters, active.T @ wrong, wrong.sum(keepdims=True)]

    def calibrate(self, counts: pd.DataFrame, languages: list[str], least: int = 8) -> None:
        """For each language (and None for any other), the shift that puts its threshold at ``TOXIC``.

        ``counts`` has the documents ``n`` and the ``toxic`` ones of each ``lang_pred`` and ``raw`` logit.
        The threshold has the best F1 of those above which enough documents are toxic. A
        language with fewer than ``least`` toxic documents above every such threshold gets the
        strictest one found for another.
        """
        found, seen = {}, sorted(set(languages) & set(counts["lang_pred"]))
        for lang in [None, *seen]:
            own = counts if lang is None else counts[counts["lang_pred"] == lang]
            own = own.groupby("raw")[["n", "toxic"]].sum().sort_index(ascending=False)
            ranked, above, hits = own.index.to_numpy(), own["n"].to_numpy().cumsum(), own["toxic"].to_numpy().cumsum()
            f1 = np.where((hits >= PRECISE * above) & (hits >= least), 2 * hits / (above + hits[-1:].sum()), 0)
            if f1.max(initial=0) > 0:
                at = int(f1.argmax())
                found[lang] = float(ranked[at] + ranked[min(at + 1, len(ranked) - 1)]) / 2
        strictest = max(found.values(), default=float(counts["raw"].max()) + 1)
        self.shifts = {lang: logit(TOXIC) - found.get(lang, strictest) for lang in [None, *seen]}


class Reader:
    """Applies a network to whole texts, embedding each distinct word once."""

    def __init__(self, net: ToxicityNet):
        self.net, self.words, self.embedded = net, Words(len(net.parts)), np.zeros((0, net.parts.shape[1]), "f4")

    def logits(self, texts: pd.Series) -> np.ndarray:
        found = [np.zeros(0)]
        if len(self.words) > REMEMBERED:
            self.words, self.embedded = Words(len(self.net.parts)), self.embedded[:0]
        for at in range(0, len(texts), 200):  # so few texts' words are held at once
            numbers, starts = self.words.texts(texts.iloc[at : at + 200].tolist())
            self.embedded = np.concatenate([self.embedded, self.net.embed(self.words.parts[len(self.embedded) :])])
            found.append(self.net.raw(self.embedded[numbers], starts))
        return np.concatenate(found)


def count_parts(labelled: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """How many documents, and how many toxic ones, hold a word with each part; part 0 is in all of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, held, toxic_held = Words(rows), np.zeros(rows), np.zeros(rows)
        for batch in batches:
            if len(words) > REMEMBERED:
                words = Words(rows)
            for at in range(0, len(batch), 200):
                some = batch.iloc[at : at + 200]
                numbers, starts = words.texts(some["text"].tolist())
                for own, label in zip(np.split(numbers, starts[1:]), some["toxic"], strict=True):
                    parts = np.unique(words.parts[np.unique(own)])
                    held[parts] += 1
                    toxic_held[parts] += label
        part = np.flatnonzero(held)
        yield pd.DataFrame({"part": part, "held": held[part], "toxic": toxic_held[part]})

    counted = labelled.select("text", "toxic").mapInPandas(count, "part int, held double, toxic double")
    summed = counted.groupBy("part").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic")).toPandas()
    held, toxic_held = np.zeros(rows), np.zeros(rows)
    held[summed["part"]], toxic_held[summed["part"]] = summed["held"], summed["toxic"]
    return held, toxic_held


def fit_in_shares(net: ToxicityNet, labelled: DataFrame, shares: int) -> None:
    """Fit a copy of ``net`` to each of ``shares`` equal parts of the documents and make ``net`` their mean."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches]).sort_values(["text", "toxic"], kind="stable")
        if not len(rows):
            return
        own, words = deepcopy(net), Words(len(net.parts))
        numbers, starts = words.texts(rows["text"].tolist())
        own.fit(np.split(words.parts[numbers], starts[1:]), rows["toxic"].to_numpy("f4"))
        values = np.concatenate([p.ravel() for p in own.parameters()])
        blocks = [values[at : at + BLOCK].tobytes() for at in range(0, len(values), BLOCK)]
        yield pd.DataFrame({"block": range(len(blocks)), "values": blocks})

    def mean(own: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, "f4").astype("f8") for v in own["values"])
        return pd.DataFrame({"block": own["block"].iloc[:1], "values": [(total / len(own)).astype("f4").tobytes()]})

    schema = "block int, values binary"
    fitted = labelled.select("text", "toxic").repartition(shares).mapInPandas(fit, schema)
    blocks = fitted.groupBy("block").applyInPandas(mean, schema).toPandas().sort_values("block")
    values, at = np.frombuffer(b"".join(map(bytes, blocks["values"])), "f4"), 0
    for p in net.parameters():
        p[...] = values[at : at + p.size].reshape(p.shape)
        at += p.size


def learn_toxicity(docs: DataFrame, labels: DataFrame, languages: ByteTagger) -> ToxicityNet:
    """A network fitted on the texts of all rows of ``labels(doc_id, toxic)``.

    One text in three only calibrates it. ``languages`` tells the texts' languages.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropna()
    # Written once, as the steps below read it again and again and each would shuffle all texts anew.
    labelled = written(docs.select("doc_id", "text").dropna().join(shuffled(labels), "doc_id").select("text", "toxic"), "toxicity")
    kept = F.crc32(F.col("text").cast("binary")) % 3 == 0
    fitted, checked = labelled.where(~kept), labelled.where(kept)
    net = ToxicityNet()
    held, toxic_held = count_parts(fitted, len(net.parts))
    if not held[0]:  # all texts there are would only calibrate
        fitted = checked
        held, toxic_held = count_parts(fitted, len(net.parts))
    if not held[0]:
        net.shifts = {None: -5.0}
        return net
    net.start_from(held, toxic_held)
    fit_in_shares(net, fitted, -int(-held[0] // SHARE))
    counts = count_logits(net, checked, languages)
    net.calibrate(counts if len(counts) else count_logits(net, fitted, languages), languages.languages)
    return net


def count_logits(net: ToxicityNet, labelled: DataFrame, languages: ByteTagger) -> pd.DataFrame:
    """Documents ``n`` and ``toxic`` ones by predicted language and logit, to three decimals."""

    @F.pandas_udf("double")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(net)
        for texts in batches:
            yield pd.Series(reader.logits(texts), dtype="float64")

    found = label_languages(labelled, languages).select("lang_pred", "toxic", F.round(raw("text"), 3).alias("raw"))
    return found.groupBy("lang_pred", "raw").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas()


def score_toxicity(docs: DataFrame, net: ToxicityNet, text_col: str = "text", lang_col: str = "lang_pred") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        reader = Reader(net)
        for texts, languages in batches:
            shift = np.array([net.shifts.get(lang, net.shifts[None]) for lang in languages])
            yield pd.Series(1 / (1 + np.exp(-np.clip(reader.logits(texts) + shift, -30, 30))), dtype="float64")

    scored = docs.withColumn("score", score(F.col(text_col), F.col(lang_col)))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
