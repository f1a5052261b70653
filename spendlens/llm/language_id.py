"""Language of a text, by a recurrent network that reads bytes in both directions.

A gated recurrent unit reads each word's UTF-8 bytes forwards, another backwards, and
every byte gets a probability for each language from the two states there. A document's
probabilities are the mean over all its letters' bytes. State starts afresh with each
word, so a word's result holds wherever it stands and is computed once for a batch of
texts, however often it occurs. The network is trained here, in numpy, by backpropagation
through time.

Texts that are null or have no letter get ``und`` and score 0. Rows with a null text or
language are not learned from. With no labelled row at all every text is ``und``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
NO_LETTER = re.compile(r"[\W\d_]+")
#: Bytes read in one run; longer words, as in scripts without spaces, are read in several.
LONGEST = 32
#: Distinct words whose results a task keeps before it starts afresh.
REMEMBERED = 200_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """One direction of the network: a gated recurrent unit over bytes."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.byte = rng.normal(0, 0.3, (256, 3 * hidden)).astype("f4")
        self.state = rng.normal(0, 0.5 / np.sqrt(hidden), (hidden, 3 * hidden)).astype("f4")
        self.bias = np.zeros(3 * hidden, "f4")

    def read(self, sequences: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, (length, sequences, hidden), for sequences given as (length, sequences)."""
        n = len(self.state)
        h, out = np.zeros((sequences.shape[1], n), "f4"), np.empty((*sequences.shape, n), "f4")
        inputs = self.byte + self.bias
        for t, column in enumerate(sequences):
            x, u = inputs[column], h @ self.state
            gates = sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + reset * u[:, 2 * n :])
            if trace is not None:
                trace.append((h, keep, reset, new, u[:, 2 * n :]))
            h = out[t] = new + keep * (h - new)
        return out

    def learn(self, sequences: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of (byte, state, bias), back through time from the gradient of every state."""
        n = len(self.state)
        d_byte, d_state = np.zeros_like(self.byte), np.zeros_like(self.state)
        d_h = np.zeros_like(wanted[0])
        for t in reversed(range(len(sequences))):
            before, keep, reset, new, u_new = trace[t]
            d_h = d_h + wanted[t]
            d_new = d_h * (1 - keep) * (1 - new * new)
            d_keep = d_h * (before - new) * keep * (1 - keep)
            d_reset = d_new * u_new * reset * (1 - reset)
            d_x = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_u = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            np.add.at(d_byte, sequences[t], d_x)
            d_state += before.T @ d_u
            d_h = d_h * keep + d_u @ self.state.T
        return [d_byte, d_state, d_byte.sum(axis=0)]


class ByteTagger:
    """The whole network: two readers and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Reader(hidden, rng), Reader(hidden, rng)
        self.out = rng.normal(0, 0.1, (2 * hidden, len(languages))).astype("f4")
        self.out_bias = np.zeros(len(languages), "f4")

    def probabilities(self, sequences: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """(states, language probabilities) at every byte of equally long sequences, (length, sequences, ...)."""
        ahead = self.forward.read(sequences, traces[0])
        back = self.backward.read(sequences[::-1], traces[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = states @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return states, scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all bytes, in the order of :meth:`parameters`."""
        traces: tuple[list, list] = ([], [])
        states, wrong = self.probabilities(sequences, traces)
        wrong[:, np.arange(len(labels)), labels] -= 1
        wrong /= sequences.size
        n = len(self.forward.state)
        d_states = wrong @ self.out.T
        flat = states.reshape(-1, 2 * n).T @ wrong.reshape(-1, wrong.shape[2])
        ahead = self.forward.learn(sequences, traces[0], d_states[:, :, :n])
        back = self.backward.learn(sequences[::-1], traces[1], d_states[::-1, :, n:])
        return [*ahead, *back, flat, wrong.sum(axis=(0, 1))]

    def parameters(self) -> list[np.ndarray]:
        readers = [p for r in (self.forward, self.backward) for p in (r.byte, r.state, r.bias)]
        return [*readers, self.out, self.out_bias]

    def fit(self, words: list[bytes], labels: np.ndarray, passes: int = 3, batch: int = 256, rate: float = 0.01) -> None:
        """Adam over batches of equally long words."""
        rng = np.random.default_rng(11)
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        parameters = self.parameters()
        mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        step, steps = 0, passes * sum(-(-len(own) // batch) for own in by_length.values())
        for _ in range(passes):
            runs = [rng.permutation(own) for own in by_length.values()]
            batches = [run[at : at + batch] for run in runs for at in range(0, len(run), batch)]
            for chosen in (batches[i] for i in rng.permutation(len(batches))):
                step += 1
                pace = rate * (1 - step / (steps + 1))
                for p, g, m, v in zip(parameters, self.gradients(stacked([words[i] for i in chosen]), labels[chosen]), mean, square, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum over its bytes of their language probabilities."""
        sums, by_length = np.zeros((len(words), len(self.languages)), "f4"), defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for own in by_length.values():
            for at in range(0, len(own), 8192):
                some = own[at : at + 8192]
                sums[some] = self.probabilities(stacked([words[i] for i in some]))[1].sum(axis=0)
        return sums


def stacked(words: list[bytes]) -> np.ndarray:
    """Equally long words as a (length, words) table of bytes."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1).T


def runs_of_letters(token: str) -> list[bytes]:
    """The bytes of a token's letters, in runs of at most ``LONGEST``."""
    letters = token if token.isalpha() else NO_LETTER.sub("", token)
    if not letters.isalpha():  # numbers such as fractions are left
        letters = "".join(filter(str.isalpha, letters))
    letters = letters.encode("utf-8", "replace")
    return [letters[at : at + LONGEST] for at in range(0, len(letters), LONGEST)]


def learn_languages(labelled: DataFrame, documents: int = 300, words: int = 40_000, text_col: str = "text", lang_col: str = "lang") -> ByteTagger:
    """A network fitted on a sample: about ``documents`` texts and at most ``words`` words of each language."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    model = ByteTagger(sorted(sizes))
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(documents / n)) for k, n in sizes.items()], F.lit(0.0))
    by_lang = defaultdict(list)
    for text, lang in rows.where(F.rand(5) < share).limit(2 * documents * len(sizes) + 1).collect():
        by_lang[lang] += [run for token in text.lower().split() for run in runs_of_letters(token)]
    rng, found, labels = np.random.default_rng(3), [], []
    for i, lang in enumerate(model.languages):
        own = sorted(by_lang[lang])
        own = [own[k] for k in rng.permutation(len(own))[:words]]
        found += own
        labels += [i] * len(own)
    if found:
        model.fit(found, np.array(labels))
    return model


class Labeller:
    """Applies a network to whole texts, reading each distinct word once."""

    def __init__(self, model: ByteTagger):
        self.model, self.places, self.sums = model, {}, np.zeros((0, len(model.languages)), "f4")

    def _read(self, tokens: list[str]) -> None:
        runs, held, owner = {}, [], []  # the same letters among other marks are read once
        for i, token in enumerate(tokens):
            for run in runs_of_letters(token):
                held.append(runs.setdefault(run, len(runs)))
                owner.append(i)
        sums = np.zeros((len(tokens), len(self.model.languages)), "f4")
        if runs and self.model.languages:
            np.add.at(sums, owner, self.model.word_sums(list(runs))[held])
        self.places.update(zip(tokens, range(len(self.places), len(self.places) + len(tokens)), strict=True))
        self.sums = np.concatenate([self.sums, sums])

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Mean probability of each language over a text's letters; zeros where there are none."""
        tokens = [(text or "").lower().split() for text in texts]
        if len(self.places) > REMEMBERED:
            self.places, self.sums = {}, self.sums[:0]
        self._read(list(set().union(*tokens).difference(self.places)))
        sizes = np.array([*map(len, tokens)], int)
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(tokens)), int, sizes.sum())
        sums, starts = np.zeros((len(tokens), self.sums.shape[1])), np.cumsum(sizes) - sizes
        if len(places):
            sums[sizes > 0] = np.add.reduceat(self.sums[places], starts[sizes > 0], axis=0, dtype="f8")
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def label_languages(docs: DataFrame, model: ByteTagger, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the document's probability of that language."""

    @F.arrow_udf("lang_pred string, score double")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = Labeller(model)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            for at in range(0, len(texts), 500):  # so few texts and their words are held at once
                p = labeller.probabilities(texts.slice(at, 500).to_pylist())
                p = np.column_stack([p, np.zeros(len(p))])
                best = np.where(p.sum(axis=1) > 0, p.argmax(axis=1), len(model.languages))
                found = [pa.array(names[best], pa.string()), pa.array(p.max(axis=1).clip(0, 1), pa.float64())]
                yield pa.StructArray.from_arrays(found, names=["lang_pred", "score"])

    found = docs.withColumn("_label", label(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_label.lang_pred"), "score": F.col("_label.score")}).drop("_label")
