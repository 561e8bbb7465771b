"""Quality scores from random-indexing word vectors and a small neural network.

Every frequent token has a sparse random index vector; its word vector is the
sum of the index vectors of its neighbours in all documents. Rare words share
the vector of their shape. A document's features are the mean and the spread of
its words' vectors, from which a two-layer network, fitted on a bounded sample
of labelled documents, gives a probability calibrated by temperature.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.bpe import in_batches
from vitrina.llm.examples import labelled_sample

WORDS = 1000
WORDS_HELD = 500_000  # different tokens that a task counts before it hands them on
SIZE = 48  # of a word vector
NEIGHBOURS = 2
TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEATED = "<repeated>"


def shape_of(token: str) -> str:
    """What stands for a rare token: its kind, case and rough length, or its first mark."""
    if not (token[0].isalnum() or token[0] == "_"):
        return f"<{token[0]}{min(len(token), 4)}>"
    kind = "9" if token.isdigit() else "A" if token.isupper() else "a" if token.islower() else "Aa" if token.istitle() else "*"
    return f"<{kind}{min(len(token) // 4, 4)}>"


class Tokens(dict):
    """Numbers of the vocabulary's words; other tokens get that of their shape, or 0 for a shape never seen."""

    def __init__(self, words: list[str]):
        super().__init__((word, i + 1) for i, word in enumerate(words))
        self.words, self.size = words, len(words) + 1

    def __reduce__(self):
        return Tokens, (self.words,)

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
            self.update((word, i + 1) for i, word in enumerate(self.words))
        found = self[token] = dict.get(self, shape_of(token), 0)
        return found

    def numbers(self, text: str | None) -> np.ndarray:
        """One number per token; a token that repeats the one before counts as a repetition."""
        found = TOKEN.findall(text or "")
        ids = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        if len(ids) > 1:
            same = np.flatnonzero(ids[1:] == ids[:-1])
            again = [i + 1 for i in same.tolist() if found[i] == found[i + 1]]
            ids[again] = dict.get(self, REPEATED, 0)
        return ids


def frequent_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent tokens and shapes of all documents."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def told(found: Counter) -> Iterator[pa.RecordBatch]:
        shapes = Counter()
        for word, n in found.items():
            shapes[word if word == REPEATED else shape_of(word)] += n
        return in_batches(iter((found | shapes).items()), schema, lambda row: 40)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = TOKEN.findall(text or "")
                found.update(words)
                found[REPEATED] += sum(map(eq, words, islice(words, 1, None)))
                if len(found) > WORDS_HELD:
                    yield from told(found)
                    found = Counter()
        yield from told(found)

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    top = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in top.orderBy(F.desc("n"), "word").limit(WORDS).collect()]


def index_vectors(size: int) -> np.ndarray:
    """A few random signs in each row."""
    random = np.random.default_rng(11)
    return random.choice([-1.0, 0.0, 1.0], (size, SIZE), p=[0.1, 0.8, 0.1])


def word_vectors(docs: DataFrame, tokens: Tokens, text_col: str = "text") -> np.ndarray:
    """One unit vector per word, from its neighbours in all documents."""
    size = tokens.size

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near = np.zeros(size * size)
        for batch in batches:
            for text in batch["text"]:
                ids = tokens.numbers(text)
                for step in range(1, NEIGHBOURS + 1):
                    pairs, times = np.unique(ids[:-step] * size + ids[step:], return_counts=True)
                    near[pairs] += times
        near = near.reshape(size, size)
        sums = (near + near.T) @ index_vectors(size)
        yield pd.DataFrame({"word": np.arange(size), "vector": list(sums)})

    sums = [F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(SIZE)]
    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInPandas(gather, "word int, vector array<double>").groupBy("word").agg(*sums).collect()
    vectors = np.zeros((size, SIZE))
    for row in rows:  # one per word of the vocabulary
        vectors[row[0]] = row[1:]
    own = index_vectors(size) / 4  # tells apart words that keep the same company
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9) + own


def pooled(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors, and its length; zeros for a document without words."""
    if not len(ids):
        return np.zeros(2 * SIZE + 1)
    times = np.bincount(ids, minlength=len(vectors))
    used = np.flatnonzero(times)
    share, found = times[used] / len(ids), vectors[used]
    mean = share @ found
    return np.concatenate([mean, np.sqrt(np.maximum(share @ found ** 2 - mean ** 2, 0)), [np.log1p(len(ids)) / 8]])


class Network:
    """One hidden layer, fitted by Adam; a temperature from rows kept aside calibrates it."""

    HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 60, 256, 0.01, 1e-4

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        random = np.random.default_rng(5)
        self.centre, self.scale = features.mean(0), features.std(0) + 1e-6
        x, y = (features - self.centre) / self.scale, labels.astype(float)
        aside = random.random(len(x)) < 0.15
        self.weights = [random.standard_normal((x.shape[1], self.HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(self.HIDDEN),
                        random.standard_normal(self.HIDDEN) / np.sqrt(self.HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        first, second, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        rows = np.flatnonzero(~aside)
        for _ in range(self.EPOCHS):
            for batch in np.array_split(random.permutation(rows), max(1, len(rows) // self.BATCH)):
                step += 1
                for k, slope in enumerate(self._slopes(x[batch], y[batch])):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    self.weights[k] = self.weights[k] - self.RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        if aside.any():
            raw, target = self._raw(x[aside]), y[aside]
            losses = {t: np.logaddexp(0, -(2 * target - 1) * raw / t).mean() for t in np.geomspace(0.5, 10, 60)}
            self.temperature = min(losses, key=losses.get)

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        inner, bias, outer, _ = self.weights
        hidden = np.maximum(0, x @ inner + bias)
        gap = (1 / (1 + np.exp(-np.clip(self._raw(x), -40, 40))) - y) / max(len(x), 1)
        back = np.outer(gap, outer) * (hidden > 0)
        return [x.T @ back + self.DECAY * inner, back.sum(0), hidden.T @ gap + self.DECAY * outer, np.array([gap.sum()])]

    def _raw(self, x: np.ndarray) -> np.ndarray:
        inner, bias, outer, shift = self.weights
        return np.maximum(0, x @ inner + bias) @ outer + shift

    def score(self, features: np.ndarray) -> np.ndarray:
        raw = self._raw((features - self.centre) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


def quality_scorer(docs: DataFrame, labels: DataFrame, usable: Column, label_col: str = "quality", most_examples: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> Callable[[Column], Column]:
    """Makes a column of scores from a column of whole texts: how likely the label is 1.

    The network learns from at most ``most_examples`` labelled documents whose
    label row is ``usable``; the vocabulary and its vectors come from all
    documents. Null and empty texts get the score of a text without words.
    Without any label every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, usable, most_examples, id_col, text_col)
    tokens = Tokens(frequent_words(docs, text_col))
    vectors = word_vectors(docs, tokens, text_col)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "features": [pooled(tokens.numbers(text), vectors) for text in batch["text"]]})

    known = sample.mapInPandas(features, "id long, label int, features array<double>").toPandas().sort_values("id", kind="stable")
    network = Network(np.stack(known["features"].to_numpy()), known["label"].to_numpy()) if len(known) else None
    model = docs.sparkSession.sparkContext.broadcast((tokens, vectors, network))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        tokens, vectors, network = model.value
        if network is None or not len(texts):
            return pd.Series(0.5, index=texts.index, dtype=float)
        return pd.Series(network.score(np.stack([pooled(tokens.numbers(text), vectors) for text in texts])))

    return score
