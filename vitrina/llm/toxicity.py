"""Toxicity scores by the votes of the nearest labelled examples.

Terms are words and word beginnings that occur unevenly with the label.
Documents and examples are TF-IDF vectors of these terms, with frequencies from
all documents. Examples lie in blocks of an inverted index that knows each
term's largest weight in each block; the blocks are read from the highest
possible cosine down, until none can hold a nearer example. Neighbours vote by
their cosine, and a logistic curve fitted on the examples' own votes, each
without itself, turns the share of votes into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.bpe import in_batches
from vitrina.llm.examples import labelled_sample
from vitrina.session import cut_lineage

WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5)
LEAST_DOCUMENTS = 3  # that hold a term, for it to tell anything
PLAIN = 1.0  # rarity of all other words taken together, against which telling ones stand out
BLOCK = 64
EVIDENCE = 3


def terms_of(word: str) -> list[str]:
    """A word and its longer beginnings, marked by a hyphen, so that inflected and compound forms meet."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def uneven_terms(sample: DataFrame) -> list[str]:
    """Terms whose presence in a document tells something about its label."""
    schema = pa.schema([("term", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Counter(), Counter()]
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[label].update({term for word in set(WORD.findall(text.lower())) for term in terms_of(word)})
        return in_batches(((t, found[0][t], found[1][t]) for t in found[0] | found[1]), schema, lambda row: 40)

    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return []
    counts = sample.select("text", "label").mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").cast("double").alias("a"), F.sum("toxic").cast("double").alias("b"))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    a, b, share = F.col("a"), F.col("b"), (F.col("a") + F.col("b")) / (n0 + n1)
    ratio = 2 * (part(a, share * n0) + part(b, share * n1) + part(n0 - a, (1 - share) * n0) + part(n1 - b, (1 - share) * n1))
    rated = cut_lineage(counts.where(F.col("a") + F.col("b") >= LEAST_DOCUMENTS).select("term", ratio.alias("ratio")), "terms")
    least = 2 * math.log(max(rated.count(), 1))  # about one term passes by chance, however many there are
    told = {row["term"]: row["ratio"] for row in rated.where(F.col("ratio") >= least).collect()}  # of a bounded sample
    # A longer term has to tell more than its beginnings do.
    return sorted(t for t, r in told.items() if all(told.get(b, 0) < r for b in terms_of(t.rstrip("-")) if b != t and len(b) <= len(t) + 1 - t.endswith("-")))


class Profiles:
    """Texts as sorted (term number, times) pairs; the last number stands for all other words, rounded to a power of two."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.number = {term: i for i, term in enumerate(terms)}
        self.memo: dict[str, tuple[int, ...]] = {}

    def __reduce__(self):
        return Profiles, (self.terms,)

    def of(self, text: str | None) -> tuple[tuple[int, int], ...]:
        memo, found, words = self.memo, [], WORD.findall((text or "").lower())
        for word in words:
            known = memo.get(word)
            if known is None:
                if len(memo) > 500_000:
                    memo.clear()
                known = memo[word] = tuple(self.number[t] for t in terms_of(word) if t in self.number)
            if known:
                found += known
        plain = len(words) - len(found)
        return (*sorted(Counter(found).items()), *([(len(self.terms), 1 << plain.bit_length() - 1)] if plain > 0 else []))


def document_frequencies(docs: DataFrame, profiles: Profiles, text_col: str) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and how many documents there are."""
    size = len(profiles.terms) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            found[size] += len(batch)
            for text in batch["text"]:
                found[[term for term, _ in profiles.of(text)]] += 1
        yield pd.DataFrame({"term": np.arange(size + 1), "n": found})

    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(size + 1, np.int64)
    for row in rows:  # one per term
        found[row["term"]] = row["n"]
    return found[:size], int(found[size])


class NearestExamples:
    """A block-max inverted index of example profiles; equal profiles are one entry with several votes."""

    def __init__(self, examples: list[tuple[int, int, tuple]], rarity: np.ndarray, neighbours: int):
        self.rarity, self.neighbours = rarity, neighbours
        votes: dict[tuple, list] = {}
        for doc, label, profile in sorted(examples):
            entry = votes.setdefault(profile, [0, 0, None])
            entry[0] += 1
            entry[1] += label
            entry[2] = doc if entry[2] is None else entry[2]
        self.prior = (sum(v[1] for v in votes.values()) + 0.5) / (sum(v[0] for v in votes.values()) + 1)
        self.wordless = votes.pop((), [0, 0, None])
        self.profiles = sorted(votes)  # neighbours in a block share terms, which keeps its bounds tight
        self.votes = np.array([votes[p][:2] for p in self.profiles], float).reshape(-1, 2)
        self.docs = [votes[p][2] for p in self.profiles]
        blocks = -(-len(self.profiles) // BLOCK)
        self.most = np.zeros((len(rarity), blocks))
        self.postings: dict[tuple[int, int], tuple[list, list]] = defaultdict(lambda: ([], []))
        for at, profile in enumerate(self.profiles):
            for term, weight in zip(*self.vector(profile)):
                block, place = divmod(at, BLOCK)
                self.most[term, block] = max(self.most[term, block], weight)
                places, weights = self.postings[int(term), block]
                places.append(place)
                weights.append(weight)
        self.postings = {key: (np.array(p), np.array(w)) for key, (p, w) in self.postings.items()}
        self.memo: dict[tuple, tuple] = {}

    def vector(self, profile: tuple) -> tuple[np.ndarray, np.ndarray]:
        terms, times = np.array(profile).T
        weights = (1 + np.log(times)) * self.rarity[terms]
        return terms, weights / np.sqrt((weights ** 2).sum())

    def nearest(self, profile: tuple) -> tuple[np.ndarray, np.ndarray]:
        """The entries with the highest cosines and these cosines, exactly."""
        terms, weights = self.vector(profile)
        bounds = weights @ self.most[terms]
        entries, cosines = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(entries) >= self.neighbours and bounds[block] < cosines[-1]:
                break
            found = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights):
                if (term, block) in self.postings:
                    places, held = self.postings[term, block]
                    found[places] += weight * held
            places = np.flatnonzero(found)
            entries, cosines = np.append(entries, block * BLOCK + places), np.append(cosines, found[places])
            order = np.lexsort((entries, -cosines))[:self.neighbours]
            entries, cosines = entries[order], cosines[order]
        return entries, cosines

    def share(self, profile: tuple, own: int | None = None) -> tuple[float, list]:
        """Log-odds of the votes, and the nearest examples; ``own`` is the label of an example that doesn't vote on itself."""
        if profile:
            entries, cosines = self.nearest(profile)
            force, votes = np.minimum(cosines, 1) ** 4, self.votes[entries].copy()
        else:
            entries, force, votes = np.zeros(0, int), np.ones(1), np.array([self.wordless[:2]], float)
        if own is not None and len(votes):  # an example is its own nearest
            at = next((i for i, e in enumerate(entries) if self.profiles[e] == profile), 0)
            votes[at] -= (1, own)
        # Many equal examples shouldn't drown all others.
        scale = force / np.sqrt(np.maximum(votes[:, 0], 1))
        ones, everyone = float(scale @ votes[:, 1]) + self.prior, float(scale @ votes[:, 0]) + 1
        share = min(max(ones / everyone, 1e-4), 1 - 1e-4)
        return float(np.log(share / (1 - share))), [(self.docs[e], float(c)) for e, c in zip(entries[:EVIDENCE], force[:EVIDENCE] ** 0.25)]

    def own_odds(self, entry: int) -> list[tuple[float, int, float]]:
        """(log-odds, label, times) of an entry's examples, which don't vote on themselves; the entry after the last has no words."""
        profile, (everyone, ones) = (self.profiles[entry], self.votes[entry]) if entry < len(self.profiles) else ((), self.wordless[:2])
        return [(self.share(profile, label)[0], label, float(times)) for label, times in ((1, ones), (0, everyone - ones)) if times]

    def score(self, profile: tuple, curve: tuple[float, float]) -> tuple[float, list]:
        known = self.memo.get(profile)
        if known is None:
            if len(self.memo) > 200_000:
                self.memo.clear()
            odds, evidence = self.share(profile)
            known = self.memo[profile] = (1 / (1 + float(np.exp(-np.clip(curve[0] + curve[1] * odds, -30, 30)))), evidence)
        return known


def fitted_curve(spark: SparkSession, index: Broadcast) -> tuple[float, float]:
    """Shift and slope of the logistic curve that fits the examples' labels; the searches run as tasks."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([case for entry in batch["id"] for case in index.value[1].own_odds(entry)], columns=["odds", "label", "times"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    cases = spark.range(0, len(index.value[1].profiles) + 1, 1, tasks).mapInPandas(search, "odds double, label int, times double").collect()  # two per example at most
    if not cases:
        return 0.0, 1.0
    x, y, n = np.array(sorted(map(tuple, cases)), float).T
    design, fit = np.stack([np.ones_like(x), x], 1), np.array([0.0, 1.0])
    for _ in range(25):  # Newton steps with a weak pull to the votes themselves
        chance = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (n * (chance - y)) + (fit - [0, 1])
        bend = (design.T * (n * chance * (1 - chance))) @ design + np.eye(2)
        fit = fit - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(fit[0]), float(max(fit[1], 0.1))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, usable: Column, label_col: str = "toxic", most_examples: int = 20_000,
                    neighbours: int = 25, id_col: str = "doc_id", text_col: str = "text") -> Callable[[Column], Column]:
    """Makes a column (score, evidence) from a column of texts: how likely the label is 1, and the nearest examples.

    At most ``most_examples`` labelled documents whose label row is ``usable``
    become examples. ``evidence`` lists examples as (doc_id, cosine). Texts without
    words, null ones included, get the rate of such examples and no evidence.
    """
    sample = labelled_sample(docs, labels, label_col, usable, most_examples, id_col, text_col)
    profiles = Profiles(uneven_terms(sample))
    frequency, total = document_frequencies(docs, profiles, text_col)
    rarity = np.append(np.log((total + 1) / (frequency[:-1] + 0.5)) + 1e-3, PLAIN)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"term": t, "times": n} for t, n in profiles.of(text)] for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "profile": found})

    known = sample.mapInPandas(profile, "id long, label int, profile array<struct<term int, times int>>").collect()  # bounded sample
    examples = [(row["id"], row["label"], tuple(map(tuple, row["profile"]))) for row in known]
    index = docs.sparkSession.sparkContext.broadcast((profiles, NearestExamples(examples, rarity, neighbours)))
    curve = fitted_curve(docs.sparkSession, index)

    @F.pandas_udf("score double, evidence array<struct<doc_id long, cosine double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        profiles, nearest = index.value
        found = [nearest.score(profiles.of(text), curve) for text in texts]
        return pd.DataFrame({"score": [s for s, _ in found], "evidence": [[{"doc_id": d, "cosine": c} for d, c in e] for _, e in found]})

    return score
