"""Toxicity scores from weak supervision.

Many weak voters look for a word of a lexicon or for words that start with a pattern. A
generative model estimates, from the votes and what is known of the voters, how often each voter fires on
toxic and on clean texts and how far voters repeat each other. Its posterior labels train
a linear classifier over the same voters, which scores every text.

The voters themselves are the words and beginnings of words that stand out in texts marked
toxic. Defined results: a NULL or blank text gets the score of a text without any voter;
NULL labels are not learned from; every row is returned with its other columns, and columns
named like the new ones are replaced; without any voter all scores are 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.language import held_out
from riskloom.llm.ragged import distinct_words, slices
from riskloom.llm.workers import map_batches
from riskloom.session import materialize

#: About so many texts of each label are learned from, chosen by a hash of their text.
TRAINING_TEXTS = 5_000
CANDIDATES = 5_000
PATTERN_LETTERS = (4, 5, 6)
#: A voter occurs in so many toxic texts at least, in such a share of them, and so many times
#: as often as in clean ones.
LEAST_TEXTS = 3
LEAST_SHARE = 0.01
LEAST_LIFT = 60
#: Correlation from which on voters share their vote.
STRONG = 0.5
ROUNDS = 50
CACHED_WORDS = 200_000

_letters = regex.compile(r"\p{L}+").findall


@dataclass
class ToxicityModel:
    """Weights of the voters; ``voters`` maps a word, or a beginning of words and ``*``, to its place."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float
    cache: dict[bytes, list[int]] = field(default_factory=dict)

    def fired(self, word: bytes) -> list[int]:
        """The voters that a word sets off."""
        if (known := self.cache.get(word)) is not None:
            return known
        found = []
        for part in _letters(word.decode("utf-8", "replace").lower()):
            for term in (part, *(part[:size] + "*" for size in PATTERN_LETTERS if len(part) >= size)):
                if term in self.voters:
                    found.append(self.voters[term])
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        self.cache[word] = found
        return found


def _longer_than(size: int) -> Callable[[Column], Column]:
    return lambda word: F.length(word) > size


def _start(size: int) -> Callable[[Column], Column]:
    return lambda word: F.concat(F.left(word, F.lit(size)), F.lit("*"))


def _terms(text_col: str) -> Column:
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(r"(\p{L}+)")))
    starts = [F.transform(F.filter(words, _longer_than(size - 1)), _start(size)) for size in PATTERN_LETTERS]
    return F.array_distinct(F.concat(words, *starts))


def _unrelated(terms: list[str]) -> list[str]:
    """The terms that neither continue nor start an earlier one, so that a word sets off one voter."""
    chosen: list[str] = []
    for term in terms:
        stem = term.rstrip("*")
        if not any(stem.startswith(other.rstrip("*")) or other.startswith(stem) for other in chosen):
            chosen.append(term)
    return chosen


def label_model(votes: np.ndarray, balance: float, lift: np.ndarray) -> np.ndarray:
    """The probability that each row of the 0/1 matrix ``votes`` is toxic, learned from the votes.

    ``balance`` is the share of toxic rows; ``lift`` tells how many times as often a voter
    fires on toxic texts at least, so the classes can't settle on other groups of texts.
    Expectation-maximisation of two classes with a firing rate per voter. Voters that fire
    together within a class share one vote: each counts by the inverse of its summed
    strong correlations with all voters.
    """
    posterior = np.clip(votes.sum(axis=1) > 0, 0.02, 0.98).astype(float)
    quiet = votes.sum(axis=1) == 0
    for _ in range(ROUNDS):
        before = posterior
        toxic = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        clean = ((1 - posterior) @ votes + 0.01) / ((1 - posterior).sum() + 1)
        clean = np.minimum(clean, toxic / lift)
        expected = np.outer(posterior, toxic) + np.outer(1 - posterior, clean)
        rest = votes - expected
        covariance = rest.T @ rest / len(votes)
        spread = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
        correlation = covariance / np.outer(spread, spread)
        share = 1 / np.maximum(np.where(correlation > STRONG, correlation, 0).sum(axis=1), 1)
        # A single silent voter says nothing; that all are silent is a vote for a clean text.
        missed = (posterior[quiet].sum() + 0.01) / (posterior.sum() + 1)
        passed = ((1 - posterior[quiet]).sum() + 0.1) / ((1 - posterior).sum() + 1)
        odds = (np.log(balance / (1 - balance)) + votes @ (np.log(toxic / clean) * share)
                + quiet * np.log(missed / passed))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(posterior - before).max() < 1e-4:
            break
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, penalty: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by Newton's method."""
    rows = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.diag([*np.full(votes.shape[1], penalty), 1e-6])
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - target) + ridge @ weights
        curve = (rows * (guess * (1 - guess) + 1e-6)[:, None]).T @ rows + ridge
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Find voters in the labelled rows where ``usable`` holds, and fit the models on a bounded sample."""
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("toxic IN (0, 1)")
    texts = docs.where(F.lit(True) if usable is None else usable).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    counts = dict(marked.groupBy("toxic").count().collect())
    step = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, max(1, n // TRAINING_TEXTS))]) \
        if counts else F.lit(None)
    chosen = marked.where(F.pmod(F.xxhash64("id"), step[F.col("toxic")]) == 0) if counts else marked
    # At most twice TRAINING_TEXTS ids of each label, whatever the size of the corpus.
    sample = materialize(texts.join(F.broadcast(chosen), "id").select("toxic", _terms("text").alias("terms")).distinct(),
                         "toxicity-sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel({}, np.zeros(0), -30.0)
    often = (sample.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    lift = (F.col("bad") / sizes[1]) / ((F.col("good") + 0.5) / sizes[0])
    found = (often.withColumn("lift", lift).where((F.col("bad") >= max(LEAST_TEXTS, LEAST_SHARE * sizes[1])) & (F.col("lift") >= LEAST_LIFT))
             .orderBy(F.desc("bad"), "good", F.desc(F.length("term")), "term").limit(CANDIDATES).collect())
    voters = {term: at for at, term in enumerate(_unrelated([row.term for row in found]))}
    if not voters:
        return ToxicityModel({}, np.zeros(0), -30.0)
    lifts = {row.term: row.lift for row in found}
    known = F.array(*map(F.lit, voters))
    rows = sample.select(F.array_intersect("terms", known).alias("terms")).collect()
    votes = np.zeros((len(rows), len(voters)))
    for at, row in enumerate(rows):
        votes[at, [voters[term] for term in row.terms]] = 1
    return ToxicityModel(voters, *linear_classifier(
        votes, label_model(votes, sizes[1] / len(rows), np.array([lifts[term] for term in voters]))))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that the text is toxic."""
    rows = docs.drop("score")
    column = rows.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = [np.empty(0)]
            for _, texts in slices(batch.column(column)):
                words, at, counts = distinct_words(texts)
                fired = [own.fired(word) for word in words]
                hits = np.flatnonzero(np.fromiter(map(bool, fired), bool, len(fired))[at])
                text = np.repeat(np.arange(len(texts)), counts)[hits]
                pairs = {(row, voter) for row, word in zip(text.tolist(), at[hits].tolist()) for voter in fired[word]}
                odds = np.full(len(texts), own.bias)
                for row, voter in pairs:
                    odds[row] += own.weights[voter]
                scores.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            yield batch.append_column("score", pa.array(np.concatenate(scores)))

    return map_batches(rows, predict, rows.withColumn("score", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document under ``base`` is toxic, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{base}/labels.parquet"), ~held_out())
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
