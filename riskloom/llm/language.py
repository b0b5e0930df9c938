"""Language identification by words, with character n-grams for the words it never saw.

A word known from the training texts is scored by its log frequency in each language. An
unknown word is scored by its longest known character n-grams: those of five letters, or
else of four, and so on down to single letters. A text gets the language whose word scores
sum highest.

Defined results: a NULL text, or one without a letter, gets ``und`` and score 0; a text
that fits two languages equally well gets the first in alphabetical order; every row is
returned with its other columns, and columns named like the new ones are replaced; without
any training text all texts are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.ragged import distinct_words, slices
from riskloom.llm.workers import map_batches
from riskloom.session import materialize

UNKNOWN = "und"

#: About so many labelled texts, chosen by a hash of their text, are learned from. Each language has
#: an equal part of them, but no fewer than LANGUAGE_TEXTS, or all its texts if it has fewer.
TRAINING_TEXTS = 20_000
LANGUAGE_TEXTS = 100
#: Words and n-grams below this share of a language's are not learned.
TERM_SHARE = 1e-5
LONGEST_GRAM = 5
#: Evidence is averaged over the words of a text and counts as that of so many words.
SCORED_WORDS = 10

_letters = regex.compile(r"\p{L}+").findall


def _grams(word: str, size: int) -> list[str]:
    padded = f"^{word}$" if size > 1 else word
    return [padded[at:at + size] for at in range(len(padded) - size + 1)]


@dataclass
class LanguageModel:
    """Log shares by language (a row of ``shares`` each) of words (``terms[0]``) and n-grams (``terms[n]``)."""

    languages: list[str]
    terms: list[dict[str, int]]
    shares: np.ndarray

    def rows(self, word: str) -> list[int]:
        """The rows of ``shares`` whose mean scores a word: its own, or its longest known n-grams'."""
        if (own := self.terms[0].get(word)) is not None:
            return [own]
        for size in range(LONGEST_GRAM, 0, -1):
            known = self.terms[size]
            if found := [known[gram] for gram in _grams(word, size) if gram in known]:
                return found
        return []

    def scores(self, words: list[bytes]) -> np.ndarray:
        """For each of ``words``: its log-likelihood in each language and how many words its letters form."""
        rows, sizes, owners = [], [], []
        total = np.zeros((len(words), len(self.languages) + 1))
        for at, word in enumerate(words):
            for part in _letters(word.decode("utf-8", "replace").lower()):
                total[at, -1] += 1
                if found := self.rows(part):
                    rows += found
                    sizes.append(len(found))
                    owners.append(at)
        if rows:
            sums = np.add.reduceat(self.shares[rows], np.cumsum(sizes) - sizes, axis=0)
            np.add.at(total[:, :-1], owners, sums / np.array(sizes)[:, None])
        return total


def _log_shares(counts: DataFrame, languages: list[str]) -> dict[str, np.ndarray]:
    """Log share of each frequent ``term`` within each language, from (lang, term, n)."""
    totals = {row.lang: row.n for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    enough = F.lit(False)
    for lang, total in totals.items():
        enough = enough | ((F.col("lang") == lang) & (F.col("n") >= TERM_SHARE * total))
    place = {lang: at for at, lang in enumerate(languages)}
    table: dict[str, np.ndarray] = {}
    for row in counts.where(enough).collect():
        shares = table.setdefault(row.term, np.full(len(languages), np.log(TERM_SHARE / 2)))
        shares[place[row.lang]] = np.log(row.n / totals[row.lang])
    return table


def train(docs: DataFrame, usable: Column | None = None, text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """Learn from the texts with a language, of the rows where ``usable`` holds.

    Every language with a text is learned, however rare. The model's size depends on the number
    of languages, not on the size of the corpus.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()
                          & (F.lit(True) if usable is None else usable))
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # Copies count once: a hash chooses all of them or none.
    sizes = materialize(labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")), "languages")
    languages = sorted(row.lang for row in sizes.select("lang").collect())
    part = max(LANGUAGE_TEXTS, TRAINING_TEXTS // max(1, len(languages)))
    step = F.greatest(F.floor(F.col("texts") / part), F.lit(1))
    words = (labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), step) == 0)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("term"))
             .groupBy("lang", "term").agg(F.count("*").alias("n")))
    words = materialize(words, "language-words")
    terms = [_log_shares(words, languages)]
    for size in range(1, LONGEST_GRAM + 1):
        padded = F.concat(F.lit("^"), "term", F.lit("$")) if size > 1 else F.col("term")
        grams = (words.select("lang", "n", padded.alias("word")).where(F.length("word") >= size)
                 .select("lang", "n", F.explode(F.expr(
                     f"transform(sequence(1, length(word) - {size - 1}), i -> substring(word, i, {size}))"))
                     .alias("term")))
        terms.append(_log_shares(materialize(
            grams.groupBy("lang", "term").agg(F.sum("n").alias("n")), "language-grams"), languages))
    places, shares = [], []
    for table in terms:
        places.append({term: len(shares) + at for at, term in enumerate(table)})
        shares += table.values()
    return LanguageModel(languages, places, np.array(shares).reshape(len(shares), len(languages)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", language_as: str = "lang_pred",
             score_as: str = "score") -> DataFrame:
    """``docs`` with the predicted language and the probability of that language (0 to 1)."""
    rows = docs.drop(language_as, score_as)
    column = rows.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in batches:
            chosen, scores = [], []
            for _, texts in slices(batch.column(column)):
                words, at, counts = distinct_words(texts)
                total = np.add.reduceat(own.scores(words)[at], np.cumsum(counts) - counts, axis=0)
                likely, length = total[:, :-1], np.maximum(total[:, -1:], 1)
                best = likely.argmax(axis=1) if own.languages else np.zeros(len(texts), int)
                blank = (total[:, -1] == 0) | (not own.languages)
                if own.languages:
                    mean = likely / length * np.minimum(length, SCORED_WORDS)
                    odds = np.exp(mean - mean.max(axis=1, keepdims=True))
                    scores.append(np.where(blank, 0.0, 1 / odds.sum(axis=1)))
                else:
                    scores.append(np.zeros(len(texts)))
                chosen.append(names[np.where(blank, len(names) - 1, best)])
            yield (batch.append_column(language_as, pa.array(np.concatenate([[], *chosen]), pa.string()))
                   .append_column(score_as, pa.array(np.concatenate([np.empty(0), *scores]))))

    schema = rows.withColumns({language_as: F.lit("").cast("string"), score_as: F.lit(0.0)}).schema
    return map_batches(rows, predict, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is one of the fifth kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document under ``base``, learned from four fifths of them."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = train(docs, ~held_out())
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
