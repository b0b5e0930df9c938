"""From raw documents to training tokens.

Five stages clean a corpus and encode it. A stage takes what the one before it kept and
returns the same columns; the last returns token ids. ``run`` writes each stage's result to
shared storage and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, language, lines, simhash
from riskloom.session import materialize

#: A text is rejected if its language is less likely than this; one that mixes two languages stays.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose words fit no language well."""
    found = language.identify(docs, language.train(docs), language_as="_language", score_as="_language_score")
    return found.where((F.col("_language") != language.UNKNOWN) & (F.col("_language_score") >= LEAST_LANGUAGE_SCORE)
                       ).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that other documents, or earlier lines, hold already."""
    left = lines.remove_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else left


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Documents without an id stay, one of each text.
    """
    rows = docs.withColumn("_row", decontamination.row_key())
    named = rows.where("doc_id IS NOT NULL")
    groups = simhash.near_duplicates(named, shingle_words=3, max_bits=3, id_col="_row").select(
        F.col("id").alias("_row"), "component").distinct()
    members = materialize(groups.join(named.select("_row", "doc_id").distinct(), "_row"), "group-members")
    first = members.groupBy("component").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    surplus = members.join(first, "component").where("_row <> first._row").select("_row")
    return rows.join(surplus, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = docs.withColumn("_row", decontamination.row_key())
    leaking = decontamination.matches(rows, items, "_row").select(F.col("id").alias("_row")).distinct()
    return rows.join(leaking, "_row", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document and the text they decode to."""
    tokens = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    return tokens.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
