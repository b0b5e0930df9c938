"""Exact duplicates of texts, by merging sorted runs of digests along a tree.

Every input partition gives one run: its distinct texts as digests, sorted, each with the
row that would stay. In each round the runs of up to 16 neighbouring partitions meet and
merge, as in a binomial tree, and what the last round keeps is handed down the same tree
to the rows. A text that very many rows hold is thus reduced to one entry per run before
anything moves, and no join ever meets more rows of one text than a partition holds.

A run is sorted by a 64-bit hash; entries merge only if the SHA-256 of their texts agrees.
Only DataFrame functions are used.

Defined results: a NULL text counts as empty; letters A-Z equal a-z and nothing else is
folded; of rows that share text and id one stays; a row without an id stays only if no
equal text has one; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import materialize

#: Runs that merge at once, as a power of two.
MERGE_BITS = 4
TEXT = ["hash", "digest"]


def exact_duplicates(docs: DataFrame, keep_largest: bool = False, id_col: str = "doc_id",
                     text_col: str = "text", merge_bits: int = MERGE_BITS) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) of every row.

    Of equal texts the row with the smallest id stays, or the largest on demand. ``digest``
    is the SHA-256 of the text with A-Z lower-cased.
    """
    plain = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    texts = docs.select(F.col(id_col).alias("id"), plain.alias("plain"))
    # Row numbers are given once and written, so that a row keeps its own whenever it is read.
    rows = materialize(texts.select(
        "id", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run"),
        F.xxhash64("plain").alias("hash"), F.unhex(F.sha2("plain", 256)).alias("digest")), "text-digests")
    first = F.max if keep_largest else F.min
    missing = F.col("id").isNotNull() if keep_largest else F.col("id").isNull()
    levels = [materialize(rows.groupBy("run", *TEXT).agg(
        first(F.struct(missing.alias("missing"), "id", "row")).alias("keep"), F.count("*").alias("copies")), "digest-run")]
    last = levels[0].agg(F.max("run")).first()[0] or 0
    while last:
        last >>= merge_bits
        levels.append(materialize(
            levels[-1].withColumn("run", F.shiftright("run", merge_bits)).groupBy("run", *TEXT)
            .agg(first("keep").alias("keep"), F.sum("copies").alias("copies")), "digest-run"))

    found = levels.pop().where("copies > 1")
    for level in reversed(levels):
        found = (level.select("run", *TEXT, F.shiftright("run", merge_bits).alias("above"))
                 .join(found.withColumnRenamed("run", "above"), ["above", *TEXT]).drop("above"))
    size = F.coalesce("copies", F.lit(1))
    return rows.join(found, ["run", *TEXT], "left").select(
        "id", F.when(size > 1, F.col("keep.id")).otherwise(F.col("id")).alias("keep_id"), size.alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"), "digest")


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document under ``base``: which one stays of those with its text, the largest id of each."""
    found = exact_duplicates(spark.read.parquet(f"{base}/documents.parquet"), keep_largest=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
