"""Reproducible k-fold assignment that does not depend on partitioning or row order.

Rows are shuffled by a seeded 64-bit hash of their key (ties broken by the
key), ranked within their stratum, and dealt round-robin: fold = rank mod k + 1,
so fold sizes within a stratum differ by at most one.

The rank is computed without a window over a whole stratum (which would put
every row of a label value into one task): the hash's top bits cut the order
into buckets, a table of bucket counts (strata x buckets rows) gives each
bucket's offset, and row numbers are only taken inside a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import qcol

BUCKET_BITS = 8


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 10,
                 stratify: str | None = None, fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` (1..k) to every row of ``df``."""
    h = F.xxhash64(F.lit(int(seed)), qcol(key))
    stratum = qcol(stratify) if stratify else F.lit(0)
    keyed = df.select("*", h.alias("__h"), stratum.alias("__s"),
                      F.shiftright(h, 64 - BUCKET_BITS).alias("__b"))
    counts = keyed.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__s", "__b",
        F.coalesce(F.sum("__n").over(Window.partitionBy("__s").orderBy("__b")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    within = Window.partitionBy("__s", "__b").orderBy("__h", qcol(key))
    ranked = keyed.select("*", F.row_number().over(within).alias("__r"))
    rank = F.col("__off") + F.col("__r") - 1
    return (ranked.join(offsets, ["__s", "__b"], "inner")
            .select(*[qcol(c) for c in df.columns],
                    (F.pmod(rank, F.lit(k)) + 1).cast("int").alias(fold_col)))
