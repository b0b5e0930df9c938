"""Keep the stored wide feature table current by recomputing only touched applicants.

The stored table is versioned: ``<folder>/version=<n>/part=<train|test>``.
An update takes the changed source rows, finds the applicants they touch
(monthly bureau rows through their credit), recomputes those applicants'
features from the current tables restricted to them, and writes a new version:
untouched rows copied, touched rows replaced, applicants no longer kept (for
instance after a gender change to the excluded value) removed. Category
vocabularies are fitted on the whole current tables, so the recomputed rows
have exactly the columns a full rebuild would have; if a new category has
appeared the table is rebuilt in full instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans import feature_table as ft
from riskloom.sources.tables import BUREAU, BUREAU_BALANCE, Tables

KEY = "SK_ID_CURR"


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """Newest stored version number, or None."""
    try:
        versions = spark.read.parquet(folder).select("version").distinct().collect()
    except Exception as err:  # no version written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return max((int(r["version"]) for r in versions), default=None)


def read_version(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One stored version, both parts."""
    return spark.read.parquet(f"{folder}/version={version}").drop("part")


def write_version(df: DataFrame, folder: str, version: int) -> None:
    """Write a version partitioned into train and test parts."""
    part = F.when(F.col(ft.LABEL).isNotNull(), F.lit("train")).otherwise(F.lit("test"))
    df.withColumn("part", part).write.mode("overwrite").partitionBy("part") \
        .parquet(f"{folder}/version={version}")


def store_feature_table(table: ft.FeatureTable, folder: str) -> DataFrame:
    """Write a freshly built table as the first version."""
    write_version(table.cleaned(), folder, 0)
    return read_version(table.df.sparkSession, folder, 0)


def touched_applicants(current: Tables, changes: dict[str, DataFrame]) -> DataFrame:
    """Applicant keys touched by changed rows of any table."""
    keys = []
    for name, rows in changes.items():
        if name == BUREAU_BALANCE:
            credits = current.get(BUREAU).select("SK_ID_BUREAU", KEY)
            keys.append(rows.select("SK_ID_BUREAU").distinct().join(credits, "SK_ID_BUREAU")
                        .select(KEY))
        else:
            keys.append(rows.select(KEY))
    union = reduce(lambda a, b: a.unionByName(b), keys)
    return union.where(F.col(KEY).isNotNull()).distinct()


def upsert_feature_table(spark: SparkSession, folder: str, current: Tables,
                         changes: dict[str, DataFrame]) -> DataFrame:
    """Merge recomputed rows of touched applicants into the stored table; return the new state."""
    version = latest_version(spark, folder)
    if version is None:
        raise ValueError(f"no stored feature table under {folder}")
    stored = read_version(spark, folder, version)
    touched = ft.materialize_keys(touched_applicants(current, changes))
    if touched.isEmpty():
        return stored
    vocabs = ft.full_vocabularies(current)
    fresh = ft.build_full(current.restricted(touched), vocabs=vocabs).cleaned()
    if sorted(fresh.columns) != sorted(stored.columns):
        merged = ft.build_full(current, vocabs=vocabs).cleaned()
    else:
        merged = (stored.join(touched, KEY, "left_anti")
                  .unionByName(fresh.select(*stored.columns)))
    write_version(merged, folder, version + 1)
    return read_version(spark, folder, version + 1)
