"""How the features of applicants to score differ from those of applicants with a known outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.exprs import qcol
from riskloom.operators.metrics import distribution_gap
from riskloom.plans.model_jobs import LABEL, prepare_feature_table
from riskloom.session import materialize


def feature_drift(table: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """(column_name, null_share_train, null_share_test, ks) of each feature.

    Rows with a label are the train part, the others the test part. All features are counted
    by value in one pass over the table; ``ks`` is the exact distance of the two distributions.
    """
    train = qcol(label).isNotNull()
    values = F.array(*[qcol(c).cast("double") for c in features])
    counts = materialize(
        table.select(train.alias("train"), F.posexplode(values).alias("feature", "__score")).groupBy("feature", "__score")
        .agg(F.count_if("train").cast("double").alias("__pos"), F.count_if(~F.col("train")).cast("double").alias("__neg")),
        "feature-values")
    shares = counts.groupBy("feature").agg(*[
        F.try_divide(F.coalesce(F.sum(F.when(F.col("__score").isNull(), F.col(side))), F.lit(0.0)), F.sum(side)).alias(name)
        for side, name in (("__pos", "null_share_train"), ("__neg", "null_share_test"))])
    gaps = distribution_gap(counts.where("__score IS NOT NULL"), ["feature"])
    names = F.array(*[F.lit(c) for c in features])
    return shares.join(gaps, "feature", "left").select(
        names[F.col("feature")].alias("column_name"), "null_share_train", "null_share_test", "ks")


def feature_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Drift of every feature of the rich table between labelled applicants and those to score."""
    prepared = prepare_feature_table(spark, base)
    return feature_drift(prepared.df, prepared.features)
