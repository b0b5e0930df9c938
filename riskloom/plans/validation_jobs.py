"""Cross-validation building blocks as jobs: folds, fold AUC reports, estimates.

Fold assignment and AUC are exact and distributed; the estimate jobs use
Spark's mergeable sketches (HyperLogLog, quantile summaries), which combine
map-side so a hot key never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import qcol
from riskloom.operators.folds import assign_folds as add_folds
from riskloom.operators.metrics import roc_auc
from riskloom.operators.rollup import numeric_columns, string_columns
from riskloom.plans import applications as apps
from riskloom.sources.tables import Tables

KEY = "SK_ID_CURR"
LABEL = "TARGET"
TRAIN_SEED = 10
TUNE_SEED = 210
N_FOLDS = 5


def assign_folds(spark: SparkSession, base: str, k: int = N_FOLDS,
                 seed: int = TRAIN_SEED) -> DataFrame:
    """Each distinct labelled applicant in one of ``k`` shuffled folds of near-equal size."""
    keys = Tables(spark, base).application_train.select(KEY).distinct()
    return add_folds(keys, KEY, k, seed)


def assign_folds_stratified(spark: SparkSession, base: str, k: int = N_FOLDS,
                            seed: int = TRAIN_SEED) -> DataFrame:
    """Labelled applicants in ``k`` folds that keep the label balance."""
    rows = Tables(spark, base).application_train.select(KEY, LABEL)
    return add_folds(rows, KEY, k, seed, stratify=LABEL)


def fold_auc_summary(scored: DataFrame, label: str = LABEL, score: str = "score",
                     fold: str = "fold") -> DataFrame:
    """One row: pooled AUC over all rows, and mean, min and max of the per-fold AUCs.

    Fold and pooled AUCs are unioned and reduced by one aggregation; a fold
    with one class has NULL AUC and is skipped.
    """
    per_fold = roc_auc(scored, label, score, by=[fold]).select(
        F.lit("fold").alias("scope"), "auc")
    pooled = roc_auc(scored, label, score).select(F.lit("pooled").alias("scope"), "auc")
    both = per_fold.unionByName(pooled)
    is_fold = F.col("scope") == "fold"
    return both.agg(
        F.max(F.when(~is_fold, F.col("auc"))).alias("pooled_auc"),
        F.avg(F.when(is_fold, F.col("auc"))).alias("mean_fold_auc"),
        F.min(F.when(is_fold, F.col("auc"))).alias("min_fold_auc"),
        F.max(F.when(is_fold, F.col("auc"))).alias("max_fold_auc"))


def cv_auc_report(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated AUC of the stand-in score 1 - EXT_SOURCE_2 over stratified folds."""
    train = Tables(spark, base).application_train
    folded = add_folds(train.select(KEY, LABEL, "EXT_SOURCE_2"), KEY, N_FOLDS, TRAIN_SEED,
                       stratify=LABEL)
    scored = folded.where(F.col("EXT_SOURCE_2").isNotNull()).select(
        LABEL, "fold", (F.lit(1.0) - F.col("EXT_SOURCE_2")).alias("score"))
    return fold_auc_summary(scored)


# ---------------------------------------------------------------- estimates

def approx_contracts_per_applicant(spark: SparkSession, base: str, lg_k: int = 12) -> DataFrame:
    """Distinct earlier loans with payments per applicant, from an HLL sketch.

    ``lg_k = 12`` gives a relative standard error near 1.6%; small groups are
    held as exact coupon lists inside the sketch, so they come out exact.
    """
    i = Tables(spark, base).installments_payments
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("SK_ID_PREV"), lg_k))
    return (i.where(qcol(KEY).isNotNull()).groupBy(KEY)
            .agg(est.alias("__est"), F.count("SK_ID_PREV").alias("__known"))
            .select(KEY, F.when(F.col("__known") > 0, F.greatest(F.col("__est"), F.lit(1)))
                    .otherwise(F.lit(0)).cast("long").alias("approx_contracts")))


def approx_credit_median_by_type(spark: SparkSession, base: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Quartiles of the external credit amount per credit type, within 1/accuracy rank error."""
    b = Tables(spark, base).bureau
    q = F.percentile_approx("AMT_CREDIT_SUM", [0.25, 0.5, 0.75], accuracy)
    return (b.groupBy("CREDIT_TYPE")
            .agg(F.count("AMT_CREDIT_SUM").alias("n_credits"), q.alias("__q"))
            .select("CREDIT_TYPE", "n_credits", F.col("__q")[0].alias("p25"),
                    F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75")))


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_feature_deciles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Deciles of every numeric application column (both tables), the split candidates of trees."""
    t = Tables(spark, base)
    stacked = apps.stack_applications(t.application_train, t.application_test)
    cols = numeric_columns(stacked, exclude=(KEY, LABEL))
    long = (stacked.select(*[qcol(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value"))
    per = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(DECILES), accuracy).alias("__q"))
    qs = F.array(*[F.lit(q) for q in DECILES])
    return (per.select("column_name", "__q", F.posexplode(qs).alias("__i", "q"))
            .select("column_name", "q", F.col("__q")[F.col("__i")].alias("value")))


def approx_top_applicants_by_payments(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` applicants with the most payment rows, to spot skewed keys.

    Counts are exact (a partially aggregated count per key, so within any
    stated error bound) and the top ``k`` is taken per partition and merged.
    """
    i = Tables(spark, base).installments_payments
    top = (i.groupBy(KEY).agg(F.count(F.lit(1)).alias("approx_rows"))
           .orderBy(F.desc("approx_rows"), F.asc(KEY)).limit(k))
    w = Window.orderBy(F.desc("approx_rows"), F.asc(KEY))
    return top.select(KEY, "approx_rows", F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- vectors

def one_hot_vectors(df: DataFrame, columns: list[str], key: str = KEY) -> DataFrame:
    """Frequency-ordered one-hot vectors per text column, fitted with MLlib.

    ``StringIndexer`` numbers values by falling count (ties alphabetical) and
    keeps NULL and unseen values at the extra last index, which
    ``OneHotEncoder(dropLast=True)`` encodes as all zeros. Values are indexed
    behind an equals sign, as MLlib refuses an empty string as a value's name.
    """
    df = df.select(key, *[F.concat(F.lit("="), qcol(c)).alias(c) for c in columns])
    idx_cols = [f"{c}__idx" for c in columns]
    vec_cols = [f"{c}_vec" for c in columns]
    indexer = StringIndexer(inputCols=columns, outputCols=idx_cols,
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True)
    indexed = indexer.fit(df).transform(df)
    encoded = encoder.fit(indexed).transform(indexed)
    return encoded.select(key, *[vector_to_array(F.col(v)).alias(v) for v in vec_cols])


def one_hot_vectors_compact(spark: SparkSession, base: str) -> DataFrame:
    """Every stacked application with a map of one-hot arrays, one per text column."""
    t = Tables(spark, base)
    stacked = apps.stack_applications(t.application_train, t.application_test)
    text = string_columns(stacked)
    vecs = one_hot_vectors(stacked.select(KEY, *text), text)
    parts = []
    for c in text:
        parts += [F.lit(f"{c}_vec"), F.col(f"{c}_vec")]
    return vecs.select(KEY, F.create_map(*parts).alias("VECTORS"))
