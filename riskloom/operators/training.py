"""Model-fitting operators on MLlib: fold matrices, boosted trees by round, scores.

Feature columns are packed into one array column and written once; every fold
then reads narrow files instead of a plan of hundreds of columns. Only fitted
models, per-feature fill values and per-round metrics reach the Spark driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import non_finite_to_null_sql, qcol
from riskloom.operators.folds import assign_folds
from riskloom.operators.sqltext import ident, literal
from riskloom.session import materialize

# Held-out margins are compared at this many decimals when rounds are ranked, so
# the counts behind an AUC are bounded however many rows are held out.
MARGIN_DECIMALS = 4

# A fit runs thousands of short jobs. With fewer values in a task, starting tasks takes longer than their work.
VALUES_PER_TASK = 4_000_000


def pack(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus an array ``features``, NULL where a value is missing or not finite."""
    values = ", ".join(non_finite_to_null_sql(c) for c in features)
    return df.selectExpr(*[ident(c) for c in keep], f"array({values}) AS features")


def fill_missing(packed: DataFrame, fill: Sequence[float], output: str = "features") -> DataFrame:
    """The array ``features`` as a vector ``output``, with missing values replaced by ``fill``."""
    means = F.expr("array(" + ", ".join(literal(float(v)) for v in fill) + ")")
    values = F.zip_with("features", means, lambda value, mean: F.coalesce(value, mean))
    return packed.withColumn(output, array_to_vector(values))


@dataclass
class Folds:
    """Labelled rows dealt into folds, with the fill values each fold's training rows give."""

    rows: DataFrame
    features: list[str]
    fill: dict[int, list[float]]

    def train(self, fold: int) -> DataFrame:
        """Vectors of every other fold's rows."""
        return fill_missing(self.rows.where(F.col("fold") != fold), self.fill[fold])

    def valid(self, fold: int) -> DataFrame:
        """Vectors of the fold's own rows, filled from the other folds."""
        return fill_missing(self.rows.where(F.col("fold") == fold), self.fill[fold])


def make_folds(df: DataFrame, features: Sequence[str], key: str, label: str, k: int, seed: int,
               stratify: str | None = None) -> Folds:
    """Write the labelled rows of ``df`` as packed rows with a fold, and find all fill values.

    A fill value is the mean over the other folds' rows, or 0 where they hold none;
    one job sums each feature per fold.
    """
    packed = materialize(pack(df.where(qcol(label).isNotNull()), features, [key, label])
                         .withColumn(label, qcol(label).cast("double")), "packed-rows")
    rows = materialize(assign_folds(packed, key, k, seed, stratify), "folds")
    rows = rows.coalesce(max(1, math.ceil(rows.count() * len(features) / VALUES_PER_TASK)))
    sums = (rows.select("fold", F.posexplode("features").alias("position", "value"))
            .groupBy("fold", "position").agg(F.sum("value").alias("total"), F.count("value").alias("n")).collect())
    total, n = np.zeros((k + 1, len(features))), np.zeros((k + 1, len(features)))
    for row in sums:
        total[row["fold"], row["position"]] = row["total"] or 0.0
        n[row["fold"], row["position"]] = row["n"]
    fill = {}
    for fold in range(1, k + 1):
        others = np.arange(k + 1) != fold
        fill[fold] = (total[others].sum(axis=0) / np.maximum(n[others].sum(axis=0), 1)).tolist()
    return Folds(rows, list(features), fill)


# ---------------------------------------------------------------- boosted trees by round

def leaf_terms(model: GBTClassificationModel) -> np.ndarray:
    """What each leaf adds to the margin: one row per tree, leaves in MLlib's order."""
    trees = re.split(r"\n\s*Tree \d+ ", model.toDebugString)[1:]
    leaves = [[float(v) for v in re.findall(r"Predict: (\S+)", tree)] for tree in trees]
    terms = np.zeros((len(leaves), max(map(len, leaves))))
    for row, values, weight in zip(terms, leaves, model.treeWeights):
        row[:len(values)] = np.array(values) * weight
    return terms


def with_leaves(model: GBTClassificationModel, vectors: DataFrame, features: str = "features") -> DataFrame:
    """``vectors`` with an array ``leaves``: the leaf each row reaches in every tree."""
    finder = model.copy()
    finder.setFeaturesCol(features).setLeafCol("__leaves")
    finder.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("")
    found = finder.transform(vectors)
    return found.withColumn("leaves", vector_to_array("__leaves")).drop("__leaves")


def _reached_terms(terms: np.ndarray, leaves: pd.Series) -> np.ndarray:
    """Rows x trees: what the leaf each row reaches adds, for the trees of ``terms``."""
    reached = np.stack(leaves.to_numpy())[:, :len(terms)].astype(int)
    return terms[np.arange(len(terms)), reached]


def staged_auc(model: GBTClassificationModel, valid: DataFrame, label: str) -> list[tuple[int, float | None]]:
    """(round, AUC) of the ensemble cut to its first 1, 2, ... trees on ``valid``.

    Each row's margins are running sums over its leaves. Tasks count labels by round
    and rounded margin, so what is shuffled does not grow with the rows.
    """
    terms = leaf_terms(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            positive = batch["label"].to_numpy() == 1
            margins = _reached_terms(terms, batch["leaves"]).cumsum(axis=1).round(MARGIN_DECIMALS)
            for number, column in enumerate(margins.T, 1):
                margin, at = np.unique(column, return_inverse=True)
                pos = np.bincount(at, positive)
                yield pd.DataFrame({"round": number, "margin": margin, "pos": pos, "neg": np.bincount(at) - pos})

    rows = with_leaves(model, valid).select(qcol(label).alias("label"), "leaves")
    counts = (rows.mapInPandas(count, "round int, margin double, pos double, neg double")
              .groupBy("round", "margin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    lower = Window.partitionBy("round").orderBy("margin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0.0))
    found = (counts.withColumn("won", F.col("pos") * (below + F.col("neg") / 2)).groupBy("round")
             .agg(F.expr("try_divide(sum(won), sum(pos) * sum(neg))").alias("auc")).collect())
    return sorted((row["round"], row["auc"]) for row in found)


def best_round(aucs: list[tuple[int, float | None]], patience: int) -> tuple[int, int]:
    """Earliest round with the highest AUC, and the round where patience ran out.

    Rounds are scanned in order; fitting stops once ``patience`` rounds pass
    without an AUC above the best so far. Returns ``(best, last_round_kept)``.
    """
    best_r, best_auc, last = None, -math.inf, 0
    for r, auc in sorted(aucs):
        last = r
        value = -math.inf if auc is None else auc
        if best_r is None or value > best_auc:
            best_r, best_auc = r, value
        elif r - best_r >= patience:
            break
    return (best_r or 1), last


@dataclass
class FoldModel:
    """One fold's trees, of which the first ``best`` score, with the fold's fill values."""

    fold: int
    model: GBTClassificationModel
    features: list[str]
    fill: list[float]
    best: int
    staged: list[tuple[int, float | None]] = field(default_factory=list)


def fit_gbt_fold(folds: Folds, fold: int, label: str, params: dict, budget: int,
                 patience: int | None, seed: int = 10) -> FoldModel:
    """Fit boosted trees on the other folds; with a patience, choose the round on this one.

    Trees are then fitted in growing budgets (twice the patience, then doubling up to
    ``budget``) until the held-out AUC stalls for ``patience`` rounds; a refit with more
    rounds repeats the earlier trees, since boosting is sequential and seeded. Without a
    patience all ``budget`` trees score.
    """
    limit = budget if patience is None else min(budget, 2 * patience)
    while True:
        model = GBTClassifier(labelCol=label, maxIter=limit, seed=seed, **params).fit(folds.train(fold))
        staged = staged_auc(model, folds.valid(fold), label)
        if patience is None:
            best = last = limit
            break
        best, last = best_round(staged, patience)
        if last < limit or limit >= budget:
            break
        limit = min(budget, limit * 2)
    return FoldModel(fold, model, folds.features, folds.fill[fold], best, [s for s in staged if s[0] <= last])


def with_probability(fitted: FoldModel, packed: DataFrame, output: str = "probability") -> DataFrame:
    """``packed`` rows with the class-1 probability of the first ``best`` trees."""
    terms = leaf_terms(fitted.model)[:fitted.best]

    @F.pandas_udf("double")
    def probability(leaves: pd.Series) -> pd.Series:
        if leaves.empty:
            return pd.Series([], dtype=float)
        return pd.Series(1 / (1 + np.exp(-2 * _reached_terms(terms, leaves).sum(axis=1))))

    vectors = fill_missing(packed, fitted.fill, "__vector")
    reached = with_leaves(fitted.model, vectors, "__vector")
    return reached.withColumn(output, probability("leaves")).drop("__vector", "leaves")


def importances(fm: FoldModel, spark) -> DataFrame:
    """``(feature, importance, fold)`` from the fitted model's impurity importances."""
    values = fm.model.featureImportances.toArray().tolist()
    rows = [(name, float(v), fm.fold) for name, v in zip(fm.features, values)]
    return spark.createDataFrame(rows, "feature string, importance double, fold int")
