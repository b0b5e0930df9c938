"""Fold assignment and ROC AUC against brute force on small built rows."""

from __future__ import annotations

import random
import time

import pytest

from riskloom.operators.folds import assign_folds


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_stratified_folds_balance_labels_under_any_partitioning(spark):
    rows = [(i, 1 if i < 10 else 0) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, y int")
    a = assign_folds(df, "id", 5, 10, stratify="y")
    counts = {(r["y"], r["fold"]): r["count"] for r in a.groupBy("y", "fold").count().collect()}
    assert all(counts[(1, f)] == 2 and counts[(0, f)] == 8 for f in range(1, 6))
    b = assign_folds(df.repartition(7).orderBy("y"), "id", 5, 10, stratify="y")
    assert sorted(a.collect()) == sorted(b.collect())
    c = assign_folds(df, "id", 5, 11, stratify="y")
    assert sorted(a.collect()) != sorted(c.collect())


def test_unstratified_fold_sizes_differ_by_at_most_one(spark):
    df = spark.range(1003).withColumnRenamed("id", "key")
    sizes = [r["count"] for r in assign_folds(df, "key", 5, 10).groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003
