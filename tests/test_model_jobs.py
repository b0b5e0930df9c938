"""Boosted-tree jobs on small made-up tables with a planted signal."""

from __future__ import annotations

import dataclasses
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskloom.operators import training
from riskloom.plans import model_jobs as jobs

FEATURES = ["signal", "noise", "empty", "wild"]
SMALL = jobs.Preset("S", dict(maxDepth=2, stepSize=0.3), budget=6, patience=3, drop_infinite=False)


@pytest.fixture(scope="module")
def table(spark):
    """Made-up applicants: the label follows ``signal``; one feature is all NULL, one holds odd values."""
    rng = random.Random(3)
    rows = []
    for key in range(500):
        signal = rng.random()
        label = None if key % 10 == 0 else int(signal + rng.gauss(0, 0.15) > 0.6)
        wild = [None, float("inf"), float("nan"), 1.0][key % 4]
        rows.append((key, label, signal, rng.random(), None, wild))
    return spark.createDataFrame(
        rows, "SK_ID_CURR long, TARGET int, signal double, noise double, empty double, wild double")


@pytest.fixture(scope="module")
def folds(table):
    return training.make_folds(table, FEATURES, jobs.KEY, jobs.LABEL, 5, 10)


@pytest.fixture(scope="module")
def result(spark, table, tmp_path_factory):
    prepared = jobs.PreparedTable(table, FEATURES, "unused", None, {})
    return jobs.run_kfold(spark, prepared, SMALL, str(tmp_path_factory.mktemp("kfold")))


def test_fill_values_are_means_of_the_other_folds(folds):
    for fold in (1, 5):
        others = folds.rows.where(F.col("fold") != fold)
        assert folds.fill[fold][0] == pytest.approx(others.agg(F.avg(F.col("features")[0])).first()[0])
        assert folds.fill[fold][2:] == [0.0, 1.0]


def test_small_folds_are_one_task(spark, table):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2000")
    try:
        found = training.make_folds(table, FEATURES, jobs.KEY, jobs.LABEL, 5, 10)
        assert found.train(1).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(size, before)


def test_leaves_give_the_scores_of_the_whole_model(folds):
    fitted = training.fit_gbt_fold(folds, 2, jobs.LABEL, SMALL.params, 4, None)
    assert fitted.best == 4
    whole = fitted.model.transform(folds.valid(2))
    expected = {r.SK_ID_CURR: r.probability[1] for r in whole.collect()}
    got = training.with_probability(fitted, folds.rows.where("fold = 2")).collect()
    assert {r.SK_ID_CURR: r.probability for r in got} == pytest.approx(expected)
    exact = BinaryClassificationEvaluator(labelCol=jobs.LABEL, numBins=0).evaluate(whole)
    assert fitted.staged[-1] == (4, pytest.approx(exact, abs=1e-3))


def test_each_labelled_row_has_one_score_and_the_signal_ranks_first(result, table):
    labelled = table.where("TARGET IS NOT NULL").count()
    assert result.oof.count() == result.oof.select(jobs.KEY).distinct().count() == labelled
    assert result.submission.count() == table.count() - labelled
    assert result.submission.where("TARGET BETWEEN 0 AND 1").count() == table.count() - labelled
    assert result.top_features.where("rank = 1").first()["feature"] == "signal"
    assert result.fold_auc.where("scope = 'pooled'").first()["auc"] > 0.85
    assert result.staged.where("best").count() == 5


def test_a_random_label_is_not_learned(table):
    shuffled = table.where("TARGET IS NOT NULL").withColumn("TARGET", F.pmod(F.xxhash64("SK_ID_CURR"), F.lit(2)))
    folds = training.make_folds(shuffled, FEATURES, jobs.KEY, jobs.LABEL, 2, 10)
    fitted = training.fit_gbt_fold(folds, 1, jobs.LABEL, SMALL.params, 3, None)
    assert 0.35 < fitted.staged[-1][1] < 0.65


def test_best_round_is_the_earliest_best_within_patience():
    assert training.best_round([(1, 0.5), (2, 0.7), (3, 0.7), (4, 0.6), (5, 0.9)], 2) == (2, 4)
    assert training.best_round([(1, None), (2, 0.6)], 5) == (2, 2)


def test_stored_models_depend_on_the_setting(spark, sf0001, monkeypatch):
    before = jobs.kfold_folder(spark, sf0001, "A")
    assert jobs.kfold_folder(spark, sf0001, "A") == before
    monkeypatch.setitem(jobs.PRESETS, "A", dataclasses.replace(jobs.PRESET_A, budget=7))
    assert jobs.kfold_folder(spark, sf0001, "A") != before


def test_grid_rows_have_partitions_by_size(spark, table):
    rows = table.selectExpr("SK_ID_CURR", "1.0 AS label", "0 AS fold0", "signal", "noise").repartition(100)
    assembler = VectorAssembler(inputCols=["signal", "noise"], outputCol="features")
    found = jobs.grid_rows(jobs.CompactInput(rows, rows, assembler))
    assert found.count() == 500
    assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1


def test_combined_models_use_the_better_one(result):
    useless = result.oof.withColumn("probability", F.pmod(F.xxhash64("SK_ID_CURR"), F.lit(100)) / 100)
    held_out, scored = jobs.combine_models({"good": result.oof, "useless": useless},
                                           {"good": result.submission, "useless": result.submission})
    auc = jobs.roc_auc(held_out, jobs.LABEL, "probability").first()["auc"]
    assert auc > 0.85 and held_out.count() == result.oof.count()
    assert scored.where("TARGET BETWEEN 0 AND 1").count() == result.submission.count()
