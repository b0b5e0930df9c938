"""Physical-plan properties and size guards."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom.operators.rollup import fit_vocabulary
from riskloom.plans import model_jobs, reports, validation_jobs
from riskloom.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.refused_reason_breakdown(spark, sf001))
    assert "PushedFilters: [IsNotNull(NAME_CONTRACT_STATUS), EqualTo(NAME_CONTRACT_STATUS,Refused)]" in plan
    assert "ReadSchema: struct<SK_ID_CURR:bigint,NAME_CONTRACT_STATUS:string,CODE_REJECT_REASON:string>" in plan


def test_rollups_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(reports.credit_segment_summary(spark, sf001))
    assert plan.index("Exchange hashpartitioning") < plan.rindex("partial_count")


def test_vocabulary_refuses_columns_over_the_bound(spark):
    df = spark.range(50).selectExpr("CAST(id AS STRING) AS code", "'x' AS flag")
    assert fit_vocabulary(df, ["flag"], max_values=3) == {"flag": ["x"]}
    with pytest.raises(ValueError):
        fit_vocabulary(df, ["code", "flag"], max_values=10)


def test_restricted_tables_hold_the_rows_of_their_applicants(spark, sf001):
    t = Tables(spark, sf001)
    chosen = [row[0] for row in t.application_train.select("SK_ID_CURR").orderBy("SK_ID_CURR").limit(40).collect()]
    small = t.restricted(spark.createDataFrame([(key,) for key in [*chosen, chosen[0]]], "SK_ID_CURR long"))
    credits = t.bureau.where(F.col("SK_ID_CURR").isin(chosen))
    numbers = [row[0] for row in credits.select("SK_ID_BUREAU").distinct().collect()]
    wanted = {"bureau": credits, "installments_payments": t.installments_payments.where(F.col("SK_ID_CURR").isin(chosen)),
              "bureau_balance": t.bureau_balance.where(F.col("SK_ID_BUREAU").isin(numbers))}
    for name, rows in wanted.items():
        got = sorted(map(tuple, small.get(name).select(rows.columns).collect()), key=str)
        assert got == sorted(map(tuple, rows.collect()), key=str) and got


def test_infinities_are_found_in_any_feature(spark, monkeypatch):
    df = spark.createDataFrame([(1, 1.0, float("-inf"), "a"), (2, 2.0, None, "b")], "SK_ID_CURR long, A double, B double, C string")
    table = SimpleNamespace(df=df, feature_names=["A", "B"])
    monkeypatch.setattr(model_jobs.ft, "build_full", lambda tables, on_zero: table)
    assert model_jobs.infinite_feature_columns(None, {"B": "b_clean"}) == ["b_clean"]


def test_one_hot_vectors_of_empty_strings_and_nulls(spark):
    df = spark.createDataFrame([(1, ""), (2, ""), (3, "x"), (4, None)], "SK_ID_CURR long, kind string")
    got = {row[0]: list(row[1]) for row in validation_jobs.one_hot_vectors(df, ["kind"]).collect()}
    assert got == {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 1.0], 4: [0.0, 0.0]}
