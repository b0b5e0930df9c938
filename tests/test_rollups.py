"""Rollup statistics, segments, nested shares and joins on small hand-built tables."""

from __future__ import annotations

import pytest

from riskloom.plans import history as hist
from riskloom.plans.feature_table import attach
from riskloom.sources.tables import schema_of

# Made-up rows for the tests below.


def _instalments(spark, rows):
    return spark.createDataFrame(rows, schema_of("installments_payments"))


def test_group_of_one_missing_value(spark):
    rows = [(1, 7, None, 1, -10.0, None, 100.0, None)]
    df = _instalments(spark, rows)
    full = hist.installment_features_full(df).df.first().asDict()
    assert full["INSTALL_PAYMENT_AMT_PAYMENT_SUM"] == 0.0
    assert full["INSTALL_PAYMENT_AMT_PAYMENT_MEAN"] is None
    assert full["INSTALL_PAYMENT_PAYMENT_PERCENTAGE_VAR"] is None
    assert full["INSTALL_PAYMENT_NUM_INSTALMENT_VERSION_NUNIQUE"] == 0
    assert full["INSTALL_COUNT"] == 1
    compact = hist.installment_features_compact(df).first().asDict()
    assert compact["AMT_PAYMENT_SUM"] is None
    assert compact["DAYS_PAST_DUE_MAX"] == 0.0


def test_null_keys_are_left_out_and_repeats_count(spark):
    rows = [(1, 7, 1.0, 1, -10.0, -12.0, 100.0, 100.0)] * 3 + [(2, None, 1.0, 1, -5.0, -1.0, 0.0, 5.0)]
    out = {r["SK_ID_CURR"]: r for r in hist.installment_features_full(_instalments(spark, rows)).df.collect()}
    assert set(out) == {7}
    assert out[7]["INSTALL_COUNT"] == 3
    assert out[7]["INSTALL_PAYMENT_DAYS_BEFORE_DUE_MAX"] == 2.0


def test_segment_without_rows_is_null_including_sums(spark):
    schema = schema_of("bureau")
    names = schema.fieldNames()
    base = dict.fromkeys(names)
    rows = []
    for curr, bureau_id, status, amount in [(1, 11, "Closed", 10.0), (2, 12, "Active", 5.0)]:
        row = dict(base, SK_ID_CURR=curr, SK_ID_BUREAU=bureau_id, CREDIT_ACTIVE=status,
                   AMT_CREDIT_SUM=amount, DAYS_CREDIT=-1.0, CREDIT_DAY_OVERDUE=0,
                   CNT_CREDIT_PROLONG=0)
        rows.append(tuple(row[n] for n in names))
    bureau = spark.createDataFrame(rows, schema)
    balance = spark.createDataFrame([], schema_of("bureau_balance"))
    out = {r["SK_ID_CURR"]: r for r in hist.bureau_features_full(bureau, balance).df.collect()}
    assert out[1]["ACTIVE_AMT_CREDIT_SUM_SUM"] is None
    assert out[1]["CLOSED_AMT_CREDIT_SUM_SUM"] == 10.0
    assert out[1]["BUREAU_BALANCE_AMT_CREDIT_SUM_SUM"] == 10.0
    assert out[2]["CLOSED_CNT_CREDIT_PROLONG_SUM"] is None


def test_nested_shares_average_per_credit(spark):
    schema = schema_of("bureau")
    names = schema.fieldNames()
    rows = []
    for bureau_id in (11, 12, 13):
        row = dict.fromkeys(names)
        row.update(SK_ID_CURR=1, SK_ID_BUREAU=bureau_id, CREDIT_ACTIVE="Closed",
                   DAYS_CREDIT=-1.0, CREDIT_DAY_OVERDUE=0, CNT_CREDIT_PROLONG=0)
        rows.append(tuple(row[n] for n in names))
    bureau = spark.createDataFrame(rows, schema)
    balance = spark.createDataFrame(
        [(11, 0, "C"), (12, 0, "C"), (12, -1, "X"), (12, -2, "X")], schema_of("bureau_balance"))
    r = hist.bureau_features_full(bureau, balance).df.first().asDict()
    assert r["BUREAU_BALANCE_STATUS_C_MEAN_MEAN"] == pytest.approx(2 / 3)
    assert r["BUREAU_BALANCE_MONTHS_BALANCE_SIZE_MEAN"] == 2.0
    assert r["BUREAU_BALANCE_MONTHS_BALANCE_SIZE_SUM"] == 4


def test_card_count_counts_source_rows_and_never_aggregates_keys(spark):
    schema = schema_of("credit_card_balance")
    names = schema.fieldNames()
    rows = []
    for month in (-1, -2, -3):
        row = dict.fromkeys(names)
        row.update(SK_ID_PREV=5, SK_ID_CURR=9, MONTHS_BALANCE=month, AMT_BALANCE=1.0,
                   NAME_CONTRACT_STATUS="Active")
        rows.append(tuple(row[n] for n in names))
    out = hist.credit_card_features_full(spark.createDataFrame(rows, schema))
    r = out.df.first().asDict()
    assert r["CREDIT_CARD_COUNT"] == 3
    assert not any("SK_ID" in c for c in out.df.columns if c != "SK_ID_CURR")
    shares = out.packed().first()["CREDIT_CARD_SHARES"]
    assert shares == {"CREDIT_CARD_NAME_CONTRACT_STATUS_Active_MEAN": 1.0,
                      "CREDIT_CARD_NAME_CONTRACT_STATUS_nan_MEAN": 0.0}


def test_left_join_keeps_applicants_without_history(spark):
    base = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    rollup = spark.createDataFrame([(1, 3)], "SK_ID_CURR long, POS_COUNT long")
    out = {r["SK_ID_CURR"]: r["POS_COUNT"] for r in attach(base, [rollup]).collect()}
    assert out == {1: 3, 2: None}
