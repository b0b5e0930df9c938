"""Rich-profile builders against short pandas computations over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import feature_jobs
from riskloom.sources.tables import table_path


def _pdf(base, name):
    return pd.read_parquet(table_path(base, name))


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def _shares(pdf, key, column, prefix):
    """Per key, the share of rows holding each value (and NULL as nan) of one column."""
    values = sorted(v for v in pdf[column].dropna().unique())
    out = {}
    for k, g in pdf.groupby(key):
        n = len(g)
        row = {f"{prefix}{column}_{v}_MEAN": float((g[column] == v).sum()) / n for v in values}
        row[f"{prefix}{column}_nan_MEAN"] = float(g[column].isna().sum()) / n
        out[k] = row
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_pos_cash_full(spark, sf001, odd_dir, which):
    base = sf001 if which == "sf" else odd_dir
    pdf = _pdf(base, "pos_cash_balance").dropna(subset=["SK_ID_CURR"])
    got = {r.SK_ID_CURR: r for r in feature_jobs.pos_cash_features_full(spark, base).collect()}
    g = pdf.groupby("SK_ID_CURR")
    shares = _shares(pdf, "SK_ID_CURR", "NAME_CONTRACT_STATUS", "POP_CASH_")
    assert set(got) == set(g.groups)
    for k, rows in g:
        r = got[k]
        assert _close(r.POP_CASH_MONTHS_BALANCE_MEAN, rows.MONTHS_BALANCE.mean())
        assert r.POP_CASH_MONTHS_BALANCE_SIZE == len(rows) == r.POS_COUNT
        assert _close(r.POP_CASH_SK_DPD_DEF_MEAN, rows.SK_DPD_DEF.mean())
        assert r.POP_CASH_SHARES.keys() == shares[k].keys()
        assert all(_close(r.POP_CASH_SHARES[c], v) for c, v in shares[k].items())


def test_credit_card_full(spark, sf001):
    pdf = _pdf(sf001, "credit_card_balance")
    got = {r.SK_ID_CURR: r for r in feature_jobs.credit_card_features_full(spark, sf001).collect()}
    numeric = [c for c in pdf.columns if c not in ("SK_ID_CURR", "SK_ID_PREV")
               and pdf[c].dtype != object]
    for k, rows in pdf.groupby("SK_ID_CURR"):
        r = got[k].asDict()
        for c in numeric:
            assert _close(r[f"CREDIT_CARD_{c}_MAX"], rows[c].max())
            assert _close(r[f"CREDIT_CARD_{c}_MEAN"], rows[c].mean())
            assert _close(r[f"CREDIT_CARD_{c}_VAR"], rows[c].var(ddof=1))
        assert r["CREDIT_CARD_COUNT"] == len(rows)


def test_previous_application_full_with_segments(spark, sf001):
    pdf = _pdf(sf001, "previous_application")
    for c in ("DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
              "DAYS_LAST_DUE", "DAYS_TERMINATION"):
        pdf[c] = pdf[c].replace(365243, np.nan)
    den = pdf.AMT_APPLICATION.where(pdf.AMT_APPLICATION != 0)
    pdf["CREDIT_APP_PERCENT"] = pdf.AMT_CREDIT / den
    got = {r.SK_ID_CURR: r.asDict() for r in
           feature_jobs.previous_application_features_full(spark, sf001).collect()}
    for k, rows in pdf.groupby("SK_ID_CURR"):
        r = got[k]
        assert _close(r["PREV_APP_CREDIT_APP_PERCENT_MAX"], rows.CREDIT_APP_PERCENT.max())
        assert _close(r["PREV_APP_CNT_PAYMENT_SUM"], rows.CNT_PAYMENT.sum())
        approved = rows[rows.NAME_CONTRACT_STATUS == "Approved"]
        if len(approved):
            assert _close(r["PRE_APP_APPROVED_AMT_CREDIT_MEAN"], approved.AMT_CREDIT.mean())
            assert _close(r["PRE_APP_APPROVED_CNT_PAYMENT_SUM"], approved.CNT_PAYMENT.sum())
        else:
            assert r["PRE_APP_APPROVED_AMT_CREDIT_MEAN"] is None
            assert r["PRE_APP_APPROVED_CNT_PAYMENT_SUM"] is None
        assert abs(sum(v for key, v in r["PREV_APP_SHARES"].items()
                       if key.startswith("PREV_APP_NAME_CONTRACT_STATUS_")) - 1.0) < 1e-9


def test_application_full(spark, sf001):
    train, test = _pdf(sf001, "application_train"), _pdf(sf001, "application_test")
    df = pd.concat([train, test])
    df = df[df.CODE_GENDER != "XNA"]
    got = {r.SK_ID_CURR: r.asDict() for r in
           feature_jobs.application_features_full(spark, sf001).collect()}
    assert len(got) == len(df)
    docs = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
    text = [c for c in df.columns if df[c].dtype == object
            and c not in ("CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY")]
    for row in df.head(300).itertuples(index=False):
        r = got[row.SK_ID_CURR]
        flags = pd.Series([getattr(row, d) for d in docs], dtype="float64")
        assert _close(r["NEW_DOC_IND_KURT"], flags.kurt())
        employed = None if row.DAYS_EMPLOYED == 365243 else row.DAYS_EMPLOYED
        assert _close(r["DAYS_EMPLOYED"], employed)
        expected = row.AMT_ANNUITY / row.AMT_CREDIT if row.AMT_CREDIT else None
        assert _close(r["ANNUITY_CREDIT_RATIO"], expected)
        car = {"Y": 1, "N": 0}.get(row.FLAG_OWN_CAR)
        assert r["FLAG_OWN_CAR"] == car
        for c in text:
            value = getattr(row, c)
            key = f"{c}_nan" if value is None else f"{c}_{value}"
            assert r["ONE_HOT"][key] == 1
        assert sum(r["ONE_HOT"].values()) == len(text)


def test_bureau_full_nested_and_segments(spark, sf001):
    bureau, balance = _pdf(sf001, "bureau"), _pdf(sf001, "bureau_balance")
    balance = balance.dropna(subset=["SK_ID_BUREAU"])
    per_credit = balance.groupby("SK_ID_BUREAU").agg(
        size=("MONTHS_BALANCE", "size"), lo=("MONTHS_BALANCE", "min"),
        hi=("MONTHS_BALANCE", "max"))
    statuses = sorted(balance.STATUS.dropna().unique())
    for s in statuses:
        per_credit[f"share_{s}"] = balance.assign(hit=(balance.STATUS == s).astype(float)) \
            .groupby("SK_ID_BUREAU").hit.mean()
    credits = bureau.join(per_credit, on="SK_ID_BUREAU", how="left")
    got = {r.SK_ID_CURR: r.asDict() for r in
           feature_jobs.bureau_features_full(spark, sf001).collect()}
    for k, rows in credits.groupby("SK_ID_CURR"):
        r = got[k]
        assert _close(r["BUREAU_BALANCE_MONTHS_BALANCE_SIZE_MEAN"], rows["size"].mean())
        assert _close(r["BUREAU_BALANCE_MONTHS_BALANCE_SIZE_SUM"], rows["size"].sum())
        assert _close(r["BUREAU_BALANCE_MONTHS_BALANCE_MIN_MIN"], rows["lo"].min())
        assert _close(r["BUREAU_BALANCE_DAYS_CREDIT_VAR"], rows.DAYS_CREDIT.var(ddof=1))
        for s in statuses:
            key = f"BUREAU_BALANCE_STATUS_{s}_MEAN_MEAN"
            assert _close(r["BUREAU_BALANCE_SHARES"][key], rows[f"share_{s}"].mean())
        active = rows[rows.CREDIT_ACTIVE == "Active"]
        if len(active):
            assert _close(r["ACTIVE_AMT_CREDIT_SUM_DEBT_SUM"], active.AMT_CREDIT_SUM_DEBT.sum())
            assert _close(r["ACTIVE_DAYS_CREDIT_MEAN"], active.DAYS_CREDIT.mean())
        else:
            assert r["ACTIVE_AMT_CREDIT_SUM_DEBT_SUM"] is None
