"""Reports against brute-force pandas computations over the same tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from riskloom.plans import feature_jobs, feature_table, reports, validation_jobs
from riskloom.sources.tables import RAW_TABLES, table_path


def _pdf(base, name):
    return pd.read_parquet(table_path(base, name))


@pytest.fixture(scope="module")
def bases(sf001, odd_dir):
    return [sf001, odd_dir]


def test_category_vocabulary_and_frequency_index(spark, bases):
    for base in bases:
        got = {(r.table_name, r.column_name, r.value): r.n_rows
               for r in reports.category_vocabulary(spark, base).collect()}
        expected = {}
        for name in RAW_TABLES:
            pdf = _pdf(base, name)
            for col in pdf.columns:
                if pdf[col].dtype == object:
                    counts = pdf[col].value_counts(dropna=False)
                    for value, n in counts.items():
                        value = None if value is None or (isinstance(value, float)
                                                          and math.isnan(value)) else value
                        expected[(name, col, value)] = expected.get((name, col, value), 0) + int(n)
        assert got == expected
        idx = {(r.table_name, r.column_name, r.value): r.idx
               for r in reports.frequency_string_index(spark, base).collect()}
        by_col = {}
        for (t, c, v), n in expected.items():
            by_col.setdefault((t, c), []).append((v, n))
        for (t, c), values in by_col.items():
            known = sorted([(v, n) for v, n in values if v is not None], key=lambda p: (-p[1], p[0]))
            for i, (v, _) in enumerate(known):
                assert idx[(t, c, v)] == i
            assert idx[(t, c, None)] == len(known)


def test_missing_value_report(spark, bases):
    for base in bases:
        got = {(r.table_name, r.column_name): (r.Missing_Values, r.Percent_of_Total_Values)
               for r in reports.missing_value_report(spark, base).collect()}
        expected = {}
        for name in RAW_TABLES:
            pdf = _pdf(base, name)
            for col in pdf.columns:
                m = int(pdf[col].isna().sum())
                if m:
                    expected[(name, col)] = m
        assert set(got) == set(expected)
        for k, m in expected.items():
            n = len(_pdf(base, k[0]))
            assert got[k][0] == m
            assert got[k][1] == pytest.approx(round(m / n * 100, 2), abs=0.006)


def test_duplicate_rows_report(spark, bases):
    for base in bases:
        got = {r.table_name: (r.n_rows, r.n_distinct) for r in
               reports.duplicate_rows_report(spark, base).collect()}
        for name in RAW_TABLES:
            pdf = _pdf(base, name)
            assert got[name] == (len(pdf), len(pdf.drop_duplicates()))


def test_sentinel_value_report(spark, sf001):
    got = {(r.table_name, r.column_name): r.n_sentinel
           for r in reports.sentinel_value_report(spark, sf001).collect()}
    for name in reports.SENTINEL_TABLES:
        pdf = _pdf(sf001, name)
        for col in [c for c in pdf.columns if c.startswith("DAYS_")]:
            n = int((pdf[col] == 365243).sum())
            assert got.get((name, col), 0) == n


def test_validate_applications(spark, bases):
    for base in bases:
        got = sorted((r.table_name, r.SK_ID_CURR, r.rule)
                     for r in reports.validate_applications(spark, base).collect())
        train, test = _pdf(base, "application_train"), _pdf(base, "application_test")
        tk, sk = set(train.SK_ID_CURR.dropna()), set(test.SK_ID_CURR.dropna())
        expected = []
        for name, pdf, other in (("application_train", train, sk), ("application_test", test, tk)):
            for r in pdf.itertuples(index=False):
                if r.CODE_GENDER not in ("M", "F"):
                    expected.append((name, r.SK_ID_CURR, "gender_unknown"))
                if r.FLAG_OWN_CAR not in ("Y", "N"):
                    expected.append((name, r.SK_ID_CURR, "own_car_unmapped"))
                if r.FLAG_OWN_REALTY not in ("Y", "N"):
                    expected.append((name, r.SK_ID_CURR, "own_realty_unmapped"))
                if r.DAYS_EMPLOYED == 365243:
                    expected.append((name, r.SK_ID_CURR, "employed_sentinel"))
                if r.SK_ID_CURR in other:
                    expected.append((name, r.SK_ID_CURR, "key_in_both"))
                if name == "application_train" and r.TARGET not in (0, 1):
                    expected.append((name, r.SK_ID_CURR, "label_invalid"))
        norm = [(t, None if k is None or (isinstance(k, float) and math.isnan(k)) else int(k), u)
                for t, k, u in expected]
        assert got == sorted(norm, key=lambda x: (x[0], -1 if x[1] is None else x[1], x[2]))


def test_univariate_auc_matches_pairwise_count(spark, sf001):
    got = {r.column_name: (r.n_rows, r.auc) for r in
           reports.univariate_feature_auc(spark, sf001).collect()}
    train = _pdf(sf001, "application_train")
    for col in ["EXT_SOURCE_2", "AMT_CREDIT", "CNT_CHILDREN", "FLAG_DOCUMENT_3"]:
        sub = train[[col, "TARGET"]].dropna()
        pos = sub[sub.TARGET == 1][col].to_numpy()
        neg = sub[sub.TARGET == 0][col].to_numpy()
        wins = sum(((p > neg).sum() + 0.5 * (p == neg).sum()) for p in pos)
        assert got[col][0] == len(sub)
        assert got[col][1] == pytest.approx(wins / (len(pos) * len(neg)))


def test_estimates_stay_within_their_bounds(spark, sf001):
    inst = _pdf(sf001, "installments_payments")
    exact = inst.groupby("SK_ID_CURR").SK_ID_PREV.nunique()
    sizes = inst.groupby("SK_ID_CURR").size()
    got = {r.SK_ID_CURR: r.approx_contracts for r in
           validation_jobs.approx_contracts_per_applicant(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for k, v in exact.items():
        if sizes[k] <= 100:
            assert got[k] == v
        assert abs(got[k] - v) <= max(1, 0.1 * v)
    top = validation_jobs.approx_top_applicants_by_payments(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    heavy = sizes[sizes > 0.01 * len(inst)].index
    assert set(heavy) <= {r.SK_ID_CURR for r in top}
    bureau = _pdf(sf001, "bureau")
    for r in validation_jobs.approx_credit_median_by_type(spark, sf001).collect():
        vals = bureau[bureau.CREDIT_TYPE == r.CREDIT_TYPE].AMT_CREDIT_SUM.dropna().sort_values()
        assert r.n_credits == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            rank = (vals <= v).sum()
            assert abs(rank - q * len(vals)) <= 0.01 * len(vals) + 1


def test_one_hot_vectors_follow_the_frequency_index(spark, sf001):
    train, test = _pdf(sf001, "application_train"), _pdf(sf001, "application_test")
    stacked = pd.concat([train, test])
    vecs = {r.SK_ID_CURR: r.VECTORS for r in
            validation_jobs.one_hot_vectors_compact(spark, sf001).collect()}
    col = "NAME_EDUCATION_TYPE"
    counts = stacked[col].value_counts()
    order = sorted(counts.index, key=lambda v: (-counts[v], v))
    for r in stacked.head(50).itertuples(index=False):
        vec = vecs[r.SK_ID_CURR][f"{col}_vec"]
        assert len(vec) == len(order)
        value = getattr(r, col)
        if value is None:
            assert sum(vec) == 0
        else:
            assert vec[order.index(value)] == 1.0 and sum(vec) == 1.0


def test_feature_table_properties(spark, sf001):
    full = feature_table.feature_table_full(spark, sf001)
    rows = full.collect()
    apps = feature_jobs.application_features_full(spark, sf001).count()
    assert len(rows) == apps
    keys = {frozenset(r.FEATURES) for r in rows}
    assert len(keys) == 1
    names = next(iter(keys))
    assert len({n.lower() for n in names}) == len(names)
    assert all(all(ch.isalnum() or ch == "_" for ch in n) and n.isascii() for n in names)
    assert not any(n in ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV", "TARGET") for n in names)
    shapes = {r.table_name: r.n_rows for r in feature_table.table_shapes(spark, sf001).collect()}
    assert shapes["feature_table_full"] == shapes["application_features_full"] == apps
    mapping = feature_table.feature_name_map(spark, sf001).collect()
    assert len({m.clean.lower() for m in mapping}) == len(mapping)


def test_shares_sum_to_one(spark, sf001):
    for r in feature_jobs.pos_cash_features_full(spark, sf001).collect():
        assert sum(r.POP_CASH_SHARES.values()) == pytest.approx(1.0)
    for r in feature_jobs.bureau_credit_months(spark, sf001).collect():
        assert sum(r.STATUS_SHARES.values()) == pytest.approx(1.0)
    for r in feature_jobs.application_features_full(spark, sf001).limit(200).collect():
        by_col = {}
        for k, v in r.ONE_HOT.items():
            by_col.setdefault(k.split("_")[0], 0)
        assert sum(r.ONE_HOT.values()) == 9


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for df in (feature_table.feature_table_full(spark, sf001),
               reports.bureau_status_shares(spark, sf001),
               validation_jobs.cv_auc_report(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_deciles_stay_within_rank_error(spark, sf001):
    train, test = _pdf(sf001, "application_train"), _pdf(sf001, "application_test")
    stacked = pd.concat([train, test])
    got = {}
    for r in validation_jobs.approx_feature_deciles(spark, sf001).collect():
        got.setdefault(r.column_name, []).append((r.q, r.value))
    for col in ["AMT_CREDIT", "EXT_SOURCE_1", "DAYS_BIRTH", "CNT_CHILDREN"]:
        vals = stacked[col].dropna().sort_values().to_numpy()
        pairs = sorted(got[col])
        assert [q for q, _ in pairs] == pytest.approx([0.1 * i for i in range(1, 10)])
        assert [v for _, v in pairs] == sorted(v for _, v in pairs)
        n = len(vals)
        for q, v in pairs:
            lo, hi = (vals < v).sum(), (vals <= v).sum()
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_univariate_auc_keeps_empty_columns(spark, tmp_path, sf001):
    train = spark.read.parquet(f"{sf001}/application_train.parquet")
    folder = tmp_path / "tables"
    # Made-up variant of the table: one numeric column emptied.
    train.withColumn("EXT_SOURCE_1", train.EXT_SOURCE_1 * None).write.parquet(
        str(folder / "application_train.parquet"))
    got = {r.column_name: (r.n_rows, r.auc) for r in
           reports.univariate_feature_auc(spark, str(folder)).collect()}
    assert got["EXT_SOURCE_1"] == (0, None)
    assert got["AMT_CREDIT"][0] > 0


def test_distinct_rows_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(reports, "DISTINCT_ROWS_PER_TASK", 50)
    rows = spark.range(1000).selectExpr("id % 400 AS key", "IF(id % 400 = 7, NULL, 'x') AS value")
    found = reports.distinct_rows(rows, "key")
    assert found.rdd.getNumPartitions() == 20
    assert sorted(r.key for r in found.collect()) == list(range(400))
