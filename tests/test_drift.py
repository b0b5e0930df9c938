"""Drift between two parts of a table, against a plain two-sample distance."""

from __future__ import annotations

import random

import pytest

from riskloom.plans import model_jobs
from riskloom.plans.drift import feature_drift


def _distance(a: list[float], b: list[float]) -> float | None:
    if not a or not b:
        return None
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def test_drift_equals_a_plain_distance(spark):
    rng = random.Random(2)
    rows = []
    for key in range(900):
        train = key % 3 > 0
        rows.append((key % 2 if train else None, round(rng.gauss(0 if train else 0.4, 1), 1), 7.0,
                     rng.random() if rng.random() < 0.5 else None, None if train else 1.0, float(train), None))
    names = ["ties", "same", "gaps", "only_test", "apart", "empty"]
    table = spark.createDataFrame(rows, "TARGET int, " + ", ".join(f"{name} double" for name in names))
    got = {row.column_name: row for row in feature_drift(table, names).collect()}
    assert set(got) == set(names)
    for at, name in enumerate(names, 1):
        parts = [[row[at] for row in rows if (row[0] is not None) == train] for train in (True, False)]
        assert got[name].ks == pytest.approx(_distance(*[[v for v in part if v is not None] for part in parts]))
        assert [got[name].null_share_train, got[name].null_share_test] == pytest.approx(
            [part.count(None) / len(part) for part in parts])


def test_empty_strings_and_missing_values_are_encoded(spark, monkeypatch):
    """Made-up applicants with an empty and a missing category."""
    rows = [(key, key % 2, float(key), ["", None, "a", "b"][key % 4]) for key in range(40)] + [(99, None, 1.0, "")]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, amount double, kind string")
    monkeypatch.setattr(model_jobs, "compact_model_input", lambda *_: (table, ["amount"], ["kind"]))
    vectors = {row.SK_ID_CURR: row.FEATURES for row in model_jobs.assemble_feature_vectors(spark, "").collect()}
    assert len(vectors) == 40
    assert sum(vectors[0][1:]) == 1 and sum(vectors[1][1:]) == 0 and vectors[0][1:] != vectors[2][1:]
