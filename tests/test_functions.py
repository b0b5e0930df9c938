"""Row-wise expressions on small hand-built rows with hand-computed answers."""

from __future__ import annotations

import math

import pytest

from riskloom.functions import clean_names
from riskloom.functions.exprs import (
    indicator, map_values, percent, positive_gap, ratio, row_kurtosis, row_sum,
)


def _values(spark, rows, schema, column):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_ratio_null_and_infinity_modes(spark):
    rows = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 2.0), (3.0, 2.0)]
    schema = "a double, b double"
    assert _values(spark, rows, schema, ratio("a", "b")) == [None, None, None, None, 1.5]
    assert _values(spark, rows, schema, ratio("a", "b", on_zero="inf")) == [
        math.inf, -math.inf, None, None, 1.5]


def test_positive_gap_keeps_or_zeroes_missing(spark):
    rows = [(5.0, 2.0), (1.0, 3.0), (None, 1.0)]
    schema = "a double, b double"
    assert _values(spark, rows, schema, positive_gap("a", "b")) == [3.0, 0.0, None]
    assert _values(spark, rows, schema, positive_gap("a", "b", null_as_zero=True)) == [3.0, 0.0, 0.0]


def test_row_sum_profiles(spark):
    rows = [(1, None, 1)]
    schema = "a int, b int, c int"
    assert _values(spark, rows, schema, row_sum(["a", "b", "c"])) == [2]
    assert _values(spark, rows, schema, row_sum(["a", "b", "c"], skip_null=False)) == [None]


def test_row_kurtosis_matches_the_bias_corrected_formula(spark):
    names = [f"f{i}" for i in range(20)]
    schema = ", ".join(f"{n} int" for n in names)
    rows = [tuple([0] * 20), tuple([1] + [0] * 19), tuple([1, 1] + [0] * 18),
            tuple([1, 0, 1] + [None] * 17)]
    got = _values(spark, rows, schema, row_kurtosis(names))
    assert got[0] == 0.0
    assert got[1] == pytest.approx(20.0, abs=1e-9)
    assert got[2] == pytest.approx(7.037037, abs=1e-6)
    assert got[3] is None


def test_percent_rounds_half_to_even(spark):
    assert _values(spark, [(1, 800)], "n int, t int", percent("n", "t")) == [0.12]


def test_code_maps_and_indicators(spark):
    rows = [("Y",), ("N",), ("?",), (None,), (" Y",)]
    assert _values(spark, rows, "c string", map_values("c", {"Y": 1, "N": 0})) == [
        1, 0, None, None, None]
    assert _values(spark, rows, "c string", indicator("c", "Y")) == [1, 0, 0, 0, 0]


def test_clean_names_are_distinct_ignoring_case():
    out = clean_names(["a b", "a-b", "AB", "x:y/z", "Zoé"])
    assert out[:3] == ["ab", "ab_2", "AB_3"]
    assert out[3] == "xyz" and out[4] == "Zo"
    assert len({o.lower() for o in out}) == len(out)
