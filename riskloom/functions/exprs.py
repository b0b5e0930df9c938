"""Row-wise expression builders used by the feature builders.

Each builder renders SQL text (the ``*_sql`` form, for wide ``selectExpr`` and
``spark.sql`` stages) and has a ``Column`` form that wraps the same text, so a
whole expression costs one round trip to the JVM however many terms it has.
All of them are built-in Spark expressions inside whole-stage code
generation; none is a Python UDF.

Arguments are column names, or :class:`Sql` for raw SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.operators.sqltext import ident, literal

INF = float("inf")


class Sql(str):
    """Raw SQL text passed where a column name is expected."""


def qcol(name: str) -> Column:
    """Reference a column by its exact name, even with dots, spaces or backticks."""
    return F.col(ident(name))


def x(c: str) -> str:
    """SQL for a column name or raw SQL text."""
    return str(c) if isinstance(c, Sql) else ident(c)


def dbl(c: str) -> str:
    """SQL casting a column to double."""
    return f"CAST({x(c)} AS DOUBLE)"


def ratio_sql(a: str, b: str, on_zero: str = "null") -> str:
    """``a / b`` as a double.

    ``on_zero='null'`` (default): NULL when an operand is NULL or ``b`` is 0.
    ``on_zero='inf'``: x/0 is +inf for positive x, -inf for negative x, NULL for 0/0,
    the arithmetic a dataframe library without ANSI checks would produce.
    """
    num, den = dbl(a), dbl(b)
    safe = f"try_divide({num}, {den})"
    if on_zero == "null":
        return safe
    if on_zero != "inf":
        raise ValueError(f"unknown on_zero mode {on_zero!r}")
    return (f"CASE WHEN {den} = 0 THEN (CASE WHEN {num} > 0 THEN {literal(INF)} "
            f"WHEN {num} < 0 THEN {literal(-INF)} END) ELSE {safe} END")


def ratio(a: str, b: str, on_zero: str = "null") -> Column:
    """Column form of :func:`ratio_sql`."""
    return F.expr(ratio_sql(a, b, on_zero))


def scaled_ratio(a: str, b: str, scale: float, on_zero: str = "null") -> Column:
    """``a * scale / b``, for instance years against days."""
    return F.expr(ratio_sql(Sql(f"({dbl(a)} * {literal(float(scale))})"), b, on_zero))


def smoothed_ratio(a: str, b: str, on_zero: str = "null") -> Column:
    """``a / (1 + b)``; the 1 keeps a zero count or amount from dividing by zero."""
    return F.expr(ratio_sql(a, Sql(f"(1.0D + {dbl(b)})"), on_zero))


def positive_gap_sql(a: str, b: str, null_as_zero: bool = False) -> str:
    """``max(a - b, 0)``. A NULL operand gives NULL, or 0 with ``null_as_zero``."""
    d = f"({dbl(a)} - {dbl(b)})"
    if null_as_zero:
        return f"CASE WHEN {d} > 0 THEN {d} ELSE 0.0D END"
    return f"CASE WHEN {d} > 0 THEN {d} WHEN {d} <= 0 THEN 0.0D END"


def positive_gap(a: str, b: str, null_as_zero: bool = False) -> Column:
    """Column form of :func:`positive_gap_sql`."""
    return F.expr(positive_gap_sql(a, b, null_as_zero))


def map_values(c: str, mapping: Mapping[str, int]) -> Column:
    """Exact-match lookup: mapped values become their code, anything else NULL."""
    cases = " ".join(f"WHEN {x(c)} = {literal(k)} THEN {int(v)}" for k, v in mapping.items())
    return F.expr(f"CAST(CASE {cases} END AS INT)")


def indicator(c: str, value: str) -> Column:
    """1 when ``c`` equals ``value`` exactly, else 0 (NULL included)."""
    return F.expr(f"CASE WHEN {x(c)} = {literal(value)} THEN 1 ELSE 0 END")


def row_sum_sql(cols: Sequence[str], skip_null: bool = True) -> str:
    """Sum across a row. ``skip_null`` treats NULL as 0; otherwise any NULL makes it NULL."""
    terms = [f"coalesce({x(c)}, 0)" if skip_null else x(c) for c in cols]
    return "(" + " + ".join(terms) + ")"


def row_sum(cols: Sequence[str], skip_null: bool = True) -> Column:
    """Column form of :func:`row_sum_sql`."""
    return F.expr(row_sum_sql(cols, skip_null))


def row_kurtosis_sql(cols: Sequence[str]) -> str:
    """Bias-corrected excess kurtosis across a row's non-NULL values.

    With n values, S2 and S4 the sums of squared and fourth-power deviations:
    n(n+1)(n-1)*S4 / ((n-2)(n-3)*S2^2) - 3(n-1)^2 / ((n-2)(n-3)).
    NULL for fewer than four values and 0 for a constant row.

    S2 and S4 are expanded from the power sums of the values, which keeps the
    expression linear in the number of columns; it is exact for the 0/1 and
    small-integer flags it summarises.
    """
    def power_sum(k: int) -> str:
        terms = [f"coalesce(power({dbl(c)}, {k}), 0.0D)" if k > 1 else f"coalesce({dbl(c)}, 0.0D)"
                 for c in cols]
        return "(" + " + ".join(terms) + ")"

    n = "(" + " + ".join(f"CASE WHEN {x(c)} IS NULL THEN 0.0D ELSE 1.0D END" for c in cols) + ")"
    p1, p2, p3, p4 = (power_sum(k) for k in (1, 2, 3, 4))
    m = f"({p1} / {n})"
    s2 = f"({p2} - {m} * {p1})"
    s4 = f"({p4} - 4 * {m} * {p3} + 6 * {m} * {m} * {p2} - 3 * {n} * power({m}, 4))"
    d = f"(({n} - 2) * ({n} - 3))"
    k = (f"({n} * ({n} + 1) * ({n} - 1) * {s4} / ({d} * {s2} * {s2}) "
         f"- 3 * ({n} - 1) * ({n} - 1) / {d})")
    return (f"CASE WHEN {n} < 4 THEN CAST(NULL AS DOUBLE) "
            f"WHEN abs({s2}) <= 1e-12 * greatest({p2}, 1.0D) THEN 0.0D ELSE {k} END")


def row_kurtosis(cols: Sequence[str]) -> Column:
    """Column form of :func:`row_kurtosis_sql`."""
    return F.expr(row_kurtosis_sql(cols))


def percent_sql(n: str, total: str, digits: int = 2) -> str:
    """Percentage ``n / total * 100`` rounded half to even."""
    return f"bround({ratio_sql(n, total)} * 100.0D, {int(digits)})"


def percent(n: str, total: str, digits: int = 2) -> Column:
    """Column form of :func:`percent_sql`."""
    return F.expr(percent_sql(n, total, digits))


def null_sentinel(c: str, value: float) -> Column:
    """NULL where ``c`` equals the placeholder ``value``; the type is kept."""
    return F.expr(f"nullif({x(c)}, {literal(value)})")


def non_finite_to_null_sql(c: str) -> str:
    """NULL for NaN and +-infinity; models reject non-finite inputs."""
    v = dbl(c)
    return (f"CASE WHEN isnan({v}) OR abs({v}) = {literal(INF)} THEN CAST(NULL AS DOUBLE) "
            f"ELSE {v} END")


def non_finite_to_null(c: str) -> Column:
    """Column form of :func:`non_finite_to_null_sql`."""
    return F.expr(non_finite_to_null_sql(c))
