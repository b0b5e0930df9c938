"""Child-to-parent rollups compiled from plain aggregation specs.

A spec is a list of ``(column, [statistic, ...])`` pairs. It compiles to a list
of aggregate expressions that run in a single ``GROUP BY key``: one
scan and one shuffle per table, with map-side partial aggregation, so a key
that holds a large share of the rows never lands in one task as raw rows.

Status segments (for example "Active credits only") are not separate passes:
each statistic is wrapped in ``CASE WHEN segment THEN column END`` inside the same
aggregation, and guarded so an applicant with no rows in the segment gets NULL
for every statistic of it.

Category shares (the mean of a one-hot dummy per group) are computed without
materialising dummies: ``avg(CASE WHEN col = value THEN 1.0 ELSE 0.0 END)`` for
each value in a vocabulary fitted beforehand. A column with very many values is
counted by key and value instead, so that no row is compared with every value
(:func:`attach_wide_shares`). Expressions are SQL text so that a stage of hundreds
of aggregates is planned in one call.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import qcol
from riskloom.operators.sqltext import as_name, ident, literal, sql_query

Spec = Sequence[tuple[str, Sequence[str]]]
Namer = Callable[[str, str], str]

STATISTICS = ("mean", "max", "min", "sum", "var", "size", "count", "nunique")

# Columns with more distinct values have their shares counted by key and value.
WIDE_VOCABULARY = 200

NULL_VALUE_NAME = "nan"


def prefixed(prefix: str) -> Namer:
    """``{prefix}{column}_{STAT}``; pass a prefix ending in ``_`` (or empty)."""
    return lambda column, stat: f"{prefix}{column}_{stat.upper()}"


def stat_sql(column: str, stat: str, empty_sum_zero: bool = False,
             where: str | None = None) -> str:
    """SQL for one aggregate of ``column``; with ``where`` only rows of the segment count."""
    c = ident(column)
    if where is not None and stat != "size":
        c = f"CASE WHEN {where} THEN {c} END"
    if stat == "mean":
        return f"avg({c})"
    if stat in ("max", "min"):
        return f"{stat}({c})"
    if stat == "sum":
        return f"coalesce(sum({c}), 0)" if empty_sum_zero else f"sum({c})"
    if stat == "var":
        return f"var_samp({c})"
    if stat == "size":
        return f"count_if({where})" if where is not None else "count(1)"
    if stat == "count":
        return f"count({c})"
    if stat == "nunique":
        return f"count(DISTINCT {c})"
    raise ValueError(f"unknown statistic {stat!r}; expected one of {STATISTICS}")


def compile_spec(spec: Spec, namer: Namer, empty_sum_zero: bool = False,
                 where: str | None = None) -> list[str]:
    """Aggregate expressions (SQL text) for a spec.

    With ``where`` (a SQL predicate), a group without rows in the segment gets
    NULL for every statistic, sums included.
    """
    out = []
    for column, stats in spec:
        for stat in stats:
            expr = stat_sql(column, stat, empty_sum_zero, where)
            if where is not None:
                expr = f"CASE WHEN count_if({where}) > 0 THEN {expr} END"
            out.append(as_name(expr, namer(column, stat)))
    return out


def equals(column: str, value) -> str:
    """SQL predicate: ``column`` equals ``value`` exactly."""
    return f"{ident(column)} = {literal(value)}"


def fit_vocabularies(frames: Mapping[str, tuple[DataFrame, Sequence[str]]],
                     max_values: int | None = None) -> dict[str, dict[str, list[str]]]:
    """Distinct non-NULL values of string columns of several frames, in one job.

    ``frames`` maps a name to ``(df, columns)``. The columns are unpivoted into
    ``(name, column, value)`` rows, unioned and reduced by a partially
    aggregated ``distinct``; only the vocabularies reach the driver, sorted by
    code point. Every value becomes a column of the result, so leave out columns of
    free text; with ``max_values``, fitting refuses a column with more values
    instead of collecting it.
    """
    parts, out = [], {}
    for name, (df, columns) in frames.items():
        columns = list(columns)
        out[name] = {c: [] for c in columns}
        if not columns:
            continue
        parts.append(df.select(*[qcol(c).cast("string").alias(c) for c in columns])
                     .unpivot([], columns, "column", "value")
                     .select(F.lit(name).alias("frame"), "column", "value"))
    if not parts:
        return out
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.where(F.col("value").isNotNull()).distinct()
    if max_values is not None:
        bound = max_values * sum(len(cols) for cols in out.values())
        long = long.limit(bound + 1)
    rows = long.collect()
    for row in rows:
        out[row["frame"]][row["column"]].append(row["value"])
    if max_values is not None:
        too_big = {(f, c): len(v) for f, cols in out.items() for c, v in cols.items()
                   if len(v) > max_values}
        if too_big or len(rows) > bound:
            raise ValueError(f"category columns too large to encode: {too_big}; exclude them")
    return {f: {c: sorted(v) for c, v in cols.items()} for f, cols in out.items()}


def fit_vocabulary(df: DataFrame, columns: Sequence[str],
                   max_values: int | None = None) -> dict[str, list[str]]:
    """Distinct non-NULL values of each string column, sorted by code point (one job)."""
    return fit_vocabularies({"frame": (df, columns)}, max_values)["frame"]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the text columns of ``df``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def share_keys(vocab: Mapping[str, Sequence[str]], namer: Callable[[str, str], str]) -> list[str]:
    """Display names of the share (or indicator) columns, values exactly as stored."""
    return [namer(c, v) for c, values in vocab.items() for v in [*values, NULL_VALUE_NAME]]


def distinct_ignoring_case(names: Sequence[str]) -> list[str]:
    """Names made distinct ignoring case (later repeats get ``#2``, ``#3``...).

    Spark resolves column names without regard to case, so values that differ
    only in case need distinct column names; the display name is kept apart.
    """
    taken: set[str] = set()
    out = []
    for name in names:
        candidate, k = name, 1
        while candidate.lower() in taken:
            k += 1
            candidate = f"{name}#{k}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def share_names(vocab: Mapping[str, Sequence[str]], namer: Callable[[str, str], str]) -> list[str]:
    """Column names of the share columns, in the order ``share_columns`` produces them."""
    return distinct_ignoring_case(share_keys(vocab, namer))


def _value_tests(vocab: Mapping[str, Sequence[str]]) -> list[str]:
    tests = []
    for column, values in vocab.items():
        tests += [equals(column, v) for v in values]
        tests.append(f"{ident(column)} IS NULL")
    return tests


def _wide(vocab: Mapping[str, Sequence[str]]) -> list[str]:
    return [c for c, values in vocab.items() if len(values) > WIDE_VOCABULARY]


def share_columns(vocab: Mapping[str, Sequence[str]], namer: Callable[[str, str], str]) -> list[str]:
    """Per value (plus NULL, named ``nan``): the fraction of the group's rows holding it.

    Columns with very many values are left to :func:`attach_wide_shares`.
    """
    wide = _wide(vocab)
    owners = [c for c, values in vocab.items() for _ in range(len(values) + 1)]
    return [as_name(f"avg(CASE WHEN {test} THEN 1.0D ELSE 0.0D END)", name)
            for owner, test, name in zip(owners, _value_tests(vocab), share_names(vocab, namer)) if owner not in wide]


def attach_wide_shares(rolled: DataFrame, df: DataFrame, key: str, vocab: Mapping[str, Sequence[str]],
                       namer: Callable[[str, str], str]) -> DataFrame:
    """Add to ``rolled`` the shares of columns with very many values, which ``share_columns`` leaves out.

    Rows of ``df`` are counted by key, column and value, then each key's counts become one
    map: a key holds as many entries as it has distinct values, however many rows it has.
    """
    wide = _wide(vocab)
    if not wide:
        return rolled
    values = F.array(*[qcol(c).cast("string") for c in wide])
    counts = (df.where(qcol(key).isNotNull()).select(qcol(key), F.posexplode(values).alias("__column", "__value"))
              .groupBy(key, "__column", "__value").agg(F.count(F.lit(1)).alias("__n")))
    entry = F.struct(F.concat_ws("=", F.col("__column").cast("string"), "__value"), "__n")
    maps = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("__counts"),
                                   (F.sum("__n") / len(wide)).alias("__rows"))
    # All shares of a key are computed by one expression: thousands of their own take Spark long to plan.
    owners = [(c, value) for c, values in vocab.items() for value in [*values, None]]
    chosen = [(f"{wide.index(c)}" if value is None else f"{wide.index(c)}={value}", name)
              for (c, value), name in zip(owners, share_names(vocab, namer)) if c in wide]
    entries = ", ".join(literal(entry_key) for entry_key, _ in chosen)
    shares = maps.selectExpr(ident(key), f"transform(array({entries}), k -> coalesce(__counts[k], 0) / __rows) AS __shares")
    names = [as_name(f"__shares[{at}]", name) for at, (_, name) in enumerate(chosen)]
    return rolled.join(sql_query(shares, [ident(key), *names]), key, "left")


def dummy_columns(vocab: Mapping[str, Sequence[str]], namer: Callable[[str, str], str]) -> list[str]:
    """Row-level 0/1 indicators (one-hot) as SQL, one per value plus ``nan`` for NULL."""
    return [as_name(f"CASE WHEN {test} THEN 1 ELSE 0 END", name)
            for test, name in zip(_value_tests(vocab), share_names(vocab, namer))]


def rollup(df: DataFrame, key: str, aggs: Sequence[str]) -> DataFrame:
    """``GROUP BY key`` over rows with a non-NULL key; ``aggs`` are SQL aggregate expressions."""
    k = ident(key)
    return sql_query(df, [k, *aggs], group_by=[k], where=f"{k} IS NOT NULL")


def pack_map_sql(columns: Sequence[str], value_type: str,
                 keys: Sequence[str] | None = None) -> str:
    """SQL for a ``map<string, value_type>`` built from named columns; keys default to names."""
    keys = list(columns) if keys is None else list(keys)
    if not columns:
        return f"CAST(map() AS MAP<STRING,{value_type.upper()}>)"
    parts = []
    for k, c in zip(keys, columns):
        parts.append(f"{literal(k)}, CAST({ident(c)} AS {value_type.upper()})")
    return f"map({', '.join(parts)})"


def pack_map(columns: Sequence[str], value_type: str, keys: Sequence[str] | None = None) -> Column:
    """A ``map<string, value_type>`` column from named columns; keys default to the names."""
    return F.expr(pack_map_sql(columns, value_type, keys))
