"""Table profiling operators: missing values, category counts, repeats, orphans.

Each operator is one aggregation over its input, returned in long form
(one row per column or value) so results of many tables can be unioned and
the schema never depends on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import Sql, percent_sql, qcol
from riskloom.operators.sqltext import ident, literal
from riskloom.operators.rollup import string_columns


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Columns holding NULLs: count and percentage of rows (rounded half to even, 2 places)."""
    cols = df.columns
    wide = df.selectExpr(*[f"{ident(c)} IS NULL AS m{i}" for i, c in enumerate(cols)]) \
        .selectExpr("count(1) AS __n", *[f"count_if(m{i}) AS m{i}" for i in range(len(cols))])
    structs = ", ".join(f"named_struct('column_name', {literal(c)}, 'Missing_Values', m{i})"
                        for i, c in enumerate(cols))
    return (wide.selectExpr("__n", f"explode(array({structs})) AS s")
            .selectExpr(f"{literal(table_name)} AS table_name", "s.column_name",
                        "CAST(s.Missing_Values AS BIGINT) AS Missing_Values",
                        f"{percent_sql(Sql('s.Missing_Values'), '__n')} AS Percent_of_Total_Values")
            .where("Missing_Values > 0"))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value, n_rows)`` for every value of the string columns, NULL included."""
    columns = list(columns) if columns is not None else string_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n_rows long")
    long = (df.select(*[qcol(c).cast("string").alias(c) for c in columns])
            .unpivot([], columns, "column_name", "value"))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def frequency_index(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Index non-NULL values 0.. by falling count (ties by value); NULL gets the next index.

    ``counts`` holds ``(*by, value, n_rows)``. Windows run over one column's
    distinct values, which the vocabulary bound keeps small.
    """
    known = counts.where(F.col("value").isNotNull())
    w = Window.partitionBy(*by).orderBy(F.desc("n_rows"), F.asc("value"))
    ranked = known.select(*by, "value", (F.row_number().over(w) - 1).cast("int").alias("idx"))
    extra = (counts.groupBy(*by)
             .agg(F.count_if(F.col("value").isNotNull()).cast("int").alias("idx"))
             .select(*by, F.lit(None).cast("string").alias("value"), "idx"))
    return ranked.unionByName(extra)


def single_row_counts(labels: dict[str, str], counts: dict[str, DataFrame]) -> DataFrame:
    """One row: the ``labels`` as text columns plus each one-row, one-column count.

    The counts are unioned and folded by one conditional aggregation, so no
    join (and no join on constant keys) is involved.
    """
    parts = [df.select(F.lit(name).alias("__name"), F.col(df.columns[0]).cast("long").alias("__n"))
             for name, df in counts.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    folded = stacked.agg(*[F.max(F.when(F.col("__name") == name, F.col("__n"))).alias(name)
                           for name in counts])
    return folded.select(*[F.lit(v).alias(k) for k, v in labels.items()], *counts)


def row_repeats(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and repeats of one table."""
    each = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    both = each.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return both.select(F.lit(table_name).alias("table_name"), "n_rows", "n_distinct",
                       (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))


def orphans(child: DataFrame, key: str, parent_keys: DataFrame, child_table: str) -> DataFrame:
    """Child rows whose non-NULL key is missing from ``parent_keys`` (a one-column frame).

    The child is first reduced to one row per key with its row count, so a key
    holding a large share of the rows never reaches the join as raw rows.
    """
    per_key = child.groupBy(qcol(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    parents = (parent_keys.select(F.col(parent_keys.columns[0]).alias("__key")).distinct()
               .withColumn("__known", F.lit(True)))
    missing = F.col("__key").isNotNull() & F.col("__known").isNull()
    return per_key.join(parents, "__key", "left").agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("__n"))), F.lit(0)).alias("n_orphan_rows"),
        F.count_if(missing).alias("n_orphan_keys"),
    ).select(F.lit(child_table).alias("child_table"), F.lit(key).alias("key_column"),
             "n_rows", "n_orphan_rows", "n_orphan_keys")
