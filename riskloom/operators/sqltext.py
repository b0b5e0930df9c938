"""Wide stages compiled to SQL text.

A stage with hundreds of expressions (a rollup with shares and segments, a
one-hot projection, imputation over every feature) is planned in one call:
the expressions are rendered as SQL text and handed to ``selectExpr`` or to
``spark.sql`` over a temporary view. The resulting plan is identical to the
``Column`` form, but it is built in one round trip to the JVM instead of
several per expression.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def ident(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if value != value:
            return "double('NaN')"
        if value in (float("inf"), float("-inf")):
            return "double('Infinity')" if value > 0 else "double('-Infinity')"
        return repr(value) + "D"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def as_name(expr: str, name: str) -> str:
    """SQL ``expr AS `name```."""
    return f"{expr} AS {ident(name)}"


def sql_query(df: DataFrame, select: Sequence[str], group_by: Sequence[str] = (),
              where: str | None = None) -> DataFrame:
    """``SELECT select FROM df [WHERE where] [GROUP BY group_by]`` planned in one call."""
    spark = df.sparkSession
    view = f"riskloom_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        query = f"SELECT {', '.join(select)} FROM {view}"
        if where:
            query += f" WHERE {where}"
        if group_by:
            query += " GROUP BY " + ", ".join(group_by)
        return spark.sql(query)
    finally:
        spark.catalog.dropTempView(view)
