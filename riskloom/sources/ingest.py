"""Ingest raw extracts with declared schemas, quarantining rows that do not fit.

Each table is read with its declared schema, never an inferred one. CSV
extracts are parsed permissively with a corrupt-record column, so a
malformed line is kept as raw text instead of failing the job or vanishing;
a row missing a required key is quarantined too. Floating NaN becomes NULL
and everything else is kept as read. Outputs are overwritten, so rerunning on
the same input gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.sqltext import ident
from riskloom.sources.tables import RAW_TABLES, REQUIRED_COLUMNS, nan_to_null, schema_of, table_path

CORRUPT = "_corrupt_record"


def read_declared(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Rows of ``table`` at ``path`` with its declared schema plus a raw-record column."""
    schema = schema_of(table)
    if fmt == "csv":
        with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
        return (spark.read.schema(with_corrupt).option("header", True).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn(CORRUPT, F.lit(None).cast("string"))


def split_valid(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows that fit, quarantined rows with table name, reason and raw record)."""
    columns = [c for c in df.columns if c != CORRUPT]
    required = REQUIRED_COLUMNS.get(table, ())
    missing = " OR ".join(f"{ident(c)} IS NULL" for c in required) or "false"
    reason = (f"CASE WHEN {CORRUPT} IS NOT NULL THEN 'malformed' "
              f"WHEN {missing} THEN 'missing_key' END")
    tagged = df.selectExpr("*", f"{reason} AS __reason")
    good = nan_to_null(tagged.where("__reason IS NULL").select(*[ident(c) for c in columns]))
    raw = F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*[F.col(ident(c)) for c in columns])))
    bad = tagged.where("__reason IS NOT NULL").select(
        F.lit(table).alias("table_name"), F.col("__reason").alias("reason"), raw.alias("record"))
    return good, bad


def ingest_table(spark: SparkSession, source: str, table: str, target: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write the valid rows of one table and its quarantine; return its row counts."""
    df = read_declared(spark, source, table, fmt)
    if fmt == "csv":
        df = df.cache()
    good, bad = split_valid(df, table)
    good.write.mode("overwrite").parquet(f"{target}/tables/{table}")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine/{table}")
    from riskloom.operators.profile import single_row_counts

    return single_row_counts({"table_name": table}, {
        "n_read": df.agg(F.count(F.lit(1))),
        "n_written": spark.read.parquet(f"{target}/tables/{table}").agg(F.count(F.lit(1))),
        "n_rejected": spark.read.parquet(f"{target}/quarantine/{table}").agg(
            F.count(F.lit(1)))})


def ingest_raw_tables(spark: SparkSession, base: str, target: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Ingest the eight raw tables from ``base`` into ``target``; one count row per table."""
    from riskloom.session import run_folder

    target = target or run_folder(spark, "ingest_raw_tables", base)
    frames = []
    for table in RAW_TABLES:
        source = table_path(base, table) if fmt == "parquet" else f"{base}/{table}.csv"
        frames.append(ingest_table(spark, source, table, target, fmt))
    return reduce(lambda a, b: a.unionByName(b), frames)
