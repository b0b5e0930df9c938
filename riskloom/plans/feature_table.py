"""The wide applicant feature table: applications left-joined with every rollup.

Every rollup is already one row per ``SK_ID_CURR`` and hash-partitioned on it
by its own aggregation, so the five left joins on that single key reuse the
partitioning instead of reshuffling the history tables; adaptive execution may
turn a join into a broadcast when a side is measured small at run time.
An applicant without rows in a history table keeps its row with NULL in all of
that table's columns, counts included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import qcol
from riskloom.functions.names import clean_names
from riskloom.operators.rollup import fit_vocabularies, pack_map_sql, string_columns
from riskloom.operators.sqltext import as_name, ident, literal, sql_query
from riskloom.plans import applications as apps
from riskloom.plans import history as hist
from riskloom.session import materialize, run_folder
from riskloom.sources.tables import ID_COLUMNS, Tables

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Names that identify rows and are never model features.
NON_FEATURES = (*ID_COLUMNS, "index", LABEL)


@dataclass
class FeatureTable:
    """A wide feature table with its original column names and their cleaned forms."""

    df: DataFrame
    clean: dict[str, str]

    @property
    def feature_names(self) -> list[str]:
        return [c for c in self.df.columns if c not in NON_FEATURES]

    def cleaned(self) -> DataFrame:
        """The table with every column renamed to its cleaned name."""
        return self.df.selectExpr(*[as_name(ident(c), self.clean[c]) for c in self.df.columns])


def full_vocabularies(t: Tables) -> dict[str, dict]:
    """Category vocabularies of every rich builder, fitted on the given tables in one job."""
    cleaned = apps.clean_applications_full(
        apps.stack_applications(t.application_train, t.application_test))
    frames = {"applications": cleaned, "bureau": t.bureau, "bureau_balance": t.bureau_balance,
              "previous": t.previous_application, "pos": t.pos_cash_balance,
              "installments": t.installments_payments, "cards": t.credit_card_balance}
    return fit_vocabularies({k: (df, string_columns(df)) for k, df in frames.items()})


def full_rollups(t: Tables, segments: bool = True, on_zero: str = "null",
                 vocabs: dict | None = None) -> list[hist.Rollup]:
    """The five rich-profile rollups in join order."""
    v = vocabs or {}
    return [
        hist.bureau_features_full(t.bureau, t.bureau_balance, v.get("bureau"),
                                  v.get("bureau_balance"), segments=segments),
        hist.previous_application_features_full(t.previous_application, v.get("previous"),
                                                segments=segments, on_zero=on_zero),
        hist.pos_cash_features_full(t.pos_cash_balance, v.get("pos")),
        hist.installment_features_full(t.installments_payments, v.get("installments"),
                                       on_zero=on_zero),
        hist.credit_card_features_full(t.credit_card_balance, v.get("cards")),
    ]


def compact_rollups(t: Tables) -> list[DataFrame]:
    """The five lean-profile rollups in join order."""
    return [
        hist.bureau_features_compact(t.bureau, t.bureau_balance),
        hist.previous_application_features_compact(t.previous_application),
        hist.pos_cash_features_compact(t.pos_cash_balance),
        hist.installment_features_compact(t.installments_payments),
        hist.credit_card_features_compact(t.credit_card_balance),
    ]


def attach(base: DataFrame, rollups: list[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join each rollup onto ``base`` by ``key``, in order."""
    out = base
    for r in rollups:
        out = out.join(r, key, "left")
    return out


def build_full(t: Tables, on_zero: str = "null", segments: bool = True,
               vocabs: dict | None = None) -> FeatureTable:
    """The rich-profile wide table with one column per feature (shares and one-hot expanded).

    ``vocabs`` (from :func:`full_vocabularies`) fixes the encoded categories,
    so a table built from a subset of applicants has the same columns.
    """
    v = vocabs or full_vocabularies(t)
    base = apps.application_features_full(t.application_train, t.application_test,
                                          vocab=v.get("applications"), on_zero=on_zero)
    wide = attach(base.df, [r.df for r in full_rollups(t, segments, on_zero, v)])
    return FeatureTable(wide, dict(zip(wide.columns, clean_names(wide.columns))))


def build_compact(t: Tables) -> DataFrame:
    """The lean-profile wide table; text columns of the applications stay text."""
    base = apps.application_features_compact(t.application_train, t.application_test)
    return attach(base, compact_rollups(t))


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Write a key set once so every table restricted by it reads the same keys."""
    return materialize(keys, "keys")


def features_map(df: DataFrame, columns: list[str], keys: list[str] | None = None,
                 value_type: str = "double") -> DataFrame:
    """``SK_ID_CURR``, ``TARGET`` and the given columns packed into a ``FEATURES`` map."""
    return df.selectExpr(KEY, LABEL, as_name(pack_map_sql(columns, value_type, keys), "FEATURES"))


def write_parts(df: DataFrame, folder: str) -> tuple[str, str]:
    """Write the labelled (``part=train``) and unlabelled (``part=test``) parts in one pass.

    Both parts share one column list; partitioning the single write by part
    computes the plan once instead of once per part.
    """
    part = F.when(qcol(LABEL).isNotNull(), F.lit("train")).otherwise(F.lit("test"))
    df.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(folder)
    return f"{folder}/part=train", f"{folder}/part=test"


def read_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Both parts of a written table, without the part column."""
    return spark.read.parquet(folder).drop("part")


# ---------------------------------------------------------------- jobs over a table folder

def feature_table_full(spark: SparkSession, base: str) -> DataFrame:
    """Build the rich wide table, write its train and test parts, return it as a feature map.

    The written parts keep one column per feature under cleaned names; the
    returned frame reads them back and packs the features into ``FEATURES``.
    """
    table = build_full(Tables(spark, base))
    folder = run_folder(spark, "feature_table_full", base)
    write_parts(table.cleaned(), folder)
    written = read_parts(spark, folder)
    features = [table.clean[c] for c in table.feature_names]
    return features_map(written, features)


def feature_table_compact(spark: SparkSession, base: str) -> DataFrame:
    """Build the lean wide table, write its parts, return numeric and text feature maps."""
    wide = build_compact(Tables(spark, base))
    folder = run_folder(spark, "feature_table_compact", base)
    write_parts(wide, folder)
    written = read_parts(spark, folder)
    text = string_columns(written)
    numeric = [c for c in written.columns if c not in text and c not in (KEY, LABEL)]
    return written.selectExpr(
        KEY, LABEL,
        as_name(pack_map_sql(numeric, "double"), "NUMERIC_FEATURES"),
        as_name(pack_map_sql(text, "string"), "TEXT_FEATURES"))


def training_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows of the rich table as model input: the label and the feature map."""
    table = build_full(Tables(spark, base))
    df = table.cleaned().where(qcol(LABEL).isNotNull())
    features = [table.clean[c] for c in table.feature_names
                if table.clean[c] not in NON_FEATURES]
    return df.selectExpr(LABEL, as_name(pack_map_sql(features, "double"), "FEATURES"))


def feature_name_map(spark: SparkSession, base: str) -> DataFrame:
    """Every column of the rich wide table and its cleaned name."""
    table = build_full(Tables(spark, base))
    rows = [(orig, table.clean[orig]) for orig in table.df.columns]
    return spark.createDataFrame(rows, "original string, clean string")


def table_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of the six rich builders and of the joined table.

    Column counts follow the packed form: a rollup's category shares count as
    one map column, and the joined table has three (key, label, features).
    All row counts come from one distributed job over a union of counts.
    """
    t = Tables(spark, base)
    v = full_vocabularies(t)
    base_apps = apps.application_features_full(t.application_train, t.application_test,
                                               vocab=v["applications"])
    rollups = full_rollups(t, vocabs=v)
    names = ["bureau_features_full", "previous_application_features_full",
             "pos_cash_features_full", "installment_features_full", "credit_card_features_full"]
    outputs = [("application_features_full", base_apps.df,
                len(base_apps.df.columns) - len(base_apps.one_hot) + 1)]
    for name, r in zip(names, rollups):
        packed = r.packed()
        outputs.append((name, r.df, len(packed.columns)))
    joined = attach(base_apps.df, [r.df for r in rollups])
    outputs.append(("feature_table_full", joined, 3))
    counts = None
    for name, df, n_cols in outputs:
        one = df.select(F.lit(1).alias("one")).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(n_cols).cast("int").alias("n_columns"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing count, extremes and mean of every numeric feature, for train and test parts.

    One aggregation grouped by part computes all statistics of all columns;
    the wide result (two rows) is unpivoted into one row per column and part.
    """
    table = build_full(Tables(spark, base))
    df = table.cleaned()
    cols = [table.clean[c] for c in table.feature_names]
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    cols = [c for c in cols if c in numeric]
    part = f"CASE WHEN {ident(LABEL)} IS NOT NULL THEN 'train' ELSE 'test' END"
    aggs = [as_name(part, "part"), as_name("count(1)", "__n")]
    for i, c in enumerate(cols):
        x = f"CAST({ident(c)} AS DOUBLE)"
        aggs += [as_name(f"count_if({x} IS NULL)", f"n{i}"), as_name(f"min({x})", f"lo{i}"),
                 as_name(f"max({x})", f"hi{i}"), as_name(f"avg({x})", f"mu{i}")]
    wide = sql_query(df, aggs, group_by=[part])
    structs = ", ".join(
        f"named_struct('column_name', {literal(c)}, 'n_null', n{i}, 'min', lo{i}, "
        f"'max', hi{i}, 'mean', mu{i})" for i, c in enumerate(cols))
    return wide.selectExpr("part", "__n AS n_rows", f"explode(array({structs})) AS s").selectExpr(
        "s.column_name", "part", "n_rows", "s.n_null", "s.min", "s.max", "s.mean")
