"""Category columns with hundreds or thousands of values in every rich builder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.plans import applications, history
from riskloom.sources.tables import Tables

VALUES = 300


def _with_codes(df, key, values=VALUES):
    """Rows that each hold another made-up code, or NULL, in a new column."""
    spark = df.sparkSession
    codes = spark.range(values + 1).select(F.when(F.col("id") > 0, F.concat(F.lit("it's "), "id")).alias("SERIAL"),
                                           (F.col("id") % 7).alias(key))
    return df.limit(0).unionByName(codes, allowMissingColumns=True).select(*df.columns, "SERIAL")


@pytest.mark.parametrize("build, table, values", [
    (history.pos_cash_features_full, "pos_cash_balance", 3000),
    (history.credit_card_features_full, "credit_card_balance", VALUES),
    (history.installment_features_full, "installments_payments", VALUES),
    (history.previous_application_features_full, "previous_application", VALUES),
])
def test_shares_of_a_column_with_many_values(spark, sf0001, build, table, values):
    rows = _with_codes(Tables(spark, sf0001).get(table), "SK_ID_CURR", values)
    rolled = build(rows)
    found = {row.SK_ID_CURR: row.s for row in rolled.packed().select("SK_ID_CURR", F.col(rolled.share_map).alias("s"))
             .collect()}
    prefix = next(key for key in found[0] if "SERIAL" in key).split("SERIAL")[0]
    assert len(found) == 7
    for key, shares in found.items():
        codes = {name: share for name, share in shares.items() if name.startswith(prefix + "SERIAL_")}
        assert len(codes) == values + 1 and sum(codes.values()) == pytest.approx(1)
        own = [i for i in range(values + 1) if i % 7 == key]
        held = [share for share in codes.values() if share]
        assert held == pytest.approx([1 / len(own)] * len(own))


def test_external_credits_with_many_values(spark, sf0001):
    tables = Tables(spark, sf0001)
    credits = _with_codes(tables.bureau, "SK_ID_CURR").withColumn("SK_ID_BUREAU", F.col("SK_ID_CURR"))
    months = _with_codes(tables.bureau_balance, "SK_ID_BUREAU").withColumn("STATUS", F.col("SERIAL")).drop("SERIAL")
    rolled = history.bureau_features_full(credits, months).packed()
    row = rolled.where("SK_ID_CURR = 3").select("BUREAU_BALANCE_SHARES").first()[0]
    assert sum(bool(share) for share in row.values() if share is not None) > 2 * (VALUES // 7)


def test_indicators_of_a_column_with_many_values(spark, sf0001):
    tables = Tables(spark, sf0001)
    test = _with_codes(tables.application_test, "SK_ID_CURR")
    built = applications.application_features_full(tables.application_train.limit(0), test)
    codes = [name for name in built.one_hot if name.startswith("SERIAL_")]
    assert len(codes) == VALUES + 1
    total = built.df.selectExpr("+".join(f"`{name}`" for name in codes[:20]) + " AS n").agg(F.sum("n")).first()[0]
    assert total == 20
