"""Feature builders as jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw tables and
returns the builder's output with a data-independent schema: category shares
and one-hot indicators are packed into one map column per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import applications as apps
from riskloom.plans import history as hist
from riskloom.plans.history import pack_columns
from riskloom.sources.tables import Tables

KEY = "SK_ID_CURR"


def application_features_full(spark: SparkSession, base: str) -> DataFrame:
    """Stacked, cleaned applications with ratios, flag summaries and a ``ONE_HOT`` map."""
    t = Tables(spark, base)
    built = apps.application_features_full(t.application_train, t.application_test)
    return pack_columns(built.df, built.one_hot, "ONE_HOT", "int", built.one_hot_keys)


def application_features_compact(spark: SparkSession, base: str) -> DataFrame:
    """Stacked, cleaned applications in the lean profile; text columns stay text."""
    t = Tables(spark, base)
    return apps.application_features_compact(t.application_train, t.application_test)


def installment_features_full(spark: SparkSession, base: str) -> DataFrame:
    """Instalment rollup per applicant, rich profile."""
    return hist.installment_features_full(Tables(spark, base).installments_payments).packed()


def installment_features_compact(spark: SparkSession, base: str) -> DataFrame:
    """Instalment rollup per applicant, the lean profile's fifteen statistics."""
    return hist.installment_features_compact(Tables(spark, base).installments_payments)


def pos_cash_features_full(spark: SparkSession, base: str) -> DataFrame:
    """Point-of-sale and cash rollup per applicant with a ``POP_CASH_SHARES`` map."""
    return hist.pos_cash_features_full(Tables(spark, base).pos_cash_balance).packed()


def pos_cash_features_compact(spark: SparkSession, base: str) -> DataFrame:
    """Point-of-sale and cash rollup per applicant, the lean profile's seven statistics."""
    return hist.pos_cash_features_compact(Tables(spark, base).pos_cash_balance)


def credit_card_features_full(spark: SparkSession, base: str) -> DataFrame:
    """Card rollup per applicant with a ``CREDIT_CARD_SHARES`` map."""
    return hist.credit_card_features_full(Tables(spark, base).credit_card_balance).packed()


def credit_card_features_compact(spark: SparkSession, base: str) -> DataFrame:
    """Card balance rows per applicant."""
    return hist.credit_card_features_compact(Tables(spark, base).credit_card_balance)


def previous_application_features_full(spark: SparkSession, base: str) -> DataFrame:
    """Earlier-application rollup with decision segments and a ``PREV_APP_SHARES`` map."""
    return hist.previous_application_features_full(
        Tables(spark, base).previous_application).packed()


def previous_application_features_compact(spark: SparkSession, base: str) -> DataFrame:
    """Earlier-application rollup, the lean profile's twenty statistics."""
    return hist.previous_application_features_compact(Tables(spark, base).previous_application)


def bureau_features_full(spark: SparkSession, base: str) -> DataFrame:
    """External-credit rollup with activity segments and a ``BUREAU_BALANCE_SHARES`` map."""
    t = Tables(spark, base)
    return hist.bureau_features_full(t.bureau, t.bureau_balance).packed()


def bureau_features_compact(spark: SparkSession, base: str) -> DataFrame:
    """External-credit rollup, the lean profile's seventeen statistics."""
    t = Tables(spark, base)
    return hist.bureau_features_compact(t.bureau, t.bureau_balance)


def bureau_credit_months(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statuses rolled up per external credit with a ``STATUS_SHARES`` map."""
    return hist.bureau_credit_months(Tables(spark, base).bureau_balance).packed()


def applicant_payment_behaviour(spark: SparkSession, base: str) -> DataFrame:
    """Every applicant, labelled or not, with the instalment rollup attached.

    Applicants come from both application tables unfiltered; instalment rows
    of applicants in neither table are dropped by the left join.
    """
    t = Tables(spark, base)
    applicants = apps.stack_applications(
        t.application_train.select(KEY, "TARGET"), t.application_test.select(KEY))
    rollup = hist.installment_features_full(t.installments_payments, vocab={}).df
    return applicants.join(rollup, KEY, "left")
