"""Clean the loan applications and derive per-applicant ratios and flag summaries.

Labelled and unlabelled applications are stacked into one frame (the unlabelled
rows get a NULL ``TARGET``), so cleaning and encoding are identical for both.
The whole builder is a filter and projections: no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.exprs import (
    indicator, map_values, null_sentinel, qcol, ratio, row_kurtosis, row_sum, scaled_ratio,
    smoothed_ratio,
)
from riskloom.operators.rollup import (
    dummy_columns, fit_vocabulary, share_keys, share_names, string_columns,
)
from riskloom.operators.sqltext import ident
from riskloom.sources.tables import DAYS_SENTINEL

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Document flags dropped after the kurtosis is taken: 2 and 4..21 (3 stays).
DROPPED_DOCUMENT_FLAGS = tuple(f"FLAG_DOCUMENT_{i}" for i in [2, *range(4, 22)])

# Categories mapped to integer codes; any other value is unmapped.
GENDER_CODES = {"M": 1, "F": 0}
YES_NO_CODES = {"Y": 1, "N": 0}


def stack_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union by name; unlabelled rows get a NULL label."""
    return train.unionByName(test, allowMissingColumns=True)


def ratio_columns(on_zero: str = "null") -> list:
    """The twelve derived ratios, as ``(name, Column)`` pairs."""
    return [
        ("ANNUITY_CREDIT_RATIO", ratio("AMT_ANNUITY", "AMT_CREDIT", on_zero)),
        ("CREDIT_GOODS_PRICE_RATIO", ratio("AMT_CREDIT", "AMT_GOODS_PRICE", on_zero)),
        ("CREDIT_INCOME_RATIO", ratio("AMT_CREDIT", "AMT_INCOME_TOTAL", on_zero)),
        ("EMPLOYED_TO_BIRTH_RATIO", ratio("DAYS_EMPLOYED", "DAYS_BIRTH", on_zero)),
        ("OWN_CAR_BIRTH_RATIO", scaled_ratio("OWN_CAR_AGE", "DAYS_BIRTH", 365, on_zero)),
        ("OWN_CAR_EMPLOYED_RATIO", scaled_ratio("OWN_CAR_AGE", "DAYS_EMPLOYED", 365, on_zero)),
        ("REGISTRATION_TO_BIRTH_RATIO", ratio("DAYS_REGISTRATION", "DAYS_BIRTH", on_zero)),
        ("PHONE_CHANGE_TO_BIRTH_RATIO", ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH", on_zero)),
        ("PHONE_CHANGE_TO_REGISTRATION",
         ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_REGISTRATION", on_zero)),
        ("ID_PUBLISH_TO_REGISTRATION", ratio("DAYS_ID_PUBLISH", "DAYS_REGISTRATION", on_zero)),
        ("ANNUITY_INCOME_RATIO", smoothed_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL", on_zero)),
        ("INCOME_DIVIDE_BY_CHILD", smoothed_ratio("AMT_INCOME_TOTAL", "CNT_CHILDREN", on_zero)),
    ]


# The derived ratio names, in output order.
RATIO_NAMES = (
    "ANNUITY_CREDIT_RATIO", "CREDIT_GOODS_PRICE_RATIO", "CREDIT_INCOME_RATIO",
    "EMPLOYED_TO_BIRTH_RATIO", "OWN_CAR_BIRTH_RATIO", "OWN_CAR_EMPLOYED_RATIO",
    "REGISTRATION_TO_BIRTH_RATIO", "PHONE_CHANGE_TO_BIRTH_RATIO", "PHONE_CHANGE_TO_REGISTRATION",
    "ID_PUBLISH_TO_REGISTRATION", "ANNUITY_INCOME_RATIO", "INCOME_DIVIDE_BY_CHILD",
)


def one_hot_name(column: str, value: str) -> str:
    """Indicator names are ``{column}_{value}``, value as stored."""
    return f"{column}_{value}"


def _document_flags(columns) -> list[str]:
    return [c for c in columns if "FLAG_DOCUMENT_" in c]


def _living_flags(columns) -> list[str]:
    return [c for c in columns if "FLAG_" in c and "FLAG_DOCUMENT_" not in c]


@dataclass
class Applications:
    """Cleaned applications; ``one_hot`` names the 0/1 indicator columns (rich profile)."""

    df: DataFrame
    one_hot: list[str]
    one_hot_keys: list[str]


def clean_applications_full(stacked: DataFrame, on_zero: str = "null") -> DataFrame:
    """Rich-profile cleaning before encoding: XNA dropped (NULL kept), codes, ratios, flags."""
    df = stacked.where(~qcol("CODE_GENDER").eqNullSafe(F.lit("XNA")))
    mapped = {
        "CODE_GENDER": map_values("CODE_GENDER", GENDER_CODES),
        "FLAG_OWN_CAR": map_values("FLAG_OWN_CAR", YES_NO_CODES),
        "FLAG_OWN_REALTY": map_values("FLAG_OWN_REALTY", YES_NO_CODES),
        "DAYS_EMPLOYED": null_sentinel("DAYS_EMPLOYED", DAYS_SENTINEL),
    }
    df = df.select(*[mapped[c].alias(c) if c in mapped else qcol(c) for c in df.columns])
    docs, living = _document_flags(df.columns), _living_flags(df.columns)
    return df.select(
        "*",
        *[expr.alias(name) for name, expr in ratio_columns(on_zero)],
        row_kurtosis(docs).alias("NEW_DOC_IND_KURT"),
        row_sum(living, skip_null=True).cast("int").alias("NEW_LIVE_IND_SUM"),
    )


def application_features_full(train: DataFrame, test: DataFrame, vocab: dict | None = None,
                              on_zero: str = "null") -> Applications:
    """Stack, clean, derive and one-hot encode the applications (rich profile).

    Every remaining text column becomes ``{column}_{value}`` indicators, one per
    value seen in the kept rows of both tables, plus ``{column}_nan`` for NULL,
    so each row has exactly one 1 per encoded column. Passing a fitted ``vocab``
    reuses it; a value unseen when it was fitted then gives all zeros.
    """
    df = clean_applications_full(stack_applications(train, test), on_zero)
    text = string_columns(df)
    if vocab is None:
        vocab = fit_vocabulary(df, text)
    dummies = dummy_columns(vocab, one_hot_name)
    keep = [c for c in df.columns if c not in text and c not in DROPPED_DOCUMENT_FLAGS]
    out = df.selectExpr(*[ident(c) for c in keep], *dummies)
    return Applications(out, share_names(vocab, one_hot_name), share_keys(vocab, one_hot_name))


def application_features_compact(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack and clean the applications with the lean profile; text columns stay text.

    Rows with NULL or XNA gender are dropped, codes are exact-match indicators
    (anything else is 0), and the flag sum is NULL when any flag is NULL.
    """
    df = stack_applications(train, test)
    df = df.where(qcol("CODE_GENDER").isNotNull() & (qcol("CODE_GENDER") != F.lit("XNA")))
    mapped = {
        "CODE_GENDER": indicator("CODE_GENDER", "M"),
        "FLAG_OWN_CAR": indicator("FLAG_OWN_CAR", "Y"),
        "FLAG_OWN_REALTY": indicator("FLAG_OWN_REALTY", "Y"),
        "DAYS_EMPLOYED": null_sentinel("DAYS_EMPLOYED", DAYS_SENTINEL),
    }
    df = df.select(*[mapped[c].alias(c) if c in mapped else qcol(c) for c in df.columns])
    text = string_columns(df)
    living = _living_flags(df.columns)
    numeric = [c for c in df.columns if c not in text and c not in DROPPED_DOCUMENT_FLAGS]
    return df.select(
        *[qcol(c) for c in numeric],
        *[expr.alias(name) for name, expr in ratio_columns()],
        row_sum(living, skip_null=False).cast("int").alias("NEW_LIVE_IND_SUM"),
        *[qcol(c) for c in text],
    )
