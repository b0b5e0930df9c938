"""Roll the history tables up to one row per applicant.

Two profiles exist. The rich profile (``full``) follows dataframe-library
semantics: sums over no values are 0, category shares and status segments are
included, and every name is ``{PREFIX}_{column}_{STAT}``. The lean profile
(``compact``) follows SQL semantics (a sum over no values is NULL), uses a fixed
list of numeric statistics and keeps its historical names.

Every builder is one ``groupBy(SK_ID_CURR).agg(...)`` over its table (the bureau
builders add one aggregation per credit and a join), so each history table is
scanned once and shuffled once, after map-side partial aggregation. Rows with a
NULL applicant key are left out, and exact repeated rows count every time.

Builders return a :class:`Rollup`: the wide DataFrame plus the names of its
share columns, which callers keep as columns (for modelling) or pack into one
map column (for a schema that does not depend on the data).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from riskloom.functions.exprs import null_sentinel, positive_gap, qcol, ratio
from riskloom.operators.rollup import (
    Spec, attach_wide_shares, compile_spec, equals, fit_vocabulary, numeric_columns, pack_map_sql, prefixed, rollup,
    share_columns, share_keys, share_names, string_columns,
)
from riskloom.operators.sqltext import as_name, ident
from riskloom.sources.tables import DAYS_SENTINEL, ID_COLUMNS

KEY = "SK_ID_CURR"


@dataclass
class Rollup:
    """A per-applicant rollup and the names of its category-share columns."""

    df: DataFrame
    shares: list[str] = field(default_factory=list)
    share_map: str | None = None
    share_keys: list[str] | None = None

    def packed(self) -> DataFrame:
        """The rollup with its share columns packed into one ``map<string,double>``.

        Map keys are the display names (values exactly as stored), which may
        differ from column names only made distinct ignoring case.
        """
        if self.share_map is None:
            return self.df
        return pack_columns(self.df, self.shares, self.share_map, "double", self.share_keys)


def pack_columns(df: DataFrame, columns: list[str], map_name: str, value_type: str,
                 keys: list[str] | None = None) -> DataFrame:
    """Replace ``columns`` by one map column placed where the first of them stood."""
    chosen = set(columns)
    out, placed = [], False
    for name in df.columns:
        if name in chosen:
            if not placed:
                out.append(as_name(pack_map_sql(columns, value_type, keys), map_name))
                placed = True
            continue
        out.append(ident(name))
    if not placed:
        out.append(as_name(pack_map_sql([], value_type), map_name))
    return df.selectExpr(*out)


def _named(items: list[tuple[str, str, str]], empty_sum_zero: bool = False):
    """Aggregates from explicit ``(output name, column, statistic)`` triples."""
    out = []
    for alias, column, stat in items:
        out += compile_spec([(column, [stat])], lambda c, s, a=alias: a, empty_sum_zero)
    return out


def _share_namer(prefix: str):
    return lambda column, value: f"{prefix}{column}_{value}_MEAN"


# ---------------------------------------------------------------- instalments

INSTALMENT_SPEC_FULL: Spec = [
    ("PAYMENT_PERCENTAGE", ["mean", "var"]),
    ("DAYS_PAST_DUE", ["mean", "max"]),
    ("DAYS_BEFORE_DUE", ["mean", "max"]),
    ("NUM_INSTALMENT_VERSION", ["nunique"]),
    ("AMT_PAYMENT", ["max", "min", "mean", "sum"]),
    ("AMT_INSTALMENT", ["max", "mean", "sum"]),
]

INSTALMENT_STATS_COMPACT = [
    ("PAYMENT_PERCENTAGE_MEAN", "PAYMENT_PERCENTAGE", "mean"),
    ("PAYMENT_PERCENTAGE_VARIANCE", "PAYMENT_PERCENTAGE", "var"),
    ("DAYS_PAST_DUE_MEAN", "DAYS_PAST_DUE", "mean"),
    ("NUM_INSTALMENT_VERSION_MEAN", "NUM_INSTALMENT_VERSION", "mean"),
    ("AMT_PAYMENT_MEAN", "AMT_PAYMENT", "mean"),
    ("AMT_INSTALMENT_MEAN", "AMT_INSTALMENT", "mean"),
    ("DAYS_PAST_DUE_MAX", "DAYS_PAST_DUE", "max"),
    ("DAYS_BEFORE_DUE_MAX", "DAYS_BEFORE_DUE", "max"),
    ("AMT_PAYMENT_MAX", "AMT_PAYMENT", "max"),
    ("AMT_INSTALMENT_MAX", "AMT_INSTALMENT", "max"),
    ("AMT_PAYMENT_SUM", "AMT_PAYMENT", "sum"),
    ("AMT_INSTALMENT_SUM", "AMT_INSTALMENT", "sum"),
    ("AMT_PAYMENT_MIN", "AMT_PAYMENT", "min"),
    ("NUM_INSTALMENT_VERSION_COUNT", "NUM_INSTALMENT_VERSION", "nunique"),
]


def instalment_rows(installments: DataFrame, null_gap_as_zero: bool = False,
                    on_zero: str = "null") -> DataFrame:
    """Per-payment derived columns: repayment ratio and days late or early."""
    return installments.select(
        "*",
        ratio("AMT_PAYMENT", "AMT_INSTALMENT", on_zero).alias("PAYMENT_PERCENTAGE"),
        positive_gap("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT", null_gap_as_zero)
        .alias("DAYS_PAST_DUE"),
        positive_gap("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", null_gap_as_zero)
        .alias("DAYS_BEFORE_DUE"),
    )


def installment_features_full(installments: DataFrame, vocab: dict | None = None,
                              on_zero: str = "null") -> Rollup:
    """Repayment ratio, lateness, amounts and counts per applicant (rich profile)."""
    rows = instalment_rows(installments, on_zero=on_zero)
    if vocab is None:
        vocab = fit_vocabulary(installments, string_columns(installments))
    namer = _share_namer("INSTALL_PAYMENT_")
    shares = share_columns(vocab, namer)
    aggs = (compile_spec(INSTALMENT_SPEC_FULL, prefixed("INSTALL_PAYMENT_"), empty_sum_zero=True)
            + shares + [as_name("count(1)", "INSTALL_COUNT")])
    return Rollup(attach_wide_shares(rollup(rows, KEY, aggs), rows, KEY, vocab, namer), share_names(vocab, namer),
                  "INSTALL_PAYMENT_SHARES" if vocab else None, share_keys(vocab, namer))


def installment_features_compact(installments: DataFrame) -> DataFrame:
    """The lean profile's fifteen statistics of instalment payments per applicant."""
    rows = instalment_rows(installments, null_gap_as_zero=True)
    aggs = _named(INSTALMENT_STATS_COMPACT) + [as_name("count(1)", "INSTALL_COUNT")]
    return rollup(rows, KEY, aggs)


# ---------------------------------------------------------------- POS and cash

POS_SPEC_FULL: Spec = [
    ("MONTHS_BALANCE", ["mean", "max", "size"]),
    ("SK_DPD", ["mean", "max"]),
    ("SK_DPD_DEF", ["mean", "max"]),
]

POS_STATS_COMPACT = [
    ("MONTHS_BALANCE_MEAN", "MONTHS_BALANCE", "mean"),
    ("SK_DPD_MEAN", "SK_DPD", "mean"),
    ("SK_DPD_DEF_MEAN", "SK_DPD_DEF", "mean"),
    ("SK_DPD_DEF_MAX", "SK_DPD_DEF", "max"),
    ("MONTHS_BALANCE_MAX", "MONTHS_BALANCE", "max"),
    ("SK_DPD_MAX", "SK_DPD", "max"),
]


def pos_cash_features_full(pos: DataFrame, vocab: dict | None = None) -> Rollup:
    """Months on record, days past due and contract-status shares per applicant."""
    if vocab is None:
        vocab = fit_vocabulary(pos, string_columns(pos))
    namer = _share_namer("POP_CASH_")
    aggs = (compile_spec(POS_SPEC_FULL, prefixed("POP_CASH_"), empty_sum_zero=True)
            + share_columns(vocab, namer) + [as_name("count(1)", "POS_COUNT")])
    return Rollup(attach_wide_shares(rollup(pos, KEY, aggs), pos, KEY, vocab, namer), share_names(vocab, namer),
                  "POP_CASH_SHARES", share_keys(vocab, namer))


def pos_cash_features_compact(pos: DataFrame) -> DataFrame:
    """Mean and max of months and days past due, and the row count, per applicant."""
    aggs = _named(POS_STATS_COMPACT) + [as_name("count(1)", "POS_COUNT")]
    return rollup(pos, KEY, aggs)


# ---------------------------------------------------------------- credit cards

def credit_card_features_full(cards: DataFrame, vocab: dict | None = None) -> Rollup:
    """Max, mean and variance of every numeric card column, status shares and row count."""
    numeric = numeric_columns(cards, exclude=ID_COLUMNS)
    if vocab is None:
        vocab = fit_vocabulary(cards, string_columns(cards))
    namer = _share_namer("CREDIT_CARD_")
    spec = [(c, ["max", "mean", "var"]) for c in numeric]
    aggs = (compile_spec(spec, prefixed("CREDIT_CARD_"), empty_sum_zero=True)
            + share_columns(vocab, namer) + [as_name("count(1)", "CREDIT_CARD_COUNT")])
    return Rollup(attach_wide_shares(rollup(cards, KEY, aggs), cards, KEY, vocab, namer), share_names(vocab, namer),
                  "CREDIT_CARD_SHARES", share_keys(vocab, namer))


def credit_card_features_compact(cards: DataFrame) -> DataFrame:
    """Card balance rows per applicant."""
    return rollup(cards, KEY, [as_name("count(1)", "CREDIT_CARD_COUNT")])


# ---------------------------------------------------------------- earlier applications

PREVIOUS_DATE_COLUMNS = ("DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                         "DAYS_LAST_DUE", "DAYS_TERMINATION")

PREVIOUS_SPEC_FULL: Spec = [
    ("CREDIT_APP_PERCENT", ["max", "mean"]),
    ("HOUR_APPR_PROCESS_START", ["max", "mean"]),
    ("RATE_DOWN_PAYMENT", ["max", "mean"]),
    ("DAYS_DECISION", ["max", "mean"]),
    ("CNT_PAYMENT", ["mean", "sum"]),
    ("AMT_ANNUITY", ["max", "mean"]),
    ("AMT_APPLICATION", ["max", "mean"]),
    ("AMT_CREDIT", ["max", "mean"]),
    ("AMT_DOWN_PAYMENT", ["max", "mean"]),
    ("AMT_GOODS_PRICE", ["max", "mean"]),
]

PREVIOUS_STATS_COMPACT = [
    ("CREDIT_APP_PERCENT_MEAN", "CREDIT_APP_PERCENT", "mean"),
    ("HOUR_APPR_PROCESS_START_MEAN", "HOUR_APPR_PROCESS_START", "mean"),
    ("RATE_DOWN_PAYMENT_MEAN", "RATE_DOWN_PAYMENT", "mean"),
    ("DAYS_DECISION_MEAN", "DAYS_DECISION", "mean"),
    ("CNT_PAYMENT_MEAN", "CNT_PAYMENT", "mean"),
    ("PREV_AMT_ANNUITY_MEAN", "AMT_ANNUITY", "mean"),
    ("AMT_APPLICATION_MEAN", "AMT_APPLICATION", "mean"),
    ("AMT_CREDIT_MEAN", "AMT_CREDIT", "mean"),
    ("AMT_DOWN_PAYMENT_MEAN", "AMT_DOWN_PAYMENT", "mean"),
    ("AMT_GOODS_PRICE_MEAN", "AMT_GOODS_PRICE", "mean"),
    ("CREDIT_APP_PERCENT_MAX", "CREDIT_APP_PERCENT", "max"),
    ("HOUR_APPR_PROCESS_START_MAX", "HOUR_APPR_PROCESS_START", "max"),
    ("RATE_DOWN_PAYMENT_MAX", "RATE_DOWN_PAYMENT", "max"),
    ("DAYS_DECISION_MAX", "DAYS_DECISION", "max"),
    ("PREV_AMT_ANNUITY_MAX", "AMT_ANNUITY", "max"),
    ("AMT_APPLICATION_MAX", "AMT_APPLICATION", "max"),
    ("AMT_CREDIT_MAX", "AMT_CREDIT", "max"),
    ("AMT_DOWN_PAYMENT_MAX", "AMT_DOWN_PAYMENT", "max"),
    ("AMT_GOODS_PRICE_MAX", "AMT_GOODS_PRICE", "max"),
    ("CNT_PAYMENT_SUM", "CNT_PAYMENT", "sum"),
]

# Decision segments repeated in the rich profile, keyed by NAME_CONTRACT_STATUS.
PREVIOUS_SEGMENTS = (("PRE_APP_APPROVED_", "Approved"), ("PRE_APP_REFUSED_", "Refused"))


def previous_application_features_full(previous: DataFrame, vocab: dict | None = None,
                                       segments: bool = True, on_zero: str = "null") -> Rollup:
    """Earlier applications per applicant, with approved and refused segments (rich profile)."""
    rows = previous.select(
        *[null_sentinel(c, DAYS_SENTINEL).alias(c) if c in PREVIOUS_DATE_COLUMNS else qcol(c)
          for c in previous.columns],
        ratio("AMT_CREDIT", "AMT_APPLICATION", on_zero).alias("CREDIT_APP_PERCENT"))
    if vocab is None:
        vocab = fit_vocabulary(previous, string_columns(previous))
    namer = _share_namer("PREV_APP_")
    aggs = (compile_spec(PREVIOUS_SPEC_FULL, prefixed("PREV_APP_"), empty_sum_zero=True)
            + share_columns(vocab, namer))
    if segments:
        for prefix, value in PREVIOUS_SEGMENTS:
            aggs += compile_spec(PREVIOUS_SPEC_FULL, prefixed(prefix), empty_sum_zero=True,
                                 where=equals("NAME_CONTRACT_STATUS", value))
    return Rollup(attach_wide_shares(rollup(rows, KEY, aggs), previous, KEY, vocab, namer), share_names(vocab, namer),
                  "PREV_APP_SHARES", share_keys(vocab, namer))


def previous_application_features_compact(previous: DataFrame) -> DataFrame:
    """The lean profile's twenty statistics of earlier applications per applicant."""
    numeric = set(numeric_columns(previous, exclude=ID_COLUMNS))
    rows = previous.select(
        *[null_sentinel(c, DAYS_SENTINEL).alias(c) if c in numeric else qcol(c)
          for c in previous.columns])
    rows = rows.withColumn("CREDIT_APP_PERCENT", ratio("AMT_CREDIT", "AMT_APPLICATION"))
    return rollup(rows, KEY, _named(PREVIOUS_STATS_COMPACT))


# ---------------------------------------------------------------- bureau

BUREAU_SPEC_FULL: Spec = [
    ("DAYS_CREDIT_UPDATE", ["mean"]),
    ("DAYS_CREDIT_ENDDATE", ["mean"]),
    ("DAYS_CREDIT", ["var", "mean"]),
    ("MONTHS_BALANCE_MIN", ["min"]),
    ("MONTHS_BALANCE_MAX", ["max"]),
    ("MONTHS_BALANCE_SIZE", ["mean", "sum"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["mean"]),
    ("AMT_CREDIT_SUM", ["mean", "sum"]),
    ("AMT_CREDIT_SUM_DEBT", ["mean", "sum"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["mean"]),
    ("AMT_CREDIT_SUM_LIMIT", ["mean", "sum"]),
    ("CREDIT_DAY_OVERDUE", ["mean"]),
    ("CNT_CREDIT_PROLONG", ["sum"]),
    ("AMT_ANNUITY", ["max", "mean"]),
]

BUREAU_STATS_COMPACT = [
    ("DAYS_CREDIT_UPDATE_MEAN", "DAYS_CREDIT_UPDATE", "mean"),
    ("DAYS_CREDIT_ENDDATE_MEAN", "DAYS_CREDIT_ENDDATE", "mean"),
    ("DAYS_CREDIT_MEAN", "DAYS_CREDIT", "mean"),
    ("MONTHS_BALANCE_SIZE_MEAN", "MONTHS_BALANCE_SIZE", "mean"),
    ("AMT_CREDIT_MAX_OVERDUE_MEAN", "AMT_CREDIT_MAX_OVERDUE", "mean"),
    ("AMT_CREDIT_SUM_MEAN", "AMT_CREDIT_SUM", "mean"),
    ("AMT_CREDIT_SUM_DEBT_MEAN", "AMT_CREDIT_SUM_DEBT", "mean"),
    ("AMT_CREDIT_SUM_OVERDUE_MEAN", "AMT_CREDIT_SUM_OVERDUE", "mean"),
    ("AMT_CREDIT_SUM_LIMIT_MEAN", "AMT_CREDIT_SUM_LIMIT", "mean"),
    ("CREDIT_DAY_OVERDUE_MEAN", "CREDIT_DAY_OVERDUE", "mean"),
    ("BUREAU_AMT_ANNUITY_MEAN", "AMT_ANNUITY", "mean"),
    ("DAYS_CREDIT_VAR", "DAYS_CREDIT", "var"),
    ("MONTHS_BALANCE_SIZE_SUM", "MONTHS_BALANCE_SIZE", "sum"),
    ("AMT_CREDIT_SUM_SUM", "AMT_CREDIT_SUM", "sum"),
    ("AMT_CREDIT_SUM_DEBT_SUM", "AMT_CREDIT_SUM_DEBT", "sum"),
    ("AMT_CREDIT_SUM_LIMIT_SUM", "AMT_CREDIT_SUM_LIMIT", "sum"),
    ("BUREAU_AMT_ANNUITY_MAX", "AMT_ANNUITY", "max"),
]

# Activity segments repeated in the rich profile, keyed by CREDIT_ACTIVE.
BUREAU_SEGMENTS = (("ACTIVE_", "Active"), ("CLOSED_", "Closed"))


def bureau_credit_months(balance: DataFrame, vocab: dict | None = None) -> Rollup:
    """Per external credit: months on record, first and last month, status shares."""
    if vocab is None:
        vocab = fit_vocabulary(balance, string_columns(balance))
    namer = _share_namer("")
    aggs = ([as_name("count(1)", "MONTHS_BALANCE_SIZE"),
             as_name("min(MONTHS_BALANCE)", "MONTHS_BALANCE_MIN"),
             as_name("max(MONTHS_BALANCE)", "MONTHS_BALANCE_MAX")]
            + share_columns(vocab, namer))
    rolled = attach_wide_shares(rollup(balance, "SK_ID_BUREAU", aggs), balance, "SK_ID_BUREAU", vocab, namer)
    return Rollup(rolled, share_names(vocab, namer), "STATUS_SHARES", share_keys(vocab, namer))


def bureau_features_full(bureau: DataFrame, balance: DataFrame, bureau_vocab: dict | None = None,
                         balance_vocab: dict | None = None, segments: bool = True) -> Rollup:
    """External credits per applicant, with their monthly history and activity segments.

    Months are first rolled up per credit and left-joined onto the credits, so
    a credit without months has NULL size and NULL shares and the outer means
    skip it: status shares are unweighted means of per-credit shares.
    """
    months = bureau_credit_months(balance, balance_vocab)
    credits = bureau.join(months.df, "SK_ID_BUREAU", "left")
    if bureau_vocab is None:
        bureau_vocab = fit_vocabulary(bureau, string_columns(bureau))
    outer_namer = _share_namer("BUREAU_BALANCE_")
    month_prefix = prefixed("BUREAU_BALANCE_")
    month_names = [month_prefix(n, "mean") for n in months.shares]
    month_shares = [as_name(f"avg({ident(n)})", out) for n, out in zip(months.shares, month_names)]
    aggs = (compile_spec(BUREAU_SPEC_FULL, prefixed("BUREAU_BALANCE_"), empty_sum_zero=True)
            + month_shares + share_columns(bureau_vocab, outer_namer))
    if segments:
        for prefix, value in BUREAU_SEGMENTS:
            aggs += compile_spec(BUREAU_SPEC_FULL, prefixed(prefix), empty_sum_zero=True,
                                 where=equals("CREDIT_ACTIVE", value))
    shares = month_names + share_names(bureau_vocab, outer_namer)
    keys = ([month_prefix(k, "mean") for k in months.share_keys]
            + share_keys(bureau_vocab, outer_namer))
    rolled = attach_wide_shares(rollup(credits, KEY, aggs), bureau, KEY, bureau_vocab, outer_namer)
    return Rollup(rolled, shares, "BUREAU_BALANCE_SHARES", keys)


def bureau_features_compact(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """The lean profile's seventeen statistics of external credits per applicant."""
    sizes = rollup(balance, "SK_ID_BUREAU", [as_name("count(MONTHS_BALANCE)", "MONTHS_BALANCE_SIZE")])
    credits = bureau.join(sizes, "SK_ID_BUREAU", "left")
    return rollup(credits, KEY, _named(BUREAU_STATS_COMPACT))
