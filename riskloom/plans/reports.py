"""Data-quality and portfolio reports over the raw credit tables.

Every report is a job ``(spark, base) -> DataFrame`` built from aggregations
that pre-aggregate map-side: a key holding a large share of the rows is
reduced to one row per task before any shuffle or join. Reports that span
several tables union per-table aggregates, so the result is one plan.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import qcol, ratio
from riskloom.operators import profile
from riskloom.operators.metrics import roc_auc
from riskloom.operators.rollup import numeric_columns, string_columns
from riskloom.plans import applications as apps
from riskloom.plans import history as hist
from riskloom.session import run_folder
from riskloom.sources.tables import (
    APPLICATION_TEST, APPLICATION_TRAIN, BUREAU, BUREAU_BALANCE, CREDIT_CARD_BALANCE,
    DAYS_SENTINEL, HISTORY_TABLES, INSTALLMENTS_PAYMENTS, POS_CASH_BALANCE,
    PREVIOUS_APPLICATION, RAW_TABLES, Tables,
)

KEY = "SK_ID_CURR"
DISTINCT_ROWS_PER_TASK = 250_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _applicants(t: Tables) -> DataFrame:
    """Applicant keys of both tables with a ``labelled`` flag."""
    return (t.application_train.select(KEY, F.lit(True).alias("labelled"))
            .unionByName(t.application_test.select(KEY, F.lit(False).alias("labelled"))))


# ---------------------------------------------------------------- table profiles

def missing_value_report(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table, the columns holding NULLs with count and percentage of rows."""
    t = Tables(spark, base)
    return _union([profile.missing_values(t.get(name), name) for name in RAW_TABLES])


def category_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Every value (and NULL) of every text column of the raw tables, with its row count."""
    t = Tables(spark, base)
    return _union([profile.value_counts(t.get(name)).select(
        F.lit(name).alias("table_name"), "column_name", "value", "n_rows")
        for name in RAW_TABLES])


def frequency_string_index(spark: SparkSession, base: str) -> DataFrame:
    """Per text column, values numbered by falling frequency; NULL takes the next number."""
    counts = category_vocabulary(spark, base)
    return profile.frequency_index(counts, ["table_name", "column_name"]).select(
        "table_name", "column_name", "value", "idx")


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every raw table."""
    t = Tables(spark, base)
    return _union([profile.row_repeats(t.get(name), name) for name in RAW_TABLES])


# Parent links checked by the orphan report: (child, key, parent tables).
ORPHAN_LINKS = (
    (BUREAU_BALANCE, "SK_ID_BUREAU", (BUREAU,)),
    (BUREAU, KEY, (APPLICATION_TRAIN, APPLICATION_TEST)),
    (PREVIOUS_APPLICATION, KEY, (APPLICATION_TRAIN, APPLICATION_TEST)),
    (POS_CASH_BALANCE, KEY, (APPLICATION_TRAIN, APPLICATION_TEST)),
    (INSTALLMENTS_PAYMENTS, KEY, (APPLICATION_TRAIN, APPLICATION_TEST)),
    (CREDIT_CARD_BALANCE, KEY, (APPLICATION_TRAIN, APPLICATION_TEST)),
    (POS_CASH_BALANCE, "SK_ID_PREV", (PREVIOUS_APPLICATION,)),
    (INSTALLMENTS_PAYMENTS, "SK_ID_PREV", (PREVIOUS_APPLICATION,)),
    (CREDIT_CARD_BALANCE, "SK_ID_PREV", (PREVIOUS_APPLICATION,)),
)


def orphan_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Child rows whose parent key is missing from the parent table, per link."""
    t = Tables(spark, base)
    out = []
    for child, key, parents in ORPHAN_LINKS:
        parent_keys = _union([t.get(p).select(qcol(key).alias("k")) for p in parents])
        out.append(profile.orphans(t.get(child), key, parent_keys, child))
    return _union(out)


# Tables whose DAYS_* columns may hold the "no date" placeholder.
SENTINEL_TABLES = (APPLICATION_TRAIN, APPLICATION_TEST, BUREAU, PREVIOUS_APPLICATION,
                   INSTALLMENTS_PAYMENTS)


def sentinel_value_report(spark: SparkSession, base: str) -> DataFrame:
    """Count of the placeholder 365243 per DAYS_* column, where it occurs."""
    t = Tables(spark, base)
    frames = []
    for name in SENTINEL_TABLES:
        df = t.get(name)
        days = [c for c in df.columns if c.startswith("DAYS_")]
        if not days:
            continue
        wide = df.agg(F.count(F.lit(1)).alias("__n"),
                      *[F.count_if(qcol(c) == DAYS_SENTINEL).alias(f"s{i}")
                        for i, c in enumerate(days)])
        long = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                            F.col(f"s{i}").alias("n_sentinel"))
                                   for i, c in enumerate(days)])).alias("s")
        frames.append(wide.select("__n", long).select(
            F.lit(name).alias("table_name"), "s.column_name",
            F.col("s.n_sentinel").cast("long").alias("n_sentinel"),
            F.col("__n").alias("n_rows"),
            (F.col("s.n_sentinel") / F.col("__n")).alias("share")))
    return _union(frames).where(F.col("n_sentinel") > 0)


# ---------------------------------------------------------------- default rates

def default_rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Default rate for every value (and NULL) of every text column of labelled applications."""
    train = Tables(spark, base).application_train
    text = string_columns(train)
    long = (train.select(*[qcol(c).alias(c) for c in text], "TARGET")
            .unpivot(["TARGET"], text, "column_name", "value"))
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("TARGET") == 1).alias("n_default"))
            .withColumn("default_rate", F.col("n_default") / F.col("n_rows")))


def _rate(df: DataFrame, by: list[str], label: str = "TARGET") -> DataFrame:
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_applicants"),
                 F.count_if(qcol(label) == 1).alias("n_default"))
            .withColumn("default_rate", F.col("n_default") / F.col("n_applicants")))


def default_rate_by_history(spark: SparkSession, base: str) -> DataFrame:
    """Default rates of labelled applicants with and without rows in each history table."""
    t = Tables(spark, base)
    train = t.application_train.select(KEY, "TARGET")
    frames = []
    for name in HISTORY_TABLES:
        keys = t.get(name).select(KEY).where(qcol(KEY).isNotNull()).distinct() \
            .withColumn("__hit", F.lit(True))
        flagged = train.join(keys, KEY, "left").select(
            F.lit(name).alias("table_name"),
            F.coalesce("__hit", F.lit(False)).alias("has_history"), "TARGET")
        frames.append(_rate(flagged, ["table_name", "has_history"]))
    return _union(frames)


# Lateness bands over the worst days past due: (name, lower exclusive, upper inclusive).
LATENESS_BANDS = (("on_time", None, 0.0), ("1_30", 0.0, 30.0), ("31_90", 30.0, 90.0),
                  ("over_90", 90.0, None))


def lateness_band(worst) -> F.Column:
    """Band name of the worst days past due: none, on_time, 1_30, 31_90 or over_90."""
    out = F.when(worst.isNull(), F.lit("none"))
    for name, low, high in LATENESS_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (worst > low)
        if high is not None:
            cond = cond & (worst <= high)
        out = out.when(cond, F.lit(name))
    return out


def default_rate_by_lateness_band(spark: SparkSession, base: str) -> DataFrame:
    """Default rate of labelled applicants by their worst instalment lateness band."""
    t = Tables(spark, base)
    worst = hist.installment_features_full(t.installments_payments, vocab={}).df.select(
        KEY, F.col("INSTALL_PAYMENT_DAYS_PAST_DUE_MAX").alias("worst"))
    banded = t.application_train.select(KEY, "TARGET").join(worst, KEY, "left").select(
        lateness_band(F.col("worst")).alias("band"), "TARGET")
    return _rate(banded, ["band"])


# ---------------------------------------------------------------- per-applicant summaries

def applicant_history_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per applicant in every history table (0 when none), for every applicant."""
    t = Tables(spark, base)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(KEY).agg(F.count(F.lit(1)).alias(name))

    months = t.bureau_balance.groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("__m"))
    bureau_months = (t.bureau.select(KEY, "SK_ID_BUREAU").join(months, "SK_ID_BUREAU")
                     .groupBy(KEY).agg(F.sum("__m").alias("n_bureau_months")))
    parts = [counts(t.bureau, "n_bureau"), bureau_months,
             counts(t.previous_application, "n_previous"), counts(t.pos_cash_balance, "n_pos"),
             counts(t.installments_payments, "n_instalments"),
             counts(t.credit_card_balance, "n_card")]
    out = _applicants(t)
    for p in parts:
        out = out.join(p, KEY, "left")
    names = ["n_bureau", "n_bureau_months", "n_previous", "n_pos", "n_instalments", "n_card"]
    return out.select(KEY, "labelled",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def refused_reason_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Refused earlier applications by rejection reason, with their share of all refusals."""
    prev = Tables(spark, base).previous_application
    per = (prev.where(F.col("NAME_CONTRACT_STATUS") == "Refused")
           .groupBy("CODE_REJECT_REASON")
           .agg(F.count(F.lit(1)).alias("n_refused"),
                F.count_distinct(KEY).alias("n_applicants")))
    total = F.sum("n_refused").over(Window.partitionBy())
    return per.select("CODE_REJECT_REASON", "n_refused", "n_applicants",
                      (F.col("n_refused") / total).alias("share"))


def credit_type_overdue_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often and how much external credits are overdue, by type and activity."""
    b = Tables(spark, base).bureau
    return (b.groupBy("CREDIT_TYPE", "CREDIT_ACTIVE")
            .agg(F.count(F.lit(1)).alias("n_credits"),
                 F.count_if(F.col("CREDIT_DAY_OVERDUE") > 0).alias("n_overdue"),
                 F.coalesce(F.sum("AMT_CREDIT_SUM_OVERDUE"), F.lit(0.0)).alias("overdue_amount"))
            .select("CREDIT_TYPE", "CREDIT_ACTIVE", "n_credits", "n_overdue",
                    (F.col("n_overdue") / F.col("n_credits")).alias("overdue_rate"),
                    "overdue_amount"))


def credit_segment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: credits by activity, open debt and worst current overdue days."""
    b = Tables(spark, base).bureau
    active = F.col("CREDIT_ACTIVE") == "Active"
    return b.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.count_if(active).alias("n_active"),
        F.count_if(F.col("CREDIT_ACTIVE") == "Closed").alias("n_closed"),
        F.sum(F.when(active, F.col("AMT_CREDIT_SUM_DEBT"))).alias("active_debt"),
        F.max("CREDIT_DAY_OVERDUE").alias("max_day_overdue"))


def previous_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: earlier applications by decision, approval rate and the latest decision.

    The latest decision is a ``max_by`` over (day, application id), an
    aggregate that combines map-side, rather than a window over all rows.
    """
    p = Tables(spark, base).previous_application
    day = F.col("DAYS_DECISION")
    order = F.when(day.isNotNull(), F.struct(day, F.col("SK_ID_PREV")))
    return (p.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count_if(F.col("NAME_CONTRACT_STATUS") == "Approved").alias("n_approved"),
        F.count_if(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("n_refused"),
        F.max(day).alias("last_decision_days"),
        F.max_by("NAME_CONTRACT_STATUS", order).alias("last_status"))
        .select(KEY, "n_applications", "n_approved", "n_refused",
                (F.col("n_approved") / F.col("n_applications")).alias("approval_rate"),
                "last_decision_days", "last_status"))


def late_payment_by_contract(spark: SparkSession, base: str) -> DataFrame:
    """Per earlier loan: payments, late payments, worst lateness and amount paid."""
    i = Tables(spark, base).installments_payments
    gap = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return i.groupBy("SK_ID_PREV", KEY).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("n_late"),
        F.max(F.when(gap.isNotNull(), F.greatest(gap, F.lit(0.0)))).alias("max_days_late"),
        F.sum("AMT_PAYMENT").alias("amt_paid"))


def payment_shortfall_by_applicant(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: instalments underpaid after combining partial payments, and by how much."""
    i = Tables(spark, base).installments_payments
    per_instalment = i.groupBy(KEY, "SK_ID_PREV", "NUM_INSTALMENT_VERSION",
                               "NUM_INSTALMENT_NUMBER").agg(
        F.max("AMT_INSTALMENT").alias("due"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"))
    gap = F.col("due") - F.col("paid")
    short = F.when(gap > 0, gap).otherwise(F.lit(0.0))
    return (per_instalment.select(KEY, short.alias("shortfall"))
            .groupBy(KEY).agg(F.count(F.lit(1)).alias("n_instalments"),
                              F.count_if(F.col("shortfall") > 0).alias("n_short"),
                              F.sum("shortfall").alias("total_shortfall")))


def pos_delinquency_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Point-of-sale and cash delinquency by balance month across the portfolio."""
    p = Tables(spark, base).pos_cash_balance
    return (p.groupBy("MONTHS_BALANCE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("SK_ID_PREV").alias("n_contracts"),
        F.count_if(F.col("SK_DPD") > 0).alias("__late"),
        F.count("SK_DPD").alias("__known"),
        F.avg("SK_DPD").alias("mean_dpd"))
        .select("MONTHS_BALANCE", "n_rows", "n_contracts",
                ratio("__late", "__known").alias("share_dpd"), "mean_dpd"))


def card_utilisation(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: months with a usable balance and limit, mean and max utilisation."""
    c = Tables(spark, base).credit_card_balance
    limit = F.col("AMT_CREDIT_LIMIT_ACTUAL")
    usable = F.col("AMT_BALANCE").isNotNull() & limit.isNotNull() & (limit != 0)
    util = F.when(usable, F.col("AMT_BALANCE") / limit.cast("double"))
    return c.groupBy(KEY).agg(F.count_if(usable).alias("n_months"),
                              F.avg(util).alias("mean_utilisation"),
                              F.max(util).alias("max_utilisation"))


def debt_to_income(spark: SparkSession, base: str) -> DataFrame:
    """Open external debt against declared income, for every applicant."""
    t = Tables(spark, base)
    debt = (t.bureau.where(F.col("CREDIT_ACTIVE") == "Active").groupBy(KEY)
            .agg(F.sum("AMT_CREDIT_SUM_DEBT").alias("__debt")))
    people = apps.stack_applications(t.application_train.select(KEY, "AMT_INCOME_TOTAL"),
                                     t.application_test.select(KEY, "AMT_INCOME_TOTAL"))
    return (people.join(debt, KEY, "left")
            .select(KEY, F.col("AMT_INCOME_TOTAL").alias("income"),
                    F.coalesce("__debt", F.lit(0.0)).alias("active_debt"))
            .withColumn("debt_to_income", ratio("active_debt", "income")))


def bureau_status_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant and monthly status, months across all external credits and their share.

    Months are counted per credit and status first, then joined to the
    credits, so the join sees one row per credit and status, not per month.
    """
    t = Tables(spark, base)
    per_credit = (t.bureau_balance.groupBy("SK_ID_BUREAU", "STATUS")
                  .agg(F.count(F.lit(1)).alias("__m")))
    joined = t.bureau.select(KEY, "SK_ID_BUREAU").join(per_credit, "SK_ID_BUREAU")
    per = joined.groupBy(KEY, "STATUS").agg(F.sum("__m").alias("n_months"))
    total = F.sum("n_months").over(Window.partitionBy(KEY))
    return per.select(KEY, "STATUS", "n_months", (F.col("n_months") / total).alias("share"))


# ---------------------------------------------------------------- validation and repair

APPLICATION_RULES = ("gender_unknown", "own_car_unmapped", "own_realty_unmapped",
                     "employed_sentinel", "key_in_both", "label_invalid")


def application_rule_breaks(t: Tables) -> DataFrame:
    """All application rows with an array of the rules each breaks (empty when valid)."""
    train_keys = t.application_train.select(KEY).where(qcol(KEY).isNotNull()).distinct()
    test_keys = t.application_test.select(KEY).where(qcol(KEY).isNotNull()).distinct()

    def tagged(df: DataFrame, name: str, other_keys: DataFrame, labelled: bool) -> DataFrame:
        hit = other_keys.withColumn("__both", F.lit(True))
        rows = df.join(hit, KEY, "left")
        gender, car, realty = F.col("CODE_GENDER"), F.col("FLAG_OWN_CAR"), F.col("FLAG_OWN_REALTY")
        checks = [
            ("gender_unknown", ~F.coalesce(gender.isin("M", "F"), F.lit(False))),
            ("own_car_unmapped", ~F.coalesce(car.isin("Y", "N"), F.lit(False))),
            ("own_realty_unmapped", ~F.coalesce(realty.isin("Y", "N"), F.lit(False))),
            ("employed_sentinel", F.coalesce(F.col("DAYS_EMPLOYED") == DAYS_SENTINEL,
                                             F.lit(False))),
            ("key_in_both", F.coalesce(F.col("__both"), F.lit(False))),
        ]
        if labelled:
            checks.append(("label_invalid",
                           ~F.coalesce(F.col("TARGET").isin(0, 1), F.lit(False))))
        broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]),
                          lambda r: r.isNotNull())
        return rows.select(F.lit(name).alias("table_name"), *[qcol(c) for c in df.columns],
                           broken.alias("broken_rules"))

    return (tagged(t.application_train, APPLICATION_TRAIN, test_keys, True)
            .unionByName(tagged(t.application_test, APPLICATION_TEST, train_keys, False),
                         allowMissingColumns=True))


def validate_applications(spark: SparkSession, base: str) -> DataFrame:
    """One row per application row and broken rule; writes quarantine and passing rows.

    The quarantine table keeps each offending row with its rules; rows that
    pass every rule are written unchanged, per table.
    """
    t = Tables(spark, base)
    tagged = application_rule_breaks(t)
    folder = run_folder(spark, "validate_applications", base)
    bad = tagged.where(F.size("broken_rules") > 0)
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    for name, df in ((APPLICATION_TRAIN, t.application_train),
                     (APPLICATION_TEST, t.application_test)):
        (tagged.where((F.col("table_name") == name) & (F.size("broken_rules") == 0))
         .select(*df.columns).write.mode("overwrite").parquet(f"{folder}/valid/{name}"))
    quarantined = spark.read.parquet(f"{folder}/quarantine")
    return quarantined.select("table_name", KEY, F.explode("broken_rules").alias("rule"))


def delinquency_roll_rates(spark: SparkSession, base: str) -> DataFrame:
    """How external credits move between payment statuses from one month to the next.

    Two rows of one credit in directly following months are a transition; ``share`` is
    taken over all transitions from the same status. Exact repeats count once.
    """
    months = Tables(spark, base).bureau_balance.select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS").distinct()
    earlier = months.select("SK_ID_BUREAU", (F.col("MONTHS_BALANCE") + 1).alias("MONTHS_BALANCE"),
                            F.col("STATUS").alias("from_status"))
    counts = (earlier.join(months, ["SK_ID_BUREAU", "MONTHS_BALANCE"])
              .groupBy("from_status", F.col("STATUS").alias("to_status")).agg(F.count("*").alias("n_transitions")))
    total = F.sum("n_transitions").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", F.col("n_transitions") / total)


def distinct_rows(df: DataFrame, *spread_by: str) -> DataFrame:
    """``df`` without exact repeats, compared by tasks that hold about ``DISTINCT_ROWS_PER_TASK`` rows each.

    ``spread_by`` are columns that tell most rows apart. Tasks sized by compressed bytes
    can hold many times more rows, and memory grows with them.
    """
    return df.repartition(max(1, math.ceil(df.count() / DISTINCT_ROWS_PER_TASK)), *spread_by).distinct()


def applicant_month_panel(spark: SparkSession, base: str) -> DataFrame:
    """Each applicant's credit history by month: loans here, cards, and credits elsewhere.

    The three monthly tables are stacked and aggregated once, so an applicant's month
    is one row whichever tables hold it. Exact repeats count once; credits without an
    applicant are left out.
    """
    t = Tables(spark, base)
    owners = t.bureau.select("SK_ID_BUREAU", KEY).where(F.col(KEY).isNotNull()).distinct()
    month = [KEY, "MONTHS_BALANCE"]
    pos = distinct_rows(t.pos_cash_balance, "SK_ID_PREV", "MONTHS_BALANCE").select(
        *month, F.lit("pos").alias("source"), F.col("SK_DPD").alias("pos_dpd"))
    cards = distinct_rows(t.credit_card_balance, "SK_ID_PREV", "MONTHS_BALANCE").select(
        *month, F.lit("card").alias("source"), F.col("SK_DPD").alias("card_dpd"), "AMT_BALANCE",
        "AMT_CREDIT_LIMIT_ACTUAL")
    external = distinct_rows(t.bureau_balance, "SK_ID_BUREAU", "MONTHS_BALANCE").join(owners, "SK_ID_BUREAU").select(
        *month, F.lit("external").alias("source"), "STATUS")
    rows = pos.unionByName(cards, True).unionByName(external, True)
    return rows.groupBy(*month).agg(
        F.count_if(F.col("source") == "pos").alias("pos_loans"),
        F.max("pos_dpd").cast("int").alias("pos_worst_dpd"),
        F.count_if(F.col("source") == "card").alias("cards"),
        F.sum("AMT_BALANCE").cast("double").alias("card_balance"),
        F.sum("AMT_CREDIT_LIMIT_ACTUAL").cast("long").alias("card_limit"),
        F.max("card_dpd").cast("int").alias("card_worst_dpd"),
        F.count_if(F.col("source") == "external").alias("external_credits"),
        F.count_if(F.col("STATUS").startswith("dpd")).alias("external_past_due"))


def infinite_ratio_columns(spark: SparkSession, base: str) -> DataFrame:
    """Ratio columns holding +-infinity when x/0 is infinite, per part (train or test)."""
    t = Tables(spark, base)
    rows = apps.clean_applications_full(
        apps.stack_applications(t.application_train, t.application_test), on_zero="inf")
    part = F.when(F.col("TARGET").isNotNull(), F.lit("train")).otherwise(F.lit("test"))
    names = list(apps.RATIO_NAMES)
    wide = rows.groupBy(part.alias("part")).agg(
        *[F.count_if(F.abs(qcol(c)) == F.lit(float("inf"))).alias(f"i{k}")
          for k, c in enumerate(names)])
    long = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        F.col(f"i{k}").alias("n_infinite"))
                               for k, c in enumerate(names)])).alias("s")
    return (wide.select("part", long)
            .select("s.column_name", "part", F.col("s.n_infinite").cast("long").alias("n_infinite"))
            .where(F.col("n_infinite") > 0))


DEDUPED_TABLES = (BUREAU_BALANCE, POS_CASH_BALANCE, INSTALLMENTS_PAYMENTS, CREDIT_CARD_BALANCE)


def dedupe_history_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write each monthly or payment table with exact repeats collapsed; report row counts.

    ``distinct`` combines copies map-side, so a row repeated many times is
    reduced before the shuffle.
    """
    t = Tables(spark, base)
    folder = run_folder(spark, "dedupe_history_tables", base)
    frames = []
    for name in DEDUPED_TABLES:
        df = t.get(name)
        df.distinct().write.mode("overwrite").parquet(f"{folder}/{name}")
        written = spark.read.parquet(f"{folder}/{name}")
        frames.append(profile.single_row_counts({"table_name": name}, {
            "n_before": df.agg(F.count(F.lit(1))),
            "n_after": written.agg(F.count(F.lit(1)))}))
    return _union(frames)


def univariate_feature_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of every numeric application column as a score for default.

    Every column gets a row; one without non-NULL values has ``n_rows`` 0 and
    a NULL AUC.
    """
    train = Tables(spark, base).application_train
    cols = numeric_columns(train, exclude=(KEY, "TARGET"))
    long = (train.select("TARGET", *[qcol(c).cast("double").alias(c) for c in cols])
            .unpivot(["TARGET"], cols, "column_name", "score"))
    aucs = roc_auc(long, "TARGET", "score", by=["column_name"])
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(aucs, "column_name", "left")
            .select("column_name",
                    F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("long")
                    .alias("n_rows"), "auc"))
