"""Declared schemas and readers for the eight raw credit tables.

Every table is one Parquet file (or folder) named after the table under a base
folder. Readers pass the declared schema instead of inferring one, so a job
plans without touching the data and column pruning reaches the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPLICATION_TRAIN = "application_train"
APPLICATION_TEST = "application_test"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS_APPLICATION = "previous_application"
POS_CASH_BALANCE = "pos_cash_balance"
INSTALLMENTS_PAYMENTS = "installments_payments"
CREDIT_CARD_BALANCE = "credit_card_balance"

RAW_TABLES = (
    APPLICATION_TRAIN, APPLICATION_TEST, BUREAU, BUREAU_BALANCE,
    PREVIOUS_APPLICATION, POS_CASH_BALANCE, INSTALLMENTS_PAYMENTS, CREDIT_CARD_BALANCE,
)

# History tables keyed by applicant, in the order the feature table joins them.
HISTORY_TABLES = (BUREAU, PREVIOUS_APPLICATION, POS_CASH_BALANCE, INSTALLMENTS_PAYMENTS,
                  CREDIT_CARD_BALANCE)

# Identifier columns: they group and join, and are never aggregated or used as features.
ID_COLUMNS = ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV")

# The placeholder meaning "no date" in DAYS_* columns.
DAYS_SENTINEL = 365243

_DOC_FLAGS = ", ".join(f"FLAG_DOCUMENT_{i} INT" for i in range(2, 22))

_APPLICATION_COLUMNS = (
    "SK_ID_CURR BIGINT, {target}NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, "
    "FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, CNT_CHILDREN INT, AMT_INCOME_TOTAL DOUBLE, "
    "AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING, "
    "NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, "
    "NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH DOUBLE, "
    "DAYS_EMPLOYED DOUBLE, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH DOUBLE, OWN_CAR_AGE DOUBLE, "
    "FLAG_MOBIL INT, FLAG_EMP_PHONE INT, FLAG_WORK_PHONE INT, FLAG_CONT_MOBILE INT, FLAG_PHONE INT, "
    "FLAG_EMAIL INT, OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS DOUBLE, REGION_RATING_CLIENT INT, "
    "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT, ORGANIZATION_TYPE STRING, "
    "EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, DAYS_LAST_PHONE_CHANGE DOUBLE, "
    f"{_DOC_FLAGS}, AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE"
)

SCHEMAS_DDL: dict[str, str] = {
    APPLICATION_TRAIN: _APPLICATION_COLUMNS.format(target="TARGET INT, "),
    APPLICATION_TEST: _APPLICATION_COLUMNS.format(target=""),
    BUREAU: (
        "SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, "
        "DAYS_CREDIT DOUBLE, CREDIT_DAY_OVERDUE INT, DAYS_CREDIT_ENDDATE DOUBLE, "
        "DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG INT, "
        "AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE, "
        "AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE DOUBLE, "
        "AMT_ANNUITY DOUBLE"
    ),
    BUREAU_BALANCE: "SK_ID_BUREAU BIGINT, MONTHS_BALANCE INT, STATUS STRING",
    PREVIOUS_APPLICATION: (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, "
        "NAME_CONTRACT_STATUS STRING, AMT_ANNUITY DOUBLE, AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, "
        "AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE, WEEKDAY_APPR_PROCESS_START STRING, "
        "HOUR_APPR_PROCESS_START INT, FLAG_LAST_APPL_PER_CONTRACT STRING, "
        "NFLAG_LAST_APPL_IN_DAY INT, RATE_DOWN_PAYMENT DOUBLE, NAME_CASH_LOAN_PURPOSE STRING, "
        "DAYS_DECISION DOUBLE, NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, "
        "NAME_CLIENT_TYPE STRING, NAME_PORTFOLIO STRING, CHANNEL_TYPE STRING, "
        "NAME_YIELD_GROUP STRING, CNT_PAYMENT DOUBLE, PRODUCT_COMBINATION STRING, "
        "DAYS_FIRST_DRAWING DOUBLE, DAYS_FIRST_DUE DOUBLE, DAYS_LAST_DUE_1ST_VERSION DOUBLE, "
        "DAYS_LAST_DUE DOUBLE, DAYS_TERMINATION DOUBLE, NFLAG_INSURED_ON_APPROVAL DOUBLE"
    ),
    POS_CASH_BALANCE: (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, CNT_INSTALMENT DOUBLE, "
        "CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
    ),
    INSTALLMENTS_PAYMENTS: (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE, "
        "NUM_INSTALMENT_NUMBER INT, DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE, "
        "AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE"
    ),
    CREDIT_CARD_BALANCE: (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, AMT_BALANCE DOUBLE, "
        "AMT_CREDIT_LIMIT_ACTUAL INT, AMT_DRAWINGS_ATM_CURRENT DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE, "
        "AMT_DRAWINGS_OTHER_CURRENT DOUBLE, AMT_DRAWINGS_POS_CURRENT DOUBLE, "
        "AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE, "
        "AMT_PAYMENT_TOTAL_CURRENT DOUBLE, AMT_RECEIVABLE_PRINCIPAL DOUBLE, "
        "AMT_TOTAL_RECEIVABLE DOUBLE, CNT_DRAWINGS_ATM_CURRENT DOUBLE, CNT_DRAWINGS_CURRENT INT, "
        "CNT_INSTALMENT_MATURE_CUM DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
    ),
}

# Columns each table promises to fill; ingestion quarantines rows that break this.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    APPLICATION_TRAIN: ("SK_ID_CURR", "TARGET"),
    APPLICATION_TEST: ("SK_ID_CURR",),
    BUREAU: ("SK_ID_CURR", "SK_ID_BUREAU"),
    BUREAU_BALANCE: ("SK_ID_BUREAU",),
    PREVIOUS_APPLICATION: ("SK_ID_PREV", "SK_ID_CURR"),
    POS_CASH_BALANCE: ("SK_ID_PREV", "SK_ID_CURR"),
    INSTALLMENTS_PAYMENTS: ("SK_ID_PREV", "SK_ID_CURR"),
    CREDIT_CARD_BALANCE: ("SK_ID_PREV", "SK_ID_CURR"),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a raw table."""
    return T.StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(base: str, name: str) -> str:
    """Path of a raw table under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = False) -> DataFrame:
    """Read one raw table from ``base``.

    With ``declared=True`` the declared schema is imposed on the reader;
    otherwise the Parquet footer's schema is used as is.
    """
    reader = spark.read
    if declared:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into NULL; Spark aggregates propagate NaN, NULL is skipped."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f"`{field.name}`")
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                         .otherwise(c).alias(field.name))
        else:
            exprs.append(F.col(f"`{field.name}`"))
    return df.select(*exprs)


class Tables:
    """Lazy access to the raw tables under one base folder: ``Tables(spark, base).bureau``.

    ``frames`` replaces named tables with given DataFrames, for instance an
    earlier state of the data or rows restricted to some applicants.
    """

    def __init__(self, spark: SparkSession, base: str | None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.frames = dict(frames or {})

    def get(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return read_table(self.spark, self.base, name)

    def restricted(self, keys: DataFrame, key: str = "SK_ID_CURR") -> "Tables":
        """The same tables holding only rows of the applicants in ``keys`` (one column).

        Tables keyed by applicant are semi-joined on it; monthly bureau rows
        follow their credits, which are already restricted. Adaptive execution
        broadcasts a small key set and splits a key that owns many rows.
        """
        keys = keys.select(keys.columns[0]).withColumnRenamed(keys.columns[0], key).distinct()
        frames = {}
        for name in RAW_TABLES:
            if name == BUREAU_BALANCE:
                continue
            frames[name] = self.get(name).join(keys, key, "left_semi")
        credits = frames[BUREAU].select("SK_ID_BUREAU").distinct()
        frames[BUREAU_BALANCE] = self.get(BUREAU_BALANCE).join(credits, "SK_ID_BUREAU", "left_semi")
        return Tables(self.spark, self.base, frames)

    @cached_property
    def application_train(self) -> DataFrame:
        return self.get(APPLICATION_TRAIN)

    @cached_property
    def application_test(self) -> DataFrame:
        return self.get(APPLICATION_TEST)

    @cached_property
    def bureau(self) -> DataFrame:
        return self.get(BUREAU)

    @cached_property
    def bureau_balance(self) -> DataFrame:
        return self.get(BUREAU_BALANCE)

    @cached_property
    def previous_application(self) -> DataFrame:
        return self.get(PREVIOUS_APPLICATION)

    @cached_property
    def pos_cash_balance(self) -> DataFrame:
        return self.get(POS_CASH_BALANCE)

    @cached_property
    def installments_payments(self) -> DataFrame:
        return self.get(INSTALLMENTS_PAYMENTS)

    @cached_property
    def credit_card_balance(self) -> DataFrame:
        return self.get(CREDIT_CARD_BALANCE)
