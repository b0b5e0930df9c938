"""Ingestion with declared schemas: NaN becomes NULL, malformed lines are quarantined."""

from __future__ import annotations

import tempfile
from pathlib import Path

from riskloom.sources.ingest import ingest_raw_tables, ingest_table


def test_csv_quarantine_and_nan(spark):
    folder = Path(tempfile.mkdtemp(prefix="ingest-src-"))
    # Made-up extract: one good row, one NaN amount, one malformed month, one missing key.
    (folder / "bureau_balance.csv").write_text(
        "SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n"
        "1,0,ok\n"
        "2,-1,closed\n"
        "3,abc,ok\n"
        ",-2,ok\n")
    target = tempfile.mkdtemp(prefix="ingest-out-")
    counts = ingest_table(spark, str(folder / "bureau_balance.csv"), "bureau_balance", target,
                          fmt="csv").first()
    assert (counts.n_read, counts.n_written, counts.n_rejected) == (4, 2, 2)
    bad = {r.reason: r.record for r in spark.read.parquet(f"{target}/quarantine/bureau_balance")
           .collect()}
    assert set(bad) == {"malformed", "missing_key"}
    assert "abc" in bad["malformed"]
    (folder / "pos.csv").write_text(
        "SK_ID_PREV,SK_ID_CURR,MONTHS_BALANCE,CNT_INSTALMENT,CNT_INSTALMENT_FUTURE,"
        "NAME_CONTRACT_STATUS,SK_DPD,SK_DPD_DEF\n"
        "5,7,-1,NaN,12.0,Active,0,0\n")
    ingest_table(spark, str(folder / "pos.csv"), "pos_cash_balance", target, fmt="csv")
    row = spark.read.parquet(f"{target}/tables/pos_cash_balance").first()
    assert row.CNT_INSTALMENT is None and row.CNT_INSTALMENT_FUTURE == 12.0


def test_parquet_ingest_is_repeatable(spark, sf0001):
    target = tempfile.mkdtemp(prefix="ingest-out-")
    first = {r.table_name: tuple(r)[1:] for r in ingest_raw_tables(spark, sf0001, target).collect()}
    again = {r.table_name: tuple(r)[1:] for r in ingest_raw_tables(spark, sf0001, target).collect()}
    assert first == again
    for name, (n_read, n_written, n_rejected) in first.items():
        assert n_read == n_written + n_rejected
        assert spark.read.parquet(f"{target}/tables/{name}").count() == n_written
