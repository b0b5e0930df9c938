"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import pytest

from riskloom.__main__ import find_job
from riskloom.plans import reports


def test_find_job_by_name():
    assert find_job("credit_segment_summary") is reports.credit_segment_summary
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_job_output_written_as_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "result")
    find_job("pos_delinquency_by_month")(spark, sf001).write.parquet(out)
    assert spark.read.parquet(out).count() == reports.pos_delinquency_by_month(spark, sf001).count()
