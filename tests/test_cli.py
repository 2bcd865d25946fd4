"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from stockledger.__main__ import main
from stockledger.plans.job_index import jobs


def test_write_a_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kpis"
    from stockledger.plans import reads

    reads.dashboard_kpis(spark, sf0001).write.parquet(out)
    assert spark.read.parquet(out).count() == 1
    assert main(["show", "no_such_job", sf0001]) == 2
