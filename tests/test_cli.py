"""The command line lists the jobs and writes a job's result."""

import pyarrow.parquet as pq

from stratus.__main__ import jobs, main
from tests.conftest import tables


def test_run_writes_result(spark, scratch):
    out = f"{scratch}/stats"
    assert main(["run", "daily_stats", "--tables", tables("sf0.001"), "--out", out]) == 0
    assert pq.read_table(out).num_rows == spark.read.parquet(out).count() > 0
