"""The command-line runner writes a job's result where it is told."""

import os

from logtally.__main__ import main


def test_runner_writes_the_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "status")
    assert main(["status_counts", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["status_code", "count"] and written.count() > 0
