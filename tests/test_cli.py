"""The command line lists every job and runs one."""

from __future__ import annotations

import glob

from taxrisk.__main__ import jobs, main


def test_jobs_are_table_returning_functions():
    registry = jobs()
    assert "build_company_scores" in registry and "train_cancellation_model" in registry
    assert "trained_wide" not in registry and len(registry) > 100


def test_run_writes_the_result(spark, sf001, scratch_dir):
    assert main(["run", "monthly_trend", "--source", sf001, "--output", f"{scratch_dir}/out", "--format", "csv"]) == 0
    assert glob.glob(f"{scratch_dir}/out/part-*.csv")
