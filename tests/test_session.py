"""Run folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from contact_quality.session import new_run_dir, shared_dir
from contact_quality.sinks import path_exists


def test_run_dirs_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    first, second = new_run_dir(spark, "report"), new_run_dir(spark, "report")
    assert first != second
    assert first.startswith(base.rstrip("/") + "/report-")
    assert not path_exists(spark, first)
