"""The command-line runner."""

import os
import tempfile

import pytest

from streetlens.__main__ import find_job, main


def test_runs_a_job_to_parquet(spark, tiny_tables):
    out = os.path.join(tempfile.mkdtemp(prefix="streetlens-cli-"), "windows")
    main(["congestion_windows", tiny_tables, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("traffic_positions")
