"""The command-line entry runs jobs and named queries into new folders."""

from __future__ import annotations

import os

from tablewash.__main__ import main


def test_query_and_profile_commands(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["query", "--tables", tables, "--name", "report_host_roomtype", "--out", str(tmp_path / "q")]) == 0
    assert spark.read.parquet(str(tmp_path / "q")).count() > 0
    assert main(["profile", "--tables", tables, "--table", "salaries", "--out", str(tmp_path / "p")]) == 0
    assert spark.read.parquet(str(tmp_path / "p")).count() == 12
    assert main(["query", "--tables", tables, "--name", "no_such_query", "--out", str(tmp_path / "x")]) == 2
