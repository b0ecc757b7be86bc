"""The command-line entry point lists jobs and writes a job's result."""

import os
import tempfile

from roofkit.__main__ import main

from conftest import data_dir


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "roof_material_stats" in out and "landing_json_scan" in out


def test_query_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="roofkit-cli-"), "versions")
    assert main(["query", "version_distribution", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
