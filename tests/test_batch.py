"""Whole batch jobs: fail mode writes nothing, quarantine mode writes all outputs."""

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest

from roofkit.plans.batch import nested_site_model_run, site_model_run
from roofkit.plans.documents import UnsupportedVersionError
from roofkit.sources.csv import read_csv

from golden import golden, landed_files, stored_docs


def test_nested_run_fail_mode_writes_nothing(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="roofkit-run-"), "out")
    raw = stored_docs(spark, {"a.json": golden(), "b.json": golden(version="v4")})
    with pytest.raises(UnsupportedVersionError, match="b.json"):
        nested_site_model_run(spark, raw, out, on_unsupported="fail")
    assert not os.path.exists(out)


def test_nested_run_quarantine_mode(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="roofkit-run-"), "out")
    raw = stored_docs(spark, {"a.json": golden(), "b.json": golden(version=None)})
    for _ in range(2):  # a second run replaces the first one's output
        counts = {r["output"]: r["rows"] for r in nested_site_model_run(spark, raw, out).collect()}
    assert counts == {"quarantine": 1, "mounting_planes": 25, "obstructions": 5,
                      "building_polygons": 7, "roof_material_stats": 1, "corrected_angles": 25}
    planes = spark.read.option("header", True).csv(os.path.join(out, "mounting_planes"))
    assert planes.count() == 25
    assert "penetration_id" in planes.columns
    # null is written as an empty field and reads back as null
    assert planes.where("winding_direction IS NULL").count() == 25 - 3 * 3


def test_landing_run(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="roofkit-run-"), "out")
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # made-up landed files: one good, one truncated, one unsupported
    files = landed_files(spark, [("a.json", json.dumps(golden()), t),
                                 ("b.json", json.dumps(golden())[:40], t),
                                 ("c.json", json.dumps(golden(version="3")), t)])
    counts = {r["output"]: r["rows"] for r in site_model_run(spark, files, out).collect()}
    assert counts["quarantine"] == 2 and counts["mounting_planes"] == 25
    assert counts["corrected_angles"] == 25 and counts["building_polygons"] == 7
    schema = spark.read.option("header", True).csv(os.path.join(out, "building_polygons")).schema
    assert read_csv(spark, os.path.join(out, "building_polygons"), schema).count() == 7


def test_failed_run_leaves_earlier_output(spark, monkeypatch):
    from roofkit.plans import batch
    root = tempfile.mkdtemp(prefix="roofkit-run-")
    out = os.path.join(root, "out")
    nested_site_model_run(spark, stored_docs(spark, {"a.json": golden()}), out)

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(out) for f in names}

    before, write = files(), batch.write_csv

    def second_write_fails(df, path):
        if path.endswith("obstructions"):
            raise OSError("disk full")
        write(df, path)

    monkeypatch.setattr(batch, "write_csv", second_write_fails)
    with pytest.raises(OSError, match="disk full"):
        nested_site_model_run(spark, stored_docs(spark, {"b.json": golden(), "c.json": golden()}), out)
    assert files() == before
    assert os.listdir(root) == ["out"]
