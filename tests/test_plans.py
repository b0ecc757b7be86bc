"""Physical plans: no Python evaluation, and no shuffle to unnest documents."""

import re

import pytest

from roofkit import queries as q
from roofkit.plans import buildings, obstructions, planes, relational, reports
from roofkit.plans.documents import accepted_documents
from roofkit.sources.tables import read_site_models

from conftest import data_dir

UNNESTING = [planes.mounting_planes, planes.mounting_plane_table, planes.penetration_edges,
             planes.plane_exterior_edges, planes.plane_interior_edges,
             buildings.building_polygon_edges, obstructions.obstruction_rows,
             obstructions.obstruction_edges, obstructions.obstruction_table, planes.correct_angles,
             relational.site_summary, reports.angle_range_report]

ALL = [getattr(q, n) for n in dir(q) if not n.startswith("_") and callable(getattr(q, n))
       and getattr(getattr(q, n), "__module__", "") == q.__name__
       and n not in ("nested_site_model_run", "site_model_run", "csv_round_trip",
                     "landing_quarantine", "mounting_plane_path_export", "json_dir_scan",
                     "mounting_plane_table", "building_polygon_edges", "obstruction_table",
                     "landing_mounting_planes", "landing_obstruction_table",
                     "landing_building_edges", "landing_redelivery_merge", "flat_latest_planes",
                     "relational_model_load", "corrected_site_documents", "repair_plane_outlines")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ALL, ids=[j.__name__ for j in ALL])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("job", UNNESTING, ids=[j.__name__ for j in UNNESTING])
def test_unnesting_shuffles_only_for_copies(spark, job):
    """The only exchanges hash the document key, to find and drop copied documents."""
    plan = plan_of(job(accepted_documents(read_site_models(spark, data_dir("sf0.01")))))
    exchanges = re.findall(r"(?<!Broadcast)Exchange (\w+)\(([^,\)]+)", plan)
    for kind, first_key in exchanges:
        assert kind in ("hashpartitioning", "SinglePartition"), kind
        if kind == "hashpartitioning":
            assert first_key.startswith("source_file"), first_key


def test_scan_is_narrow_and_filtered(spark):
    """The version gate reaches the parquet scan, and unused edge points are not read."""
    docs = accepted_documents(read_site_models(spark, data_dir("sf0.01"), geometry=False))
    df = planes.mounting_plane_table(docs)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "In(version, [v1,v2,v3])" in formatted
    scans = [s for s in re.findall(r"ReadSchema: (.*)", formatted) if "siteModel" in s]
    assert scans
    for schema in scans:
        assert "start:" not in schema and "end:" not in schema


@pytest.mark.parametrize("job,columns", [
    (q.flat_material_stats, {"plane_key", "ring_kind", "ring_pos", "edge_pos"}),
    (q.flat_plane_edge_counts, {"plane_key", "ring_kind", "ring_pos", "edge_pos"}),
    (q.flat_plane_ring_edges, {"plane_key", "ring_kind", "ring_pos", "edge_pos", "edge_id", "winding_direction"}),
    (q.flat_mounting_plane_table, {"plane_key", "ring_kind", "ring_pos", "edge_pos", "edge_id", "penetration_id",
                                         "obstruction_id"})])
def test_only_needed_edge_columns_are_read(spark, job, columns):
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan_of(job(spark, data_dir("sf0.01"))))
    edges = [set(re.findall(r"(\w+)#", scan)) for scan in scans if "ring_kind" in scan]
    assert edges and all(own == columns for own in edges)
