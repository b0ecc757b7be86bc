"""Jobs without reference SQL, checked against brute force on the real tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roofkit import queries as q
from roofkit.plans import export, relational
from roofkit.plans import obstructions as O
from roofkit.plans import planes as P
from roofkit.plans.documents import accepted_documents
from roofkit.sources.tables import read_site_models

from conftest import data_dir


def _check_ranks(got, values_by_group):
    for r in got:
        vals = sorted(values_by_group[(r["roof_material_type"], r["site_id"])])
        n = len(vals)
        assert r["area_count"] == n
        if n == 0:
            assert r["area_p50"] is None
            continue
        assert (r["area_min"], r["area_max"]) == (vals[0], vals[-1])
        for qv, name in ((0.25, "area_p25"), (0.5, "area_p50"), (0.75, "area_p75")):
            v = r[name]
            assert v in vals
            assert sum(1 for t in vals if t < v) <= (qv + 0.01) * n
            assert sum(1 for t in vals if t <= v) >= (qv - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_on_plane_table(spark, scale):
    folder = data_dir(scale)
    rows = (q.mounting_plane_table(spark, folder).where("roof_material_type IS NOT NULL")
            .select("roof_material_type", "site_id", "area").collect())
    values = {}
    for r in rows:
        values.setdefault((r[0], r[1]), [])
        if r[2] is not None:
            values[(r[0], r[1])].append(r[2])
    got = q.approx_roof_material_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    _check_ranks(got, values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_on_export(spark, scale):
    folder = data_dir(scale)
    rows = (q.flat_mounting_plane_table(spark, folder).where("roof_material_type IS NOT NULL")
            .select("roof_material_type", "site_id", "area").collect())
    values = {}
    for r in rows:
        values.setdefault((r[0], r[1]), [])
        if r[2] is not None:
            values[(r[0], r[1])].append(r[2])
    got = q.approx_flat_material_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    _check_ranks(got, values)


def test_relational_model_report(spark):
    docs = accepted_documents(read_site_models(spark, data_dir("odd")))
    out = os.path.join(tempfile.mkdtemp(prefix="roofkit-rel-"), "model")
    report = {(r["table_name"], r["check"]): r["value"]
              for r in relational.relational_model(docs, out).collect()}
    tables = relational.relational_tables(docs)
    for name, df in tables.items():
        assert report[(name, "rows")] == df.count()
        assert report[(name, "duplicate_primary_keys")] == 0
        assert spark.read.parquet(os.path.join(out, name)).count() == df.count()
    assert report[("penetrations", "dangling_obstruction_refs")] == \
        relational.orphan_obstruction_refs(docs).count()


def test_path_export_carries_the_table(spark):
    docs = accepted_documents(read_site_models(spark, data_dir("odd")))
    mp = export.mounting_plane_export(docs)
    table = P.mounting_plane_table(docs)
    assert mp.count() == table.count()
    pen = "siteModel_buildings_mountingPlanes_penetrations_ring_edges_id"
    a = mp.select("source_file", "building_pos", "plane_pos", F.col(f"`{pen}`").alias("pid"))
    b = table.select("source_file", "building_pos", "plane_pos", F.col("penetration_id").alias("pid"))
    assert a.exceptAll(b).count() == 0


def test_path_export_carries_every_field(spark):
    """Coordinates and plane fields are exported, and read back from the files as they were."""
    docs = accepted_documents(read_site_models(spark, data_dir("odd")))
    written = export.export_tables(docs, tempfile.mkdtemp(prefix="roofkit-export-"))
    planes, ends = "siteModel_buildings_mountingPlanes_", [f"{e}.{a}" for e in ("start", "end") for a in "xyz"]
    expected = {
        "mountingPlanes": [planes + f for f in (
            "area", "shade", "centroid.x", "azimuthVector.z", "coordinateSystem.origin.y",
            "polygon.exteriorRing.windingDirection", "polygon_interiorRing_edges_windingDirection",
            "penetrations_ring_edges_id", "penetrations_ring_edges_obstructionId",
            *[f"{ring}_edges_{end}" for end in ends
              for ring in ("polygon_exteriorRing", "polygon.interiorRings", "penetrations_ring")])],
        "obstructions": ["siteModel_obstructions_" + f for f in (
            "id", "radius", "center.x", "edges_id", *[f"edges_{end}" for end in ends])],
        "buildingPolygon": ["siteModel_buildings_polygon_exteriorRing_edges_" + f for f in ("id", *ends)],
    }
    for name, columns in expected.items():
        assert set(columns) <= set(written[name].columns)

    column = "siteModel_buildings_mountingPlanes_polygon_exteriorRing_edges_"
    got = (written["mountingPlanes"].where(F.col(f"`{column}end.z`").isNotNull())
           .select("source_file", "building_pos", "plane_pos", *[F.col(f"`{column}{end}`") for end in ends]).distinct())
    edges = P.plane_exterior_edges(docs).where("end_z IS NOT NULL").select(
        "source_file", "building_pos", "plane_pos", *[end.replace(".", "_") for end in ends]).distinct()
    assert got.count() > 0
    assert got.exceptAll(edges).isEmpty() and edges.exceptAll(got).isEmpty()
    assert written["obstructions"].count() == O.obstruction_table(docs).count()
