"""Batches of planes with different fields in one table, and the sizes of the main tables."""

import json

from roofkit import queries as q
from roofkit.plans import relational
from roofkit.plans.append import plane_batches
from roofkit.plans.buildings import building_polygon_edges
from roofkit.plans.documents import accepted_documents
from roofkit.plans.obstructions import obstruction_table
from roofkit.plans.planes import mounting_plane_table
from roofkit.sources.tables import read_site_models

from conftest import data_dir
from golden import LANDED, golden, landed_files, stored_docs


def test_batches_keep_their_own_fields(spark):
    doc = golden(id="None")
    doc["siteModel"]["buildings"][0]["mountingPlanes"][0] |= {"obstructionHeight": " 1.5", "pitchAngle": "steep"}
    planes = spark.sql("""
        SELECT 7L AS plane_key, 's' AS site_id, 0 AS building_pos, true AS is_primary_building,
               double('NaN') AS total_roof_area, 'x' AS plane_id, area, '1e1' AS pitch_angle, 'NaN' AS azimuth_angle,
               'none' AS roof_material_type, at AS exported_at
        FROM VALUES (1D, timestamp'2024-01-01'), (2D, timestamp'2024-01-02'), (2D, timestamp'2024-01-02') AS t(area, at)""")
    rows = plane_batches(stored_docs(spark, {"a": golden(), "b": golden(version="v4")}),
                         landed_files(spark, [("p", json.dumps(doc), LANDED), ("q", "{", LANDED)]), planes).collect()
    by_batch = {b: sorted((r for r in rows if r.batch == b), key=lambda r: (r.building_pos, r.plane_pos or 0))
                for b in ("stored", "landed", "export")}
    assert [len(v) for v in by_batch.values()] == [3, 3, 1] and len(rows) == 7
    stored, landed, export = (v[0] for v in by_batch.values())
    assert (stored.document, stored.site_id, stored.pitch_angle, stored.centroid_z) == ("a", "site-1", 20.0, 3.0)
    assert (stored.obstruction_height, stored.plane_key, stored.origin_x) == (None, None, None)
    assert (landed.document, landed.site_id, landed.pitch_angle, landed.obstruction_height) == ("p", None, None, 1.5)
    assert (landed.area, landed.centroid_x) == (100.0, 1.0)
    assert (export.plane_key, export.area, export.total_roof_area, export.pitch_angle) == (7, 2.0, None, 10.0)
    assert (export.azimuth_angle, export.roof_material_type, export.document) == (None, None, None)


def test_whole_tables_are_appended(spark):
    counts = {r["batch"]: r["count"] for r in q.append_plane_batches(spark, data_dir("odd")).groupBy("batch").count().collect()}
    assert counts["stored"] == q.mounting_planes(spark, data_dir("odd")).count()
    assert counts["export"] == q.flat_latest_planes(spark, data_dir("odd")).count()


def test_sizes_equal_those_of_the_tables(spark):
    docs = accepted_documents(read_site_models(spark, data_dir("odd")))
    tables = {"mounting_planes": mounting_plane_table(docs), "obstructions": obstruction_table(docs),
              "building_polygons": building_polygon_edges(docs)}
    assert {tuple(r) for r in relational.output_table_shapes(docs).collect()} == {
        (name, t.count(), len(t.columns)) for name, t in tables.items()}
