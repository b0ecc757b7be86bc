"""Hand-derived results on the golden document and one-change variants of it."""

import pytest

from roofkit.plans import buildings as B
from roofkit.plans import documents as D
from roofkit.plans import obstructions as O
from roofkit.plans import planes as P
from roofkit.plans import stats as S

from golden import golden, stored_docs


def docs_of(spark, *variants):
    return D.accepted_documents(stored_docs(spark, {f"f{i}.json": d for i, d in enumerate(variants)}))


def test_row_counts(spark):
    docs = docs_of(spark, golden())
    assert P.mounting_planes(docs).count() == 3
    assert P.penetration_edges(docs).count() == 3
    assert P.plane_exterior_edges(docs).count() == 10
    assert P.plane_interior_edges(docs).count() == 3
    assert P.mounting_plane_table(docs).count() == 25
    assert O.obstruction_rows(docs).count() == 2
    assert O.obstruction_edges(docs).count() == 4
    assert O.obstruction_table(docs).count() == 5


def test_sentinels_become_null(spark):
    rows = {r["plane_id"]: r for r in P.mounting_planes(docs_of(spark, golden())).collect()}
    assert rows["mp-3"]["roof_material_type"] is None
    assert all(r["external_source_id"] is None for r in rows.values())


def test_plane_table_keeps_penetration_id_apart(spark):
    rows = P.mounting_plane_table(docs_of(spark, golden())).where("plane_id = 'mp-1'").collect()
    assert len(rows) == 18
    assert {r["penetration_id"] for r in rows} == {"pen-1"}
    assert {r["pen_edge_id"] for r in rows} == {"p1", "p2", "p3"}


def test_building_edges_keep_buildings_apart(spark):
    rows = B.building_polygon_edges(docs_of(spark, golden())).collect()
    assert sorted(r["building_pos"] for r in rows) == [0, 0, 0, 0, 1, 1, 1]


def test_corrected_angles(spark):
    docs = docs_of(spark, golden())
    got = {(r["plane_pos"], r["building_pos"]): (r["pitch_angle"], r["azimuth_angle"])
           for r in P.correct_angles(docs).collect()}
    assert got[(0, 0)] == (30.0, 270.0)
    assert got[(1, 0)] == (45.0, 90.0)
    assert got[(0, 1)] == (None, 180.0)
    raw = {r["plane_id"]: r["pitch_angle"] for r in P.mounting_plane_table(docs).collect()}
    assert raw["mp-1"] == "20.0"


def test_has_obstruction(spark):
    got = {r["obstruction_id"]: r["has_obstruction"]
           for r in O.has_obstruction(docs_of(spark, golden())).collect()}
    assert got == {"ob-1": False, "ob-2": True}


@pytest.mark.parametrize("grain,area,tra", [
    ("edge", (22, 118.181818, 39.477102, 100, 100, 100, 100, 200), (22, 300, 0, 300, 300, 300, 300, 300)),
    ("plane", (2, 150, 70.710678, 100, 125, 150, 175, 200), (2, 300, 0, 300, 300, 300, 300, 300)),
])
def test_material_statistics(spark, grain, area, tra):
    rows = S.roof_material_stats(docs_of(spark, golden()), grain=grain).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["roof_material_type"], r["site_id"]) == ("Shingle", "site-1")
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    assert tuple(round(r[f"area_{s}"], 6) for s in stats) == pytest.approx(area)
    assert tuple(round(r[f"total_roof_area_{s}"], 6) for s in stats) == pytest.approx(tra)


def test_second_file_keeps_edges_apart(spark):
    docs = docs_of(spark, golden(), golden(id="site-2"))
    assert P.mounting_plane_table(docs).count() == 50


@pytest.mark.parametrize("new_id", ["mp-1", None])
def test_shared_or_null_plane_ids_keep_own_edges(spark, new_id):
    doc = golden()
    doc["siteModel"]["buildings"][0]["mountingPlanes"][1]["id"] = new_id
    assert P.mounting_plane_table(docs_of(spark, doc)).count() == 25


def test_document_without_obstruction_edges_gives_no_rows(spark):
    doc = golden()
    del doc["siteModel"]["obstructions"][0]
    docs = docs_of(spark, doc)
    assert O.obstruction_table(docs).count() == 0
    assert O.obstruction_table(docs, keep_edgeless=True).count() == 1


def test_missing_penetrations_mean_no_slots(spark):
    doc = golden()
    del doc["siteModel"]["buildings"][0]["mountingPlanes"][0]["penetrations"]
    assert P.mounting_plane_table(docs_of(spark, doc)).count() == 13


def test_missing_obstruction_ring_is_edgeless(spark):
    doc = golden()
    del doc["siteModel"]["obstructions"][1]["ring"]
    assert O.obstruction_table(docs_of(spark, doc)).count() == 5


def test_missing_interior_rings(spark):
    doc = golden()
    for building in doc["siteModel"]["buildings"]:
        for plane in building["mountingPlanes"]:
            plane["polygon"].pop("interiorRings")
    assert P.mounting_plane_table(docs_of(spark, doc)).count() == 9 + 4 + 3


def test_no_buildings(spark):
    doc = golden()
    doc["siteModel"]["buildings"] = []
    docs = docs_of(spark, doc)
    assert P.mounting_plane_table(docs).count() == 0
    assert B.building_polygon_edges(docs).count() == 0
    assert O.obstruction_table(docs).count() == 5


def test_text_angles(spark):
    doc = golden()
    planes = doc["siteModel"]["buildings"][0]["mountingPlanes"]
    planes[0]["pitchAngle"] = "steep"
    planes[1]["pitchAngle"] = "37.5"
    got = {r["plane_pos"]: (r["pitch_angle"], r["azimuth_angle"])
           for r in P.correct_angles(docs_of(spark, doc)).where("building_pos = 0").collect()}
    assert got[0] == (None, 270.0)
    assert got[1] == (37.5, 90.0)


def test_unsupported_version_fails_before_anything(spark):
    raw = stored_docs(spark, {"good.json": golden(), "bad.json": golden(version="V1")})
    with pytest.raises(D.UnsupportedVersionError, match="bad.json"):
        D.version_gate(raw, "fail")
    assert D.version_gate(raw, "quarantine").count() == 1
    assert D.rejected_documents(raw).count() == 1


def test_copies_count_once(spark):
    raw = stored_docs(spark, {"a.json": golden()})
    docs = D.accepted_documents(raw.unionByName(raw))
    assert P.mounting_plane_table(docs).count() == 25
