"""Landed JSON files: validity, quarantine, re-delivery, schema drift, round trip."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from roofkit.plans import documents as D
from roofkit.plans import landing as L
from roofkit.plans import planes as P

from golden import golden, landed_files, stored_docs

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def at(hours):
    return T0 + timedelta(hours=hours)


def utc(hours):
    """The same instant as read back from Spark (session time zone UTC, naive)."""
    return at(hours).replace(tzinfo=None)


# Bodies below are made up for the test, including the deliberately broken ones.
GOOD = json.dumps(golden())
BODIES = {
    "ok.json": "  \n" + GOOD + "\n ",
    "truncated.json": GOOD[: len(GOOD) // 2],
    "empty.json": "",
    "bom.json": "﻿" + GOOD,
    "array.json": "[" + GOOD + "]",
    "trailing.json": GOOD + " {}",
    "_retry_upper.JSON": json.dumps(golden(version="V2")),
    "spaced.txt": json.dumps(golden(version="v2 ")),
    "noversion": json.dumps({k: v for k, v in golden().items() if k != "version"}),
}


def files(spark, bodies=BODIES):
    return landed_files(spark, [(p, b, at(i)) for i, (p, b) in enumerate(bodies.items())])


def test_validity_and_reasons(spark):
    scan = {r["path"]: r for r in L.json_scan(files(spark)).collect()}
    assert scan["ok.json"]["parsed"] is True
    assert scan["ok.json"]["planes"] == 3 and scan["ok.json"]["buildings"] == 2
    assert scan["ok.json"]["obstructions"] == 2
    for bad in ("truncated.json", "empty.json", "bom.json", "array.json", "trailing.json"):
        assert scan[bad]["parsed"] is False, bad
        assert scan[bad]["site_id"] is None and scan[bad]["planes"] is None
    reasons = {r["path"]: (r["reason"], r["version"]) for r in L.quarantine(files(spark)).collect()}
    assert reasons["truncated.json"] == ("malformed", None)
    assert reasons["_retry_upper.JSON"] == ("unsupported_version", "V2")
    assert reasons["spaced.txt"] == ("unsupported_version", "v2 ")
    assert reasons["noversion"] == ("unsupported_version", None)
    assert "ok.json" not in reasons


def test_latest_delivery_wins(spark):
    first = json.dumps(golden(id="old"))
    second = json.dumps(golden(id="new"))
    df = landed_files(spark, [("a.json", second, at(5)), ("a.json", first, at(1)),
                              ("a.json", second, at(5))])
    scan = L.json_scan(df).collect()
    assert [(r["site_id"], r["landed_at"]) for r in scan] == [("new", utc(5))]
    target = L.merge_deliveries(None, df)
    merged = L.delivery_report(target).collect()[0]
    assert (merged["first_landed_at"], merged["landed_at"], merged["deliveries"]) == (utc(1), utc(5), 2)
    assert merged["parsed"] is True
    assert L.merge_deliveries(target, df).collect() == target.collect()


def test_redelivery_replaces_the_row_of_its_path(spark):
    target = L.merge_deliveries(None, landed_files(spark, [("a.json", "{}", at(1)), ("A.json", "{}", at(1))]))
    target = L.merge_deliveries(target, landed_files(spark, [("a.json", "cut off {", at(5)), ("a.json", "{}", at(3))]))
    assert {(r["path"], r["landed_at"], r["body"]) for r in target.collect()} == {
        ("a.json", utc(5), "cut off {"), ("A.json", utc(1), "{}")}
    report = {r["path"]: (r["first_landed_at"], r["deliveries"], r["parsed"])
              for r in L.delivery_report(target).collect()}
    assert report == {"a.json": (utc(1), 3, False), "A.json": (utc(1), 1, True)}


def test_numbers_as_text(spark):
    doc = golden()
    plane = doc["siteModel"]["buildings"][0]["mountingPlanes"][0]
    plane["area"] = " 100.0 "
    plane["pitchAngle"] = "1e1"
    doc["siteModel"]["obstructions"][1]["radius"] = "12"
    df = landed_files(spark, [("t.json", json.dumps(doc), at(0))])
    rows = L.mounting_planes(df).where("plane_pos = 0 AND building_pos = 0").collect()
    assert {r["area"] for r in rows} == {100.0} and {r["pitch_angle"] for r in rows} == {10.0}
    obs = {r["obstruction_id"]: r["radius"] for r in L.obstruction_rows_table(df).collect()}
    assert obs["ob-2"] == 12.0


def test_landed_table_equals_stored_table(spark):
    docs = {f"s{i}.json": golden(id=f"site-{i}") for i in range(3)}
    stored = P.mounting_plane_table(D.accepted_documents(stored_docs(spark, docs)))
    landed = L.mounting_planes(landed_files(spark, [(p, json.dumps(d), at(0)) for p, d in docs.items()]))
    a = stored.select(F.col("source_file").alias("path"), "building_pos", "plane_pos", "ring_kind",
                      "ring_pos", "edge_pos", "penetration_pos", "pen_edge_pos", "edge_id",
                      "pen_edge_id", "area", F.col("pitch_angle").cast("double").alias("pitch"))
    b = landed.select("path", "building_pos", "plane_pos", "ring_kind", "ring_pos", "edge_pos",
                      "penetration_pos", "pen_edge_pos", "edge_id", "pen_edge_id", "area",
                      F.col("pitch_angle").alias("pitch"))
    assert a.count() == 75
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_schema_drift(spark):
    doc = golden()
    doc["surveyTool"] = {"name": "made-up", "build": "1"}
    doc["siteModel"]["buildings"][0]["mountingPlanes"][0]["obstructionHeight"] = None
    doc["siteModel"]["buildings"][0]["mountingPlanes"][0]["polygon"]["exteriorRing"]["edges"][0]["w"] = 1
    other = golden()
    other["surveyTool"] = 3
    df = landed_files(spark, [("a.json", json.dumps(doc), at(0)), ("b.json", json.dumps(other), at(1)),
                              ("c.json", "{broken", at(2))])
    got = {r["field_path"]: r["files"] for r in L.schema_drift(df).collect()}
    assert got == {"surveyTool": 2,
                   "siteModel.buildings.mountingPlanes.obstructionHeight": 1,
                   "siteModel.buildings.mountingPlanes.polygon.exteriorRing.edges.w": 1}


def test_only_one_valid_object_is_a_document(spark):
    # made-up bodies, most of them damaged on purpose
    from roofkit.sources.landing import is_single_json_object
    good = ['{"a": 1}', ' {"a": {"b": [1, "]"]}}\n', "{}", '{"a": 1, "a": 2}', '{"a": NaN}',
            '{"a": [-Infinity, Infinity], "b": "NaN,"}']
    bad = ['{"a": 1}]', '{"a": 1}] junk', "{'a': 1}", '{"a": "x\ny"}', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}',
           '[{"a": 1}]', '{"a": ', "", "null", '{"a": 1}, "x": {"b": 2}', None, '{"a": 1,}',
           '{"a": 1 /* one */}', '{"a": nan}']
    df = spark.createDataFrame([(b,) for b in good + bad], "body string").withColumn("ok", is_single_json_object("body"))
    got = {r.body: r.ok for r in df.collect()}
    assert [b for b in good if not got[b]] == [] and [b for b in bad if got[b]] == []


def test_a_repeated_key_does_not_hide_unknown_fields(spark):
    from roofkit.plans.landing import schema_drift
    body = '{"id": "a", "id": "b", "version": "v1", "surveyTool": "x"}'
    files = spark.sql("SELECT 'p' AS path, timestamp'2024-01-01' AS landed_at").selectExpr("*", f"'{body}' AS body")
    assert [tuple(r) for r in schema_drift(files).collect()] == [("surveyTool", 1)]


def test_a_number_without_value_is_valid(spark):
    from roofkit.plans import landing
    body = ('{"id": "a", "version": "v1", "surveyTool": NaN, "siteModel": {"buildings": [{"totalRoofArea": -Infinity, '
            '"mountingPlanes": [{"area": NaN, "pitchAngle": NaN, "azimuthAngle": 100}]}]}}')
    files = spark.sql("SELECT 'p' AS path, timestamp'2024-01-01' AS landed_at").selectExpr("*", f"'{body}' AS body")
    assert [tuple(r) for r in landing.schema_drift(files).collect()] == [("surveyTool", 1)]
    assert landing.quarantine(files).count() == 0
    row, = landing.mounting_planes(files).collect()
    assert (row.area, row.total_roof_area, row.pitch_angle, row.azimuth_angle) == (None, None, None, 100.0)


def test_every_file_of_a_folder_is_read(spark, tmp_path):
    from roofkit.sources.landing import read_json_dir
    (tmp_path / "_later").mkdir()
    bodies = {"a.json": GOOD, "_retry_b.json": json.dumps(golden(id="b")), ".c.json": "", "d": GOOD[:50],
              "_later/e f.json": json.dumps(golden(id="é"))}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    scan = L.json_scan(read_json_dir(spark, str(tmp_path)))
    landed = L.json_scan(landed_files(spark, [(n, b, at(0)) for n, b in bodies.items()]))

    def rows(df):
        return sorted(((r["path"].replace("%20", " ").split(f"{tmp_path}/")[-1], *r[2:]) for r in df.collect()), key=lambda r: r[0])

    assert str(rows(scan)) == str(rows(landed))
    assert scan.count() == len(bodies)


def test_hidden_folders_at_any_depth_are_read_once(spark, tmp_path):
    from roofkit.sources.landing import read_json_dir
    names = ["a", "_b", ".c/d", "e/_f/g/h", "_i/.j/k", "l=1/_m=2/n", "_o=3", "p._COPYING_"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}")
    read = [r["path"].split(f"{tmp_path}/")[-1] for r in read_json_dir(spark, str(tmp_path)).collect()]
    assert sorted(read) == sorted(names)


def test_listing_a_folder_takes_no_call_per_file(spark, tmp_path, monkeypatch):
    from roofkit.sources.landing import read_json_dir
    client = spark.sparkContext._gateway._gateway_client
    send, calls = client.send_command, []

    def counted(command, *args, **kwargs):
        if not command.startswith("m\n"):  # not the release of objects, which comes at any time
            calls.append(command)
        return send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", counted)

    def calls_for(n):
        folder = tmp_path / str(n)
        folder.mkdir()
        for i in range(n):
            (folder / f"{i}.json").write_text("{}")
        calls.clear()
        read_json_dir(spark, str(folder))
        return len(calls)

    calls_for(1)
    assert calls_for(200) <= calls_for(2) + 20
