"""Landing jobs against a brute-force reading of the same rows with Python's json module."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from roofkit import queries as q
from roofkit.sources.schema import STORED_DOCUMENT

from conftest import data_dir


def latest(folder):
    rows = pq.read_table(f"{folder}/site_files.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["path"] not in best or r["landed_at"] > best[r["path"]]["landed_at"]:
            best[r["path"]] = r
    return best


def parse(body):
    try:
        doc = json.loads(body.strip(" \t\r\n"))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def arr(v):
    return v if isinstance(v, list) else []


def obj(v):
    return v if isinstance(v, dict) else {}


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    text = str(v).strip()
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text)
    return None


def plane_rows(plane):
    poly = obj(plane.get("polygon"))
    ring = len([e for e in arr(obj(poly.get("exteriorRing")).get("edges")) if e is not None])
    ring += sum(len([e for e in arr(obj(r).get("edges")) if e is not None])
                for r in arr(poly.get("interiorRings")) if r is not None)
    pen = sum(len([e for e in arr(obj(obj(p).get("ring")).get("edges")) if e is not None])
              for p in arr(plane.get("penetrations")) if p is not None)
    return max(1, ring) * max(1, pen)


def unknown(value, dt, prefix, out):
    if isinstance(dt, T.StructType) and isinstance(value, dict):
        names = dt.fieldNames()
        for k, v in value.items():
            if k not in names:
                out.add(prefix + k)
            else:
                unknown(v, dt[k].dataType, f"{prefix}{k}.", out)
    elif isinstance(dt, T.ArrayType) and isinstance(value, list):
        for v in value:
            unknown(v, dt.elementType, prefix, out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_jobs_match_bruteforce(spark, scale):
    folder = data_dir(scale)
    files = latest(folder)
    docs = {p: parse(r["body"]) for p, r in files.items()}
    accepted = {p: d for p, d in docs.items() if d is not None and d.get("version") in ("v1", "v2", "v3")}

    scan = {r["path"]: r for r in q.landing_json_scan(spark, folder).collect()}
    assert set(scan) == set(files)
    for p, d in docs.items():
        assert scan[p]["parsed"] == (d is not None), p
        if d is not None:
            buildings = arr(obj(d.get("siteModel")).get("buildings"))
            assert scan[p]["buildings"] == len(buildings)
            assert scan[p]["planes"] == sum(len(arr(obj(b).get("mountingPlanes"))) for b in buildings)
            assert scan[p]["site_id"] == d.get("id")

    quarantine = {r["path"]: r["reason"] for r in q.landing_quarantine(spark, folder).collect()}
    expected = {p: ("malformed" if d is None else "unsupported_version")
                for p, d in docs.items() if p not in accepted}
    assert quarantine == expected

    planes = q.landing_mounting_planes(spark, folder).groupBy("path").count().collect()
    want = {}
    for p, d in accepted.items():
        n = sum(plane_rows(pl) for b in arr(obj(d.get("siteModel")).get("buildings")) if b is not None
                for pl in arr(b.get("mountingPlanes")) if pl is not None)
        if n:
            want[p] = n
    assert {r["path"]: r["count"] for r in planes} == want

    edges = q.landing_building_edges(spark, folder).groupBy("path").count().collect()
    want_edges = {}
    for p, d in accepted.items():
        n = sum(len([e for e in arr(obj(obj(b.get("polygon")).get("exteriorRing")).get("edges")) if e is not None])
                for b in arr(obj(d.get("siteModel")).get("buildings")) if b is not None)
        if n:
            want_edges[p] = n
    assert {r["path"]: r["count"] for r in edges} == want_edges

    drift = {r["field_path"]: r["files"] for r in q.landing_schema_drift(spark, folder).collect()}
    want_drift = {}
    for d in docs.values():
        if d is not None:
            found = set()
            unknown(d, STORED_DOCUMENT, "", found)
            for f in found:
                want_drift[f] = want_drift.get(f, 0) + 1
    assert drift == want_drift

    radii = {(r["path"], r["obstruction_pos"]): r["radius"]
             for r in q.landing_obstruction_table(spark, folder).collect()}
    for (p, pos), radius in radii.items():
        o = arr(obj(accepted[p].get("siteModel")).get("obstructions"))[pos]
        assert radius == number(o.get("radius"))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_daily_log(spark, scale):
    folder = data_dir(scale)
    rows = pq.read_table(f"{folder}/site_files.parquet").to_pylist()
    table, want = {}, []
    for day in sorted({r["landed_at"].date() for r in rows}):
        today = {r["path"]: r for r in sorted(rows, key=lambda r: r["landed_at"]) if r["landed_at"].date() == day}
        counts = dict.fromkeys(("added", "replaced", "removed", "rejected"), 0)
        for path, r in today.items():
            doc = parse(r["body"])
            accepted = doc is not None and doc.get("version") in ("v1", "v2", "v3")
            counts["rejected"] += not accepted
            counts["added"] += accepted and path not in table
            counts["replaced"] += accepted and path in table
            counts["removed"] += not accepted and path in table
            table.pop(path, None)
            if accepted:
                buildings = arr(obj(doc.get("siteModel")).get("buildings"))
                table[path] = sum(len(arr(obj(b).get("mountingPlanes"))) for b in buildings)
        want.append((day, *counts.values(), len(table), sum(table.values())))
    assert sorted(map(tuple, q.daily_landing_log(spark, folder).collect())) == want
