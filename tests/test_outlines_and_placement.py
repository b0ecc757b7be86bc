"""Outline repair and obstructions on planes against plain versions over the same documents."""

import itertools
import math
import random

import pyarrow.parquet as pq

from roofkit import queries as q
from roofkit.plans.outlines import ring_of

from conftest import data_dir


def edge(start, end):
    return {"start": dict(zip("xyz", start)), "end": dict(zip("xyz", end))}


CORNERS = [(0.0, 0.0, 1.0), (4.0, 0.0, 1.0), (4.0, 3.0, 2.0), (0.0, 3.0, 2.0)]
SQUARE = [edge(a, b) for a, b in zip(CORNERS, CORNERS[1:] + CORNERS[:1])]


def test_ring_from_edges_in_any_order_and_direction():
    for order in itertools.permutations(range(4)):
        for turned in itertools.product([False, True], repeat=4):
            edges = [edge(CORNERS[(i + 1) % 4], CORNERS[i]) if t else SQUARE[i] for i, t in zip(order, turned)]
            ring = ring_of(edges)
            assert ring[0][:2] == (0, False) and sorted(r[0] for r in ring) == [0, 1, 2, 3]
            assert all(a[3] == b[2] for a, b in zip(ring, ring[1:] + ring[:1]))
            assert all((e["start"] != dict(zip("xyz", r[2]))) == r[1] for r in ring for e in [edges[r[0]]])


def test_a_single_gap_is_closed():
    for missing in range(4):
        ring = ring_of(SQUARE[:missing] + [None] + SQUARE[missing + 1:])
        assert len(ring) == 4 and [r[0] for r in ring].count(None) == 1
        assert all(a[3] == b[2] for a, b in zip(ring, ring[1:] + ring[:1]))
        again = ring_of([edge(r[2], r[3]) for r in ring])
        assert [r[2:] for r in again] == [r[2:] for r in ring] and not any(r[1] for r in again)


def test_outlines_beyond_repair():
    no_height = edge(CORNERS[0], (1.0, 1.0, None))
    two_rings = SQUARE + [edge(*[(x + 9, y, z) for x, y, z in pair]) for pair in zip(CORNERS[:3], CORNERS[1:3] + CORNERS[:1])]
    for edges in ([], [None], SQUARE[:1], SQUARE + [no_height], SQUARE + [edge(CORNERS[0], CORNERS[2])], two_rings,
                  [SQUARE[0], SQUARE[2]], [SQUARE[0], SQUARE[0]], SQUARE + [{"start": None, "end": None}],
                  SQUARE + [edge((math.nan, 0.0, 0.0), CORNERS[0])], [edge(CORNERS[0], CORNERS[0])] * 4):
        assert ring_of(edges) is None
    assert len(ring_of(SQUARE + [edge(CORNERS[1], CORNERS[1])])) == 4


def documents(folder, table):
    rows = {r["source_file"]: r for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()}
    return {key: r["siteModel"] for key, r in rows.items() if r["version"] in ("v1", "v2", "v3")}


def planes_of(model):
    for i, building in enumerate(model["buildings"] or []):
        for k, plane in enumerate((building or {}).get("mountingPlanes") or []):
            if plane is not None:
                yield i, k, plane


def test_every_edited_plane_is_repaired_or_listed(spark):
    folder = data_dir("sf0.01")
    rings = {}
    for r in q.repair_plane_outlines(spark, folder).orderBy("edge_pos").collect():
        rings.setdefault(tuple(r)[:3], []).append(r)
    for key, model in documents(folder, "site_edits").items():
        for i, k, plane in planes_of(model):
            edges = ((plane["polygon"] or {}).get("exteriorRing") or {}).get("edges")
            want, got = ring_of(edges or []), rings.pop((key, i, k), None)
            assert (want is None) == (got is None)
            if got:
                assert [r.edge_pos for r in got] == list(range(len(got)))
                assert [(r.source_pos, r.turned, tuple(r)[6:9], tuple(r)[9:12]) for r in got] == want
    assert not rings


def is_inside(ring, x, y):
    crossings = 0
    for e in (ring or {}).get("edges") or []:
        ends = [((e or {}).get(end) or {}).get(axis) for end in ("start", "end") for axis in "xy"]
        if any(v is None or math.isnan(v) for v in ends):
            continue
        x1, y1, x2, y2 = ends
        if (y1 > y) != (y2 > y):
            crossings += x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x
    return crossings % 2 == 1


def test_obstructions_stand_on_the_planes_around_them(spark):
    folder, want = data_dir("sf0.1"), set()
    for key, model in documents(folder, "site_models").items():
        for n, o in enumerate(model["obstructions"] or []):
            if o is None:
                continue
            x, y = [(o["center"] or {}).get(axis) for axis in "xy"]
            found = set()
            if None not in (x, y) and not math.isnan(x + y):
                for i, k, plane in planes_of(model):
                    polygon = plane["polygon"] or {}
                    if is_inside(polygon.get("exteriorRing"), x, y) and not any(
                            is_inside(r, x, y) for r in polygon.get("interiorRings") or []):
                        refs = [(p or {}).get("obstructionId") for p in plane["penetrations"] or []]
                        found.add((key, n, i, k, o["id"] is not None and o["id"] in refs))
            want |= found or {(key, n, None, None, None)}
    got = [tuple(r) for r in q.obstructions_on_planes(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[2] is not None for r in got)
