"""Repair of plane outlines that people redrew: edges in order, one direction, one gap closed.

Following the edges from point to point is a walk, which column expressions would
repeat for every edge.  So each plane's edges go to a small function, in Arrow batches.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType)

from roofkit.plans.documents import document_key
from roofkit.plans.planes import plane_rows

POINTS = [f"{end}_{axis}" for end in ("start", "end") for axis in "xyz"]
_RING = ArrayType(StructType([StructField("source_pos", IntegerType()), StructField("turned", BooleanType()),
                              *[StructField(p, DoubleType()) for p in POINTS]]))

Point = tuple[float, float, float]


def ring_of(edges: list[dict | None]) -> list[tuple[int | None, bool, Point, Point]] | None:
    """The edges as a ring of ``(position, turned, start, end)``, or None where they form none.

    All edges with two different ends must make up one ring, or one open line that a new edge
    closes.  The ring begins with the first of them, in its own direction.
    """
    drawn = []
    for position, edge in enumerate(edges):
        if edge is not None:
            ends = [tuple((edge[end] or {}).get(axis) for axis in "xyz") for end in ("start", "end")]
            if any(value is None or math.isnan(value) for end in ends for value in end):
                return None
            if ends[0] != ends[1]:
                drawn.append((position, *ends))
    at: dict[Point, list[int]] = {}
    for n, (_, start, end) in enumerate(drawn):
        at.setdefault(start, []).append(n)
        at.setdefault(end, []).append(n)
    loose = [point for point, own in at.items() if len(own) == 1]
    if len(at) < 3 or len(loose) not in (0, 2) or any(len(own) > 2 for own in at.values()):
        return None
    ring, n, point = [], 0, drawn[0][1]
    while True:
        position, start, end = drawn[n]
        turned = start != point
        point, before = (start, end) if turned else (end, start)
        ring.append((position, turned, before, point))
        if point in loose and len(ring) <= len(drawn):
            other = loose[1 - loose.index(point)]
            ring.append((None, False, point, other))
            point = other
            following = at[point][0]
        else:
            following = next(k for k in at[point] if k != n)
        if point == drawn[0][1]:
            break
        n = following
    return ring if len(ring) == len(drawn) + len(loose) // 2 else None


@F.arrow_udf(_RING)
def _rings(outlines: pa.Array) -> pa.Array:
    rows = [ring_of(outline or []) for outline in outlines.to_pylist()]
    return pa.array([ring and [dict(zip(_RING.elementType.names, (position, turned, *start, *end)))
                               for position, turned, start, end in ring] for ring in rows], to_arrow_type(_RING))


def outlines(docs: DataFrame) -> DataFrame:
    """One row per plane with its ``ring`` of repaired edges, null where it can't be repaired."""
    return plane_rows(docs).select(document_key(docs), "building_pos", "plane_pos",
                                   _rings("p.polygon.exteriorRing.edges").alias("ring"))


def repaired_edges(planes: DataFrame) -> DataFrame:
    """One row per edge of each repaired ring of :func:`outlines`."""
    keys = [c for c in planes.columns if c != "ring"]
    return planes.select(*keys, F.posexplode("ring").alias("edge_pos", "e")).select(*keys, "edge_pos", "e.*")


def beyond_repair(planes: DataFrame) -> DataFrame:
    """Keys of the planes of :func:`outlines` whose outline forms no ring."""
    return planes.where("ring IS NULL").drop("ring")
