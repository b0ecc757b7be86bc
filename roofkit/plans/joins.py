"""Join forms of the flat tables, for inputs that already arrive as separate tables.

The generator forms in :mod:`roofkit.plans.planes` and
:mod:`roofkit.plans.obstructions` build the same rows without a shuffle when the
documents are nested.  When planes, ring edges and penetration edges come as
separate tables, the same results come from left equi-joins on the plane's
position key (document key, building_pos, plane_pos): a plane keeps one row when
it has no edges, and pairs are only formed within one plane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofkit.operators.shapes import union_by_name
from roofkit.plans.documents import document_key
from roofkit.plans.obstructions import (DOC_NAMES, OBSTRUCTION_COLUMNS, has_any_obstruction_edge,
                                        obstruction_edges, obstruction_rows)
from roofkit.plans.planes import (MOUNTING_PLANE_TABLE_COLUMNS, mounting_planes, penetration_edges,
                                  plane_exterior_edges, plane_interior_edges)


def ring_edges(docs: DataFrame) -> DataFrame:
    """Exterior and interior edges of every plane stacked into one table."""
    ext = plane_exterior_edges(docs).select(
        document_key(docs), "building_pos", "plane_pos", F.lit("exterior").alias("ring_kind"),
        F.lit(0).alias("ring_pos"), "edge_pos", "edge_id")
    inner = plane_interior_edges(docs).select(
        document_key(docs), "building_pos", "plane_pos", F.lit("interior").alias("ring_kind"),
        "ring_pos", "edge_pos", "edge_id", "winding_direction")
    return union_by_name([ext, inner])


def plane_ring_edges(docs: DataFrame) -> DataFrame:
    """Planes left-joined to their exterior and interior edges."""
    key = document_key(docs)
    planes = mounting_planes(docs)
    return planes.join(ring_edges(docs), [key, "building_pos", "plane_pos"], "left")


def mounting_plane_table(docs: DataFrame) -> DataFrame:
    """The mounting-plane table as two left joins on the plane's position key."""
    key = document_key(docs)
    pens = penetration_edges(docs).select(
        key, "building_pos", "plane_pos", "penetration_pos", "penetration_id", "obstruction_id",
        "pen_edge_pos", F.col("edge_id").alias("pen_edge_id"))
    rows = plane_ring_edges(docs).join(pens, [key, "building_pos", "plane_pos"], "left")
    return rows.select(*[key if c == "source_file" else c for c in MOUNTING_PLANE_TABLE_COLUMNS])


def obstruction_table(docs: DataFrame, keep_edgeless: bool = False) -> DataFrame:
    """Obstructions left-joined to their ring edges (same rule as the generator form)."""
    key = document_key(docs)
    if not keep_edgeless:
        docs = docs.where(has_any_obstruction_edge(docs))
    edges = obstruction_edges(docs).select(key, "obstruction_pos", "edge_pos", "edge_id")
    return (obstruction_rows(docs).drop("edge_count")
            .join(edges, [key, "obstruction_pos"], "left")
            .select(key, *DOC_NAMES, *OBSTRUCTION_COLUMNS, "edge_pos", "edge_id"))
