"""Building outlines: exterior and interior ring edges and the building table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import double_of, element_count
from roofkit.plans.documents import document_key
from roofkit.plans.planes import building_rows, edge_coordinates, leaf_type


def building_polygon_edges(docs: DataFrame) -> DataFrame:
    """One row per exterior outline edge of each building.

    ``building_pos`` keeps the outlines of different buildings apart.  Ids are
    raw text: this table gets no sentinel cleaning.
    """
    key = document_key(docs)
    edges = (building_rows(docs)
             .select(key, F.col("id").alias("site_id"),
                     F.col("installationId").alias("installation_id"), "building_pos",
                     F.posexplode("b.polygon.exteriorRing.edges").alias("edge_pos", "e"))
             .where(F.col("e").isNotNull()))
    return edges.select(key, "site_id", "installation_id", "building_pos", "edge_pos",
                        F.col("e.id").alias("edge_id"), *edge_coordinates(edges, "e"))


def building_interior_edges(docs: DataFrame) -> DataFrame:
    """One row per edge of each interior ring of each building outline."""
    key = document_key(docs)
    rings = (building_rows(docs)
             .select(key, F.col("id").alias("site_id"), "building_pos",
                     F.posexplode("b.polygon.interiorRings").alias("ring_pos", "r"))
             .where(F.col("r").isNotNull()))
    return (rings.select(key, "site_id", "building_pos", "ring_pos",
                         F.col("r.windingDirection").alias("winding_direction"),
                         F.posexplode("r.edges").alias("edge_pos", "e"))
            .where(F.col("e").isNotNull())
            .select(key, "site_id", "building_pos", "ring_pos", "winding_direction", "edge_pos",
                    F.col("e.id").alias("edge_id")))


def building_entities(docs: DataFrame) -> DataFrame:
    """Building table: one row per building with flags and child counts."""
    key = document_key(docs)
    area_type = leaf_type(docs, "buildings", "totalRoofArea")
    return building_rows(docs).select(
        key, F.col("id").alias("site_id"), "building_pos",
        F.col("b.isPrimaryBuilding").try_cast("boolean").alias("is_primary_building"),
        double_of(F.col("b.totalRoofArea"), area_type).alias("total_roof_area"),
        element_count(F.col("b.mountingPlanes")).alias("planes"),
        element_count(F.col("b.polygon.exteriorRing.edges")).alias("exterior_edges"),
        element_count(F.col("b.polygon.interiorRings")).alias("interior_rings"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored documents, used by the tests.

def _with_docs(body: str) -> str:
    from roofkit.plans.documents import ACCEPTED_DOCUMENTS_SQL
    return "WITH " + ACCEPTED_DOCUMENTS_SQL + body


BUILDING_POLYGON_EDGES_SQL = _with_docs("""
SELECT source_file, id AS site_id, installationId AS installation_id, building_pos, edge_pos,
       e.id AS edge_id, e.start.x AS start_x, e.start.y AS start_y, e.start.z AS start_z,
       e."end".x AS end_x, e."end".y AS end_y, e."end".z AS end_z
FROM (SELECT source_file, id, installationId, building_pos,
             unnest(b.polygon.exteriorRing.edges) AS e,
             generate_subscripts(b.polygon.exteriorRing.edges, 1) - 1 AS edge_pos FROM bld)
WHERE e IS NOT NULL""")

BUILDING_INTERIOR_EDGES_SQL = _with_docs(""",
rings AS (SELECT * FROM (SELECT source_file, id, building_pos, unnest(b.polygon.interiorRings) AS r,
                                generate_subscripts(b.polygon.interiorRings, 1) - 1 AS ring_pos
                         FROM bld) WHERE r IS NOT NULL)
SELECT source_file, id AS site_id, building_pos, ring_pos, r.windingDirection AS winding_direction,
       edge_pos, e.id AS edge_id
FROM (SELECT *, unnest(r.edges) AS e, generate_subscripts(r.edges, 1) - 1 AS edge_pos FROM rings)
WHERE e IS NOT NULL""")

BUILDING_ENTITIES_SQL = _with_docs("""
SELECT source_file, id AS site_id, building_pos, b.isPrimaryBuilding AS is_primary_building,
       CASE WHEN isnan(b.totalRoofArea) THEN NULL ELSE b.totalRoofArea END AS total_roof_area,
       coalesce(len(b.mountingPlanes), 0)::INT AS planes,
       coalesce(len(b.polygon.exteriorRing.edges), 0)::INT AS exterior_edges,
       coalesce(len(b.polygon.interiorRings), 0)::INT AS interior_rings
FROM bld""")
