"""Mounting planes and their rings: the project's main flat tables.

Every table here is produced by generators (``posexplode`` / ``explode``) over
the rows of a document frame (see :mod:`roofkit.plans.documents`), so once the
documents are read no further shuffle happens: a plane's edges never leave the
task that read the plane, nothing crosses documents, and planes that share an
id keep only their own edges.

The mounting-plane table pairs each ring slot of a plane (its exterior edges,
then the edges of each interior ring) with each penetration slot (the ring
edges of all its penetrations); a side without slots contributes one all-null
slot, so a plane yields ``max(1, E + I) * max(1, P)`` rows.  Statistics over
that table use the per-plane weight instead of the rows themselves
(:func:`plane_weights`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roofkit.functions.clean import (AZIMUTH_RANGE, PITCH_RANGE, clamp, double_of,
                                     nullify_sentinels, to_double)
from roofkit.plans.documents import ACCEPTED_DOCUMENTS_SQL, DOCUMENT_COLUMNS, document_key

DOC_FIELDS = [src for src, _ in DOCUMENT_COLUMNS]


def leaf_type(docs: DataFrame, *path: str) -> str:
    """Simple type name of a leaf of the document tree, e.g. ``double``."""
    dt: T.DataType = docs.schema["siteModel"].dataType
    for name in path:
        while isinstance(dt, T.ArrayType):
            dt = dt.elementType
        dt = dt[name].dataType
    return dt.simpleString()


def document_planes() -> Column:
    """All non-null planes of a document as one array; null when it has no buildings."""
    return F.filter(F.flatten(F.filter(F.transform(
        F.col("siteModel.buildings"), lambda b: b["mountingPlanes"]), lambda a: a.isNotNull())),
        lambda p: p.isNotNull())


def building_rows(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null building: key, raw document fields, ``carry``, building_pos, b."""
    key = document_key(docs)
    return (docs.select(key, *DOC_FIELDS, *carry,
                        F.posexplode("siteModel.buildings").alias("building_pos", "b"))
            .where(F.col("b").isNotNull()))


def plane_rows(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null mounting plane, with building fields and the plane ``p``.

    ``carry`` names further columns of ``docs`` to repeat on every row.
    """
    key = document_key(docs)
    area_type = leaf_type(docs, "buildings", "totalRoofArea")
    return (building_rows(docs, carry)
            .select(key, *DOC_FIELDS, *carry, "building_pos",
                    F.col("b.isPrimaryBuilding").try_cast("boolean").alias("is_primary_building"),
                    double_of(F.col("b.totalRoofArea"), area_type).alias("total_roof_area"),
                    F.posexplode("b.mountingPlanes").alias("plane_pos", "p"))
            .where(F.col("p").isNotNull()))


def cleaned_document_columns() -> list[Column]:
    """Document fields with sentinel text turned into null, under flat names."""
    return [nullify_sentinels(F.col(src)).alias(dst) for src, dst in DOCUMENT_COLUMNS]


# ---------------------------------------------------------------- slot arrays

def _non_null(arr: Column, make) -> Column:
    """Map non-null elements (with their index) through ``make``; drop nulls."""
    mapped = F.transform(arr, lambda e, i: F.when(e.isNotNull(), make(e, i)))
    return F.filter(mapped, lambda s: s.isNotNull())


def ring_slots(p: Column) -> Column:
    """Exterior edges then each interior ring's edges, as slot structs."""
    exterior = _non_null(p["polygon"]["exteriorRing"]["edges"], lambda e, i: F.struct(
        F.lit("exterior").alias("ring_kind"), F.lit(0).alias("ring_pos"), i.alias("edge_pos"),
        e["id"].alias("edge_id"), F.lit(None).cast("string").alias("winding_direction")))
    interior = F.flatten(_non_null(p["polygon"]["interiorRings"], lambda r, j: _non_null(
        r["edges"], lambda e, i: F.struct(
            F.lit("interior").alias("ring_kind"), j.alias("ring_pos"), i.alias("edge_pos"),
            e["id"].alias("edge_id"), r["windingDirection"].alias("winding_direction")))))
    return F.concat(F.coalesce(exterior, F.array_compact(F.array(F.lit(None).cast(
        "struct<ring_kind:string,ring_pos:int,edge_pos:int,edge_id:string,winding_direction:string>")))),
        F.coalesce(interior, F.array_compact(F.array(F.lit(None).cast(
            "struct<ring_kind:string,ring_pos:int,edge_pos:int,edge_id:string,winding_direction:string>")))))


_PEN_SLOT = ("struct<penetration_pos:int,penetration_id:string,obstruction_id:string,"
             "pen_edge_pos:int,pen_edge_id:string>")


def penetration_slots(p: Column) -> Column:
    """Ring edges of all penetrations in order, as slot structs."""
    slots = F.flatten(_non_null(p["penetrations"], lambda pe, k: _non_null(
        pe["ring"]["edges"], lambda e, i: F.struct(
            k.alias("penetration_pos"), pe["id"].alias("penetration_id"),
            pe["obstructionId"].alias("obstruction_id"), i.alias("pen_edge_pos"),
            e["id"].alias("pen_edge_id")))))
    return F.coalesce(slots, F.array_compact(F.array(F.lit(None).cast(_PEN_SLOT))))


def _sum_over(arr: Column, value) -> Column:
    """Sum of ``value(element)`` over the non-null elements of an array; 0 if null."""
    total = F.aggregate(arr, F.lit(0), lambda acc, e: acc + F.when(e.isNotNull(), value(e))
                        .otherwise(F.lit(0)))
    return F.coalesce(total, F.lit(0))


def _count_non_null(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, lambda e: e.isNotNull())))


def exterior_edge_count(p: Column) -> Column:
    return _count_non_null(p["polygon"]["exteriorRing"]["edges"])


def interior_edge_count(p: Column) -> Column:
    return _sum_over(p["polygon"]["interiorRings"], lambda r: _count_non_null(r["edges"]))


def penetration_edge_count(p: Column) -> Column:
    return _sum_over(p["penetrations"], lambda pe: _count_non_null(pe["ring"]["edges"]))


def table_rows(p: Column) -> Column:
    """Rows a plane yields in the mounting-plane table: max(1, E+I) * max(1, P)."""
    ring = exterior_edge_count(p) + interior_edge_count(p)
    return (F.greatest(F.lit(1), ring).cast("long")
            * F.greatest(F.lit(1), penetration_edge_count(p)).cast("long"))


# ------------------------------------------------------------------- tables

def plane_columns(docs: DataFrame) -> list[Column]:
    area_type = leaf_type(docs, "buildings", "mountingPlanes", "area")
    return [nullify_sentinels(F.col("p.id")).alias("plane_id"),
            double_of(F.col("p.area"), area_type).alias("area"),
            nullify_sentinels(F.col("p.pitchAngle")).alias("pitch_angle"),
            nullify_sentinels(F.col("p.azimuthAngle")).alias("azimuth_angle"),
            nullify_sentinels(F.col("p.roofMaterialType")).alias("roof_material_type")]


def mounting_planes(docs: DataFrame) -> DataFrame:
    """One row per mounting plane with document and building fields, text cleaned."""
    key = document_key(docs)
    return plane_rows(docs).select(
        key, *cleaned_document_columns(), "is_primary_building", "total_roof_area",
        "building_pos", "plane_pos", *plane_columns(docs))


def _planes_with_plane(docs: DataFrame) -> DataFrame:
    key = document_key(docs)
    return plane_rows(docs).select(
        key, *cleaned_document_columns(), "is_primary_building", "total_roof_area",
        "building_pos", "plane_pos", *plane_columns(docs), "p")


TABLE_SLOT_COLUMNS = ["ring_kind", "ring_pos", "edge_pos", "edge_id", "winding_direction",
                      "penetration_pos", "penetration_id", "obstruction_id", "pen_edge_pos",
                      "pen_edge_id"]


def _pair_slots(planes: DataFrame, key: str) -> DataFrame:
    """Pair each plane's ring slots with its penetration slots (column ``p`` consumed).

    ``explode_outer`` over an empty slot array gives the single all-null slot.
    """
    base = [c for c in planes.columns if c != "p"]
    return (planes
            .select(*base, F.explode_outer(ring_slots(F.col("p"))).alias("rs"),
                    penetration_slots(F.col("p")).alias("pen"))
            .select(*base, "rs", F.explode_outer("pen").alias("ps"))
            .select(key, *[c for c in base if c != key],
                    *[F.col(f"rs.{c}").alias(c) for c in TABLE_SLOT_COLUMNS[:5]],
                    *[F.col(f"ps.{c}").alias(c) for c in TABLE_SLOT_COLUMNS[5:]]))


def mounting_plane_rows(docs: DataFrame) -> DataFrame:
    """Every column of the mounting-plane table (ring slot x penetration slot)."""
    return _pair_slots(_planes_with_plane(docs), document_key(docs))


MOUNTING_PLANE_TABLE_COLUMNS = [
    "source_file", "site_id", "building_pos", "plane_pos", "plane_id", "is_primary_building",
    "total_roof_area", "roof_material_type", "area", "pitch_angle", "azimuth_angle",
    *TABLE_SLOT_COLUMNS]

TABLE_KEY = ["building_pos", "plane_pos", "ring_kind", "ring_pos", "edge_pos",
             "penetration_pos", "pen_edge_pos"]


def mounting_plane_table(docs: DataFrame) -> DataFrame:
    """The mounting-plane table: plane, building and document fields per slot pair."""
    return mounting_plane_rows(docs).select(*MOUNTING_PLANE_TABLE_COLUMNS)


def plane_weights(docs: DataFrame) -> DataFrame:
    """One row per plane with ``w``, its row count in the mounting-plane table."""
    planes = _planes_with_plane(docs)
    return planes.select(*[c for c in planes.columns if c != "p"],
                         table_rows(F.col("p")).alias("w"))


def plane_edge_counts(docs: DataFrame) -> DataFrame:
    """Per plane: exterior, interior and penetration edge counts and table rows."""
    key = document_key(docs)
    p = F.col("p")
    return plane_rows(docs).select(
        key, "building_pos", "plane_pos", nullify_sentinels(F.col("p.id")).alias("plane_id"),
        exterior_edge_count(p).alias("exterior_edges"),
        interior_edge_count(p).alias("interior_edges"),
        penetration_edge_count(p).alias("penetration_edges"),
        table_rows(p).alias("table_rows"))


def edge_coordinates(edges: DataFrame, edge: str) -> list[Column]:
    """End-point coordinates of the edge struct column ``edge`` as doubles.

    Null where a point is null; text coordinates (landed JSON) are parsed.
    """
    point = edges.schema[edge].dataType
    if "start" not in point.fieldNames():
        raise ValueError("edge end points were not read; read the documents with geometry")
    coord_type = point["start"].dataType["x"].dataType.simpleString()
    return [double_of(F.col(f"{edge}.{end}.{axis}"), coord_type).alias(f"{end}_{axis}")
            for end in ("start", "end") for axis in ("x", "y", "z")]


def plane_exterior_edges(docs: DataFrame) -> DataFrame:
    """One row per edge of each plane's outline."""
    key = document_key(docs)
    edges = (plane_rows(docs)
             .select(key, nullify_sentinels(F.col("id")).alias("site_id"), "building_pos",
                     "plane_pos", nullify_sentinels(F.col("p.id")).alias("plane_id"),
                     F.posexplode("p.polygon.exteriorRing.edges").alias("edge_pos", "e"))
             .where(F.col("e").isNotNull()))
    return edges.select(key, "site_id", "building_pos", "plane_pos", "plane_id", "edge_pos",
                        F.col("e.id").alias("edge_id"), *edge_coordinates(edges, "e"))


def plane_interior_edges(docs: DataFrame) -> DataFrame:
    """One row per edge of each hole in a plane, with the hole's winding direction."""
    key = document_key(docs)
    rings = (plane_rows(docs)
             .select(key, nullify_sentinels(F.col("id")).alias("site_id"), "building_pos",
                     "plane_pos", nullify_sentinels(F.col("p.id")).alias("plane_id"),
                     F.posexplode("p.polygon.interiorRings").alias("ring_pos", "r"))
             .where(F.col("r").isNotNull()))
    return (rings.select(key, "site_id", "building_pos", "plane_pos", "plane_id", "ring_pos",
                         F.col("r.windingDirection").alias("winding_direction"),
                         F.posexplode("r.edges").alias("edge_pos", "e"))
            .where(F.col("e").isNotNull())
            .select(key, "site_id", "building_pos", "plane_pos", "plane_id", "ring_pos",
                    "winding_direction", "edge_pos", F.col("e.id").alias("edge_id")))


def penetration_rows(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null penetration of each plane (raw ids), with the columns ``carry`` of ``docs``."""
    key = document_key(docs)
    return (plane_rows(docs, carry)
            .select(key, "id", *carry, "building_pos", "plane_pos", F.col("p.id").alias("plane_raw_id"),
                    F.posexplode("p.penetrations").alias("penetration_pos", "pe"))
            .where(F.col("pe").isNotNull()))


def penetration_edges(docs: DataFrame) -> DataFrame:
    """One row per ring edge of each penetration, with plane, penetration and obstruction ids."""
    key = document_key(docs)
    return (penetration_rows(docs)
            .select(key, nullify_sentinels(F.col("id")).alias("site_id"), "building_pos",
                    "plane_pos", nullify_sentinels(F.col("plane_raw_id")).alias("plane_id"),
                    "penetration_pos", F.col("pe.id").alias("penetration_id"),
                    F.col("pe.obstructionId").alias("obstruction_id"),
                    F.posexplode("pe.ring.edges").alias("pen_edge_pos", "e"))
            .where(F.col("e").isNotNull())
            .select(key, "site_id", "building_pos", "plane_pos", "plane_id", "penetration_pos",
                    "penetration_id", "obstruction_id", "pen_edge_pos",
                    F.col("e.id").alias("edge_id")))


def corrected_angle(pitch: Column, azimuth: Column) -> tuple[Column, Column]:
    """Angles parsed from text and saturated into the recommended solar ranges."""
    return clamp(to_double(pitch), *PITCH_RANGE), clamp(to_double(azimuth), *AZIMUTH_RANGE)


def correct_angles(docs: DataFrame) -> DataFrame:
    """The mounting-plane table's key with pitch and azimuth corrected.

    Angles are corrected once per plane, before the plane's slots are paired;
    the mounting-plane table itself keeps the raw angle text.
    """
    key = document_key(docs)
    planes = _planes_with_plane(docs)
    pitch, azimuth = corrected_angle(F.col("pitch_angle"), F.col("azimuth_angle"))
    planes = planes.select(key, "building_pos", "plane_pos", pitch.alias("pitch_angle"),
                           azimuth.alias("azimuth_angle"), "p")
    rows = _pair_slots(planes, key)
    return rows.select(key, "building_pos", "plane_pos", "ring_kind", "ring_pos", "edge_pos",
                       "penetration_pos", "pen_edge_pos", "pitch_angle", "azimuth_angle")


def _clean_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('', 'None', 'none') THEN NULL ELSE {expr} END"


def _number_sql(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({trimmed}, "
            f"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({trimmed} AS DOUBLE) END")


# Reference SQL (DuckDB): one row per plane, text cleaned.
MOUNTING_PLANES_SQL = "WITH " + ACCEPTED_DOCUMENTS_SQL + f"""
SELECT source_file, {_clean_sql('id')} AS site_id, {_clean_sql('installationId')} AS installation_id,
       {_clean_sql('dateCreated')} AS date_created, {_clean_sql('version')} AS version,
       {_clean_sql('externalSiteModelSourceId')} AS external_source_id,
       is_primary_building,
       CASE WHEN isnan(total_roof_area) THEN NULL ELSE total_roof_area END AS total_roof_area,
       building_pos, plane_pos, {_clean_sql('p.id')} AS plane_id,
       CASE WHEN isnan(p.area) THEN NULL ELSE p.area END AS area,
       {_clean_sql('p.pitchAngle')} AS pitch_angle, {_clean_sql('p.azimuthAngle')} AS azimuth_angle,
       {_clean_sql('p.roofMaterialType')} AS roof_material_type
FROM pln
"""

_SLOTS_SQL = """
ext AS (
  SELECT * FROM (SELECT source_file, building_pos, plane_pos, 'exterior' AS ring_kind, 0 AS ring_pos,
                        unnest(p.polygon.exteriorRing.edges) AS e,
                        generate_subscripts(p.polygon.exteriorRing.edges, 1) - 1 AS edge_pos,
                        NULL::VARCHAR AS winding_direction FROM pln) WHERE e IS NOT NULL),
irings AS (
  SELECT * FROM (SELECT source_file, building_pos, plane_pos, unnest(p.polygon.interiorRings) AS r,
                        generate_subscripts(p.polygon.interiorRings, 1) - 1 AS ring_pos FROM pln)
  WHERE r IS NOT NULL),
intr AS (
  SELECT * FROM (SELECT source_file, building_pos, plane_pos, 'interior' AS ring_kind, ring_pos,
                        unnest(r.edges) AS e, generate_subscripts(r.edges, 1) - 1 AS edge_pos,
                        r.windingDirection AS winding_direction FROM irings) WHERE e IS NOT NULL),
ring_slots AS (
  SELECT source_file, building_pos, plane_pos, ring_kind, ring_pos, edge_pos, e.id AS edge_id,
         winding_direction FROM ext
  UNION ALL
  SELECT source_file, building_pos, plane_pos, ring_kind, ring_pos, edge_pos, e.id AS edge_id,
         winding_direction FROM intr),
pens AS (
  SELECT * FROM (SELECT source_file, building_pos, plane_pos, unnest(p.penetrations) AS pe,
                        generate_subscripts(p.penetrations, 1) - 1 AS penetration_pos FROM pln)
  WHERE pe IS NOT NULL),
pen_slots AS (
  SELECT source_file, building_pos, plane_pos, penetration_pos, pe.id AS penetration_id,
         pe.obstructionId AS obstruction_id, pen_edge_pos, e.id AS pen_edge_id
  FROM (SELECT *, unnest(pe.ring.edges) AS e, generate_subscripts(pe.ring.edges, 1) - 1 AS pen_edge_pos
        FROM pens) WHERE e IS NOT NULL),
mpt AS (
  SELECT pln.source_file, {site_id} AS site_id, pln.building_pos, pln.plane_pos,
         {plane_id} AS plane_id, is_primary_building,
         CASE WHEN isnan(total_roof_area) THEN NULL ELSE total_roof_area END AS total_roof_area,
         {material} AS roof_material_type,
         CASE WHEN isnan(p.area) THEN NULL ELSE p.area END AS area,
         {pitch} AS pitch_angle, {azimuth} AS azimuth_angle,
         rs.ring_kind, rs.ring_pos, rs.edge_pos, rs.edge_id, rs.winding_direction,
         ps.penetration_pos, ps.penetration_id, ps.obstruction_id, ps.pen_edge_pos, ps.pen_edge_id
  FROM pln
  LEFT JOIN ring_slots rs USING (source_file, building_pos, plane_pos)
  LEFT JOIN pen_slots ps USING (source_file, building_pos, plane_pos))
""".format(site_id=_clean_sql("id"), plane_id=_clean_sql("p.id"),
           material=_clean_sql("p.roofMaterialType"), pitch=_clean_sql("p.pitchAngle"),
           azimuth=_clean_sql("p.azimuthAngle"))

_DOCS_SQL = ACCEPTED_DOCUMENTS_SQL

# Reference SQL (DuckDB): the mounting-plane table as joins of slot tables.
MOUNTING_PLANE_TABLE_SQL = "WITH " + _DOCS_SQL + "," + _SLOTS_SQL + "SELECT * FROM mpt"

# Reference SQL (DuckDB): corrected angles per mounting-plane table row.
CORRECT_ANGLES_SQL = "WITH " + _DOCS_SQL + "," + _SLOTS_SQL + f"""
SELECT source_file, building_pos, plane_pos, ring_kind, ring_pos, edge_pos, penetration_pos,
       pen_edge_pos,
       CASE WHEN {_number_sql('pitch_angle')} > 45 THEN 45.0
            WHEN {_number_sql('pitch_angle')} < 30 THEN 30.0
            ELSE {_number_sql('pitch_angle')} END AS pitch_angle,
       CASE WHEN {_number_sql('azimuth_angle')} > 270 THEN 270.0
            WHEN {_number_sql('azimuth_angle')} < 90 THEN 90.0
            ELSE {_number_sql('azimuth_angle')} END AS azimuth_angle
FROM mpt
"""

# Reference SQL (DuckDB): per-plane edge counts and table rows.
PLANE_EDGE_COUNTS_SQL = "WITH " + _DOCS_SQL + "," + _SLOTS_SQL + f"""
SELECT pln.source_file, pln.building_pos, pln.plane_pos, {_clean_sql('p.id')} AS plane_id,
       (SELECT count(*) FROM ext WHERE ext.source_file = pln.source_file
          AND ext.building_pos = pln.building_pos AND ext.plane_pos = pln.plane_pos)::INT AS exterior_edges,
       (SELECT count(*) FROM intr WHERE intr.source_file = pln.source_file
          AND intr.building_pos = pln.building_pos AND intr.plane_pos = pln.plane_pos)::INT AS interior_edges,
       (SELECT count(*) FROM pen_slots s WHERE s.source_file = pln.source_file
          AND s.building_pos = pln.building_pos AND s.plane_pos = pln.plane_pos)::INT AS penetration_edges,
       (SELECT count(*) FROM mpt WHERE mpt.source_file = pln.source_file
          AND mpt.building_pos = pln.building_pos AND mpt.plane_pos = pln.plane_pos)::BIGINT AS table_rows
FROM pln
"""

# Reference SQL (DuckDB): edges of each plane outline.
PLANE_EXTERIOR_EDGES_SQL = "WITH " + _DOCS_SQL + "," + _SLOTS_SQL + f"""
SELECT ext.source_file, {_clean_sql('pln.id')} AS site_id, ext.building_pos, ext.plane_pos,
       {_clean_sql('pln.p.id')} AS plane_id, edge_pos, e.id AS edge_id,
       e.start.x AS start_x, e.start.y AS start_y, e.start.z AS start_z,
       e."end".x AS end_x, e."end".y AS end_y, e."end".z AS end_z
FROM ext JOIN pln USING (source_file, building_pos, plane_pos)
"""

# Reference SQL (DuckDB): edges of each penetration ring.
PENETRATION_EDGES_SQL = "WITH " + _DOCS_SQL + "," + _SLOTS_SQL + f"""
SELECT s.source_file, {_clean_sql('pln.id')} AS site_id, s.building_pos, s.plane_pos,
       {_clean_sql('pln.p.id')} AS plane_id, penetration_pos, penetration_id, obstruction_id,
       pen_edge_pos, pen_edge_id AS edge_id
FROM pen_slots s JOIN pln USING (source_file, building_pos, plane_pos)
"""

# Reference SQL (DuckDB): edges of each hole in a plane.
PLANE_INTERIOR_EDGES_SQL = "WITH " + _DOCS_SQL + "," + _SLOTS_SQL + f"""
SELECT intr.source_file, {_clean_sql('pln.id')} AS site_id, intr.building_pos, intr.plane_pos,
       {_clean_sql('pln.p.id')} AS plane_id, ring_pos, winding_direction, edge_pos, e.id AS edge_id
FROM intr JOIN pln USING (source_file, building_pos, plane_pos)
"""
