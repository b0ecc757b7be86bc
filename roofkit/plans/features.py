"""Checks and features of single planes and buildings, computed within each document row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import double_of, nan_to_null, non_null_count, nullify_sentinels
from roofkit.plans.documents import ACCEPTED_DOCUMENTS_SQL, document_key
from roofkit.plans.planes import building_rows, corrected_angle, exterior_edge_count, leaf_type, plane_rows

AXES = ("x", "y", "z")


def building_area_check(docs: DataFrame) -> DataFrame:
    """Per building: the area of all its planes, and whether it exceeds the stated roof area."""
    total_type = leaf_type(docs, "buildings", "totalRoofArea")
    area_type = leaf_type(docs, "buildings", "mountingPlanes", "area")
    areas = F.aggregate("b.mountingPlanes", F.lit(0.0),
                        lambda acc, p: acc + F.coalesce(double_of(p["area"], area_type), F.lit(0.0)))
    return (building_rows(docs)
            .select(document_key(docs), F.col("id").alias("site_id"), "building_pos",
                    double_of("b.totalRoofArea", total_type).alias("total_roof_area"),
                    F.coalesce(areas, F.lit(0.0)).alias("plane_area"))
            .withColumn("exceeds", F.coalesce(F.col("plane_area") > F.col("total_roof_area"), F.lit(False))))


def outline_checks(docs: DataFrame, source: str) -> DataFrame:
    """Per plane: whether its outline closes and how long it is, null where a point is not known.

    An outline closes when each edge ends exactly where the next one starts, and the
    last where the first one starts.  Lengths are added in ascending order, so the sum
    does not depend on the edge that the list begins with.
    """
    def known(e: Column) -> Column:
        present = F.lit(True)
        for end in ("start", "end"):
            for axis in AXES:
                present = present & nan_to_null(e[end][axis]).isNotNull()
        return present

    def length(e: Column) -> Column:
        return F.sqrt(sum(((e["end"][a] - e["start"][a]) * (e["end"][a] - e["start"][a]) for a in AXES), F.lit(0.0)))

    def meets_next(e: Column, i: Column) -> Column:
        following = F.get("outline", (i + 1) % F.col("edges"))["start"]
        return (e["end"]["x"] == following["x"]) & (e["end"]["y"] == following["y"]) & (
            e["end"]["z"] == following["z"])

    key = document_key(docs)
    keys = [key, "building_pos", "plane_pos", "plane_id"]
    measurable = (F.col("edges") > 0) & F.forall("outline", known)
    return (plane_rows(docs)
            .select(key, "building_pos", "plane_pos", nullify_sentinels("p.id").alias("plane_id"),
                    F.filter("p.polygon.exteriorRing.edges", lambda e: e.isNotNull()).alias("outline"))
            .withColumn("edges", non_null_count("outline"))
            .select(F.lit(source).alias("source"), *keys, "edges",
                    F.when(measurable, F.forall(F.transform("outline", meets_next), lambda met: met)).alias("closed"),
                    F.when(measurable, F.aggregate(F.array_sort(F.transform("outline", length)), F.lit(0.0),
                                                   lambda acc, x: acc + x)).alias("outline_length")))


def plane_features(docs: DataFrame) -> DataFrame:
    """One row of model features per plane: angles, share of the roof, edges, and obstructions it refers to.

    A plane's penetrations are matched with the obstructions of the same document inside the row.
    """
    key = document_key(docs)
    radius_type = leaf_type(docs, "obstructions", "radius")
    area_type = leaf_type(docs, "buildings", "mountingPlanes", "area")
    radii = F.transform("siteModel.obstructions", lambda o: F.struct(
        o["id"].alias("id"), double_of(o["radius"], radius_type).alias("radius")))
    pitch, azimuth = corrected_angle(nullify_sentinels("p.pitchAngle"), nullify_sentinels("p.azimuthAngle"))
    referred = F.filter("radii", lambda o: F.array_contains("refs", o["id"]))
    return (plane_rows(docs.withColumn("radii", radii), carry=("radii",))
            .select(key, "building_pos", "plane_pos",
                    nullify_sentinels("p.roofMaterialType").alias("roof_material_type"),
                    double_of("p.area", area_type).alias("area"), "total_roof_area",
                    pitch.alias("pitch_angle"), azimuth.alias("azimuth_angle"),
                    exterior_edge_count(F.col("p")).alias("exterior_edges"),
                    non_null_count("p.penetrations").alias("penetrations"),
                    F.array_compact("p.penetrations.obstructionId").alias("refs"), "radii")
            .withColumn("max_radius", F.array_max(F.transform(referred, lambda o: o["radius"])))
            .select(key, "building_pos", "plane_pos", "roof_material_type", "area",
                    F.try_divide("area", "total_roof_area").alias("area_share"), "pitch_angle", "azimuth_angle",
                    "exterior_edges", "penetrations", "max_radius",
                    F.coalesce(F.col("max_radius") > 0, F.lit(False)).alias("has_obstruction")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored documents, used by the tests.

BUILDING_AREA_CHECK_SQL = "WITH " + ACCEPTED_DOCUMENTS_SQL + """,
areas AS (
  SELECT source_file, building_pos, sum(p.area) FILTER (WHERE NOT isnan(p.area)) AS area
  FROM pln GROUP BY ALL)
SELECT source_file, id AS site_id, building_pos,
       CASE WHEN NOT isnan(b.totalRoofArea) THEN b.totalRoofArea END AS total_roof_area,
       coalesce(area, 0) AS plane_area,
       coalesce(NOT isnan(b.totalRoofArea) AND coalesce(area, 0) > b.totalRoofArea, false) AS exceeds
FROM bld LEFT JOIN areas USING (source_file, building_pos)"""


def _outline_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source, pln.source_file, pln.building_pos, pln.plane_pos,
       CASE WHEN p.id NOT IN ('', 'None', 'none') THEN p.id END AS plane_id, coalesce(n, 0)::INT AS edges,
       CASE WHEN known THEN closed END AS closed, CASE WHEN known THEN outline_length END AS outline_length
FROM pln LEFT JOIN (
  SELECT source_file, building_pos, plane_pos, count(*) AS n, bool_and(known) AS known,
         bool_and(ex = nx AND ey = ny AND ez = nz) AS closed,
         sum(sqrt((ex - sx) ** 2 + (ey - sy) ** 2 + (ez - sz) ** 2)) AS outline_length
  FROM (SELECT *, coalesce(NOT isnan(sx + sy + sz + ex + ey + ez), false) AS known,
               coalesce(lead(sx) OVER w, first_value(sx) OVER w) AS nx,
               coalesce(lead(sy) OVER w, first_value(sy) OVER w) AS ny,
               coalesce(lead(sz) OVER w, first_value(sz) OVER w) AS nz
        FROM (SELECT source_file, building_pos, plane_pos, pos, e.start.x AS sx, e.start.y AS sy, e.start.z AS sz,
                     e."end".x AS ex, e."end".y AS ey, e."end".z AS ez
              FROM (SELECT source_file, building_pos, plane_pos, unnest(p.polygon.exteriorRing.edges) AS e,
                           generate_subscripts(p.polygon.exteriorRing.edges, 1) AS pos FROM pln)
              WHERE e IS NOT NULL)
        WINDOW w AS (PARTITION BY source_file, building_pos, plane_pos ORDER BY pos))
  GROUP BY ALL) USING (source_file, building_pos, plane_pos)"""


OUTLINE_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH {ACCEPTED_DOCUMENTS_SQL.replace('site_models', table)} {_outline_sql(table)})"
    for table in ("site_models", "site_edits"))

PLANE_FEATURES_SQL = "WITH " + ACCEPTED_DOCUMENTS_SQL + """,
pens AS (SELECT source_file, building_pos, plane_pos, pe FROM (
           SELECT source_file, building_pos, plane_pos, unnest(p.penetrations) AS pe FROM pln) WHERE pe IS NOT NULL),
obs AS (SELECT source_file, o.id AS id, CASE WHEN NOT isnan(o.radius) THEN o.radius END AS radius FROM (
          SELECT source_file, unnest(siteModel.obstructions) AS o FROM docs)),
found AS (
  SELECT pens.source_file, building_pos, plane_pos, max(radius) AS max_radius
  FROM pens LEFT JOIN obs ON obs.source_file = pens.source_file AND obs.id = pe.obstructionId GROUP BY ALL),
angles AS (
  SELECT *, TRY_CAST(trim(p.pitchAngle) AS DOUBLE) AS pitch, TRY_CAST(trim(p.azimuthAngle) AS DOUBLE) AS azimuth,
         CASE WHEN NOT isnan(p.area) THEN p.area END AS area FROM pln)
SELECT source_file, building_pos, plane_pos,
       CASE WHEN p.roofMaterialType NOT IN ('', 'None', 'none') THEN p.roofMaterialType END AS roof_material_type,
       area, CASE WHEN total_roof_area <> 0 AND NOT isnan(total_roof_area) THEN area / total_roof_area END AS area_share,
       CASE WHEN NOT isnan(pitch) THEN least(greatest(pitch, 30), 45) END AS pitch_angle,
       CASE WHEN NOT isnan(azimuth) THEN least(greatest(azimuth, 90), 270) END AS azimuth_angle,
       coalesce(len(list_filter(p.polygon.exteriorRing.edges, lambda e: e IS NOT NULL)), 0)::INT AS exterior_edges,
       coalesce(len(list_filter(p.penetrations, lambda e: e IS NOT NULL)), 0)::INT AS penetrations,
       max_radius, coalesce(max_radius > 0, false) AS has_obstruction
FROM angles LEFT JOIN found USING (source_file, building_pos, plane_pos)"""
