"""Jobs over the relational export: planes, ring edges and obstructions as flat tables.

The export holds one row per exported plane version (``roof_planes``), one
row per ring edge (``roof_edges``, the largest table) and one row per
obstruction (``roof_obstructions``).  Planes are re-exported with corrections
and some rows repeat exactly.

Everything that combines planes and edges is keyed by ``plane_key``.  Copies
are removed with map-side partial aggregation before any shuffle; per-plane
counts are partial aggregates too, and the joins to planes are equi-joins on
``plane_key``, which spreads the hot site (a tenth of all rows) over many
partitions because a plane holds at most a few hundred edges.  Exact
statistics use one weighted row per plane instead of the multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import nullify_sentinels
from roofkit.operators.dedupe import latest_per_key
from roofkit.operators.describe import grouped_describe, weighted_rank_quartiles
from roofkit.plans.obstructions import obstruction_profile as profile
from roofkit.plans.planes import corrected_angle

EDGE_SLOT = ["plane_key", "ring_kind", "ring_pos", "edge_pos"]
RING_KINDS = ["exterior", "interior"]
PLANE_COLUMNS = ["plane_key", "site_id", "building_pos", "is_primary_building",
                 "total_roof_area", "plane_id", "area", "pitch_angle", "azimuth_angle",
                 "roof_material_type", "exported_at"]


def latest_planes(roof_planes: DataFrame) -> DataFrame:
    """The latest exported version of each plane (exact repeats collapse)."""
    return latest_per_key(roof_planes.select(*PLANE_COLUMNS), ["plane_key"], "exported_at")


def merge_plane_exports(current: DataFrame | None, exports: DataFrame) -> DataFrame:
    """Upsert exports into a current-plane table: a later export replaces an earlier one."""
    rows = exports.select(*PLANE_COLUMNS)
    if current is not None:
        rows = current.select(*PLANE_COLUMNS).unionByName(rows)
    return latest_planes(rows)


def distinct_edges(roof_edges: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per edge slot (plane_key, ring_kind, ring_pos, edge_pos), with ``columns`` or all.

    Rows sharing a slot are identical copies, so rows are compared by a hash aggregate
    over what is asked for; other columns are neither read nor shuffled.  The shuffle is
    by plane, which joins and counts per plane use again.
    """
    rows = roof_edges if columns is None else roof_edges.select(*EDGE_SLOT, *columns)
    return rows.repartition("plane_key").distinct()


def orphan_edges(edges: DataFrame, roof_planes: DataFrame) -> DataFrame:
    """Planes of the edge table that are missing from the plane table."""
    planes = roof_planes.select("plane_key").distinct()
    return (distinct_edges(edges, ["site_id"]).join(planes, "plane_key", "left_anti")
            .groupBy("plane_key").agg(F.min("site_id").alias("site_id"),
                                      F.count(F.lit(1)).alias("edges")))


def plane_ring_edges(roof_planes: DataFrame, roof_edges: DataFrame) -> DataFrame:
    """Current planes left-joined to their distinct exterior and interior edges."""
    planes = latest_planes(roof_planes).select("plane_key", "site_id", "plane_id")
    rings = (distinct_edges(roof_edges, ["edge_id", "winding_direction"]).where(F.col("ring_kind").isin(*RING_KINDS))
             .select("plane_key", "ring_kind", "ring_pos", "edge_pos", "edge_id",
                     "winding_direction"))
    return planes.join(rings, "plane_key", "left").select(
        "plane_key", "site_id", "plane_id", "ring_kind", "ring_pos", "edge_pos", "edge_id",
        "winding_direction")


def mounting_plane_table(roof_planes: DataFrame, roof_edges: DataFrame) -> DataFrame:
    """Each current plane's ring edges paired with its penetration edges.

    Two left joins on ``plane_key`` (the join form of the plane table): both
    edge sides and the planes are partitioned by ``plane_key``, so the joins
    are co-partitioned and pairs are only formed within a plane.
    """
    planes = latest_planes(roof_planes).select(
        "plane_key", "site_id", "plane_id",
        nullify_sentinels("roof_material_type").alias("roof_material_type"), "area",
        "total_roof_area")
    edges = distinct_edges(roof_edges, ["edge_id", "penetration_id", "obstruction_id"])
    rings = edges.where(F.col("ring_kind").isin(*RING_KINDS)).select(
        "plane_key", "ring_kind", "ring_pos", "edge_pos", "edge_id")
    pens = edges.where(F.col("ring_kind") == "penetration").select(
        "plane_key", F.col("ring_pos").alias("pen_ring_pos"),
        F.col("edge_pos").alias("pen_edge_pos"), "penetration_id", "obstruction_id",
        F.col("edge_id").alias("pen_edge_id"))
    return (planes.join(rings, "plane_key", "left").join(pens, "plane_key", "left")
            .select("plane_key", "site_id", "plane_id", "roof_material_type", "area",
                    "total_roof_area", "ring_kind", "ring_pos", "edge_pos", "edge_id",
                    "pen_ring_pos", "pen_edge_pos", "penetration_id", "obstruction_id",
                    "pen_edge_id"))


KINDS = ("exterior", "interior", "penetration")


def edge_counts(roof_edges: DataFrame) -> DataFrame:
    """Distinct edge slots per plane_key and ring kind, one row per plane_key."""
    return distinct_edges(roof_edges, []).groupBy("plane_key").agg(
        *[F.count(F.when(F.col("ring_kind") == k, F.lit(1))).alias(f"{k}_edges") for k in KINDS])


def _rows_of(ext: str, inner: str, pen: str):
    return (F.greatest(F.lit(1), F.col(ext) + F.col(inner))
            * F.greatest(F.lit(1), F.col(pen))).cast("long")


def _with_counts(planes: DataFrame, roof_edges: DataFrame) -> DataFrame:
    """Current planes left-joined to their edge counts (zeros for planes without edges)."""
    joined = planes.join(edge_counts(roof_edges), "plane_key", "left")
    return joined.withColumns({f"{k}_edges": F.coalesce(F.col(f"{k}_edges"), F.lit(0)).cast("long")
                               for k in KINDS})


def plane_edge_counts(roof_planes: DataFrame, roof_edges: DataFrame) -> DataFrame:
    """Per current plane: edge counts by ring kind and rows in the plane table."""
    out = _with_counts(latest_planes(roof_planes).select("plane_key", "site_id"), roof_edges)
    return out.select("plane_key", "site_id", *[f"{k}_edges" for k in KINDS],
                      _rows_of("exterior_edges", "interior_edges", "penetration_edges")
                      .alias("table_rows"))


def _weighted_planes(roof_planes: DataFrame, roof_edges: DataFrame) -> DataFrame:
    """Current planes with cleaned material and their plane-table row count ``w``."""
    planes = latest_planes(roof_planes).select(
        "plane_key", "site_id", nullify_sentinels("roof_material_type").alias("roof_material_type"),
        "area", "total_roof_area")
    out = _with_counts(planes, roof_edges)
    return out.select("plane_key", "site_id", "roof_material_type", "area", "total_roof_area",
                      _rows_of("exterior_edges", "interior_edges", "penetration_edges").alias("w"))


def material_stats(roof_planes: DataFrame, roof_edges: DataFrame) -> DataFrame:
    """Roof area and plane area described per material and site over plane-table rows.

    Each plane is one row weighted by its row count, so the multiplied rows are
    never formed.
    """
    planes = _weighted_planes(roof_planes, roof_edges).where(
        F.col("roof_material_type").isNotNull())
    return grouped_describe(planes, ["roof_material_type", "site_id"],
                            ["total_roof_area", "area"], weight="w")


def material_stats_by_plane(roof_planes: DataFrame) -> DataFrame:
    """Roof area and plane area per material and site, each current plane once."""
    planes = latest_planes(roof_planes).select(
        "site_id", nullify_sentinels("roof_material_type").alias("roof_material_type"),
        "area", "total_roof_area").where(F.col("roof_material_type").isNotNull())
    return grouped_describe(planes, ["roof_material_type", "site_id"],
                            ["total_roof_area", "area"])


def approx_material_quantiles(roof_planes: DataFrame, roof_edges: DataFrame) -> DataFrame:
    """Area quartiles per material and site over plane-table rows (nearest rank).

    Quartiles are values of the group found by cumulative weight over the
    group's distinct areas, exact within the rank tolerance by construction.
    """
    planes = _weighted_planes(roof_planes, roof_edges).where(
        F.col("roof_material_type").isNotNull())
    return weighted_rank_quartiles(planes, ["roof_material_type", "site_id"], "area", "w")


def correct_angles(roof_planes: DataFrame) -> DataFrame:
    """Corrected pitch and azimuth for each current plane."""
    pitch, azimuth = corrected_angle(F.col("pitch_angle"), F.col("azimuth_angle"))
    return latest_planes(roof_planes).select("plane_key", pitch.alias("pitch_angle"),
                                             azimuth.alias("azimuth_angle"))


def penetration_rings(roof_edges: DataFrame) -> DataFrame:
    """Distinct penetration rings with site and ids from the smallest edge_pos row."""
    first = F.min(F.struct("edge_pos", "site_id", "penetration_id", "obstruction_id"))
    return (roof_edges.where(F.col("ring_kind") == "penetration")
            .groupBy("plane_key", "ring_pos").agg(first.alias("f"))
            .select("plane_key", "ring_pos", "f.site_id", "f.penetration_id", "f.obstruction_id"))


def penetration_obstructions(roof_edges: DataFrame, roof_obstructions: DataFrame) -> DataFrame:
    """Each penetration ring with the obstruction(s) it references in its site."""
    rings = penetration_rings(roof_edges)
    obs = roof_obstructions.select("site_id", "obstruction_id", "obstruction_key", "shape_type",
                                   "feature_name", "radius")
    return rings.join(obs, ["site_id", "obstruction_id"], "left").select(
        "plane_key", "ring_pos", "site_id", "penetration_id", "obstruction_id",
        "obstruction_key", "shape_type", "feature_name", "radius")


def has_obstruction(roof_obstructions: DataFrame) -> DataFrame:
    """Binary presence feature: true exactly when the radius is positive."""
    radius = F.col("radius")
    return roof_obstructions.select(
        "obstruction_key", "site_id", "obstruction_id", "radius",
        F.coalesce((radius > 0) & ~F.isnan(radius), F.lit(False)).alias("has_obstruction"))


def obstruction_profile(roof_obstructions: DataFrame) -> DataFrame:
    """Radius range by cleaned (shape_type, feature_name)."""
    return profile(roof_obstructions.select(
        nullify_sentinels("shape_type").alias("shape_type"),
        nullify_sentinels("feature_name").alias("feature_name"), "radius"))


def _as_rows(checks: DataFrame) -> DataFrame:
    """One row of counts as rows of check and violations."""
    return checks.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"))
        for c in checks.columns])).alias("c")).select("c.*")


def integrity_summary(roof_planes: DataFrame, roof_edges: DataFrame,
                      roof_obstructions: DataFrame) -> DataFrame:
    """One row per integrity check of the export with its violation count.

    The edges are read once.  They are counted per ring, the rings meet their
    planes and are then counted per obstruction they refer to, so that the many
    rings of a site that refer to none are one row when they meet the
    obstructions.
    """
    def number_of(condition):
        return F.count(F.when(condition, F.lit(1)))

    planes = (roof_planes.select(*PLANE_COLUMNS).repartition("plane_key").groupBy(*PLANE_COLUMNS).count()
              .groupBy("plane_key").agg(F.sum(F.col("count") - 1).alias("repeats"),
                                        (F.min("exported_at") < F.max("exported_at")).alias("again")))
    plane_checks = planes.agg(F.sum("repeats").alias("plane_rows_repeated"),
                              number_of(F.col("again")).alias("planes_reexported"))

    rings = (roof_edges.select(*EDGE_SLOT, "site_id", "obstruction_id").repartition("plane_key")
             .groupBy(*EDGE_SLOT).agg(F.count(F.lit(1)).alias("n"),
                                      F.min(F.struct("site_id", "obstruction_id")).alias("ids"))
             .groupBy("plane_key", "ring_kind", "ring_pos")
             .agg(F.sum(F.col("n") - 1).alias("repeats"), F.count(F.lit(1)).alias("slots"),
                  F.min(F.struct("edge_pos", "ids")).alias("first")))
    keys = roof_planes.select("plane_key").distinct().withColumn("exported", F.lit(True))
    is_penetration = F.col("ring_kind") == "penetration"
    references = (rings.join(keys, "plane_key", "full")
                  .groupBy(F.col("first.ids.site_id").alias("site_id"),
                           F.when(is_penetration, F.col("first.ids.obstruction_id")).alias("obstruction_id"))
                  .agg(F.sum("repeats").alias("repeats"), number_of(is_penetration).alias("penetrations"),
                       F.sum(F.when(F.col("exported").isNull(), F.col("slots"))).alias("orphans"),
                       number_of(F.col("slots").isNull()).alias("edgeless")))
    obstructions = roof_obstructions.groupBy("site_id", "obstruction_id").agg(F.count(F.lit(1)).alias("copies"))
    refers = F.col("obstruction_id").isNotNull()
    edge_checks = references.join(obstructions, ["site_id", "obstruction_id"], "full").agg(
        F.sum("repeats").alias("edge_rows_repeated"),
        F.sum("orphans").alias("orphan_edge_slots"),
        F.sum("edgeless").alias("planes_without_edges"),
        F.sum(F.when(~refers, F.col("penetrations"))).alias("null_obstruction_refs"),
        F.sum(F.when(refers & F.col("copies").isNull(), F.col("penetrations"))).alias("orphan_penetration_rings"),
        number_of(F.col("copies") > 1).alias("duplicate_obstruction_ids"))
    return _as_rows(plane_checks).union(_as_rows(edge_checks))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the export tables, used by the tests as a second,
# independent statement of each job's result.

def _describe_sql(source: str) -> str:
    stats = []
    for m in ("total_roof_area", "area"):
        stats += [f"count({m}) AS {m}_count", f"avg({m}) AS {m}_mean",
                  f"stddev_samp({m}) AS {m}_std", f"min({m}) AS {m}_min",
                  f"quantile_cont({m}, 0.25) AS {m}_p25", f"quantile_cont({m}, 0.5) AS {m}_p50",
                  f"quantile_cont({m}, 0.75) AS {m}_p75", f"max({m}) AS {m}_max"]
    return (f"SELECT roof_material_type, site_id, {', '.join(stats)} FROM {source} "
            "WHERE roof_material_type IS NOT NULL GROUP BY roof_material_type, site_id")


_LATEST_CTE = """lp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY plane_key ORDER BY exported_at DESC) AS rn
    FROM roof_planes) WHERE rn = 1)"""

_TABLE_CTE = _LATEST_CTE + """,
de AS (SELECT DISTINCT * FROM roof_edges),
fmpt AS (
  SELECT lp.plane_key, lp.site_id, lp.plane_id,
         CASE WHEN lp.roof_material_type IN ('', 'None', 'none') THEN NULL
              ELSE lp.roof_material_type END AS roof_material_type,
         lp.area, lp.total_roof_area, r.ring_kind, r.ring_pos, r.edge_pos, r.edge_id,
         p.ring_pos AS pen_ring_pos, p.edge_pos AS pen_edge_pos, p.penetration_id,
         p.obstruction_id, p.edge_id AS pen_edge_id
  FROM lp
  LEFT JOIN (SELECT * FROM de WHERE ring_kind IN ('exterior', 'interior')) r USING (plane_key)
  LEFT JOIN (SELECT * FROM de WHERE ring_kind = 'penetration') p USING (plane_key))"""

_RINGS_CTE = """rings AS (
  SELECT plane_key, ring_pos, arg_min_null(site_id, edge_pos) AS site_id,
         arg_min_null(penetration_id, edge_pos) AS penetration_id,
         arg_min_null(obstruction_id, edge_pos) AS obstruction_id
  FROM roof_edges WHERE ring_kind = 'penetration' GROUP BY plane_key, ring_pos)"""

_NUMBER = ("CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
           "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
           "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")

FLAT_LATEST_PLANES_SQL = f"WITH {_LATEST_CTE} SELECT * FROM lp"

FLAT_DISTINCT_EDGES_SQL = "SELECT DISTINCT * FROM roof_edges"

FLAT_ORPHAN_EDGES_SQL = """
SELECT plane_key, min(site_id) AS site_id, count(*) AS edges
FROM (SELECT DISTINCT plane_key, ring_kind, ring_pos, edge_pos, site_id FROM roof_edges)
WHERE plane_key NOT IN (SELECT plane_key FROM roof_planes)
GROUP BY plane_key"""

FLAT_PLANE_RING_EDGES_SQL = f"""WITH {_LATEST_CTE}
SELECT lp.plane_key, lp.site_id, lp.plane_id, r.ring_kind, r.ring_pos, r.edge_pos, r.edge_id,
       r.winding_direction
FROM lp LEFT JOIN (SELECT DISTINCT * FROM roof_edges WHERE ring_kind IN ('exterior', 'interior')) r
USING (plane_key)"""

FLAT_MOUNTING_PLANE_TABLE_SQL = f"WITH {_TABLE_CTE} SELECT * FROM fmpt"

FLAT_MATERIAL_STATS_SQL = f"WITH {_TABLE_CTE} {_describe_sql('fmpt')}"

FLAT_MATERIAL_STATS_BY_PLANE_SQL = f"""WITH {_LATEST_CTE},
cl AS (SELECT site_id, area, total_roof_area,
              CASE WHEN roof_material_type IN ('', 'None', 'none') THEN NULL
                   ELSE roof_material_type END AS roof_material_type FROM lp)
{_describe_sql('cl')}"""

FLAT_CORRECT_ANGLES_SQL = f"""WITH {_LATEST_CTE},
n AS (SELECT plane_key, {_NUMBER.format(c='pitch_angle')} AS p,
             {_NUMBER.format(c='azimuth_angle')} AS a FROM lp)
SELECT plane_key,
       CASE WHEN p > 45 THEN 45.0 WHEN p < 30 THEN 30.0 ELSE p END AS pitch_angle,
       CASE WHEN a > 270 THEN 270.0 WHEN a < 90 THEN 90.0 ELSE a END AS azimuth_angle
FROM n"""

FLAT_PENETRATION_OBSTRUCTIONS_SQL = f"""WITH {_RINGS_CTE}
SELECT r.plane_key, r.ring_pos, r.site_id, r.penetration_id, r.obstruction_id,
       o.obstruction_key, o.shape_type, o.feature_name, o.radius
FROM rings r LEFT JOIN roof_obstructions o
  ON o.site_id = r.site_id AND o.obstruction_id = r.obstruction_id"""

FLAT_PLANE_EDGE_COUNTS_SQL = f"""WITH {_LATEST_CTE},
c AS (SELECT plane_key,
             count(*) FILTER (WHERE ring_kind = 'exterior') AS e,
             count(*) FILTER (WHERE ring_kind = 'interior') AS i,
             count(*) FILTER (WHERE ring_kind = 'penetration') AS p
      FROM (SELECT DISTINCT plane_key, ring_kind, ring_pos, edge_pos FROM roof_edges)
      GROUP BY plane_key)
SELECT lp.plane_key, lp.site_id, coalesce(e, 0) AS exterior_edges,
       coalesce(i, 0) AS interior_edges, coalesce(p, 0) AS penetration_edges,
       greatest(1, coalesce(e, 0) + coalesce(i, 0)) * greatest(1, coalesce(p, 0)) AS table_rows
FROM lp LEFT JOIN c USING (plane_key)"""

FLAT_HAS_OBSTRUCTION_SQL = """
SELECT obstruction_key, site_id, obstruction_id, radius,
       coalesce(radius > 0 AND NOT isnan(radius), false) AS has_obstruction
FROM roof_obstructions"""

FLAT_OBSTRUCTION_PROFILE_SQL = """
WITH c AS (SELECT CASE WHEN shape_type IN ('', 'None', 'none') THEN NULL ELSE shape_type END AS shape_type,
                  CASE WHEN feature_name IN ('', 'None', 'none') THEN NULL ELSE feature_name END
                    AS feature_name, radius FROM roof_obstructions)
SELECT shape_type, feature_name, count(*) AS obstructions,
       count(*) FILTER (WHERE radius = 0) AS zero_radius, min(radius) AS radius_min,
       max(radius) AS radius_max
FROM c GROUP BY shape_type, feature_name"""

FLAT_INTEGRITY_SUMMARY_SQL = f"""WITH {_RINGS_CTE},
slots AS (SELECT DISTINCT plane_key, ring_kind, ring_pos, edge_pos FROM roof_edges)
SELECT 'plane_rows_repeated' AS "check",
       (SELECT count(*) FROM roof_planes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roof_planes))
         AS violations
UNION ALL SELECT 'planes_reexported', (SELECT count(*) FROM (SELECT plane_key FROM roof_planes
         GROUP BY plane_key HAVING count(DISTINCT exported_at) > 1))
UNION ALL SELECT 'edge_rows_repeated', (SELECT count(*) FROM roof_edges) - (SELECT count(*) FROM slots)
UNION ALL SELECT 'orphan_edge_slots', (SELECT count(*) FROM slots
         WHERE plane_key NOT IN (SELECT plane_key FROM roof_planes))
UNION ALL SELECT 'planes_without_edges', (SELECT count(DISTINCT plane_key) FROM roof_planes
         WHERE plane_key NOT IN (SELECT plane_key FROM roof_edges))
UNION ALL SELECT 'null_obstruction_refs', (SELECT count(*) FROM rings WHERE obstruction_id IS NULL)
UNION ALL SELECT 'orphan_penetration_rings', (SELECT count(*) FROM rings r WHERE obstruction_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM roof_obstructions o
                         WHERE o.site_id = r.site_id AND o.obstruction_id = r.obstruction_id))
UNION ALL SELECT 'duplicate_obstruction_ids', (SELECT count(*) FROM (SELECT site_id, obstruction_id
         FROM roof_obstructions GROUP BY site_id, obstruction_id HAVING count(*) > 1))"""

CSV_ROUND_TRIP_SQL = """
SELECT plane_key, nullif(site_id, '') AS site_id, building_pos, is_primary_building,
       total_roof_area, nullif(plane_id, '') AS plane_id, area,
       nullif(pitch_angle, '') AS pitch_angle, nullif(azimuth_angle, '') AS azimuth_angle,
       nullif(roof_material_type, '') AS roof_material_type, exported_at
FROM roof_planes"""
