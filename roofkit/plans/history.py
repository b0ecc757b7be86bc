"""Every exported version of each plane with the time it was valid, so that past states can be looked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roofkit.functions.clean import nan_to_null


def plane_version_history(exports: DataFrame) -> DataFrame:
    """One row per ``plane_key`` and export time, valid until the plane's next export.

    Rows equal in both are copies and count once.  The rows are shuffled once, by plane.
    """
    plane = Window.partitionBy("plane_key").orderBy("exported_at")
    copy = F.lag("exported_at").over(plane).eqNullSafe(F.col("exported_at"))
    versions = exports.repartition("plane_key").withColumn("is_copy", copy).where("NOT is_copy")
    area = nan_to_null("area")
    return versions.select(
        "plane_key", F.row_number().over(plane).alias("version"), F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(plane).alias("valid_to"), "site_id", "building_pos", "is_primary_building",
        "total_roof_area", "plane_id", "area", (area - F.lag(area).over(plane)).alias("area_change"),
        "pitch_angle", "azimuth_angle", "roof_material_type")


def planes_as_of(history: DataFrame, moment) -> DataFrame:
    """The versions of :func:`plane_version_history` that were valid at a moment."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


PLANE_VERSION_HISTORY_SQL = """
SELECT plane_key, CAST(row_number() OVER w AS INT) AS version, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to,
       site_id, building_pos, is_primary_building, total_roof_area, plane_id, area,
       CASE WHEN NOT isnan(area) THEN area END - lag(CASE WHEN NOT isnan(area) THEN area END) OVER w AS area_change,
       pitch_angle, azimuth_angle, roof_material_type
FROM (SELECT DISTINCT ON (plane_key, exported_at) * FROM roof_planes)
WINDOW w AS (PARTITION BY plane_key ORDER BY exported_at)
"""
