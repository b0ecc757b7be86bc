"""Roof-area statistics per roof material and site.

The statistics describe building roof area and plane area for each
(roof_material_type, site_id) group; rows with no material are left out and
documents sharing a site id pool into one group.

Two grains are offered.  ``edge`` grain describes the rows of the
mounting-plane table, where a plane weighs by its row count
``max(1, E + I) * max(1, P)``; it is computed from one row per plane carrying
that weight, never from the multiplied rows.  ``plane`` grain counts each plane
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofkit.operators.describe import grouped_describe, weighted_rank_quartiles
from roofkit.plans.planes import mounting_planes, plane_weights

GROUP_KEYS = ["roof_material_type", "site_id"]
MEASURES = ["total_roof_area", "area"]


def roof_material_stats(docs: DataFrame, grain: str = "edge") -> DataFrame:
    """Describe roof area and plane area per material and site.

    ``grain="edge"`` weighs each plane by its rows in the mounting-plane table,
    ``grain="plane"`` counts each plane once.
    """
    if grain == "edge":
        planes = plane_weights(docs).where(F.col("roof_material_type").isNotNull())
        return grouped_describe(planes, GROUP_KEYS, MEASURES, weight="w")
    if grain == "plane":
        planes = mounting_planes(docs).where(F.col("roof_material_type").isNotNull())
        return grouped_describe(planes, GROUP_KEYS, MEASURES)
    raise ValueError(f"unknown grain {grain!r}")


def approx_roof_material_quantiles(docs: DataFrame) -> DataFrame:
    """Nearest-rank area quartiles per material and site over the mounting-plane rows.

    Each plane is one row that carries the number of its rows in the table.
    """
    planes = plane_weights(docs).where(F.col("roof_material_type").isNotNull())
    return weighted_rank_quartiles(planes, GROUP_KEYS, "area", "w")


def _describe_sql(source: str) -> str:
    stats = []
    for m in MEASURES:
        stats += [f"count({m}) AS {m}_count", f"avg({m}) AS {m}_mean",
                  f"stddev_samp({m}) AS {m}_std", f"min({m}) AS {m}_min",
                  f"quantile_cont({m}, 0.25) AS {m}_p25", f"quantile_cont({m}, 0.5) AS {m}_p50",
                  f"quantile_cont({m}, 0.75) AS {m}_p75", f"max({m}) AS {m}_max"]
    return (f"SELECT roof_material_type, site_id, {', '.join(stats)} FROM {source} "
            "WHERE roof_material_type IS NOT NULL GROUP BY roof_material_type, site_id")


def _reference_sql():
    from roofkit.plans import planes
    table = planes.MOUNTING_PLANE_TABLE_SQL.replace("SELECT * FROM mpt", _describe_sql("mpt"))
    by_plane = "WITH mp AS (" + planes.MOUNTING_PLANES_SQL + ") " + _describe_sql("mp")
    return table, by_plane


# Reference SQL (DuckDB): statistics described directly over the multiplied
# mounting-plane table rows, and over one row per plane.
ROOF_MATERIAL_STATS_SQL, ROOF_MATERIAL_STATS_BY_PLANE_SQL = _reference_sql()
