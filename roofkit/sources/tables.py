"""Access to the parquet tables of a data folder.

A data folder holds one parquet file (or folder) per table, named
``<table>.parquet``.  Readers select only the columns a job needs, so the scan
carries a narrow ``ReadSchema`` and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SITE_MODELS = "site_models"
SITE_EDITS = "site_edits"
SITE_FILES = "site_files"
ROOF_PLANES = "roof_planes"
ROOF_EDGES = "roof_edges"
ROOF_OBSTRUCTIONS = "roof_obstructions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


# Leaves of a stored site model that the plane, statistics and angle jobs do
# not read: edge end points and plane orientation vectors.  Reading with these
# pruned skips their parquet columns.
GEOMETRY_LEAVES = [
    f"siteModel.buildings.{ring}.edges.{end}"
    for ring in ("polygon.exteriorRing", "polygon.interiorRings",
                 "mountingPlanes.polygon.exteriorRing", "mountingPlanes.polygon.interiorRings",
                 "mountingPlanes.penetrations.ring")
    for end in ("start", "end")
] + [f"siteModel.buildings.mountingPlanes.{f}"
     for f in ("azimuthVector", "centroid", "coordinateSystem")] + [
    f"siteModel.obstructions.ring.edges.{end}" for end in ("start", "end")]


def read_site_models(spark: SparkSession, data_dir: str, geometry: bool = True) -> DataFrame:
    """Read the stored site models; without ``geometry`` edge points are not read."""
    path = table_path(data_dir, SITE_MODELS)
    if geometry:
        return spark.read.parquet(path)
    from roofkit.operators.nested import prune_schema
    schema = prune_schema(spark.read.parquet(path).schema, GEOMETRY_LEAVES)
    return spark.read.schema(schema).parquet(path)
