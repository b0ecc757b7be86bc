"""Plane records of several batches in one table, although their fields differ.

Stored documents, landed files and the relational export each know fields that
the others lack.  Every batch is brought to common names and types, and the
batches are stacked by column name with null where a batch has no such column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roofkit.functions.clean import double_of, is_supported_version, nan_to_null, nullify_sentinels, to_double
from roofkit.operators.shapes import union_by_name
from roofkit.plans.documents import accepted_documents, document_key
from roofkit.plans.flat import latest_planes
from roofkit.plans.planes import leaf_type, plane_rows
from roofkit.sources.landing import latest_deliveries, parse_bodies
from roofkit.sources.schema import site_model_document

POINTS = {"azimuth_vector": "azimuthVector", "centroid": "centroid", "origin": "coordinateSystem.origin"}
COLUMNS = ["batch", "document", "plane_key", "site_id", "building_pos", "plane_pos", "plane_id", "is_primary_building",
           "total_roof_area", "area", "pitch_angle", "azimuth_angle", "roof_material_type",
           *[f"{p}_{axis}" for p in POINTS for axis in "xyz"], "shade", "obstruction_height", "exported_at"]

_WITH_HEIGHT = site_model_document(num=T.StringType(), text_numbers=True, plane_fields=("obstructionHeight",))


def _document_planes(docs: DataFrame, batch: str) -> DataFrame:
    number = leaf_type(docs, "buildings", "mountingPlanes", "area")
    planes = plane_rows(docs)
    height = ([to_double("p.obstructionHeight").alias("obstruction_height")]
              if "obstructionHeight" in planes.schema["p"].dataType.fieldNames() else [])
    return planes.select(
        F.lit(batch).alias("batch"), F.col(document_key(docs)).alias("document"),
        nullify_sentinels("id").alias("site_id"), "building_pos", "plane_pos",
        nullify_sentinels("p.id").alias("plane_id"), "is_primary_building", "total_roof_area",
        double_of("p.area", number).alias("area"), to_double("p.pitchAngle").alias("pitch_angle"),
        to_double("p.azimuthAngle").alias("azimuth_angle"),
        nullify_sentinels("p.roofMaterialType").alias("roof_material_type"),
        *[double_of(f"p.{field}.{axis}", number).alias(f"{name}_{axis}")
          for name, field in POINTS.items() for axis in "xyz"],
        double_of("p.shade", number).alias("shade"), *height)


def _exported_planes(roof_planes: DataFrame) -> DataFrame:
    texts = ("site_id", "plane_id", "roof_material_type")
    return latest_planes(roof_planes).select(
        F.lit("export").alias("batch"), "plane_key", "building_pos", "is_primary_building", "exported_at",
        *[nullify_sentinels(c).alias(c) for c in texts],
        *[nan_to_null(c).alias(c) for c in ("total_roof_area", "area")],
        *[to_double(c).alias(c) for c in ("pitch_angle", "azimuth_angle")])


def plane_batches(site_models: DataFrame, site_files: DataFrame, roof_planes: DataFrame) -> DataFrame:
    """The planes of accepted documents, of accepted landed files and of the export, one row each."""
    landed = (parse_bodies(latest_deliveries(site_files), schema=_WITH_HEIGHT)
              .where(F.col("parsed") & is_supported_version("version")))
    return union_by_name([_document_planes(accepted_documents(site_models), "stored"),
                          _document_planes(landed, "landed"), _exported_planes(roof_planes)]).select(*COLUMNS)
