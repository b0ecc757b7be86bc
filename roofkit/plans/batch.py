"""Whole batch jobs: documents in, flat tables, statistics and corrected angles out.

The documents are read and parsed once and kept for all outputs.  Every output
is written to a new folder beside the target, which counts its rows on the way.
Only when all are complete does the new folder take the target's place, so a
job that fails leaves the tables of the run before as they were.
"""

from __future__ import annotations

import logging
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roofkit.functions.clean import AZIMUTH_RANGE, PITCH_RANGE, clamp, is_supported_version
from roofkit.plans import documents as D
from roofkit.plans import landing as L
from roofkit.plans.buildings import building_polygon_edges
from roofkit.plans.obstructions import obstruction_table
from roofkit.plans.planes import correct_angles, mounting_plane_table
from roofkit.plans.stats import roof_material_stats
from roofkit.session import new_folder_for
from roofkit.sources.csv import write_csv

CSV_OUTPUTS = ("mounting_planes", "obstructions", "building_polygons")

_log = logging.getLogger(__name__)


def _run(spark: SparkSession, outputs: dict[str, DataFrame], output_dir: str, docs: DataFrame) -> DataFrame:
    counts = []
    try:
        with new_folder_for(spark, output_dir) as folder:
            for name, df in outputs.items():
                t0 = time.perf_counter()
                written = Observation()
                df = df.observe(written, F.count(F.lit(1)).alias("rows"))
                if name in CSV_OUTPUTS:
                    write_csv(df, f"{folder}/{name}")
                else:
                    df.write.parquet(f"{folder}/{name}")
                counts.append((name, written.get["rows"]))
                _log.info("wrote %s in %.2fs", name, time.perf_counter() - t0)
    finally:
        docs.unpersist()
    return spark.createDataFrame(counts, "output string, rows bigint")


def site_model_run(spark: SparkSession, site_files: DataFrame, output_dir: str) -> DataFrame:
    """Landed JSON files -> quarantine, three CSV tables, statistics, corrected angles.

    Returns one row per output with its row count.
    """
    docs = D.landed_documents(site_files).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = docs.where(F.col("parsed") & is_supported_version("version"))
    reason = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(~is_supported_version("version"), F.lit("unsupported_version")))
    quarantine = (docs.select("path", "landed_at", reason.alias("reason"),
                              F.when(F.col("parsed"), F.col("version")).alias("version"))
                  .where(F.col("reason").isNotNull()))
    planes = L.mounting_planes_from_documents(accepted)
    outputs = {
        "quarantine": quarantine,
        "mounting_planes": planes,
        "obstructions": obstruction_table(accepted),
        "building_polygons": building_polygon_edges(accepted),
        "roof_material_stats": L.roof_material_stats_from_documents(accepted),
        "corrected_angles": planes.withColumns({
            "pitch_angle": clamp("pitch_angle", *PITCH_RANGE),
            "azimuth_angle": clamp("azimuth_angle", *AZIMUTH_RANGE)}),
    }
    return _run(spark, outputs, output_dir, docs)


def nested_site_model_run(spark: SparkSession, site_models: DataFrame, output_dir: str,
                          on_unsupported: str = "quarantine") -> DataFrame:
    """Stored documents -> quarantine, three CSV tables, statistics, corrected angles.

    In ``fail`` mode the job stops before any write when a document has an
    unsupported version, naming it; in ``quarantine`` mode such documents are
    set aside.  Returns one row per output with its row count.
    """
    D.check_versions(site_models, on_unsupported)
    docs = D.stored_documents(site_models).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = docs.where(is_supported_version("version"))
    quarantine = docs.where(~is_supported_version("version")).select(
        "source_file", F.col("id").alias("site_id"), "version",
        F.lit("unsupported_version").alias("reason"))
    outputs = {
        "quarantine": quarantine,
        "mounting_planes": mounting_plane_table(accepted),
        "obstructions": obstruction_table(accepted),
        "building_polygons": building_polygon_edges(accepted),
        "roof_material_stats": roof_material_stats(accepted),
        "corrected_angles": correct_angles(accepted),
    }
    return _run(spark, outputs, output_dir, docs)
