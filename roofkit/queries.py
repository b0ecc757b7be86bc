"""Ready-to-run jobs over a data folder: each takes (spark, data_dir).

``data_dir`` holds the tables as ``<name>.parquet``.  Each job reads the
tables it needs and returns a DataFrame; jobs that also write (tables, CSV,
quarantine) write below the session's shared checkpoint folder unless an
output folder is given.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofkit.operators.nested import flatten_array_column, normalize_records
from roofkit.operators.shapes import union_by_name
from roofkit.plans import append
from roofkit.plans import buildings as B
from roofkit.plans import documents as D
from roofkit.plans import features
from roofkit.plans import flat as FL
from roofkit.plans import history, joins
from roofkit.plans import landing as L
from roofkit.plans import loading
from roofkit.plans import obstructions as O
from roofkit.plans import outlines, placement
from roofkit.plans import planes as P
from roofkit.plans import presence
from roofkit.plans import relational as R
from roofkit.plans import reports as Q
from roofkit.plans import rewrite
from roofkit.plans import stats as S
from roofkit.plans.batch import nested_site_model_run as run_nested
from roofkit.plans.batch import site_model_run as run_landing
from roofkit.plans.export import export_tables
from roofkit.session import output_dir, path_exists
from roofkit.sources.csv import read_csv, write_csv
from roofkit.sources.landing import read_json_dir
from roofkit.sources.tables import (ROOF_EDGES, ROOF_OBSTRUCTIONS, ROOF_PLANES, SITE_EDITS, SITE_FILES,
                                    SITE_MODELS, read_site_models, read_table)


def _target(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of the output table ``name`` kept for the input folder ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return output_dir(spark, f"{name}/{digest}")


def _publish(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write a job's table (replacing earlier output) and return it as written."""
    path = _target(spark, name, data_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _upsert(spark: SparkSession, name: str, data_dir: str, merge) -> DataFrame:
    """Merge into the target table ``name`` kept for ``data_dir``.

    ``merge(current_or_None)`` gives the new table.  The merged result is
    checkpointed (reliably, in the shared checkpoint folder) before it replaces
    the table it was read from.
    """
    path = _target(spark, name, data_dir)
    current = spark.read.parquet(path) if path_exists(spark, path) else None
    merged = merge(current).checkpoint()
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _accepted(spark: SparkSession, data_dir: str, geometry: bool = True) -> DataFrame:
    """Accepted distinct documents; ``geometry=False`` skips reading edge end points."""
    return D.accepted_documents(read_site_models(spark, data_dir, geometry=geometry))


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stored_documents(read_table(spark, data_dir, SITE_MODELS))


# ---------------------------------------------------------- stored documents

def mounting_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per mounting plane of each accepted document."""
    return P.mounting_planes(_accepted(spark, data_dir, geometry=False))


def mounting_plane_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring-edge x penetration-edge rows per plane (the main output), written as a table."""
    return _publish(spark, P.mounting_plane_table(_accepted(spark, data_dir, geometry=False)),
                    "mounting_plane_table", data_dir)


def penetration_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ring edge of each roof penetration, with plane, penetration and obstruction ids."""
    return P.penetration_edges(_accepted(spark, data_dir, geometry=False))


def plane_exterior_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per edge of each mounting plane's outline, with end points."""
    return P.plane_exterior_edges(_accepted(spark, data_dir))


def plane_interior_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per edge of each hole in a mounting plane, with its winding direction."""
    return P.plane_interior_edges(_accepted(spark, data_dir, geometry=False))


def plane_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plane: exterior, interior and penetration edge counts and mounting-plane table rows."""
    return P.plane_edge_counts(_accepted(spark, data_dir, geometry=False))


def correct_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mounting-plane table key with pitch limited to [30, 45] and azimuth to [90, 270]."""
    return P.correct_angles(_accepted(spark, data_dir, geometry=False))


def building_polygon_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exterior outline edge of each building (raw ids)."""
    return _publish(spark, B.building_polygon_edges(_accepted(spark, data_dir)),
                    "building_polygon_edges", data_dir)


def building_interior_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per edge of each interior ring of each building outline."""
    return B.building_interior_edges(_accepted(spark, data_dir, geometry=False))


def building_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building table: one row per building with its flags and child counts."""
    return B.building_entities(_accepted(spark, data_dir, geometry=False))


def obstruction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per obstruction with document fields, cleaned text and edge count."""
    return O.obstruction_rows(_accepted(spark, data_dir, geometry=False))


def obstruction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ring edge of each obstruction."""
    return O.obstruction_edges(_accepted(spark, data_dir))


def obstruction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Obstructions with their ring edges; documents without any obstruction edge are left out."""
    return _publish(spark, O.obstruction_table(_accepted(spark, data_dir, geometry=False)),
                    "obstruction_table", data_dir)


def obstruction_table_keep_edgeless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Obstructions with their ring edges, keeping every obstruction."""
    return O.obstruction_table(_accepted(spark, data_dir, geometry=False), keep_edgeless=True)


def has_obstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per obstruction: whether a real obstruction exists (positive radius)."""
    return O.has_obstruction(_accepted(spark, data_dir, geometry=False))


def obstruction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radius range by obstruction shape and feature."""
    return O.obstruction_profile(O.obstruction_rows(_accepted(spark, data_dir, geometry=False)))


def roof_material_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area statistics per material and site, planes weighted by table rows."""
    return S.roof_material_stats(_accepted(spark, data_dir, geometry=False), grain="edge")


def roof_material_stats_by_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area statistics per material and site, each plane counted once."""
    return S.roof_material_stats(_accepted(spark, data_dir, geometry=False), grain="plane")


def approx_roof_material_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank area quartiles per material and site over the mounting-plane rows."""
    return S.approx_roof_material_quantiles(_accepted(spark, data_dir, geometry=False))


def site_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site table: one row per accepted document with cleaned fields and child counts."""
    return R.site_entities(_accepted(spark, data_dir, geometry=False))


def penetration_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penetration table: one row per penetration with its reference and edge count."""
    return R.penetration_entities(_accepted(spark, data_dir, geometry=False))


def penetration_obstruction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each penetration with the obstruction(s) of its document it references."""
    return R.penetration_obstruction_join(_accepted(spark, data_dir, geometry=False))


def orphan_obstruction_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penetrations referencing an obstruction id absent from their document."""
    return R.orphan_obstruction_refs(_accepted(spark, data_dir, geometry=False))


def duplicate_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plane and obstruction ids occurring more than once within one document."""
    return R.duplicate_entity_ids(_accepted(spark, data_dir, geometry=False))


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: entity and edge counts and its rows in the three output tables."""
    return R.site_summary(_accepted(spark, data_dir, geometry=False))


def relational_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per entity and return their integrity report."""
    return R.relational_model(_accepted(spark, data_dir),
                              _target(spark, "relational_model", data_dir))


def relational_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load keyed tables per entity; return the elements set aside, with the rule they break."""
    return loading.load_relational_model(_accepted(spark, data_dir, geometry=False),
                                         _target(spark, "relational_model_load", data_dir))


def corrected_site_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site models as JSON documents with corrected angles, also written as text, one document a line."""
    documents = _publish(spark, rewrite.corrected_documents(_accepted(spark, data_dir)), "corrected_documents", data_dir)
    documents.select("document").write.mode("overwrite").text(_target(spark, "corrected_json", data_dir))
    return documents


def obstructions_on_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planes that each obstruction stands on, and whether they name it."""
    return placement.obstructions_on_planes(_accepted(spark, data_dir))


def repair_plane_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the repaired outlines of edited documents; planes beyond repair go to a table of their own."""
    planes = _publish(spark, outlines.outlines(D.accepted_documents(read_table(spark, data_dir, SITE_EDITS))),
                      "edited_outlines", data_dir)
    _publish(spark, outlines.beyond_repair(planes), "outlines_beyond_repair", data_dir)
    return outlines.repaired_edges(planes)


def version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored document: its version and whether the gate accepts it; rejected ones go to quarantine."""
    _publish(spark, D.rejected_documents(read_table(spark, data_dir, SITE_MODELS)), "rejected_documents", data_dir)
    return Q.version_gate_report(_stored(spark, data_dir))


def version_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and sites per raw version, with acceptance."""
    return Q.version_distribution(_stored(spark, data_dir))


def repeated_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ids found in more than one accepted document."""
    return Q.repeated_site_ids(_accepted(spark, data_dir, geometry=False))


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often cleaned fields hold a missing-value sentinel or a null."""
    return Q.sentinel_counts(_accepted(spark, data_dir, geometry=False))


def angle_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: planes with angles missing or outside the solar ranges."""
    return Q.angle_range_report(_accepted(spark, data_dir, geometry=False))


def building_plane_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building: the area of its planes against its stated roof area."""
    return features.building_area_check(_accepted(spark, data_dir, geometry=False))


def plane_geometry_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plane of stored and of edited documents: whether its outline closes, and its length."""
    return union_by_name([
        features.outline_checks(D.accepted_documents(read_table(spark, data_dir, table)), table)
        for table in (SITE_MODELS, SITE_EDITS)])


def plane_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of model features per mounting plane."""
    return features.plane_features(_accepted(spark, data_dir, geometry=False))


def mounting_plane_path_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three flat tables with path-style headers; return the plane export."""
    tables = export_tables(_accepted(spark, data_dir), _target(spark, "path_export", data_dir))
    return tables["mountingPlanes"]


def nested_site_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job over stored documents in quarantine mode; rows per output."""
    return run_nested(spark, read_table(spark, data_dir, SITE_MODELS),
               _target(spark, "nested_site_model_run", data_dir), on_unsupported="quarantine")


# ------------------------------------------------------------ landed files

def _site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SITE_FILES)


def landing_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed path: whether its latest body parses and what it holds."""
    return L.json_scan(_site_files(spark, data_dir))


@contextmanager
def _parsed_files(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """The latest landed documents, parsed once for all tables that are written in the block."""
    docs = D.landed_documents(_site_files(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield docs
    finally:
        docs.unpersist()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected files with their reason, written to the quarantine table.

    Accepted files go on to the landed document table.
    """
    with _parsed_files(spark, data_dir) as docs:
        _publish(spark, D.accepted_of(docs), "landing_documents", data_dir)
        return _publish(spark, D.rejections_of(docs), "landing_quarantine", data_dir)


def landing_redelivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the table of landed files, one row per path; report per path."""
    files = _site_files(spark, data_dir)
    return L.delivery_report(_upsert(spark, "landed_files", data_dir,
                                     lambda target: L.merge_deliveries(target, files)))


def daily_landing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's deliveries changed in the table of landed documents."""
    return L.daily_log(_site_files(spark, data_dir))


def landing_mounting_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mounting-plane table built from landed JSON files; rejected files are quarantined."""
    with _parsed_files(spark, data_dir) as docs:
        _publish(spark, D.rejections_of(docs), "landing_quarantine", data_dir)
        return _publish(spark, L.mounting_planes_from_documents(D.accepted_of(docs)), "landing_mounting_planes", data_dir)


def landing_obstruction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The obstruction table built from landed JSON files, written as a table."""
    return _publish(spark, L.obstruction_rows_table(_site_files(spark, data_dir)),
                    "landing_obstruction_table", data_dir)


def landing_building_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The building-outline table built from landed JSON files, written as a table."""
    return _publish(spark, L.building_edges(_site_files(spark, data_dir)),
                    "landing_building_edges", data_dir)


def landing_roof_material_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area statistics per material and site over the landed mounting-plane rows."""
    return L.roof_material_stats(_site_files(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of landed documents the declared schema does not name, with file counts."""
    return L.schema_drift(_site_files(spark, data_dir))


def site_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job over landed files; rows per output."""
    return run_landing(spark, _site_files(spark, data_dir), _target(spark, "site_model_run", data_dir))


# ------------------------------------------------------- relational export

def _flat(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def flat_latest_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-plane table: exports upserted by plane_key, later exports replacing earlier ones."""
    exports = _flat(spark, data_dir, ROOF_PLANES)
    return _upsert(spark, "current_planes", data_dir,
                   lambda current: FL.merge_plane_exports(current, exports))


def plane_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported version of each plane with the time it was valid."""
    return history.plane_version_history(_flat(spark, data_dir, ROOF_PLANES))


def obstruction_presence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each exported obstruction is real, by its radius and as predicted without it."""
    return presence.predict_presence(_flat(spark, data_dir, ROOF_OBSTRUCTIONS))


def flat_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported ring edges with exact repeats removed, one row per edge slot."""
    return FL.distinct_edges(_flat(spark, data_dir, ROOF_EDGES))


def flat_orphan_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported edges whose plane is missing from the plane export."""
    return FL.orphan_edges(_flat(spark, data_dir, ROOF_EDGES), _flat(spark, data_dir, ROOF_PLANES))


def flat_plane_ring_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current exported planes left-joined to their exterior and interior edges."""
    return FL.plane_ring_edges(_flat(spark, data_dir, ROOF_PLANES), _flat(spark, data_dir, ROOF_EDGES))


def flat_mounting_plane_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mounting-plane table built from the relational export."""
    return FL.mounting_plane_table(_flat(spark, data_dir, ROOF_PLANES),
                                   _flat(spark, data_dir, ROOF_EDGES))


def flat_material_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area statistics per material and site over the export's plane-table rows."""
    return FL.material_stats(_flat(spark, data_dir, ROOF_PLANES), _flat(spark, data_dir, ROOF_EDGES))


def flat_material_stats_by_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area statistics per material and site over current exported planes."""
    return FL.material_stats_by_plane(_flat(spark, data_dir, ROOF_PLANES))


def approx_flat_material_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank area quartiles per material and site over the export's rows."""
    return FL.approx_material_quantiles(_flat(spark, data_dir, ROOF_PLANES),
                                        _flat(spark, data_dir, ROOF_EDGES))


def flat_correct_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected pitch and azimuth per current exported plane."""
    return FL.correct_angles(_flat(spark, data_dir, ROOF_PLANES))


def flat_penetration_obstructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported penetration ring with the obstruction it references."""
    return FL.penetration_obstructions(_flat(spark, data_dir, ROOF_EDGES),
                                       _flat(spark, data_dir, ROOF_OBSTRUCTIONS))


def flat_plane_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current exported plane: edge counts and plane-table rows."""
    return FL.plane_edge_counts(_flat(spark, data_dir, ROOF_PLANES), _flat(spark, data_dir, ROOF_EDGES))


def flat_has_obstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported obstruction: whether its radius is positive."""
    return FL.has_obstruction(_flat(spark, data_dir, ROOF_OBSTRUCTIONS))


def flat_obstruction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radius range by shape and feature over the exported obstructions."""
    return FL.obstruction_profile(_flat(spark, data_dir, ROOF_OBSTRUCTIONS))


def flat_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity checks of the relational export with violation counts."""
    return FL.integrity_summary(_flat(spark, data_dir, ROOF_PLANES), _flat(spark, data_dir, ROOF_EDGES),
                                _flat(spark, data_dir, ROOF_OBSTRUCTIONS))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported planes as CSV (replacing earlier output) and read them back."""
    planes = _flat(spark, data_dir, ROOF_PLANES)
    path = _target(spark, "csv_round_trip", data_dir)
    write_csv(planes, path)
    return read_csv(spark, path, planes.schema)


# ------------------------------------------------- join forms, shapes, folders

def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the three main flat tables."""
    return R.output_table_shapes(_accepted(spark, data_dir))


def append_plane_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planes of stored documents, landed files and the export appended by column name, written as a table."""
    return _publish(spark, append.plane_batches(*[read_table(spark, data_dir, t) for t in (
        SITE_MODELS, SITE_FILES, ROOF_PLANES)]), "plane_batches", data_dir)


def join_plane_ring_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join form: planes left-joined to their ring edges."""
    return joins.plane_ring_edges(_accepted(spark, data_dir))


def join_penetration_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join form of the mounting-plane table."""
    return joins.mounting_plane_table(_accepted(spark, data_dir))


def join_obstruction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join form of the obstruction table."""
    return joins.obstruction_table(_accepted(spark, data_dir))


def json_dir_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan report for a folder of landed JSON files, one document per file."""
    return L.json_scan(read_json_dir(spark, folder))


# ------------------------------------------------------ generic operators

def normalize_plane_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plane records normalised generically, with path-style names and document meta fields.

    The generic counterpart of the plane table: follows siteModel.buildings.mountingPlanes,
    repeats the document's and building's fields on each row and flattens the plane objects into
    ``siteModel_buildings_mountingPlanes_<path>`` columns; arrays stay whole.
    """
    docs = _accepted(spark, data_dir, geometry=False)
    return normalize_records(docs, ["siteModel", "buildings", "mountingPlanes"],
                             meta=["source_file", "id", "installationId", "dateCreated", "version",
                                   "externalSiteModelSourceId", "siteModel.buildings.isPrimaryBuilding",
                                   "siteModel.buildings.totalRoofArea"],
                             record_prefix="siteModel_buildings_mountingPlanes_", sep=".")


def flatten_obstruction_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The obstruction array turned into a child table keyed by the document."""
    docs = _accepted(spark, data_dir)
    return flatten_array_column(
        docs.select("source_file", F.col("siteModel.obstructions").alias("obstructions")),
        "obstructions", ["source_file"])


def union_ring_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exterior and interior plane edges stacked by column name."""
    return joins.ring_edges(_accepted(spark, data_dir))
