"""Site-model documents: copies, the version gate and quarantine.

Both stored documents (the ``site_models`` table) and landed JSON files end up
in one layout: a document key column (``source_file`` or ``path``), the five
top-level fields (``id``, ``installationId``, ``dateCreated``, ``version``,
``externalSiteModelSourceId``) and the ``siteModel`` tree.  Every flat table is
built from that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import SUPPORTED_VERSIONS, is_supported_version
from roofkit.operators.dedupe import keep_one_per_key
from roofkit.sources.landing import latest_deliveries, parse_bodies

# Top-level document fields and the names the flat tables give them.
DOCUMENT_COLUMNS = [("id", "site_id"), ("installationId", "installation_id"),
                    ("dateCreated", "date_created"), ("version", "version"),
                    ("externalSiteModelSourceId", "external_source_id")]


class UnsupportedVersionError(ValueError):
    """Raised in fail mode when a document carries an unsupported version."""


def stored_documents(site_models: DataFrame) -> DataFrame:
    """One row per distinct ``source_file``; repeated rows are copies."""
    return keep_one_per_key(site_models, ["source_file"])


def with_accepted_version(site_models: DataFrame) -> DataFrame:
    """Stored documents, copies included, whose version is exactly v1, v2 or v3."""
    return site_models.where(F.col("version").isin(*SUPPORTED_VERSIONS))


def accepted_documents(site_models: DataFrame) -> DataFrame:
    """Distinct stored documents whose version is exactly v1, v2 or v3.

    The version filter runs first, so it is pushed into the parquet scan and
    copies of rejected documents are never counted or shuffled.
    """
    return stored_documents(with_accepted_version(site_models))


def rejected_documents(site_models: DataFrame) -> DataFrame:
    """Distinct stored documents that the version gate rejects."""
    return stored_documents(site_models.where(~is_supported_version("version")))


def check_versions(site_models: DataFrame, on_unsupported: str = "fail") -> None:
    """In ``fail`` mode raise :class:`UnsupportedVersionError` when a document is rejected, naming it."""
    if on_unsupported not in ("fail", "quarantine"):
        raise ValueError(f"unknown on_unsupported mode {on_unsupported!r}")
    if on_unsupported == "fail":
        bad = (site_models.where(~is_supported_version("version"))
               .select("source_file", "version").limit(1).collect())
        if bad:
            raise UnsupportedVersionError(
                f"document {bad[0]['source_file']} has version {bad[0]['version']!r}; "
                f"supported versions are {', '.join(SUPPORTED_VERSIONS)}")


def version_gate(site_models: DataFrame, on_unsupported: str = "fail") -> DataFrame:
    """Accepted documents; in ``fail`` mode stop on the first rejected one.

    ``fail`` checks for a rejected document before anything is written.
    ``quarantine`` only sets rejected documents aside (see
    :func:`rejected_documents`).
    """
    check_versions(site_models, on_unsupported)
    return accepted_documents(site_models)


def document_key(docs: DataFrame) -> str:
    """Name of the document key column of a document frame."""
    return "source_file" if "source_file" in docs.columns else "path"


def landed_documents(site_files: DataFrame) -> DataFrame:
    """Latest delivery of each landed path, with validity and parsed fields."""
    return parse_bodies(latest_deliveries(site_files))


def accepted_of(landed: DataFrame) -> DataFrame:
    """Those of :func:`landed_documents` that are one JSON object with a supported version."""
    return landed.where(F.col("parsed") & is_supported_version("version"))


def rejections_of(landed: DataFrame) -> DataFrame:
    """The others, with a reason: ``malformed`` or ``unsupported_version``."""
    reason = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(~is_supported_version("version"), F.lit("unsupported_version")))
    return (landed.select("path", "landed_at", reason.alias("reason"),
                          F.when(F.col("parsed"), F.col("version")).alias("version"))
            .where(F.col("reason").isNotNull()))


def accepted_landed_documents(site_files: DataFrame) -> DataFrame:
    """Landed paths whose latest body is one JSON object with a supported version."""
    return accepted_of(landed_documents(site_files))


def landed_rejections(site_files: DataFrame) -> DataFrame:
    """Rejected landed paths with a reason."""
    return rejections_of(landed_documents(site_files))


# Reference SQL (DuckDB) used by the tests: accepted, distinct stored documents
# and their buildings and planes, as common table expressions.
ACCEPTED_DOCUMENTS_SQL = """
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file) AS rn
    FROM site_models WHERE version IN ('v1', 'v2', 'v3')) WHERE rn = 1),
bld AS (
  SELECT * FROM (
    SELECT source_file, id, installationId, dateCreated, version, externalSiteModelSourceId,
           unnest(siteModel.buildings) AS b,
           generate_subscripts(siteModel.buildings, 1) - 1 AS building_pos
    FROM docs) WHERE b IS NOT NULL),
pln AS (
  SELECT * FROM (
    SELECT source_file, id, installationId, dateCreated, version, externalSiteModelSourceId,
           building_pos, b.isPrimaryBuilding AS is_primary_building,
           b.totalRoofArea AS total_roof_area,
           unnest(b.mountingPlanes) AS p, generate_subscripts(b.mountingPlanes, 1) - 1 AS plane_pos
    FROM bld) WHERE p IS NOT NULL)
"""
