"""Data-quality reports over stored site models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import (AZIMUTH_RANGE, PITCH_RANGE, is_sentinel,
                                     is_supported_version, nullify_sentinels, to_double)
from roofkit.plans.documents import document_key
from roofkit.plans.planes import document_planes


def version_gate_report(docs: DataFrame) -> DataFrame:
    """Per distinct document: raw id and version and whether the gate accepts it."""
    key = document_key(docs)
    return docs.select(key, F.col("id").alias("site_id"), "version",
                       is_supported_version("version").alias("accepted"))


def version_distribution(docs: DataFrame) -> DataFrame:
    """Documents and distinct sites per raw version; null is its own value."""
    return docs.groupBy("version").agg(
        F.count(F.lit(1)).alias("documents"), F.countDistinct("id").alias("sites"),
    ).select("version", "documents", "sites", is_supported_version("version").alias("accepted"))


def repeated_site_ids(docs: DataFrame) -> DataFrame:
    """Site ids found in two or more documents, with first and last landing time."""
    return (docs.groupBy(F.col("id").alias("site_id")).agg(
        F.count(F.lit(1)).alias("files"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
        .where(F.col("files") > 1))


def _count(arr: Column, cond) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, cond))).cast("long")


def _field_is_sentinel(field: str):
    return lambda e: F.coalesce(is_sentinel(e[field]), F.lit(False))


def _field_is_null(field: str):
    return lambda e: e[field].isNull()


def sentinel_counts(docs: DataFrame) -> DataFrame:
    """How often each cleaned field holds a missing-value sentinel or a null.

    Counted per document with array filters, then summed once; one row per
    (entity, field), all present even when no document has that entity.
    """
    obstructions = F.filter(F.col("siteModel.obstructions"), lambda o: o.isNotNull())
    fields = [("document", "externalSiteModelSourceId", None),
              ("plane", "id", "p"), ("plane", "pitchAngle", "p"), ("plane", "azimuthAngle", "p"),
              ("plane", "roofMaterialType", "p"),
              ("obstruction", "id", "o"), ("obstruction", "shapeType", "o"),
              ("obstruction", "featureName", "o")]
    per_doc = []
    for entity, field, kind in fields:
        if kind is None:
            v = F.col(field)
            per_doc += [F.when(is_sentinel(v), 1).otherwise(0).cast("long"),
                        F.when(v.isNull(), 1).otherwise(0).cast("long"), F.lit(1).cast("long")]
        else:
            arr = document_planes() if kind == "p" else obstructions
            per_doc += [_count(arr, _field_is_sentinel(field)), _count(arr, _field_is_null(field)),
                        F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("long")]
    names = [f"c{i}" for i in range(len(per_doc))]
    totals = docs.select(*[c.alias(n) for c, n in zip(per_doc, names)]).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
    rows = F.array(*[F.struct(F.lit(entity).alias("entity"), F.lit(field).alias("field"),
                              F.col(names[3 * i]).alias("sentinels"),
                              F.col(names[3 * i + 1]).alias("nulls"),
                              F.col(names[3 * i + 2]).alias("total"))
                     for i, (entity, field, _) in enumerate(fields)])
    return totals.select(F.inline(rows))


def angle_range_report(docs: DataFrame) -> DataFrame:
    """Per document: planes with pitch or azimuth missing or outside the solar ranges.

    Angles are parsed as in the angle correction but not limited; bounds count
    as inside.  Computed on each document row with array filters.
    """
    key = document_key(docs)
    planes = document_planes()

    def angle(p: Column, f: str) -> Column:
        return to_double(nullify_sentinels(p[f]))

    (plo, phi), (alo, ahi) = PITCH_RANGE, AZIMUTH_RANGE
    out = docs.select(
        key, nullify_sentinels(F.col("id")).alias("site_id"),
        _count(planes, lambda p: F.lit(True)).alias("planes"),
        _count(planes, lambda p: angle(p, "pitchAngle").isNull()).alias("pitch_null"),
        _count(planes, lambda p: F.coalesce(angle(p, "pitchAngle") < plo, F.lit(False))).alias("pitch_below"),
        _count(planes, lambda p: F.coalesce(angle(p, "pitchAngle") > phi, F.lit(False))).alias("pitch_above"),
        _count(planes, lambda p: angle(p, "azimuthAngle").isNull()).alias("azimuth_null"),
        _count(planes, lambda p: F.coalesce(angle(p, "azimuthAngle") < alo, F.lit(False))).alias("azimuth_below"),
        _count(planes, lambda p: F.coalesce(angle(p, "azimuthAngle") > ahi, F.lit(False))).alias("azimuth_above"))
    return out.where(F.col("planes") > 0)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored documents, used by the tests.

_ALL_DOCS = """WITH alld AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_file) AS rn
                              FROM site_models) WHERE rn = 1)"""

VERSION_GATE_SQL = _ALL_DOCS + """
SELECT source_file, id AS site_id, version, coalesce(version IN ('v1', 'v2', 'v3'), false) AS accepted
FROM alld"""

VERSION_DISTRIBUTION_SQL = _ALL_DOCS + """
SELECT version, count(*) AS documents, count(DISTINCT id) AS sites,
       coalesce(version IN ('v1', 'v2', 'v3'), false) AS accepted
FROM alld GROUP BY version"""

REPEATED_SITE_IDS_SQL = _ALL_DOCS + """
SELECT id AS site_id, count(*) AS files, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM alld WHERE version IN ('v1', 'v2', 'v3') GROUP BY id HAVING count(*) > 1"""


def _accepted_sql() -> str:
    from roofkit.plans.documents import ACCEPTED_DOCUMENTS_SQL
    return "WITH " + ACCEPTED_DOCUMENTS_SQL


def _sentinel_sql(entity: str, field: str, expr: str, source: str) -> str:
    return (f"SELECT '{entity}' AS entity, '{field}' AS field, "
            f"count(*) FILTER (WHERE {expr} IN ('', 'None', 'none')) AS sentinels, "
            f"count(*) FILTER (WHERE {expr} IS NULL) AS nulls, count(*) AS total FROM {source}")


SENTINEL_COUNTS_SQL = _accepted_sql() + """,
obs AS (SELECT * FROM (SELECT unnest(siteModel.obstructions) AS o FROM docs) WHERE o IS NOT NULL)
""" + "\nUNION ALL\n".join([
    _sentinel_sql("document", "externalSiteModelSourceId", "externalSiteModelSourceId", "docs"),
    *[_sentinel_sql("plane", f, f"p.{f}", "pln")
      for f in ("id", "pitchAngle", "azimuthAngle", "roofMaterialType")],
    *[_sentinel_sql("obstruction", f, f"o.{f}", "obs") for f in ("id", "shapeType", "featureName")],
])

_NUM = ("CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
        "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")

ANGLE_RANGE_REPORT_SQL = _accepted_sql() + f""",
a AS (SELECT source_file, CASE WHEN id IN ('', 'None', 'none') THEN NULL ELSE id END AS site_id,
             {_NUM.format(c='p.pitchAngle')} AS pitch, {_NUM.format(c='p.azimuthAngle')} AS azimuth
      FROM pln)
SELECT source_file, site_id, count(*) AS planes,
       count(*) FILTER (WHERE pitch IS NULL) AS pitch_null,
       count(*) FILTER (WHERE pitch < 30) AS pitch_below,
       count(*) FILTER (WHERE pitch > 45) AS pitch_above,
       count(*) FILTER (WHERE azimuth IS NULL) AS azimuth_null,
       count(*) FILTER (WHERE azimuth < 90) AS azimuth_below,
       count(*) FILTER (WHERE azimuth > 270) AS azimuth_above
FROM a GROUP BY source_file, site_id"""
