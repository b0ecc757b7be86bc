"""Roof obstructions: rows, ring edges, the obstruction table and features.

Obstructions hang off ``siteModel.obstructions``; like the plane tables they
are built with generators over document rows, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import double_of, element_count, nullify_sentinels
from roofkit.plans.documents import DOCUMENT_COLUMNS, document_key
from roofkit.plans.planes import cleaned_document_columns, edge_coordinates, leaf_type

DOC_FIELDS = [src for src, _ in DOCUMENT_COLUMNS]
DOC_NAMES = [dst for _, dst in DOCUMENT_COLUMNS]

OBSTRUCTION_COLUMNS = ["obstruction_pos", "obstruction_id", "shape_type", "feature_name",
                       "radius", "center_x", "center_y", "center_z"]


def obstruction_elements(docs: DataFrame, *extra: Column) -> DataFrame:
    """One row per non-null obstruction: key, raw document fields, obstruction_pos, o."""
    key = document_key(docs)
    return (docs.select(key, *DOC_FIELDS, *extra,
                        F.posexplode("siteModel.obstructions").alias("obstruction_pos", "o"))
            .where(F.col("o").isNotNull()))


def obstruction_values(docs: DataFrame) -> list[Column]:
    radius_type = leaf_type(docs, "obstructions", "radius")
    coord_type = leaf_type(docs, "obstructions", "center", "x")
    return [F.col("obstruction_pos"),
            nullify_sentinels(F.col("o.id")).alias("obstruction_id"),
            nullify_sentinels(F.col("o.shapeType")).alias("shape_type"),
            nullify_sentinels(F.col("o.featureName")).alias("feature_name"),
            double_of(F.col("o.radius"), radius_type).alias("radius"),
            *[double_of(F.col(f"o.center.{a}"), coord_type).alias(f"center_{a}")
              for a in ("x", "y", "z")]]


def obstruction_rows(docs: DataFrame) -> DataFrame:
    """One row per obstruction with document fields, cleaned text and edge count."""
    key = document_key(docs)
    return obstruction_elements(docs).select(
        key, *cleaned_document_columns(), *obstruction_values(docs),
        element_count(F.col("o.ring.edges")).alias("edge_count"))


def obstruction_edges(docs: DataFrame) -> DataFrame:
    """One row per ring edge of each obstruction, with the obstruction id."""
    key = document_key(docs)
    edges = (obstruction_elements(docs)
             .select(key, nullify_sentinels(F.col("id")).alias("site_id"), "obstruction_pos",
                     nullify_sentinels(F.col("o.id")).alias("obstruction_id"),
                     F.posexplode("o.ring.edges").alias("edge_pos", "e"))
             .where(F.col("e").isNotNull()))
    return edges.select(key, "site_id", "obstruction_pos", "obstruction_id", "edge_pos",
                        F.col("e.id").alias("edge_id"), *edge_coordinates(edges, "e"))


def _edge_slots(o: Column) -> Column:
    slots = F.filter(F.transform(o["ring"]["edges"], lambda e, i: F.when(
        e.isNotNull(), F.struct(i.alias("edge_pos"), e["id"].alias("edge_id")))),
        lambda s: s.isNotNull())
    return F.coalesce(slots, F.array_compact(F.array(F.lit(None).cast(
        "struct<edge_pos:int,edge_id:string>"))))


def has_any_obstruction_edge(docs: DataFrame) -> Column:
    """True when some obstruction of the document has a non-null ring edge."""
    return F.coalesce(F.exists(F.col("siteModel.obstructions"), lambda o: F.coalesce(
        F.exists(o["ring"]["edges"], lambda e: e.isNotNull()), F.lit(False))), F.lit(False))


def obstruction_table(docs: DataFrame, keep_edgeless: bool = False) -> DataFrame:
    """Each obstruction with its ring edges; an edgeless one keeps one null-edge row.

    By default a document in which no obstruction has any ring edge contributes
    no rows at all (the established rule of this output); ``keep_edgeless=True`` keeps
    every obstruction.  The rule is evaluated per document row, so it needs no
    join.
    """
    key = document_key(docs)
    if not keep_edgeless:
        docs = docs.where(has_any_obstruction_edge(docs))
    return (obstruction_elements(docs)
            .select(key, *cleaned_document_columns(), *obstruction_values(docs),
                    F.explode_outer(_edge_slots(F.col("o"))).alias("s"))
            .select(key, *DOC_NAMES, *OBSTRUCTION_COLUMNS, F.col("s.edge_pos").alias("edge_pos"),
                    F.col("s.edge_id").alias("edge_id")))


def has_obstruction(docs: DataFrame) -> DataFrame:
    """Binary feature: a real obstruction exists when its radius is positive."""
    key = document_key(docs)
    rows = obstruction_rows(docs)
    return rows.select(key, "obstruction_pos", "obstruction_id", "radius",
                       F.coalesce(F.col("radius") > 0, F.lit(False)).alias("has_obstruction"))


def obstruction_profile(obstructions: DataFrame) -> DataFrame:
    """Radius range by (shape_type, feature_name); null is its own group value."""
    return obstructions.groupBy("shape_type", "feature_name").agg(
        F.count(F.lit(1)).alias("obstructions"),
        F.count(F.when(F.col("radius") == 0, F.lit(1))).alias("zero_radius"),
        F.min("radius").alias("radius_min"), F.max("radius").alias("radius_max"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored documents, used by the tests.

def _c(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('', 'None', 'none') THEN NULL ELSE {expr} END"


_OBSTRUCTIONS_CTE = """,
obs AS (
  SELECT * FROM (
    SELECT source_file, id, installationId, dateCreated, version, externalSiteModelSourceId,
           unnest(siteModel.obstructions) AS o,
           generate_subscripts(siteModel.obstructions, 1) - 1 AS obstruction_pos
    FROM docs) WHERE o IS NOT NULL),
oedges AS (
  SELECT * FROM (
    SELECT source_file, obstruction_pos, unnest(o.ring.edges) AS e,
           generate_subscripts(o.ring.edges, 1) - 1 AS edge_pos FROM obs) WHERE e IS NOT NULL)
"""


def _docs_sql() -> str:
    from roofkit.plans.documents import ACCEPTED_DOCUMENTS_SQL
    return "WITH " + ACCEPTED_DOCUMENTS_SQL + _OBSTRUCTIONS_CTE


_OBS_COLUMNS = (f"obs.source_file, {_c('id')} AS site_id, {_c('installationId')} AS installation_id, "
                f"{_c('dateCreated')} AS date_created, {_c('version')} AS version, "
                f"{_c('externalSiteModelSourceId')} AS external_source_id, obs.obstruction_pos, "
                f"{_c('o.id')} AS obstruction_id, {_c('o.shapeType')} AS shape_type, "
                f"{_c('o.featureName')} AS feature_name, "
                "CASE WHEN isnan(o.radius) THEN NULL ELSE o.radius END AS radius, "
                "o.center.x AS center_x, o.center.y AS center_y, o.center.z AS center_z")

OBSTRUCTION_ROWS_SQL = _docs_sql() + f"""
SELECT {_OBS_COLUMNS}, coalesce(len(o.ring.edges), 0)::INT AS edge_count FROM obs"""

OBSTRUCTION_EDGES_SQL = _docs_sql() + f"""
SELECT obs.source_file, {_c('id')} AS site_id, obs.obstruction_pos, {_c('o.id')} AS obstruction_id,
       oedges.edge_pos, e.id AS edge_id, e.start.x AS start_x, e.start.y AS start_y,
       e.start.z AS start_z, e."end".x AS end_x, e."end".y AS end_y, e."end".z AS end_z
FROM obs JOIN oedges USING (source_file, obstruction_pos)"""

OBSTRUCTION_TABLE_KEEP_EDGELESS_SQL = _docs_sql() + f"""
SELECT {_OBS_COLUMNS}, oedges.edge_pos, oedges.e.id AS edge_id
FROM obs LEFT JOIN oedges USING (source_file, obstruction_pos)"""

OBSTRUCTION_TABLE_SQL = OBSTRUCTION_TABLE_KEEP_EDGELESS_SQL + """
WHERE obs.source_file IN (SELECT source_file FROM oedges)"""

HAS_OBSTRUCTION_SQL = _docs_sql() + f"""
SELECT source_file, obstruction_pos, {_c('o.id')} AS obstruction_id,
       CASE WHEN isnan(o.radius) THEN NULL ELSE o.radius END AS radius,
       coalesce(o.radius > 0 AND NOT isnan(o.radius), false) AS has_obstruction
FROM obs"""

OBSTRUCTION_PROFILE_SQL = _docs_sql() + f""",
r AS (SELECT {_c('o.shapeType')} AS shape_type, {_c('o.featureName')} AS feature_name,
             CASE WHEN isnan(o.radius) THEN NULL ELSE o.radius END AS radius FROM obs)
SELECT shape_type, feature_name, count(*) AS obstructions,
       count(*) FILTER (WHERE radius = 0) AS zero_radius, min(radius) AS radius_min,
       max(radius) AS radius_max
FROM r GROUP BY shape_type, feature_name"""
