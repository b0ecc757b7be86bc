"""The relational model of site models: one table per entity, keys and integrity.

Entities are sites (documents), buildings, mounting planes, penetrations,
obstructions and ring edges.  Keys are the document key plus array positions,
which stay unique even where the source ids repeat or are missing.  Integrity
checks find penetrations pointing at obstructions absent from their own
document and ids that repeat within a document.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import element_count, non_null_count
from roofkit.plans.buildings import building_entities, building_polygon_edges
from roofkit.plans.documents import document_key
from roofkit.plans.obstructions import (has_any_obstruction_edge, obstruction_edges, obstruction_rows,
                                        obstruction_table)
from roofkit.plans.planes import (cleaned_document_columns, leaf_type, mounting_plane_table, mounting_planes,
                                  penetration_edges, penetration_rows, plane_exterior_edges,
                                  plane_interior_edges, table_rows)
from roofkit.functions.clean import double_of


def site_entities(docs: DataFrame) -> DataFrame:
    """Site table: one row per document with cleaned fields and child counts."""
    key = document_key(docs)
    landed = [F.col("landed_at")] if "landed_at" in docs.columns else []
    return docs.select(key, *cleaned_document_columns(),
                       element_count(F.col("siteModel.buildings")).alias("buildings"),
                       element_count(F.col("siteModel.obstructions")).alias("obstructions"),
                       *landed)


def _penetrations(docs: DataFrame, *more: str) -> DataFrame:
    key = document_key(docs)
    return penetration_rows(docs, carry=more).select(
        key, F.col("id").alias("site_id"), "building_pos", "plane_pos", "penetration_pos",
        F.col("pe.id").alias("penetration_id"), F.col("pe.obstructionId").alias("obstruction_id"),
        element_count(F.col("pe.ring.edges")).alias("edges"), *more)


def penetration_entities(docs: DataFrame) -> DataFrame:
    """Penetration table: one row per penetration with its reference and edge count."""
    return _penetrations(docs)


def penetration_obstruction_join(docs: DataFrame) -> DataFrame:
    """Each penetration with the obstruction(s) of its own document it references.

    The match is made inside the document row, so nothing is shuffled for it.  A
    null reference matches nothing, and a penetration without a match keeps one row
    with null obstruction columns.
    """
    radius_type = leaf_type(docs, "obstructions", "radius")
    known = F.filter(F.transform("siteModel.obstructions", lambda o, i: F.struct(
        i.alias("obstruction_pos"), o["id"].alias("ref"), o["shapeType"].alias("shape_type"),
        o["featureName"].alias("feature_name"), double_of(o["radius"], radius_type).alias("radius"))),
        lambda o: o["ref"].isNotNull())
    pens = _penetrations(docs.withColumn("known", known), "known")
    kept = [document_key(docs), "building_pos", "plane_pos", "penetration_pos", "penetration_id", "obstruction_id"]
    return (pens.select(*kept, F.explode_outer(F.filter("known", lambda o: o["ref"] == F.col("obstruction_id")))
                        .alias("o"))
            .select(*kept, "o.obstruction_pos", "o.shape_type", "o.feature_name", "o.radius"))


def orphan_obstruction_refs(docs: DataFrame) -> DataFrame:
    """Penetrations whose non-null obstruction id names no obstruction of their document."""
    known = F.coalesce(F.array_compact("siteModel.obstructions.id"), F.array().cast("array<string>"))
    return (_penetrations(docs.withColumn("known", known), "known")
            .where(F.col("obstruction_id").isNotNull() & ~F.array_contains("known", F.col("obstruction_id")))
            .drop("edges", "known"))


def duplicate_entity_ids(docs: DataFrame) -> DataFrame:
    """Plane and obstruction ids occurring more than once within one document."""
    key = document_key(docs)
    plane_ids = (docs.select(key, F.inline(F.transform(
        F.flatten(F.transform(F.col("siteModel.buildings"), lambda b: F.coalesce(
            F.transform(b["mountingPlanes"], lambda p: p["id"]), F.array().cast("array<string>")))),
        lambda i: F.struct(F.lit("plane").alias("entity"), i.alias("entity_id"))))))
    obstruction_ids = docs.select(key, F.inline(F.transform(
        F.col("siteModel.obstructions"),
        lambda o: F.struct(F.lit("obstruction").alias("entity"), o["id"].alias("entity_id")))))
    ids = plane_ids.unionByName(obstruction_ids).where(F.col("entity_id").isNotNull())
    return (ids.groupBy(key, "entity", "entity_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def _sum(arr: Column, value) -> Column:
    """Sum of ``value(e)`` over non-null elements as a bigint; 0 for a null array."""
    total = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, e: acc + F.when(
        e.isNotNull(), value(e).cast("long")).otherwise(F.lit(0).cast("long")))
    return F.coalesce(total, F.lit(0).cast("long"))


def _ring_edges(ring: Column) -> Column:
    return non_null_count(ring["edges"])


def _polygon_edges(poly: Column) -> Column:
    return (_ring_edges(poly["exteriorRing"]).cast("long")
            + _sum(poly["interiorRings"], _ring_edges))


def site_summary(docs: DataFrame) -> DataFrame:
    """Per document: entity and edge counts and its rows in the three output tables.

    Computed with array aggregates on each document row: no explode, no shuffle.
    """
    key = document_key(docs)
    buildings = F.col("siteModel.buildings")
    obstructions = F.col("siteModel.obstructions")

    def plane_edges(p: Column) -> Column:
        return _polygon_edges(p["polygon"]) + _sum(p["penetrations"], lambda pe: _ring_edges(pe["ring"]))

    edges = (_sum(buildings, lambda b: _polygon_edges(b["polygon"])
                  + _sum(b["mountingPlanes"], plane_edges))
             + _sum(obstructions, lambda o: _ring_edges(o["ring"])))
    obstruction_rows_expr = F.when(
        has_any_obstruction_edge(docs),
        _sum(obstructions, lambda o: F.greatest(F.lit(1), _ring_edges(o["ring"]))))
    return docs.select(
        key, F.col("id").alias("site_id"),
        non_null_count(buildings).alias("buildings"),
        _sum(buildings, lambda b: non_null_count(b["mountingPlanes"])).cast("int").alias("planes"),
        _sum(buildings, lambda b: _sum(b["mountingPlanes"], lambda p: non_null_count(
            p["penetrations"]))).cast("int").alias("penetrations"),
        non_null_count(obstructions).alias("obstructions"),
        edges.alias("edges"),
        _sum(buildings, lambda b: _sum(b["mountingPlanes"], table_rows)).alias("plane_table_rows"),
        F.coalesce(obstruction_rows_expr, F.lit(0).cast("long")).alias("obstruction_table_rows"),
        _sum(buildings, lambda b: _ring_edges(b["polygon"]["exteriorRing"])).alias("building_edge_rows"))


def output_table_shapes(docs: DataFrame) -> DataFrame:
    """Row and column counts of the three main flat tables.

    The rows are summed from what each document contributes; no table is built.
    """
    tables = [("mounting_planes", "plane_table_rows", mounting_plane_table(docs)),
              ("obstructions", "obstruction_table_rows", obstruction_table(docs)),
              ("building_polygons", "building_edge_rows", building_polygon_edges(docs))]
    totals = site_summary(docs).agg(*[F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias(rows)
                                      for _, rows, _ in tables])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(rows).alias("rows"), F.lit(len(table.columns)).alias("columns"))
        for name, rows, table in tables])))


def relational_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """All entity tables of the relational model, keyed by table name."""
    return {
        "sites": site_entities(docs),
        "buildings": building_entities(docs),
        "planes": mounting_planes(docs),
        "penetrations": penetration_entities(docs),
        "obstructions": obstruction_rows(docs),
        "building_exterior_edges": building_polygon_edges(docs),
        "plane_exterior_edges": plane_exterior_edges(docs),
        "plane_interior_edges": plane_interior_edges(docs),
        "penetration_edges": penetration_edges(docs),
        "obstruction_edges": obstruction_edges(docs),
    }


TABLE_KEYS = {
    "sites": [],
    "buildings": ["building_pos"],
    "planes": ["building_pos", "plane_pos"],
    "penetrations": ["building_pos", "plane_pos", "penetration_pos"],
    "obstructions": ["obstruction_pos"],
    "building_exterior_edges": ["building_pos", "edge_pos"],
    "plane_exterior_edges": ["building_pos", "plane_pos", "edge_pos"],
    "plane_interior_edges": ["building_pos", "plane_pos", "ring_pos", "edge_pos"],
    "penetration_edges": ["building_pos", "plane_pos", "penetration_pos", "pen_edge_pos"],
    "obstruction_edges": ["obstruction_pos", "edge_pos"],
}


def _report(totals: DataFrame, *checks: tuple[str, str, str]) -> DataFrame:
    """One row (table_name, check, value) per column of the single row ``totals``."""
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                 F.coalesce(F.col(value), F.lit(0)).cast("long").alias("value"))
        for table, check, value in checks])))


def relational_model(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Normalise documents into entity tables and report their integrity.

    When ``output_dir`` is given every entity table is written there as
    parquet, replacing earlier output, from documents that are read once; the
    written tables are then checked, each in one pass.  The returned report has
    one row per check: rows per table, duplicate primary keys per table, and the
    two cross-entity checks (dangling obstruction references, repeated source ids).
    """
    key = document_key(docs)
    if output_dir:
        held = docs.persist(StorageLevel.MEMORY_AND_DISK)
        paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in TABLE_KEYS}
        try:
            for name, table in relational_tables(held).items():
                table.write.mode("overwrite").parquet(paths[name])
        finally:
            held.unpersist()
        tables = {name: docs.sparkSession.read.parquet(path) for name, path in paths.items()}
    else:
        tables = relational_tables(docs)
    reports = [_report(table.groupBy(key, *TABLE_KEYS[name]).agg(F.count("*").alias("n"))
                       .agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("again")),
                       (name, "rows", "rows"), (name, "duplicate_primary_keys", "again"))
               for name, table in tables.items()]
    reports.append(_report(orphan_obstruction_refs(docs).agg(F.count("*").alias("n")),
                           ("penetrations", "dangling_obstruction_refs", "n")))
    reports.append(_report(duplicate_entity_ids(docs).agg(F.count_if(F.col("entity") == "plane").alias("planes"),
                                                          F.count_if(F.col("entity") == "obstruction").alias("others")),
                           ("planes", "repeated_source_ids", "planes"),
                           ("obstructions", "repeated_source_ids", "others")))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored documents, used by the tests.

def _sql(body: str) -> str:
    from roofkit.plans.documents import ACCEPTED_DOCUMENTS_SQL
    return "WITH " + ACCEPTED_DOCUMENTS_SQL + """,
pens AS (SELECT * FROM (SELECT source_file, id, building_pos, plane_pos, unnest(p.penetrations) AS pe,
                               generate_subscripts(p.penetrations, 1) - 1 AS penetration_pos FROM pln)
         WHERE pe IS NOT NULL),
obs AS (SELECT * FROM (SELECT source_file, unnest(siteModel.obstructions) AS o,
                              generate_subscripts(siteModel.obstructions, 1) - 1 AS obstruction_pos
                       FROM docs) WHERE o IS NOT NULL)
""" + body


def _c(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('', 'None', 'none') THEN NULL ELSE {expr} END"


SITE_ENTITIES_SQL = _sql(f"""
SELECT source_file, {_c('id')} AS site_id, {_c('installationId')} AS installation_id,
       {_c('dateCreated')} AS date_created, {_c('version')} AS version,
       {_c('externalSiteModelSourceId')} AS external_source_id,
       coalesce(len(siteModel.buildings), 0)::INT AS buildings,
       coalesce(len(siteModel.obstructions), 0)::INT AS obstructions, landed_at
FROM docs""")

PENETRATION_ENTITIES_SQL = _sql("""
SELECT source_file, id AS site_id, building_pos, plane_pos, penetration_pos, pe.id AS penetration_id,
       pe.obstructionId AS obstruction_id, coalesce(len(pe.ring.edges), 0)::INT AS edges
FROM pens""")

PENETRATION_OBSTRUCTION_JOIN_SQL = _sql("""
SELECT pens.source_file, building_pos, plane_pos, penetration_pos, pe.id AS penetration_id,
       pe.obstructionId AS obstruction_id, obs.obstruction_pos, o.shapeType AS shape_type,
       o.featureName AS feature_name, CASE WHEN isnan(o.radius) THEN NULL ELSE o.radius END AS radius
FROM pens LEFT JOIN obs ON obs.source_file = pens.source_file AND o.id = pe.obstructionId""")

ORPHAN_OBSTRUCTION_REFS_SQL = _sql("""
SELECT source_file, id AS site_id, building_pos, plane_pos, penetration_pos, pe.id AS penetration_id,
       pe.obstructionId AS obstruction_id
FROM pens WHERE pe.obstructionId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM obs WHERE obs.source_file = pens.source_file AND o.id = pe.obstructionId)""")

DUPLICATE_ENTITY_IDS_SQL = _sql("""
SELECT source_file, entity, entity_id, count(*) AS occurrences FROM (
  SELECT source_file, 'plane' AS entity, p.id AS entity_id FROM (
    SELECT source_file, unnest(b.mountingPlanes) AS p FROM bld)
  UNION ALL
  SELECT source_file, 'obstruction', o.id FROM (SELECT source_file, unnest(siteModel.obstructions) AS o FROM docs))
WHERE entity_id IS NOT NULL
GROUP BY source_file, entity, entity_id HAVING count(*) > 1""")


def _site_summary_sql() -> str:
    from roofkit.plans.obstructions import OBSTRUCTION_TABLE_SQL
    from roofkit.plans.planes import MOUNTING_PLANE_TABLE_SQL
    per_doc = """
SELECT d.source_file, d.id AS site_id,
  (SELECT count(*) FROM bld WHERE bld.source_file = d.source_file)::INT AS buildings,
  (SELECT count(*) FROM pln WHERE pln.source_file = d.source_file)::INT AS planes,
  (SELECT count(*) FROM pens WHERE pens.source_file = d.source_file)::INT AS penetrations,
  (SELECT count(*) FROM obs WHERE obs.source_file = d.source_file)::INT AS obstructions,
  (SELECT count(*) FROM all_edges e WHERE e.source_file = d.source_file) AS edges,
  (SELECT count(*) FROM mpt_rows m WHERE m.source_file = d.source_file) AS plane_table_rows,
  (SELECT count(*) FROM obt_rows o WHERE o.source_file = d.source_file) AS obstruction_table_rows,
  (SELECT count(*) FROM bext WHERE bext.source_file = d.source_file) AS building_edge_rows
FROM docs d"""
    edges = """,
brings AS (SELECT * FROM (SELECT source_file, unnest(b.polygon.interiorRings) AS r FROM bld)
           WHERE r IS NOT NULL),
bext AS (SELECT * FROM (SELECT source_file, unnest(b.polygon.exteriorRing.edges) AS e FROM bld)
         WHERE e IS NOT NULL),
pl_rings AS (SELECT source_file, p.polygon.exteriorRing.edges AS es FROM pln
             UNION ALL SELECT source_file, r.edges FROM (
               SELECT source_file, unnest(p.polygon.interiorRings) AS r FROM pln) WHERE r IS NOT NULL
             UNION ALL SELECT source_file, pe.ring.edges FROM pens
             UNION ALL SELECT source_file, b.polygon.exteriorRing.edges FROM bld
             UNION ALL SELECT source_file, r.edges FROM brings
             UNION ALL SELECT source_file, o.ring.edges FROM obs),
all_edges AS (SELECT * FROM (SELECT source_file, unnest(es) AS e FROM pl_rings) WHERE e IS NOT NULL),
mpt_rows AS (""" + MOUNTING_PLANE_TABLE_SQL.replace("WITH ", "WITH ", 1) + """),
obt_rows AS (""" + OBSTRUCTION_TABLE_SQL + ")"
    return _sql(edges + per_doc)


# Reference SQL (DuckDB): per-document entity, edge and output-row counts.
SITE_SUMMARY_SQL = _site_summary_sql()
