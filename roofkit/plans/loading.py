"""Loading site models into keyed tables, with every element that breaks a rule set aside.

A consumer of the keyed tables may rely on ids: within a document each plane and
obstruction has one of its own, and each penetration belongs to a loaded plane and
names a loaded obstruction or none.  What breaks a rule goes to a table of its own,
with the first rule it breaks, so it can be mended at its source and loaded again.

The rules need only the ids of the same document.  These are gathered in its row, so
marking the elements takes no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import element_count, is_sentinel
from roofkit.plans.buildings import building_entities
from roofkit.plans.documents import ACCEPTED_DOCUMENTS_SQL, document_key
from roofkit.plans.obstructions import obstruction_elements, obstruction_values
from roofkit.plans.planes import cleaned_document_columns, document_planes, plane_columns, plane_rows
from roofkit.plans.relational import site_entities

POSITIONS = ("building_pos", "plane_pos", "penetration_pos", "obstruction_pos")


def _usable(i: Column) -> Column:
    return F.coalesce(~is_sentinel(i), F.lit(False))


def _with_ids(docs: DataFrame) -> DataFrame:
    """Documents with the ids that several planes share, and those of several and of single obstructions."""
    none = F.array().cast("array<string>")
    sorted_ids = lambda elements: F.array_sort(F.coalesce(F.filter(F.transform(elements, lambda e: e["id"]), _usable), none))
    docs = docs.withColumns({"plane_ids": sorted_ids(document_planes()),
                             "obstruction_ids": sorted_ids(F.filter("siteModel.obstructions", lambda o: o.isNotNull()))})
    repeated = lambda ids: F.array_distinct(F.filter(ids, lambda x, i: (i > 0) & (x == F.get(ids, i - 1))))
    docs = docs.withColumns({"repeated_planes": repeated(F.col("plane_ids")),
                             "repeated_obstructions": repeated(F.col("obstruction_ids"))})
    return docs.withColumn("kept_obstructions", F.array_except("obstruction_ids", "repeated_obstructions"))


def _id_rule(own: Column, repeated: str) -> Column:
    return (F.when(~_usable(own), F.lit("missing_id"))
            .when(F.array_contains(repeated, own), F.lit("repeated_id")))


def marked_entities(docs: DataFrame) -> dict[str, DataFrame]:
    """Planes, penetrations and obstructions, each with its raw ``entity_id`` and the ``rule`` it breaks, or null."""
    key, docs = document_key(docs), _with_ids(docs)
    planes = (plane_rows(docs, ("repeated_planes", "kept_obstructions"))
              .withColumn("rule", _id_rule(F.col("p.id"), "repeated_planes")))
    reference = F.col("pe.obstructionId")
    penetrations = (planes.select(key, "building_pos", "plane_pos", F.col("rule").alias("plane_rule"), "kept_obstructions",
                                  F.col("p.id").alias("plane_id"), F.posexplode("p.penetrations").alias("penetration_pos", "pe"))
                    .where("pe IS NOT NULL"))
    obstructions = obstruction_elements(docs, F.col("repeated_obstructions"))
    return {
        "planes": planes.select(key, *cleaned_document_columns(), "is_primary_building", "total_roof_area", "building_pos",
                                "plane_pos", *plane_columns(docs), F.col("p.id").alias("entity_id"), "rule"),
        "penetrations": penetrations.select(
            key, "building_pos", "plane_pos", "penetration_pos", "plane_id", F.col("pe.id").alias("penetration_id"),
            reference.alias("obstruction_id"), element_count(F.col("pe.ring.edges")).alias("edges"),
            F.col("pe.id").alias("entity_id"),
            F.when(F.col("plane_rule").isNotNull(), F.lit("missing_plane"))
            .when(reference.isNotNull() & ~F.array_contains("kept_obstructions", reference), F.lit("missing_obstruction"))
            .alias("rule")),
        "obstructions": obstructions.select(
            key, *cleaned_document_columns(), *obstruction_values(docs), F.col("o.id").alias("entity_id"),
            _id_rule(F.col("o.id"), "repeated_obstructions").alias("rule")),
    }


def elements_set_aside(entities: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per element that breaks a rule, at its positions."""
    return reduce(DataFrame.unionByName, [
        table.where("rule IS NOT NULL").select(
            key, F.lit(name.removesuffix("s")).alias("entity"),
            *[F.col(p) if p in table.columns else F.lit(None).cast("int").alias(p) for p in POSITIONS], "entity_id", "rule")
        for name, table in entities.items()])


def load_relational_model(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the kept elements as one table per entity and the others to ``set_aside``; return the latter as written.

    The documents are read once.  Earlier tables are replaced.
    """
    root, key = output_dir.rstrip("/"), document_key(docs)
    held = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        entities = marked_entities(held)
        kept = {name: table.where("rule IS NULL").drop("entity_id", "rule") for name, table in entities.items()}
        tables = {"sites": site_entities(held), "buildings": building_entities(held), **kept,
                  "set_aside": elements_set_aside(entities, key)}
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{root}/{name}")
    finally:
        held.unpersist()
    return docs.sparkSession.read.parquet(f"{root}/set_aside")


SET_ASIDE_ELEMENTS_SQL = "WITH " + ACCEPTED_DOCUMENTS_SQL + """,
pens AS (SELECT * FROM (SELECT source_file, building_pos, plane_pos, unnest(p.penetrations) AS pe,
                               generate_subscripts(p.penetrations, 1) - 1 AS penetration_pos FROM pln)
         WHERE pe IS NOT NULL),
obs AS (SELECT * FROM (SELECT source_file, unnest(siteModel.obstructions) AS o,
                              generate_subscripts(siteModel.obstructions, 1) - 1 AS obstruction_pos
                       FROM docs) WHERE o IS NOT NULL),
els AS (
  SELECT source_file, 'plane' AS entity, building_pos, plane_pos, NULL::INT AS obstruction_pos, p.id AS entity_id FROM pln
  UNION ALL
  SELECT source_file, 'obstruction', NULL, NULL, obstruction_pos, o.id FROM obs),
judged AS (
  SELECT *, CASE WHEN entity_id IS NULL OR entity_id IN ('', 'None', 'none') THEN 'missing_id'
                 WHEN count(*) OVER (PARTITION BY source_file, entity, entity_id) > 1 THEN 'repeated_id' END AS rule FROM els),
judged_pens AS (
  SELECT n.source_file, n.building_pos, n.plane_pos, n.penetration_pos, n.pe.id AS entity_id,
         CASE WHEN j.rule IS NOT NULL THEN 'missing_plane'
              WHEN n.pe.obstructionId IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM judged k WHERE k.source_file = n.source_file AND k.entity = 'obstruction'
                  AND k.rule IS NULL AND k.entity_id = n.pe.obstructionId) THEN 'missing_obstruction' END AS rule
  FROM pens n JOIN judged j ON j.source_file = n.source_file AND j.entity = 'plane'
    AND j.building_pos = n.building_pos AND j.plane_pos = n.plane_pos)
SELECT source_file, entity, building_pos::INT AS building_pos, plane_pos::INT AS plane_pos, NULL::INT AS penetration_pos,
       obstruction_pos::INT AS obstruction_pos, entity_id, rule FROM judged WHERE rule IS NOT NULL
UNION ALL
SELECT source_file, 'penetration', building_pos, plane_pos, penetration_pos, NULL, entity_id, rule
FROM judged_pens WHERE rule IS NOT NULL
"""
