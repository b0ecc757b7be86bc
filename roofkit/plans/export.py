"""Export of the three flat tables with path-style column headers.

Downstream consumers read column names that spell the JSON path of each
value (``siteModel_buildings_mountingPlanes_area`` and so on).  The columns
come from the documents' schema, so a field that documents gain is exported
too.  The penetration id takes the penetration edge id column, as that layout
expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roofkit.functions.clean import nan_to_null, nullify_sentinels
from roofkit.plans.documents import DOCUMENT_COLUMNS, document_key
from roofkit.plans.obstructions import has_any_obstruction_edge, obstruction_elements
from roofkit.plans.planes import building_rows, cleaned_document_columns, plane_rows
from roofkit.sources.csv import read_csv, write_csv

MP = "siteModel_buildings_mountingPlanes_"
OB = "siteModel_obstructions_"
BP = "siteModel_buildings_polygon_exteriorRing_edges_"


def _leaves(df: DataFrame, column: str, prefix: str, without: tuple[str, ...] = (), clean: bool = False) -> list[Column]:
    """The leaf fields of a struct column, named ``prefix`` and their path; ``clean`` voids sentinel text."""
    found: list[Column] = []

    def walk(value: Column, kind: T.DataType, path: list[str]) -> None:
        name = ".".join(path)
        if name in without:
            return
        if isinstance(kind, T.StructType):
            for field in kind.fields:
                walk(value[field.name], field.dataType, [*path, field.name])
            return
        if isinstance(kind, T.DoubleType):
            value = nan_to_null(value)
        elif clean and isinstance(kind, T.StringType):
            value = nullify_sentinels(value)
        found.append(value.alias(prefix + name))

    walk(F.col(column), df.schema[column].dataType, [])
    return found


def _present(items: Column) -> Column:
    return F.filter(items, lambda e: e.isNotNull())


def _meta() -> list[Column]:
    return [value.alias(src) for value, (src, _) in zip(cleaned_document_columns(), DOCUMENT_COLUMNS)]


def mounting_plane_export(docs: DataFrame) -> DataFrame:
    """The mounting-plane table with every field of planes and edges under path-style headers."""
    planes = plane_rows(docs)
    polygon = planes.schema["p"].dataType["polygon"].dataType
    outer = polygon["exteriorRing"].dataType["edges"].dataType.elementType
    inner = polygon["interiorRings"].dataType.elementType["edges"].dataType.elementType

    exterior = F.transform(_present(F.col("p.polygon.exteriorRing.edges")), lambda e: F.struct(
        e.alias("exterior"), F.lit(None).cast(inner).alias("interior"), F.lit(None).cast("string").alias("winding")))
    interior = F.flatten(_present(F.transform(F.col("p.polygon.interiorRings"), lambda r: F.transform(
        _present(r["edges"]), lambda e: F.struct(F.lit(None).cast(outer).alias("exterior"), e.alias("interior"),
                                                 r["windingDirection"].alias("winding"))))))
    penetration = F.flatten(_present(F.transform(F.col("p.penetrations"), lambda pe: F.transform(
        _present(pe["ring"]["edges"]), lambda e: F.struct(
            e.alias("edge"), pe["id"].alias("id"), pe["obstructionId"].alias("obstructionId"))))))

    kept = planes.columns
    rows = (planes.select(*kept, F.explode_outer(F.flatten(_present(F.array(exterior, interior)))).alias("ring"),
                          penetration.alias("penetrations"))
            .select(*kept, "ring.*", F.explode_outer("penetrations").alias("pen"))
            .withColumn("pen_edge", F.col("pen.edge")))
    return rows.select(
        document_key(docs), *_meta(),
        F.col("is_primary_building").alias("siteModel.buildings.isPrimaryBuilding"),
        F.col("total_roof_area").alias("siteModel.buildings.totalRoofArea"), "building_pos", "plane_pos",
        *_leaves(rows, "p", MP, ("polygon.exteriorRing.edges", "polygon.interiorRings", "penetrations"), clean=True),
        *_leaves(rows, "exterior", MP + "polygon_exteriorRing_edges_"),
        *_leaves(rows, "interior", MP + "polygon.interiorRings_edges_"),
        F.col("winding").alias(MP + "polygon_interiorRing_edges_windingDirection"),
        *_leaves(rows, "pen_edge", MP + "penetrations_ring_edges_", ("id",)),
        F.col("pen.id").alias(MP + "penetrations_ring_edges_id"),
        F.col("pen.obstructionId").alias(MP + "penetrations_ring_edges_obstructionId"))


def obstruction_export(docs: DataFrame) -> DataFrame:
    """The obstruction table with every field of obstructions and edges under path-style headers."""
    rows = (obstruction_elements(docs.where(has_any_obstruction_edge(docs)))
            .withColumn("edge", F.explode_outer(_present(F.col("o.ring.edges")))))
    return rows.select(document_key(docs), *_meta(), *_leaves(rows, "o", OB, ("ring.edges",), clean=True),
                       *_leaves(rows, "edge", OB + "edges_"))


def building_polygon_export(docs: DataFrame) -> DataFrame:
    """The building-outline table with path-style headers (raw ids)."""
    rows = building_rows(docs).withColumn("edge", F.explode(_present(F.col("b.polygon.exteriorRing.edges"))))
    return rows.select(document_key(docs), "building_pos", *_leaves(rows, "edge", BP), "id", "installationId")


def export_tables(docs: DataFrame, output_dir: str | None = None) -> dict[str, DataFrame]:
    """The three path-style tables; with a folder they are written as CSV and returned as written."""
    tables = {"mountingPlanes": mounting_plane_export(docs),
              "obstructions": obstruction_export(docs),
              "buildingPolygon": building_polygon_export(docs)}
    if output_dir:
        for name, df in tables.items():
            path = f"{output_dir.rstrip('/')}/{name}"
            write_csv(df, path)
            tables[name] = read_csv(df.sparkSession, path, df.schema)
    return tables
