"""Jobs over landed JSON site-model files (the ``site_files`` landing table).

Every job works on the latest delivery of each path.  Bodies are parsed once
with the declared document schema (scalar leaves as text), then go through the
same generators as stored documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roofkit.functions.clean import element_count, is_supported_version, to_double
from roofkit.plans.buildings import building_polygon_edges
from roofkit.plans.documents import (accepted_landed_documents, landed_documents,
                                     landed_rejections)
from roofkit.plans.obstructions import obstruction_table
from roofkit.plans.planes import TABLE_SLOT_COLUMNS, mounting_plane_rows, plane_weights
from roofkit.plans.surveys import utc_date
from roofkit.operators.dedupe import keep_one_per_key
from roofkit.operators.describe import grouped_describe
from roofkit.sources.landing import is_single_json_object, latest_deliveries, parse_bodies
from roofkit.sources.schema import STORED_DOCUMENT

LANDING_PLANE_COLUMNS = ["path", "site_id", "building_pos", "plane_pos", "plane_id",
                         "roof_material_type", "area", "total_roof_area", "pitch_angle",
                         "azimuth_angle", *TABLE_SLOT_COLUMNS]


def plane_count(buildings: Column) -> Column:
    """Total mountingPlanes elements over all buildings; 0 when absent."""
    total = F.aggregate(buildings, F.lit(0), lambda acc, b: acc + F.when(
        b.isNull(), F.lit(0)).otherwise(element_count(b["mountingPlanes"])))
    return F.coalesce(total, F.lit(0))


def json_scan(site_files: DataFrame) -> DataFrame:
    """Per latest path: whether it parses, and what the document holds."""
    docs = landed_documents(site_files)
    parsed = F.col("parsed")
    return docs.select(
        "path", "landed_at", "parsed",
        F.when(parsed, F.col("id")).alias("site_id"),
        F.when(parsed, F.col("version")).alias("version"),
        F.when(parsed, element_count(F.col("siteModel.buildings"))).alias("buildings"),
        F.when(parsed, element_count(F.col("siteModel.obstructions"))).alias("obstructions"),
        F.when(parsed, plane_count(F.col("siteModel.buildings"))).alias("planes"))


def quarantine(site_files: DataFrame) -> DataFrame:
    """Rejected latest deliveries with a reason."""
    return landed_rejections(site_files)


def merge_deliveries(target: DataFrame | None, site_files: DataFrame) -> DataFrame:
    """The table of landed files after new deliveries: one row per path, with its latest body.

    A path delivered again has its row replaced.  ``delivered_at`` keeps the distinct
    times of all its deliveries, so merging the same input again changes nothing.
    """
    rows = site_files.select("path", "landed_at", "body", F.array("landed_at").alias("delivered_at"))
    if target is not None:
        rows = target.select(*rows.columns).unionByName(rows)
    path = Window.partitionBy("path")
    return (rows.withColumn("delivered_at", F.array_sort(F.array_distinct(F.flatten(
                F.collect_set("delivered_at").over(path)))))
            .withColumn("place", F.row_number().over(path.orderBy(F.desc("landed_at"))))
            .where("place = 1").drop("place"))


def delivery_report(target: DataFrame) -> DataFrame:
    """Per landed path: first and latest delivery, number of deliveries, whether the latest body parses."""
    return target.select("path", F.array_min("delivered_at").alias("first_landed_at"), "landed_at",
                         F.size("delivered_at").cast("long").alias("deliveries"),
                         is_single_json_object("body").alias("parsed"))


def daily_log(site_files: DataFrame) -> DataFrame:
    """Per UTC day with deliveries: documents added, replaced, removed and rejected, and the table's size afterwards.

    Of a path's deliveries on one day the latest counts.  Each is compared with the path's
    delivery before it, so the only running total is the one over days.
    """
    files = site_files.withColumn("day", utc_date(F.col("landed_at")))
    daily = parse_bodies(keep_one_per_key(files, ["path", "day"], order_col="landed_at"))
    accepted = F.col("parsed") & is_supported_version("version")
    states = daily.select("path", "day", accepted.alias("now"),
                          F.when(accepted, plane_count(F.col("siteModel.buildings"))).otherwise(0).cast("long").alias("planes"))
    path = Window.partitionBy("path").orderBy("day")
    states = states.withColumns({"before": F.coalesce(F.lag("now").over(path), F.lit(False)),
                                 "more_planes": F.col("planes") - F.coalesce(F.lag("planes").over(path), F.lit(0))})
    days = states.groupBy("day").agg(
        F.count_if(F.expr("now AND NOT before")).alias("added"), F.count_if(F.expr("now AND before")).alias("replaced"),
        F.count_if(F.expr("before AND NOT now")).alias("removed"), F.count_if(F.expr("NOT now")).alias("rejected"),
        F.sum("more_planes").alias("more_planes"))
    # one row per day
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", "added", "replaced", "removed", "rejected",
                       F.sum(F.col("added") - F.col("removed")).over(until).alias("documents"),
                       F.sum("more_planes").over(until).alias("planes"))


def mounting_planes(site_files: DataFrame) -> DataFrame:
    """The mounting-plane table built from landed files, numbers as doubles."""
    return mounting_planes_from_documents(accepted_landed_documents(site_files))


def mounting_planes_from_documents(docs: DataFrame) -> DataFrame:
    """The landed mounting-plane table from accepted landed documents."""
    rows = mounting_plane_rows(docs)
    return rows.select(*[to_double(c).alias(c) if c in ("pitch_angle", "azimuth_angle")
                         else F.col(c) for c in LANDING_PLANE_COLUMNS])


def obstruction_rows_table(site_files: DataFrame) -> DataFrame:
    """The obstruction table built from landed files."""
    return obstruction_table(accepted_landed_documents(site_files))


def building_edges(site_files: DataFrame) -> DataFrame:
    """The building-outline table built from landed files."""
    return building_polygon_edges(accepted_landed_documents(site_files))


def roof_material_stats(site_files: DataFrame) -> DataFrame:
    """Roof statistics over the landed mounting-plane rows (planes weighted by rows)."""
    return roof_material_stats_from_documents(accepted_landed_documents(site_files))


def roof_material_stats_from_documents(docs: DataFrame) -> DataFrame:
    """Roof statistics over the mounting-plane rows of accepted landed documents."""
    planes = plane_weights(docs).where(
        F.col("roof_material_type").isNotNull())
    return grouped_describe(planes, ["roof_material_type", "site_id"],
                            ["total_roof_area", "area"], weight="w")


# ------------------------------------------------------------- schema drift

def _no_paths() -> Column:
    return F.array().cast("array<string>")


def _contains_struct(dt: T.DataType) -> bool:
    if isinstance(dt, T.StructType):
        return True
    if isinstance(dt, T.ArrayType):
        return _contains_struct(dt.elementType)
    return False


def _unknown_in(value: Column, dt: T.DataType, prefix: str) -> Column:
    """Unknown field paths inside a variant value of declared type ``dt``."""
    if isinstance(dt, T.StructType):
        obj = F.try_variant_get(value, "$", "map<string,variant>")
        known = F.array(*[F.lit(f.name) for f in dt.fields])
        unknown = F.array_except(F.coalesce(F.map_keys(obj), _no_paths()), known)
        if prefix:
            unknown = F.transform(unknown, lambda k: F.concat(F.lit(prefix), k))
        parts = [unknown]
        for f in dt.fields:
            if _contains_struct(f.dataType):
                parts.append(_unknown_in(obj[f.name], f.dataType, f"{prefix}{f.name}."))
        return F.concat(*parts)
    if isinstance(dt, T.ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.coalesce(F.flatten(F.transform(
            items, lambda e: _unknown_in(e, dt.elementType, prefix))), _no_paths())
    return _no_paths()


def unknown_field_paths(body: Column, schema: T.StructType = STORED_DOCUMENT) -> Column:
    """Dotted paths of fields in a JSON body that the declared schema does not name.

    The body is parsed once into a VARIANT; the walk then follows the declared
    tree through objects and array elements on the binary value, reporting
    only the outermost unknown path.
    """
    # a VARIANT takes no bare NaN or Infinity; the value does not matter here
    plain = F.regexp_replace(body, r"([:\[,]\s*)-?(?:NaN|Infinity)(?=\s*[,\]}])", "$1null")
    return F.array_distinct(_unknown_in(F.coalesce(F.try_parse_json(body), F.try_parse_json(plain)), schema, ""))


def schema_drift(site_files: DataFrame) -> DataFrame:
    """Unknown fields of parsed latest deliveries, with how many files carry each.

    A document that repeats a key is valid JSON; without the session setting
    made here it would not become a VARIANT and its fields would not count.
    """
    site_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    files = latest_deliveries(site_files).where(is_single_json_object("body"))
    return (files.select("path", F.explode(unknown_field_paths(F.col("body"))).alias("field_path"))
            .groupBy("field_path").agg(F.count(F.lit(1)).alias("files")))
