"""Generic operators and column functions, on small frames built here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roofkit.functions.clean import clamp, nullify_empty_arrays, nullify_sentinels, to_double
from roofkit.operators.dedupe import keep_one_per_key
from roofkit.operators.nested import (explode_with_position, flatten_array_column, flatten_struct,
                                      normalize_records, prefix_columns, prune_schema)


def test_to_double(spark):
    texts = ["30.5", " 32.5 ", "1e2", "-1.5E-1", ".5", "7.", "", "None", "NaN", "steep", "n/a",
             None, "1.5d", "0x10", "Infinity", "+4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_double("t")).collect()]
    assert got == [30.5, 32.5, 100.0, -0.15, 0.5, 7.0, None, None, None, None, None, None,
                   None, None, None, 4.0]


def test_clamp_saturates_and_is_idempotent(spark):
    df = spark.createDataFrame([(v,) for v in [-10.0, 90.0, 270.0, 350.0, None, float("nan"), 180.0]],
                               "a double")
    once = df.select(clamp("a", 90, 270).alias("a"))
    twice = once.select(clamp("a", 90, 270).alias("a"))
    assert [r[0] for r in once.collect()] == [90.0, 90.0, 270.0, 270.0, None, None, 180.0]
    assert once.collect() == twice.collect()


def test_nullify_sentinels_is_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["", "None", "none", "NONE", " ", " Tile", None, "x"]],
                               "s string")
    assert [r[0] for r in df.select(nullify_sentinels("s")).collect()] == [
        None, None, None, "NONE", " ", " Tile", None, "x"]


def test_keep_one_per_key(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "old"), ("b", 2, "new"), ("c", 5, "only"),
            (None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    latest = sorted(tuple(r) for r in keep_one_per_key(df, ["k"], "t").collect()
                    if r["k"] is not None)
    assert latest == [("a", 1, "x"), ("b", 2, "new"), ("c", 5, "only")]
    copies = keep_one_per_key(df.where("k = 'a'"), ["k"])
    assert copies.count() == 1


def test_nested_operators(spark):
    df = spark.createDataFrame(
        [(1, {"name": "n", "geo": {"x": 1.0, "y": 2.0}}, [{"id": "a", "tags": [{"t": "p"}, None]},
                                                          None, {"id": "b", "tags": []}]),
         (2, None, [])],
        "k int, info struct<name:string, geo:struct<x:double, y:double>>, "
        "items array<struct<id:string, tags:array<struct<t:string>>>>")
    flat = flatten_struct(df, columns=["info"])
    assert flat.columns == ["k", "info_name", "info_geo_x", "info_geo_y", "items"]
    rows = explode_with_position(df, "items", "pos", "item", keep=["k"]).collect()
    assert [(r["k"], r["pos"], r["item"]["id"]) for r in rows] == [(1, 0, "a"), (1, 2, "b")]
    outer = explode_with_position(df, "items", "pos", "item", outer=True, keep=["k"])
    assert outer.count() == 4
    tags = normalize_records(df, ["items", "tags"], meta=["k", "missing"], record_prefix="tag_")
    got = [(r["k"], r["missing"], r["items_pos"], r["tags_pos"], r["tag_t"]) for r in tags.collect()]
    assert got == [(1, None, 0, 0, "p")]
    child = flatten_array_column(df, "items", ["k"])
    assert sorted(child.columns) == sorted(["k", "items_pos", "items_id", "items_tags"])
    pruned = prune_schema(df.schema, ["info.geo.y", "items.tags"])
    assert pruned.simpleString() == ("struct<k:int,info:struct<name:string,geo:struct<x:double>>,"
                                     "items:array<struct<id:string>>>")
    with pytest.raises(ValueError):
        normalize_records(df, ["items", "nope"])
    wrapped = df.select("k", F.struct(F.col("items").alias("list")).alias("box"))
    inner = normalize_records(wrapped, ["box", "list", "tags"], meta=["k"], record_prefix="t_")
    assert inner.columns == ["k", "list_pos", "tags_pos", "t_t"]


def test_small_column_helpers(spark):
    df = spark.createDataFrame([(1, [1]), (2, []), (3, None)], "k int, a array<int>")
    assert [r[0] for r in df.select(nullify_empty_arrays("a")).collect()] == [[1], None, None]
    assert prefix_columns(df, "p_", exclude=["k"]).columns == ["k", "p_a"]


def test_fields_of_every_level_are_repeated(spark):
    df = spark.createDataFrame(
        [(7, {"rows": [{"id": "p", "ref": "o1", "ring": {"edges": [{"e": 1}, {"e": 2}]}}, {"id": "q", "ring": None}]})],
        "k int, site struct<rows:array<struct<id:string, ref:string, ring:struct<edges:array<struct<e:int>>>>>>")
    edges = normalize_records(df, ["site", "rows", "ring", "edges"], meta=["k", "site.rows.id", "site.rows.none"])
    assert [tuple(r) for r in edges.select("k", "`site.rows.id`", "`site.rows.none`", "e").collect()] == [
        (7, "p", None, 1), (7, "p", None, 2)]
    child = flatten_array_column(df.select("k", "site.rows"), "rows", ["k"], ["ring", "edges"], ["id", "ref", "none"])
    assert [(r["k"], r["id"], r["ref"], r["none"], r["rows_ring_edges_e"]) for r in child.collect()] == [
        (7, "p", "o1", None, 1), (7, "p", "o1", None, 2)]
