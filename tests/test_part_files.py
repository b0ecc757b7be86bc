"""Part files with different columns and types read as one table."""

import pytest

from roofkit.sources.part_files import ConflictingTypesError, read_part_files


def write(spark, folder, *tables):
    for rows, schema in tables:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_every_column_and_value_is_kept(spark, tmp_path):
    folder = str(tmp_path / "parts")
    write(spark, folder, ([(1, "a", 1.5)], "id int, name string, size float"),
          ([(True, 2 ** 40)], "flag boolean, id long"), ([(7, 0.1, [(1,)])], "size int, `more here` double, list array<struct<x: int>>"),
          ([([(5, "y")],)], "list array<struct<x: long, y: string>>"), ([], "never string"))
    df = read_part_files(spark, folder)
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "size": "double", "flag": "boolean", "more here": "double",
                               "list": "array<struct<x:bigint,y:string>>", "never": "string"}
    got = {(r["id"], r["name"], r["size"], r["flag"], r["more here"], str(r["list"])) for r in df.collect()}
    assert got == {(1, "a", 1.5, None, None, "None"), (2 ** 40, None, None, True, None, "None"),
                   (None, None, 7.0, None, 0.1, "[Row(x=1, y=None)]"), (None, None, None, None, None, "[Row(x=5, y='y')]")}


@pytest.mark.parametrize("a,b", [("string", "boolean"), ("long", "double"), ("timestamp", "string"), ("array<int>", "int")])
def test_types_that_conflict_stop_with_the_columns_name(spark, tmp_path, a, b):
    folder = str(tmp_path / "parts")
    write(spark, folder, ([(1, None)], f"id int, odd_one {a}"), ([(2, None)], f"id int, odd_one {b}"))
    with pytest.raises(ConflictingTypesError, match="odd_one"):
        read_part_files(spark, folder)
