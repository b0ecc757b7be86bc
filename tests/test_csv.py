"""CSV folders: large tables are spread over files that single tasks can read."""

from __future__ import annotations

from pyspark.sql import functions as F

from roofkit.sources.csv import ROWS_PER_FILE, read_csv, write_csv


def test_a_file_holds_a_limited_number_of_rows(spark, tmp_path):
    n = 2 * ROWS_PER_FILE + 7
    table = spark.range(0, n, 1, 1).withColumn("note", F.concat(F.lit('first line\n"second", '), "id"))
    write_csv(table, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), table.schema)
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sorted(sizes) == [7, ROWS_PER_FILE, ROWS_PER_FILE]
    assert back.exceptAll(table).isEmpty() and back.count() == n
