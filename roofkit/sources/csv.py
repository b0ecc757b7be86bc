"""CSV sink and reader for flat tables.

Tables are written with a header into a folder, replacing earlier output,
with null as an empty field.  Options keep text exact: quotes are escaped by
doubling, leading and trailing spaces are kept, and timestamps carry
microseconds and their offset so that they read back equal.

Text may hold line breaks, so a reader cannot start in the middle of a file:
each file is read whole by one task.  Files therefore hold a limited number of
rows, however many rows a writing task has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROWS_PER_FILE = 50_000

_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns (structs, arrays, maps) become JSON text; CSV holds scalars only."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing what the folder held."""
    _flat(df).write.mode("overwrite").options(**_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with a declared schema."""
    return (spark.read.options(**_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))
