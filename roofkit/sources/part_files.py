"""A folder of parquet files whose columns and types differ, read as one table.

Exports change: columns come and go, and a number outgrows its type.  Spark takes the
schema of one file or stops at the first difference.  Here the schemas of all files are
read in parallel, only the different ones reach the driver, and the folder is then read
in one scan with a schema that holds every value of every file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
_WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class ConflictingTypesError(TypeError):
    """Two files give a column types that no common type can hold."""


def common_type(a: T.DataType, b: T.DataType, column: str) -> T.DataType:
    """The type that holds all values of both, or an error that names the column."""
    if a == b:
        return a
    if isinstance(a, _WHOLE_NUMBERS) and isinstance(b, _WHOLE_NUMBERS):
        return max(a, b, key=lambda t: _WHOLE_NUMBERS.index(type(t)))
    kinds = {type(a), type(b)}
    # a double holds every whole number of up to 32 bits, but not every bigint
    if kinds & {T.DoubleType, T.FloatType} and kinds <= {T.DoubleType, T.FloatType, *_WHOLE_NUMBERS[:3]}:
        return T.DoubleType()
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return common_schema(a, b, f"{column}.")
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType, column))
    raise ConflictingTypesError(f"column {column} is {a.simpleString()} in one file and {b.simpleString()} in another")


def common_schema(a: T.StructType, b: T.StructType, prefix: str = "") -> T.StructType:
    """Every field of both, by name and in the order of their first file."""
    other = {f.name: f.dataType for f in b}
    fields = [T.StructField(f.name, common_type(f.dataType, other[f.name], prefix + f.name) if f.name in other else f.dataType)
              for f in a]
    return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in b if f.name not in a.names])


def _file_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = set()
        for uri in batch["path"].to_pylist():
            files, name = FileSystem.from_uri(uri)
            schema = pq.read_schema(name, filesystem=files)
            own = (schema.metadata or {}).get(_SPARK_SCHEMA)
            found.add(own.decode() if own else from_arrow_schema(schema, prefer_timestamp_ntz=False).json())
        yield pa.RecordBatch.from_pydict({"schema": sorted(found)})


def read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """All parquet files of a folder as one table; a column is null in rows whose file lacks it.

    Raises :class:`ConflictingTypesError` where types can't be reconciled.  File schemas are read
    through Arrow, which fails, naming the address, on a file system that it does not know.
    """
    files = spark.read.parquet(folder).inputFiles()
    paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(
        min(len(files), spark.sparkContext.defaultParallelism * 4))
    schemas = [r["schema"] for r in paths.mapInArrow(_file_schemas, "schema string").distinct().orderBy("schema").collect()]
    merged = reduce(common_schema, [T.StructType.fromJson(json.loads(s)) for s in schemas])
    return spark.read.schema(merged).parquet(folder)
