"""Helpers shared by the text operators.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D), which
is what ``bytes.split()`` returns; UTF-8 keeps those bytes out of longer
characters, so texts stay bytes until code points are needed.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from roofkit.session import work_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def as_bytes(text_col: str) -> Column:
    """The text as UTF-8 bytes, null as the empty text."""
    return F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b""))


def documents(df: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Only the columns an operator reads, so that other columns cannot clash with its own."""
    return df.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"),
                     *[F.col(f"`{c}`").alias(c) for c in more])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs the running tasks only, and
    several readers do not compute the table again.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts compressed for a shuffle, about half of what the shuffle's own codec leaves."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack(t or b"") for t in texts.to_pylist()], pa.binary())


def unpacked(data: bytes, _unpack=zstandard.ZstdDecompressor().decompress) -> bytes:
    return _unpack(data)
