"""Landed JSON site-model files: latest delivery, validity and parsing.

A landing table has one row per delivery (``path``, ``landed_at``, ``body``).
A path can be delivered more than once; only its latest delivery counts.  A
body is accepted as a document when it is exactly one JSON object (surrounding
white space allowed).  Empty, truncated, array-wrapped and byte-order-mark
bodies are malformed.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roofkit.operators.dedupe import keep_one_per_key
from roofkit.sources.schema import LANDED_DOCUMENT

DOCUMENT_FIELDS = ["id", "installationId", "dateCreated", "version",
                   "externalSiteModelSourceId", "siteModel"]

# Names of files and folders that Spark's readers pass over, as a pattern for the file system.
HIDDEN_NAMES = "{[_.]*,*._COPYING_}"


def is_single_json_object(body: Column | str) -> Column:
    """True when the text is exactly one valid JSON object, white space around it allowed.

    The bare words NaN, Infinity and -Infinity are valid numbers.  Spark's JSON reader
    stops at the end of the first value, so the text is also read as an element of an
    array, which rejects a second value, and as a member of an object, which rejects
    closing brackets after it.
    """
    body = F.col(body) if isinstance(body, str) else body
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
    as_element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", options)
    as_member = F.from_json(F.concat(F.lit('{"d":'), body, F.lit(',"_end":1}')), "map<string,string>", options)
    return F.coalesce(F.from_json(body, "map<string,string>", options).isNotNull()
                      & (F.size(as_element) == 1)
                      & (F.map_keys(as_member) == F.array(F.lit("d"), F.lit("_end"))), F.lit(False))


def latest_deliveries(site_files: DataFrame) -> DataFrame:
    """One row per path: its latest delivery (repeated rows are copies)."""
    return keep_one_per_key(site_files, ["path"], order_col="landed_at")


def parse_bodies(files: DataFrame, body_col: str = "body", schema: StructType = LANDED_DOCUMENT) -> DataFrame:
    """Add ``parsed`` and the document's top-level fields parsed from the body.

    Scalar leaves are read as raw text (numbers may arrive as JSON numbers or
    as text).  Unparsed bodies get null document fields.
    """
    parsed = is_single_json_object(body_col)
    doc = F.from_json(F.col(body_col), schema, {"mode": "PERMISSIVE"})
    # spark_partition_id() is never negative, so the guard is always true; being
    # non-deterministic it stops the optimizer from copying the parse into
    # pushed-down filters and into every field reference: each body is parsed once.
    parsed_doc = F.when(F.spark_partition_id() >= 0,
                        F.struct(parsed.alias("parsed"), doc.alias("doc")))
    out = files.withColumn("_p", parsed_doc)
    ok = F.col("_p.parsed")
    return out.select(*[c for c in files.columns if c != body_col], ok.alias("parsed"),
                      *[F.when(ok, F.col("_p.doc")[f]).alias(f) for f in DOCUMENT_FIELDS])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, changed in zip(batch["path"].to_pylist(), batch["changed"].to_pylist()):
            files, name = FileSystem.from_uri(uri)
            with files.open_input_stream(name) as stream:
                body = stream.read().decode("utf-8", "replace")
            yield pa.RecordBatch.from_pydict({"path": [uri], "changed": [changed], "body": [body]})


def _hidden_files(spark: SparkSession, folder: str) -> dict[str, tuple[str, int]]:
    """Address and modification time, by path, of files below a name that Spark's readers may pass over.

    The file system picks them by pattern, level by level, so other files cost no call of their own.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[str, tuple[str, int]] = {}
    level = ["*"]
    while len(files.globStatus(hadoop_path("/".join([folder.rstrip("/"), *level])))):
        for k in range(len(level)):
            names = [folder.rstrip("/"), *level[:k], HIDDEN_NAMES, *level[k + 1:]]
            for file in files.globStatus(hadoop_path("/".join(names))):
                if file.isFile():
                    uri = urlsplit(file.getPath().toUri().toString())
                    found[uri.path] = (f"{uri.scheme}://{uri.netloc}{uri.path}", file.getModificationTime())
        level.append("*")
    return found


def read_json_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under a folder as one landed JSON document, whatever its name.

    Returns the landing layout (``path``, ``landed_at``, ``body``) with the
    file's modification time as its landing time.  Files are read whole, so
    each file is one task's unit of work and parallelism comes from the file
    count.  Spark's readers pass over names starting with ``_`` or ``.``;
    those files are read through Arrow, which fails, naming the address, on a
    file system that it does not know.
    """
    raw = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
           .text(path))
    files = raw.select(F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_modification_time").alias("landed_at"),
                       F.col("value").alias("body"))
    hidden = _hidden_files(spark, path)
    if hidden:  # a few of these names are read all the same, such as _a=1
        for uri in raw.inputFiles():
            hidden.pop(urlsplit(uri).path, None)
    if not hidden:
        return files
    more = (spark.createDataFrame(list(hidden.values()), "path string, changed long")
            .mapInArrow(_read_files, "path string, changed long, body string"))
    return files.unionByName(more.select("path", F.timestamp_millis("changed").alias("landed_at"), "body"))
