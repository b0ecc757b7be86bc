"""Removal of lines that many documents share.

Lines are compared by key: white space stripped at both ends, A-Z in lower
case.  A long key found in enough documents stays only in the newest document
(largest id) that holds it.

What is known of the keys lies in sorted runs, as in a log-structured store.
Documents come in batches, the newest first; a batch is anti-joined with the
runs, so the first batch to show a key names the document that keeps it, and
then adds a run of its own.  Once a level has ``fanout`` runs they are merged
into one run of the next level, so a key lies in few runs however many batches
there were.

Defined cases: a null text is one empty line; documents with a null id count
as one document older than all others; rows that share an id are one document;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofkit.llm.texts import ASCII_SPACE, LOWER, UPPER, documents, stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FANOUT = 3

_OLDEST = -(2 ** 63)
_RUN = "h1 long, h2 long, n_docs long, owner long"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), UPPER, LOWER)


def _hashes(key: Column) -> Column:
    """128 bits of two independently seeded hashes; keys with the same are the same."""
    return F.struct(F.xxhash64(F.lit(1), key).alias("h1"), F.xxhash64(F.lit(2), key).alias("h2"))


class LineRuns:
    """Sorted runs of line keys: in how many documents each occurs and which one keeps it."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.levels: dict[int, list[DataFrame]] = defaultdict(list)

    def all_runs(self) -> DataFrame:
        runs = [run for level in self.levels.values() for run in level]
        return reduce(DataFrame.union, runs, self.spark.createDataFrame([], _RUN))

    def totals(self) -> DataFrame:
        return self.all_runs().groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"),
                                                       F.max("owner").alias("owner"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch ``(h1, h2, doc_id)`` of documents older than those added before."""
        keys = (batch.distinct().groupBy("h1", "h2")
                .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")))
        if any(self.levels.values()):
            known = self.all_runs().select("h1", "h2").distinct()
            fresh = keys.join(known, ["h1", "h2"], "left_anti")
            again = keys.join(known, ["h1", "h2"], "left_semi").withColumn("owner", F.lit(None).cast("long"))
            keys = fresh.unionByName(again)
        self._write(keys, 0)

    def _write(self, run: DataFrame, level: int) -> None:
        self.levels[level].append(stored(run.sortWithinPartitions("h1", "h2"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged = (reduce(DataFrame.union, self.levels[level]).groupBy("h1", "h2")
                      .agg(F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")))
            self.levels[level] = []
            self._write(merged, level + 1)


def _with_shared_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int,
                       min_documents: int, batches: int) -> DataFrame:
    """``docs`` as struct ``row`` with its ``lines`` and the hashes of lines it has to drop."""
    spark = docs.sparkSession
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(_OLDEST))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    long_lines = stored(
        documents(docs, id_col, text_col)
        .select(number.alias("doc_id"), F.explode(lines).alias("line"))
        .select("doc_id", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select(_hashes(F.col("key")).alias("h"), "doc_id").select("h.*", "doc_id"), "long-lines")

    cuts = long_lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(c) for c in cuts or []}, reverse=True), None]
    runs = LineRuns(spark)
    for above, least in zip(edges, edges[1:]):
        part = long_lines
        if above is not None:
            part = part.where(F.col("doc_id") < above)
        if least is not None:
            part = part.where(F.col("doc_id") >= least)
        runs.add(part)

    shared = runs.totals().where(F.col("n_docs") >= min_documents)
    drops = (long_lines.join(shared, ["h1", "h2"]).where("doc_id < owner")
             .groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set(F.struct("h1", "h2")).alias("drops")))
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").alias("doc_id"),
                       F.col(f"`{text_col}`").alias("text"))
    return (rows.withColumn("_id", number).join(drops, "_id", "left")
            .select("row", "doc_id", lines.alias("lines"), "drops"))


def _kept_lines(min_chars: int) -> Column:
    def stays(line: Column) -> Column:
        key = line_key(line)
        return (F.length(key) < min_chars) | ~F.array_contains("drops", _hashes(key))
    return F.when(F.col("drops").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                      batches: int = BATCHES) -> DataFrame:
    """``doc_id``, ``n_lines`` before, ``n_dropped`` and the ``text`` that is left."""
    found = _with_shared_lines(docs, id_col, text_col, min_chars, min_documents, batches)
    return (found.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                         _kept_lines(min_chars).alias("kept"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def without_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                         batches: int = BATCHES) -> DataFrame:
    """``docs`` with the shared lines taken out of its text; all columns stay, null texts too."""
    found = _with_shared_lines(docs, id_col, text_col, min_chars, min_documents, batches)
    text = F.when(F.col(f"row.`{text_col}`").isNotNull(), F.array_join(_kept_lines(min_chars), "\n"))
    return found.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
                          for c in docs.columns])
