"""Removal of word sequences that an earlier document, or the same one, has already.

Windows are found by doubling their length.  Runs of 5 words that occur once are
dropped; the others are extended to 10 words, on either side, and only those
that still repeat to 20, where the earliest of equal windows stays and the
others go.  Nothing longer has to be tried, as a longer repeat is made up of
repeated windows of 20.  Windows are equal when two independent hashes of 64 bits
are; runs that share the first hash by chance are only followed in vain.

Of the 5-word runs only the anchors of the 20-word windows are followed (see
``passages``).  A worker settles equal windows among its own documents first,
so a passage that very many documents share is sent on once per task.

Defined cases: a null or empty text has no words; texts below 20 words stay
whole; rows with the same id and text do not repeat one another; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from xxhash import xxh3_128_digest

from roofkit.llm.passages import (anchor_of_windows, covered, later_copies, numbered, removed_windows, repeated,
                                  run_hashes, with_texts, without_copies)
from roofkit.llm.texts import stored, unpacked

SHORT = 5
DOUBLED = 2 * SHORT
WINDOW = 2 * DOUBLED
ROWS_AT_ONCE = 2_000_000


def _short_runs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the run of 5 words from each word on; the first alone is enough to find candidates."""
    words = np.frombuffer(b"".join(map(xxh3_128_digest, text.split())), np.uint64).reshape(-1, 2)
    return run_hashes(words[:, 0], SHORT), run_hashes(words[:, 1], SHORT)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text, with the hashes of the runs twice as long to their right and left."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            rows = batch.slice(begin, 1000)
            for doc, text in zip(rows["doc"].to_pylist(), rows["text"]):
                short, _ = _short_runs(text.as_py())
                at = np.unique(anchor_of_windows(short, WINDOW - SHORT + 1))
                if not len(at):
                    continue
                longer = run_hashes(short, 2, SHORT)
                right = longer[np.minimum(at, len(longer) - 1)]
                left = longer[np.maximum(at - SHORT, 0)]
                for column, values in zip(columns, (np.full(len(at), doc), at, short[at], right, left)):
                    column.append(values)
            if columns[0]:
                doc, at, *hashes = (np.concatenate(c) for c in columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(at.astype(np.int32)), *(pa.array(h.view(np.int64)) for h in hashes)],
                    ["doc", "at", "short", "right", "left"])


def _settled(rows: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Windows to compare with other workers', and runs of windows that repeat an earlier one in ``rows``."""
    if not rows:
        return
    index = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
    docs, parts = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
    start, hashes, checks = (np.concatenate([r[i] for r in rows]) for i in (2, 3, 4))
    order = np.lexsort((start, docs[index], checks, hashes))
    same = np.zeros(len(order), bool)
    same[1:] = (np.diff(hashes[order]) == 0) & (np.diff(checks[order]) == 0)
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    doc_in_order, start_in_order = docs[index[order]], start[order]
    later = np.zeros(len(order), bool)
    later[order] = same & ((doc_in_order != doc_in_order[first]) | (start_in_order != start_in_order[first]))
    keep = np.flatnonzero(~later)
    yield _found(docs[index[keep]], parts[index[keep]], start[keep], np.ones(len(keep)), hashes[keep], checks[keep], False)
    # starts ascend within a row, so a run ends where the row or the sequence does
    gone = np.flatnonzero(later)
    if len(gone):
        new = np.ones(len(gone), bool)
        new[1:] = (np.diff(index[gone]) != 0) | (np.diff(start[gone]) != 1)
        begin = np.flatnonzero(new)
        yield _found(docs[index[gone[begin]]], parts[index[gone[begin]]], start[gone[begin]],
                     np.diff(np.append(begin, len(gone))), parts[index[gone[begin]]].view(np.uint64),
                     np.zeros(len(begin), np.uint64), True)


def _found(doc, part, start, n, key, check, settled: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(part), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
         pa.array(key.view(np.int64)), pa.array(check.view(np.int64)), pa.array(np.full(len(doc), settled))],
        ["doc", "part", "start", "n", "key", "check", "settled"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows whose runs of 10 words repeat, as hashes of 20 words."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(batch[c] for c in ("doc", "part", "text", "right", "left", "copied"))):
            doc, part, text, right, left, copied = (v.as_py() for v in row)
            if part in (copied or ()):
                continue
            short, check = _short_runs(unpacked(text))
            anchor = anchor_of_windows(short, WINDOW - SHORT + 1)
            start = np.arange(len(anchor))
            alive = np.array([np.isin(np.arange(len(short)), side) for side in (right, left)])
            start = start[alive[(start + DOUBLED < anchor).astype(np.int8), anchor]]
            if len(start):
                hashes = [run_hashes(run_hashes(h, 2, SHORT), 2, DOUBLED)[start] for h in (short, check)]
                rows.append((doc, part, start, *hashes))
                held += len(start)
        if held > ROWS_AT_ONCE:
            yield from _settled(rows)
            rows, held = [], 0
    yield from _settled(rows)


_RESULT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                      StructField("text", BinaryType())])


@F.arrow_udf(_RESULT)
def _without(texts: pa.Array, found: pa.Array) -> pa.Array:
    counts, removed, kept = [], [], []
    for text, runs_found in zip(texts, found):
        words = unpacked(text.as_py()).split()
        gone = covered(runs_found.as_py(), len(words), WINDOW)
        counts.append(len(words))
        removed.append(int(gone.sum()))
        kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.binary())], ["n_words", "n_removed", "text"])


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left, its words joined by one space."""
    texts = numbered(docs, id_col, text_col)
    copies = stored(later_copies(texts), "later-copies")
    anchors = texts.select("doc", "text").mapInArrow(
        _anchors, "doc long, at int, short long, right long, left long")
    side = F.explode(F.array(F.struct(F.col("right").alias("run"), F.lit(0).alias("side")),
                             F.struct(F.col("left").alias("run"), F.lit(1).alias("side"))))
    doubled = stored(repeated(anchors, "short").select("doc", "at", side.alias("s")).select("doc", "at", "s.*"),
                     "doubled-runs")
    alive = (repeated(doubled, "run", "side").groupBy("doc")
             .agg(F.collect_list(F.when(F.col("side") == 0, F.col("at"))).alias("right"),
                  F.collect_list(F.when(F.col("side") == 1, F.col("at"))).alias("left")))
    windows = (with_texts(texts, without_copies(alive, copies), "inner", ("doc",))
               .select("doc", "part", "text", "right", "left", "copied").mapInArrow(
                   _windows, "doc long, part long, start int, n int, key long, check long, settled boolean"))
    in_order = Window.partitionBy("key", "check", "settled").orderBy("doc", "start")
    found = windows.withColumn("place", F.rank().over(in_order)).where("settled OR place > 1")
    return (with_texts(texts, removed_windows(found, copies), "left")
            .select("doc_id", _without("text", "runs").alias("r")).select("doc_id", "r.*"))
