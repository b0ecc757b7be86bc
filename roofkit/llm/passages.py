"""What the two removals of repeated passages share.

A text is a sequence of units (bytes or words), and a window is a number of
consecutive units.  Two equal windows have their smallest short run of units,
by hash, at the same place.  So only these runs, the anchors, are compared
across documents: a window whose anchor occurs once occurs once itself.

Documents are told apart by their number and a hash of their text, so rows that
repeat an id do no harm; equal rows are the same document.  Anchors carry the
number alone: where texts share one, each is searched at the places of all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofkit.llm.texts import as_bytes, documents, packed

_OLDEST = -(2 ** 63)
_HASH, _PLACE = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
_MULTIPLIER, _MIXER, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(29)
KEYS = ("doc", "part")
#: Bits of the filter that keeps texts from a join they take no part in: 16 MB, whatever the input.
FILTER_BITS = 2 ** 27


def run_hashes(units: np.ndarray, count: int, step: int = 1) -> np.ndarray:
    """Hash of ``count`` hashes, ``step`` apart, from each place on."""
    n = len(units) - (count - 1) * step
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = units[:n].copy()
    for i in range(1, count):
        total *= _MULTIPLIER
        total += units[i * step:i * step + n]
    total ^= total >> _SHIFT
    total *= _MIXER
    return total ^ (total >> _SHIFT)


def anchor_of_windows(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each ``span`` consecutive hashes the place of the smallest, the first of equal ones."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    least, width = (hashes & _HASH) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    return (least & _PLACE).astype(np.int64)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - edges[::2]


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, the keys ``doc`` and ``part``, and ``text`` as bytes."""
    return (documents(docs, id_col, text_col)
            .select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_OLDEST)).alias("doc"),
                    as_bytes("text").alias("text"))
            .select("doc_id", "doc", F.xxhash64("text").alias("part"), "text"))


def later_copies(texts: DataFrame) -> DataFrame:
    """Keys of documents whose whole text a document with a smaller id has too."""
    marked = texts.select("doc", "part", F.xxhash64(F.lit(3), "text").alias("again"))
    first = marked.groupBy("part", "again").agg(F.min("doc").alias("first"))
    return marked.join(first, ["part", "again"]).where("doc > first").select(*KEYS).distinct()


def without_copies(places: DataFrame, copies: DataFrame) -> DataFrame:
    """``places`` by ``doc``, with the parts of that number that need no search, being later copies."""
    return places.join(copies.groupBy("doc").agg(F.collect_set("part").alias("copied")), "doc", "left")


def with_texts(texts: DataFrame, found: DataFrame, how: str, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``texts`` joined to what was found in them; texts are compressed while they move."""
    return texts.withColumn("text", packed("text")).join(found, list(keys), how)


def possibly_in(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` without most of those whose keys are not in ``found``, at no shuffle of the texts.

    A bitmap of fixed size has a bit set for the hash of each key in ``found``.  Its 4,096 parts
    are broadcast.  With very many keys it lets more texts through, but never drops one of ``found``.
    """
    place = F.pmod(F.xxhash64(*KEYS), F.lit(FILTER_BITS))
    bits = (found.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("bucket", "bits"))


def repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose keys occur twice or more.

    Counting first combines rows where they are, and a join, unlike a window,
    lets Spark split the partition of a very frequent key.
    """
    often = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    return rows.join(often, list(keys), "left_semi")


def removed_windows(found: DataFrame, copies: DataFrame) -> DataFrame:
    """Per document the begins and lengths of the runs of windows to remove; length -1 is to the end."""
    everything: Column = F.struct(F.lit(0).alias("start"), F.lit(-1).alias("n"))
    return (found.select(*KEYS, F.struct("start", "n").alias("run"))
            .unionByName(copies.select(*KEYS, everything.alias("run")))
            .groupBy(*KEYS).agg(F.collect_list("run").alias("runs")))


def covered(runs_found: list[dict] | None, n_units: int, window: int) -> np.ndarray:
    """Which units lie in a window to remove."""
    edges = np.zeros(n_units + 1, np.int64)
    for run in runs_found or ():
        last = n_units if run["n"] < 0 else run["start"] + run["n"] - 1 + window
        if n_units >= window:
            edges[run["start"]] += 1
            edges[last] -= 1
    return np.cumsum(edges[:-1]) > 0
