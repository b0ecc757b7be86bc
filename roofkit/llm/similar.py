"""Groups of near-duplicate documents: a Jaccard join on five-word shingles.

Two documents are linked when their sets of shingles share 75 % of their union.
The links are found by T-occurrence search.  An inverted index lists the texts
that have a shingle; a text like the query lies in at least T of the lists of
the query's shingles.  DivideSkip puts the longest lists aside, merges the short
ones with a heap, and looks the texts met often enough up in the long lists by
binary search.  The count is the size of the intersection, so links are exact.

No index holds all documents.  Equal sets count once.  Sets that agree in one
of 27 bands of 3 min-hashes form a family, and only these are searched; two
linked sets miss each other in all bands with a probability below 4 in 10
million.  Each component needs one text in the index at first, so a family of
very many near copies takes one short search each.  Only texts outside the
largest component are then searched for among all.  A family too large for one
task is dealt out in blocks, each with the family's first text too.  Links between
blocks are then looked for where components still differ.  With the shingles of a
set in order of their frequency, rarest first, two linked sets share one of their
first ones (a quarter and one more), so only pairs that do are compared, each pair
by itself.  Phrases that a whole family shares are frequent and lead to no pairs.

Defined cases: A-Z are compared in lower case; fewer than five words are one
shingle; texts without words are linked with nothing and are their own
component; documents with a null id take part, but a component is named by the
smallest id that is not null; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from roofkit.llm.components import components
from roofkit.llm.passages import KEYS, numbered, possibly_in, run_hashes, with_texts
from roofkit.llm.texts import LOWER, UPPER, stored, unpacked

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_ROWS = 27, 3
BLOCK_SHINGLES = 1_000_000

_TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
_RANDOM = np.random.default_rng(2)
_TIMES = _RANDOM.integers(0, 2 ** 31, (BANDS * BAND_ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RANDOM.integers(0, 2 ** 32, (BANDS * BAND_ROWS, 1), np.uint32)
_BAND = np.arange(BANDS, dtype=np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = text.translate(_TO_LOWER).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(run_hashes(hashes, min(SHINGLE_WORDS, len(words)))) if words else hashes


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key for each band of min-hashes."""
    least = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        values = short[i:i + 4096] * _TIMES
        values += _PLUS
        np.minimum(least, values.min(axis=1), out=least)
    rows = least.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    return run_hashes(np.column_stack([rows, _BAND]).ravel(), BAND_ROWS + 1)[::BAND_ROWS + 1]


@F.arrow_udf(StructType([StructField("n_shingles", LongType()), StructField("set", LongType()),
                         StructField("bands", ArrayType(LongType()))]))
def _signature(texts: pa.Array) -> pa.Array:
    sizes, sets, bands = [], [], []
    for text in texts:
        found = shingles(text.as_py())
        sizes.append(len(found))
        sets.append(int(np.uint64(xxh3_64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None)
        bands.append(band_keys(found).view(np.int64) if len(found) else None)
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                                       pa.array(bands, pa.list_(pa.int64()))], ["n_shingles", "set", "bands"])


class Index:
    """Inverted lists of shingles, searched by DivideSkip."""

    def __init__(self) -> None:
        self.lists: dict[int, list[int]] = {}
        self.sizes: dict[int, int] = {}

    def add(self, number: int, tokens: list[int], size: int) -> None:
        """Add a text of ``size`` shingles by those that other texts may share; numbers must ascend."""
        self.sizes[number] = size
        for token in tokens:
            self.lists.setdefault(token, []).append(number)

    def linked(self, tokens: list[int], n_tokens: int) -> list[int]:
        """Numbers of the texts whose shingles share ``PERCENT`` of the union with a text of ``n_tokens``."""
        least = -(-PERCENT * n_tokens // 100)
        lists = [found for t in tokens if (found := self.lists.get(t))]
        if len(lists) < least:
            return []
        lists.sort(key=len)
        n_long = min(int(least / (0.01 * log2(len(lists[-1]) + 1) + 1)), least - 1)
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        result = []
        for number, same in groupby(merge(*short)):
            count, size = sum(1 for _ in same), self.sizes[number]
            # what the intersection must reach for this pair of sizes
            needed = -(-PERCENT * (n_tokens + size) // (100 + PERCENT))
            if count + n_long < needed or size < needed:
                continue
            for i, found in enumerate(long):
                if count + n_long - i < needed:
                    break
                at = bisect_left(found, number)
                count += at < len(found) and found[at] == number
            if count >= needed:
                result.append(number)
        return result


class Groups:
    """Disjoint sets of numbers."""

    def __init__(self, n: int) -> None:
        self.above = list(range(n))

    def top(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = self.above[self.above[i]]
            i = self.above[i]
        return i

    def join(self, i: int, k: int) -> None:
        a, b = self.top(i), self.top(k)
        self.above[max(a, b)] = min(a, b)


def shared_tokens(sets: list[np.ndarray]) -> list[list[int]]:
    """For each set those of its shingles that another one has too, by number.  The others link nothing."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = counts > 1
    return [places[shared[places]].tolist() for places in (np.searchsorted(values, s).astype(np.int32) for s in sets)]


def link_groups(sets: list[np.ndarray]) -> Groups:
    """Components of the texts' links."""
    groups, heads, tokens, sizes = Groups(len(sets)), Index(), shared_tokens(sets), list(map(len, sets))
    for i, own in enumerate(tokens):
        found = heads.linked(own, sizes[i])
        for head in found:
            groups.join(i, head)
        if not found:
            heads.add(i, own, sizes[i])
    tops = [groups.top(i) for i in range(len(sets))]
    if len(set(tops)) > 1:
        # a link between two components has an end outside the largest one
        values, counts = np.unique(tops, return_counts=True)
        largest = values[counts.argmax()]
        every = Index()
        for i, own in enumerate(tokens):
            every.add(i, own, sizes[i])
        for i, own in enumerate(tokens):
            if tops[i] != largest:
                for other in every.linked(own, sizes[i]):
                    groups.join(i, other)
    return groups


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each set to the first one of its component, for rows sorted by family and block."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("family", "block", "set", "text")))

    for _, block in groupby(rows(), key=lambda r: r[:2]):
        texts = {r[2]: r[3] for r in block}
        names = list(texts)
        groups = link_groups([shingles(unpacked(t)) for t in texts.values()])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()),
                                          pa.array([names[groups.top(i)] for i in range(len(names))], pa.int64())],
                                         ["a", "b"])


def _searched(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Run the search over ``placed(doc, part, set, family, blocks)``."""
    return stored(with_texts(possibly_in(texts, placed), placed, "inner")
                  .select("family", "set", "text", F.explode("blocks").alias("block"))
                  .repartition("family", "block").sortWithinPartitions("family", "block", "set")
                  .select("family", "block", "set", "text").mapInArrow(_search, "a long, b long"), "links")


@F.arrow_udf(ArrayType(LongType()))
def _shingle_list(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(unpacked(t.as_py())).view(np.int64) for t in texts], pa.list_(pa.int64()))


def _with_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the component of their set as ``own``."""
    return (rows.join(components(links), F.col("set") == F.col("node"), "left")
            .withColumn("own", F.coalesce("component", "set")).drop("node", "component"))


def _rarest(sets: DataFrame) -> DataFrame:
    """The first shingles of each set, rarest in the family first, with their place ``at``; unique ones are left out."""
    tokens = sets.select("family", "set", "block", "n_shingles", F.explode("tokens").alias("token"))
    often = tokens.groupBy("family", "token").agg(F.count("*").alias("n")).where("n > 1")
    of_set = Window.partitionBy("set")
    unique = F.col("n_shingles") - F.count("*").over(of_set)
    return (tokens.join(often, ["family", "token"])
            .withColumn("at", unique + F.row_number().over(of_set.orderBy("n", "token")))
            .where(f"at <= n_shingles - ceil({PERCENT} * n_shingles / 100) + 1").drop("n"))


def _linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets share ``PERCENT`` of their union."""
    a, b = (sets.select(F.col("set").alias(x), F.col("tokens").alias(f"in_{x}")) for x in "ab")
    both = F.size(F.array_intersect("in_a", "in_b"))
    return (pairs.join(a, "a").join(b, "b")
            .where(both * (100 + PERCENT) >= (F.size("in_a") + F.size("in_b")) * PERCENT).select("a", "b"))


def _links_between_blocks(texts: DataFrame, split: DataFrame, links: DataFrame) -> DataFrame:
    """Links that join components within families, for sets of different blocks."""
    now = _with_components(split, links)
    still_open = now.groupBy("family").agg(F.min("own").alias("l"), F.max("own").alias("m")).where("l < m")
    rows = now.join(still_open, "family", "left_semi")
    sets = stored(with_texts(possibly_in(texts, rows), rows, "inner")
                  .select("set", "family", "block", "n_shingles", _shingle_list("text").alias("tokens"))
                  .dropDuplicates(["set"]), "shingle-sets")
    rarest = stored(_rarest(sets), "rarest-shingles")
    # one comparison each joins most of what belongs together, and leaves fewer pairs
    heads = rarest.groupBy("family", "token").agg(F.min("set").alias("head"))
    tried = rarest.join(heads, ["family", "token"]).where("head < set").groupBy("set").agg(F.min("head").alias("head"))
    first = stored(_linked_pairs(tried.toDF("a", "b"), sets), "links")
    rows = _with_components(rarest, links.union(first))
    mixed = rows.groupBy("family", "token").agg(F.min("own").alias("l"), F.max("own").alias("m")).where("l < m")
    rows = stored(rows.join(mixed, ["family", "token"], "left_semi"), "rarest-shingles")
    a, b = (rows.select("family", "token", *[F.col(c).alias(f"{c}_{x}") for c in ("set", "block", "n_shingles", "at", "own")])
            for x in "ab")
    # both sets have to reach the overlap with what follows the first shingle they share
    reach = F.least(F.expr("n_shingles_a - at_a"), F.expr("n_shingles_b - at_b")) + 1
    pairs = (a.join(b, ["family", "token"]).where("set_a < set_b AND own_a <> own_b AND block_a <> block_b")
             .where(reach * (100 + PERCENT) >= F.expr("n_shingles_a + n_shingles_b") * PERCENT)
             .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct())
    return first.union(_linked_pairs(pairs, sets))


def _set_components(texts: DataFrame, signed: DataFrame, block_shingles: int) -> DataFrame:
    """``(node, component)`` of the sets that are linked to another."""
    sets = (signed.where("set IS NOT NULL").groupBy("set")
            .agg(F.min(F.struct(*KEYS)).alias("d"), F.first("n_shingles").alias("n_shingles"),
                 F.first("bands").alias("bands")))
    banded = sets.select("set", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set").alias("head"), F.max("set").alias("last")).where("head < last")
    families = components(banded.join(shared.select("band", "head"), "band")
                          .select(F.col("set").alias("a"), F.col("head").alias("b")))
    members = stored(signed.where("set IS NOT NULL").groupBy("set")
                     .agg(F.min(F.struct(*KEYS)).alias("d"), F.first("n_shingles").alias("n_shingles"))
                     .join(families, F.col("set") == F.col("node"))
                     .select("d.*", "set", "n_shingles", F.col("component").alias("family")), "family-members")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_blocks"))
    every_block = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    own_block = F.array(F.pmod(F.xxhash64("set"), F.col("n_blocks")).cast("int"))
    placed = members.join(sizes, "family")
    links = _searched(texts, placed.withColumn(
        "blocks", F.when(F.col("set") == F.col("family"), every_block).otherwise(own_block)))
    split = placed.where("n_blocks > 1")
    if split.isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return components(links.union(_links_between_blocks(texts, split.withColumn("block", own_block[0]), links)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    ``doc`` and ``part`` tell apart rows with the same id; ``kept`` marks the first row of a component.
    """
    texts = numbered(docs, id_col, text_col)
    signed = stored(texts.select("doc_id", *KEYS, _signature("text").alias("s")).select("doc_id", *KEYS, "s.*"),
                    "signatures")
    linked = _set_components(texts, signed, block_shingles)
    grouped = (signed.drop("bands").join(linked, F.col("set") == F.col("node"), "left")
               .withColumn("component", F.coalesce("component", "set")))
    first = (grouped.where("component IS NOT NULL").groupBy(F.col("component").alias("c"))
             .agg(F.min("doc_id").alias("component_id"), F.min(F.struct(*KEYS)).alias("head")))
    return (grouped.join(first, F.col("component") == F.col("c"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *KEYS,
                    F.coalesce(F.struct(*KEYS) == F.col("head"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near duplicates of a document with a smaller id."""
    gone = near_duplicates(docs, id_col, text_col).where("NOT kept").select(*KEYS).distinct()
    number = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(2 ** 63)))
    part = F.xxhash64(F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b"")))
    rows = (docs.select(F.struct("*").alias("row"), number.alias("doc"), part.alias("part"),
                        F.coalesce(F.col(f"`{text_col}`").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("has_words"))
            .join(gone, list(KEYS), "left_anti"))
    # of equal rows one stays
    alike = F.row_number().over(Window.partitionBy(*KEYS).orderBy("has_words"))
    return rows.withColumn("n", alike).where("n = 1 OR NOT has_words").select("row.*")
