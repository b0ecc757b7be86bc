"""Hard negatives: for an anchor and a positive, rows of other labels that score almost as high.

A score is an inner product.  An anchor's positives are the best rows of its own
label.  A hard negative scores high, but within a window below the positive: a
row that scores higher is often a positive with a wrong label.

The rows are searched through an inverted multi-index.  A vector is cut into two
halves, each half has a codebook, and the pair of the nearest codewords is the
row's cell.  An inner product with a half is at most that with its codeword, plus
the anchor's length times the largest distance from the codeword.  A heap visits
the cells by the sum of both bounds, highest first, and stops once no cell left
can change the result, so results are exact.

Rows are dealt into blocks of bounded size, each with an index of its own, and the
anchors pass through every block.  What a block finds is merged by rank.  The first
search finds the positives, the second the negatives of their windows.

The codebooks are fitted on about ``SAMPLE_ROWS`` rows, chosen by their id's hash.
They only decide how soon a search stops, never what it finds.

Defined cases: rows without id, label or vector, or with a component that is null
or not finite, take no part; a shorter vector counts as padded with zeros; repeated
ids are rows of their own, but one anchor; a row is never its anchor's positive
when it has the anchor's id; scores are exact up to 2 ** 53; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roofkit.llm.texts import stored

POSITIVES, NEGATIVES = 5, 10
#: A negative's score in hundredths of the positive's.
WINDOW = (30, 90)
CODEWORDS = 16
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 200_000


def codebook(halves: np.ndarray, size: int = CODEWORDS, steps: int = 10) -> np.ndarray:
    """Codewords of a sample by k-means, begun at rows spread over it."""
    words = np.unique(halves[np.linspace(0, len(halves) - 1, size).astype(int)], axis=0)
    for _ in range(steps):
        nearest = _nearest(halves, words)[0]
        words = np.array([halves[nearest == i].mean(axis=0) if (nearest == i).any() else word
                          for i, word in enumerate(words)])
    return words


def _nearest(halves: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each half and the distance to it."""
    nearest = ((words ** 2).sum(axis=1) - 2 * halves @ words.T).argmin(axis=1)
    return nearest, np.linalg.norm(halves - words[nearest], axis=1)


class MultiIndex:
    """A block of rows in the cells of two codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.middle = books, vectors.shape[1] // 2
        codes, self.radii = [], []
        for half, words in zip(self.halves(vectors), books):
            nearest, distances = _nearest(half, words)
            radii = np.full(len(words), -np.inf)
            np.maximum.at(radii, nearest, distances)
            codes.append(nearest)
            self.radii.append(radii)
        cells = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort([ids, cells])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.begins = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., :self.middle], vectors[..., self.middle:]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Upper bound and rows of each cell that has rows, highest bound first."""
        orders, bounds = [], []
        for half, words, radii in zip(self.halves(anchor), self.books, self.radii):
            bound = words @ half + np.linalg.norm(half) * radii
            order = np.argsort(-bound)[:int(np.isfinite(radii).sum())]
            orders.append(order.tolist())
            bounds.append(bound[order].tolist())
        heap, n_second = [(-bounds[0][0] - bounds[1][0], 0, 0)], len(self.books[1])
        while heap:
            bound, i, k = heappop(heap)
            cell = orders[0][i] * n_second + orders[1][k]
            if self.begins[cell] < self.begins[cell + 1]:
                yield -bound, slice(self.begins[cell], self.begins[cell + 1])
            # each pair is reached from one other only
            if k + 1 < len(bounds[1]):
                heappush(heap, (-bounds[0][i] - bounds[1][k + 1], i, k + 1))
            if k == 0 and i + 1 < len(bounds[0]):
                heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))

    def best(self, anchor: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray],
             windows: list[tuple[float, float]], n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and ids of the first ``n`` rows in each window of scores, among those ``wanted``."""
        least, most = min(w[0] for w in windows), max(w[1] for w in windows)
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        for bound, rows in self.cells(anchor):
            if bound + 1 < least:  # scores are whole numbers, so this covers rounding
                break
            found = self.vectors[rows] @ anchor
            new = np.flatnonzero((found >= least) & (found <= most))
            if len(new) and len(new := new[wanted(self.labels[rows][new], self.ids[rows][new])]):
                scores, ids = np.append(scores, found[new]), np.append(ids, self.ids[rows][new])
                chosen = [self._first(scores, ids, window, n) for window in windows]
                kept = np.unique(np.concatenate(chosen))
                least = min(scores[c[-1]] if len(c) == n else window[0] for c, window in zip(chosen, windows))
                scores, ids = scores[kept], ids[kept]
        return [(scores[c], ids[c]) for c in (self._first(scores, ids, window, n) for window in windows)]

    @staticmethod
    def _first(scores: np.ndarray, ids: np.ndarray, window: tuple[float, float], n: int) -> np.ndarray:
        inside = np.flatnonzero((scores >= window[0]) & (scores <= window[1]))
        return inside[np.lexsort([ids[inside], -scores[inside]])[:n]]


def _search(books: list[np.ndarray], n: int, window: tuple[int, int] | None) -> Callable:
    """For rows sorted by block, those to index before the anchors: what each anchor finds in the block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, index = None, [], None
        for batch in batches:
            blocks, anchors = batch["block"].to_numpy(), batch["positives"].is_valid().to_numpy(False)
            edges = np.flatnonzero(np.diff(2 * blocks + anchors, prepend=-1)).tolist()
            vectors = batch["vector"].flatten().to_numpy().reshape(len(blocks), -1)
            ids, labels, found = batch["id"].to_numpy(), batch["label"].to_numpy(), []
            for i, k in zip(edges, [*edges[1:], len(blocks)]):
                if blocks[i] != block:
                    block, rows, index = blocks[i], [], None
                if not anchors[i]:
                    rows.append((ids[i:k], labels[i:k], vectors[i:k]))
                    continue
                if rows:
                    index, rows = MultiIndex(*map(np.concatenate, zip(*rows)), books), []
                if index:
                    positives = batch["positives"].slice(i, k - i).to_pylist()
                    for own in zip(ids[i:k].tolist(), labels[i:k], vectors[i:k], positives):
                        found += _found(index, n, window, *own)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)],
                                             ["anchor_id", "positive", "score", "id"])
    return search


def _found(index: MultiIndex, n: int, window: tuple[int, int] | None, anchor: int, label: int,
           vector: np.ndarray, positives: list[int]) -> list[tuple]:
    """``(anchor, place of the positive, score, id)`` of what one anchor finds in one block."""
    if window is None:
        same = lambda labels, ids: (labels == label) & (ids != anchor)
        results = index.best(vector, same, [(-np.inf, np.inf)], n)
    else:
        low, high = window
        windows = [(-(-low * p // 100), high * p // 100) for p in positives]
        results = index.best(vector, lambda labels, ids: labels != label, windows, n)
    return [(anchor, place, int(score), own) for place, (scores, ids) in enumerate(results)
            for score, own in zip(scores.tolist(), ids.tolist())]


def _ranked(found: DataFrame, n: int) -> DataFrame:
    """The first ``n`` of what all blocks found, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The first ``negatives`` of each anchor and positive.

    ``is_anchor`` chooses the anchors by the columns of ``rows``.  Vectors are compared as whole numbers,
    256 to one.  ``positive`` is the positive's place among those of its anchor.
    """
    spark = rows.sparkSession
    own = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
                      F.col(f"`{vector_col}`").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    own = own.where("id IS NOT NULL AND label IS NOT NULL").where(F.coalesce(finite, F.lit(False)))
    n_rows, width = own.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 2)
    padding = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    own = own.withColumn("vector", F.concat(whole_numbers("vector"), padding))

    part = F.pmod(F.xxhash64("id"), F.lit(max(1, n_rows // SAMPLE_ROWS)))
    sample = np.array([r[0] for r in own.where(part == 0).select("vector").limit(2 * SAMPLE_ROWS).collect()])
    halves = (sample[:, :width // 2], sample[:, width // 2:]) if len(sample) else [np.zeros((1, width // 2)),
                                                                                  np.zeros((1, width - width // 2))]
    books = [codebook(half) for half in halves]

    n_blocks = max(-(-n_rows // block_rows), int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = own.select(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(n_blocks)).cast("int").alias("block"), "id", "label", "vector",
                        F.lit(None).cast("array<long>").alias("positives"))
    anchors = own.where("is_anchor").dropDuplicates(["id"]).select("id", "label", "vector")

    def searched(queries: DataFrame, n: int, scores: tuple[int, int] | None) -> DataFrame:
        everywhere = queries.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
                                    "id", "label", "vector", "positives")
        return (blocks.union(everywhere).repartitionById(n_blocks, "block")
                .sortWithinPartitions("block", F.col("positives").isNotNull())
                .mapInArrow(_search(books, n, scores), "anchor_id long, positive long, score long, id long"))

    first = stored(_ranked(searched(anchors.withColumn("positives", F.array().cast("array<long>")), positives, None), positives)
                   .select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score")), "positives")
    scores = first.groupBy("anchor_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))
    found = _ranked(searched(anchors.join(scores, F.col("id") == F.col("anchor_id")), negatives, window), negatives)
    return (found.withColumn("place", F.col("positive").cast("int") + 1).join(first, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score"), F.col("place").alias("positive")))
