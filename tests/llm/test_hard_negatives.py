"""Hard negatives against a search through all rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roofkit.llm import hard_negatives as H


def made_up_vectors(clustered: bool) -> list[tuple]:
    """Vectors with few values, so that scores tie; copies, nulls and components that are not finite."""
    rnd = np.random.default_rng(1)
    vectors = rnd.integers(-3, 6, (400, 7)) / 4
    if clustered:
        vectors += 5 * rnd.integers(-1, 2, (6, 7))[rnd.integers(0, 6, 400)]
    rows = [(i, int(i * 7 % 4), v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(401, 1, [1.0, None] + [1.0] * 5, "x"), (402, 1, [float("nan")] * 7, "x"), (403, 2, [float("inf")] * 7, "x"),
             (404, None, [9.0] * 7, "x"), (405, 1, None, "x"), (None, 1, [9.0] * 7, "x"), (440, 3, [1.0, 2.0], "x"), (441, 3, [], "x"),
             rows[40], rows[41]]
    return rows


def mined_by_hand(rows) -> Counter:
    used = [(i, label, [np.floor(256 * x) for x in v] + [0] * (7 - len(v))) for i, label, v, _ in rows
            if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    result = Counter()
    for anchor, label, vector in {r[0]: r for r in used if r[0] % 20 == 0}.values():
        scored = sorted((-int(np.dot(vector, v)), i, own) for i, own, v in used)
        positives = [s for s in scored if s[2] == label and s[1] != anchor][:5]
        for place, (p, positive, _) in enumerate(positives, 1):
            found = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
            result.update((anchor, positive, rank, n[1], -p, -n[0], place) for rank, n in enumerate(found, 1))
    return result


@pytest.mark.parametrize("clustered", [False, True])
def test_equals_search_through_all_rows(spark, clustered):
    rows = made_up_vectors(clustered)
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, block string").repartition(3)
    got = H.hard_negatives(df, F.col("vec_id") % 20 == 0, block_rows=40)
    assert Counter(map(tuple, got.collect())) == mined_by_hand(rows)


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert H.hard_negatives(df, F.lit(True)).count() == 0


def test_cells_come_by_falling_bound_and_search_stops_early():
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(8, 6)) * 50
    vectors = np.round(centres[rnd.integers(0, 8, 3000)] + rnd.normal(size=(3000, 6)))
    books = [H.codebook(vectors[:, :3]), H.codebook(vectors[:, 3:])]
    index = H.MultiIndex(np.arange(3000), np.zeros(3000, int), vectors, books)
    anchor = vectors[5]
    cells = list(index.cells(anchor))
    bounds = [b for b, _ in cells]
    assert bounds == sorted(bounds, reverse=True)
    assert sum(rows.stop - rows.start for _, rows in cells) == 3000
    assert all((index.vectors[rows] @ anchor).max() <= bound + 1e-6 for bound, rows in cells)
    seen = []
    index.best(anchor, lambda labels, ids: seen.append(len(ids)) or np.ones(len(ids), bool), [(-np.inf, np.inf)], 5)
    assert sum(seen) < 1500
