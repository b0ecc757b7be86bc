"""Plane tables against reference SQL over the same stored documents."""

import pytest

from roofkit import queries as q
from roofkit.plans import planes

from conftest import assert_same_rows, data_dir, duck

CASES = [
    (q.mounting_planes, planes.MOUNTING_PLANES_SQL),
    (q.mounting_plane_table, planes.MOUNTING_PLANE_TABLE_SQL),
    (q.correct_angles, planes.CORRECT_ANGLES_SQL),
    (q.plane_edge_counts, planes.PLANE_EDGE_COUNTS_SQL),
    (q.plane_exterior_edges, planes.PLANE_EXTERIOR_EDGES_SQL),
    (q.penetration_edges, planes.PENETRATION_EDGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
