"""Relational-export jobs against reference SQL over the same tables."""

import pytest

from roofkit import queries as q
from roofkit.plans import flat

from conftest import assert_same_rows, data_dir, duck

CASES = [
    (q.flat_latest_planes, flat.FLAT_LATEST_PLANES_SQL),
    (q.flat_distinct_edges, flat.FLAT_DISTINCT_EDGES_SQL),
    (q.flat_orphan_edges, flat.FLAT_ORPHAN_EDGES_SQL),
    (q.flat_plane_ring_edges, flat.FLAT_PLANE_RING_EDGES_SQL),
    (q.flat_mounting_plane_table, flat.FLAT_MOUNTING_PLANE_TABLE_SQL),
    (q.flat_material_stats, flat.FLAT_MATERIAL_STATS_SQL),
    (q.flat_material_stats_by_plane, flat.FLAT_MATERIAL_STATS_BY_PLANE_SQL),
    (q.flat_correct_angles, flat.FLAT_CORRECT_ANGLES_SQL),
    (q.flat_penetration_obstructions, flat.FLAT_PENETRATION_OBSTRUCTIONS_SQL),
    (q.flat_plane_edge_counts, flat.FLAT_PLANE_EDGE_COUNTS_SQL),
    (q.flat_has_obstruction, flat.FLAT_HAS_OBSTRUCTION_SQL),
    (q.flat_obstruction_profile, flat.FLAT_OBSTRUCTION_PROFILE_SQL),
    (q.flat_integrity_summary, flat.FLAT_INTEGRITY_SUMMARY_SQL),
    (q.csv_round_trip, flat.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
