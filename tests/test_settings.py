"""Results do not depend on the session's ANSI setting (size of a null array)."""

import pytest

from roofkit.plans import buildings, planes, relational, reports
from roofkit.plans.documents import accepted_documents
from roofkit.sources.tables import read_site_models

from conftest import data_dir

JOBS = [planes.plane_edge_counts, reports.sentinel_counts, reports.angle_range_report,
        relational.site_summary, buildings.building_entities]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_ansi_off_gives_same_rows(spark, job):
    docs = accepted_documents(read_site_models(spark, data_dir("odd")))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with_ansi = sorted(map(tuple, job(docs).collect()), key=repr)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        without = sorted(map(tuple, job(docs).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert with_ansi == without
