"""Join forms give the same rows as the generator forms."""

import pytest

from roofkit.plans import joins
from roofkit.plans import obstructions as O
from roofkit.plans import planes as P
from roofkit.plans.documents import accepted_documents
from roofkit.sources.tables import read_site_models

from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_join_form_equals_generator_form(spark, scale):
    docs = accepted_documents(read_site_models(spark, data_dir(scale)))
    pairs = [(joins.mounting_plane_table(docs), P.mounting_plane_table(docs)),
             (joins.obstruction_table(docs), O.obstruction_table(docs)),
             (joins.obstruction_table(docs, keep_edgeless=True),
              O.obstruction_table(docs, keep_edgeless=True))]
    for joined, generated in pairs:
        assert joined.columns == generated.columns
        assert joined.exceptAll(generated).count() == 0
        assert generated.exceptAll(joined).count() == 0


def test_repartitioning_changes_nothing(spark):
    docs = accepted_documents(read_site_models(spark, data_dir("odd")))
    a = P.mounting_plane_table(docs)
    b = P.mounting_plane_table(docs.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_generic_normalisation_equals_plane_table(spark):
    from roofkit import queries as q
    folder = data_dir("odd")
    generic = q.normalize_plane_records(spark, folder).select(
        "source_file", "buildings_pos", "mountingPlanes_pos",
        "siteModel_buildings_mountingPlanes_roofMaterialType")
    specific = q.mounting_planes(spark, folder).select(
        "source_file", "building_pos", "plane_pos", "roof_material_type")
    assert generic.count() == specific.count()
    cleaned = generic.where("siteModel_buildings_mountingPlanes_roofMaterialType NOT IN ('', 'None', 'none')")
    assert cleaned.exceptAll(specific.where("roof_material_type IS NOT NULL")).count() == 0
