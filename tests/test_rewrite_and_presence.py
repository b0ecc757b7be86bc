"""Corrected JSON documents, and obstructions predicted from others like them."""

import json
import math

import pyarrow.parquet as pq

from roofkit import queries as q
from roofkit.plans.presence import predict_presence

from conftest import data_dir
from test_landing_bruteforce import number
from test_outlines_and_placement import planes_of


def plain(value):
    """Without missing fields; NaN is missing too, but elements of arrays stay."""
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items() if v is not None and v == v}
    return [plain(v) for v in value] if isinstance(value, list) else None if value != value else value


def corrected(value, low, high):
    found = number(value)
    return None if found is None or math.isinf(found) else min(max(found, low), high)


def test_documents_keep_all_but_their_angles(spark):
    folder = data_dir("odd")
    want = {}
    for r in pq.read_table(f"{folder}/site_models.parquet").to_pylist():
        key = r.pop("source_file")
        del r["landed_at"]
        if r["version"] in ("v1", "v2", "v3"):
            for _, _, plane in planes_of(r["siteModel"]):
                plane["pitchAngle"] = corrected(plane["pitchAngle"], 30.0, 45.0)
                plane["azimuthAngle"] = corrected(plane["azimuthAngle"], 90.0, 270.0)
            want[key] = plain(r)
    got = {r.source_file: plain(json.loads(r.document)) for r in q.corrected_site_documents(spark, folder).collect()}
    assert got == want


def test_a_records_own_answer_never_counts(spark):
    rows = [(1, "Circle", "Vent", 2.0), (2, "Circle", "Vent", 3.0), (3, "Circle", "Vent", 0.0), (4, "Circle", "Vent", None),
            (5, "Circle", "Rare", 0.0), (6, None, None, float("nan")), (7, "Ring", None, 0.0), (8, "Ring", None, -1.0),
            (9, "Ring", "Other", 5.0)]
    df = spark.createDataFrame(rows, "obstruction_key long, shape_type string, feature_name string, radius double")
    got = {r.obstruction_key: (r.has_obstruction, r.predicted) for r in predict_presence(df).collect()}
    # 1 and 2 tie among the others of the pair and of the shape; most of all others have none
    assert got == {1: (True, False), 2: (True, False), 3: (False, True), 4: (None, True), 5: (False, True), 6: (None, False),
                   7: (False, False), 8: (False, False), 9: (True, False)}


def test_predictions_are_as_good_as_the_records_allow(spark):
    rows = q.obstruction_presence_model(spark, data_dir("sf0.1")).where("has_obstruction IS NOT NULL").collect()
    right, real = (sum(r.predicted == r.has_obstruction for r in rows), sum(r.has_obstruction for r in rows))
    assert len(rows) >= 300 and right >= max(real, len(rows) - real) - 0.02 * len(rows)
