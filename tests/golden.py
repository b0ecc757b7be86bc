"""A small hand-written site model with hand-derived results (values are made up)."""

import copy
import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from roofkit.sources.schema import STORED_DOCUMENT


def edges(*ids):
    return [{"id": i} for i in ids]


GOLDEN = {
    "id": "site-1", "installationId": "inst-1", "dateCreated": "2024-01-01T00:00:00Z",
    "version": "v2", "externalSiteModelSourceId": "",
    "siteModel": {
        "buildings": [
            {"isPrimaryBuilding": True, "totalRoofArea": 300.0,
             "polygon": {"exteriorRing": {"edges": edges("b1", "b2", "b3", "b4")}},
             "mountingPlanes": [
                 {"id": "mp-1", "area": 100.0, "pitchAngle": 20.0, "azimuthAngle": 300.0,
                  "roofMaterialType": "Shingle", "centroid": {"x": 1.0, "y": 2.0, "z": 3.0},
                  "polygon": {"exteriorRing": {"edges": edges("e1", "e2", "e3")},
                              "interiorRings": [{"windingDirection": "Clockwise",
                                                 "edges": edges("i1", "i2", "i3")}]},
                  "penetrations": [{"id": "pen-1", "obstructionId": "ob-1",
                                    "ring": {"edges": edges("p1", "p2", "p3")}}]},
                 {"id": "mp-2", "area": 200.0, "pitchAngle": 50.0, "azimuthAngle": 45.0,
                  "roofMaterialType": "Shingle",
                  "polygon": {"exteriorRing": {"edges": edges("e4", "e5", "e6", "e7")},
                              "interiorRings": []},
                  "penetrations": []}]},
            {"isPrimaryBuilding": False, "totalRoofArea": 50.0,
             "polygon": {"exteriorRing": {"edges": edges("b5", "b6", "b7")}},
             "mountingPlanes": [
                 {"id": "mp-3", "area": 50.0, "pitchAngle": None, "azimuthAngle": 180.0,
                  "roofMaterialType": "None",
                  "polygon": {"exteriorRing": {"edges": edges("e8", "e9", "e10")},
                              "interiorRings": []},
                  "penetrations": []}]}],
        "obstructions": [
            {"id": "ob-1", "shapeType": "Ring", "featureName": "Rectangle", "radius": 0.0,
             "ring": {"edges": edges("o1", "o2", "o3", "o4")}},
            {"id": "ob-2", "shapeType": "Circle", "featureName": "DWV-Plastic", "radius": 12.0,
             "ring": {"edges": []}}]},
}


def golden(**changes):
    """A deep copy of the golden document."""
    doc = copy.deepcopy(GOLDEN)
    doc.update(changes)
    return doc


LANDED = datetime(2024, 1, 2, tzinfo=timezone.utc)


def stored_docs(spark, docs: dict):
    """A site_models-shaped frame from {source_file: document dict}."""
    rows = [(name, json.dumps(doc), LANDED) for name, doc in docs.items()]
    raw = spark.createDataFrame(rows, "source_file string, body string, landed_at timestamp")
    parsed = raw.select("source_file", F.from_json("body", STORED_DOCUMENT).alias("d"), "landed_at")
    return parsed.select("source_file", "d.*", "landed_at")


def landed_files(spark, files: list[tuple[str, str, datetime]]):
    """A site_files-shaped frame from (path, body, landed_at) tuples."""
    return spark.createDataFrame(files, "path string, body string, landed_at timestamp").select(
        "path", "landed_at", "body")
