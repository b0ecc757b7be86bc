"""The declared site-model document schema.

Stored documents (the ``site_models`` table) carry typed fields.  Landed JSON
files are read with the same tree, but every scalar leaf is read as text: the
JSON reader then takes numbers, booleans and strings alike as their raw text,
so one odd value never voids a whole document.  Numbers are parsed afterwards
with :func:`roofkit.functions.clean.to_double`.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
B = T.BooleanType()


def _point(num: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("x", num), T.StructField("y", num), T.StructField("z", num)])


def _ring(num: T.DataType) -> T.StructType:
    edge = T.StructType([T.StructField("id", S), T.StructField("start", _point(num)),
                         T.StructField("end", _point(num))])
    return T.StructType([T.StructField("windingDirection", S),
                         T.StructField("edges", T.ArrayType(edge))])


def _polygon(num: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("exteriorRing", _ring(num)),
                         T.StructField("interiorRings", T.ArrayType(_ring(num)))])


def site_model_document(num: T.DataType = D, text_numbers: bool = False,
                        plane_fields: tuple[str, ...] = ()) -> T.StructType:
    """Schema of one site-model document.

    ``num`` is the type of coordinates; ``text_numbers`` reads areas, radius,
    angles and the primary-building flag as text (for raw JSON).  ``plane_fields``
    are further fields of planes, read as text.
    """
    area = S if text_numbers else D
    flag = S if text_numbers else B
    penetration = T.StructType([T.StructField("id", S), T.StructField("obstructionId", S),
                                T.StructField("ring", _ring(num))])
    plane = T.StructType([
        T.StructField("id", S), T.StructField("area", area),
        T.StructField("pitchAngle", S), T.StructField("azimuthAngle", S),
        T.StructField("roofMaterialType", S),
        T.StructField("azimuthVector", _point(num)), T.StructField("centroid", _point(num)),
        T.StructField("coordinateSystem", T.StructType([T.StructField("origin", _point(num))])),
        T.StructField("polygon", _polygon(num)),
        T.StructField("penetrations", T.ArrayType(penetration)),
        T.StructField("shade", area),
        *[T.StructField(name, S) for name in plane_fields],
    ])
    building = T.StructType([
        T.StructField("isPrimaryBuilding", flag), T.StructField("totalRoofArea", area),
        T.StructField("polygon", _polygon(num)),
        T.StructField("mountingPlanes", T.ArrayType(plane)),
    ])
    obstruction = T.StructType([
        T.StructField("id", S), T.StructField("shapeType", S), T.StructField("featureName", S),
        T.StructField("center", _point(num)), T.StructField("radius", area),
        T.StructField("ring", _ring(num)),
    ])
    site_model = T.StructType([T.StructField("buildings", T.ArrayType(building)),
                               T.StructField("obstructions", T.ArrayType(obstruction))])
    return T.StructType([
        T.StructField("id", S), T.StructField("installationId", S),
        T.StructField("dateCreated", S), T.StructField("version", S),
        T.StructField("externalSiteModelSourceId", S),
        T.StructField("siteModel", site_model),
    ])


# Typed tree, as stored in the site_models table.
STORED_DOCUMENT = site_model_document()

# Text-leaf tree used to parse landed JSON bodies.
LANDED_DOCUMENT = site_model_document(num=S, text_numbers=True)

SITE_FILES_SCHEMA = T.StructType([
    T.StructField("path", S), T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", S),
])
