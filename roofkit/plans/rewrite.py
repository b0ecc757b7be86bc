"""Site models written back as JSON documents, with pitch and azimuth corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roofkit.functions.clean import nan_to_null
from roofkit.plans.documents import DOCUMENT_COLUMNS, document_key
from roofkit.plans.planes import corrected_angle

PLANES = ("buildings", "mountingPlanes")


def _rewritten(value: Column, data_type: T.DataType, path: tuple[str, ...]) -> Column:
    """The value with NaN as null and, in each plane, both angles as corrected numbers."""
    if isinstance(data_type, T.ArrayType):
        return F.transform(value, lambda e: _rewritten(e, data_type.elementType, path))
    if isinstance(data_type, T.StructType):
        fields = {f.name: _rewritten(value[f.name], f.dataType, (*path, f.name)) for f in data_type}
        if path == PLANES:
            fields["pitchAngle"], fields["azimuthAngle"] = corrected_angle(value["pitchAngle"], value["azimuthAngle"])
        return F.when(value.isNotNull(), F.struct(*[c.alias(name) for name, c in fields.items()]))
    return nan_to_null(value) if isinstance(data_type, (T.DoubleType, T.FloatType)) else value


def corrected_documents(docs: DataFrame) -> DataFrame:
    """``document``, the JSON text of each site model; missing fields are left out, all else keeps its value."""
    site_model = _rewritten(F.col("siteModel"), docs.schema["siteModel"].dataType, ())
    fields = [F.col(name) for name, _ in DOCUMENT_COLUMNS]
    return docs.select(document_key(docs), F.to_json(F.struct(*fields, site_model.alias("siteModel"))).alias("document"))
