"""Which mounting planes an obstruction stands on, seen from above.

Both lie in the same document, so the search runs inside its row and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofkit.functions.clean import double_of
from roofkit.plans.documents import document_key
from roofkit.plans.planes import leaf_type


def _is_inside(ring: Column, x: Column, y: Column, number) -> Column:
    """True when an odd number of the ring's edges pass the point on the side of greater x."""
    def passes(e: Column) -> Column:
        x1, y1, x2, y2 = (number(e[end][axis]) for end in ("start", "end") for axis in ("x", "y"))
        at_height = x1 + (y - y1) * (x2 - x1) / F.nullif(y2 - y1, F.lit(0.0))
        return F.coalesce(((y1 > y) != (y2 > y)) & (at_height > x), F.lit(False))

    return F.coalesce(F.size(F.filter(ring["edges"], passes)) % 2 == 1, F.lit(False))


def obstructions_on_planes(docs: DataFrame) -> DataFrame:
    """One row per obstruction and plane it stands on; without a plane one row with null plane columns.

    A point in a hole of a plane is not on it.  ``named`` tells whether a penetration of the
    plane refers to the obstruction.
    """
    key = document_key(docs)
    coordinate = leaf_type(docs, "buildings", "mountingPlanes", "polygon", "exteriorRing", "edges", "start", "x")
    number = lambda c: double_of(c, coordinate)
    obstructions = (docs.select(key, F.col("siteModel.buildings").alias("buildings"),
                                F.posexplode("siteModel.obstructions").alias("obstruction_pos", "o"))
                    .where("o IS NOT NULL")
                    .select(key, "buildings", "obstruction_pos", F.col("o.id").alias("ref"),
                            number(F.col("o.center.x")).alias("x"), number(F.col("o.center.y")).alias("y")))
    x, y, ref = F.col("x"), F.col("y"), F.col("ref")

    def plane(p: Column, building_pos: Column, plane_pos: Column) -> Column:
        holes = F.coalesce(F.exists(p["polygon"]["interiorRings"], lambda r: _is_inside(r, x, y, number)), F.lit(False))
        named = F.coalesce(F.exists(p["penetrations"], lambda pe: F.coalesce(pe["obstructionId"] == ref, F.lit(False))), F.lit(False))
        return F.when(_is_inside(p["polygon"]["exteriorRing"], x, y, number) & ~holes, F.struct(
            building_pos.alias("building_pos"), plane_pos.alias("plane_pos"), named.alias("named")))

    planes = F.flatten(F.filter(F.transform("buildings", lambda b, i: F.transform(
        b["mountingPlanes"], lambda p, k: plane(p, i, k))), lambda a: a.isNotNull()))
    return (obstructions.select(key, "obstruction_pos", F.explode_outer(F.filter(planes, lambda s: s.isNotNull())).alias("s"))
            .select(key, "obstruction_pos", "s.building_pos", "s.plane_pos", "s.named"))
