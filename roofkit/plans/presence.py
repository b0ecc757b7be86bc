"""Whether an obstruction record is a real obstruction, learned from its shape and feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roofkit.functions.clean import nan_to_null


def predict_presence(obstructions: DataFrame, key: str = "obstruction_key") -> DataFrame:
    """``has_obstruction`` by the radius, null where that is missing, and ``predicted`` without it.

    A record is predicted as most others of its shape and feature are known to be, then, with no
    others or a tie, as most of its shape, and then as most of all.  Its own answer never counts.
    Only the counts per shape and feature are joined to the records.
    """
    rows = obstructions.select(key, "shape_type", "feature_name", (nan_to_null("radius") > 0).alias("known"))
    # +1 for each real obstruction, -1 for each record without one
    vote = F.coalesce(F.when(F.col("known"), 1).when(~F.col("known"), -1), F.lit(0)).cast("long")
    votes = rows.groupBy("shape_type", "feature_name").agg(F.sum(vote).alias("alike"))
    votes = votes.select(F.col("shape_type").alias("shape"), F.col("feature_name").alias("feature"), "alike",
                         F.sum("alike").over(Window.partitionBy("shape_type")).alias("same_shape"),
                         F.sum("alike").over(Window.partitionBy()).alias("all"))
    others = [F.nullif(F.col(c) - vote, F.lit(0)) for c in ("alike", "same_shape", "all")]
    return (rows.join(votes, F.col("shape_type").eqNullSafe(F.col("shape")) & F.col("feature_name").eqNullSafe(F.col("feature")))
            .select(key, F.col("known").alias("has_obstruction"),
                    F.coalesce(F.coalesce(*others) > 0, F.lit(False)).alias("predicted")))
