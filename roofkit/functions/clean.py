"""Scalar cleaning functions: sentinel nulls, number parsing, clamping, version gate.

Every function returns a Column built from JVM-side expressions, so the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing": compared exactly, case-sensitive, untrimmed.
SENTINELS = ["", "None", "none"]

# Model versions the site-model layout supports.
SUPPORTED_VERSIONS = ["v1", "v2", "v3"]

# Recommended solar mounting ranges in degrees (closed intervals).
PITCH_RANGE = (30.0, 45.0)
AZIMUTH_RANGE = (90.0, 270.0)

# A decimal or exponent number, optionally signed; surrounding white space is
# removed before matching.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: Column | str) -> Column:
    """True when the text is exactly one of the missing-value sentinels."""
    return _col(c).isin(*SENTINELS)


def nullify_sentinels(c: Column | str) -> Column:
    """Turn the exact text '', 'None' or 'none' into null; other text is kept."""
    c = _col(c)
    return F.when(~is_sentinel(c), c)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into null (SQL aggregates treat NaN as a value)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_double(c: Column | str) -> Column:
    """Parse text as a double.

    Text that spells a decimal or exponent number after trimming white space
    becomes that number; null, NaN, infinities and any other text become null.
    Numeric input is passed through with NaN turned into null.
    """
    c = _col(c)
    text = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def double_of(c: Column | str, data_type: str) -> Column:
    """Double value of a column whose type is either text or numeric."""
    c = _col(c)
    if data_type == "string":
        return to_double(c)
    return nan_to_null(c.cast("double"))


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Saturate a value into [lo, hi]; null stays null (NaN is treated as null)."""
    c = nan_to_null(_col(c).cast("double"))
    return F.when(c > F.lit(hi), F.lit(hi)).when(c < F.lit(lo), F.lit(lo)).otherwise(c)


def is_supported_version(c: Column | str) -> Column:
    """True exactly for the supported versions; null and anything else is False."""
    return F.coalesce(_col(c).isin(*SUPPORTED_VERSIONS), F.lit(False))


def element_count(c: Column | str) -> Column:
    """Number of array elements (null elements included); 0 for a null array."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def non_null_count(c: Column | str) -> Column:
    """Number of non-null array elements; 0 for a null array."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(F.filter(c, lambda x: x.isNotNull())))


def nullify_empty_arrays(c: Column | str) -> Column:
    """Turn an empty array into null; other arrays (and null) are kept."""
    c = _col(c)
    return F.when(c.isNotNull() & (F.size(c) > 0), c)
