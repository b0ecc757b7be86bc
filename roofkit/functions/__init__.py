"""Column expressions used by the jobs; all are built-in Spark expressions."""

from roofkit.functions.clean import (AZIMUTH_RANGE, PITCH_RANGE, SENTINELS, SUPPORTED_VERSIONS,
                                     clamp, double_of, element_count, is_sentinel,
                                     is_supported_version, nan_to_null, non_null_count,
                                     nullify_empty_arrays, nullify_sentinels, to_double)

__all__ = ["AZIMUTH_RANGE", "PITCH_RANGE", "SENTINELS", "SUPPORTED_VERSIONS", "clamp",
           "double_of", "element_count", "non_null_count", "is_sentinel", "is_supported_version", "nan_to_null",
           "nullify_empty_arrays", "nullify_sentinels", "to_double"]
