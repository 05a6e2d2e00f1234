"""Column expressions shared by the operators; all run JVM-side inside codegen."""

from contrail.functions.columns import (
    is_missing,
    is_numeric_type,
    is_integral_type,
    missing_to_null,
    qcol,
    utc_date,
)
from contrail.functions.hashing import seeded_hash, seeded_uniform
from contrail.functions.normal import normal_cdf, normal_ppf
from contrail.functions.text import strip_unicode_space

__all__ = [
    "is_missing",
    "is_numeric_type",
    "is_integral_type",
    "missing_to_null",
    "qcol",
    "utc_date",
    "seeded_hash",
    "seeded_uniform",
    "normal_cdf",
    "normal_ppf",
    "strip_unicode_space",
]
