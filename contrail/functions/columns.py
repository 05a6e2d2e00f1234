"""Column references and missing-value tests that work for any column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name (spaces, dots, capitals)."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_integral_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.IntegralType)


def is_floating_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True where the value is null, or NaN in a floating column."""
    c = qcol(name)
    if is_floating_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_to_null(name: str, dtype: T.DataType) -> Column:
    """The column with NaN turned into null (other types unchanged)."""
    c = qcol(name)
    if is_floating_type(dtype):
        return F.when(~F.isnan(c), c)
    return c


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
