"""Cleaning operators: deduplication, column drops, label coding, imputation, logs.

Each operator takes and returns a DataFrame and is usable on its own; ``clean``
chains them in the order the training data needs:

1. remove exact repeated rows (before the id is dropped, so rows that differ
   only in id or in one rating both stay);
2. drop the id;
3. code the label, failing on values that do not map;
4. drop the ratings that leak the label;
5. fill missing arrival delays with the exact median;
6. add log(1 + minutes) of both delays, then drop the raw delays.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import presets
from contrail.functions import is_missing, is_numeric_type, missing_to_null, qcol, strip_unicode_space
from contrail.operators.quantiles import exact_quantiles
from contrail.session import workspace

log = logging.getLogger(__name__)

COPIES = "_copies"


class UnexpectedLabelsError(ValueError):
    """Raised when label values do not map to a class; ``path`` is a table (value, n) of all of them."""

    def __init__(self, column: str, count: int, path: str, examples: list):
        shown = ", ".join(repr(v) for v in examples)
        super().__init__(f"column {column!r} has {count} values that map to no class, all listed in {path}; the commonest: {shown}")
        self.path = path


class MissingColumnError(KeyError):
    """Raised when a required column is absent."""

    def __str__(self) -> str:
        return f"required column {self.args[0]!r} is absent"


# --- deduplication ---------------------------------------------------------------------------


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row; null equals null and NaN equals NaN.

    Planned as a hash aggregate over all columns, so repeated rows collapse
    map-side before the shuffle even when one row is repeated very often.
    """
    return df.dropDuplicates()


def count_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with a ``_copies`` column counting how often each was stored."""
    return df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(COPIES))


def repeated_row_count(df: DataFrame) -> int:
    """How many rows ``drop_duplicates`` removes (rows minus distinct rows)."""
    if COPIES in df.columns:
        copies = df
    else:
        copies = count_copies(df)
    value = copies.agg(F.sum(F.col(COPIES) - 1)).first()[0]
    return int(value or 0)


# --- columns ---------------------------------------------------------------------------------


def drop_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Drop the listed columns that are present (exact names); absent ones are skipped."""
    names = presets.DROPPED_COLUMNS if names is None else names
    dropped = set(names)
    return df.select(*[qcol(c) for c in df.columns if c not in dropped])


def select_by_type(df: DataFrame, id_column: str = presets.ID) -> list[tuple[str, str, int]]:
    """(column, kind, 1-based position) for string and numeric columns.

    Strings are 'categorical'; integer and floating columns other than the
    one named exactly ``id_column`` are 'numeric'.  Depends on the schema only.
    """
    out = []
    for position, field in enumerate(df.schema.fields, start=1):
        if isinstance(field.dataType, T.StringType):
            out.append((field.name, "categorical", position))
        elif is_numeric_type(field.dataType) and not isinstance(field.dataType, T.DecimalType):
            if field.name != id_column:
                out.append((field.name, "numeric", position))
    return out


# --- label -----------------------------------------------------------------------------------


def label_code(c: Column, codes: dict[str, int] | None = None) -> Column:
    """Class of a label text: trimmed of Unicode white space, lower-cased, then looked up.

    Values that match no class, and null, give null.
    """
    codes = presets.LABEL_CODES if codes is None else codes
    text = c.cast("string")

    def looked_up(norm: Column) -> Column:
        expr = F
        for name, code in codes.items():
            expr = expr.when(norm == F.lit(name), F.lit(code))
        return expr

    # Few labels have white space around them, and only those pay for trimming it.
    return looked_up(F.lower(text)).otherwise(looked_up(F.lower(strip_unicode_space(text)))).cast("int")


def encode_label(df: DataFrame, column: str = presets.LABEL, output: str = "label") -> DataFrame:
    """Add ``output`` holding the class of ``column`` (null when it does not map)."""
    return df.withColumn(output, label_code(qcol(column)))


def unexpected_labels(df: DataFrame, column: str = presets.LABEL) -> DataFrame:
    """Distinct stored label values that map to no class, with their row counts."""
    return (
        df.select(qcol(column).alias("value"))
        .where(label_code(F.col("value")).isNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_labels(df: DataFrame, column: str = presets.LABEL, strict: bool = True, examples: int = 20) -> DataFrame:
    """Return the unexpected label values; in strict mode store them all and raise if there are any."""
    bad = unexpected_labels(df, column)
    if strict and bad.head(1):
        path = workspace(df.sparkSession, "unexpected_labels", uuid.uuid4().hex)
        bad.write.parquet(path)
        stored = df.sparkSession.read.parquet(path)
        common = stored.orderBy(F.desc("n"), "value").limit(examples).collect()
        raise UnexpectedLabelsError(column, stored.count(), path, [r["value"] for r in common])
    return bad


# --- imputation and logs ---------------------------------------------------------------------


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median of the non-missing values (mean of the two middle values when even).

    Distinct values are sorted in parts, so no task holds them all.
    """
    return exact_quantiles(df, [column], [0.5]).get((column, 0.5))


def impute_median(df: DataFrame, column: str = presets.ARRIVAL_DELAY, median: float | None = None,
                  fit: DataFrame | None = None) -> tuple[DataFrame, float | None]:
    """Fill null and NaN values of ``column`` with the exact median.

    The median comes from ``fit`` (default: ``df`` itself) unless given.
    Returns the filled table and the median used; an all-missing column stays null.
    """
    if column not in df.columns:
        return df, None
    if median is None:
        median = exact_median(fit if fit is not None else df, column)
    dtype = df.schema[column].dataType
    clean = missing_to_null(column, dtype)
    filled = clean if median is None else F.coalesce(clean, F.lit(median).cast(dtype))
    return df.withColumn(column, filled), median


def log1p_or_null(c: Column) -> Column:
    """ln(1 + x); null for null, NaN, or x at or below -1.

    Computed literally as the natural log of 1 + x (not ``log1p``), so that
    values agree bit for bit with other tables built the same way; delays
    are whole minutes, where the two differ only in the last bit.
    """
    x = c.cast("double")
    return F.when((x > -1.0) & ~F.isnan(x), F.log(F.lit(1.0) + x))


def log1p_features(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Append ln(1 + x) columns (arrival first, then departure); nothing is imputed."""
    columns = columns or {presets.ARRIVAL_DELAY: presets.ARRIVAL_DELAY_LOG,
                          presets.DEPARTURE_DELAY: presets.DEPARTURE_DELAY_LOG}
    present = {src: dst for src, dst in columns.items() if src in df.columns}
    return df.withColumns({dst: log1p_or_null(qcol(src)) for src, dst in present.items()})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows with a null (or NaN) in any column."""
    any_missing = F.lit(False)
    for field in df.schema.fields:
        any_missing = any_missing | is_missing(field.name, field.dataType)
    return df.where(~any_missing)


def features_and_label(df: DataFrame, target: str = presets.LABEL, id_column: str = presets.ID
                       ) -> tuple[DataFrame, DataFrame]:
    """Split a table into (features, label) parts that both keep the row id."""
    if target not in df.columns:
        raise MissingColumnError(target)
    features = df.select(*[qcol(c) for c in df.columns if c != target])
    label = df.select(qcol(id_column), qcol(target))
    return features, label


# --- the whole cleaning job ------------------------------------------------------------------


@dataclass
class CleanResult:
    table: DataFrame
    repeated_rows_removed: int
    arrival_delays_filled: int
    arrival_delay_median: float | None


def clean(raw: DataFrame, keep_id: bool = True, strict_labels: bool = True,
          label: str = presets.LABEL, persist=None) -> CleanResult:
    """Raw survey to the cleaned table (see module docstring for the steps).

    ``keep_id`` keeps the source row's id as identity for later joins and
    splits; it is never a model feature.  ``persist`` (optional) is applied to
    the deduplicated table, which is read for the figures that the job reports (repeats removed,
    unmapped labels, missing delays), for the median, and to produce the output.
    """
    copies = count_copies(raw)
    if persist is not None:
        copies = persist(copies)
    arrival = presets.ARRIVAL_DELAY
    has_arrival = arrival in copies.columns
    figures = [
        F.sum(F.col(COPIES) - 1).alias("removed"),
        F.count_if(label_code(qcol(label)).isNull()).alias("unmapped"),
    ]
    if has_arrival:
        dtype = copies.schema[arrival].dataType
        figures.append(F.count_if(is_missing(arrival, dtype)).alias("missing"))
    stats = copies.agg(*figures).first()
    removed = int(stats["removed"] or 0)
    log.info("removed %d repeated rows", removed)
    deduped = copies.drop(COPIES)
    if stats["unmapped"] and strict_labels:
        check_labels(deduped, label, strict=True)

    coded = deduped.withColumn(label, label_code(qcol(label)))
    table = drop_columns(coded, presets.RATING_COLUMNS)
    filled_count, median = 0, None
    if has_arrival:
        filled_count = int(stats["missing"])
        median = exact_median(copies, arrival)
        log.info("filled %d missing %s with median %s", filled_count, arrival, median)
        dtype = table.schema[arrival].dataType
        value = missing_to_null(arrival, dtype)
        if median is not None:
            value = F.coalesce(value, F.lit(median).cast(dtype))
        table = table.withColumn(arrival, value)
    table = drop_columns(log1p_features(table), presets.RAW_DELAYS)
    if not keep_id:
        table = drop_columns(table, [presets.ID])
    return CleanResult(table, removed, filled_count, median)
