"""Exact quantiles with linear interpolation, for many columns at once.

The p-quantile of n sorted values lies at 0-based position p * (n - 1);
between two positions the value is interpolated linearly.

Plan:

1. One pass turns the columns into (column, value, copies): a long table of
   distinct values with their counts, aggregated map-side, so repeated
   values cost nothing and memory follows distinct values, not rows.
2. Distinct values are range-partitioned into parts of about ``part_rows``
   values, so the number of parts follows the data and no task sorts a
   whole column.
3. The totals of the parts give each part's starting rank; only the parts
   that hold a wanted rank are ranked at all.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import missing_to_null, qcol

# Distinct values that one task sorts.
PART_ROWS = 1_000_000


def value_counts_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value double, copies) over non-missing values of ``columns``."""
    pairs = [
        F.struct(F.lit(c).alias("column"), missing_to_null(c, df.schema[c].dataType).cast("double").alias("value"))
        for c in columns
    ]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column", "p.value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("copies")))


def sorted_parts(counts: DataFrame, amounts: list[str], part_rows: int = PART_ROWS) -> tuple[DataFrame, DataFrame]:
    """Cut a (column, value, amounts...) table of distinct values into sorted parts.

    Returns the table with its ``part`` and a table (column, part, amounts...,
    <amount>_before...) of every part's totals and the totals of all smaller
    values of the column.
    """
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = max(1, math.ceil(counts.count() / part_rows))
        # Range bounds are drawn anew when a plan is computed again, so the part numbers are stored.
        placed = (counts.repartitionByRange(parts, "column", "value")
                  .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    finally:
        counts.unpersist()
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("column", "part").agg(*[F.sum(a).alias(a) for a in amounts])
    before = {f"{a}_before": F.coalesce(F.sum(a).over(earlier), F.lit(0)) for a in amounts}
    return placed, totals.withColumns(before)


def running_total(amount: str) -> Column:
    """Sum of ``amount`` up to a row of a sorted part, without the parts before."""
    return F.sum(amount).over(Window.partitionBy("column", "part").orderBy("value")
                              .rowsBetween(Window.unboundedPreceding, 0))


def rank_of(p: float, n: int, interpolate: bool = True) -> float:
    """0-based position of the p-quantile among n sorted values.

    Without interpolation it is that of the smallest value that at least p of all values don't exceed.
    """
    if interpolate:
        return float(p) * (n - 1)
    return float(max(0, math.ceil(Decimal(repr(float(p))) * n) - 1))


def quantiles_from_counts(counts: DataFrame, probs: list[float], part_rows: int = PART_ROWS,
                          interpolate: bool = True) -> DataFrame:
    """(column, p, value) from a (column, value, copies) table; see module docstring."""
    placed, totals = sorted_parts(counts, ["copies"], part_rows)
    sizes = totals.groupBy("column").agg(F.sum("copies").alias("n")).collect()
    # Wanted 0-based ranks: floor and ceil of p * (n - 1) per column and p.
    wanted = []
    for column, n in sizes:
        for p in probs:
            pos = rank_of(p, n, interpolate)
            wanted += [(column, float(p), pos, rank) for rank in sorted({math.floor(pos), math.ceil(pos)})]
    wanted_df = counts.sparkSession.createDataFrame(wanted, "column string, p double, pos double, rank long")
    # Columns x probabilities rows at most, so both tables made of them are small.
    located = (totals.join(F.broadcast(wanted_df), "column")
               .where((F.col("rank") >= F.col("copies_before"))
                      & (F.col("rank") < F.col("copies_before") + F.col("copies")))
               .select("column", "part", "copies_before", "p", "pos", "rank"))
    needed = located.select("column", "part", "copies_before").distinct()
    ranked = (placed.join(F.broadcast(needed), ["column", "part"])
              .select("column", "part", "value", "copies",
                      (F.col("copies_before") + running_total("copies")).alias("end")))
    hits = (ranked.join(F.broadcast(located.drop("copies_before")), ["column", "part"])
            .where((F.col("rank") >= F.col("end") - F.col("copies")) & (F.col("rank") < F.col("end")))
            .groupBy("column", "p", "pos").agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    between = F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("pos") - F.floor("pos"))
    return hits.select("column", "p", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(between).alias("value"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], part_rows: int = PART_ROWS,
                    interpolate: bool = True) -> dict[tuple[str, float], float]:
    """{(column, p): value} exact quantiles (null/NaN ignored), interpolated or else values of the column.

    The result is small (columns x probabilities) and is returned to the
    caller; the distinct-value table it is computed from stays distributed.
    """
    if not columns:
        return {}
    rows = quantiles_from_counts(value_counts_long(df, columns), probs, part_rows, interpolate).collect()
    return {(r["column"], float(r["p"])): r["value"] for r in rows}


def exact_quantile_values(df: DataFrame, column: str, probs: list[float], **kw) -> list[float | None]:
    """The quantiles of one column as Python floats (None for an all-missing column)."""
    table = exact_quantiles(df.select(qcol(column)), [column], probs, **kw)
    return [table.get((column, float(p))) for p in probs]
