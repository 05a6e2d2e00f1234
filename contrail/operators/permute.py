"""Seeded random order of a table's rows, and values dealt anew among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import qcol, seeded_hash

#: Rows that one task puts in order.
PART_ROWS = 50_000


def ranked(df: DataFrame, id_column: str, seed: int, stream: int, rows: int, out: str = "rank") -> DataFrame:
    """Append each row's place, from 1, in a random order that only the ids and the seed decide.

    Rows are ordered within parts by hash; counts of the parts before give the place in the whole.
    """
    drawn = df.withColumn("_h", seeded_hash(qcol(id_column), seed=seed, stream=stream))
    drawn = drawn.withColumn("_part", F.pmod("_h", F.lit(rows // PART_ROWS + 1)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = drawn.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_h", qcol(id_column)))
    return drawn.withColumn("_place", place).join(sizes, "_part").withColumn(out, F.col("_before") + F.col("_place")).drop("_h", "_part", "_before", "_place")


def with_donors(df: DataFrame, id_column: str, columns: list[str], seed: int, out: str = "donor") -> DataFrame:
    """Append a struct of another row's ``columns``; every row gives its values to exactly one.

    So each column of the struct is a random permutation of the original
    column, nulls included, and the same under any partitioning.  Ids must be unique.
    """
    rows = df.count()
    donors = ranked(df, id_column, seed, 11, rows).select("rank", F.struct(*[qcol(c) for c in columns]).alias(out))
    return ranked(df, id_column, seed, 12, rows).join(donors, "rank").drop("rank")
