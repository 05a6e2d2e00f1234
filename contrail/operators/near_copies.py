"""Rows that repeat another row's values under a new id, with at most one of some columns changed.

Two rows that differ in one column agree once that column is left out.  So each
distinct row gets one key for every column that may differ, made of all the
others; rows that share a key are near copies.  Equal rows are merged before,
which leaves a key no more rows than its left-out column has values.

The columns that may differ come in two halves, and near copies agree in one of
them.  So rows are only shuffled twice, by either half and the fixed columns, and
just those that meet another row get keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import qcol

#: Columns are hashed twice, into 128 bits.
_HASHES = 2


def _hashes(columns: list[Column], first: int) -> list[list[Column]]:
    """For every column its two hashes; a null hashes like no value, and the same value otherwise in each column."""
    return [[F.xxhash64(F.lit(h), F.lit(i), column) for h in range(_HASHES)] for i, column in enumerate(columns, first)]


def _xor(hashes: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), hashes)


def _meeting(rows: DataFrame) -> DataFrame:
    """The rows that share ``half`` and ``agreed`` with another row."""
    place = Window.partitionBy("half", "agreed")
    return rows.withColumn("others", F.min("first_id").over(place) < F.max("first_id").over(place)).where("others").drop("others")


def near_copies(df: DataFrame, id_column: str, may_differ: list[str]) -> DataFrame:
    """(id, repeats_id, changed) for every id whose row matches that of a smaller id.

    Rows match if all columns but the id agree, save that one of ``may_differ``
    may not.  Null equals only null, NaN only NaN.  ``repeats_id`` is the smallest
    id matched and ``changed`` the column in which the two differ, if any.  Rows of one id must be
    copies and count as one.
    """
    fixed = [qcol(c) for c in df.columns if c != id_column and c not in may_differ]
    values = [f"value{i}" for i in range(len(may_differ))]
    hashes = _hashes(fixed + [qcol(c) for c in may_differ], 0)
    whole = [f"whole{h}" for h in range(_HASHES)]
    rows = df.select(
        qcol(id_column).alias("id"), *[_xor([c[h] for c in hashes]).alias(w) for h, w in enumerate(whole)],
        *[qcol(c).alias(v) for c, v in zip(may_differ, values)],
    )
    distinct = rows.groupBy(*whole).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), *[F.any_value(v).alias(v) for v in values]).checkpoint()

    own = _hashes([F.col(v) for v in values], len(fixed))
    middle = len(own) // 2
    halves = [range(middle), range(middle, len(own))]
    agreed = [_xor([F.col(whole[0]), *[own[i][0] for i in half]]) for half in halves]
    keys = [F.array(*[F.struct(F.lit(i).alias("column"), *[F.col(w).bitwiseXOR(own[i][h]).alias(f"key{h}") for h, w in enumerate(whole)])
                      for i in half]) for half in halves if half]
    met = _meeting(distinct.select("first_id", *whole, *values, F.posexplode(F.array(*agreed)).alias("half", "agreed")))
    alike = Window.partitionBy("half", "agreed", "left_out")
    earlier = (
        met.select("first_id", "half", "agreed", F.explode(F.when(F.col("half") == 0, keys[0]).otherwise(keys[-1])).alias("left_out"))
        .withColumn("repeats_id", F.min("first_id").over(alike)).where("repeats_id < first_id")
        .groupBy("first_id").agg(F.min(F.struct("repeats_id", "left_out.column")).alias("near"))
    )
    # Of each distinct row, the smallest id that its ids repeat: a near copy's, or their own first.
    repeated = distinct.join(earlier, "first_id", "left").where("near IS NOT NULL OR first_id < last_id")
    names = F.array(*[F.lit(c) for c in may_differ])
    return (
        rows.select("id", *whole).join(repeated.select(*whole, "first_id", "near"), whole)
        .select("id", F.coalesce("near.repeats_id", "first_id").alias("repeats_id"), F.get(names, F.col("near.column")).alias("changed"))
        .where("repeats_id < id").distinct()
    )
