"""Exact, seeded, stratified splits.

A split holds out ``ceil(share * N)`` rows (double arithmetic).  Class ``c``
with ``n_c`` rows gets ``floor(H * n_c / N)`` of them; the rows still missing
go one each to the classes with the largest remainders, ties to the smaller
label.  Within a class the held-out rows are those first in the order of a
seeded 64-bit hash of the row id (then the id), so membership depends only on
the data and the seed, never on partitioning or retries.

Finding "the first q rows of a class" must not rank a whole class in one
task.  Rows are put in hash buckets (the top bits of the hash, so bucket
order agrees with hash order; the number of buckets grows with the largest
class so that a bucket holds about 50,000 rows).  Per-(class, bucket)
counts give, per class, the bucket where the quota runs out and how many of
its rows are still needed; only these few numbers reach the driver.  Rows
in earlier buckets are in, rows in later buckets are out, and only the
boundary bucket is ranked with a window, in a side table of bounded size
that is broadcast back by id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail import presets
from contrail.functions import qcol, seeded_hash
from contrail.operators.prepare import MissingColumnError

HASH = "_split_hash"
BUCKET = "_split_bucket"


class SplitError(ValueError):
    """Raised when a table cannot be split as asked."""


def holdout_size(rows: int, share: float) -> int:
    """ceil(share * rows) in double arithmetic."""
    return int(math.ceil(float(share) * float(rows)))


def class_quotas(class_counts: dict, size: int) -> dict:
    """Largest-remainder allocation of ``size`` rows to classes by their counts."""
    total = sum(class_counts.values())
    if total == 0:
        return {c: 0 for c in class_counts}
    base = {c: (size * n) // total for c, n in class_counts.items()}
    remainder = {c: (size * n) % total for c, n in class_counts.items()}
    missing = size - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-remainder[c], c))[:missing]:
        base[c] += 1
    return base


def _class_counts(df: DataFrame, label: str) -> dict:
    rows = df.groupBy(qcol(label).alias("label")).agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {r["label"]: int(r["n"]) for r in rows}
    if None in counts:
        raise SplitError(f"label column {label!r} has {counts[None]} null values")
    small = sorted(c for c, n in counts.items() if n < 2)
    if small:
        raise SplitError(f"classes with fewer than two rows cannot be stratified: {small}")
    return counts


def bucket_bits_for(largest_class: int, boundary_rows: int = 50_000) -> int:
    """Hash-bucket bits so that one bucket of the largest class holds about ``boundary_rows`` rows."""
    if largest_class <= boundary_rows:
        return 8
    return max(8, min(30, math.ceil(math.log2(largest_class / boundary_rows))))


def take_first_per_class(df: DataFrame, label: str, id_column: str, quotas: dict, seed: int,
                         stream: int, flag: str, bucket_bits: int | None = None,
                         class_counts: dict | None = None) -> DataFrame:
    """Add boolean ``flag``: row is among the first ``quotas[class]`` rows of its class.

    Order is (seeded hash of the id, id).  Per class, the bucket where the
    quota runs out and the rows still needed from it are found from bucket
    counts; only that bucket's rows are ranked, in a side table bounded by
    the bucket size, which is joined back by id.  The main table is read in
    one narrow pass, whatever the class sizes.
    """
    spark = df.sparkSession
    if bucket_bits is None:
        bucket_bits = bucket_bits_for(max(class_counts.values()) if class_counts else 0)
    shift = 64 - bucket_bits
    hashed = (df.withColumn(HASH, seeded_hash(qcol(id_column), seed=seed, stream=stream))
              .withColumn(BUCKET, F.shiftright(F.col(HASH), shift)))

    counts = hashed.groupBy(qcol(label).alias("_label"), F.col(BUCKET)).agg(F.count(F.lit(1)).alias("_n"))
    label_type = df.schema[label].dataType.simpleString()
    quota_df = spark.createDataFrame([(k, int(v)) for k, v in quotas.items()], schema=f"_label {label_type}, _quota long")
    running = Window.partitionBy("_label").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    edges = (counts.join(F.broadcast(quota_df), "_label")
             .withColumn("_upto", F.sum("_n").over(running))
             .where((F.col("_upto") - F.col("_n") < F.col("_quota")) & (F.col("_upto") >= F.col("_quota")))
             .select("_label", BUCKET, (F.col("_quota") - F.col("_upto") + F.col("_n")).alias("_need"))
             .collect())
    # One row per class with a non-zero quota: (class, boundary bucket, rows needed from it).
    edge_rows = [(r["_label"], int(r[BUCKET]), int(r["_need"])) for r in edges]
    lowest = -(1 << (bucket_bits - 1)) - 1
    cut = {lbl: (b, need) for lbl, b, need in edge_rows}
    edge_df = spark.createDataFrame([(k, *cut.get(k, (lowest, 0))) for k in quotas],
                                    schema=f"_label {label_type}, _edge long, _need long")
    marked = hashed.join(F.broadcast(edge_df), qcol(label) == F.col("_label"), "left")
    order = Window.partitionBy("_label").orderBy(HASH, id_column)
    boundary = (marked.where(F.col(BUCKET) == F.col("_edge"))
                .withColumn("_take", F.row_number().over(order) <= F.col("_need"))
                .select(F.col(id_column).alias("_bid"), "_take"))
    flagged = marked.join(F.broadcast(boundary), F.col(id_column) == F.col("_bid"), "left")
    value = F.coalesce(F.col("_take"), F.col(BUCKET) < F.col("_edge"))
    return flagged.withColumn(flag, value).drop("_label", "_edge", "_need", "_bid", "_take", HASH, BUCKET)


def stratified_split(df: DataFrame, share: float = presets.HOLDOUT_SHARE, label: str = presets.LABEL,
                     id_column: str = presets.ID, seed: int = presets.SPLIT_SEED, stream: int = 1,
                     part_column: str = "part", names: tuple[str, str] = ("holdout", "rest"),
                     class_counts: dict | None = None) -> DataFrame:
    """Two-way split: ``names[0]`` for the held-out rows, ``names[1]`` for the rest."""
    for c in (label, id_column):
        if c not in df.columns:
            raise MissingColumnError(c)
    counts = class_counts if class_counts is not None else _class_counts(df, label)
    size = holdout_size(sum(counts.values()), share)
    quotas = class_quotas(counts, size)
    flagged = take_first_per_class(df, label, id_column, quotas, seed, stream, "_held", class_counts=counts)
    return flagged.withColumn(part_column, F.when(F.col("_held"), names[0]).otherwise(names[1])).drop("_held")


def train_validation_test_split(df: DataFrame, holdout_share: float = presets.HOLDOUT_SHARE,
                                test_share: float = presets.TEST_SHARE_OF_HOLDOUT,
                                label: str = presets.LABEL, id_column: str = presets.ID,
                                seed: int = presets.SPLIT_SEED) -> tuple[DataFrame, dict]:
    """Add ``split`` ('train', 'validation', 'test') by two stratified splits.

    The first holds out ``holdout_share`` of the rows; the second takes
    ``test_share`` of the holdout as test and leaves the rest as validation.
    Returns the table and the exact ``{(split, label): rows}`` sizes.
    """
    for c in (label, id_column):
        if c not in df.columns:
            raise MissingColumnError(c)
    counts = _class_counts(df, label)
    n = sum(counts.values())
    holdout = class_quotas(counts, holdout_size(n, holdout_share))
    test = class_quotas(holdout, holdout_size(sum(holdout.values()), test_share))

    first = take_first_per_class(df, label, id_column, holdout, seed, 1, "_held", class_counts=counts)
    second = take_first_per_class(first.where(F.col("_held")), label, id_column, test, seed, 2, "_test",
                                  class_counts=holdout)
    # Both branches are narrow passes over the input (the per-class edges are literals by now).
    train = first.where(~F.col("_held")).drop("_held").withColumn("split", F.lit("train"))
    held = second.withColumn("split", F.when(F.col("_test"), "test").otherwise("validation")).drop("_held", "_test")
    table = train.unionByName(held)
    sizes = {}
    for c, k in counts.items():
        sizes[("train", c)] = k - holdout[c]
        sizes[("validation", c)] = holdout[c] - test[c]
        sizes[("test", c)] = test[c]
    return table, sizes
