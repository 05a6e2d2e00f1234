"""Table profiles: shape, missing and distinct counts, value counts, histograms,
summary statistics, previews and exact seeded samples.

Every profile of many columns runs as a fixed number of jobs (one aggregate,
then a small reshaping), never one job per column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import is_missing, missing_to_null, qcol, seeded_hash
from contrail.operators.quantiles import exact_quantiles

STATISTICS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and not isinstance(f.dataType, T.DecimalType)]


def _long(one_row: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide aggregate row (``<i>__<field>`` names) into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"c{i}__{f}").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: rows (repeats included), columns, is_empty."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"), (F.col("rows") == 0).alias("is_empty"))


def missing_counts(df: DataFrame) -> DataFrame:
    """(column, missing): null, or NaN in floating columns, per column."""
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column string, missing bigint")
    one = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"c{i}__missing")
                   for i, f in enumerate(df.schema.fields)])
    return _long(one, df.columns, ["missing"])


def _distinct_long(df: DataFrame) -> DataFrame:
    """(column, distinct) via one long (column, value) aggregate.

    Values are compared by their text form (doubles normalised so that -0.0
    equals 0.0); the distinct (column, value) pairs collapse map-side, so
    the shuffle carries at most one row per distinct value per task.
    """
    pairs = []
    for f in df.schema.fields:
        v = missing_to_null(f.name, f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            v = F.when(v == 0, F.lit(0.0)).otherwise(v)
        pairs.append(F.struct(F.lit(f.name).alias("column"), v.cast("string").alias("value")))
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column", "p.value")
    return (long.where(F.col("value").isNotNull()).select("column", "value").distinct()
            .groupBy("column").agg(F.count(F.lit(1)).alias("distinct")))


def distinct_counts(df: DataFrame) -> DataFrame:
    """(column, distinct): exact number of distinct values that are neither null nor NaN."""
    found = _distinct_long(df)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column string, pos int")
    return (names.join(F.broadcast(found), "column", "left")
            .select("column", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct")))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column, approx_distinct): HyperLogLog++ estimates with relative standard deviation ``rsd``.

    Each task keeps a fixed-size sketch per column, so memory does not grow
    with the data.
    """
    one = df.agg(*[F.approx_count_distinct(missing_to_null(f.name, f.dataType), rsd).alias(f"c{i}__approx_distinct")
                   for i, f in enumerate(df.schema.fields)])
    return _long(one, df.columns, ["approx_distinct"])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(value as text, n) per distinct non-null value, ordered by value in the column's type."""
    c = qcol(column)
    counts = df.where(c.isNotNull()).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("v").select(F.col("v").cast("string").alias("value"), "n")


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """(bin, lo, hi, n): ``bins`` equal-width right-closed bins over non-missing values.

    Bin i covers (lo, hi] with lo = min + (i - 1) * width; the first bin also
    holds the minimum.  Empty bins are kept.  A constant column gives one bin
    with lo = hi; no values give no rows.
    """
    spark = df.sparkSession
    x = missing_to_null(column, df.schema[column].dataType).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lo_hi = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).first()
    if lo_hi["mn"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    mn, mx = float(lo_hi["mn"]), float(lo_hi["mx"])
    if mn == mx:
        n = values.count()
        return spark.createDataFrame([(1, mn, mx, n)], "bin int, lo double, hi double, n bigint")
    width = (mx - mn) / bins
    edge_lo = F.lit(mn) + (F.col("b") - 1) * F.lit(width)
    edge_hi = F.lit(mn) + F.col("b") * F.lit(width)
    # ceil((x - min) / width), then corrected by one where rounding crossed an edge.
    guess = values.withColumn("b", F.least(F.lit(bins), F.greatest(F.lit(1), F.ceil((F.col("x") - mn) / width))))
    fixed = guess.withColumn(
        "b",
        F.when((F.col("x") <= edge_lo) & (F.col("b") > 1), F.col("b") - 1)
        .when((F.col("x") > edge_hi) & (F.col("b") < bins), F.col("b") + 1)
        .otherwise(F.col("b")).cast("int"),
    )
    counts = fixed.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("b"))
    return (frame.join(F.broadcast(counts), "b", "left")
            .select(F.col("b").alias("bin"), edge_lo.alias("lo"), edge_hi.alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def column_distribution(df: DataFrame, column: str | None = None, bins: int = 30,
                        max_distinct: int = 50) -> DataFrame:
    """(bin, lo, hi, n): a histogram above ``max_distinct`` distinct values, else value counts.

    Defaults to ``age`` if present, else the first numeric column.  In the
    value-count form every value is its own bin with lo = hi = value.
    """
    if column is None:
        nums = numeric_columns(df)
        column = "age" if "age" in df.columns else (nums[0] if nums else None)
        if column is None:
            raise ValueError("table has no numeric column")
    x = missing_to_null(column, df.schema[column].dataType).cast("double")
    distinct = df.agg(F.count_distinct(x)).first()[0]
    if distinct > max_distinct:
        return histogram(df, column, bins)
    counts = df.select(x.alias("x")).where(F.col("x").isNotNull()).groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.select(F.row_number().over(_whole_small_table_order()).cast("int").alias("bin"),
                            F.col("x").alias("lo"), F.col("x").alias("hi"), "n")
    return ordered


def _whole_small_table_order():
    # At most ``max_distinct`` rows reach this window, so one partition is fine.
    return Window.orderBy("x")


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, count, mean, std, min, q25, q50, q75, max) per numeric column.

    Values that are null or NaN are ignored; std is the sample deviation
    (null below two values); quartiles interpolate linearly; an all-missing
    column gives nulls.  Moments come from one aggregate; quartiles from the
    exact quantile operator.
    """
    spark = df.sparkSession
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        return spark.createDataFrame([], ", ".join(["column string", "count bigint"] + [f"{s} double" for s in STATISTICS[1:]]))
    aggs = []
    for i, c in enumerate(columns):
        x = missing_to_null(c, df.schema[c].dataType).cast("double")
        aggs += [F.count(x).alias(f"c{i}__count"), F.avg(x).alias(f"c{i}__mean"),
                 F.stddev_samp(x).alias(f"c{i}__std"), F.min(x).alias(f"c{i}__min"), F.max(x).alias(f"c{i}__max")]
    moments = _long(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])
    quart = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    qrows = [(c, quart.get((c, 0.25)), quart.get((c, 0.5)), quart.get((c, 0.75))) for c in columns]
    qdf = spark.createDataFrame(qrows, "column string, q25 double, q50 double, q75 double")
    return (moments.join(F.broadcast(qdf), "column")
            .select("column", F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
                    "q25", "q50", "q75", "max"))


def approx_describe(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Like ``describe`` without std, with approximate quartiles (Greenwald-Khanna sketch).

    The rank error of each quartile is at most count / accuracy; memory per
    task is fixed.  count, mean, min and max are exact.
    """
    columns = numeric_columns(df) if columns is None else columns
    aggs = []
    for i, c in enumerate(columns):
        x = missing_to_null(c, df.schema[c].dataType).cast("double")
        aggs += [F.count(x).alias(f"c{i}__count"), F.avg(x).alias(f"c{i}__mean"),
                 F.min(x).alias(f"c{i}__min"), F.max(x).alias(f"c{i}__max"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"c{i}__q")]
    long = _long(df.agg(*aggs), columns, ["count", "mean", "min", "max", "q"])
    return long.select("column", F.col("count").cast("bigint").alias("count"), "mean", "min",
                       F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def statistics_long(described: DataFrame) -> DataFrame:
    """(column, statistic, value) from a ``describe`` result."""
    return described.select(
        "column",
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
                            for s in STATISTICS])).alias("s"),
    ).select("column", "s.statistic", "s.value")


def compare_profiles(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """(column, statistic, real, synthetic) for every numeric column of either table."""
    a = statistics_long(describe(real)).withColumnRenamed("value", "real")
    b = statistics_long(describe(synthetic)).withColumnRenamed("value", "synthetic")
    return a.join(b, ["column", "statistic"], "full").select("column", "statistic", "real", "synthetic")


def column_profile(df: DataFrame) -> DataFrame:
    """(column, type, filled, missing, distinct, min, max): one narrow aggregate plus
    the long distinct-value aggregate."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        v = missing_to_null(f.name, f.dataType)
        numeric = isinstance(f.dataType, T.NumericType)
        aggs += [
            F.lit(f.dataType.simpleString()).alias(f"c{i}__type"),
            F.count(v).alias(f"c{i}__filled"),
            F.count_if(is_missing(f.name, f.dataType)).alias(f"c{i}__missing"),
            (F.min(v).cast("double") if numeric else F.lit(None).cast("double")).alias(f"c{i}__min"),
            (F.max(v).cast("double") if numeric else F.lit(None).cast("double")).alias(f"c{i}__max"),
        ]
    counts = _long(df.agg(*aggs), df.columns, ["type", "filled", "missing", "min", "max"])
    return (counts.join(F.broadcast(distinct_counts(df)), "column")
            .select("column", "type", "filled", "missing", "distinct", "min", "max"))


def preview(df: DataFrame, n: int = 100, order_by: str = "ID") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (each task keeps only its top n)."""
    return df.orderBy(qcol(order_by)).limit(n)


def sample_exact(df: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly min(rows, n) rows without replacement.

    Every stored row, repeats included, has the same chance.  Only a 128-bit
    hash of each row is shuffled, to count its copies (map-side, so a row
    repeated a billion times costs one entry).  A distinct row with c copies
    draws the smallest min(c, n) of c uniform keys as order statistics; the n
    smallest keys overall win, and a second pass fetches their rows.  Keys
    depend only on content and seed, so any partitioning gives the same sample.
    """
    cols = [qcol(c) for c in df.columns]
    # Hashes skip nulls, so the places of nulls are hashed as well.
    content = [*cols, *[c.isNull() for c in cols]]
    hashes = {"_h": seeded_hash(*content, seed=seed), "_g": seeded_hash(*content, seed=seed, stream=1)}
    hashed = df.select(F.struct(*cols).alias("_row"), *[h.alias(name) for name, h in hashes.items()])
    copies = hashed.groupBy("_h", "_g").agg(F.count(F.lit(1)).alias("_c"))

    def step(acc, i):
        u = (F.shiftrightunsigned(F.xxhash64(F.col("_h"), i), 11).cast("double") + 0.5) / float(2 ** 53)
        prev = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0))
        remaining = (F.col("_c") - i).cast("double")
        gap = -F.expm1(F.log1p(-u) / remaining)
        return F.concat(acc, F.array(prev + (F.lit(1.0) - prev) * gap))

    k = F.least(F.col("_c"), F.lit(n))
    keys = F.aggregate(F.sequence(F.lit(0).cast("long"), k - 1), F.array().cast("array<double>"), step)
    winners = (copies.select("_h", "_g", F.explode(keys).alias("_k")).orderBy("_k", "_h", "_g").limit(n)
               .groupBy("_h", "_g").agg(F.count(F.lit(1)).cast("int").alias("_taken")))
    # At most n winners.
    found = (hashed.join(F.broadcast(winners), ["_h", "_g"])
             .groupBy("_h", "_g").agg(F.first("_row").alias("_row"), F.first("_taken").alias("_taken")))
    return found.select("_row", F.explode(F.sequence(F.lit(1), "_taken"))).select("_row.*")


def heavy_hitters(df: DataFrame, column: str, share: float = 0.05, tracked: int = 10_000) -> DataFrame:
    """(value, n) of values holding about ``share`` of the rows or more, with estimated counts.

    Every task keeps a frequency sketch of at most ``tracked`` values, and only
    the sketches are merged, so nothing is shuffled per value.  Estimates are off
    by less than 4 / ``tracked`` of the rows.  A value is reported from
    nine tenths of ``share``, so no value above ``share`` is missed.
    """
    least = 0.9 * share
    if not 8 / tracked < share <= 1:
        raise ValueError(f"a sketch of {tracked} values cannot tell a share of {share}")
    sketch = F.call_function("approx_top_k", qcol(column), F.lit(math.ceil(1 / least) + 1), F.lit(tracked))
    found = df.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top"))
    return (found.select("total", F.explode("top").alias("t"))
            .where((F.col("t.count") >= F.lit(least) * F.col("total")) & F.col("t.item").isNotNull())
            .select(F.col("t.item").alias(column), F.col("t.count").alias("n")))


def information(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """(column, information, explained): what each column alone tells about ``label``.

    ``information`` is the mutual information in bits, ``explained`` its share
    of the label's entropy (0 if the label never changes).  Null is a value of its own.
    Pairs of value and label are counted before the shuffle; all sums run over these counts.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), qcol(c).cast("string").alias("value")) for c in columns])
    counts = (df.select(qcol(label).alias("label"), F.explode(pairs).alias("p")).groupBy("p.column", "p.value", "label")
              .agg(F.count(F.lit(1)).alias("n")))
    classes = df.groupBy(qcol(label).alias("label")).agg(F.count(F.lit(1)).alias("of_label"))
    # One row per class.
    classes = classes.withColumn("total", F.sum("of_label").over(Window.partitionBy()))
    entropy = classes.agg(F.coalesce(F.sum(F.col("of_label") / F.col("total") * F.log2(F.col("total") / F.col("of_label"))),
                                     F.lit(0.0)).alias("entropy"))
    of_value = F.sum("n").over(Window.partitionBy("column", "value"))
    told = (counts.withColumn("of_value", of_value)
            .join(classes.withColumnRenamed("label", "class"), F.col("label").eqNullSafe(F.col("class")))
            .groupBy("column").agg(F.sum(F.col("n") / F.col("total") * F.log2(
                F.col("n") / F.col("of_value") * F.col("total") / F.col("of_label"))).alias("bits")))
    frame = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    # The sums may leave the range by a rounding error.
    bits = F.greatest(F.coalesce("bits", F.lit(0.0)), F.lit(0.0))
    explained = F.when(F.col("entropy") > 0, F.least(bits / F.col("entropy"), F.lit(1.0))).otherwise(F.lit(0.0))
    return (frame.join(told, "column", "left").crossJoin(F.broadcast(entropy))
            .select("column", bits.alias("information"), explained.alias("explained")))
