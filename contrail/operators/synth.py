"""Gaussian copula synthesis (after Patki, Wedge and Veeramachaneni, 2016).

Fit:

* column kinds come from ``fidelity.detect_column_kinds``;
* a numerical column's marginal is its empirical quantile grid at levels
  0, 0.01, ..., 1 (exact, interpolated); a categorical column's marginal is
  its value shares in code-point order, each value owning an interval of
  [0, 1] as wide as its share; every column also keeps its null rate.
  Intervals stay in a table, so a column may have any number of values;
* each value is turned into a normal score: its level under the marginal
  (tied values and categories take the middle of their interval), then the
  standard normal quantile of that level;
* the correlation matrix of the normal scores (pairwise complete rows) comes
  from one aggregate; undefined entries become 0, eigenvalues are clipped
  and the matrix is factored (Cholesky).  Only this columns-by-columns
  matrix and the quantile grids reach the driver.

Draw: ``spark.range(n)`` gives row numbers; independent uniforms are seeded
hashes of (row, column, seed); a vectorized function turns them into normals,
correlates them with the factor and maps them back to levels and numerical
values; levels of categorical columns look up their interval by join.  Integer
columns are rounded, values stay within the observed range, null rates are
reproduced and id columns get fresh unique values.  The same seed gives the
same rows under any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import missing_to_null, qcol, seeded_uniform
from contrail.functions.normal import cdf, ppf
from contrail.operators.fidelity import detect_column_kinds
from contrail.operators.quantiles import exact_quantiles, running_total, sorted_parts

GRID = [i / 100 for i in range(101)]
EPS = 1e-9
# Categories of a column up to which its intervals are sent to every task; beyond, rows are shuffled to them.
BROADCAST_CATEGORIES = 100_000


@dataclass
class Marginal:
    column: str
    kind: str
    dtype: T.DataType
    null_rate: float
    grid: list[float] = field(default_factory=list)   # numerical: 101 quantiles, empty without values
    categories: int = 0                               # categorical: number of distinct values
    id_start: int = 0                                 # id: first fresh value


@dataclass
class Marginals:
    columns: dict[str, Marginal]       # in table order
    intervals: DataFrame               # (column, position, category, share, start, level) of categorical columns


@dataclass
class Copula:
    marginals: Marginals
    modelled: list[str]                # columns with a normal score (numerical, categorical)
    correlation: np.ndarray
    factor: np.ndarray


def _category_intervals(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each category's place in code-point order and its interval (start, level] of [0, 1]."""
    pairs = [F.struct(F.lit(c).alias("column"), qcol(c).cast("string").alias("value")) for c in columns]
    counted = (df.select(F.explode(F.array(*pairs) if pairs else F.expr("array()").cast(
                   "array<struct<column: string, value: string>>")).alias("p")).select("p.*")
               .where(F.col("value").isNotNull())
               .groupBy("column", "value").agg(F.count(F.lit(1)).alias("copies"), F.lit(1).alias("values")))
    placed, totals = sorted_parts(counted, ["copies", "values"])
    sizes = totals.withColumn("n", F.sum("copies").over(Window.partitionBy("column")))
    upto = F.col("copies_before") + running_total("copies")
    return (placed.join(sizes.select("column", "part", "copies_before", "values_before", "n"), ["column", "part"])
            .select("column", (F.col("values_before") + running_total("values")).cast("int").alias("position"),
                    F.col("value").alias("category"), (F.col("copies") / F.col("n")).alias("share"),
                    ((upto - F.col("copies")) / F.col("n")).alias("start"), (upto / F.col("n")).alias("level"))
            .checkpoint(eager=True))


def fit_marginals(df: DataFrame, kinds: list[tuple[str, str]] | None = None) -> Marginals:
    """Marginals of every column (see module docstring); a few aggregates over the table."""
    kinds = [(c, "categorical" if k == "boolean" else k) for c, k in kinds or detect_column_kinds(df)]
    schema = {f.name: f.dataType for f in df.schema.fields}
    rows = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count(missing_to_null(c, schema[c])).alias(f"n{i}") for i, (c, _) in enumerate(kinds)],
                  *[F.max(qcol(c)).alias(f"x{i}") for i, (c, k) in enumerate(kinds) if k == "id"]).first()
    grids = exact_quantiles(df, [c for c, k in kinds if k == "numerical"], GRID)
    intervals = _category_intervals(df, [c for c, k in kinds if k == "categorical"])
    sizes = {r["column"]: r["count"] for r in intervals.groupBy("column").count().collect()}
    out = {}
    for i, (c, k) in enumerate(kinds):
        m = Marginal(c, k, schema[c], 1.0 - rows[f"n{i}"] / rows["_n"] if rows["_n"] else 0.0)
        if k == "numerical" and rows[f"n{i}"]:
            m.grid = [grids[c, p] for p in GRID]
        elif k == "categorical":
            m.categories = sizes.get(c, 0)
        elif k == "id":
            m.id_start = rows[f"x{i}"] + 1 if isinstance(rows[f"x{i}"], int) else 1
        out[c] = m
    return Marginals(out, intervals)


def marginals_frame(spark: SparkSession, marginals: Marginals) -> DataFrame:
    """(column, kind, position, level, value, category, share, null_rate) rows of the marginals."""
    numerical = [(m.column, m.kind, pos, level, value, None, None, m.null_rate) for m in marginals.columns.values()
                 if m.kind == "numerical" for pos, (level, value) in enumerate(zip(GRID, m.grid or [None] * len(GRID)))]
    rates = spark.createDataFrame([(m.column, m.kind, m.null_rate) for m in marginals.columns.values()],
                                  "column string, kind string, null_rate double")
    categorical = marginals.intervals.join(F.broadcast(rates), "column").select(
        "column", "kind", "position", "level", F.lit(None).cast("double").alias("value"), "category", "share",
        "null_rate")
    return spark.createDataFrame(numerical, categorical.schema).unionByName(categorical)


def _intervals_of(marginals: Marginals, column: str, table: DataFrame) -> DataFrame:
    """``table`` for a join: sent to every task if the column has few categories."""
    return F.broadcast(table) if marginals.columns[column].categories <= BROADCAST_CATEGORIES else table


def _clipped(levels: np.ndarray) -> np.ndarray:
    return np.clip(levels, EPS, 1.0 - EPS)


def normal_scores(df: DataFrame, marginals: Marginals, columns: list[str]) -> DataFrame:
    """(z_0, ..., z_k) normal scores of the modelled columns, one row per input row."""
    ms = [marginals.columns[c] for c in columns]
    step = df.select(*[(missing_to_null(m.column, m.dtype).cast("double") if m.kind == "numerical"
                        else qcol(m.column).cast("string")).alias(f"x{i}") for i, m in enumerate(ms)])
    for i, m in enumerate(ms):
        if m.kind == "categorical":
            middles = marginals.intervals.where(F.col("column") == m.column).select(
                F.col("category").alias(f"x{i}"), ((F.col("start") + F.col("level")) / 2).alias(f"u{i}"))
            step = step.join(_intervals_of(marginals, m.column, middles), f"x{i}", "left")
    grids = [np.array(m.grid) if m.kind == "numerical" else None for m in ms]

    @F.pandas_udf(", ".join(f"z{i} double" for i in range(len(ms))))
    def scores(values: pd.DataFrame) -> pd.DataFrame:
        out = {}
        for i, grid in enumerate(grids):
            level = values.iloc[:, i].to_numpy(dtype=float)
            if grid is not None and len(grid):
                # A value that spans several grid points takes the middle of their levels.
                first, last = np.searchsorted(grid, level), np.searchsorted(grid, level, side="right") - 1
                level = np.where(np.isnan(level), np.nan, np.where(
                    last >= first, (first + last) / 200.0, np.interp(level, grid, GRID)))
            out[f"z{i}"] = ppf(_clipped(level))
        return pd.DataFrame(out)

    levels = [F.col(f"x{i}" if m.kind == "numerical" else f"u{i}").alias(f"v{i}") for i, m in enumerate(ms)]
    return step.select(scores(F.struct(*levels)).alias("z")).select("z.*")


def fit_correlation(df: DataFrame, marginals: Marginals, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Correlation matrix of the normal scores and its Cholesky factor (after eigenvalue clipping)."""
    k = len(columns)
    corr = np.eye(k)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    if pairs:
        row = normal_scores(df, marginals, columns).agg(*[F.corr(f"z{i}", f"z{j}") for i, j in pairs]).first()
        for (i, j), r in zip(pairs, row):
            corr[i, j] = corr[j, i] = 0.0 if r is None or not np.isfinite(r) else r
    if k == 0:
        return corr, corr
    vals, vecs = np.linalg.eigh(corr)
    fixed = vecs @ np.diag(np.clip(vals, 1e-6, None)) @ vecs.T
    d = np.sqrt(np.diag(fixed))
    fixed = fixed / np.outer(d, d)
    return fixed, np.linalg.cholesky(fixed)


def fit_copula(df: DataFrame, kinds: list[tuple[str, str]] | None = None) -> Copula:
    marginals = fit_marginals(df, kinds)
    modelled = [c for c, m in marginals.columns.items() if m.kind in ("numerical", "categorical")]
    return Copula(marginals, modelled, *fit_correlation(df, marginals, modelled))


def correlation_frame(spark: SparkSession, copula: Copula) -> DataFrame:
    rows = [(a, b, float(copula.correlation[i, j])) for i, a in enumerate(copula.modelled)
            for j, b in enumerate(copula.modelled)]
    return spark.createDataFrame(rows, "column_a string, column_b string, correlation double")


def _with_category(drawn: DataFrame, marginals: Marginals, column: str, level: str, out: str) -> DataFrame:
    """Add the category whose interval holds ``level``.

    [0, 1] is cut into as many cells as there are categories, and each
    interval is listed in every cell it touches.  A row then meets two
    intervals on average, however uneven the shares are.
    """
    cells = marginals.columns[column].categories
    if cells == 0:
        return drawn.withColumn(out, F.lit(None).cast("string"))

    def cell(x):
        return F.least(F.floor(x * cells), F.lit(cells - 1)).cast("int")

    table = marginals.intervals.where(F.col("column") == column).select(
        F.explode(F.sequence(cell(F.col("start")), cell(F.col("level")))).alias("_cell"),
        F.col("start").alias("_start"), F.col("level").alias("_end"), F.col("category").alias(out))
    inside = (F.col("_start") < F.col(level)) & (F.col(level) <= F.col("_end"))
    return (drawn.join(_intervals_of(marginals, column, table), (cell(F.col(level)) == F.col("_cell")) & inside)
            .drop("_cell", "_start", "_end"))


def sample(spark: SparkSession, copula: Copula, n: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """Draw ``n`` rows with the fitted table's schema (see module docstring)."""
    ms = [copula.marginals.columns[c] for c in copula.modelled]
    factor = copula.factor
    grids = [np.array(m.grid) if m.kind == "numerical" else None for m in ms]
    rid = F.col("id")
    drawn = spark.range(0, n, numPartitions=num_partitions)

    if ms:
        @F.pandas_udf(", ".join(f"v{i} double" for i in range(len(ms))))
        def correlated(uniforms: pd.DataFrame) -> pd.DataFrame:
            levels = _clipped(cdf(ppf(uniforms.to_numpy(dtype=float)) @ factor.T))
            # Numerical columns get their value, categorical ones the level to look up.
            return pd.DataFrame({
                f"v{i}": levels[:, i] if grid is None else np.interp(levels[:, i], GRID, grid) if len(grid) else np.nan
                for i, grid in enumerate(grids)})

        uniforms = F.struct(*[seeded_uniform(rid, seed=seed, stream=i).alias(f"a{i}") for i in range(len(ms))])
        drawn = drawn.select("id", correlated(uniforms).alias("v")).select("id", "v.*")
    for i, m in enumerate(ms):
        if m.kind == "categorical":
            drawn = _with_category(drawn, copula.marginals, m.column, f"v{i}", f"c{i}")
    out = []
    for c, m in copula.marginals.columns.items():
        if m.kind == "id":
            value = F.lit(m.id_start) + rid
        elif c in copula.modelled:
            i = copula.modelled.index(c)
            value = F.col(f"c{i}") if m.kind == "categorical" else F.col(f"v{i}")
            if isinstance(m.dtype, T.IntegralType) and m.kind == "numerical":
                value = F.round(value)
            if m.null_rate > 0:
                value = F.when(seeded_uniform(rid, seed=seed, stream=1000 + i) >= m.null_rate, value)
        else:
            value = F.lit(None)
        out.append(value.cast(m.dtype).alias(c))
    # Stored, so that jobs reading the rows several times draw them once.
    return drawn.select(*out).checkpoint(eager=True)


def independent_sample(spark: SparkSession, copula: Copula, n: int, seed: int) -> DataFrame:
    """Rows whose columns are drawn independently from the same marginals (no correlation)."""
    ident = np.eye(len(copula.modelled))
    return sample(spark, Copula(copula.marginals, copula.modelled, ident, ident), n, seed)
