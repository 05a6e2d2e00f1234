"""Fidelity of synthetic rows to a real table, and drift between two tables.

Definitions (every score lies in [0, 1], 1 meaning identical):

* column kinds: boolean; id (integer or string, no nulls, all values
  distinct, named ``id`` or ``*_id``); categorical (strings, and integer
  columns with no negative value and at most 10 distinct values);
  numerical (other numbers).  Rules apply in that order.
* validity of a synthetic column: numerical, share of values inside the
  real minimum and maximum; categorical, share of values seen in the real
  column; id, distinct values divided by rows.
* structure: column names in both tables over names in either.
* column shape: numerical, 1 minus the two-sample Kolmogorov-Smirnov
  statistic (values compared at 9 decimals, so that last-bit differences
  between math libraries do not split ties); categorical, 1 minus the total
  variation distance.
* pair trend: both numerical, 1 - |r_real - r_synth| / 2 (Pearson r, null
  when undefined); otherwise 1 minus the total variation distance of the
  joint distribution, numerical columns cut into 10 equal-width bins over
  the real range.

Kinds are detected on the real table before incomplete rows are dropped;
all scores are then computed on complete rows of both tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import missing_to_null, qcol
from contrail.operators.prepare import drop_incomplete
from contrail.operators.profile import _distinct_long
from contrail.operators.quantiles import PART_ROWS, running_total, sorted_parts

KIND_ORDER = ["boolean", "id", "categorical", "numerical"]
PAIR_BINS = 10
VALUE_DECIMALS = 9


def detect_column_kinds(df: DataFrame) -> list[tuple[str, str]]:
    """(column, kind) for every column of ``df`` (see module docstring)."""
    fields = df.schema.fields
    stats_aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        stats_aggs.append(F.count(qcol(f.name)).alias(f"n{i}"))
        if isinstance(f.dataType, T.IntegralType):
            stats_aggs.append(F.min(qcol(f.name)).alias(f"m{i}"))
    stats = df.agg(*stats_aggs).first()
    distinct = {r["column"]: int(r["distinct"]) for r in _distinct_long(df).collect()}
    out = []
    for i, f in enumerate(fields):
        t = f.dataType
        nonnull = stats[f"n{i}"]
        d = distinct.get(f.name, 0)
        name = f.name.lower()
        if isinstance(t, T.BooleanType):
            kind = "boolean"
        elif (isinstance(t, (T.IntegralType, T.StringType)) and nonnull == stats["rows"] and d == nonnull
              and (name == "id" or name.endswith("_id"))):
            kind = "id"
        elif isinstance(t, T.StringType):
            kind = "categorical"
        elif isinstance(t, T.IntegralType) and (stats[f"m{i}"] is None or stats[f"m{i}"] >= 0) and d <= 10:
            kind = "categorical"
        elif isinstance(t, T.NumericType):
            kind = "numerical"
        else:
            kind = "other"
        out.append((f.name, kind))
    return out


def kinds_frame(spark, kinds: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(kinds, "column string, kind string")


# --- shared building blocks ------------------------------------------------------------------


def _long_values(df: DataFrame, columns: list[str], as_text: bool) -> DataFrame:
    """(column, value) rows for the given columns; text or double values."""
    if as_text:
        vals = [F.struct(F.lit(c).alias("column"), qcol(c).cast("string").alias("value")) for c in columns]
    else:
        # Rounded to 9 decimals so that one quantity computed by two math libraries
        # (which may differ in the last bit) counts as one value.
        vals = [F.struct(F.lit(c).alias("column"),
                         F.round(missing_to_null(c, df.schema[c].dataType).cast("double"), VALUE_DECIMALS).alias("value"))
                for c in columns]
    return df.select(F.explode(F.array(*vals)).alias("p")).select("p.column", "p.value")


def _tagged_counts(a: DataFrame, b: DataFrame, columns: list[str], as_text: bool) -> DataFrame:
    """(column, value, na, nb): counts of each value in table a and table b."""
    la = _long_values(a, columns, as_text).withColumn("side", F.lit(0))
    lb = _long_values(b, columns, as_text).withColumn("side", F.lit(1))
    both = la.unionByName(lb).where(F.col("value").isNotNull())
    return both.groupBy("column", "value").agg(
        F.count_if(F.col("side") == 0).alias("na"), F.count_if(F.col("side") == 1).alias("nb"))


def total_variation(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """(column, tvd): half the summed absolute difference of value shares (text exact)."""
    # The per-value counts are read twice; checkpointing them keeps both tables' lineage to one pass.
    counts = _tagged_counts(a, b, columns, as_text=True).checkpoint(eager=True)
    # Per-column totals are a small aggregate (one row per column), broadcast back.
    totals = counts.groupBy("column").agg(F.sum("na").alias("ta"), F.sum("nb").alias("tb"))
    return (counts.join(F.broadcast(totals), "column")
            .groupBy("column")
            .agg((F.lit(0.5) * F.sum(F.abs(F.try_divide(F.col("na"), F.col("ta")) - F.try_divide(F.col("nb"), F.col("tb")))))
                 .alias("tvd")))


def ks_statistic(a: DataFrame, b: DataFrame, columns: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """(column, ks): largest gap between the two empirical distribution functions.

    Running sums over distinct values are computed within sorted parts, whose
    number follows the data, so no column is sorted in a single task.
    """
    placed, totals = sorted_parts(_tagged_counts(a, b, columns, as_text=False), ["na", "nb"], part_rows)
    sizes = totals.groupBy("column").agg(F.sum("na").alias("ta"), F.sum("nb").alias("tb"))
    running = (placed.join(totals.select("column", "part", "na_before", "nb_before"), ["column", "part"])
               .withColumn("ca", F.col("na_before") + running_total("na"))
               .withColumn("cb", F.col("nb_before") + running_total("nb")))
    # One row per column, broadcast back.
    gap = F.abs(F.try_divide(F.col("ca"), F.col("ta")) - F.try_divide(F.col("cb"), F.col("tb")))
    return running.join(F.broadcast(sizes), "column").groupBy("column").agg(F.max(gap).alias("ks"))


def shape_scores(a: DataFrame, b: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """(column, kind, score) for numerical (1 - KS) and categorical (1 - TVD) columns."""
    spark = a.sparkSession
    numerical = [c for c, k in kinds.items() if k == "numerical"]
    categorical = [c for c, k in kinds.items() if k == "categorical"]
    parts = []
    if numerical:
        parts.append(ks_statistic(a, b, numerical).select("column", F.lit("numerical").alias("kind"),
                                                           (F.lit(1.0) - F.col("ks")).alias("score")))
    if categorical:
        parts.append(total_variation(a, b, categorical).select("column", F.lit("categorical").alias("kind"),
                                                                (F.lit(1.0) - F.col("tvd")).alias("score")))
    if not parts:
        return spark.createDataFrame([], "column string, kind string, score double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- synthetic fidelity ----------------------------------------------------------------------


@dataclass
class FidelityInput:
    real: DataFrame
    synthetic: DataFrame
    kinds: dict[str, str]      # kinds of the real columns, in real column order
    shared: list[str]          # scored columns present in both tables, in real order


def fidelity_input(real: DataFrame, synthetic: DataFrame, kinds: list[tuple[str, str]] | None = None) -> FidelityInput:
    """Detect kinds on the real table, then keep complete rows of both tables."""
    kinds = kinds or detect_column_kinds(real)
    kind_map = dict(kinds)
    shared = [c for c, k in kinds if k in ("numerical", "categorical") and c in synthetic.columns]
    return FidelityInput(drop_incomplete(real), drop_incomplete(synthetic), kind_map, shared)


def synthetic_diagnostic(fi: FidelityInput) -> DataFrame:
    """(column, kind, validity) for every real column."""
    spark = fi.real.sparkSession
    real, synth = fi.real, fi.synthetic
    present = [c for c in fi.kinds if c in synth.columns]
    numerical = [c for c in present if fi.kinds[c] == "numerical"]
    categorical = [c for c in present if fi.kinds[c] in ("categorical", "boolean")]
    ids = [c for c in present if fi.kinds[c] == "id"]
    results: dict[str, float | None] = {}
    synth_rows = synth.count()
    if synth_rows and numerical:
        bounds = real.agg(*[F.min(qcol(c)).cast("double").alias(f"lo{i}") for i, c in enumerate(numerical)],
                          *[F.max(qcol(c)).cast("double").alias(f"hi{i}") for i, c in enumerate(numerical)]).first()
        inside = []
        for i, c in enumerate(numerical):
            lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
            x = qcol(c).cast("double")
            cond = F.lit(False) if lo is None else x.between(F.lit(lo), F.lit(hi))
            inside.append(F.avg(cond.cast("double")).alias(f"v{i}"))
        row = synth.agg(*inside).first()
        results.update({c: row[f"v{i}"] for i, c in enumerate(numerical)})
    if synth_rows and categorical:
        # Counted per value first, so a value that half of all rows share is one row.
        known = F.sum(F.when(F.col("na") > 0, F.col("nb")).otherwise(0))
        seen = (_tagged_counts(real, synth, categorical, as_text=True)
                .groupBy("column").agg(F.try_divide(known, F.sum("nb")).alias("validity")))
        results.update({r["column"]: r["validity"] for r in seen.collect()})
    if synth_rows and ids:
        row = synth.agg(*[F.count_distinct(qcol(c)).alias(f"d{i}") for i, c in enumerate(ids)]).first()
        results.update({c: row[f"d{i}"] / synth_rows for i, c in enumerate(ids)})
    rows = [(c, k, results.get(c)) for c, k in fi.kinds.items()]
    return spark.createDataFrame(rows, "column string, kind string, validity double")


def column_shapes(fi: FidelityInput) -> DataFrame:
    """(column, kind, score) per shared numerical or categorical column."""
    return shape_scores(fi.real, fi.synthetic, {c: fi.kinds[c] for c in fi.shared})


def _binned(df: DataFrame, column: str, lo: float | None, hi: float | None, bins: int = PAIR_BINS):
    x = qcol(column).cast("double")
    if lo is None or hi is None:
        return F.when(x.isNotNull(), F.lit("1"))
    if hi == lo:
        return F.when(x > F.lit(hi), F.lit(str(bins))).when(x.isNotNull(), F.lit("1"))
    width = (hi - lo) / bins
    return F.least(F.lit(bins), F.greatest(F.lit(1), F.ceil((x - F.lit(lo)) / F.lit(width)))).cast("string")


def column_pair_trends(fi: FidelityInput) -> DataFrame:
    """(col_a, col_b, metric, score) per unordered pair of shared scored columns."""
    spark = fi.real.sparkSession
    real, synth, cols = fi.real, fi.synthetic, fi.shared
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    numeric_pairs = [(a, b) for a, b in pairs if fi.kinds[a] == "numerical" and fi.kinds[b] == "numerical"]
    mixed_pairs = [p for p in pairs if p not in numeric_pairs]
    out_rows = []
    if numeric_pairs:
        def corr(df):
            aggs = []
            for i, (a, b) in enumerate(numeric_pairs):
                x, y = qcol(a).cast("double"), qcol(b).cast("double")
                aggs.append(F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r{i}"))
            return df.agg(*aggs).first()
        ra, rb = corr(real), corr(synth)
        for i, (a, b) in enumerate(numeric_pairs):
            x, y = ra[f"r{i}"], rb[f"r{i}"]
            score = None if x is None or y is None else 1.0 - abs(x - y) / 2.0
            out_rows.append((a, b, "correlation", score))
    result = spark.createDataFrame(out_rows, "col_a string, col_b string, metric string, score double")
    if mixed_pairs:
        numeric_cols = sorted({c for p in mixed_pairs for c in p if fi.kinds[c] == "numerical"})
        ranges = {}
        if numeric_cols:
            row = real.agg(*[F.min(qcol(c)).cast("double").alias(f"lo{i}") for i, c in enumerate(numeric_cols)],
                           *[F.max(qcol(c)).cast("double").alias(f"hi{i}") for i, c in enumerate(numeric_cols)]).first()
            ranges = {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(numeric_cols)}

        def cell(df, c):
            if fi.kinds[c] == "numerical":
                return _binned(df, c, *ranges[c])
            return qcol(c).cast("string")

        def joint(df, side):
            cells = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                              cell(df, a).alias("va"), cell(df, b).alias("vb")) for a, b in mixed_pairs]
            return (df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
                    .groupBy("col_a", "col_b", "va", "vb").agg(F.count(F.lit(1)).alias(side)))

        ja, jb = joint(real, "na"), joint(synth, "nb")
        j = ja.join(jb, ["col_a", "col_b", "va", "vb"], "full").fillna(0, ["na", "nb"])
        # Per-pair totals are a small aggregate (one row per pair), broadcast back.
        totals = j.groupBy("col_a", "col_b").agg(F.sum("na").alias("ta"), F.sum("nb").alias("tb"))
        tv = (j.join(F.broadcast(totals), ["col_a", "col_b"])
              .groupBy("col_a", "col_b")
              .agg((F.lit(1.0) - F.lit(0.5) * F.sum(F.abs(F.try_divide(F.col("na"), F.col("ta"))
                                                         - F.try_divide(F.col("nb"), F.col("tb"))))).alias("score"))
              .select("col_a", "col_b", F.lit("contingency").alias("metric"), "score"))
        result = result.unionByName(tv)
    return result


def synthetic_scores(fi: FidelityInput, real_columns: list[str], synthetic_columns: list[str]
                     ) -> tuple[float | None, float | None]:
    """(diagnostic_score, quality_score); undefined parts are left out of averages."""
    validity = [r["validity"] for r in synthetic_diagnostic(fi).collect() if r["validity"] is not None]
    both = set(real_columns) & set(synthetic_columns)
    either = set(real_columns) | set(synthetic_columns)
    structure = len(both) / len(either) if either else None
    parts = [p for p in [sum(validity) / len(validity) if validity else None, structure] if p is not None]
    diagnostic = sum(parts) / len(parts) if parts else None
    shapes = [r["score"] for r in column_shapes(fi).collect() if r["score"] is not None]
    trends = [r["score"] for r in column_pair_trends(fi).collect() if r["score"] is not None]
    qparts = [sum(x) / len(x) for x in (shapes, trends) if x]
    quality = sum(qparts) / len(qparts) if qparts else None
    return diagnostic, quality
