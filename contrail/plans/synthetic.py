"""Synthetic-data jobs: column kinds, fidelity scores and (with the copula) synthesis."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import presets
from contrail.functions import missing_to_null
from contrail.operators import fidelity, profile, synth
from contrail.operators.nearest_rows import nearest_distance
from contrail.plans.data_processing import CLEAN_SURVEY_SQL, cleaned_survey, job_dir, read_survey
from contrail.sources import files, run_table
from contrail.sources.tables import read_table

log = logging.getLogger(__name__)

SYNTHETIC = "synthetic_passengers"


def fidelity_input(spark: SparkSession, data_dir: str) -> fidelity.FidelityInput:
    """Cleaned survey as real table against the stored synthetic rows."""
    return fidelity.fidelity_input(cleaned_survey(spark, data_dir), read_table(spark, data_dir, SYNTHETIC))


def detect_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every raw survey column (id, categorical, boolean or numerical)."""
    return fidelity.kinds_frame(spark, fidelity.detect_column_kinds(read_survey(spark, data_dir)))


def synthetic_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of the stored synthetic rows against the cleaned survey, per column."""
    return fidelity.synthetic_diagnostic(fidelity_input(spark, data_dir))


def column_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column distribution similarity of synthetic rows and the cleaned survey."""
    return fidelity.column_shapes(fidelity_input(spark, data_dir))


def column_pair_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pair dependence similarity of synthetic rows and the cleaned survey."""
    return fidelity.column_pair_trends(fidelity_input(spark, data_dir))


# --- copula fit and draws --------------------------------------------------------------------


def copula_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First half of the copula fit on the cleaned survey: marginals and null rates."""
    cleaned = cleaned_survey(spark, data_dir)
    return synth.marginals_frame(spark, synth.fit_marginals(cleaned))


def copula_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second half of the copula fit: the correlation matrix of the normal scores."""
    return synth.correlation_frame(spark, synth.fit_copula(cleaned_survey(spark, data_dir)))


def synthesize_rows(spark: SparkSession, data_dir: str, n: int = presets.SYNTHETIC_ROWS,
                    seed: int = presets.SPLIT_SEED) -> DataFrame:
    """n rows drawn from a copula fitted to the cleaned survey, with its schema."""
    copula = synth.fit_copula(cleaned_survey(spark, data_dir))
    return synth.sample(spark, copula, n, seed)


def score_tables(real: DataFrame, synthetic: DataFrame) -> tuple[float | None, float | None]:
    fi = fidelity.fidelity_input(real, synthetic)
    return fidelity.synthetic_scores(fi, real.columns, synthetic.columns)


def _report_scores(spark: SparkSession, data_dir: str, work_dir: str | None, name: str,
                   diagnostic: float | None, quality: float | None, config: dict, extra=None) -> DataFrame:
    out_dir = job_dir(spark, data_dir, "synthetic", work_dir)
    cols = [] if extra is None else [extra]
    report = spark.createDataFrame([(*cols, diagnostic, quality)],
                                   ("rows_drawn bigint, " if extra is not None else "")
                                   + "diagnostic_score double, quality_score double")
    files.write_json_report(report, f"{out_dir}/{name}_report")
    rows = run_table.run_rows(spark, f"r{uuid.uuid4().hex[:12]}", "synthetic-evaluation", "synthetic",
                              dt.datetime.now(dt.timezone.utc), ["synthetic"], config,
                              {"synthetic/diagnostic_score": diagnostic, "synthetic/quality_score": quality})
    run_table.append_run(f"{out_dir}/runs", rows)
    return report


def synthetic_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Diagnostic and quality scores of the stored synthetic rows against the cleaned survey."""
    real = cleaned_survey(spark, data_dir)
    synthetic = read_table(spark, data_dir, SYNTHETIC)
    diagnostic, quality = score_tables(real, synthetic)
    return _report_scores(spark, data_dir, work_dir, "stored_rows", diagnostic, quality,
                          {"source": SYNTHETIC})


def synthetic_data_run(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       n: int = presets.SYNTHETIC_ROWS, seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Fit a copula to the cleaned survey, draw n rows to CSV, read them back and score them."""
    real = cleaned_survey(spark, data_dir)
    copula = synth.fit_copula(real)
    drawn = synth.sample(spark, copula, n, seed)
    path = job_dir(spark, data_dir, "synthetic", work_dir) + "/drawn_csv"
    files.write_csv(drawn, path)
    back = files.read_csv(spark, path, real.schema)
    diagnostic, quality = score_tables(real, back)
    return _report_scores(spark, data_dir, work_dir, "drawn_rows", diagnostic, quality,
                          {"n_samples": n, "seed": seed}, extra=back.count())


def dashboard_synthetic_preview(spark: SparkSession, data_dir: str, n: int = presets.DASHBOARD_DRAW_ROWS,
                                sample_rows: int = presets.DASHBOARD_SAMPLE_ROWS,
                                seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Fit a copula on a seeded sample of raw rows and draw n rows; logs the side-by-side statistics."""
    if not 100 <= n <= 10_000:
        raise ValueError("n must be between 100 and 10,000")
    fit_rows = profile.sample_exact(read_survey(spark, data_dir), sample_rows, seed).checkpoint(eager=True)
    copula = synth.fit_copula(fit_rows)
    drawn = synth.sample(spark, copula, n, seed).checkpoint(eager=True)
    compared = profile.compare_profiles(fit_rows, drawn)
    log.info("compared %d statistics of sampled and drawn rows", compared.count())
    return drawn


# --- reference SQL (DuckDB) ------------------------------------------------------------------

def _kind_sql(name: str, dtype: str, table: str) -> str:
    q = f'"{name}"'
    lowered = name.lower()
    id_named = lowered == "id" or lowered.endswith("_id")
    rules = []
    if dtype == "double":
        return f"SELECT '{name}' AS \"column\", 'numerical' AS kind"
    if dtype in ("bigint", "int", "string") and id_named:
        rules.append(f"WHEN count({q}) = count(*) AND count(DISTINCT {q}) = count({q}) THEN 'id'")
    if dtype == "string":
        rules.append("WHEN count(*) >= 0 THEN 'categorical'")
    if dtype in ("bigint", "int"):
        rules.append(f"WHEN coalesce(min({q}) >= 0, true) AND count(DISTINCT {q}) <= 10 THEN 'categorical'")
    return f"SELECT '{name}' AS \"column\", CASE {' '.join(rules)} ELSE 'numerical' END AS kind FROM {table}"


def _survey_types():
    return ([("ID", "bigint"), ("gender", "string"), ("age", "bigint"), ("customer_type", "string"),
             ("type_of_travel", "string"), ("travel_class", "string"), ("flight_distance", "bigint"),
             ("departure_delay", "bigint"), ("arrival_delay", "double")]
            + [(c, "bigint") for c in presets.RATING_COLUMNS] + [("satisfaction", "string")])


DETECT_COLUMN_KINDS_SQL = "\nUNION ALL\n".join(_kind_sql(c, t, "survey_responses") for c, t in _survey_types())

# Kinds of the cleaned survey's columns under the same rules (age has more than ten values).
CLEANED_NUMERICAL = ["age", "flight_distance", "arrival_delay_log", "departure_delay_log"]
CLEANED_CATEGORICAL = ["gender", "customer_type", "type_of_travel", "travel_class", "satisfaction"]
CLEANED_ORDER = ["gender", "age", "customer_type", "type_of_travel", "travel_class", "flight_distance",
                 "satisfaction", "arrival_delay_log", "departure_delay_log"]


def _cleaned_sql() -> str:
    return CLEAN_SURVEY_SQL


def _marginal_sql() -> str:
    parts = []
    for c in CLEANED_NUMERICAL:
        levels = ", ".join(f"{i / 100!r}" for i in range(101))
        parts.append(f"""
SELECT '{c}' AS "column", 'numerical' AS kind, CAST(pos - 1 AS INTEGER) AS position, (pos - 1) / 100 AS level,
       q[pos] AS value, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS DOUBLE) AS share,
       (SELECT 1 - count({c}) / count(*) FROM real_table) AS null_rate
FROM (SELECT quantile_cont({c}, [{levels}]) AS q FROM real_table), range(1, 102) t(pos)""")
    for c in CLEANED_CATEGORICAL:
        parts.append(f"""
SELECT '{c}', 'categorical', CAST(row_number() OVER (ORDER BY value) AS INTEGER), sum(n) OVER (ORDER BY value) / sum(n) OVER (),
       NULL, value, n / sum(n) OVER (), (SELECT 1 - count({c}) / count(*) FROM real_table)
FROM (SELECT CAST({c} AS VARCHAR) AS value, count(*) AS n FROM real_table WHERE {c} IS NOT NULL GROUP BY 1)""")
    return f"WITH real_table AS ({_cleaned_sql()})\n" + "\nUNION ALL\n".join(parts)


COPULA_MARGINALS_SQL = _marginal_sql()

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c.endswith("_log") else "")
                         for c in CLEANED_ORDER)


def _fidelity_tables() -> str:
    return (f"WITH real_table AS (SELECT * FROM ({_cleaned_sql()}) WHERE {_COMPLETE}),\n"
            f"synth AS (SELECT * FROM synthetic_passengers WHERE {_COMPLETE})")


SYNTHETIC_DIAGNOSTIC_SQL = _fidelity_tables() + "\n" + "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS "column", 'numerical' AS kind,
       avg(CAST({c} BETWEEN (SELECT min({c}) FROM real_table) AND (SELECT max({c}) FROM real_table) AS DOUBLE)) AS validity
FROM synth""" for c in CLEANED_NUMERICAL]
    + [f"""SELECT '{c}', 'categorical',
       avg(CAST(CAST({c} AS VARCHAR) IN (SELECT CAST({c} AS VARCHAR) FROM real_table) AS DOUBLE))
FROM synth""" for c in CLEANED_CATEGORICAL])

COLUMN_SHAPES_SQL = _fidelity_tables() + "\n" + "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS "column", 'numerical' AS kind, 1 - max(abs(cr - cs)) AS score FROM (
  SELECT sum(nr) OVER (ORDER BY v) / sum(nr) OVER () AS cr, sum(ns) OVER (ORDER BY v) / sum(ns) OVER () AS cs
  FROM (SELECT v, sum(nr) AS nr, sum(ns) AS ns FROM (
          SELECT round(CAST({c} AS DOUBLE), 9) AS v, 1 AS nr, 0 AS ns FROM real_table
          UNION ALL SELECT round(CAST({c} AS DOUBLE), 9), 0, 1 FROM synth) GROUP BY v))""" for c in CLEANED_NUMERICAL]
    + [f"""SELECT '{c}', 'categorical', 1 - 0.5 * sum(abs(pr - ps)) FROM (
  SELECT coalesce(r.n, 0) / (SELECT count(*) FROM real_table) AS pr, coalesce(s.n, 0) / (SELECT count(*) FROM synth) AS ps
  FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM real_table GROUP BY 1) r
  FULL JOIN (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM synth GROUP BY 1) s USING (v))"""
       for c in CLEANED_CATEGORICAL])


def _pair_cell(c: str, table: str) -> str:
    if c in CLEANED_NUMERICAL:
        lo = f"(SELECT min({c}) FROM real_table)"
        hi = f"(SELECT max({c}) FROM real_table)"
        return (f"CASE WHEN {hi} = {lo} THEN CASE WHEN {c} > {hi} THEN '10' ELSE '1' END "
                f"ELSE CAST(least(10, greatest(1, CAST(ceil(({c} - {lo}) / (({hi} - {lo}) / 10)) AS INTEGER))) AS VARCHAR) END")
    return f"CAST({c} AS VARCHAR)"


def _pair_sql(a: str, b: str) -> str:
    if a in CLEANED_NUMERICAL and b in CLEANED_NUMERICAL:
        r = f"covar_samp({a}, {b}) / nullif(stddev_samp({a}) * stddev_samp({b}), 0)"
        return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, 'correlation' AS metric, "
                f"1 - abs((SELECT {r} FROM real_table) - (SELECT {r} FROM synth)) / 2 AS score")
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b, 'contingency' AS metric,
       1 - 0.5 * sum(abs(coalesce(r.p, 0) - coalesce(s.p, 0))) AS score FROM
  (SELECT {_pair_cell(a, 'real_table')} AS va, {_pair_cell(b, 'real_table')} AS vb,
          count(*) / (SELECT count(*) FROM real_table) AS p FROM real_table GROUP BY 1, 2) r
  FULL JOIN (SELECT {_pair_cell(a, 'synth')} AS va, {_pair_cell(b, 'synth')} AS vb,
          count(*) / (SELECT count(*) FROM synth) AS p FROM synth GROUP BY 1, 2) s USING (va, vb)"""


_SCORED = [c for c in CLEANED_ORDER]
COLUMN_PAIR_TRENDS_SQL = _fidelity_tables() + "\n" + "\nUNION ALL\n".join(
    _pair_sql(_SCORED[i], _SCORED[j]) for i in range(len(_SCORED)) for j in range(i + 1, len(_SCORED)))

SYNTHETIC_SCORES_SQL = f"""
WITH d AS ({SYNTHETIC_DIAGNOSTIC_SQL}),
sh AS ({COLUMN_SHAPES_SQL}),
pt AS ({COLUMN_PAIR_TRENDS_SQL})
SELECT ((SELECT avg(validity) FROM d) + 1.0) / 2 AS diagnostic_score,
       ((SELECT avg(score) FROM sh) + (SELECT avg(score) FROM pt)) / 2 AS quality_score
"""


def synthetic_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic passengers that equal a survey respondent in every column, with how many rows of each."""
    def counted(table: DataFrame, name: str) -> DataFrame:
        logs = {c: F.round(F.col(c), 4) for c in (presets.ARRIVAL_DELAY_LOG, presets.DEPARTURE_DELAY_LOG)}
        rows = table.withColumns(logs | {presets.LABEL: F.col(presets.LABEL).cast("int")})
        return rows.groupBy(*presets.CLEANED_COLUMNS).agg(F.count("*").alias(name))

    synthetic = counted(read_table(spark, data_dir, SYNTHETIC), "synthetic_rows").alias("s")
    real = counted(cleaned_survey(spark, data_dir), "real_rows").alias("r")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in presets.CLEANED_COLUMNS]
    return synthetic.join(real, same).select("s.*", "real_rows")


def synthetic_nearest_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct synthetic passengers, how often each occurs, and their distance to the most similar respondent.

    A distance of 0 is a copy of a real person; many small ones mean that the
    synthetic rows follow single respondents too closely to be shared.
    """
    synthetic = read_table(spark, data_dir, SYNTHETIC).withColumn(presets.LABEL, F.col(presets.LABEL).cast("int"))
    columns = [missing_to_null(c, synthetic.schema[c].dataType).alias(c) for c in presets.CLEANED_COLUMNS]
    distinct = synthetic.select(*columns).groupBy(*presets.CLEANED_COLUMNS).agg(F.count("*").alias("synthetic_rows"))
    return nearest_distance(distinct, cleaned_survey(spark, data_dir),
                            [*presets.CATEGORICAL_FEATURES, presets.LABEL], presets.NUMERIC_FEATURES)
