"""Profiling jobs over the raw survey and the request log (the dashboard's data tab)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import presets
from contrail.operators import prepare, profile
from contrail.operators.quantiles import exact_quantiles
from contrail.plans.data_processing import CLEANED_WITH_ID_SQL, SQL_LABEL_CODE, cleaned_survey, read_survey
from contrail.sources.tables import read_table

log = logging.getLogger(__name__)

REQUESTS = "prediction_requests"
#: Survey columns whose tie to the label is reported.
LEAKAGE_COLUMNS = [*presets.RATING_COLUMNS, "gender", "age", "customer_type", "type_of_travel", "travel_class"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and emptiness of the raw survey."""
    return profile.table_shape(read_survey(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN) values per column of the raw survey."""
    return profile.missing_counts(read_survey(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values per column of the raw survey."""
    return profile.distinct_counts(read_survey(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, column: str = "travel_class") -> DataFrame:
    """Frequency of each value of one raw survey column, ordered by value."""
    return profile.value_counts(read_survey(spark, data_dir), column)


def histogram(spark: SparkSession, data_dir: str, column: str = "flight_distance", bins: int = 30) -> DataFrame:
    """Thirty equal-width right-closed bins of one raw survey column."""
    return profile.histogram(read_survey(spark, data_dir), column, bins)


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric raw survey column, ID included."""
    return profile.describe(read_survey(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for very large tables."""
    return profile.approx_describe(read_survey(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled/missing/distinct counts and range of every raw survey column."""
    return profile.column_profile(read_survey(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n raw survey rows by ID."""
    return profile.preview(read_survey(spark, data_dir), n, presets.ID)


def sample_exact(spark: SparkSession, data_dir: str, n: int = presets.DASHBOARD_SAMPLE_ROWS,
                 seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Exactly min(rows, n) raw survey rows, seeded, without replacement."""
    return profile.sample_exact(read_survey(spark, data_dir), n, seed)


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the cleaned survey and of the synthetic rows side by side."""
    real = cleaned_survey(spark, data_dir)
    synthetic = read_table(spark, data_dir, "synthetic_passengers")
    return profile.compare_profiles(real, synthetic)


def dashboard_data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data tab: logs row count, preview and summary statistics; returns the age distribution."""
    raw = read_survey(spark, data_dir)
    shape = profile.table_shape(raw).first()
    log.info("survey rows: %d, columns: %d", shape["rows"], shape["columns"])
    log.info("preview: %d rows", len(profile.preview(raw, 100, presets.ID).collect()))
    log.info("statistics of %d numeric columns computed", profile.describe(raw).count())
    return profile.column_distribution(raw, "age")


def approx_median_impute(spark: SparkSession, data_dir: str, column: str = presets.ARRIVAL_DELAY,
                         accuracy: int = 100000) -> DataFrame:
    """Fill missing values with a sketch-based median (rank error at most count / accuracy)."""
    raw = read_survey(spark, data_dir).select(presets.ID, column)
    dtype = raw.schema[column].dataType
    x = prepare.missing_to_null(column, dtype)
    median = raw.agg(F.percentile_approx(x, 0.5, accuracy)).first()[0]
    filled, _ = prepare.impute_median(raw, column, median=median) if median is not None else (
        raw.withColumn(column, x), None)
    return filled


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts of every request log column."""
    return profile.approx_distinct_counts(read_table(spark, data_dir, REQUESTS))


def approx_client_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Clients sending about ``share`` of all request deliveries or more, counted by a mergeable sketch."""
    hitters = profile.heavy_hitters(read_table(spark, data_dir, REQUESTS), "client_id", share)
    return hitters.select("client_id", F.col("n").alias("approx_deliveries"))


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each survey column alone tells about satisfaction, and whether cleaning drops it."""
    rows = prepare.encode_label(prepare.drop_duplicates(read_survey(spark, data_dir)), output="class")
    told = profile.information(rows.where(F.col("class").isNotNull()), LEAKAGE_COLUMNS, "class")
    return told.withColumn("dropped", F.col("column").isin(presets.DROPPED_COLUMNS))


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Row count and sketch-based 50th, 95th and 99th percentile of receive minus send time."""
    requests = read_table(spark, data_dir, REQUESTS)
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return requests.agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy).alias("q"),
    ).select("rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def median_of(df: DataFrame, column: str) -> float | None:
    return exact_quantiles(df, [column], [0.5]).get((column, 0.5))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

SURVEY_TYPES = (
    [("ID", "bigint"), ("gender", "string"), ("age", "bigint"), ("customer_type", "string"),
     ("type_of_travel", "string"), ("travel_class", "string"), ("flight_distance", "bigint"),
     ("departure_delay", "bigint"), ("arrival_delay", "double")]
    + [(c, "bigint") for c in presets.RATING_COLUMNS] + [("satisfaction", "string")]
)
SURVEY_NUMERIC = [c for c, t in SURVEY_TYPES if t in ("bigint", "double")]


def _q(name: str) -> str:
    return '"' + name + '"'


def _clean_value(name: str, dtype: str) -> str:
    return f"CASE WHEN isnan({_q(name)}) THEN NULL ELSE {_q(name)} END" if dtype == "double" else _q(name)


def _describe_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for c, t in columns:
        v = f"CAST({_clean_value(c, t)} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_SHAPE_SQL = "SELECT count(*) AS rows, 24 AS columns, count(*) = 0 AS is_empty FROM survey_responses"

MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_q(c)} IS NULL"
    + (f" OR isnan({_q(c)})" if t == "double" else "") + ") AS missing FROM survey_responses"
    for c, t in SURVEY_TYPES)

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {_clean_value(c, t)}) AS \"distinct\" FROM survey_responses"
    for c, t in SURVEY_TYPES)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count({_clean_value(c, t)}) AS filled, "
    f"count(*) - count({_clean_value(c, t)}) AS missing, count(DISTINCT {_clean_value(c, t)}) AS \"distinct\", "
    + (f"CAST(min({_clean_value(c, t)}) AS DOUBLE) AS min, CAST(max({_clean_value(c, t)}) AS DOUBLE) AS max"
       if t != "string" else "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max")
    + " FROM survey_responses"
    for c, t in SURVEY_TYPES)

VALUE_COUNTS_SQL = """
SELECT travel_class AS value, count(*) AS n FROM survey_responses
WHERE travel_class IS NOT NULL GROUP BY 1
"""

DESCRIBE_SQL = _describe_sql("survey_responses", [(c, t) for c, t in SURVEY_TYPES if c in SURVEY_NUMERIC])


def _histogram_sql(column: str, table: str = "survey_responses", bins: int = 30) -> str:
    return f"""
WITH v AS (SELECT CAST({_q(column)} AS DOUBLE) AS x FROM {table} WHERE {_q(column)} IS NOT NULL),
r AS (SELECT min(x) AS mn, max(x) AS mx, (max(x) - min(x)) / {bins} AS w FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin, mn + (i - 1) * w AS lo, mn + i * w AS hi, mn
      FROM r, range(1, {bins} + 1) t(i))
SELECT bin, lo, hi, count(x) AS n
FROM b LEFT JOIN v ON (v.x > b.lo AND v.x <= b.hi) OR (b.bin = 1 AND v.x = b.mn)
GROUP BY bin, lo, hi
"""


HISTOGRAM_SQL = _histogram_sql("flight_distance")
DASHBOARD_AGE_DISTRIBUTION_SQL = _histogram_sql("age")

PREVIEW_SQL = 'SELECT * FROM survey_responses ORDER BY "ID" LIMIT 100'

_CLEAN_NUMERIC = [("age", "bigint"), ("flight_distance", "bigint"), ("satisfaction", "bigint"),
                  ("arrival_delay_log", "double"), ("departure_delay_log", "double")]


def _long_stats_sql(described: str) -> str:
    return f"""
SELECT "column", statistic, value FROM ({described})
UNPIVOT (value FOR statistic IN (count, mean, std, min, q25, q50, q75, max))
"""


COMPARE_PROFILES_SQL = f"""
WITH real_table AS (SELECT * EXCLUDE ("ID") FROM ({CLEANED_WITH_ID_SQL})),
r AS ({_long_stats_sql(_describe_sql("real_table", _CLEAN_NUMERIC).replace("count(", "CAST(count(").replace(") AS count", ") AS DOUBLE) AS count"))}),
s AS ({_long_stats_sql(_describe_sql("synthetic_passengers", _CLEAN_NUMERIC).replace("count(", "CAST(count(").replace(") AS count", ") AS DOUBLE) AS count"))})
SELECT coalesce(r."column", s."column") AS "column", coalesce(r.statistic, s.statistic) AS statistic,
       r.value AS real, s.value AS synthetic
FROM r FULL JOIN s ON r."column" = s."column" AND r.statistic = s.statistic
"""

LEAKAGE_REPORT_SQL = f"""
WITH rows AS (SELECT *, {SQL_LABEL_CODE} AS class FROM (SELECT DISTINCT * FROM survey_responses)),
long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS name, CAST({c} AS VARCHAR) AS v, class FROM rows WHERE class IS NOT NULL" for c in LEAKAGE_COLUMNS)}),
pairs AS (SELECT name, v, class, count(*) AS n FROM long GROUP BY ALL),
shares AS (SELECT name, n / sum(n) OVER (PARTITION BY name) AS p,
                  sum(n) OVER (PARTITION BY name, v) / sum(n) OVER (PARTITION BY name) AS pv,
                  sum(n) OVER (PARTITION BY name, class) / sum(n) OVER (PARTITION BY name) AS pc FROM pairs)
SELECT name AS "column", sum(p * log2(p / (pv * pc))) AS information,
       sum(p * log2(p / (pv * pc))) / nullif(sum(p * -log2(pc)), 0) AS explained,
       name IN ({", ".join(f"'{c}'" for c in presets.DROPPED_COLUMNS)}) AS dropped
FROM shares GROUP BY name
"""
