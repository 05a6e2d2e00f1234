"""Storage jobs: source reads, query reads, CSV round trips, dictionaries and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import presets
from contrail.operators import encode
from contrail.plans.data_processing import CLEAN_SURVEY_SQL, SURVEY, cleaned_survey, job_dir, read_survey
from contrail.sources import files, relational
from contrail.sources.tables import read_table, table_path

DEFAULT_SURVEY_QUERY = "SELECT * FROM survey_responses"


def scan_survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw survey; Spark reads its files in parallel splits, each once."""
    return read_survey(spark, data_dir)


def scan_survey_query(spark: SparkSession, data_dir: str, query: str = DEFAULT_SURVEY_QUERY) -> DataFrame:
    """Rows of a query over the survey source; empty (with the survey schema) if the source is missing."""
    path = table_path(data_dir, SURVEY)
    return relational.read_query(spark, query, {SURVEY: lambda: spark.read.parquet(path)}, presets.SURVEY_SCHEMA)


def synthetic_csv_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Synthetic rows written as CSV with a header and read back with their schema."""
    rows = read_table(spark, data_dir, "synthetic_passengers")
    return files.csv_roundtrip(rows, job_dir(spark, data_dir, "synthetic_csv", work_dir) + "/rows")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the distinct values of each categorical column of the cleaned survey."""
    cleaned = cleaned_survey(spark, data_dir)
    return encode.category_dictionary(cleaned)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic rows encoded with the cleaned survey's dictionary (unseen values -1)."""
    dictionary = category_dictionary(spark, data_dir)
    return encode.ordinal_encode(read_table(spark, data_dir, "synthetic_passengers"), dictionary)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

SCAN_SURVEY_SQL = "SELECT * FROM survey_responses"

SYNTHETIC_ROWS_SQL = "SELECT * FROM synthetic_passengers"

CATEGORY_DICTIONARY_SQL = f"""
WITH c AS ({CLEAN_SURVEY_SQL}),
v AS (SELECT DISTINCT 'gender' AS "column", coalesce(gender, 'None') AS value FROM c
      UNION SELECT DISTINCT 'customer_type', coalesce(customer_type, 'None') FROM c
      UNION SELECT DISTINCT 'type_of_travel', coalesce(type_of_travel, 'None') FROM c
      UNION SELECT DISTINCT 'travel_class', coalesce(travel_class, 'None') FROM c)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM v
"""

ORDINAL_ENCODE_SQL = f"""
WITH d AS ({CATEGORY_DICTIONARY_SQL})
SELECT
  coalesce((SELECT code FROM d WHERE "column" = 'gender' AND value = coalesce(s.gender, 'None')), -1) AS gender,
  s.age,
  coalesce((SELECT code FROM d WHERE "column" = 'customer_type' AND value = coalesce(s.customer_type, 'None')), -1) AS customer_type,
  coalesce((SELECT code FROM d WHERE "column" = 'type_of_travel' AND value = coalesce(s.type_of_travel, 'None')), -1) AS type_of_travel,
  coalesce((SELECT code FROM d WHERE "column" = 'travel_class' AND value = coalesce(s.travel_class, 'None')), -1) AS travel_class,
  s.flight_distance, s.satisfaction, s.arrival_delay_log, s.departure_delay_log
FROM synthetic_passengers s
"""
