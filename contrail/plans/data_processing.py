"""The data-processing job and its parts: raw survey to cleaned table to split parts.

Outputs go to a folder of the shared workspace (``contrail.session.workspace``)
unless a ``work_dir`` is given.  Every write replaces earlier output, so a
rerun on the same input rewrites identical files.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contrail import presets
from contrail.functions import qcol
from contrail.operators import prepare, split
from contrail.operators.near_copies import near_copies
from contrail.session import materialize, workspace
from contrail.sources import files
from contrail.sources.tables import read_table

log = logging.getLogger(__name__)

SURVEY = "survey_responses"


def job_dir(spark: SparkSession, data_dir: str, job: str, work_dir: str | None = None) -> str:
    """Output folder of ``job`` for the tables in ``data_dir``."""
    if work_dir:
        return f"{work_dir.rstrip('/')}/{job}"
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return workspace(spark, tag, job)


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


def cleaned_survey(spark: SparkSession, data_dir: str, keep_id: bool = False) -> DataFrame:
    """The cleaned survey, its deduplicated rows checkpointed once.

    Jobs that read the cleaned table several times (fidelity scores,
    copula fits, drift) then re-read the checkpoint instead of repeating
    the deduplication shuffle on every pass.
    """
    return prepare.clean(read_survey(spark, data_dir), keep_id=keep_id, persist=materialize).table


# --- cleaning --------------------------------------------------------------------------------


@dataclass
class CleanedSurvey:
    path: str
    repeated_rows_removed: int
    arrival_delays_filled: int
    arrival_delay_median: float | None

    def read(self, spark: SparkSession, keep_id: bool = True) -> DataFrame:
        df = spark.read.parquet(self.path)
        return df if keep_id else df.drop(presets.ID)


def clean_and_store(spark: SparkSession, raw: DataFrame, out_dir: str) -> CleanedSurvey:
    """Clean ``raw`` and write the cleaned table (with the source id) as Parquet."""
    result = prepare.clean(raw, keep_id=True, persist=materialize)
    path = f"{out_dir}/cleaned"
    files.write_parquet(result.table, path)
    log.info("cleaned survey written to %s", path)
    return CleanedSurvey(path, result.repeated_rows_removed, result.arrival_delays_filled,
                         result.arrival_delay_median)


def clean_survey(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The nine-column cleaned survey, written as Parquet and read back."""
    cleaned = clean_and_store(spark, read_survey(spark, data_dir), job_dir(spark, data_dir, "clean", work_dir))
    return cleaned.read(spark, keep_id=False)


# --- splitting -------------------------------------------------------------------------------


@dataclass
class PreparedSurvey:
    cleaned: CleanedSurvey
    parts_path: str
    sizes: dict

    def read(self, spark: SparkSession) -> DataFrame:
        return files.read_parts(spark, self.parts_path)

    def part(self, spark: SparkSession, name: str) -> DataFrame:
        return files.load_part(spark, self.parts_path, name)

    def split_sizes(self) -> dict[str, int]:
        out: dict[str, int] = {}
        for (name, _), n in self.sizes.items():
            out[name] = out.get(name, 0) + n
        return out


def split_and_store(cleaned: DataFrame, out_dir: str) -> tuple[str, dict]:
    """Split a cleaned table into train/validation/test and write it partitioned by split."""
    if presets.LABEL not in cleaned.columns:
        raise prepare.MissingColumnError(presets.LABEL)
    table, sizes = split.train_validation_test_split(cleaned)
    path = f"{out_dir}/parts"
    files.write_parts(table, path)
    totals: dict[str, int] = {}
    for (name, _), n in sizes.items():
        totals[name] = totals.get(name, 0) + n
    log.info("split sizes: %s", totals)
    return path, sizes


def prepare_survey(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> PreparedSurvey:
    """Raw survey to stored cleaned table and stored split parts."""
    out_dir = job_dir(spark, data_dir, "prepare", work_dir)
    cleaned = clean_and_store(spark, read_survey(spark, data_dir), out_dir)
    parts_path, sizes = split_and_store(cleaned.read(spark), out_dir)
    return PreparedSurvey(cleaned, parts_path, sizes)


def prepare_model_input(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The stored split parts: cleaned rows with their source ID and split."""
    return prepare_survey(spark, data_dir, work_dir).read(spark)


def split_survey(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cleaned survey split 70/15/15 by label with exact sizes, stored by split."""
    return prepare_model_input(spark, data_dir, work_dir)


def stored_deliveries(spark: SparkSession, store: str) -> DataFrame | None:
    """The parts of a store that grows by deliveries, or None before the first one."""
    try:
        return spark.read.option("basePath", store).parquet(f"{store}/delivery=*")
    except AnalysisException as error:
        if files.is_missing(error):
            return None
        raise


def add_delivery(spark: SparkSession, raw: DataFrame, store: str, delivery: int) -> DataFrame:
    """Split the responses of a delivery that the store does not hold yet, and add them; the size of every part.

    Responses of earlier deliveries keep their part, so none ever moves from test to training.
    New ones are cleaned and split as if they were the whole input.  Each delivery has a folder of its own, which
    is replaced as a whole: storing a delivery again, also after a failure, gives the same parts.
    Deliveries are numbered from 1 and stored in order.
    """
    stored = stored_deliveries(spark, store)
    if stored is not None:
        earlier = stored.where(F.col("delivery") < delivery).select(presets.ID)
        raw = raw.join(earlier, presets.ID, "left_anti")
    cleaned = prepare.clean(raw, keep_id=True, persist=materialize).table
    if cleaned.isEmpty():
        log.info("delivery %d brings no new responses", delivery)
    else:
        table, _ = split.train_validation_test_split(cleaned)
        files.write_parts(table, f"{store}/delivery={delivery}")
    parts = stored_deliveries(spark, store)
    if parts is None:
        return spark.createDataFrame([], "delivery int, split string, rows bigint")
    sizes = parts.groupBy("delivery", "split").agg(F.count("*").alias("rows"))
    files.write_json_report(sizes, f"{store}/reports/after_delivery_{delivery}")
    return sizes


def split_segment_summary(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per split and travel class: rows, satisfaction rate and mean logged arrival delay."""
    parts = prepare_model_input(spark, data_dir, work_dir)
    return segment_summary(parts)


def segment_summary(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy("split", "travel_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.col(presets.LABEL).cast("double")).alias("satisfied_rate"),
            F.avg(presets.ARRIVAL_DELAY_LOG).alias("mean_arrival_delay_log"),
        )
    )


def split_class_balance(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per split and class: rows and the class's share of the split."""
    parts = prepare_model_input(spark, data_dir, work_dir)
    counts = parts.groupBy("split", presets.LABEL).agg(F.count(F.lit(1)).alias("rows"))
    per_split = Window.partitionBy("split")
    return counts.select(
        "split", presets.LABEL, "rows",
        (F.col("rows") / F.sum("rows").over(per_split)).alias("share"),
    )


def stratified_split(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One seeded 30% holdout of the cleaned survey, stratified by label."""
    cleaned = clean_and_store(spark, read_survey(spark, data_dir), job_dir(spark, data_dir, "clean", work_dir))
    table = split.stratified_split(cleaned.read(spark))
    return table.select(presets.ID, presets.LABEL, "part")


def split_store(spark: SparkSession, data_dir: str, part: str = "validation",
                work_dir: str | None = None) -> DataFrame:
    """Store the split parts and load one back by name (reading only its files)."""
    prepared = prepare_survey(spark, data_dir, work_dir)
    return prepared.part(spark, part)


def processed_parquet_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the nine-column cleaned survey as Parquet (replacing) and read it back."""
    out_dir = job_dir(spark, data_dir, "processed", work_dir)
    cleaned = cleaned_survey(spark, data_dir)
    return files.parquet_roundtrip(cleaned, f"{out_dir}/cleaned")


# --- single cleaning steps -------------------------------------------------------------------


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw survey without exact repeated rows."""
    raw = read_survey(spark, data_dir)
    copies = prepare.count_copies(raw)
    log.info("repeated rows removed: %d", prepare.repeated_row_count(copies))
    return copies.drop(prepare.COPIES)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw survey without the id, the 14 ratings and the raw delays."""
    return prepare.drop_columns(read_survey(spark, data_dir))


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label text next to its class (null where it does not map)."""
    raw = read_survey(spark, data_dir)
    return prepare.encode_label(raw).select(presets.ID, presets.LABEL, "label")


def impute_median(spark: SparkSession, data_dir: str, column: str = presets.ARRIVAL_DELAY) -> DataFrame:
    """Raw survey's ``column`` with missing values filled by its exact median."""
    raw = read_survey(spark, data_dir).select(presets.ID, column)
    filled, median = prepare.impute_median(raw, column)
    log.info("median of %s: %s", column, median)
    return filled


def log1p_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + delay) of the raw arrival and departure delays."""
    raw = read_survey(spark, data_dir)
    return prepare.log1p_features(raw).select(presets.ID, presets.ARRIVAL_DELAY_LOG, presets.DEPARTURE_DELAY_LOG)


def features_and_label(spark: SparkSession, data_dir: str, target: str = presets.LABEL,
                       work_dir: str | None = None) -> DataFrame:
    """Label part (ID, target) of the cleaned survey; the features part is logged."""
    cleaned = clean_and_store(spark, read_survey(spark, data_dir), job_dir(spark, data_dir, "clean", work_dir))
    features, label = prepare.features_and_label(cleaned.read(spark), target)
    log.info("features part columns: %s", features.columns)
    return label


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical (string) and numeric (other than ID) columns of the raw survey."""
    raw = read_survey(spark, data_dir)
    rows = prepare.select_by_type(raw)
    return spark.createDataFrame(rows, "column string, kind string, position int")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic rows without any null or NaN value."""
    return prepare.drop_incomplete(read_table(spark, data_dir, "synthetic_passengers"))


def survey_dedup_by_content(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Responses that repeat another one's answers under a new id, with at most one rating changed.

    How many there are is logged and written as a JSON report.
    """
    survey = read_survey(spark, data_dir)
    code = prepare.label_code(qcol(presets.LABEL))
    # Spellings of one class are equal; other text stays apart from them.
    label = F.when(code.isNotNull(), F.concat(F.lit("class "), code)).otherwise(F.concat(F.lit("text "), qcol(presets.LABEL)))
    found = near_copies(survey.withColumn(presets.LABEL, label), presets.ID, presets.RATING_COLUMNS)
    found = materialize(found.select(F.col("id").alias(presets.ID), "repeats_id", F.col("changed").alias("changed_rating")))
    count = found.agg(F.count("*").alias("ids"), F.count("changed_rating").alias("with_changed_rating"))
    log.info("responses that repeat another under a new id: %d", count.first()["ids"])
    files.write_json_report(count, job_dir(spark, data_dir, "reports", work_dir) + "/repeated_responses")
    return found


def survey_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of raw survey checks: repeats, repeated ids, missing delays, label spellings.

    Computed in one aggregate over the distinct rows with their copy counts,
    so repeated rows are collapsed map-side before anything is shuffled.
    """
    copies = prepare.count_copies(read_survey(spark, data_dir))
    n = F.col(prepare.COPIES)
    delay = qcol(presets.ARRIVAL_DELAY)
    code = prepare.label_code(qcol(presets.LABEL))
    standard = qcol(presets.LABEL).isin(*presets.STANDARD_LABELS)

    def weighted(condition):
        return F.sum(F.when(condition, n).otherwise(F.lit(0))).cast("bigint")

    return copies.agg(
        F.sum(n).cast("bigint").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        (F.sum(n) - F.count_distinct(qcol(presets.ID))).cast("bigint").alias("repeated_ids"),
        weighted(delay.isNull()).alias("null_arrival_delay"),
        weighted(F.isnan(delay)).alias("nan_arrival_delay"),
        weighted(code.isNotNull() & ~standard).alias("nonstandard_labels"),
        weighted(code.isNull()).alias("unmapped_labels"),
    )


# --- reference SQL (DuckDB, tables as views under their names) ------------------------------

# Unicode white space as an RE2 class, and the label coding built on it.
SQL_SPACE = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{1C}-\\x{1F}]"
SQL_LABEL_CODE = (
    f"CASE lower(regexp_replace(satisfaction, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g')) "
    "WHEN 'satisfied' THEN 1 WHEN 'neutral or dissatisfied' THEN 0 END"
)
SQL_RATINGS = ", ".join(presets.RATING_COLUMNS)

DISTINCT_SURVEY_SQL = "SELECT DISTINCT * FROM survey_responses"

DROP_COLUMNS_SQL = """
SELECT gender, age, customer_type, type_of_travel, travel_class, flight_distance, satisfaction
FROM survey_responses
"""

ENCODE_LABEL_SQL = f"""
SELECT "ID", satisfaction, CAST({SQL_LABEL_CODE} AS INTEGER) AS label FROM survey_responses
"""

IMPUTE_MEDIAN_SQL = """
WITH v AS (SELECT CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END AS x, "ID" FROM survey_responses),
m AS (SELECT median(x) AS med FROM v)
SELECT "ID", coalesce(x, med) AS arrival_delay FROM v, m
"""

LOG1P_FEATURES_SQL = """
SELECT "ID",
  CASE WHEN arrival_delay > -1 AND NOT isnan(arrival_delay) THEN ln(1 + arrival_delay) END AS arrival_delay_log,
  CASE WHEN departure_delay > -1 THEN ln(1 + departure_delay) END AS departure_delay_log
FROM survey_responses
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM synthetic_passengers
WHERE gender IS NOT NULL AND age IS NOT NULL AND customer_type IS NOT NULL
  AND type_of_travel IS NOT NULL AND travel_class IS NOT NULL AND flight_distance IS NOT NULL
  AND satisfaction IS NOT NULL AND arrival_delay_log IS NOT NULL AND NOT isnan(arrival_delay_log)
  AND departure_delay_log IS NOT NULL AND NOT isnan(departure_delay_log)
"""

SURVEY_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS exact_repeats,
  count(*) - count(DISTINCT "ID") AS repeated_ids,
  count(*) FILTER (WHERE arrival_delay IS NULL) AS null_arrival_delay,
  count(*) FILTER (WHERE isnan(arrival_delay)) AS nan_arrival_delay,
  count(*) FILTER (WHERE ({SQL_LABEL_CODE}) IS NOT NULL
                   AND satisfaction NOT IN ('Satisfied', 'Neutral or Dissatisfied')) AS nonstandard_labels,
  count(*) FILTER (WHERE ({SQL_LABEL_CODE}) IS NULL) AS unmapped_labels
FROM survey_responses
"""

# The cleaned survey with its source ID.
CLEANED_WITH_ID_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM survey_responses),
m AS (SELECT median(CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END) AS med FROM d)
SELECT "ID", gender, age, customer_type, type_of_travel, travel_class, flight_distance,
  CAST({SQL_LABEL_CODE} AS INTEGER) AS satisfaction,
  ln(1 + coalesce(CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END, med)) AS arrival_delay_log,
  CASE WHEN departure_delay > -1 THEN ln(1 + departure_delay) END AS departure_delay_log
FROM d, m
"""

CLEAN_SURVEY_SQL = f"""
SELECT * EXCLUDE ("ID") FROM ({CLEANED_WITH_ID_SQL})
"""

FEATURES_AND_LABEL_SQL = f"""
SELECT "ID", satisfaction FROM ({CLEANED_WITH_ID_SQL})
"""

# Exact per-split, per-class sizes from the quota rule.
SPLIT_CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT satisfaction AS label, count(*) AS n FROM ({CLEANED_WITH_ID_SQL}) GROUP BY 1),
t AS (SELECT sum(n) AS total, CAST(ceil(0.30::DOUBLE * sum(n)) AS BIGINT) AS h FROM c),
q1 AS (SELECT label, n, (h * n) // total AS base, (h * n) % total AS rem, h, total FROM c, t),
r1 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS pos,
              h - sum(base) OVER () AS missing FROM q1),
hold AS (SELECT label, n, base + CASE WHEN pos <= missing THEN 1 ELSE 0 END AS held FROM r1),
t2 AS (SELECT sum(held) AS total, CAST(ceil(0.50::DOUBLE * sum(held)) AS BIGINT) AS h FROM hold),
q2 AS (SELECT label, n, held, (h * held) // total AS base, (h * held) % total AS rem, h FROM hold, t2),
r2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS pos,
              h - sum(base) OVER () AS missing FROM q2),
sizes AS (
  SELECT label, n - held AS train, held - (base + CASE WHEN pos <= missing THEN 1 ELSE 0 END) AS validation,
         base + CASE WHEN pos <= missing THEN 1 ELSE 0 END AS test FROM r2),
long AS (
  SELECT 'train' AS split, label, train AS rows FROM sizes
  UNION ALL SELECT 'validation', label, validation FROM sizes
  UNION ALL SELECT 'test', label, test FROM sizes)
SELECT split, CAST(label AS INTEGER) AS satisfaction, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY split) AS share
FROM long WHERE rows > 0
"""
