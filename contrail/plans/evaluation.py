"""Evaluation jobs over stored held-out model scores, the run table and the model catalog."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contrail import presets
from contrail.operators import ensemble, metrics, tracking
from contrail.plans.data_processing import CLEAN_SURVEY_SQL, SQL_LABEL_CODE, cleaned_survey, job_dir, read_survey
from contrail.sources import files
from contrail.sources.tables import read_table

SUMMARY_SCHEMA = ("best_model string, f1 double, f1_validation double, n_models_trained bigint, "
                  "presets string, time_limit bigint")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame | None:
    try:
        return read_table(spark, data_dir, "model_catalog")
    except AnalysisException as error:
        if files.is_missing(error):
            return None
        raise


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_scores rows with the label of their survey id."""
    scores = read_table(spark, data_dir, "model_scores")
    return metrics.attach_labels(scores, metrics.labels_by_id(read_survey(spark, data_dir)))


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled scores with a probability, and their predicted class (p > 0.5)."""
    s = labelled_scores(spark, data_dir)
    return (s.where(F.col("label").isNotNull() & F.col("p_satisfied").isNotNull())
            .withColumn("prediction", metrics.predicted_class()))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probabilities next to the true label of their survey row."""
    return labelled_scores(spark, data_dir).select("ID", "model_version_id", "fold", "p_satisfied", "label")


def accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and F1 of class 1 of every scored model version."""
    return metrics.accuracy_and_f1(scored_rows(spark, data_dir), ["model_version_id"])


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True/false positives and negatives of every scored model version."""
    return metrics.confusion(scored_rows(spark, data_dir), ["model_version_id"])


def leaderboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    run = tracking.latest_search_run(catalog)
    models = catalog.where(F.col("search_run") == F.lit(run))
    ids = [r[0] for r in models.select("model_version_id").collect()]
    c = metrics.confusion(scored_rows(spark, data_dir).where(F.col("model_version_id").isin(ids)),
                          ["model_version_id"])
    scored = c.select("model_version_id", metrics.f1_expr().alias("score_test"),
                      (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"))
    joined = models.join(F.broadcast(scored), "model_version_id")
    # At most one row per model of one run: a small table ranked in one window.
    order = Window.orderBy(F.col("score_test").desc(), F.col("model_name"))
    return joined.select(
        F.row_number().over(order).cast("int").alias("rank"), F.col("model_name").alias("model"),
        "model_version_id", "score_test", "score_val", "pred_time_val", "fit_time", "rows",
        "presets", "time_limit")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest search run's models scored on held-out rows, best first."""
    return leaderboard_table(spark, data_dir).drop("presets", "time_limit")


def best_model_summary(spark: SparkSession, data_dir: str, metric: str = presets.SEARCH_METRIC) -> DataFrame:
    """Top leaderboard model, its metric, models trained, preset and time limit."""
    board = leaderboard_table(spark, data_dir)
    n = board.count()
    top = board.where(F.col("rank") == 1)
    value = F.abs(F.col("score_val")) if metric in presets.NEGATED_METRICS else F.col("score_val")
    return top.select(F.col("model").alias("best_model"), value.alias(metric),
                      F.col("score_test").alias(f"{metric}_validation"),
                      F.lit(n).cast("bigint").alias("n_models_trained"), "presets", "time_limit")


def metrics_json_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the search summary as a JSON report (replacing) and read it back with its schema."""
    summary = best_model_summary(spark, data_dir)
    path = job_dir(spark, data_dir, "reports", work_dir) + "/search_summary"
    files.write_json_report(summary, path)
    return files.read_json_report(spark, path, summary.schema)


def weighted_ensemble(spark: SparkSession, data_dir: str, rounds: int = 25) -> DataFrame:
    """Greedy weighted blend of the latest search run's models, chosen to maximise F1."""
    catalog = read_catalog(spark, data_dir)
    run = tracking.latest_search_run(catalog)
    scores = labelled_scores(spark, data_dir)
    present = scores.select("model_version_id").distinct()
    models = (catalog.where(F.col("search_run") == F.lit(run)).join(present, "model_version_id")
              .select("model_version_id", "model_name").collect())
    names = {r["model_name"]: r["model_version_id"] for r in models}
    ids = [names[n] for n in sorted(names)]
    wide = (scores.where(F.col("model_version_id").isin(ids))
            .groupBy("ID").pivot("model_version_id", ids)
            .agg(F.first("p_satisfied").alias("p"), F.max("label").alias("label")))
    prob_cols = [f"{i}_p" for i in ids]
    label_cols = [f"{i}_label" for i in ids]
    renamed = wide.select(F.greatest(*[F.col(c) for c in label_cols]).alias("label"),
                          *[F.col(c).alias(n) for c, n in zip(prob_cols, sorted(names))])
    complete = renamed.where(F.col("label").isNotNull())
    for n in names:
        complete = complete.where(F.col(n).isNotNull())
    complete = complete.persist()
    try:
        blend = ensemble.greedy_blend(complete, sorted(names), "label", rounds)
    finally:
        complete.unpersist()
    rows = [(n, names[n], w, blend.score, blend.rounds_kept) for n, w in blend.weights.items()]
    return spark.createDataFrame(rows, "model string, model_version_id bigint, weight double, "
                                       "blend_f1 double, rounds_kept int")


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of departure_delay_log as a prediction of arrival_delay_log on the cleaned survey."""
    cleaned = cleaned_survey(spark, data_dir)
    return metrics.regression_errors(cleaned, presets.ARRIVAL_DELAY_LOG, presets.DEPARTURE_DELAY_LOG)


def current_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current saved version of every model name."""
    return tracking.current_model_versions(read_catalog(spark, data_dir))


def served_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type, problem type, label, metric, path and features of the served model."""
    schema = ("loaded boolean, model_name string, model_type string, problem_type string, label string, "
              "eval_metric string, model_path string, feature_count int, features array<string>")
    row = tracking.served_model_row(read_catalog(spark, data_dir))
    if row is None:
        return spark.createDataFrame([(False, None, None, None, None, None, None, None, None)], schema)
    return spark.createDataFrame([(True, row["model_name"], row["model_type"], row["problem_type"], row["label"],
                                   row["eval_metric"], row["model_path"], len(row["features"]),
                                   list(row["features"]))], schema)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged baseline and search runs ranked by F1."""
    return tracking.compare_runs(read_table(spark, data_dir, "run_log"))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search run's leaderboard, rebuilt from the tracker."""
    return tracking.leaderboard_history(read_table(spark, data_dir, "run_log"))


def search_experiment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search experiments compared by preset and time budget."""
    return tracking.search_experiment_table(read_table(spark, data_dir, "run_log"))


# --- reference SQL (DuckDB) ------------------------------------------------------------------


_LABELS_SQL = f'SELECT "ID", max(CAST({SQL_LABEL_CODE} AS INTEGER)) AS label FROM survey_responses GROUP BY "ID"'
_SCORED_SQL = f"""
SELECT s.*, l.label, CAST(s.p_satisfied > 0.5 AS INTEGER) AS prediction
FROM model_scores s JOIN ({_LABELS_SQL}) l USING ("ID")
WHERE l.label IS NOT NULL AND s.p_satisfied IS NOT NULL
"""
_CONFUSION_SQL = f"""
SELECT model_version_id,
  count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
  count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
  count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
  count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
FROM ({_SCORED_SQL}) GROUP BY model_version_id
"""
_F1_SQL = "coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0)"

ATTACH_LABELS_SQL = f"""
SELECT s."ID", s.model_version_id, s.fold, s.p_satisfied, l.label
FROM model_scores s LEFT JOIN ({_LABELS_SQL}) l USING ("ID")
"""

CONFUSION_COUNTS_SQL = _CONFUSION_SQL

ACCURACY_AND_F1_SQL = f"""
SELECT model_version_id, tp + fp + fn + tn AS rows, (tp + tn) / (tp + fp + fn + tn) AS accuracy, {_F1_SQL} AS f1
FROM ({_CONFUSION_SQL})
"""

_LATEST_RUN_SQL = """
SELECT search_run FROM model_catalog WHERE search_run <> 'baseline-forest'
ORDER BY saved_at DESC, model_version_id DESC LIMIT 1
"""

_BOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY {_F1_SQL} DESC, c.model_name) AS rank, c.model_name AS model,
       c.model_version_id, {_F1_SQL} AS score_test, c.score_val, c.pred_time_val, c.fit_time,
       tp + fp + fn + tn AS rows, c.presets, c.time_limit
FROM model_catalog c JOIN ({_CONFUSION_SQL}) m USING (model_version_id)
WHERE c.search_run = ({_LATEST_RUN_SQL})
"""

LEADERBOARD_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, model, model_version_id, score_test, score_val, pred_time_val, fit_time, rows
FROM ({_BOARD_SQL})
"""

BEST_MODEL_SUMMARY_SQL = f"""
SELECT model AS best_model, score_val AS f1, score_test AS f1_validation,
       (SELECT count(*) FROM ({_BOARD_SQL})) AS n_models_trained, presets, time_limit
FROM ({_BOARD_SQL}) WHERE rank = 1
"""

METRICS_JSON_REPORT_SQL = BEST_MODEL_SUMMARY_SQL

REGRESSION_ERRORS_SQL = f"""
WITH e AS (SELECT departure_delay_log - arrival_delay_log AS e FROM ({CLEAN_SURVEY_SQL})
           WHERE arrival_delay_log IS NOT NULL AND departure_delay_log IS NOT NULL)
SELECT count(*) AS rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e * e) AS mse,
       median(abs(e)) AS median_absolute_error FROM e
"""

CURRENT_MODEL_VERSIONS_SQL = """
SELECT model_name, arg_max(model_version_id, version) AS model_version_id, max(version) AS version,
       arg_max(saved_at, version) AS saved_at, arg_max(search_run, version) AS search_run,
       arg_max(model_path, version) AS model_path
FROM model_catalog GROUP BY model_name
"""

SERVED_MODEL_INFO_SQL = f"""
SELECT true AS loaded, model_name, model_type, problem_type, label, eval_metric, model_path,
       CAST(len(features) AS INTEGER) AS feature_count, features
FROM model_catalog WHERE search_run = ({_LATEST_RUN_SQL}) AND is_best
ORDER BY saved_at DESC, model_version_id DESC LIMIT 1
"""

_RUN_VALUES_SQL = """
WITH d AS (SELECT DISTINCT run_id, model, metric, logged_at, value FROM run_log
           WHERE value IS NOT NULL AND NOT isnan(value) AND metric IN ({metrics}) AND model IS {model_null} NULL
             AND job_type IN ({jobs}))
SELECT run_id, {model_col} metric, arg_max(value, (logged_at, value)) AS value FROM d GROUP BY ALL
"""


def _run_values(metrics: list[str], per_model: bool, jobs: list[str]) -> str:
    return _RUN_VALUES_SQL.format(metrics=", ".join(f"'{m}'" for m in metrics), jobs=", ".join(f"'{j}'" for j in jobs),
                                  model_null="NOT" if per_model else "",
                                  model_col="model," if per_model else "")


_F1_ROWS_SQL = """
SELECT run_id, run_name, job_type, started_at, value AS f1 FROM run_log
WHERE job_type IN ('baseline', 'automl') AND model IS NULL AND metric = 'f1' AND value IS NOT NULL AND NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC NULLS LAST, value DESC, started_at DESC, run_name, job_type) = 1
"""

COMPARE_RUNS_SQL = f"""
SELECT r.*, v.value AS accuracy, CAST(rank() OVER (ORDER BY f1 DESC) AS INTEGER) AS rank
FROM ({_F1_ROWS_SQL}) r LEFT JOIN ({_run_values(['accuracy'], False, ['baseline', 'automl'])}) v USING (run_id)
"""

LEADERBOARD_HISTORY_SQL = f"""
WITH v AS ({_run_values(['score_val', 'fit_time', 'pred_time_val'], True, ['automl'])}),
a AS (SELECT run_id, min(run_name) AS run_name FROM run_log WHERE job_type = 'automl' GROUP BY run_id),
w AS (SELECT run_id, model, max(value) FILTER (WHERE metric = 'score_val') AS score_val,
             max(value) FILTER (WHERE metric = 'fit_time') AS fit_time,
             max(value) FILTER (WHERE metric = 'pred_time_val') AS pred_time_val
      FROM v GROUP BY run_id, model)
SELECT w.run_id, w.model, a.run_name, w.score_val, w.fit_time, w.pred_time_val,
       CAST(row_number() OVER (PARTITION BY w.run_id ORDER BY w.score_val DESC NULLS LAST, w.model) AS INTEGER) AS rank
FROM w JOIN a USING (run_id)
"""

SEARCH_EXPERIMENT_TABLE_SQL = f"""
WITH s AS (SELECT run_id, max(json_extract_string(config, '$.presets')) AS presets,
                  max(TRY_CAST(json_extract_string(config, '$.time_limit') AS BIGINT)) AS time_limit
           FROM run_log GROUP BY run_id HAVING count(*) FILTER (WHERE job_type = 'automl') > 0),
f AS ({_F1_ROWS_SQL}),
p AS (SELECT s.*, f.f1 FROM s LEFT JOIN f USING (run_id))
SELECT presets, time_limit, count(*) AS runs, count(f1) AS runs_with_f1, max(f1) AS best_f1, avg(f1) AS mean_f1,
       arg_min(run_id, (-f1, run_id)) FILTER (WHERE f1 IS NOT NULL) AS best_run_id
FROM p GROUP BY presets, time_limit
"""


def rows_shared_with_baseline(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The scored search models, and the rows that each shares with the latest scored baseline forest.

    A shared row says whether the model and the baseline are right about it.
    """
    catalog = read_catalog(spark, data_dir)
    scores = scored_rows(spark, data_dir).where(~F.isnan("p_satisfied"))
    scored = catalog.join(read_table(spark, data_dir, "model_scores").select("model_version_id").distinct(),
                          "model_version_id", "left_semi")
    newest = scored.where(F.col("search_run") == "baseline-forest").orderBy(
        F.desc("saved_at"), F.desc("model_version_id")).first()
    baseline_id = newest["model_version_id"] if newest else None
    right = (F.col("p_satisfied") > 0.5).cast("int") == F.col("label")
    base = scores.where(F.col("model_version_id") == F.lit(baseline_id)).select("ID", right.alias("base_right"))
    other = F.col("model_version_id") != F.lit(baseline_id)
    models = scored.where(other).select("model_version_id", F.col("model_name").alias("model"))
    return models, scores.where(other).withColumn("model_right", right).join(base, "ID")


def compare_models_on_same_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored search model against the latest baseline forest, on the rows that both scored."""
    models, shared = rows_shared_with_baseline(spark, data_dir)

    def count(condition: Column) -> Column:
        return F.coalesce(F.count_if(condition), F.lit(0))

    def f1(is_right: Column) -> Column:
        # Among rows of class 1, the right ones are true positives; all errors are false ones of either kind.
        hits = 2 * F.count_if(is_right & (F.col("label") == 1))
        errors = F.count_if(~is_right)
        return F.when(hits + errors > 0, hits / (hits + errors)).otherwise(F.lit(0.0))

    model_right, base_right = F.col("model_right"), F.col("base_right")
    counts = shared.groupBy("model_version_id").agg(
        F.count("*").alias("rows"),
        count(model_right & base_right).alias("both_right"),
        count(model_right & ~base_right).alias("only_model_right"),
        count(~model_right & base_right).alias("only_baseline_right"),
        count(~model_right & ~base_right).alias("both_wrong"),
        f1(model_right).alias("model_f1"), f1(base_right).alias("baseline_f1"))
    return models.join(counts, "model_version_id", "left").na.fill(0).select("model_version_id", "model", *counts.columns[1:])


def f1_gain_intervals(spark: SparkSession, data_dir: str, resamples: int = 10_000, seed: int = 42) -> DataFrame:
    """Each search model's gain in F1 over the baseline forest on shared rows, with a 95% bootstrap interval.

    The gain depends only on how many rows there are of each kind: class, and
    whether each model is right.  So rows are counted per kind first, and a resample of
    all rows is one multinomial draw of at most eight counts, however many rows there are.
    """
    models, shared = rows_shared_with_baseline(spark, data_dir)
    kinds = (shared.groupBy("model_version_id", "label", "model_right", "base_right").agg(F.count("*").alias("n"))
             .join(models, "model_version_id"))

    def interval(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", "model_right", "base_right"])
        n = rows["n"].to_numpy()
        gain = metrics.f1_of_kinds(n, rows["label"], rows["model_right"]) - metrics.f1_of_kinds(n, rows["label"], rows["base_right"])
        drawn = np.random.default_rng([seed, key[0]]).multinomial(n.sum(), n / n.sum(), size=resamples)
        gains = (metrics.f1_of_kinds(drawn, rows["label"], rows["model_right"])
                 - metrics.f1_of_kinds(drawn, rows["label"], rows["base_right"]))
        low, high = np.quantile(gains, [0.025, 0.975])
        return pd.DataFrame([(key[0], rows["model"].iloc[0], n.sum(), gain, low, high)])

    return kinds.groupBy("model_version_id").applyInPandas(
        interval, "model_version_id bigint, model string, rows bigint, gain double, low double, high double")


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every scored model in every combination of passenger traits; open traits are null.

    Rows are counted per model and full set of traits, and only these counts are added up for all combinations.
    """
    traits = ["gender", "customer_type", "type_of_travel", "travel_class", "age_group"]
    passengers = read_survey(spark, data_dir).select(
        "ID", *traits[:4], (F.floor(F.col("age") / 10) * 10).alias("age_group")).distinct()
    scores = scored_rows(spark, data_dir).where(~F.isnan("p_satisfied"))
    counts = (scores.join(passengers, "ID").groupBy("model_version_id", *traits)
              .agg(F.count("*").alias("n"), F.sum("label").alias("ones"), F.sum("prediction").alias("predicted"),
                   F.count_if(F.col("label") == F.col("prediction")).alias("right")))
    # A passenger without a trait belongs to no group that fixes it.
    known = " AND ".join(f"(grouping({t}) = 1 OR {t} IS NOT NULL)" for t in traits)
    groups = spark.sql(f"""
        SELECT model_version_id, {", ".join(traits)}, sum(n) AS rows, sum(ones) / sum(n) AS satisfied_rate,
               sum(predicted) / sum(n) AS predicted_rate, sum(right) / sum(n) AS accuracy, grouping_id() AS open
        FROM {{counts}} GROUP BY model_version_id, CUBE ({", ".join(traits)}) HAVING {known}""", counts=counts)
    overall = F.max(F.when(F.col("open") == 2 ** len(traits) - 1, F.col("accuracy"))).over(Window.partitionBy("model_version_id"))
    return groups.withColumn("gap", F.col("accuracy") - overall).drop("open")


def decision_thresholds(spark: SparkSession, data_dir: str, buckets: int = 4096) -> DataFrame:
    """For every scored model, the probability threshold with the highest F1, and F1 at one half.

    Probabilities are counted per value, then summed from the top: over
    whole buckets first, then inside each bucket, so no task sorts all of a model's values.
    """
    values = (scored_rows(spark, data_dir).where(~F.isnan("p_satisfied"))
              .groupBy("model_version_id", "p_satisfied")
              .agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
              .withColumn("bucket", F.floor(F.col("p_satisfied") * buckets)))
    above = Window.partitionBy("model_version_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    model = Window.partitionBy("model_version_id")
    offsets = (values.groupBy("model_version_id", "bucket").agg(F.sum("n").alias("bn"), F.sum("ones").alias("bo"))
               .select("model_version_id", "bucket", F.coalesce(F.sum("bn").over(above), F.lit(0)).alias("n_above"),
                       F.coalesce(F.sum("bo").over(above), F.lit(0)).alias("ones_above"),
                       F.sum("bn").over(model).alias("rows"), F.sum("bo").over(model).alias("all_ones")))
    inside = (Window.partitionBy("model_version_id", "bucket").orderBy(F.desc("p_satisfied"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    predicted = F.col("n_above") + F.sum("n").over(inside)
    hits = F.col("ones_above") + F.sum("ones").over(inside)
    placed = values.join(offsets, ["model_version_id", "bucket"]).select(
        "model_version_id", "p_satisfied", "rows",
        F.coalesce(F.try_divide(2 * hits, predicted + F.col("all_ones")), F.lit(0.0)).alias("f1"))
    half = F.max(F.when(F.col("p_satisfied") > 0.5, F.struct(-F.col("p_satisfied"), F.col("f1").alias("f1"))))["f1"]
    return placed.groupBy("model_version_id").agg(
        F.first("rows").alias("rows"),
        F.max(F.struct("f1", -F.col("p_satisfied"), "p_satisfied")).alias("best"),
        F.coalesce(half, F.lit(0.0)).alias("f1_at_half"),
    ).select("model_version_id", "rows", F.col("best.p_satisfied").alias("threshold"),
             F.col("best.f1").alias("best_f1"), "f1_at_half")


SEGMENT_ERRORS_SQL = f"""
WITH passengers AS (SELECT DISTINCT "ID", gender, customer_type, type_of_travel, travel_class,
                           CAST(floor(age / 10) * 10 AS BIGINT) AS age_group FROM survey_responses),
scored AS (SELECT * FROM ({_SCORED_SQL}) JOIN passengers USING ("ID") WHERE NOT isnan(p_satisfied)),
groups AS (SELECT model_version_id, gender, customer_type, type_of_travel, travel_class, age_group, count(*) AS rows,
                  avg(label) AS satisfied_rate, avg(prediction) AS predicted_rate,
                  avg(CAST(label = prediction AS INTEGER)) AS accuracy
           FROM scored GROUP BY model_version_id, CUBE (gender, customer_type, type_of_travel, travel_class, age_group)
           HAVING (grouping(gender) = 1 OR gender IS NOT NULL) AND (grouping(customer_type) = 1 OR customer_type IS NOT NULL)
              AND (grouping(type_of_travel) = 1 OR type_of_travel IS NOT NULL)
              AND (grouping(travel_class) = 1 OR travel_class IS NOT NULL) AND (grouping(age_group) = 1 OR age_group IS NOT NULL))
SELECT g.*, g.accuracy - o.accuracy AS gap
FROM groups g JOIN (SELECT model_version_id, avg(CAST(label = prediction AS INTEGER)) AS accuracy
                    FROM scored GROUP BY 1) o USING (model_version_id)
"""
