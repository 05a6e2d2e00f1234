"""Model search: fit several families within a time budget, blend them, rank them, keep the best.

The label decides the kind of problem: two classes, several classes, or a
quantity.  Models are fitted on the train part of the data-processing job and
ranked on its validation part by the metric asked for.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contrail import presets
from contrail.operators import ensemble, models
from contrail.operators.metrics import quality
from contrail.plans.data_processing import PreparedSurvey, prepare_survey
from contrail.plans.training import (
    BASELINE_NAME,
    Workspace,
    default_training_run,
    train_baseline,
    training_workspace,
    validation_metrics,
)
from contrail.sources import files, model_store, run_table

log = logging.getLogger(__name__)

BLEND_NAME = "blend_l2"


def search_candidates(problem_type: str, seed: int = 42) -> list[tuple[str, str, Callable]]:
    """(name, type, estimator of fold j) of the searched model families, in fit order."""
    if problem_type == "regression":
        return [
            ("forest", "forest", lambda j: models.forest_regressor(seed=seed + j)),
            ("linear_l2", "linear", lambda j: models.linear()),
            ("gbt_depth4", "gbt", lambda j: models.boosted_regressor(seed=seed + j)),
            ("forest_nobootstrap", "forest", lambda j: models.forest_regressor(seed=seed + j, bootstrap=False)),
        ]
    families = [
        ("forest_gini", "forest", lambda j: models.forest(30, 8, 5, seed + j, "gini")),
        ("logreg_l2", "logreg", lambda j: models.logistic(0.01, 50)),
        ("forest_entropy", "forest", lambda j: models.forest(30, 8, 5, seed + j, "entropy")),
        ("forest_nobootstrap", "forest", lambda j: models.forest(30, 8, 5, seed + j, "gini", bootstrap=False)),
    ]
    if problem_type == "binary":
        families.append(("gbt_depth4", "gbt", lambda j: models.boosted_trees(20, 4, seed + j)))
    return families


@dataclass
class SearchResult:
    leaderboard: DataFrame
    best_model: str
    best_score: float
    n_models: int
    presets: str
    time_limit: int
    models_dir: str
    spec: models.FeatureSpec
    metric: str
    validation_rows: int


@dataclass
class _Fitted:
    bundle: models.Bundle
    fit_seconds: float
    answers: DataFrame | None = None   # (ID, answer) on rows that the model was not fitted on
    score_val: float = 0.0
    score_test: float = 0.0
    pred_seconds: float = 0.0


def score_answers(answers: DataFrame, spec: models.FeatureSpec, metric: str) -> float:
    """The metric of ``answer`` against the label ``y``, larger for better models."""
    value = answers.agg(quality(metric, F.col("y"), models.decide(spec, F.col("answer"))).alias("v")).first()["v"]
    return float("-inf") if value is None else float(value)


def _blend(fitted: list[_Fitted], labels: DataFrame, spec: models.FeatureSpec, metric: str, rounds: int) -> _Fitted:
    """Weighted blend of the fitted families, weights chosen on the answers to held-out rows."""
    by_name = {f.bundle.name: f for f in fitted}
    wide = labels
    for name, f in by_name.items():
        wide = wide.join(f.answers.withColumnRenamed("answer", name), presets.ID)
    wide = wide.checkpoint(eager=True)

    def score(counts: dict[str, int]):
        mean = models.mean_answer(spec, [F.col(c) for c in counts], list(counts.values()))
        return quality(metric, F.col("y"), models.decide(spec, mean))

    blend = ensemble.greedy_blend(wide, sorted(by_name), "y", rounds, score)
    members, weights = [], []
    for name, w in blend.weights.items():
        own = by_name[name].bundle.members
        members += own
        weights += [w / len(own)] * len(own)
    bundle = models.Bundle(BLEND_NAME, "weighted_ensemble", spec, members, weights, fitted[0].bundle.codes,
                           spec.problem_type, parts=list(blend.weights))
    return _Fitted(bundle, 0.0, score_val=blend.score)


def run_search(spark: SparkSession, prepared: PreparedSurvey, ws: Workspace, preset: str = presets.SEARCH_PRESETS,
               time_limit: int = presets.SEARCH_TIME_LIMIT, clear: bool = True, k: int = 5, seed: int = 42,
               blend_rounds: int = 25, label: str = presets.LABEL, metric: str = presets.SEARCH_METRIC) -> SearchResult:
    """Fit the candidate families within the time budget, score them on validation rows, keep the best.

    ``good_quality`` bags every family k-fold and selects blend weights on
    out-of-fold answers; ``medium_quality`` fits each family once and
    uses an internal 10% holdout of the train part.  The budget is checked
    between fits, and at least one model is always fitted.  Clearing starts
    a new model generation folder; earlier generations are left untouched.
    Rows without a label take no part.
    """
    generation = uuid.uuid4().hex[:12] if clear else "current"
    models_dir = f"{ws.models}/search/{label}/{generation}"
    train = prepared.part(spark, "train").where(F.col(label).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    validation = prepared.part(spark, "validation").persist(StorageLevel.MEMORY_AND_DISK)
    start = time.monotonic()
    fitted: list[_Fitted] = []
    stack = ExitStack()
    try:
        spec = models.infer_spec(train, label, [c for c in presets.CLEANED_COLUMNS if c != label])
        log.info("%s poses a %s problem", label, spec.problem_type)
        labels = train.select(presets.ID, models.label_value(spec).alias("y"))
        bagging = preset == "good_quality"
        folds = stack.enter_context(models.Folds(train, spec, k, seed)) if bagging else None
        holdout = models.fold_of(presets.ID, 10, seed) == 0
        for name, mtype, make in search_candidates(spec.problem_type, seed):
            if fitted and time.monotonic() - start > time_limit:
                log.info("time budget reached after %d models", len(fitted))
                break
            if bagging:
                fit, held = models.fit_bagged(train, make, f"{name}_bag", f"bagged_{mtype}", eval_metric=metric, folds=folds)
                answers = held.select(presets.ID, F.col("p_oof").alias("answer"))
            else:
                fit = models.fit_model(train.where(~holdout), make(0), name, mtype, spec, eval_metric=metric)
                held = train.where(holdout).select(presets.ID, *spec.features)
                answers = fit.bundle.probability(held, "answer").select(presets.ID, "answer").checkpoint(eager=True)
            fitted.append(_Fitted(fit.bundle, fit.fit_seconds, answers, score_answers(answers.join(labels, presets.ID), spec, metric)))
        if len(fitted) > 1:
            fitted.append(_blend(fitted, labels, spec, metric, blend_rounds))
        for f in fitted:
            t0 = time.monotonic()
            f.bundle.eval_metric = metric
            scored = f.bundle.probability(validation, "answer").select("answer", models.label_value(spec).alias("y"))
            f.score_test = score_answers(scored, spec, metric)
            f.pred_seconds = time.monotonic() - t0
        rows = validation.count()
    finally:
        stack.close()
        train.unpersist()
        validation.unpersist()
    # Save every model and a manifest naming the served one, which is best on validation rows.
    fitted.sort(key=lambda f: (-f.score_test, f.bundle.name))
    board = []
    for rank, f in enumerate(fitted, start=1):
        path = f"{models_dir}/{f.bundle.name}"
        model_store.save_bundle(spark, f.bundle, path, replace=True)
        board.append((rank, f.bundle.name, f.bundle.model_type, path, f.score_test, f.score_val, f.pred_seconds,
                      f.fit_seconds, rank == 1))
    leaderboard = spark.createDataFrame(
        board, "rank int, model string, model_type string, model_path string, score_test double, "
               "score_val double, pred_time_val double, fit_time double, served boolean")
    files.write_parquet(leaderboard, f"{models_dir}/leaderboard")
    best = fitted[0]
    spark.createDataFrame([(best.bundle.name, f"{models_dir}/{best.bundle.name}", generation)],
                          "served_model string, model_path string, generation string").coalesce(1) \
        .write.mode("overwrite").json(f"{ws.models}/search/{label}/served")
    return SearchResult(leaderboard, best.bundle.name, best.score_test, len(board), preset, time_limit, models_dir,
                        spec, metric, rows)


def report_search(spark: SparkSession, ws: Workspace, result: SearchResult, summary: DataFrame) -> None:
    """Write a search's summary as a JSON report and log its run with the leaderboard."""
    label = result.spec.label
    files.write_json_report(summary, f"{ws.reports}/search_summary" + ("" if label == presets.LABEL else f"_{label}"))
    score = abs(result.best_score) if result.metric in presets.NEGATED_METRICS else result.best_score
    rows = run_table.run_rows(
        spark, f"r{uuid.uuid4().hex[:12]}", f"automl-{result.presets}-{result.time_limit}s", "automl",
        dt.datetime.now(dt.timezone.utc), ["automl", "search"],
        {"model_type": "search", "presets": result.presets, "time_limit": result.time_limit, "eval_metric": result.metric,
         "label": label, "problem_type": result.spec.problem_type, "best_model": result.best_model},
        {result.metric: score, "n_models_trained": float(result.n_models)},
        [(r["model"], m, r[m]) for r in result.leaderboard.collect() for m in ("score_val", "fit_time", "pred_time_val")])
    run_table.append_run(ws.runs, rows)


def model_search_run(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     preset: str = presets.SEARCH_PRESETS, time_limit: int = presets.SEARCH_TIME_LIMIT,
                     clear: bool = True) -> DataFrame:
    """Search model families on the train part, rank on validation rows, keep and report the best."""
    ws = training_workspace(spark, data_dir, work_dir)
    result = run_search(spark, prepare_survey(spark, data_dir, work_dir), ws, preset, time_limit, clear)
    summary = spark.createDataFrame([(result.best_model, result.best_score, result.n_models, preset, time_limit)],
                                    "best_model string, f1 double, n_models_trained bigint, presets string, "
                                    "time_limit bigint")
    report_search(spark, ws, result, summary)
    return summary


def model_search_medium_run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The medium_quality search: one fit per family, internal 10% holdout, 120 s budget."""
    return model_search_run(spark, data_dir, work_dir, preset="medium_quality", time_limit=120)


def searched_model_path(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> str:
    """Where the last satisfaction search left its best model; without one, a search is run."""
    served = f"{training_workspace(spark, data_dir, work_dir).models}/search/{presets.LABEL}/served"
    schema = "model_path string"
    try:
        return spark.read.schema(schema).json(served).first()["model_path"]
    except AnalysisException as error:
        if not files.is_missing(error):
            raise
    model_search_run(spark, data_dir, work_dir)
    return spark.read.schema(schema).json(served).first()["model_path"]


def describe_saved_model(spark: SparkSession, path: str) -> DataFrame:
    """What the model saved at ``path`` is and needs, or that none is there; the model itself is loaded."""
    bundle = model_store.load_bundle(spark, path)
    facts = (False, *[None] * 8)
    if bundle is not None:
        facts = (True, bundle.name, bundle.model_type, bundle.problem_type, bundle.spec.label, bundle.eval_metric, path,
                 len(bundle.spec.features), bundle.spec.features)
    return spark.createDataFrame(
        [facts], "loaded boolean, model_name string, model_type string, problem_type string, label string, "
                 "eval_metric string, model_path string, feature_count int, features array<string>")


def saved_model_info(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Describe the model that the last search left for scoring, as it loads."""
    return describe_saved_model(spark, searched_model_path(spark, data_dir, work_dir))


def evaluate_on_test_part(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accuracy and F1 of the baseline forest and of the search's best model on rows that no training step has seen."""
    path = searched_model_path(spark, data_dir, work_dir)
    baseline = train_baseline(spark, data_dir, work_dir, measure=False)
    test, validation = (baseline.prepared.part(spark, part) for part in ("test", "validation"))
    rows = []
    for job, bundle in (("baseline", baseline.bundle), ("search", model_store.load_bundle(spark, path))):
        on_test = validation_metrics(bundle, test)
        rows.append((job, bundle.name, on_test["rows"], on_test["accuracy"], on_test["f1"], validation_metrics(bundle, validation)["f1"]))
    return spark.createDataFrame(rows, "job string, model string, rows bigint, accuracy double, f1 double, f1_validation double")


def delay_model_search(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       preset: str = presets.SEARCH_PRESETS, time_limit: int = presets.SEARCH_TIME_LIMIT) -> DataFrame:
    """Search for the model that predicts the logged arrival delay with the smallest error; one row per model."""
    ws = training_workspace(spark, data_dir, work_dir)
    result = run_search(spark, prepare_survey(spark, data_dir, work_dir), ws, preset, time_limit,
                        label=presets.ARRIVAL_DELAY_LOG, metric="root_mean_squared_error")
    board = result.leaderboard.select(
        "rank", "model", F.lit(result.spec.problem_type).alias("problem_type"), F.lit(result.metric).alias("eval_metric"),
        (-F.col("score_test")).alias("error"), F.lit(result.validation_rows).cast("long").alias("rows"), "served")
    report_search(spark, ws, result, board)
    return board


def travel_class_search(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        preset: str = presets.SEARCH_PRESETS, time_limit: int = presets.SEARCH_TIME_LIMIT) -> DataFrame:
    """Search for the model that tells the travel class most accurately; one row per model."""
    ws = training_workspace(spark, data_dir, work_dir)
    result = run_search(spark, prepare_survey(spark, data_dir, work_dir), ws, preset, time_limit,
                        label="travel_class", metric="accuracy")
    board = result.leaderboard.select(
        "rank", "model", F.lit(result.spec.problem_type).alias("problem_type"), F.lit(result.metric).alias("eval_metric"),
        F.array(*[F.lit(c) for c in result.spec.classes]).alias("classes"), F.col("score_test").alias("accuracy"),
        F.lit(result.validation_rows).cast("long").alias("rows"), "served")
    report_search(spark, ws, result, board)
    return board


def full_training_run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The default training run, then the model search on the same stored parts; both F1 values."""
    baseline = default_training_run(spark, data_dir, work_dir).first()
    search = model_search_run(spark, data_dir, work_dir).first()
    return spark.createDataFrame(
        [("baseline", BASELINE_NAME, "f1", float(baseline["f1"])),
         ("search", search["best_model"], "f1", float(search["f1"]))],
        "job string, model string, metric string, value double")
