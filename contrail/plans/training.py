"""Training jobs: the baseline forest, its evaluation and k-fold bags.

All jobs read the stored split parts of the data-processing job and write
models, reports and run-table rows under the job folder of the data
folder (see ``data_processing.job_dir``).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import presets
from contrail.functions import qcol
from contrail.operators import metrics, models
from contrail.operators.permute import with_donors
from contrail.operators.quantiles import exact_quantiles
from contrail.plans.data_processing import PreparedSurvey, job_dir, prepare_survey
from contrail.sources import files, model_store, run_table
from contrail.sources.tables import read_table

log = logging.getLogger(__name__)

BASELINE_NAME = "baseline_forest"
BASELINE_RUN_NAME = "baseline-random-forest"


@dataclass
class Workspace:
    """Output locations of the training jobs for one data folder."""

    root: str

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"


def training_workspace(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> Workspace:
    return Workspace(job_dir(spark, data_dir, "training", work_dir))


def fingerprint(df: DataFrame) -> str:
    """Content fingerprint of a table (row count and an order-free sum of row hashes)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[qcol(c) for c in sorted(df.columns)]).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


# --- baseline forest -------------------------------------------------------------------------


@dataclass
class TrainedBaseline:
    prepared: PreparedSurvey
    bundle: models.Bundle
    model_path: str
    train_rows: int
    validation_accuracy: float


def validation_metrics(bundle: models.Bundle, validation: DataFrame) -> dict:
    scored = bundle.predict(validation).withColumn("label", qcol(presets.LABEL))
    row = metrics.accuracy_and_f1(scored.withColumn("_all", F.lit(1)), ["_all"]).first()
    return {"rows": int(row["rows"]), "accuracy": float(row["accuracy"]), "f1": float(row["f1"])}


def train_baseline(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                   trees: int = presets.FOREST_TREES, depth: int = presets.FOREST_MAX_DEPTH,
                   min_split: int = presets.FOREST_MIN_SPLIT, seed: int = presets.FOREST_SEED,
                   prepared: PreparedSurvey | None = None, reuse: bool = True,
                   measure: bool = True) -> TrainedBaseline:
    """Fit the baseline forest on the train part (dictionary from train rows) and save it.

    A model saved earlier from identical train rows and settings is reused.
    ``measure`` scores the validation part for the logged accuracy; callers
    that evaluate the saved model themselves skip it.
    """
    ws = training_workspace(spark, data_dir, work_dir)
    prepared = prepared or prepare_survey(spark, data_dir, work_dir)
    train = prepared.part(spark, "train")
    validation = prepared.part(spark, "validation")
    path = f"{ws.models}/{BASELINE_NAME}"
    key = f"{fingerprint(train)}|{trees}|{depth}|{min_split}|{seed}"
    manifest = model_store.read_manifest(spark, path)
    if reuse and manifest is not None and manifest["fingerprint"] == key:
        bundle = model_store.load_bundle(spark, path)
    else:
        train = models.evenly_dealt(train).persist(StorageLevel.MEMORY_AND_DISK)
        fit = models.fit_model(train, models.forest(trees, depth, min_split, seed), BASELINE_NAME,
                               "forest_classifier")
        bundle = fit.bundle
        model_store.save_bundle(spark, bundle, path, replace=True, fingerprint=key,
                                info={"fit_time": fit.fit_seconds})
        train.unpersist()
    train_rows = prepared.split_sizes()["train"]
    accuracy = validation_metrics(bundle, validation)["accuracy"] if measure else float("nan")
    if measure:
        log.info("baseline forest validation accuracy: %.4f", accuracy)
    return TrainedBaseline(prepared, bundle, path, train_rows, accuracy)


def train_baseline_forest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fit and save the baseline forest; one row with its path, train size and validation accuracy."""
    t = train_baseline(spark, data_dir, work_dir, reuse=False)
    return spark.createDataFrame([(t.model_path, t.train_rows, len(t.bundle.spec.features), t.validation_accuracy)],
                                 "model_path string, train_rows bigint, n_features int, validation_accuracy double")


def evaluate_saved(spark: SparkSession, model_path: str, validation: DataFrame, ws: Workspace) -> dict:
    """Accuracy and F1 of a saved model on validation rows; writes a JSON report and logs a run."""
    bundle = model_store.load_bundle(spark, model_path)
    result = validation_metrics(bundle, validation)
    report = spark.createDataFrame([(result["rows"], result["accuracy"], result["f1"])],
                                   "rows bigint, accuracy double, f1 double")
    files.write_json_report(report, f"{ws.reports}/baseline_metrics")
    rows = run_table.run_rows(spark, f"r{uuid.uuid4().hex[:12]}", BASELINE_RUN_NAME, "baseline",
                              dt.datetime.now(dt.timezone.utc), ["baseline", "random_forest"],
                              {"model_type": "forest_classifier", "num_trees": presets.FOREST_TREES,
                               "max_depth": presets.FOREST_MAX_DEPTH}, {"accuracy": result["accuracy"], "f1": result["f1"]})
    run_table.append_run(ws.runs, rows)
    return result


def evaluate_baseline_forest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validation rows, accuracy and F1 of class 1 of the saved baseline forest."""
    t = train_baseline(spark, data_dir, work_dir, reuse=False, measure=False)
    ws = training_workspace(spark, data_dir, work_dir)
    r = evaluate_saved(spark, t.model_path, t.prepared.part(spark, "validation"), ws)
    return spark.createDataFrame([(r["rows"], r["accuracy"], r["f1"])], "rows bigint, accuracy double, f1 double")


def default_training_run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean, split, train and evaluate the baseline forest; the validation metrics."""
    return evaluate_baseline_forest(spark, data_dir, work_dir)


def predict(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The saved baseline forest's class for every validation row."""
    t = train_baseline(spark, data_dir, work_dir, measure=False)
    bundle = model_store.load_bundle(spark, t.model_path)
    return bundle.predict(t.prepared.part(spark, "validation")).select(presets.ID, "prediction")


def importance_by_permutation(bundle: models.Bundle, rows: DataFrame, seed: int = presets.FOREST_SEED) -> DataFrame:
    """Per feature, F1 before and after its values are dealt anew among the rows, and the loss.

    All variants of a row are scored in one pass.
    """
    features = bundle.spec.features
    dealt = with_donors(rows, presets.ID, features, seed)
    variants = [F.struct(F.lit(changed).cast("string").alias("changed"),
                         *[(F.col("donor").getField(f) if f == changed else qcol(f)).alias(f) for f in features])
                for changed in (None, *features)]
    each = dealt.select(qcol(bundle.spec.label).alias("label"), F.explode(F.array(*variants)).alias("v")).select("label", "v.*")
    scored = metrics.accuracy_and_f1(bundle.predict(each), ["changed"])
    f1 = {r["changed"]: float(r["f1"]) for r in scored.collect()}
    lost = sorted(((f1.get(None, 0.0) - f1.get(f, 0.0), f) for f in features), key=lambda x: (-x[0], x[1]))
    return rows.sparkSession.createDataFrame(
        [(f, f1.get(None, 0.0), f1.get(f, 0.0), loss, rank) for rank, (loss, f) in enumerate(lost, start=1)],
        "feature string, f1 double, f1_shuffled double, importance double, rank int")


def feature_importance(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """How much F1 the baseline forest loses on validation rows when one feature's values are shuffled."""
    t = train_baseline(spark, data_dir, work_dir, measure=False)
    return importance_by_permutation(t.bundle, t.prepared.part(spark, "validation"))


def effects_of_values(bundle: models.Bundle, rows: DataFrame, values: list[tuple]) -> DataFrame:
    """The share of ``rows`` predicted as 1 if all had a given value in one feature, and its change.

    ``values`` are (feature, text_value, decile, number_value); one of the two values is null.
    All variants of a row are scored in one pass, next to the unchanged row.
    """
    schema = "feature string, text_value string, decile int, number_value double"
    tried = F.array(*[F.struct(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in
                                 zip(value, (c.split() for c in schema.split(", ")))])
                      for value in [(None,) * 4, *values]])
    spec = bundle.spec

    def changed(feature: str) -> Column:
        own = qcol(feature).cast("string" if feature in spec.categorical else "double")
        given = F.col("v.text_value" if feature in spec.categorical else "v.number_value")
        return F.when(F.col("v.feature") == feature, given).otherwise(own).alias(feature)

    each = rows.select(*spec.features, F.explode(tried).alias("v")).select("v", *[changed(f) for f in spec.features])
    rates = bundle.predict(each).groupBy("v").agg(F.avg("prediction").alias("predicted_rate"))
    # One row per value tried.
    found = rates.select("v.*", "predicted_rate").checkpoint(eager=True)
    unchanged = found.where(F.col("feature").isNull()).select(F.col("predicted_rate").alias("rate"))
    return (found.where(F.col("feature").isNotNull()).crossJoin(F.broadcast(unchanged))
            .withColumn("change", F.col("predicted_rate") - F.col("rate")).drop("rate"))


def feature_effects(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The baseline forest's satisfaction rate on validation rows if every passenger had the same value in a feature.

    Values tried are all categories and the nine deciles of the cleaned survey.
    """
    t = train_baseline(spark, data_dir, work_dir, measure=False)
    cleaned, spec = t.prepared.cleaned.read(spark), t.bundle.spec
    deciles = exact_quantiles(cleaned, spec.numeric, [k / 10 for k in range(1, 10)], interpolate=False)
    values = [(c, None, round(10 * p), v) for (c, p), v in sorted(deciles.items())]
    named = F.array(*[F.struct(F.lit(c).alias("column"), qcol(c).alias("value")) for c in spec.categorical])
    categories = cleaned.select(F.explode(named).alias("c")).select("c.*").distinct().where(F.col("value").isNotNull())
    values += [(r["column"], r["value"], None, None) for r in categories.collect()]
    return effects_of_values(t.bundle, t.prepared.part(spark, "validation"), values)


def train_on_synthetic(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The baseline forest fitted on real and on synthetic passengers, both tested on the real validation part."""
    real = train_baseline(spark, data_dir, work_dir, reuse=False, measure=False)
    synthetic = read_table(spark, data_dir, "synthetic_passengers").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = models.fit_model(synthetic, models.forest(), f"{BASELINE_NAME}_synthetic", "forest_classifier")
        fitted = [("real", real.train_rows, real.bundle), ("synthetic", synthetic.count(), fit.bundle)]
    finally:
        synthetic.unpersist()
    model_store.save_bundle(spark, fit.bundle, f"{training_workspace(spark, data_dir, work_dir).models}/{fit.bundle.name}",
                            replace=True)
    validation = real.prepared.part(spark, "validation")
    rows = []
    for name, train_rows, bundle in fitted:
        m = validation_metrics(bundle, validation)
        rows.append((name, train_rows, m["rows"], m["accuracy"], m["f1"]))
    return spark.createDataFrame(rows, "trained_on string, train_rows bigint, rows bigint, accuracy double, f1 double")


def model_store_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Save the baseline forest (replacing), reload it, and predict validation rows with both."""
    t = train_baseline(spark, data_dir, work_dir, measure=False)
    ws = training_workspace(spark, data_dir, work_dir)
    path = f"{ws.models}/stored_{BASELINE_NAME}"
    model_store.save_bundle(spark, t.bundle, path, replace=True)
    reloaded = model_store.load_bundle(spark, path)
    validation = t.prepared.part(spark, "validation").select(presets.ID, *t.bundle.spec.features)
    before = t.bundle.predict(validation).select(presets.ID, F.col("prediction").alias("prediction_before"))
    after = reloaded.predict(validation).select(presets.ID, F.col("prediction").alias("prediction_after"))
    return before.join(after, presets.ID)


# --- bagging ---------------------------------------------------------------------------------


def bagged_model(spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 5, seed: int = 42,
                 trees: int = 30, depth: int = 8) -> DataFrame:
    """k-fold bagged forest on the train part; each train row's out-of-fold probability."""
    prepared = prepare_survey(spark, data_dir, work_dir)
    ws = training_workspace(spark, data_dir, work_dir)
    train = prepared.part(spark, "train")
    fit, oof = models.fit_bagged(train, lambda j: models.forest(trees, depth, 5, seed + j), "forest_gini_bag",
                                 "bagged_forest", k, seed)
    model_store.save_bundle(spark, fit.bundle, f"{ws.models}/forest_gini_bag", replace=True)
    return oof.select(presets.ID, "fold", "p_oof")
