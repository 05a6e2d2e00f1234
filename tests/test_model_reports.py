"""Reports on saved and scored models, recomputed from single predictions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail import presets
from contrail.operators import models, profile
from contrail.plans import data_processing, evaluation, training


@pytest.fixture(scope="module")
def fitted(spark, data_root, tmp_path_factory):
    folder = f"{data_root}/sf0.001"
    prepared = data_processing.prepare_survey(spark, folder, str(tmp_path_factory.mktemp("reports")))
    train = prepared.part(spark, "train")
    forest = models.fit_model(train, models.forest(trees=5, depth=4), "small_forest", "forest").bundle
    linear = models.fit_model(train, models.logistic(), "linear", "logreg").bundle
    return folder, prepared, forest, linear


def test_effects_equal_predictions_on_altered_rows(spark, fitted):
    _, prepared, forest, _ = fitted
    validation = prepared.part(spark, "validation")
    tried = [("age", None, 5, 38.0), ("travel_class", "Business", None, None), ("travel_class", "Economy", None, None)]
    usual = forest.predict(validation).agg(F.avg("prediction")).first()[0]
    rows = {(r.feature, r.text_value, r.decile, r.number_value): r
            for r in training.effects_of_values(forest, validation, tried).collect()}
    assert rows.keys() == set(tried)
    for (feature, text, _, number), r in rows.items():
        altered = validation.withColumn(feature, F.lit(text if number is None else number))
        rate = forest.predict(altered).agg(F.avg("prediction")).first()[0]
        assert (r.predicted_rate, r.change) == (pytest.approx(rate), pytest.approx(rate - usual))


def test_feature_effects_try_all_categories_and_deciles(spark, data_root, work_dir):
    folder = f"{data_root}/sf0.001"
    rows = training.feature_effects(spark, folder, work_dir).collect()
    cleaned = data_processing.cleaned_survey(spark, folder).toPandas()
    for c in presets.CATEGORICAL_FEATURES:
        assert sorted(r.text_value for r in rows if r.feature == c) == sorted(cleaned[c].dropna().unique())
    for c in presets.NUMERIC_FEATURES:
        found = {r.decile: r.number_value for r in rows if r.feature == c}
        values = np.sort(cleaned[c].dropna().to_numpy(dtype=float))
        # The smallest value that at least k tenths of all values don't exceed.
        assert found == {k: values[-(-k * len(values) // 10) - 1] for k in range(1, 10)}


def test_forests_of_real_and_synthetic_rows_beat_the_majority(spark, sf001, work_dir):
    real, synthetic = sorted(training.train_on_synthetic(spark, sf001, work_dir).collect())
    labels = [r[0] for r in data_processing.prepare_survey(spark, sf001, work_dir).part(spark, "validation")
              .select(presets.LABEL).collect()]
    majority = max(np.mean(labels), 1 - np.mean(labels))
    assert real.rows == synthetic.rows == len(labels)
    assert synthetic.train_rows == spark.read.parquet(f"{sf001}/synthetic_passengers.parquet").count()
    assert real.accuracy >= majority + 0.05 and synthetic.accuracy > majority


def test_gain_intervals_match_drawing_single_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    shared = evaluation.rows_shared_with_baseline(spark, folder)[1].toPandas()
    compared = {r.model_version_id: r for r in evaluation.compare_models_on_same_rows(spark, folder).collect()}
    rows = evaluation.f1_gain_intervals(spark, folder).collect()
    assert {r.model_version_id for r in rows} == set(shared["model_version_id"]) and rows

    def f1(label, right):
        hits, errors = 2 * (right & (label == 1)).sum(axis=-1), (~right).sum(axis=-1)
        return hits / np.maximum(hits + errors, 1)

    draw = np.random.default_rng(7)
    for r in rows:
        own = shared[shared["model_version_id"] == r.model_version_id]
        label, model, base = (own[c].to_numpy() for c in ("label", "model_right", "base_right"))
        pick = draw.integers(0, len(own), (4000, len(own)))
        gains = f1(label[pick], model[pick]) - f1(label[pick], base[pick])
        low, high = np.quantile(gains, [0.025, 0.975])
        same = compared[r.model_version_id]
        assert r.rows == same.rows and r.gain == pytest.approx(same.model_f1 - same.baseline_f1)
        assert abs(r.low - low) < (high - low) / 10 and abs(r.high - high) < (high - low) / 10


def test_information_of_telling_and_empty_columns(spark):
    rows = [(1, "a", None, "x"), (1, "a", None, "x"), (0, "b", None, "x"), (0, None, None, "y")]
    df = spark.createDataFrame(rows, "label int, names string, empty string, half string")
    found = {r.column: r for r in profile.information(df, ["names", "empty", "half"], "label").collect()}
    assert (found["names"].information, found["names"].explained) == (1.0, 1.0)
    assert (found["empty"].information, found["empty"].explained) == (0.0, 0.0)
    assert found["half"].information == pytest.approx(0.5 * np.log2(4 / 3) + 0.25 * np.log2(2 / 3) + 0.25)
    nothing = profile.information(df.limit(0), ["names"], "label").collect()
    assert [tuple(r) for r in nothing] == [("names", 0.0, 0.0)]


def test_frequent_values_are_found_among_many_rare_ones(spark):
    rare = spark.range(60_000).select(F.col("id").cast("string").alias("client"))
    hot = spark.range(40_000).select(F.when(F.col("id") < 30_000, "hot").when(F.col("id") < 36_000, "warm").alias("client"))
    rows = rare.unionByName(hot).repartition(16)
    found = {r.client: r.n for r in profile.heavy_hitters(rows, "client", tracked=1000).collect()}
    assert found.keys() == {"hot", "warm"}
    assert abs(found["hot"] - 30_000) <= 400 and abs(found["warm"] - 6_000) <= 400
    assert profile.heavy_hitters(rows.limit(0), "client").collect() == []
