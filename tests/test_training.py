import pytest
from pyspark.sql import functions as F

from contrail import presets
from contrail.plans import data_processing, search, training
from contrail.sources import model_store


@pytest.fixture(scope="module")
def prepared(spark, data_root, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("training"))
    data_dir = f"{data_root}/sf0.001"
    return data_dir, work, data_processing.prepare_survey(spark, data_dir, work)


def _majority_f1_and_share(validation):
    y = [r[0] for r in validation.select(presets.LABEL).collect()]
    share = max(sum(y), len(y) - sum(y)) / len(y)
    positives = sum(y)
    f1_all_ones = 2 * positives / (2 * positives + (len(y) - positives))
    return (f1_all_ones if sum(y) * 2 >= len(y) else 0.0), share


def test_baseline_forest_beats_majority_and_reloads(spark, prepared):
    data_dir, work, prep = prepared
    t = training.train_baseline(spark, data_dir, work, prepared=prep)
    validation = prep.part(spark, "validation")
    _, share = _majority_f1_and_share(validation)
    assert t.validation_accuracy >= share + 0.05
    reloaded = model_store.load_bundle(spark, t.model_path)
    again = training.validation_metrics(reloaded, validation)["accuracy"]
    assert again == pytest.approx(t.validation_accuracy)


def test_search_serves_a_reloadable_model_with_the_reported_f1(spark, prepared):
    data_dir, work, prep = prepared
    ws = training.training_workspace(spark, data_dir, work)
    result = search.run_search(spark, prep, ws, preset="medium_quality", time_limit=120)
    board = result.leaderboard.collect()
    assert len(board) == result.n_models >= 2
    assert [r["rank"] for r in board] == list(range(1, len(board) + 1))
    best = [r for r in board if r["served"]][0]
    assert best["model"] == result.best_model and best["rank"] == 1
    bundle = model_store.load_bundle(spark, best["model_path"])
    validation = prep.part(spark, "validation")
    f1 = training.validation_metrics(bundle, validation)["f1"]
    assert f1 == pytest.approx(result.best_score)
    majority_f1, _ = _majority_f1_and_share(validation)
    assert result.best_score > majority_f1
    assert validation.where(F.col(presets.LABEL).isNull()).count() == 0


@pytest.mark.parametrize("run, kind, column", [
    (search.delay_model_search, "regression", "error"), (search.travel_class_search, "multiclass", "accuracy")])
def test_searches_of_other_labels_report_what_the_saved_models_predict(spark, prepared, run, kind, column):
    data_dir, work, _ = prepared
    board = run(spark, data_dir, work, preset="medium_quality", time_limit=120).collect()
    assert [r["rank"] for r in board] == list(range(1, len(board) + 1)) and len(board) >= 2
    assert [r["served"] for r in board] == [True] + [False] * (len(board) - 1)
    assert {r["problem_type"] for r in board} == {kind}
    label = presets.ARRIVAL_DELAY_LOG if kind == "regression" else "travel_class"
    prep = data_processing.prepare_survey(spark, data_dir, work)
    train, validation = (prep.part(spark, p).toPandas()[label] for p in ("train", "validation"))
    folder = spark.read.json(f"{work}/training/models/search/{label}/served").first()["model_path"].rsplit("/", 1)[0]
    for r in board:
        bundle = model_store.load_bundle(spark, f"{folder}/{r['model']}")
        found = bundle.predict(prep.part(spark, "validation")).select(label, "prediction").toPandas()
        assert len(found) == r["rows"] == len(validation)
        if kind == "regression":
            again = ((found[label] - found["prediction"]) ** 2).mean() ** 0.5
        else:
            again = (found[label] == found["prediction"]).mean()
            assert r["classes"] == sorted(train.unique()) and set(found["prediction"]) <= set(r["classes"])
        assert r[column] == pytest.approx(again)
    if kind == "regression":
        assert board[0]["error"] < ((validation - train.mean()) ** 2).mean() ** 0.5
    else:
        assert board[0]["accuracy"] > (validation == train.mode()[0]).mean()


def test_saved_model_is_described_and_evaluated_on_the_test_part(spark, prepared, tmp_path):
    data_dir, work, _ = prepared
    best = search.model_search_run(spark, data_dir, work, preset="medium_quality", time_limit=120).first()
    info = search.saved_model_info(spark, data_dir, work).first()
    assert (info["loaded"], info["model_name"], info["problem_type"], info["eval_metric"]) == (True, best["best_model"], "binary", "f1")
    assert info["label"] == presets.LABEL and info["features"] == presets.FEATURES and info["feature_count"] == 8
    assert tuple(search.describe_saved_model(spark, str(tmp_path / "none")).first()) == (False, *[None] * 8)

    rows = {r["job"]: r for r in search.evaluate_on_test_part(spark, data_dir, work).collect()}
    prep = data_processing.prepare_survey(spark, data_dir, work)
    bundle = model_store.load_bundle(spark, info["model_path"])
    found = bundle.predict(prep.part(spark, "test").select(*presets.FEATURES, presets.LABEL)).toPandas()
    y, p = found[presets.LABEL], found["prediction"]
    assert rows["search"]["rows"] == rows["baseline"]["rows"] == len(found)
    assert rows["search"]["accuracy"] == pytest.approx((y == p).mean())
    assert rows["search"]["f1"] == pytest.approx(2 * (y * p).sum() / (y.sum() + p.sum()))
    assert rows["search"]["f1_validation"] == pytest.approx(best["f1"])
