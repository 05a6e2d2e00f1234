import random

import pytest
from pyspark.sql import functions as F

from contrail.operators import models
from contrail.sources import model_store


def _passengers(spark, n=600, seed=1):
    random.seed(seed)
    rows = []
    for i in range(n):
        travel = random.choice(["Business", "Personal"])
        cls = random.choice(["Business", "Economy", "Economy Plus"])
        delay = random.random() * 5
        score = (travel == "Business") + (cls == "Business") - delay / 5 + random.random()
        rows.append((i, random.choice(["Female", "Male", None]), random.randint(7, 85),
                     random.choice(["First-time", "Returning"]), travel, cls, random.randint(31, 4983),
                     int(score > 1.2), delay, random.random() * 5))
    return spark.createDataFrame(rows, "ID long, gender string, age long, customer_type string, "
                                       "type_of_travel string, travel_class string, flight_distance long, "
                                       "satisfaction int, arrival_delay_log double, departure_delay_log double")


def test_forest_beats_majority_and_reloads_identically(spark, tmp_path):
    data = _passengers(spark)
    train, test = data.where(F.col("ID") % 4 != 0), data.where(F.col("ID") % 4 == 0)
    fit = models.fit_model(train, models.forest(trees=15, depth=5), "forest", "forest_classifier")
    scored = fit.bundle.predict(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("satisfaction")).cast("double"))).first()[0]
    majority = test.agg(F.avg("satisfaction")).first()[0]
    assert acc > max(majority, 1 - majority) + 0.05
    path = str(tmp_path / "model")
    model_store.save_bundle(spark, fit.bundle, path)
    with pytest.raises(model_store.ModelExistsError):
        model_store.save_bundle(spark, fit.bundle, path)
    model_store.save_bundle(spark, fit.bundle, path, replace=True)
    again = model_store.load_bundle(spark, path).predict(test.repartition(3))
    a = {r["ID"]: r["prediction"] for r in scored.collect()}
    b = {r["ID"]: r["prediction"] for r in again.collect()}
    assert a == b


def test_unseen_categories_score_without_error(spark):
    data = _passengers(spark, 200)
    fit = models.fit_model(data, models.forest(trees=5, depth=3), "f", "forest_classifier")
    odd_rows = data.limit(3).withColumn("travel_class", F.lit("First")).withColumn("age", F.lit(None).cast("long"))
    assert fit.bundle.predict(odd_rows).where(F.col("prediction").isNull()).count() == 0


def test_bagged_folds_are_seeded_and_complete(spark):
    data = _passengers(spark, 300)
    fit, oof = models.fit_bagged(data, lambda j: models.forest(trees=5, depth=3, seed=j), "bag", "bagged_forest", k=3)
    rows = oof.collect()
    assert sorted(r["ID"] for r in rows) == list(range(300))
    assert {r["fold"] for r in rows} == {0, 1, 2}
    again = data.repartition(4).select("ID", models.fold_of("ID", 3, 42).alias("fold")).collect()
    assert {r["ID"]: r["fold"] for r in rows} == {r["ID"]: r["fold"] for r in again}
    assert len(fit.bundle.members) == 3


def _body(i):
    # Request bodies made up for the test; every fifth one is invalid.
    age = 0 if i % 5 == 0 else 30 + i % 40
    return ('{"Gender": "Female", "Age": %d, "Customer Type": "Returning", "Type of Travel": "Business", '
            '"Class": "Economy", "Flight Distance": 900, "arrival_delay_log": 0.5, "departure_delay_log": 0.1}' % age)
