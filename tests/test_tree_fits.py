"""A fit spreads the rows of a large table over more tasks, not over larger ones."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from contrail.operators import models


def _sizes(rows):
    return [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()]


def test_tasks_of_a_fit_hold_few_rows_however_large_the_table(spark):
    for rows in (900_000, 3_600_000):
        sizes = _sizes(models.evenly_dealt(spark.range(rows, numPartitions=2)))
        assert sum(sizes) == rows
        assert max(sizes) <= 1.1 * models.ROWS_PER_TASK


def test_small_partitions_stay_as_they_are(spark):
    assert sorted(_sizes(models.evenly_dealt(spark.range(10, numPartitions=2)))) == [5, 5]
    assert models.evenly_dealt(spark.range(0)).count() == 0


def test_models_are_fitted_on_evenly_dealt_rows(spark, monkeypatch):
    rows = spark.range(900, numPartitions=1).select(F.col("id").cast("double").alias("x"), (F.col("id") > 300).cast("int").alias("y"))
    fitted = []
    deal = models.evenly_dealt

    def watched(train):
        fitted.append(deal(train, 100))
        return fitted[-1]

    monkeypatch.setattr(models, "evenly_dealt", watched)
    spec = models.FeatureSpec([], ["x"], "y")
    bundle = models.fit_model(rows, models.forest(trees=5, depth=3), "f", "forest", spec).bundle
    assert len(_sizes(fitted[0])) == 9
    assert bundle.predict(rows).where("prediction = y").count() > 850


def test_trees_are_fitted_on_few_copies_of_equal_rows(spark):
    seen = []

    class Watched(RandomForestClassifier):
        def _fit(self, dataset):
            seen.append(dataset.count())
            return super()._fit(dataset)

    few = spark.range(40).select((F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 20 > 7).cast("int").alias("y"))
    many = few.crossJoin(spark.range(50).select()).select("x", "y")
    spec = models.FeatureSpec([], ["x"], "y")
    for rows in (few, many):
        estimator = Watched(featuresCol=models.FEATURES_COL, labelCol=models.LABEL_COL, numTrees=5, maxDepth=3, seed=1)
        bundle = models.fit_model(rows, estimator, "f", "forest", spec).bundle
        assert bundle.predict(rows).where("prediction != y").count() == 0
    assert seen == [40, 20 * models.MOST_DRAWS]


def test_equal_rows_of_a_large_table_are_drawn_in_fewer_groups(spark, monkeypatch):
    monkeypatch.setattr(models, "FINEST_DRAW", 0.025)
    seen = []

    class Watched(RandomForestClassifier):
        def _fit(self, dataset):
            seen.append(dataset.agg(F.count("*"), F.sum("_weight")).first())
            return super()._fit(dataset)

    rows = spark.range(1000).select((F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 20 > 7).cast("int").alias("y"))
    estimator = Watched(featuresCol=models.FEATURES_COL, labelCol=models.LABEL_COL, numTrees=5, maxDepth=3, seed=1)
    bundle = models.fit_model(rows, estimator, "f", "forest", models.FeatureSpec([], ["x"], "y")).bundle
    assert tuple(seen[0]) == (40, 1000.0)
    assert bundle.predict(rows).where("prediction != y").count() == 0


def test_a_node_needs_enough_rows_and_not_enough_different_ones(spark):
    spec = models.FeatureSpec([], ["x"], "y")
    for copies, right in ((3, 6), (2, 2)):
        rows = spark.createDataFrame([(0.0, 0), (1.0, 1)] * copies, "x double, y int")
        one_tree = models.forest(trees=1, depth=2, min_split=5, bootstrap=False)
        found = models.fit_model(rows, one_tree, "f", "forest", spec).bundle.predict(rows)
        assert found.where("prediction = y").count() == right


def test_numbers_are_cut_after_each_value_if_few_and_else_at_quantiles(spark):
    rows = spark.range(1000).select((F.col("id") == 5).cast("int").alias("rare"), F.col("id").alias("many"))
    cuts = models.training_cuts(rows, models.FeatureSpec([], ["rare", "many"], "y"), bins=4)
    assert cuts == {"rare": [0.0], "many": [249.0, 499.0, 749.0]}


def test_ranges_of_numbers_keep_their_order(spark):
    rows = spark.range(500).select(F.col("id").cast("double").alias("x"), (F.col("id") % 100 > 30).cast("int").alias("y"))
    spec = models.FeatureSpec([], ["x"], "y")
    trees = models.fit_model(rows, models.forest(trees=3, depth=3), "f", "forest", spec).bundle.members[0].stages[-1].toDebugString
    assert "<=" in trees and " in {" not in trees


def test_a_filter_on_predictions_does_not_score_rows_again(spark):
    rows = spark.range(50).select(F.col("id").cast("double").alias("x"), (F.col("id") > 20).cast("int").alias("y"))
    bundle = models.fit_model(rows, models.forest(trees=2, depth=2), "f", "forest", models.FeatureSpec([], ["x"], "y")).bundle
    known = bundle.predict(rows).where("prediction IS NOT NULL").select("prediction")
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("UDF(UDF(UDF(") == 1


def test_bags_of_the_same_rows_merge_them_once(spark, monkeypatch):
    merged, coded = [], models._coded

    def watched(*given):
        merged.append(given)
        return coded(*given)

    rows = spark.range(600).select(F.col("id").alias("ID"), (F.col("id") % 50).cast("double").alias("x"), (F.col("id") % 50 > 20).cast("int").alias("y"))
    spec = models.FeatureSpec([], ["x"], "y")
    with models.Folds(rows, spec, k=2) as folds:
        monkeypatch.setattr(models, "_coded", watched)
        for impurity in ("gini", "entropy"):
            bag, held = models.fit_bagged(rows, lambda j: models.forest(3, 3, 5, j, impurity), "bag", "bagged_forest", folds=folds)
        assert len(merged) == 1 and held.count() == 600
        others = folds.rows.where("fold != 1")
        alone = models.fit_model(others, models.forest(3, 3, 5, 1, "entropy"), "f", "forest", spec, folds.codes, folds.fills, cuts=folds.cuts)
    trees = [m.stages[-1].toDebugString.split("\n", 1)[1] for m in (bag.bundle.members[1], alone.bundle.members[0])]
    assert trees[0] == trees[1]


def test_tasks_of_a_tree_fit_hold_few_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "_LEAST_PER_TASK", 10)
    monkeypatch.setattr(models, "_MOST_PER_TASK", 20)
    seen = []

    class Watched(RandomForestClassifier):
        def _fit(self, dataset):
            seen.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    rows = spark.range(600).select((F.col("id") % 20).cast("double").alias("x"), F.floor(F.col("id") / 30).cast("double").alias("z"), (F.col("id") % 20 > 7).cast("int").alias("y"))
    estimator = Watched(featuresCol=models.FEATURES_COL, labelCol=models.LABEL_COL, numTrees=2, maxDepth=2, seed=1)
    models.fit_model(rows, estimator, "f", "forest", models.FeatureSpec([], ["x", "z"], "y"))
    assert seen[0] >= 20
