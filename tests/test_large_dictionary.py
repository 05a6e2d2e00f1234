"""Models on columns with very many categories."""

from pyspark.sql import functions as F

from contrail.operators import models
from contrail.sources import model_store


def test_model_with_many_categories_survives_a_reload(spark, work_dir):
    rows = spark.range(50_000).select(
        F.concat(F.lit("it's "), (F.col("id") % 25_000).cast("string")).alias("place"),
        (F.col("id") % 10).cast("double").alias("x"), (F.col("id") % 10 > 4).cast("int").alias("satisfaction"))
    spec = models.FeatureSpec(categorical=["place"], numeric=["x"])
    fit = models.fit_model(rows, models.forest(trees=3, depth=3), "m", "forest", spec)
    assert len(fit.bundle.codes["place"]) == 25_000
    model_store.save_bundle(spark, fit.bundle, work_dir)
    loaded = model_store.load_bundle(spark, work_dir)
    some = rows.limit(200).unionByName(spark.createDataFrame([("new", 9.0, 1), (None, 0.0, 0)], rows.schema))
    predicted = [r.prediction for r in loaded.predict(some).collect()]
    assert predicted == [r.prediction for r in fit.bundle.predict(some).collect()] and set(predicted) == {0, 1}
    coded = fit.bundle.members[0].transform(some).select("place", "_f_place").collect()
    codes = fit.bundle.codes["place"]
    assert all(r._f_place == codes.get(r.place, -1) for r in coded)
