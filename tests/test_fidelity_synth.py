import statistics

import pytest
from pyspark.sql import functions as F

from contrail.functions import normal_cdf, normal_ppf
from contrail.operators import fidelity, synth
from contrail.plans.data_processing import cleaned_survey


def test_ks_shape_example(spark):
    a = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "v double")
    b = spark.createDataFrame([(float(x),) for x in (3, 4, 5, 6)], "v double")
    r = fidelity.shape_scores(a, b, {"v": "numerical"}).first()
    assert r["score"] == 0.5


def test_tvd_shape_example(spark):
    a = spark.createDataFrame([(x,) for x in "aabb"], "v string")
    b = spark.createDataFrame([(x,) for x in "aaab"], "v string")
    assert fidelity.shape_scores(a, b, {"v": "categorical"}).first()["score"] == 0.75


def test_constant_column_gives_null_correlation_score(spark):
    rows = [(1.0, float(i), "x" if i % 2 else "y") for i in range(20)]
    real = spark.createDataFrame(rows, "c double, v double, s string")
    fi = fidelity.fidelity_input(real, real, [("c", "numerical"), ("v", "numerical"), ("s", "categorical")])
    pairs = {(r["col_a"], r["col_b"]): r for r in fidelity.column_pair_trends(fi).collect()}
    assert pairs[("c", "v")]["metric"] == "correlation" and pairs[("c", "v")]["score"] is None
    assert pairs[("v", "s")]["score"] == 1.0


def test_table_scores_one_against_itself(spark, sf001):
    t = spark.read.parquet(f"{sf001}/synthetic_passengers.parquet")
    diagnostic, quality = fidelity.synthetic_scores(fidelity.fidelity_input(t, t), t.columns, t.columns)
    assert diagnostic == pytest.approx(1.0) and quality == pytest.approx(1.0)


def test_kind_rules(spark):
    df = spark.createDataFrame([(i, i % 3, -1 if i == 0 else 2, f"s{i}", i * 1.5, i % 2 == 0) for i in range(20)],
                               "row_id long, small long, neg long, name string, x double, flag boolean")
    kinds = dict(fidelity.detect_column_kinds(df))
    assert kinds == {"row_id": "id", "small": "categorical", "neg": "numerical", "name": "categorical",
                     "x": "numerical", "flag": "boolean"}


def test_normal_functions_are_accurate(spark):
    ps = [1e-9, 1e-4, 0.01, 0.2, 0.5, 0.7, 0.975, 0.9999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    rows = df.select("p", normal_ppf(F.col("p")).alias("z")).select("p", "z", normal_cdf(F.col("z")).alias("c"))
    nd = statistics.NormalDist()
    for r in rows.collect():
        assert abs(r["z"] - nd.inv_cdf(r["p"])) < 1e-9 * max(1.0, abs(r["z"]))
        assert abs(r["c"] - r["p"]) < 1e-7


def test_copula_draws_keep_ranges_categories_and_are_partition_independent(spark):
    rows = [(i % 50 + 7, "A" if i % 3 else "B", float(i % 17) * 0.5, None if i % 25 == 0 else i % 4)
            for i in range(1000)]
    real = spark.createDataFrame(rows, "age long, grade string, delay double, level long")
    cop = synth.fit_copula(real)
    drawn = synth.sample(spark, cop, 2000, seed=11)
    again = synth.sample(spark, cop, 2000, seed=11, num_partitions=3)
    assert drawn.count() == 2000 and drawn.exceptAll(again).count() == 0
    stats = drawn.agg(F.min("age"), F.max("age"), F.min("delay"), F.max("delay")).first()
    assert stats[0] >= 7 and stats[1] <= 56 and stats[2] >= 0.0 and stats[3] <= 8.0
    assert {r[0] for r in drawn.select("grade").distinct().collect()} <= {"A", "B"}
    null_share = drawn.agg(F.avg(F.col("level").isNull().cast("double"))).first()[0]
    assert abs(null_share - 0.04) < 0.02
    assert [(f.name, f.dataType) for f in drawn.schema] == [(f.name, f.dataType) for f in real.schema]


def _trend(real, drawn):
    scores = [r["score"] for r in fidelity.column_pair_trends(fidelity.fidelity_input(real, drawn)).collect()]
    return sum(scores) / len(scores)


def test_copula_keeps_dependence_of_columns_with_many_ties(spark, sf001):
    real = cleaned_survey(spark, sf001)
    copula = synth.fit_copula(real)
    drawn, independent = (draw(spark, copula, 5000, 5) for draw in (synth.sample, synth.independent_sample))
    delays = "arrival_delay_log", "departure_delay_log"
    assert abs(drawn.corr(*delays) - real.dropna().corr(*delays)) < 0.1
    assert abs(independent.corr(*delays)) < 0.1
    assert _trend(real, drawn) > _trend(real, independent)


def test_copula_models_columns_with_very_many_categories(spark):
    # Half of the rows share one name; the others have a name each.
    real = spark.range(300_000).select(
        F.when(F.col("id") % 2 == 0, "common").otherwise(F.concat(F.lit("n"), "id")).alias("name"),
        (F.col("id") % 100 - 50).alias("x"))
    copula = synth.fit_copula(real)
    assert copula.marginals.columns["name"].categories == 150_001
    drawn = synth.sample(spark, copula, 4000, 1)
    assert drawn.count() == 4000 and drawn.join(real, "name", "left_anti").count() == 0
    assert abs(drawn.where("name = 'common'").count() / 4000 - 0.5) < 0.05
