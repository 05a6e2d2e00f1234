import random

import numpy as np
import pytest

from contrail.operators import profile
from contrail.operators.quantiles import exact_quantiles


def test_histogram_right_closed_bins(spark):
    df = spark.createDataFrame([(float(i),) for i in range(61)], "x double")
    rows = profile.histogram(df, "x", 30).collect()
    assert len(rows) == 30
    assert rows[0]["n"] == 3 and all(r["n"] == 2 for r in rows[1:])
    assert rows[0]["lo"] == 0.0 and rows[-1]["hi"] == 60.0


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [tuple(r) for r in profile.histogram(const, "x").collect()] == [(1, 5.0, 5.0, 2)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert profile.histogram(empty, "x").count() == 0


def test_distribution_switches_to_histogram_above_fifty_values(spark):
    fifty = spark.createDataFrame([(i,) for i in range(50)], "age long")
    fifty_one = spark.createDataFrame([(i,) for i in range(51)], "age long")
    assert profile.column_distribution(fifty).count() == 50
    rows = profile.column_distribution(fifty_one).collect()
    assert len(rows) == 30 and rows[0]["lo"] != rows[0]["hi"]


def test_describe_matches_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    r = profile.describe(df).first()
    assert r["count"] == 4 and r["mean"] == 4.0
    assert round(r["std"], 6) == 4.082483
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


@pytest.mark.parametrize("part_rows", [10**6, 40])
def test_exact_quantiles_match_numpy_in_one_or_many_parts(spark, part_rows):
    random.seed(3)
    a = [float(random.randint(0, 40)) for _ in range(800)]
    b = [random.random() * 100 for _ in range(800)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, part_rows=part_rows)
    for col, values in (("a", a), ("b", b)):
        for p in probs:
            assert abs(got[(col, p)] - float(np.quantile(values, p))) < 1e-9


def test_sample_exact_size_subset_and_partitioning(spark):
    rows = [(i % 7, "x" if i % 3 else "y") for i in range(300)] + [(99, "hot")] * 400
    df = spark.createDataFrame(rows, "a long, b string")
    s1 = sorted(tuple(r) for r in profile.sample_exact(df, 50, 42).collect())
    s2 = sorted(tuple(r) for r in profile.sample_exact(df.repartition(5), 50, 42).collect())
    assert len(s1) == 50 and s1 == s2
    from collections import Counter
    have, got = Counter(tuple(r) for r in rows), Counter(s1)
    assert all(got[k] <= have[k] for k in got)
    # The hot row holds 4/7 of the rows; its share of the sample is near that, not all or nothing.
    assert 15 <= got[(99, "hot")] <= 45
    assert len(profile.sample_exact(df, 5000, 1).collect()) == 700


def test_missing_and_distinct_counts(spark):
    df = spark.createDataFrame([(1.0, " a"), (float("nan"), "a"), (None, "A"), (1.0, None), (-0.0, "a")],
                               "x double, s string")
    missing = {r["column"]: r["missing"] for r in profile.missing_counts(df).collect()}
    distinct = {r["column"]: r["distinct"] for r in profile.distinct_counts(df).collect()}
    assert missing == {"x": 2, "s": 1}
    assert distinct == {"x": 2, "s": 3}
