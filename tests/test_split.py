from pyspark.sql import functions as F

from contrail.operators import split


def _table(spark, zeros=60, ones=40):
    rows = [(i, 0) for i in range(zeros)] + [(1000 + i, 1) for i in range(ones)]
    return spark.createDataFrame(rows, "ID long, satisfaction int")


def _sizes(df):
    return {(r["split"], r["satisfaction"]): r["n"]
            for r in df.groupBy("split", "satisfaction").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_quota_rule_example(spark):
    table, sizes = split.train_validation_test_split(_table(spark))
    expected = {("train", 0): 42, ("train", 1): 28, ("validation", 0): 9, ("validation", 1): 6,
                ("test", 0): 9, ("test", 1): 6}
    assert sizes == expected
    assert _sizes(table) == expected


def test_largest_remainder_ties_go_to_the_smaller_label():
    assert split.class_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}
    assert split.class_quotas({"a": 5, "b": 3, "c": 2}, 3) == {"a": 1, "b": 1, "c": 1}
    assert split.class_quotas({"a": 5, "b": 3, "c": 2}, 4) == {"a": 2, "b": 1, "c": 1}


def test_split_is_complete_disjoint_and_partitioning_independent(spark):
    base = _table(spark, 700, 300)
    a, _ = split.train_validation_test_split(base)
    b, _ = split.train_validation_test_split(base.repartition(7))
    ra = sorted((r["ID"], r["split"]) for r in a.collect())
    rb = sorted((r["ID"], r["split"]) for r in b.collect())
    assert ra == rb
    assert len(ra) == 1000 and len({i for i, _ in ra}) == 1000


def test_tiny_bucket_counts_still_exact(spark):
    table, sizes = split.train_validation_test_split(_table(spark, 700, 300), seed=7)
    assert _sizes(table) == sizes


def test_class_with_one_row_fails(spark):
    import pytest
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "ID long, satisfaction int")
    with pytest.raises(split.SplitError):
        split.stratified_split(df)
