import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import prepare


def test_duplicates_removed_before_id_is_dropped(spark):
    rows = [(1, "a", 5), (1, "a", 5), (2, "a", 5)]
    df = spark.createDataFrame(rows, "ID long, x string, r long")
    out = prepare.drop_duplicates(df)
    assert out.count() == 2
    assert prepare.repeated_row_count(df) == 1
    assert prepare.drop_columns(out, ["ID"]).count() == 2


def test_nan_equals_nan_and_null_equals_null(spark):
    df = spark.createDataFrame([(float("nan"), None), (float("nan"), None), (1.0, "x")], "a double, b string")
    assert prepare.drop_duplicates(df).count() == 2


def test_only_padded_labels_are_trimmed(spark, monkeypatch):
    monkeypatch.setattr(prepare, "strip_unicode_space", lambda text: F.raise_error(F.concat(F.lit("trimmed "), text)).cast("string"))
    labels = spark.createDataFrame([("Satisfied",), ("NEUTRAL or dissatisfied",)], "s string")
    assert sorted(r[0] for r in labels.select(prepare.label_code(F.col("s"))).collect()) == [0, 1]
    with pytest.raises(Exception, match="trimmed"):
        spark.createDataFrame([(" satisfied",)], "s string").select(prepare.label_code(F.col("s"))).collect()


def test_label_coding_tolerates_case_and_unicode_padding(spark):
    df = spark.createDataFrame([(" SATISFIED ",), ("\tsatisfied\n",), ("Neutral or Dissatisfied",),
                                (" neutral or dissatisfied\r\n",), ("neutral  or dissatisfied",)], "s string")
    got = [r[0] for r in df.select(prepare.label_code(F.col("s"))).collect()]
    assert got == [1, 1, 0, 0, None]


def test_unexpected_labels_are_listed_and_fail_strict_mode(spark):
    df = spark.createDataFrame([("happy",), (None,), ("1",), ("satisfied",), ("happy",)], "satisfaction string")
    bad = {r["value"]: r["n"] for r in prepare.check_labels(df, strict=False).collect()}
    assert bad == {"happy": 2, None: 1, "1": 1}
    with pytest.raises(prepare.UnexpectedLabelsError, match="happy"):
        prepare.check_labels(df, strict=True)


def test_all_of_many_faulty_labels_are_stored(spark):
    faulty = {f"label {i}": 1 for i in range(25)}
    df = spark.createDataFrame([(v,) for v in [*faulty, "satisfied"]], "satisfaction string")
    with pytest.raises(prepare.UnexpectedLabelsError, match="25 values") as raised:
        prepare.clean(df.selectExpr("1 AS ID", "*", "1.0 AS arrival_delay", "1 AS departure_delay"))
    assert {r["value"]: r["n"] for r in spark.read.parquet(raised.value.path).collect()} == faulty


def test_median_imputation_is_exact_and_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "arrival_delay double")
    out, median = prepare.impute_median(df, "arrival_delay")
    assert median == 2.5
    assert sorted(r[0] for r in out.collect()) == [1.0, 2.0, 2.5, 2.5, 3.0, 10.0]


def test_all_missing_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "arrival_delay double")
    out, median = prepare.impute_median(df, "arrival_delay")
    assert median is None
    assert [r[0] for r in out.collect()] == [None, None]


def test_log1p_features(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 1), (2.0, 2), (-1.0, -1), (None, 3)],
                               "arrival_delay double, departure_delay long")
    got = prepare.log1p_features(df).collect()
    arr = [None if r["arrival_delay_log"] is None else round(r["arrival_delay_log"], 6) for r in got]
    assert arr == [0.0, 0.693147, 1.098612, None, None]
    assert round(got[4]["departure_delay_log"], 6) == round(math.log1p(3), 6)


def test_missing_target_is_named(spark):
    df = spark.createDataFrame([(1, 2)], "ID long, x long")
    with pytest.raises(prepare.MissingColumnError, match="satisfaction"):
        prepare.features_and_label(df)


def test_select_by_type_depends_on_schema_only(spark):
    df = spark.createDataFrame([], "ID long, a string, b double, c timestamp, d int")
    assert prepare.select_by_type(df) == [("a", "categorical", 2), ("b", "numeric", 3), ("d", "numeric", 5)]


def test_drop_incomplete(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (2.0, None), (3.0, "c")], "x double, y string")
    assert prepare.drop_incomplete(df).count() == 2
