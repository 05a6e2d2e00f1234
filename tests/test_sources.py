import shutil

import pytest
from pyspark.sql.utils import AnalysisException

from contrail.sources import files, relational, run_table


def test_missing_query_source_gives_empty_table(spark, tmp_path):
    missing = str(tmp_path / "absent.parquet")
    out = relational.read_query(spark, "SELECT * FROM t", {"t": lambda: spark.read.parquet(missing)}, "a long, b string")
    assert out.count() == 0 and out.columns == ["a", "b"]


def test_faulty_query_over_an_existing_source_fails(spark):
    with pytest.raises(AnalysisException):
        relational.read_query(spark, "SELECT nothing FROM t", {"t": lambda: spark.range(3)}, "id long").count()


def test_csv_roundtrip_keeps_any_text(spark, tmp_path):
    # Awkward texts made up for the test.
    texts = ["two\nlines", "a\r\nb", "\u0001", "\\n", "\\\\n\n", 'say "hi", \\', "", None, " ", "\\", '"']
    df = spark.createDataFrame(list(enumerate(texts)), "n long, s string")
    back = files.csv_roundtrip(df, str(tmp_path / "csv"))
    assert {r.n: r.s for r in back.collect()} == dict(enumerate(texts))


def test_newest_pointer_counts_and_its_loss_is_survived(spark, tmp_path):
    folder = str(tmp_path / "pointers")
    assert files.read_newest(spark, folder, "v int", "v") is None
    for v in (1, 2):
        spark.createDataFrame([(v,)], "v int").write.json(f"{folder}/{v}")
    assert files.read_newest(spark, folder, "v int", "v").v == 2
    shutil.rmtree(f"{folder}/2")
    assert files.read_newest(spark, folder, "v int", "v").v == 1


def test_csv_roundtrip_keeps_spaces_nulls_and_doubles(spark, tmp_path):
    # Values made up for the test: padded text, empty text, nulls and awkward doubles.
    rows = [(" a ", 1, 0.1 + 0.2), ("", None, float("nan")), (None, 3, 1e-300), ("x,y", 4, -0.0)]
    df = spark.createDataFrame(rows, "s string, n long, d double")
    back = files.csv_roundtrip(df, str(tmp_path / "csv"))
    got = sorted(back.collect(), key=lambda r: str(r))
    want = sorted(df.collect(), key=lambda r: str(r))
    assert [(r.s, r.n) for r in got] == [(r.s, r.n) for r in want]
    assert [repr(r.d) for r in got] == [repr(r.d) for r in want]


def test_run_table_appends_once_per_run(spark, tmp_path):
    import datetime as dt
    path = str(tmp_path / "runs")
    rows = run_table.run_rows(spark, "r1", "n", "baseline", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                              ["a"], {"k": 1}, {"f1": 0.5, "accuracy": 0.7})
    assert run_table.append_run(path, rows) is True
    assert run_table.append_run(path, rows) is False
    assert spark.read.parquet(path).count() == 2


def test_json_report_roundtrip_keeps_nan_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([("m", float("nan"), None, 3)], "best_model string, f1 double, presets string, n bigint")
    back = files.json_report_roundtrip(df, str(tmp_path / "report")).first()
    assert back["best_model"] == "m" and back["f1"] != back["f1"] and back["presets"] is None and back["n"] == 3
