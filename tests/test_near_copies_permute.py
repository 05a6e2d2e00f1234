"""Near copies against comparing all pairs; permutations against the values they started from."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail import presets
from contrail.operators import near_copies as near_copies_module
from contrail.operators.near_copies import near_copies
from contrail.operators.permute import with_donors
from contrail.plans import data_processing, training

NAN = float("nan")


def same(a, b):
    return a == b or (a is not None and b is not None and a != a and b != b)


def brute(rows, fixed, ratings):
    """rows: id -> values; ratings: names of the last columns."""
    found = {}
    for i in rows:
        for j in sorted(rows):
            if j >= i:
                break
            a, b = rows[i], rows[j]
            changed = [r for r, x, y in zip(ratings, a[fixed:], b[fixed:]) if not same(x, y)]
            if len(changed) <= 1 and all(same(x, y) for x, y in zip(a[:fixed], b[:fixed])):
                found[i] = (j, changed[0] if changed else None)
                break
    return found


def test_near_copies_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = {i: (rng.choice(["a", None]), rng.choice([1.0, NAN, None]), *(rng.choice([0, 1, 2, None]) for _ in range(4)))
            for i in rng.sample(range(1000), 250)}
    # A hot group of equal answers, and values swapped between columns.
    rows |= {i: ("hot", 1.0, 5, 5, 5, 5) for i in range(2000, 6000)}
    rows |= {7000: ("x", None, 1, None, 3, 4), 7001: ("x", None, None, 1, 3, 4), 1999: ("hot", 1.0, 5, 4, 5, 5)}
    ratings = ["r1", "r2", "r3", "r4"]
    table = spark.createDataFrame([(i, *v) for i, v in rows.items()], "ID bigint, t string, d double, r1 int, r2 int, r3 int, r4 int")
    found = near_copies(table.union(table.limit(50)), "ID", ratings)
    hot = [i for i in rows if 2000 < i < 6000]
    result = {r["id"]: (r["repeats_id"], r["changed"]) for r in found.collect()}
    assert len(result) == found.count()
    assert all(result.pop(i) == (1999, "r2") for i in hot)
    assert result == brute({i: v for i, v in rows.items() if i not in set(hot)}, 2, ratings)
    assert near_copies(table.limit(0), "ID", ratings).count() == 0


def test_only_rows_that_resemble_another_are_compared_column_by_column(spark, monkeypatch):
    met, meeting = [], near_copies_module._meeting

    def watched(rows):
        met.append(meeting(rows))
        return met[-1]

    monkeypatch.setattr(near_copies_module, "_meeting", watched)
    alone = [(i, f"p{i}", 1, 2, 3, 4) for i in range(10, 200)]
    alike = [(1, "x", 1, 2, 3, 4), (2, "x", 1, 2, 3, 5), (3, "x", 5, 2, 3, 4), (4, "x", None, 1, 1, 4)]
    table = spark.createDataFrame(alone + alike, "ID long, name string, a long, b long, c long, d long")
    found = near_copies(table, "ID", ["a", "b", "c", "d"])
    assert sorted(map(tuple, found.collect())) == [(2, 1, "d"), (3, 1, "a")]
    assert {r["first_id"] for r in met[0].collect()} == {1, 2, 3}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_survey_report_matches_comparing_all_pairs(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    survey = data_processing.read_survey(spark, data_dir).toPandas().astype(object)
    survey = survey.where(survey.notna() | (survey != survey), None)
    fixed = [c for c in survey.columns if c not in (presets.ID, *presets.RATING_COLUMNS)]
    survey["satisfaction"] = survey["satisfaction"].map(lambda t: t.strip().lower())
    found = data_processing.survey_dedup_by_content(spark, data_dir, str(tmp_path)).collect()
    by_answers = {}
    rows = {}
    for values in survey[[presets.ID, *fixed, *presets.RATING_COLUMNS]].itertuples(index=False):
        rows[values[0]] = tuple("missing" if v is None or v != v else v for v in values[1:])
        by_answers.setdefault(rows[values[0]][: len(fixed)], set()).add(values[0])
    expected = {}
    for ids in by_answers.values():
        expected |= brute({i: rows[i] for i in ids}, len(fixed), presets.RATING_COLUMNS)
    result = {r["ID"]: (r["repeats_id"], r["changed_rating"]) for r in found}
    assert result == expected and expected
    assert spark.read.json(f"{tmp_path}/reports/repeated_responses").first()["ids"] == len(expected)


def test_donors_keep_all_values_under_any_partitioning(spark, monkeypatch):
    monkeypatch.setattr("contrail.operators.permute.PART_ROWS", 60)
    table = spark.range(1000).select(F.col("id").alias("ID"), F.when(F.col("id") % 7 > 0, F.col("id") % 11).alias("a"), F.lit("x").alias("rank_"))
    once = {r["ID"]: (r["a"], r["donor"]["a"]) for r in with_donors(table, "ID", ["a"], 42).collect()}
    again = {r["ID"]: (r["a"], r["donor"]["a"]) for r in with_donors(table.repartition(13), "ID", ["a"], 42).collect()}
    assert once == again and len(once) == 1000
    assert Counter(a for a, _ in once.values()) == Counter(d for _, d in once.values())
    assert sum(a == d for a, d in once.values()) < 250


def test_importance_starts_from_the_forest_s_own_f1(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    rows = training.feature_importance(spark, data_dir, str(tmp_path)).collect()
    f1 = training.evaluate_baseline_forest(spark, data_dir, str(tmp_path)).first()["f1"]
    assert {r["feature"] for r in rows} == set(presets.FEATURES) and {r["f1"] for r in rows} == {f1}
    assert [r["rank"] for r in rows] == list(range(1, 9)) and rows[0]["importance"] > 0
    assert all(r["importance"] == r["f1"] - r["f1_shuffled"] for r in rows)
