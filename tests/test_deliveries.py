"""A split store that grows by deliveries."""

import math
from collections import Counter

from pyspark.sql import functions as F

from contrail.plans import data_processing as dp


def stored(spark, store):
    rows = dp.stored_deliveries(spark, store).select("ID", "satisfaction", "split", "delivery").collect()
    found = {r.ID: (r.satisfaction, r.split, r.delivery) for r in rows}
    assert len(found) == len(rows)
    return found


def test_new_responses_are_split_and_earlier_ones_stay(spark, data_root, work_dir):
    survey = dp.read_survey(spark, f"{data_root}/sf0.001")
    first = survey.where(F.col("ID") % 2 == 0)
    dp.add_delivery(spark, first, work_dir, 1)
    before = stored(spark, work_dir)
    sizes = dp.add_delivery(spark, survey.repartition(5), work_dir, 2)
    after = stored(spark, work_dir)
    assert {i: r for i, r in after.items() if r[2] == 1} == before
    assert before.keys() == {r.ID for r in first.collect()} and after.keys() == {r.ID for r in survey.collect()}
    for delivery in (1, 2):
        parts = Counter(split for _, split, d in after.values() if d == delivery)
        n = sum(parts.values())
        held = math.ceil(0.3 * n)
        assert parts == {"train": n - held, "test": math.ceil(0.5 * held), "validation": held - math.ceil(0.5 * held)}
        assert parts == {r.split: r.rows for r in sizes.collect() if r.delivery == delivery}
    dp.add_delivery(spark, survey, work_dir, 2)
    dp.add_delivery(spark, survey, work_dir, 3)
    assert stored(spark, work_dir) == after


def test_nothing_is_stored_for_an_empty_first_delivery(spark, data_root, work_dir):
    survey = dp.read_survey(spark, f"{data_root}/sf0.001")
    assert dp.add_delivery(spark, survey.limit(0), work_dir, 1).collect() == []
    assert dp.stored_deliveries(spark, work_dir) is None
