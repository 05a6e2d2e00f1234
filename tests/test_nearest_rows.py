"""Distances to the most similar row, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from contrail.operators import nearest_rows
from contrail.operators.nearest_rows import nearest_distance
from contrail.plans import synthetic

SCHEMA = "colour string, size string, x long, y double"


def made_up_rows(seed, n, reach):
    draw = random.Random(seed)
    return [(draw.choice(["red", "Red", "*", None]), draw.choice(["s", "m", ""]),
             draw.choice([None, *range(-reach, reach)]), draw.choice([None, float("nan"), 0.0, 0.0, draw.uniform(-reach, reach)]))
            for _ in range(n)]


def expected_distance(row, others):
    def missing(v):
        return v is None or v != v

    best = None
    ranges = []
    for i in (2, 3):
        known = [o[i] for o in others if not missing(o[i])]
        ranges.append(max(known) - min(known) if known else 0)
    for other in others:
        total = sum(a != b for a, b in zip(row[:2], other[:2]))
        for a, b, width in zip(row[2:], other[2:], ranges):
            if missing(a) or missing(b):
                total += missing(a) != missing(b)
            elif abs(a - b) >= 1e-9:
                total += min(1, abs(a - b) / width) if width else 1
        best = total / 4 if best is None else min(best, total / 4)
    return best


@pytest.mark.parametrize("depth,n", [(1, 400), (3, 400), (2, 3), (None, 1)])
def test_equals_comparison_of_all_pairs(spark, depth, n):
    asked, others = made_up_rows(1, 300, 60), made_up_rows(2, n, 40)
    found = nearest_distance(spark.createDataFrame(asked, SCHEMA), spark.createDataFrame(others, SCHEMA),
                             ["colour", "size"], ["x", "y"], depth).collect()
    assert len(found) == len(asked)
    for row in found:
        assert row.nearest_distance == pytest.approx(expected_distance(tuple(row)[:4], others), abs=1e-12), row


def test_queries_meet_few_of_the_searched_rows(monkeypatch):
    draw = np.random.default_rng(5)
    asked, others = draw.random((500, 2)), draw.random((20_000, 2))
    met, cost = [], nearest_rows._cost

    def watched(gaps, widths):
        met.append(gaps.size // 2 if gaps.ndim == 3 else 0)
        return cost(gaps, widths)

    monkeypatch.setattr(nearest_rows, "_cost", watched)
    found = nearest_rows.nearest_costs(asked, others, np.ones(2))
    assert np.allclose(found, np.abs(asked[:, None] - others).sum(axis=-1).min(axis=1))
    assert sum(met) < 0.05 * len(asked) * len(others)


def test_empty_tables(spark):
    some, none = spark.createDataFrame(made_up_rows(3, 5, 9), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert [r.nearest_distance for r in nearest_distance(some, none, ["colour"], ["x"]).collect()] == [None] * 5
    assert nearest_distance(none, some, ["colour"], ["x"]).count() == 0


def test_only_copies_are_at_distance_zero(spark, odd):
    found = synthetic.synthetic_nearest_real(spark, odd).collect()
    assert all(0 <= r.nearest_distance <= 1 for r in found)
    assert sum(r.synthetic_rows for r in found) == spark.read.parquet(f"{odd}/synthetic_passengers.parquet").count()
    copies = {tuple(r)[:7] for r in synthetic.synthetic_copies(spark, odd).collect()}
    assert {tuple(r)[:7] for r in found if r.nearest_distance == 0} <= copies
