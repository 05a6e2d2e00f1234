import itertools
import random

from pyspark.sql import functions as F

from contrail.operators import encode, ensemble, metrics


def test_dictionary_is_sorted_by_code_point_and_unseen_values_get_minus_one(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("Z",), (None,)], "c string")
    codes = {(r["value"]): r["code"] for r in encode.category_dictionary(fit).collect()}
    assert codes == {"None": 0, "Z": 1, "a": 2, "b": 3}
    data = spark.createDataFrame([("a", 1), ("b", 2), ("z", 3), (None, 4)], "c string, other long")
    out = encode.ordinal_encode(data, encode.category_dictionary(fit)).orderBy("other").collect()
    assert [r["c"] for r in out] == [2, 3, -1, 0]
    assert [r["other"] for r in out] == [1, 2, 3, 4]


def test_absent_dictionary_columns_are_skipped(spark):
    data = spark.createDataFrame([(1,)], "x long")
    assert encode.ordinal_encode(data, {"c": {"a": 0}}).columns == ["x"]


def test_accuracy_and_f1(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (0, 1), (0, 0)], "label int, prediction int")
    r = metrics.accuracy_and_f1(df.withColumn("g", F.lit(1)), ["g"]).first()
    assert r["accuracy"] == 0.6 and round(r["f1"], 6) == 0.666667


def test_f1_is_zero_without_positives(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    assert metrics.accuracy_and_f1(df.withColumn("g", F.lit(1)), ["g"]).first()["f1"] == 0.0


def test_regression_errors(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 7.0), (None, 1.0)], "y double, p double")
    r = metrics.regression_errors(df, "y", "p").first()
    assert r["rows"] == 3 and r["mae"] == 5 / 3 and r["mse"] == 17 / 3 and r["median_absolute_error"] == 1.0


def _brute_blend(probs, labels, names, rounds):
    counts = {n: 0 for n in names}
    best, kept = (-1.0, 0), None

    def f1(pred):
        tp = sum(1 for p, y in zip(pred, labels) if p and y == 1)
        fp = sum(1 for p, y in zip(pred, labels) if p and y == 0)
        fn = sum(1 for p, y in zip(pred, labels) if not p and y == 1)
        return 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)

    for r in range(1, rounds + 1):
        scores = []
        for n in names:
            trial = dict(counts)
            trial[n] += 1
            blend = [sum(trial[m] * probs[m][i] for m in names) / r for i in range(len(labels))]
            scores.append((f1([b > 0.5 for b in blend]), n))
        top = max(s for s, _ in scores)
        pick = min(n for s, n in scores if s == top)
        counts[pick] += 1
        if top > best[0]:
            best, kept = (top, r), dict(counts)
    return best, {n: c / best[1] for n, c in kept.items() if c}


def test_greedy_blend_matches_brute_force(spark):
    random.seed(5)
    n = 200
    labels = [random.randint(0, 1) for _ in range(n)]
    names = ["m_a", "m_b", "m_c"]
    probs = {m: [min(1.0, max(0.0, y * 0.3 + random.random() * 0.7)) for y in labels] for m in names}
    rows = [tuple([labels[i]] + [probs[m][i] for m in names]) for i in range(n)]
    wide = spark.createDataFrame(rows, "label int, " + ", ".join(f"{m} double" for m in names))
    blend = ensemble.greedy_blend(wide, names, "label", rounds=6)
    (f1, kept), weights = _brute_blend(probs, labels, names, 6)
    assert abs(blend.score - f1) < 1e-12 and blend.rounds_kept == kept
    assert {k: round(v, 9) for k, v in blend.weights.items()} == {k: round(v, 9) for k, v in weights.items()}
    assert list(itertools.islice(blend.weights, 3))
