"""Reports on stored model scores and synthetic copies against plain Python."""

import math

from contrail.plans import evaluation, synthetic


def f1(pairs):
    hits = sum(p and y for p, y in pairs)
    errors = sum(p != y for p, y in pairs)
    return 2 * hits / (2 * hits + errors) if hits or errors else 0.0


def by_model(spark, folder):
    found = {}
    for r in evaluation.scored_rows(spark, folder).collect():
        if not math.isnan(r.p_satisfied):
            found.setdefault(r.model_version_id, {})[r.ID] = (r.p_satisfied, r.label)
    return found


def test_thresholds_match_trying_every_probability(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scores = by_model(spark, folder)
    rows = {r.model_version_id: r for r in evaluation.decision_thresholds(spark, folder).collect()}
    assert rows.keys() == scores.keys()
    for model, own in scores.items():
        tried = {t: f1([(p >= t, y == 1) for p, y in own.values()]) for t in {p for p, _ in own.values()}}
        best = max(tried.values())
        assert rows[model].rows == len(own) and abs(rows[model].best_f1 - best) < 1e-12
        assert rows[model].threshold == min(t for t, f in tried.items() if f == best)
        assert abs(rows[model].f1_at_half - f1([(p > 0.5, y == 1) for p, y in own.values()])) < 1e-12


def test_models_are_compared_on_rows_that_both_scored(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scores = by_model(spark, folder)
    rows = evaluation.compare_models_on_same_rows(spark, folder).collect()
    (baseline,) = scores.keys() - {r.model_version_id for r in rows}
    assert len(rows) == len(scores) - 1
    for r in rows:
        own, base = scores[r.model_version_id], scores[baseline]
        shared = [(own[i][0] > 0.5, base[i][0] > 0.5, own[i][1] == 1) for i in own.keys() & base.keys()]
        assert (r.rows, r.both_right, r.only_model_right, r.only_baseline_right, r.both_wrong) == (
            len(shared), sum(m == y == b for m, b, y in shared), sum(m == y != b for m, b, y in shared),
            sum(b == y != m for m, b, y in shared), sum(m == b != y for m, b, y in shared))
        assert abs(r.model_f1 - f1([(m, y) for m, _, y in shared])) < 1e-12
        assert abs(r.baseline_f1 - f1([(b, y) for _, b, y in shared])) < 1e-12


def test_synthetic_copies_count_rows_of_both_tables(spark, sf001):
    def counts(df):
        found = {}
        for r in df.select(*synthetic.presets.CLEANED_COLUMNS).collect():
            key = tuple(round(v, 4) if isinstance(v, float) else v for v in r)
            found[key] = found.get(key, 0) + 1
        return found

    real = counts(synthetic.cleaned_survey(spark, sf001))
    drawn = counts(spark.read.parquet(f"{sf001}/synthetic_passengers.parquet"))
    rows = {tuple(r)[:-2]: tuple(r)[-2:] for r in synthetic.synthetic_copies(spark, sf001).collect()}
    assert rows == {k: (drawn[k], real[k]) for k in drawn.keys() & real.keys()}
