"""The ensemble query on stored scores against a plain numpy version of ensemble selection."""

import numpy as np
import pytest

from contrail.plans import evaluation as ev


def test_weighted_ensemble_matches_numpy(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/model_catalog.parquet")
    run = (catalog.where("search_run <> 'baseline-forest'").orderBy("saved_at", "model_version_id",
                                                                     ascending=False).first()["search_run"])
    names = {r.model_version_id: r.model_name for r in catalog.where(f"search_run = '{run}'").collect()}
    scores = ev.labelled_scores(spark, sf001).collect()
    present = sorted({r.model_version_id for r in scores} & set(names), key=lambda i: names[i])
    by_id = {}
    for r in scores:
        if r.model_version_id in present:
            by_id.setdefault(r.ID, {"label": r.label})[r.model_version_id] = r.p_satisfied
    rows = [v for v in by_id.values()
            if v["label"] is not None and all(v.get(m) is not None for m in present)]
    y = np.array([v["label"] for v in rows])
    P = np.array([[v[m] for m in present] for v in rows])
    counts = np.zeros(len(present))
    best_f1, kept, kept_counts = -1.0, 0, None
    for r in range(1, 26):
        trial = []
        for j in range(len(present)):
            c = counts.copy()
            c[j] += 1
            pred = (P * c).sum(axis=1) / r > 0.5
            tp, fp, fn = np.sum(pred & (y == 1)), np.sum(pred & (y == 0)), np.sum(~pred & (y == 1))
            trial.append(0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn))
        top = max(trial)
        pick = min((names[present[j]], j) for j in range(len(present)) if trial[j] == top)[1]
        counts[pick] += 1
        if top > best_f1:
            best_f1, kept, kept_counts = top, r, counts.copy()
    expected = {names[present[j]]: kept_counts[j] / kept for j in range(len(present)) if kept_counts[j]}
    got = ev.weighted_ensemble(spark, sf001).collect()
    assert {r.model: r.weight for r in got} == pytest.approx(expected)
    assert all(r.rounds_kept == kept and r.blend_f1 == pytest.approx(best_f1) for r in got)
