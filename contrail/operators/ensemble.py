"""Greedy weighted ensembles (ensemble selection with replacement).

Given held-out answers of several models on the same rows, such as
probabilities of class 1, each round adds, with replacement, the model whose
addition gives the blend (mean over all selections so far) the best score; ties
go to the smaller model name.  The score is F1 of class 1, predicting 1 when the
blend exceeds 0.5, unless another is given.  The round with the best score is kept
(the earliest on ties), and each model's weight is its selections divided by
that round number.

Per round, one aggregate over the (row x model) probability table scores
every candidate addition at once; only the candidates' scores
reach the driver.  The probability table is pivoted to one row per id
(a handful of columns) and materialised once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.metrics import quality


@dataclass
class Blend:
    weights: dict[str, float]        # candidate -> weight
    selections: dict[str, int]
    score: float
    rounds_kept: int
    history: list[tuple[int, str, float]]   # (round, chosen candidate, score of the blend)


def _f1_of_blend(label: str) -> Callable[[dict[str, int]], Column]:
    def score(counts: dict[str, int]) -> Column:
        terms = [F.lit(float(n)) * F.col(c) for c, n in counts.items()]
        mean = sum(terms[1:], terms[0]) / F.lit(float(sum(counts.values())))
        return quality("f1", F.col(label), (mean > F.lit(0.5)).cast("int"))

    return score


def greedy_blend(wide: DataFrame, candidates: list[str], label: str = "label", rounds: int = 25,
                 score: Callable[[dict[str, int]], Column] | None = None) -> Blend:
    """Ensemble selection over ``wide``: one row per id, a label and one column of answers per candidate.

    ``candidates`` are column names of ``wide`` and also the names used for
    tie-breaking; pass them sorted as they should compare.  ``score`` gives an
    aggregate, larger for better blends, for the number of times that each candidate is selected.
    """
    score = score or _f1_of_blend(label)
    order = sorted(candidates)
    counts = {c: 0 for c in order}
    best = None
    history = []
    kept_counts = dict(counts)
    for r in range(1, rounds + 1):
        row = wide.agg(*[
            score({o: n + (o == c) for o, n in counts.items() if n + (o == c)}).alias(f"s{i}") for i, c in enumerate(order)
        ]).first()
        # Without rows there is no score.
        scored = [(float("-inf") if row[f"s{i}"] is None else float(row[f"s{i}"]), c) for i, c in enumerate(order)]
        top = max(f for f, _ in scored)
        chosen = min(c for f, c in scored if f == top)
        counts[chosen] += 1
        history.append((r, chosen, top))
        if best is None or top > best[0]:
            best = (top, r)
            kept_counts = dict(counts)
    found, kept = best
    weights = {c: n / kept for c, n in kept_counts.items() if n}
    return Blend(weights, {c: n for c, n in kept_counts.items() if n}, found, kept, history)
