"""The approximate queries stay within their stated error bounds on the whole sf0.01 tables."""

from collections import Counter

import numpy as np

from contrail.plans import profiling as pr


def _rank_ok(values_sorted, value, target_rank, tolerance):
    lo = np.searchsorted(values_sorted, value, side="left") + 1
    hi = np.searchsorted(values_sorted, value, side="right")
    return hi >= lo and (hi >= target_rank - tolerance) and (lo <= target_rank + tolerance)


def test_approx_describe_quartiles_are_present_values_of_close_rank(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    got = {r["column"]: r for r in pr.approx_describe(spark, sf001).collect()}
    for c in ["ID", "age", "flight_distance", "arrival_delay"]:
        v = np.array([r[0] for r in raw.select(c).collect() if r[0] is not None and r[0] == r[0]], dtype=float)
        v.sort()
        n = len(v)
        row = got[c]
        assert row["count"] == n and row["min"] == v[0] and row["max"] == v[-1]
        assert abs(row["mean"] - v.mean()) <= 1e-9 * abs(v.mean())
        for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert _rank_ok(v, row[key], p * n, 0.01 * n), (c, key)


def test_approx_median_impute(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/survey_responses.parquet").select("ID", "arrival_delay").collect()
    present = np.sort(np.array([r[1] for r in raw if r[1] is not None and r[1] == r[1]]))
    out = pr.approx_median_impute(spark, sf001).collect()
    # Rows sharing an ID are identical copies, so pairing by ID order is exact.
    pairs = list(zip(sorted(raw, key=lambda r: r[0]), sorted(out, key=lambda r: r[0])))
    fills = {o[1] for r, o in pairs if r[1] is None or r[1] != r[1]}
    assert all(o[1] == r[1] for r, o in pairs if r[1] is not None and r[1] == r[1])
    assert len(fills) == 1
    m = fills.pop()
    assert _rank_ok(present, m, len(present) / 2, 0.001 * len(present))


def test_approx_distinct_and_heavy_hitters(spark, sf001):
    log = spark.read.parquet(f"{sf001}/prediction_requests.parquet")
    rows = log.collect()
    for r in pr.approx_distinct_counts(spark, sf001).collect():
        exact = len({x[r["column"]] for x in rows if x[r["column"]] is not None})
        assert abs(r["approx_distinct"] - exact) <= (2 if exact < 40 else 0.05 * exact)
    counts = Counter(x["client_id"] for x in rows)
    n = len(rows)
    got = {r["client_id"]: r["approx_deliveries"] for r in pr.approx_client_heavy_hitters(spark, sf001).collect()}
    assert {c for c, k in counts.items() if k > 0.05 * n} <= set(got)
    assert all(counts[c] >= 0.04 * n and abs(got[c] - counts[c]) <= 0.01 * n for c in got)


def test_approx_delivery_delay_quantiles(spark, sf001):
    log = spark.read.parquet(f"{sf001}/prediction_requests.parquet").collect()
    d = np.sort(np.array([(r.received_at - r.sent_at).total_seconds() for r in log]))
    r = pr.approx_delivery_delay_quantiles(spark, sf001).first()
    assert r["rows"] == len(d)
    for p, key in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
        assert _rank_ok(d, r[key], p * len(d), 0.005 * len(d)), key
