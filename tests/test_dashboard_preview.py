from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import fidelity, profile
from contrail.plans import synthetic


def test_preview_draws_respect_the_sample(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    sample = profile.sample_exact(raw, 500, 42)
    drawn = synthetic.dashboard_synthetic_preview(spark, sf001, n=1000)
    assert drawn.count() == 1000
    assert [(f.name, f.dataType) for f in drawn.schema] == [(f.name, f.dataType) for f in raw.schema]
    kinds = dict(fidelity.detect_column_kinds(sample))
    srows, drows = sample.collect(), drawn.collect()
    for f in raw.schema.fields:
        c = f.name
        s_vals = [r[c] for r in srows if r[c] is not None and r[c] == r[c]]
        d_vals = [r[c] for r in drows if r[c] is not None and r[c] == r[c]]
        if kinds[c] == "numerical":
            assert min(s_vals) <= min(d_vals) and max(d_vals) <= max(s_vals), c
            if isinstance(f.dataType, T.IntegralType):
                assert all(float(v).is_integer() for v in d_vals)
        elif kinds[c] == "categorical":
            assert {str(v) for v in d_vals} <= {str(v) for v in s_vals}, c
        elif kinds[c] == "id":
            assert len(set(d_vals)) == len(d_vals)
        s_null = 1 - len(s_vals) / len(srows)
        d_null = 1 - len(d_vals) / len(drows)
        assert abs(s_null - d_null) <= 0.05, c
    assert drawn.where(F.col("satisfaction").isNull()).count() == 0
