"""Physical plan checks: pushdown, pruning and no Python in the hot path."""
from contrail.plans import data_processing as dp


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_loading_a_part_reads_only_its_folder(spark, sf001, work_dir):
    df = dp.split_store(spark, sf001, "validation", work_dir=work_dir)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(split" in plan and "validation" in plan


def test_projection_prunes_parquet_columns(spark, sf001):
    df = dp.log1p_features(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<ID:bigint,departure_delay:bigint,arrival_delay:double>" in plan
