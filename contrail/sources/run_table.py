"""The run table: one row per logged value of a training, search or synthesis run.

Columns: run_id, run_name, job_type, started_at, logged_at, tags, config
(JSON text), metric, model (set for per-model values), value.  Appends add
new files and never rewrite earlier rows; a run whose run_id is already in
the table is skipped, so retrying a job after a failure logs it once.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contrail.sources.files import is_missing

log = logging.getLogger(__name__)

RUN_SCHEMA = ("run_id string, run_name string, job_type string, started_at timestamp, logged_at timestamp, "
              "tags array<string>, config string, metric string, model string, value double")


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


def run_rows(spark: SparkSession, run_id: str, run_name: str, job_type: str, started_at: dt.datetime,
             tags: list[str], config: dict | str, metrics: dict[str, float],
             model_metrics: list[tuple[str, str, float]] | None = None,
             logged_at: dt.datetime | None = None) -> DataFrame:
    """Rows of one run: run-level metrics (model null) and per-model metrics."""
    logged_at = logged_at or dt.datetime.now(dt.timezone.utc)
    cfg = config if isinstance(config, str) else json.dumps(config, sort_keys=True)
    rows = [(run_id, run_name, job_type, started_at, logged_at, list(tags), cfg, m, None,
             None if v is None else float(v)) for m, v in metrics.items()]
    for model, metric, v in model_metrics or []:
        rows.append((run_id, run_name, job_type, started_at, logged_at, list(tags), cfg, metric, model,
                     None if v is None else float(v)))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def append_run(table_path: str, rows: DataFrame) -> bool:
    """Append the rows of one run unless its run_id is already logged; True if appended."""
    spark = rows.sparkSession
    run_ids = [r[0] for r in rows.select("run_id").distinct().collect()]
    existing = read_runs(spark, table_path)
    if existing is not None and existing.where(F.col("run_id").isin(run_ids)).limit(1).count() > 0:
        log.info("run %s already logged; nothing appended", run_ids)
        return False
    rows.coalesce(1).write.mode("append").parquet(table_path)
    return True


def start_table(source: DataFrame, table_path: str) -> None:
    """Create (replacing) a run table holding the rows of ``source`` unchanged."""
    source.select(*[F.col(c) for c in source.columns]).write.mode("overwrite").parquet(table_path)
