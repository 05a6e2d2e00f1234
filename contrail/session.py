"""Session construction and shared storage locations.

Jobs that write intermediate or final tables put them under a *workspace*:
a folder on storage that every executor can reach.  The workspace comes
from the session, in this order:

1. the ``contrail.workspace`` setting, when a deployment names one;
2. a ``contrail`` folder inside the cluster's checkpoint directory
   (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).

Nothing here falls back to a machine-local temporary folder: on a cluster
that would scatter outputs over executors' local disks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "contrail.workspace"


def build_session(
    master: str | None = None,
    app_name: str = "contrail",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume.

    The time zone is pinned to UTC because request windows and run dates
    are defined on UTC, and AQE is on so that shuffle partition counts and
    skewed joins are re-planned from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Keeps the state of streams on disk instead of the executors' heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint directory the session was given, if any."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path of a folder in the shared workspace (see module docstring)."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        if not base:
            raise RuntimeError(
                "no shared workspace: set spark.checkpoint.dir (or "
                f"{WORKSPACE_CONF}) to a folder every executor can reach"
            )
        root = base.rstrip("/") + "/contrail"
    return "/".join([root.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as checkpoint directory only if the session has none.

    Meant for tests and single-machine runs; on a cluster the deployment
    sets ``spark.checkpoint.dir`` and this returns it unchanged.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared directory.

    Used where a table feeds several jobs (model fits, two-pass
    algorithms): recomputing its whole lineage after an executor loss would
    repeat shuffles, while a reliable checkpoint survives it.
    """
    return df.checkpoint(eager=True)
