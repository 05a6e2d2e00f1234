"""Saving and loading models with their category dictionary and a manifest.

Layout of a model folder::

    <path>/manifests/<id>/      one JSON row: name, type, problem type, label,
                                metric, features, weights, current version
    <path>/versions/<id>/members/<i>/   Spark PipelineModels
    <path>/versions/<id>/dictionary/    (column, value, code) Parquet

Every save writes a new version folder and then a new manifest that names it,
so replacing a model never deletes the files a reader may still be using,
and a failed save leaves the previous model in place.  Saving over an
existing model without ``replace`` fails.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from contrail.operators.models import Bundle, FeatureSpec
from contrail.sources.files import read_newest

#: Members are many small files, saved and loaded side by side.
_FILES_AT_ONCE = 8
MANIFEST_SCHEMA = ("name string, model_type string, problem_type string, label string, eval_metric string, "
                   "features array<string>, categorical array<string>, numeric array<string>, "
                   "weights array<double>, parts array<string>, version string, saved_at timestamp, "
                   "fingerprint string, info string, classes array<string>")


class ModelExistsError(FileExistsError):
    """Raised when saving over an existing model without ``replace``."""


def read_manifest(spark: SparkSession, path: str):
    """The newest manifest of a model folder, or None if nothing is saved there."""
    return read_newest(spark, f"{path}/manifests", MANIFEST_SCHEMA, "saved_at")


def save_bundle(spark: SparkSession, bundle: Bundle, path: str, replace: bool = False,
                fingerprint: str | None = None, info: dict | None = None) -> str:
    """Save a model and its dictionary; returns the version folder written."""
    if read_manifest(spark, path) is not None and not replace:
        raise ModelExistsError(f"a model already exists at {path}; save with replace=True to replace it")
    version = f"{path}/versions/{uuid.uuid4().hex}"
    with ThreadPoolExecutor(_FILES_AT_ONCE) as pool:
        save = inheritable_thread_target(spark)(lambda i: bundle.members[i].write().save(f"{version}/members/{i}"))
        list(pool.map(save, range(len(bundle.members))))
    rows = [(c, v, int(k)) for c, codes in bundle.codes.items() for v, k in codes.items()]
    spark.createDataFrame(rows, "column string, value string, code int").coalesce(1).write.parquet(
        f"{version}/dictionary")
    manifest = [(bundle.name, bundle.model_type, bundle.problem_type, bundle.spec.label, bundle.eval_metric,
                 bundle.spec.features, bundle.spec.categorical, bundle.spec.numeric,
                 [float(w) for w in bundle.weights], list(bundle.parts), version,
                 dt.datetime.now(dt.timezone.utc), fingerprint, json.dumps(info or {}, sort_keys=True), list(bundle.spec.classes))]
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.json(f"{path}/manifests/{uuid.uuid4().hex}")
    return version


def load_bundle(spark: SparkSession, path: str) -> Bundle | None:
    """The model saved at ``path``, or None when there is none."""
    m = read_manifest(spark, path)
    if m is None:
        return None
    with ThreadPoolExecutor(_FILES_AT_ONCE) as pool:
        paths = [f"{m['version']}/members/{i}" for i in range(len(m["weights"]))]
        members = list(pool.map(inheritable_thread_target(spark)(PipelineModel.load), paths))
    codes: dict[str, dict[str, int]] = {}
    for r in spark.read.parquet(f"{m['version']}/dictionary").collect():
        codes.setdefault(r["column"], {})[r["value"]] = int(r["code"])
    spec = FeatureSpec(list(m["categorical"]), list(m["numeric"]), m["label"], m["problem_type"], list(m["classes"] or []))
    return Bundle(m["name"], m["model_type"], spec, members, list(m["weights"]), codes,
                  problem_type=m["problem_type"], eval_metric=m["eval_metric"], parts=list(m["parts"] or []))


def model_info(spark: SparkSession, path: str) -> dict:
    """Name, type, problem type, label, metric, path and features of a saved model (or loaded=False)."""
    m = read_manifest(spark, path)
    if m is None:
        return {"loaded": False}
    return {"loaded": True, "model_name": m["name"], "model_type": m["model_type"],
            "problem_type": m["problem_type"], "label": m["label"], "eval_metric": m["eval_metric"],
            "model_path": path, "feature_count": len(m["features"]), "features": list(m["features"])}
