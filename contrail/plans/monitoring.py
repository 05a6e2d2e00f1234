"""Watching and replacing the model that scores requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import utc_date
from contrail.operators import requests as req
from contrail.operators.models import Bundle
from contrail.plans.data_processing import prepare_survey
from contrail.plans.scoring import served_model
from contrail.plans.search import searched_model_path
from contrail.plans.training import train_baseline
from contrail.sources import model_store
from contrail.sources.tables import read_table


def valid_requests(requests: DataFrame) -> DataFrame:
    """The features of every valid request, once each, by its earliest delivery.

    Bodies are parsed before the shuffle, which then carries typed features only.
    """
    checked = req.validate_requests(requests, keep_features=True).drop("body", "errors")
    return req.one_per_request(checked).where("valid")


def prediction_drift(requests: DataFrame, validation: DataFrame, model: Bundle) -> DataFrame:
    """Per UTC day of sending: the share of requests predicted as 1 against that of the validation rows."""
    usual = model.predict(validation).agg(F.avg("prediction").alias("rate")).first()["rate"]
    daily = model.predict(valid_requests(requests)).groupBy(utc_date(F.col("sent_at")).alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("prediction") == 1).alias("predicted_satisfied"))
    rate = F.col("predicted_satisfied") / F.col("requests")
    usual = F.lit(usual).cast("double")
    return daily.select("*", rate.alias("predicted_rate"), usual.alias("validation_rate"), (rate - usual).alias("drift"))


def served_model_drift(spark: SparkSession, data_dir: str, model_root: str, work_dir: str | None = None) -> DataFrame:
    """Daily satisfaction rate that the served model predicts, against its rate on the validation part.

    There are no rows if no model is served.
    """
    model, _ = served_model(spark, data_dir, model_root)
    if model is None:
        return spark.createDataFrame([], "day date, requests bigint, predicted_satisfied bigint, predicted_rate double, "
                                         "validation_rate double, drift double")
    validation = prepare_survey(spark, data_dir, work_dir).part(spark, "validation")
    return prediction_drift(read_table(spark, data_dir, "prediction_requests"), validation, model)


def changed_predictions(requests: DataFrame, old: Bundle, new: Bundle) -> DataFrame:
    """Per client: the requests whose predicted class stays or turns when ``new`` replaces ``old``."""
    scored = new.predict(old.predict(valid_requests(requests), "before", "p_before"), "after", "p_after")
    before, after = F.col("before") == 1, F.col("after") == 1
    counts = scored.groupBy("client_id").agg(
        F.count("*").alias("requests"),
        F.count_if(before & after).alias("stay_satisfied"), F.count_if(~before & ~after).alias("stay_unsatisfied"),
        F.count_if(~before & after).alias("turn_satisfied"), F.count_if(before & ~after).alias("turn_unsatisfied"))
    return counts.withColumn("changed_share", (F.col("turn_satisfied") + F.col("turn_unsatisfied")) / F.col("requests"))


def model_swap_preview(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per client, the predictions that would change if the search's best model replaced the baseline forest."""
    new = model_store.load_bundle(spark, searched_model_path(spark, data_dir, work_dir))
    old = train_baseline(spark, data_dir, work_dir, measure=False).bundle
    return changed_predictions(read_table(spark, data_dir, "prediction_requests"), old, new)
