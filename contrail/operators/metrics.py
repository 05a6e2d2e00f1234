"""Classification and regression metrics as grouped aggregates.

Binary metrics count, per group, true and false positives and negatives in
one aggregate; accuracy is their share of correct rows and F1 of class 1 is
2TP / (2TP + FP + FN), 0 when that denominator is 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import qcol
from contrail.operators.prepare import label_code
from contrail.operators.quantiles import exact_quantiles


def labels_by_id(survey: DataFrame, id_column: str = "ID", label: str = "satisfaction") -> DataFrame:
    """(ID, label): the class of each survey id; rows sharing an id are identical copies.

    Copies collapse map-side, so an id repeated very often costs one row per task.
    """
    return survey.groupBy(qcol(id_column).alias(id_column)).agg(F.max(label_code(qcol(label))).alias("label"))


def attach_labels(scores: DataFrame, labels: DataFrame, id_column: str = "ID") -> DataFrame:
    """Scores with the label of their id (null when the id has no label)."""
    return scores.join(labels, id_column, "left")


def confusion(df: DataFrame, group: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: tp, fp, fn, tn over rows with a label and a prediction."""
    y, p = F.col(label), F.col(prediction)
    return (df.where(y.isNotNull() & p.isNotNull()).groupBy(*group).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    ))


def f1_expr(tp="tp", fp="fp", fn="fn"):
    num = F.lit(2) * F.col(tp)
    return F.coalesce(F.try_divide(num.cast("double"), num + F.col(fp) + F.col(fn)), F.lit(0.0))


def f1_of_kinds(counts: np.ndarray, label: np.ndarray, right: np.ndarray) -> np.ndarray:
    """F1 of class 1 from the number of rows of each kind (last axis), a kind being a label and whether it was met."""
    label, right = np.asarray(label), np.asarray(right, dtype=bool)
    hits = 2 * counts @ (right & (label == 1)).astype("int64")
    met = hits + counts @ (~right).astype("int64")
    return np.where(met > 0, hits / np.maximum(met, 1), 0.0)


def accuracy_and_f1(df: DataFrame, group: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: rows, accuracy, f1 of class 1."""
    c = confusion(df, group, label, prediction)
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select(*group, rows.alias("rows"),
                    ((F.col("tp") + F.col("tn")) / rows).alias("accuracy"), f1_expr().alias("f1"))


def predicted_class(p: str = "p_satisfied", threshold: float = 0.5):
    return F.when(F.col(p).isNotNull(), (F.col(p) > F.lit(threshold)).cast("int"))


def quality(metric: str, y: Column, prediction: Column) -> Column:
    """An aggregate that is larger for better predictions: F1 of class 1, accuracy, or a negated error.

    Rows without a label don't count.  The median of absolute errors is approximate.
    """
    error = prediction - y
    if metric == "accuracy":
        return F.avg((prediction == y).cast("double"))
    if metric == "f1":
        hits = 2 * F.count_if((prediction == 1) & (y == 1))
        wrong = F.count_if((prediction != y) & y.isNotNull())
        return F.coalesce(F.try_divide(hits.cast("double"), hits + wrong), F.lit(0.0))
    errors = {
        "root_mean_squared_error": F.sqrt(F.avg(error * error)),
        "mean_squared_error": F.avg(error * error),
        "mean_absolute_error": F.avg(F.abs(error)),
        "median_absolute_error": F.percentile_approx(F.abs(error), 0.5, F.lit(10_000)),
    }
    if metric not in errors:
        raise ValueError(f"unknown metric {metric!r}; known are f1, accuracy, {', '.join(errors)}")
    return -errors[metric]


def regression_errors(df: DataFrame, target: str, prediction: str) -> DataFrame:
    """rows, rmse, mae, mse and exact median absolute error over rows where both are present."""
    spark = df.sparkSession
    err = (qcol(prediction).cast("double") - qcol(target).cast("double"))
    pairs = df.select(err.alias("e")).where(F.col("e").isNotNull() & ~F.isnan("e"))
    moments = pairs.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("e") * F.col("e")).alias("mse"),
                        F.avg(F.abs("e")).alias("mae")).first()
    med = exact_quantiles(pairs.select(F.abs("e").alias("abs_error")), ["abs_error"], [0.5]).get(("abs_error", 0.5))
    mse = moments["mse"]
    rmse = None if mse is None else mse ** 0.5
    return spark.createDataFrame([(moments["rows"], rmse, moments["mae"], mse, med)],
                                 "rows bigint, rmse double, mae double, mse double, median_absolute_error double")
