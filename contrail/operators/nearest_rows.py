"""Exact distance of each row to the most similar row of another table, over text and numeric columns.

The distance of two rows is the mean of their columns' distances.  A category
costs 0 if equal, else 1; a number costs its difference, divided by the column's
range in the searched table, but at most 1.  Null costs 0 against null and 1
against a value; NaN counts as null.

Rows with the same categories are of one kind.  A query first meets the searched
rows of its own kind, then those of other kinds only if it may find a nearer row
there: each category that differs costs 1.  Rows that meet are put into small
boxes, and boxes farther away than a row already found are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import missing_to_null, qcol

#: Searched rows, and queries, that meet in one task.
_ROWS_PER_GROUP = 500_000
_BOX_ROWS = 64
#: Differences below this count as none.
_EQUAL_BELOW = 1e-9
#: Stands for null: as far from every number as possible, but equal to itself.
_NULL = -1e300


def _categories(names: list[str]) -> Column:
    """The categories as texts without nulls, none of which can be the wildcard ``*``."""
    return F.array(*[F.coalesce(F.concat(F.lit("="), qcol(c).cast("string")), F.lit("")) for c in names])


def _numbers(df: DataFrame, names: list[str]) -> list[Column]:
    return [F.coalesce(missing_to_null(c, df.schema[c].dataType).cast("double"), F.lit(_NULL)).alias(f"x{i}")
            for i, c in enumerate(names)]


def _sum(costs: list[Column]) -> Column:
    return reduce(add, costs)


def _with_wildcards(size: int, kind: str = "kind") -> Column:
    """Copies of a kind with every choice of categories replaced by a wildcard, and how many are."""
    copies = []
    for chosen in product([False, True], repeat=size):
        masked = F.array(*[F.lit("*") if hide else F.col(kind)[i] for i, hide in enumerate(chosen)])
        copies.append(F.struct(F.lit(sum(chosen)).alias("hidden"), masked.alias("key")))
    return F.array(*copies)


def _cost(gaps: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The cost of differences in each number, which are on the last axis."""
    return np.minimum(np.where(gaps < _EQUAL_BELOW, 0.0, gaps / widths), 1.0).sum(axis=-1)


def _boxes(x: np.ndarray, widths: np.ndarray) -> Iterator[np.ndarray]:
    """The places of the rows of ``x`` in boxes of few rows, halved along their longest side."""
    waiting = [np.arange(len(x))]
    while waiting:
        places = waiting.pop()
        if len(places) <= _BOX_ROWS:
            yield places
            continue
        rows = x[places]
        side = np.argmax(np.minimum((rows.max(axis=0) - rows.min(axis=0)) / widths, 1.0))
        order = np.argpartition(rows[:, side], len(places) // 2)
        waiting += [places[order[: len(places) // 2]], places[order[len(places) // 2 :]]]


def nearest_costs(asked: np.ndarray, searched: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The cost between each row of ``asked`` and the nearest row of ``searched``."""
    found = np.full(len(asked), np.inf)
    if not len(asked) or not len(searched):
        return found
    boxes = [searched[places] for places in _boxes(searched, widths)]
    lows, highs = np.array([b.min(axis=0) for b in boxes]), np.array([b.max(axis=0) for b in boxes])
    for places in _boxes(asked, widths):
        x = asked[places]
        best = np.full(len(x), np.inf)
        least = _cost(np.maximum(np.maximum(lows - x.max(axis=0), x.min(axis=0) - highs), 0.0), widths)
        for box in np.argsort(least):
            if least[box] >= best.max():
                break
            # Rows of the batch that can't come nearer in this box are left out.
            near = np.flatnonzero(_cost(np.maximum(np.maximum(lows[box] - x, x - highs[box]), 0.0), widths) < best)
            if len(near):
                best[near] = np.minimum(best[near], _cost(np.abs(x[near, None] - boxes[box]), widths).min(axis=1))
        found[places] = best
    return found


def _search(pairs: DataFrame, rows: DataFrame, widths: list[float], parts: int | None) -> DataFrame:
    """(query, cost) of the nearest row of the kinds that each query is paired with.

    The rows of a kind, and the queries that look there, are dealt to groups of bounded size.
    """
    numbers = [f"x{i}" for i in range(len(widths))]
    scale = np.array([width or 1e-300 for width in widths])

    def groups(of: DataFrame, name: str, given: int | None = None) -> DataFrame:
        n = F.lit(given) if given else F.ceil(F.count("*") / _ROWS_PER_GROUP)
        return of.groupBy("kind").agg(n.cast("int").alias(name))

    def search(asked: pd.DataFrame, searched: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or searched.empty:
            return pd.DataFrame({"query": [], "cost": []})
        with np.errstate(over="ignore"):
            costs = nearest_costs(asked[numbers].to_numpy(), searched[numbers].to_numpy(), scale)
        return pd.DataFrame({"query": asked["query"], "cost": costs + asked["differing"]})

    sizes = groups(pairs, "batches").join(groups(rows, "parts", parts), "kind")
    dealt = [F.sequence(F.lit(0), F.col(n) - 1) for n in ("parts", "batches")]
    # New names on both sides, which may come from the same table.
    kind = F.col("kind").alias("own_kind")
    asked = pairs.join(sizes, "kind").select(
        kind, F.pmod(F.xxhash64("query"), "batches").cast("int").alias("batch"), F.explode(dealt[0]).alias("part"),
        "query", "differing", *numbers)
    searched = rows.join(sizes, "kind").select(
        kind, F.explode(dealt[1]).alias("batch"), F.pmod(F.xxhash64(*numbers), "parts").cast("int").alias("part"), *numbers)
    # Groups are few bytes but much work, so they are spread by number, not by size.
    keys, spark = ["own_kind", "batch", "part"], pairs.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (asked.repartition(tasks, *keys).groupBy(*keys).cogroup(searched.repartition(tasks, *keys).groupBy(*keys))
            .applyInPandas(search, "query long, cost double").groupBy("query").agg(F.min("cost").alias("cost")))


def nearest_distance(queries: DataFrame, searched: DataFrame, categories: list[str], numbers: list[str],
                     parts: int | None = None) -> DataFrame:
    """Every row of ``queries`` with its ``nearest_distance`` to a row of ``searched``.

    It is null if ``searched`` is empty.  Equal queries each keep their row.
    ``parts`` is how many groups the searched rows of a kind are dealt to; by default it follows their number.
    There should be few category columns, as each doubles the number of wildcard keys.
    """
    rows = searched.select(_categories(categories).alias("kind"), *_numbers(searched, numbers)).distinct().checkpoint()
    ends = rows.agg(F.count("*"), *[f(F.nullif(F.col(f"x{i}"), F.lit(_NULL))) for i in range(len(numbers)) for f in (F.min, F.max)]).first()
    widths = [(high or 0.0) - (low or 0.0) for low, high in zip(ends[1::2], ends[2::2])]

    asked = queries.withColumn("query", F.monotonically_increasing_id()).checkpoint()
    near = asked.select("query", _categories(categories).alias("kind"), *_numbers(queries, numbers))
    alike = _search(near.withColumn("differing", F.lit(0)), rows, widths, parts).checkpoint()

    # Each category that differs costs 1, so only as many wildcards are tried as a nearer row could have; mostly none.
    limit = F.coalesce("cost", F.lit(float(len(categories) + len(numbers) + 1)))
    tried = (near.join(alike, "query", "left").withColumn("limit", limit).drop("cost").where("limit > 1")
             .withColumnRenamed("kind", "asked").select("*", F.inline(_with_wildcards(len(categories), "asked")))
             .where("hidden > 0 AND hidden < limit"))
    known = rows.select("kind").distinct().select("kind", F.inline(_with_wildcards(len(categories))))
    differing = _sum([(F.col("asked")[i] != F.col("kind")[i]).cast("int") for i in range(len(categories))])
    others = tried.join(known, ["hidden", "key"]).withColumn("differing", differing).where("differing = hidden")
    unlike = _search(others.select("query", "kind", "differing", *[f"x{i}" for i in range(len(numbers))]).checkpoint(), rows, widths, parts)

    best = alike.unionByName(unlike).groupBy("query").agg((F.min("cost") / (len(categories) + len(numbers))).alias("nearest_distance"))
    return asked.join(best, "query", "left").drop("query")
