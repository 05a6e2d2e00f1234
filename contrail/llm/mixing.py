"""Mixing sources to target weights with Sainte-Laguë apportionment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.hashing import seeded_hash

#: A source may be used so many times over, and no more.
MAX_PASSES = 3
#: Words in a block, the unit of apportionment.
BLOCK_WORDS = 32
#: Words of a source that one shard holds, about.
SHARD_WORDS = 500_000
WORD = r"[^\x20\x09-\x0D]+"


def apportion(votes: DataFrame, group: list[str], seats: str, key: str, weight: str) -> DataFrame:
    """Deal ``seats`` to the rows of each group by highest quotients ``weight / (2 n + 1)``.

    Every row surely wins the seats well below its fair share; only the
    quotients near the cut are listed and ranked, about three a row, however
    many seats there are.  Ties go to the smaller ``key``, null first.  Returns
    the group, the key and ``quota`` for all rows.
    """
    whole = Window.partitionBy(*group)
    total = F.sum(weight).over(whole)
    rows = F.count("*").over(whole)
    fair = F.when(total > 0, F.col(weight) * F.col(seats) / total).otherwise(F.lit(0.0))
    slack = F.when(F.col(seats) > 0, rows / (2 * F.col(seats))).otherwise(F.lit(0.0))
    bounded = votes.select(
        *group, key, weight, seats,
        F.greatest(F.floor(fair * (1 - slack) - 0.5), F.lit(0)).cast("long").alias("sure"),
        F.when(F.col(weight) > 0, F.floor(fair * (1 + slack) + 0.5) + 1).otherwise(F.lit(0)).cast("long").alias("most"),
    )
    listed = bounded.withColumn("all_sure", F.sum("sure").over(whole)).select(
        "*", F.explode(F.sequence(F.col("sure"), F.greatest("most", "sure"))).alias("n")
    )
    order = whole.orderBy(F.desc(F.col(weight) / (2 * F.col("n") + 1)), F.col(key).asc_nulls_first(), "n")
    won = (F.row_number().over(order) <= F.col(seats) - F.col("all_sure")) & (F.col("n") < F.col("most"))
    return (
        listed.withColumn("won", won.cast("long"))
        .groupBy(*group, key)
        .agg((F.first("sure") + F.sum("won")).alias("quota"))
    )


def capped_targets(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Target words per source; see ``mix_sources``.  ``sources``: source, source_size."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sources.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int") + 1).alias("weight"),
        F.sum("source_size").over(Window.partitionBy()).alias("total"),
    )
    # Sources reach their cap in the order of cap / weight.  With those before a
    # row full, `level` is what a unit of weight gets of the rest; a row whose
    # cap is below that is full too.
    cap = F.col("source_size") * MAX_PASSES
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    since = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = weighed.select(
        "*", cap.alias("cap"),
        ((F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(since)).alias("level"),
    )
    full = F.col("cap") < F.col("level") * F.col("weight")
    final = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy())
    return filled.select(
        "source", "source_size",
        F.when(full, F.col("cap")).otherwise(final * F.col("weight")).cast("double").alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes.

    Sources, in code point order with null last, get ``weights`` in turn and
    share as many words as the table has.  A source is used at most three
    times over; what it can't deliver is shared by weight among the others.

    The mix is made of equal blocks of words.  Sainte-Laguë deals all blocks
    to the sources, then each source's blocks to its shards, which gives an
    integer quota for each shard and source.  A shard takes its quota from its
    documents in a seeded order, starting again from the first when all are
    used.  So a rerun takes the same words, and only the last document of a
    quota is cut.

    Returns doc_id, size, source_size, target, taken, for every row.  Null,
    empty and blank texts have size 0 and are never taken; equal rows are
    taken one by one; an empty table gives an empty result.
    """
    sized = docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    # Read three times below; a few bytes a row, against the whole texts.
    sized = sized.checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = capped_targets(totals, weights)

    # The number of shards follows the source: a shard's documents fit a task and still hold many blocks.
    shards = totals.select("source", (F.floor(F.col("source_size") / shard_words) + 1).alias("shards"))
    sharded = _join_source(sized, F.broadcast(shards)).withColumn(
        "shard", F.pmod(seeded_hash(F.col("doc_id"), seed=seed), F.col("shards"))
    ).drop("shards")

    everything = Window.partitionBy()
    blocks = targets.select(
        "source", "target", F.lit(0).alias("corpus"),
        F.round(F.sum("target").over(everything) / block_words).cast("long").alias("seats"),
    )
    by_source = apportion(blocks, ["corpus"], "seats", "source", "target")
    held = sharded.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(
        _join_source(held, by_source.select("source", F.col("quota").alias("seats"))),
        ["source"], "seats", "shard", "shard_size",
    )
    quotas = _join_source(quotas, targets).select(
        "source", "shard", "source_size", "target", (F.col("quota") * block_words).alias("wanted")
    )

    placed = _join_source(sharded, quotas, "shard")
    group = Window.partitionBy("source", "shard")
    order = group.orderBy(seeded_hash(F.col("doc_id"), seed=seed, stream=1), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.select("*", end.alias("end"), F.sum("size").over(group).alias("shard_size")).select(
        "doc_id", "size", "source_size", "target", _taken(MAX_PASSES).alias("taken")
    )


def _taken(passes: int) -> Column:
    """Words of [end - size, end) in the first ``wanted`` words of the shard, repeated ``passes`` times."""
    start = F.col("end") - F.col("size")
    parts = [
        F.least(F.greatest(F.col("wanted") - F.col("shard_size") * i - start, F.lit(0)), F.col("size"))
        for i in range(passes)
    ]
    return sum(parts[1:], parts[0]).cast("long")


def _join_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Join on ``source``, where null is a source like any other, and the columns ``more``."""
    right = right.withColumnRenamed("source", "right_source")
    on = F.col("source").eqNullSafe(F.col("right_source"))
    for name in more:
        right = right.withColumnRenamed(name, f"right_{name}")
        on = on & (F.col(name) == F.col(f"right_{name}"))
    return left.join(right, on).drop("right_source", *[f"right_{name}" for name in more])
