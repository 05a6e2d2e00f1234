"""Contiguous shards of nearly equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_OVERHEAD = 8


def shard_by_bytes(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """Put every document into one of ``n_shards`` contiguous shards.

    Documents are ordered by (checksum of the text, ``doc_id``), so equal
    texts are neighbours and land in one shard unless a cut falls between
    them.  The order is range-partitioned; each partition contributes only
    its byte and row totals to the global prefix sums, and a document belongs
    to the shard that holds the middle of its byte interval.

    Returns doc_id, size (UTF-8 bytes plus 8 for the record), text_crc32,
    shard and slot (gapless row number within the shard).  A null text counts
    as an empty one; repeated rows keep a slot each; an empty table gives an
    empty result.  With fewer documents than shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    # The partition number is part of the order from here on, so it must not
    # change when a lost partition is computed again: keep the table.
    ranged = (
        sized.repartitionByRange("text_crc32", "doc_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (
        ranged.groupBy("part")
        .agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("part_bytes").over(everything).alias("total_bytes"),
        )
    )
    in_part = Window.partitionBy("part").orderBy("text_crc32", "doc_id")
    running = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = ranged.join(F.broadcast(offsets), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.floor(middle * n_shards / F.col("total_bytes")), F.lit(n_shards - 1))
        .cast("int")
        .alias("shard"),
        (F.col("rows_before") + F.row_number().over(in_part)).alias("row"),
    )
    # One row per shard.
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
