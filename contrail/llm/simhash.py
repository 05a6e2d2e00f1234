"""Near-duplicate documents by SimHash: fingerprints of 64 bits that differ in few of them.

All fingerprints within the radius are found, not only likely ones.  Two
fingerprints that differ in at most three bits agree in at least one quarter of
their bits, so only those that share a quarter meet.  They are ordered by their
number of ones and cut into tiles; two tiles are compared, every fingerprint with
every other, unless their numbers of ones differ by more than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.batches import slices
from contrail.llm.components import connected_components

#: Words in a shingle.
WIDTH = 3
SEED = 42
#: Fingerprints are similar if they differ in at most so many bits.
RADIUS = 3
QUARTERS = 4
#: Fingerprints in a tile.
TILE = 4096
#: Fingerprints that one task compares.
TASK_ROWS = 400_000
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """SimHash of a text in UTF-8: each bit is set if more than half of the shingle hashes have it.

    Shingles count as often as they occur; ASCII case doesn't matter.  A text of
    fewer than three words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(WIDTH, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, COUNTED):
        some = words[start : start + COUNTED + width - 1]
        shingles = zip(*(some[k:] for k in range(width)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.array([fingerprint(text) for text in batch["text"].to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def groups_within(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
    """Compare every fingerprint of a tile with every one of another, or of its own tile.

    Returns for each fingerprint, those of ``right`` last, the place of one that stands for
    its group; fingerprints within the radius are in one group.
    """
    values = left if right is None else np.concatenate([left, right])
    group = np.arange(len(values))
    for begin in range(0, len(left), 256):
        rows = left[begin : begin + 256]
        others = begin if right is None else len(left)
        near = np.bitwise_count(rows[:, None] ^ values[None, others:]) <= RADIUS
        for row in np.flatnonzero(near.any(axis=1)):
            joined = np.append(group[others:][near[row]], group[begin + row])
            if (joined != joined[0]).any():
                renamed = np.arange(len(values))
                renamed[joined] = joined.min()
                group = renamed[group]
    return group


def _compare_tiles(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between fingerprints of some pairs of tiles, as few as keep similar ones connected."""
    rows = rows.sort_values(["shared", "low", "high", "tile", "id"])
    keys = rows[["shared", "low", "high"]].to_numpy()
    ids, tiles = rows["id"].to_numpy(), rows["tile"].to_numpy()
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    begins = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    ends = np.append(begins[1:], len(rows))
    several = ends - begins > 1
    links = [np.empty((0, 2), np.int64)]
    for begin, end in zip(begins[several], ends[several]):
        own = prints[begin:end]
        if keys[begin, 1] == keys[begin, 2]:
            group = groups_within(own)
        else:
            first = int(np.searchsorted(tiles[begin:end], keys[begin, 2]))
            group = groups_within(own[:first], own[first:])
        linked = np.flatnonzero(group != np.arange(end - begin))
        links.append(np.column_stack([ids[begin + linked], ids[begin + group[linked]]]))
    return pd.DataFrame(np.concatenate(links), columns=["a", "b"])


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of similar fingerprints; ``prints`` has id and fingerprint, each once.

    Every two fingerprints within the radius are connected by links, directly or through others.
    """
    quarters = [
        F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) + F.lit(i << 16) for i in range(QUARTERS)
    ]
    members = prints.select("id", "fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(F.array(*quarters)).alias("shared"))

    # Of those that share a quarter, how many come before each number of ones, and before and after its reach.
    ordered = Window.partitionBy("shared").orderBy("ones")
    start = Window.unboundedPreceding

    def up_to(ones: int) -> F.Column:
        return F.coalesce(F.sum("n").over(ordered.rangeBetween(start, ones)), F.lit(0))

    counts = members.groupBy("shared", "ones").agg(F.count("*").alias("n"))
    cells = counts.select(
        "shared", "ones", "n", up_to(-1).alias("before"),
        F.floor(up_to(-RADIUS - 1) / TILE).alias("first_tile"),
        F.floor((up_to(RADIUS) - 1) / TILE).alias("last_tile"),
    ).checkpoint()
    compared = cells.agg(F.sum(F.col("n") * (F.col("last_tile") - F.col("first_tile") + 1))).first()[0] or 0
    tasks = compared // TASK_ROWS + 1

    place = F.col("before") + F.pmod(F.xxhash64("fingerprint"), F.col("n"))
    return (
        members.join(cells, ["shared", "ones"])
        .withColumn("tile", F.floor(place / TILE))
        .withColumn("other", F.explode(F.sequence("first_tile", "last_tile")))
        .select("id", "fingerprint", "shared", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
        .groupBy(F.pmod(F.xxhash64("shared", "low", "high"), F.lit(tasks)))
        .applyInPandas(_compare_tiles, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint and component_id for every row of doc_id and text.

    component_id is the smallest doc_id that links between similar fingerprints reach.
    Null, empty and blank texts have fingerprint 0 and link like any other;
    texts of any length are read whole.  Repeated rows each get a row; rows without an id take the component
    of the others with their fingerprint, or none.  An empty table gives none.
    """
    printed = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint")
        .checkpoint()
    )
    # Equal fingerprints are compared as one.
    firsts = printed.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected_components(similar_fingerprints(firsts))
    named = firsts.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return printed.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
