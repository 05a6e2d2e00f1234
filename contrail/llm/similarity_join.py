"""Exact Jaccard similarity join of documents on five-word shingles.

Jaccard distance is a metric, so documents can be joined by their distances to
a few pivots: two documents within a radius of each other are also within it in
their distances to any third.  The join works in two steps.

1. Documents that may be similar come together.  In shingle space most documents
   are at distance 1 from all others, where pivots tell nothing; so a document
   only joins others with which it shares a signature of four minimum hashes
   out of 64 such.  Two documents with a similarity of 0.75 share none with a
   chance of 3e-11.
2. Each neighbourhood is joined exactly.  Pivots divide it into Voronoi regions;
   documents near a border, by the triangle inequality, also join the regions
   beyond; regions are divided again until they are small or stop shrinking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.batches import slices
from contrail.llm.components import connected_components
from contrail.llm.shingles import mix, shingle_set

#: Similar documents share 75 of 100 shingles of their union.
SHARED, OF = 75, 100
RADIUS = 1 - SHARED / OF
SIGNATURES = 64
HASHES_EACH = 4
#: Shingles of documents that one task joins; larger neighbourhoods are joined in pairs of parts.
PART_SHINGLES = 500_000
PIVOTS = 8
#: Regions of so many documents are compared directly.
SMALL_REGION = 256

_MULTIPLIERS = np.random.default_rng(3).integers(0, 1 << 63, SIGNATURES * HASHES_EACH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """64 signatures; each combines the minima of four random orders of the shingles."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i : i + 512, None] * _MULTIPLIERS).min(axis=0), out=least)
    h = np.arange(SIGNATURES, dtype=np.uint64)
    for column in least.reshape(SIGNATURES, HASHES_EACH).T:
        h = mix(h + column)
    return h


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, digests, signed = [], [], []
        for text in batch["text"].to_pylist():
            shingles = shingle_set(text)
            counts.append(len(shingles))
            digests.append((shingles.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(shingles)).tobytes()))
            signed.append(signatures(shingles).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(signed, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "signatures"],
        )


class Region:
    """Documents as shingle sets, end to end, for exact joins in memory."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        _, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.root = np.arange(len(sets))

    def of(self, doc: int) -> np.ndarray:
        return self.shingles[self.begins[doc] : self.begins[doc] + self.sizes[doc]]

    def distances(self, pivot: int, docs: np.ndarray, flat: np.ndarray) -> np.ndarray:
        """Jaccard distance of ``pivot`` from ``docs``; ``flat`` has their shingles, end to end."""
        member = np.zeros(self.shingles.max() + 1, bool)
        member[self.of(pivot)] = True
        sizes = self.sizes[docs]
        common = np.add.reduceat(member[flat], np.cumsum(sizes) - sizes, dtype=np.int64)
        return 1 - common / (sizes + self.sizes[pivot] - common)

    def find(self, doc: int) -> int:
        while self.root[doc] != doc:
            self.root[doc] = self.root[self.root[doc]]
            doc = self.root[doc]
        return doc

    def link(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.root[max(a, b)] = min(a, b)

    def join(self, docs: np.ndarray) -> None:
        """Link all similar pairs of ``docs``."""
        if len(docs) <= SMALL_REGION:
            return self.compare(docs)
        flat = np.concatenate([self.of(d) for d in docs])
        # Each next pivot is the document farthest from those before.
        pivot, far = int(docs[0]), []
        for _ in range(PIVOTS):
            far.append(self.distances(pivot, docs, flat))
            pivot = int(docs[np.min(far, axis=0).argmax()])
        far = np.array(far)
        # If x is nearest to pivot p and y within the radius of x, then
        # d(y, p) <= d(x, p) + r <= d(x, q) + r <= d(y, q) + 2 r for y's nearest pivot q.
        regions = [docs[row <= far.min(axis=0) + 2 * RADIUS + 1e-9] for row in far]
        if max(map(len, regions)) > 0.7 * len(docs):
            return self.compare(docs)
        for region in regions:
            self.join(region)

    def compare(self, docs: np.ndarray) -> None:
        """Count common shingles through an inverted index, one document against all before it."""
        sizes = self.sizes[docs]
        flat = np.concatenate([self.of(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), sizes)
        order = np.argsort(flat, kind="stable")
        holders, ordered = owner[order], flat[order]
        first = np.searchsorted(ordered, flat)
        # Where each shingle of each document stands among its holders, which are in document order.
        place = np.empty(len(flat), np.int64)
        place[order] = np.arange(len(flat))
        earlier = place - first
        ends = np.cumsum(sizes)
        for doc in range(1, len(docs)):
            own = slice(ends[doc] - sizes[doc], ends[doc])
            n = earlier[own]
            total = int(n.sum())
            if not total:
                continue
            at = np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(total)
            common = np.bincount(holders[at], minlength=doc)
            union = sizes[:doc] + sizes[doc] - common
            for other in np.flatnonzero(OF * common >= SHARED * union):
                self.link(docs[other], docs[doc])


def _join_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Links a > b between similar documents of each region, as few as keep them connected."""
    links = []
    for _, own in rows.groupby("region", sort=False):
        if len(own) > 1:
            ids = own["doc_id"].to_numpy()
            region = Region([np.frombuffer(s, np.uint64) for s in own["shingles"]])
            region.join(np.arange(len(ids)))
            links += [(ids[d], ids[region.find(d)]) for d in range(len(ids)) if region.root[d] != d]
    return pd.DataFrame(links, columns=["a", "b"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingle_set(text).tobytes() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["region"], pa.array(sets, pa.binary())],
                                         ["doc_id", "region", "shingles"])


def similarity_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of doc_id and text.

    Documents link if they share at least 75 of 100 shingles of their union;
    component_id is the smallest doc_id that links reach.  Documents with equal
    shingle sets are joined as one.  Null, empty and blank texts have no shingles
    and stay alone.  Ids must not be null or repeat; an empty table gives none.
    """
    # Read three times below: once for equal sets, for signatures and for the result.
    described = docs.select("doc_id", "text").mapInArrow(
        _summaries, "doc_id bigint, n_shingles bigint, digest binary, signatures array<bigint>"
    ).checkpoint()
    classes = described.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id"))

    # Documents with a common signature, linked to the first of them.
    firsts = described.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    signed = firsts.select("doc_id", F.explode("signatures").alias("signature"))
    hubs = signed.groupBy("signature").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    met = signed.join(hubs.select("signature", "hub"), "signature").where("doc_id > hub")
    regions = connected_components(met.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    regions = regions.join(described.select(F.col("doc_id").alias("node"), "n_shingles"), "node").checkpoint()

    # A large region is cut into parts, and every pair of parts is joined in a task of its own.
    sizes = regions.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    total = sizes.agg(F.sum("parts")).first()[0] or 1
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    placed = regions.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("region"), part.alias("part"), "parts"
    )
    members = (
        docs.select("doc_id", "text").join(placed.select("doc_id", "region"), "doc_id")
        .mapInArrow(_shingle_rows, "doc_id bigint, region bigint, shingles binary")
    )
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tasks = placed.select("doc_id", "part", "parts", others.alias("other")).select(
        "doc_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "parts"
    )
    small = F.pmod(F.xxhash64("region"), F.lit(total))
    links = (
        members.join(tasks, "doc_id")
        .withColumn("task", F.when(F.col("parts") == 1, small).otherwise(F.xxhash64("region", "low", "high")))
        .groupBy("task", "low", "high")
        .applyInPandas(_join_groups, "a bigint, b bigint")
    )
    found = connected_components(links)
    joined = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        "digest", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    return described.join(joined, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
