"""Approximate nearest neighbours with one navigable small-world graph per shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, about; a graph with its vectors takes a few megabytes.
SHARD_VECTORS = 8192
#: Queries that visit a shard together.
QUERY_BLOCK = 4096
#: Neighbours of a vector on the upper layers; the lowest has twice as many.
LINKS = 16
#: Candidates kept while a vector is inserted, and while one is searched for.
BUILD_WIDTH = 48
SEARCH_WIDTH = 128
#: Vectors whose links a search follows at once.
STEP = 8

INDEX_SCHEMA = "shard bigint, ids binary, vectors binary, layers array<binary>, entry int"


class SmallWorld:
    """A hierarchical navigable small-world graph, its layers flat arrays of neighbour numbers.

    ``layers[l][i]`` lists the neighbours of vector i on layer l, filled up with -1.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, entry: int = 0):
        self.vectors, self.layers, self.entry = vectors, layers or [], entry

    def distances(self, query: np.ndarray, to: np.ndarray) -> np.ndarray:
        gap = self.vectors[to] - query
        return np.einsum("ij,ij->i", gap, gap)

    def search_layer(self, query: np.ndarray, start: np.ndarray, width: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors that a walk from ``start`` meets, nearest first, and their distances.

        Each step follows the links of the nearest few vectors not yet left.
        """
        links = self.layers[layer]
        seen = np.zeros(len(self.vectors) + 1, bool)
        seen[-1] = seen[start] = True  # -1 fills up the rows of links
        ids, distances, ahead = start, self.distances(query, start), np.ones(len(start), bool)
        while len(at := np.flatnonzero(ahead)[:STEP]):
            ahead[at] = False
            near = links[ids[at]].ravel()
            near = np.unique(near[~seen[near]])
            if len(near):
                seen[near] = True
                distances = np.concatenate((distances, self.distances(query, near)))
                order = distances.argsort(kind="stable")[:width]
                distances = distances[order]
                ids = np.concatenate((ids, near))[order]
                ahead = np.concatenate((ahead, np.ones(len(near), bool)))[order]
        return ids, distances

    def spread(self, ids: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the vectors, sorted by distance, that are nearer to the centre than to each other."""
        if len(ids) <= most:
            return ids
        own = self.vectors[ids]
        squares = np.einsum("ij,ij->i", own, own)
        covers = squares[:, None] + squares - 2 * own @ own.T < distances
        free, kept = np.ones(len(ids), bool), np.zeros(len(ids), bool)
        for _ in range(most):
            n = free.argmax()
            if not free[n]:
                break
            kept[n] = True
            free &= ~covers[n]
            free[n] = False
        kept[np.flatnonzero(~kept)[: most - kept.sum()]] = True
        return ids[kept]

    def build(self, seed: int) -> SmallWorld:
        n = len(self.vectors)
        draws = np.random.default_rng(seed).random(n)
        levels = (-np.log(np.maximum(draws, 1e-12)) / np.log(LINKS)).astype(int)
        self.layers = [
            np.full((n, LINKS * (1 if layer else 2)), -1, np.int32) for layer in range(int(levels.max(initial=0)) + 1)
        ]
        top = int(levels[0]) if n else 0
        for new in range(1, n):
            query, level = self.vectors[new], int(levels[new])
            start = np.array([self.entry])
            for layer in range(top, level, -1):
                start, _ = self.search_layer(query, start, 1, layer)
            for layer in range(min(top, level), -1, -1):
                start, distances = self.search_layer(query, start, BUILD_WIDTH, layer)
                links = self.layers[layer]
                chosen = self.spread(start, distances, LINKS)
                links[new, : len(chosen)] = chosen
                for other in chosen:
                    self.link_back(links[other], other, new)
            if level > top:
                top, self.entry = level, new
        return self

    def link_back(self, row: np.ndarray, at: int, new: int) -> None:
        if row[-1] < 0:
            row[(row < 0).argmax()] = new
            return
        candidates = np.append(row, new)
        distances = self.distances(self.vectors[at], candidates)
        order = distances.argsort(kind="stable")
        # Fill three quarters, so that the next links fit without another choice.
        chosen = self.spread(candidates[order], distances[order], len(row) * 3 // 4)
        row[:] = -1
        row[: len(chosen)] = chosen

    def search(self, query: np.ndarray, k: int) -> np.ndarray:
        start = np.array([self.entry])
        for layer in range(len(self.layers) - 1, 0, -1):
            start, _ = self.search_layer(query, start, 1, layer)
        return self.search_layer(query, start, max(SEARCH_WIDTH, k), 0)[0][:k]


def build_index(vectors: DataFrame, seed: int = 5, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A graph per shard as one row of flat arrays.  ``vectors``: vec_id, embedding, no equal embeddings."""
    n_shards = vectors.count() // shard_vectors + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        data = np.array(rows["embedding"].tolist(), np.float32)
        graph = SmallWorld(data).build(seed)
        return pd.DataFrame({
            "shard": [rows["shard"].iloc[0]], "ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "vectors": [data.tobytes()],
            "layers": [[layer.tobytes() for layer in graph.layers]], "entry": [graph.entry],
        })

    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    # Built once; every block of queries reads it.
    return sharded.groupBy("shard").applyInPandas(build, INDEX_SCHEMA).checkpoint()


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, near_id, score: the ``k`` nearest vectors that each shard finds for every query."""
    n_blocks = queries.count() // QUERY_BLOCK + 1

    def search(shards: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for shard in shards.itertuples() if len(block) else ():
            ids = np.frombuffer(shard.ids, "<i8")
            data = np.frombuffer(shard.vectors, np.float32).reshape(len(ids), -1)
            graph = SmallWorld(data, [np.frombuffer(x, np.int32).reshape(len(ids), -1) for x in shard.layers], shard.entry)
            for query_id, vector in zip(block["vec_id"], block["embedding"]):
                near = graph.search(np.asarray(vector, np.float32), k)
                gap = data[near].astype(np.float64) - np.asarray(vector, np.float64)
                found += zip([query_id] * len(near), ids[near].tolist(), np.sqrt((gap * gap).sum(axis=1)).tolist())
        return pd.DataFrame(found, columns=["query_id", "near_id", "score"])

    shards = [row.shard for row in index.select("shard").collect()]
    visits = (
        queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
        .withColumn("shard", F.explode(F.array(*map(F.lit, shards)).cast("array<bigint>")))
    )
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    return held.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block")).applyInPandas(
        search, "query_id bigint, near_id bigint, score double"
    )


def nearest_neighbours(embeddings: DataFrame, query_every: int, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for each vector whose id is divisible by ``query_every``.

    Equal vectors are indexed once, and the k + 1 smallest ids of each stand
    for them in results, so a vector that a third of the rows share neither
    crowds a graph nor hides other neighbours.  Shards have a fixed size, each
    query visits all of them, and their results are merged.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance;
    ties go to the smaller id.  Vectors that are null or zero, hold a null or
    non-finite component, or have another length than most, take no part.  With
    fewer candidates than ``k`` all are returned.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    fit = embeddings.select("vec_id", "embedding").where((norm > 0) & (norm < float("inf")))
    lengths = fit.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    fit = fit.where(F.size("embedding") == (lengths.length if lengths else 0))

    # The rank filter is applied in each task before the shuffle, too.
    by_vector = Window.partitionBy("embedding")
    ranked = fit.withColumn("n", F.row_number().over(by_vector.orderBy("vec_id"))).where(F.col("n") <= k + 1)
    members = ranked.withColumn("near_id", F.min("vec_id").over(by_vector)).checkpoint()
    index = build_index(members.where(F.col("n") == 1).select("vec_id", "embedding"))

    queries = fit.where(F.col("vec_id") % query_every == 0)
    found = search_index(index, queries, k + 1).join(members.select("near_id", "vec_id"), "near_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
