"""Approximate nearest neighbours by inner product: one small-world graph per shard.

Equal vectors are indexed once. The distinct ones are dealt to shards of bounded size, and
each shard builds a hierarchical navigable small-world graph, stored as flat arrays: per
layer its nodes and a fixed number of neighbours each. A query descends the layers of every
shard, searches the lowest with a beam, and the shards' results are merged.

An extra coordinate gives all vectors of a shard the same length. The largest inner product
is then the smallest distance, which such graphs need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINKS = 16


def _link(vectors: np.ndarray, candidates: int = 48) -> np.ndarray:
    """``(n, 2 * LINKS)`` neighbours of each vector, -1 where there are fewer.

    A near vector is linked unless it is nearer to one linked before, so links lead in
    all directions. Half of the room is for links back.
    """
    n = len(vectors)
    links, take = np.full((n, 2 * LINKS), -1, np.int32), min(candidates, n - 1)
    for first in range(0, n if take else 0, 512):
        rows = np.arange(first, min(n, first + 512))
        alike = vectors[rows] @ vectors.T
        alike[np.arange(len(rows)), rows] = -np.inf
        near = np.argpartition(-alike, take - 1, axis=1)[:, :take]
        order = np.argsort(-np.take_along_axis(alike, near, 1), axis=1)
        near = np.take_along_axis(near, order, 1)
        own, among = np.take_along_axis(alike, near, 1), vectors[near]
        among = among @ among.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, dtype=bool)
        for c in range(take):
            hidden = (np.where(chosen, among[:, c], -np.inf) > own[:, c, None]).any(1)
            chosen[:, c] = ~hidden & (chosen.sum(1) < LINKS)
        slot = np.cumsum(chosen, 1) - 1
        row, column = np.nonzero(chosen)
        links[rows[row], slot[row, column]] = near[row, column]
    source, slot = np.nonzero(links >= 0)
    target = links[source, slot]
    one_way = (links[target] != source[:, None]).all(1)
    source, slot, target = source[one_way], slot[one_way], target[one_way]
    order = np.lexsort((slot, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target) + (links >= 0).sum(1)[target]
    room = place < 2 * LINKS
    links[target[room], place[room]] = source[room]
    return links


def build_graph(vectors: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top down as ``(nodes, neighbours)``; the last has all vectors."""
    vectors = vectors.astype(np.float32)
    lengths = (vectors**2).sum(1)
    vectors = np.column_stack((vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))))
    level = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
    layers = []
    for height in range(level.max(), -1, -1):
        nodes = np.flatnonzero(level >= height).astype(np.int32)
        links = _link(vectors[nodes])
        layers.append((nodes, np.where(links >= 0, nodes[links], -1).astype(np.int32)))
    return layers


def search_graph(vectors: np.ndarray, layers: list, queries: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """``(places, scores)`` of about the ``k`` best vectors for each query, -1 where there are fewer."""
    vectors32, queries32 = vectors.astype(np.float32), queries.astype(np.float32)
    q, n = len(queries), len(vectors)
    every = np.arange(q)
    found = np.full((q, 1), layers[0][0][0], np.int64)
    for depth, (nodes, links) in enumerate(layers):
        width = min(n, beam if depth == len(layers) - 1 else 4)
        row_of = np.full(n, -1)
        row_of[nodes] = np.arange(len(nodes))
        seen = np.zeros((q, n + 1), dtype=bool)
        seen[:, n] = True
        seen[every[:, None], found] = True
        scores = np.einsum("qd,qkd->qk", queries32, vectors32[found])
        opened = found < 0
        while not opened.all():
            pick = np.where(opened, -np.inf, scores).argmax(1)
            live = ~opened.all(1)
            opened[every, pick] = True
            near = links[row_of[found[every, pick]]].astype(np.int64)
            near[(near < 0) | ~live[:, None]] = n
            fresh = ~seen[every[:, None], near]
            seen[every[:, None], near] = True
            value = np.einsum("qd,qkd->qk", queries32, vectors32[np.minimum(near, n - 1)])
            found, scores = np.concatenate((found, near), 1), np.concatenate((scores, np.where(fresh, value, -np.inf)), 1)
            opened = np.concatenate((opened, ~fresh), 1)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            found, scores, opened = (np.take_along_axis(x, best, 1) for x in (found, scores, opened))
        found = np.where(np.isfinite(scores), found, found[:, :1])
    places = np.where(np.isfinite(scores), found, -1)[:, :k]
    exact = np.einsum("qd,qkd->qk", queries.astype(float), vectors.astype(float)[places])
    return places, exact


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("key")
    vectors = np.stack(shard["vector"].to_list()).astype(np.float64)
    flat = [a.tobytes() for layer in build_graph(vectors) for a in layer]
    return pd.DataFrame({"shard": [shard["shard"].iloc[0]], "keys": [shard["key"].to_numpy().tobytes()], "vectors": [vectors.tobytes()], "layers": [flat]})


def _search(index: pd.DataFrame, queries: pd.DataFrame, k: int, beam: int) -> pd.DataFrame:
    if index.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "key": [], "score": []})
    shard = index.iloc[0]
    keys = np.frombuffer(shard["keys"], np.int64)
    vectors = np.frombuffer(shard["vectors"]).reshape(len(keys), -1)
    flat = [np.frombuffer(a, np.int32) for a in shard["layers"]]
    layers = [(nodes, links.reshape(len(nodes), -1)) for nodes, links in zip(flat[::2], flat[1::2])]
    wanted = np.stack(queries["vector"].to_list()).astype(float)
    places, scores = search_graph(vectors, layers, wanted, k, beam)
    row, column = np.nonzero(places >= 0)
    return pd.DataFrame({"query_id": queries["id"].to_numpy()[row], "key": keys[places[row, column]], "score": scores[row, column]})


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
    beam: int = 128, shard_rows: int = 8192, block_rows: int = 512,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row of ``queries``, about its ``k`` best in ``table``.

    ``score`` is the inner product in double precision; ties go to the smaller id. A row is not its own
    neighbour: same ids do not match. Vectors that are null, empty, zero, or hold a null or non-finite
    component take no part, and only vectors of a query's length are compared. Rows without id are left out,
    and rows that repeat an id with another vector count with each. Every query visits every shard, in blocks.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_col).isNotNull() & sound).select(
            F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.xxhash64(vector).alias("key"), F.size(vector).alias("size")
        )

    # Of equal vectors, no query needs more than the k + 1 smallest ids.
    copies = usable(table).withColumn("copy", F.dense_rank().over(Window.partitionBy("key").orderBy("id"))).where(F.col("copy") <= k + 1)
    distinct = copies.where("copy = 1").dropDuplicates(["key"])
    shards = max(1, -(-distinct.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    dealt = distinct.withColumn("shard", (F.pmod("key", F.lit(shards)) + F.col("size") * shards).cast("long"))
    index = dealt.groupBy("shard").applyInPandas(_build, "shard long, keys binary, vectors binary, layers array<binary>")
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (
        usable(queries)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .withColumn("each", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn("shard", (F.col("each") + F.col("size") * shards).cast("long"))
    )
    hits = index.groupBy("shard", "block").cogroup(asked.select("id", "vector", "shard", "block").groupBy("shard", "block")).applyInPandas(
        lambda left, right: _search(left, right, k + 1, beam), "query_id long, key long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        hits.join(copies.select("key", "id"), "key")
        .where("id != query_id")
        .select("query_id", "id", "score").distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
