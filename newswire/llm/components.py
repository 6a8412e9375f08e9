"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Per vertex ``v``, its smallest neighbour ``low``."""
    return edges.groupBy("v").agg(F.min("u").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex around it."""
    both = edges.union(edges.select("u", "v"))
    low = _to_smallest(both).select("v", F.least("v", "low").alias("low"))
    return both.where("u > v").join(low, "v").select(F.col("u").alias("v"), F.col("low").alias("u"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    low = _to_smallest(edges)
    others = edges.join(low, "v").where("u > low").select(F.col("u").alias("v"), F.col("low").alias("u"))
    return low.select("v", F.col("low").alias("u")).union(others)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` for every linked vertex; a component is named by its smallest id.

    Alternates large-star and small-star steps until every vertex points straight
    at the smallest of its component. Each step is a grouped minimum and a join,
    and each round is written out, so no component is ever gathered in one place.
    Links with a null end, or from a vertex to itself, count as none.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).where(F.col(a) != F.col(b)).distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == seen:
            stars = edges.select(F.col("v").alias("id"), F.col("u").alias("component"))
            return stars.union(edges.select(F.col("u"), F.col("u"))).distinct()
        seen = state
        edges = stored(_small_star(_large_star(edges)).distinct(), "stars")
