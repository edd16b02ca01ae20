"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (two columns of comparable values).

    ``root`` is the smallest node reachable, itself included. Links may repeat,
    come in either direction or join a node to itself; those with a null are
    ignored. Each step rewrites the links so that nodes point to smaller ones
    and writes them to the shared folder. It ends after about log(nodes) steps,
    when every node points to its root. Links never reach the driver.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).dropna()
    edges = stored(edges.distinct(), "links")
    mark = None
    while (now := _fingerprint(edges)) != mark:
        mark = now
        edges = _small_star(_large_star(edges))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct()
    ).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node to its smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "star")
    moved = both.join(least, "a").where(F.col("b") > F.col("a")).select("b", "least")
    return stored(moved.toDF("a", "b").where("a <> b").distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours to the smallest of them."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "star")
    moved = edges.join(least, "a").select("b", "least").union(least.select("a", "least"))
    return stored(moved.toDF("a", "b").where("a <> b").distinct(), "links")
