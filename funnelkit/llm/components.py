"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long), where the
    component is named by its smallest node.

    Each round lets every node hand its larger neighbours, then its smaller ones,
    to the smallest neighbour, until each component is a star around its smallest
    node. That takes a number of rounds in the order of the logarithm of the
    component's diameter. A hub is reduced by partial minima before a shuffle, and
    its rows may be split over many join tasks. A null end drops the link."""
    edges = stored(_pairs(links.select("a", "b")), "links")
    state = _state(edges)
    while state[0]:
        edges = stored(_to_smaller(_to_larger(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _pairs(edges: DataFrame) -> DataFrame:
    """Each link once, its larger end first."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    return _pairs(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _pairs(moved.unionByName(least.toDF("a", "b")))


def _state(edges: DataFrame) -> tuple:
    """The number of links and a sum over their hashes, which change with them."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
