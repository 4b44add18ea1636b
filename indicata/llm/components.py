"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.durable import durable


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) -> (node, component) for every node with a link to another;
    ``component`` is the smallest node reachable.

    Alternating star contraction: first every node's larger neighbours are linked to its
    smallest one, then its smaller neighbours are.  Each step only takes minima, so a
    node with very many links costs no more than its rows, and a few rounds suffice
    whatever the shape.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = durable(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct())
    state = None
    while state != (state := _signature(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        outward = (both.where("b > a").join(smallest, "a")
                   .select(F.col("b").alias("a"), F.col("to").alias("b")).distinct())
        smallest = outward.groupBy("a").agg(F.min("b").alias("to"))
        inward = outward.join(smallest, "a").where("b <> to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = durable(inward.unionByName(smallest.withColumnRenamed("to", "b")).distinct())
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
