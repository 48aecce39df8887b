"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import StageFolder
from ledgerlens.operators.skew import join_group_stats


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _towards_minimum(tables: StageFolder, name: str, edges: DataFrame) -> DataFrame:
    """Each ``a`` with its neighbours in ``b`` and ``low``, the least of them all.

    The middle of a large component has very many neighbours, which are dealt to several tasks.
    """
    low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n"))
    # The join reads the list several times; written, it leaves each plan small for the driver.
    return join_group_stats(edges, tables.write(name, low), ["a"], "n", ["b"]).drop("n")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the component's least node.

    Alternates two steps until nothing changes. First every node's larger
    neighbours are linked to its least neighbour, then its smaller ones. Both
    keep the components, and the edges end as stars around the least nodes
    after a number of passes that grows with the logarithm of the nodes. Only
    a count and a checksum reach the driver.
    """
    tables = StageFolder(edges.sparkSession, "components")
    edges = tables.write("0", edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _signature(edges)
    for number in count(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_minimum(tables, "low-of-all", both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = tables.write("larger", larger.distinct())
        smaller = (
            _towards_minimum(tables, "low-of-larger", larger)
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        edges = tables.write(str(number), smaller)
        tables.drop(str(number - 1), "low-of-all", "larger", "low-of-larger")
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
