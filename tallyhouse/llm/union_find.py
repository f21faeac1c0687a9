"""Union-find over an edge table, implemented with iterative joins.

Every node points to smaller nodes. In each iteration, a node keeps its smallest pointer and
advances it one hop (path halving), and each of its other pointers becomes an edge between the two
parents (union). Even a long chain is fully compressed in roughly O(log n) iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of the same sortable type. Direction, duplicates, self-loops and edges
    with a null endpoint are ignored. Each iteration is materialized, so losing an executor costs at
    most one. A high-degree node's edges are never collected together: they are only joined to its
    single parent, in a skewed join that Spark can split.
    """
    pointers = _materialize_pointers(
        edges.toDF("one", "other"), col("one"), col("other")
    )
    while not _is_fully_compressed(pointers):
        pointers = _halve_and_unite(pointers)
    return pointers.withColumnRenamed("target", "root")


def _is_fully_compressed(pointers: DataFrame) -> bool:
    """Return whether every node with an outgoing pointer has exactly one, and none incoming."""
    endpoints = pointers.select(
        posexplode(array("node", "target")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return degrees.filter("side = 0 AND uses > 1").isEmpty()


def _halve_and_unite(pointers: DataFrame) -> DataFrame:
    parents = pointers.groupBy("node").agg(F.min("target").alias("parent"))
    joined = null_safe_join(pointers, parents, ["node"])
    joined = null_safe_join(
        joined, parents.toDF("target", "beyond"), ["target"], "left"
    )
    points_to_parent = col("target") == col("parent")
    src = when(points_to_parent, col("node")).otherwise(col("parent"))
    return _materialize_pointers(joined, src, coalesce("beyond", "target"))


def _materialize_pointers(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("target")]
    return materialize(
        edges.filter(src != dst).select(*endpoints).distinct(), "pointers"
    )
