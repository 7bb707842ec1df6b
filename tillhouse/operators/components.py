"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.sources.scratch import materialize


def _choose_representatives(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the node with the lowest salted hash among itself and its neighbours."""
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    hashed_nodes = (
        struct(xxhash64(lit(salt), side), col(side).alias("node")) for side in "ab"
    )
    return endpoints.groupBy("node").agg(
        F.min(least(*hashed_nodes))["node"].alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each node with its representative, dropping self-loops and duplicate edges."""
    for side in "ab":
        lookup = representatives.withColumnRenamed("node", side)
        edges = edges.join(lookup, side).drop(side).withColumnRenamed("leader", side)
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (a, b) with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration shrinks the graph
    by a constant factor, so even a long chain converges in a logarithmic number of iterations.
    No iteration collects a whole component or all of a node's neighbours in a single task.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    for salt in count():
        mappings.append(materialize(_choose_representatives(edges, salt)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    # Iterate in reverse so that the smaller mappings from later iterations are joined first.
    components = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        component_lookup = components.withColumnRenamed("node", "leader")
        components = representatives.join(component_lookup, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components
