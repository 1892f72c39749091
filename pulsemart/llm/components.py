"""Connected components by iterative contraction (Bögeholz, Brand and Todor, 2020), using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.frames import salted_join, staged
from pulsemart.operators.skew import MAX_BROADCAST_ROWS

# Reusing a node ordering for a few steps collapses stars and cliques; changing it shortens chains by a constant factor.
_STEPS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for the undirected ``edges`` (a, b: bigint, not null).

    Each component is labelled with one of its nodes. Nodes that have only self-loops are omitted.
    Every step merges each node into its minimum-ranked neighbour and materializes the remaining edges, so the
    step count is logarithmic in the size of the largest component and losing an executor recomputes only one step.
    A step's merges are broadcast once its edge count shows they are small enough; until then a salted join is used.
    """
    steps: list[tuple[DataFrame, bool]] = []
    edges = staged(_normalize_edges(edges), "links")
    while n_edges := edges.count():
        merges = staged(
            _min_neighbours(edges, len(steps) // _STEPS_PER_ORDERING), "merges"
        )
        can_broadcast = 2 * n_edges <= MAX_BROADCAST_ROWS
        edges = staged(
            _normalize_edges(_contract_edges(edges, merges, can_broadcast)), "links"
        )
        steps.append((merges.select("node", "component"), can_broadcast))
    if not steps:
        return edges.toDF("node", "component")
    labels, can_broadcast = steps.pop()
    for prev_merges, prev_can_broadcast in reversed(steps):
        labels = staged(
            relabel_components(prev_merges, labels, can_broadcast), "components"
        )
        can_broadcast = prev_can_broadcast
    return labels


def relabel_components(
    members: DataFrame, merges: DataFrame, can_broadcast: bool = False
) -> DataFrame:
    """Replace each ``component`` in ``members`` with its label from ``merges`` (node, component), if it has one.

    Set ``can_broadcast`` when a row count has shown that ``merges`` is small enough to broadcast.
    """
    labels = merges.toDF("component", "merged")
    if can_broadcast:
        joined = members.join(F.broadcast(labels), "component", "left")
    else:
        joined = salted_join(members, labels, ["component"], "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        *members.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_column: str) -> Column:
        return F.xxhash64(node_column, F.lit(seed)) if seed else F.col(node_column)

    min_endpoint = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first", rank("first")).alias("component"), F.count("*").alias("count")
    )


def _contract_edges(
    edges: DataFrame, merges: DataFrame, can_broadcast: bool
) -> DataFrame:
    for endpoint in ("a", "b"):
        keyed_edges = edges.withColumnRenamed(endpoint, "node")
        labels = merges.drop("count")
        if can_broadcast:
            joined = keyed_edges.join(F.broadcast(labels), "node")
        else:
            joined = salted_join(keyed_edges, labels, ["node"], sizes=merges)
        edges = joined.drop("node").withColumnRenamed("component", endpoint)
    return edges
