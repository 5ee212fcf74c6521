"""Join-based graph algorithms. Each undirected edge is a single ``(a, b)`` row with ``a < b``.

Every pass is materialized to shared storage, which truncates the query plan and lets a job survive
executor loss. The data may be skewed: one tree, component or hub can hold much of the graph.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from wordtide.operators.graph_shortcuts import attach_locally, climb_range
from wordtide.operators.skew import (
    explode_salts,
    lookup_join,
    assign_salt,
    build_salt_count_expr,
)
from wordtide.sources.scratch import materialize

_ITERATIONS_PER_PASS = 5


def edge_columns(left_col: str, right_col: str) -> list[Column]:
    """Return the canonically ordered edge columns ``a`` and ``b`` for two node columns."""
    return [
        least(left_col, right_col).alias("a"),
        greatest(left_col, right_col).alias("b"),
    ]


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two ``(node, neighbour)`` rows, keeping other columns."""
    directions = array(
        struct(col("a").alias("node"), col("b").alias("neighbour")),
        struct(col("b").alias("node"), col("a").alias("neighbour")),
    )
    return edges.select(inline(directions), *edges.drop("a", "b").columns)


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` rows to ``(node, root, depth)``. Requires ``parent < node``.

    Nodes are first range-partitioned and resolved locally, which handles nearly all nodes whose
    parents have nearby IDs. The rest are resolved by pointer jumping, which doubles the number of
    ranges crossed with every pass. Each pass processes only the unresolved nodes and the
    ancestors they point to.
    """
    node_type = parents.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, depth long, arrived boolean"
    partitioned = parents.repartitionByRange("node").sortWithinPartitions("node")
    pointers = materialize(partitioned.mapInArrow(climb_range, schema))
    resolved_dfs = [pointers.filter("arrived")]
    while not (unresolved := pointers.filter("NOT arrived")).isEmpty():
        targets = unresolved.select(col("root").alias("node")).distinct()
        resolved_targets = pointers.filter("arrived").join(targets, "node", "left_semi")
        advanced = _jump_pointers(unresolved, pointers).withColumn("moved", lit(True))
        checkpoint = materialize(
            advanced.unionByName(resolved_targets, allowMissingColumns=True)
        )
        resolved_dfs.append(checkpoint.filter("moved AND arrived").drop("moved"))
        pointers = checkpoint.drop("moved")
    return reduce(DataFrame.union, resolved_dfs).drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node in its connected component.

    Each pass attaches every node to the smallest connected node found in any partition, then
    contracts each resulting tree into its root. Every two passes at least halve the number of nodes
    that still have edges.
    """
    edges = materialize(edges)
    node_type = edges.schema["a"].dataType.simpleString()
    forests = []
    while not forests or not edges.isEmpty():
        candidates = edges.mapInArrow(
            attach_locally, f"node {node_type}, parent {node_type}"
        )
        min_parents = candidates.groupBy("node").agg(F.min("parent").alias("parent"))
        forests.append(find_roots(min_parents).drop("depth"))
        edges = materialize(_contract_edges(edges, forests[-1]))
    members = forests[0]
    if len(forests) > 1:
        parents = reduce(DataFrame.union, forests).withColumnRenamed("root", "parent")
        members = find_roots(parents).drop("depth")
    roots = members.select(col("root").alias("node"), "root").distinct()
    return members.union(roots).withColumnRenamed("root", "component")


def page_rank(
    undirected_edges: DataFrame, n_iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank weighted by edge ``strength``, returning ``(node, n_neighbours, score)``.

    Scores start at 1 and always sum to the number of nodes. Edges are shuffled once per pass, with
    hubs salted across tasks. Contributions to a hub are partially aggregated before the shuffle.
    """
    # Filter nulls explicitly: inferred null checks differ per iteration and prevent shuffle reuse.
    edges = to_directed_edges(materialize(undirected_edges)).filter(
        "node IS NOT NULL AND neighbour IS NOT NULL"
    )
    n_salts = build_salt_count_expr(edges, ["node"])
    salted_edges = edges.withColumn("salt", assign_salt(n_salts, "neighbour"))
    degree_aggs = [
        count("*").alias("n_neighbours"),
        F.sum("strength").alias("node_strength"),
    ]
    rate_cols = [
        explode_salts(n_salts).alias("salt"),
        expr("score / node_strength AS rate"),
    ]
    new_score = (expr("sum(rate * strength)") * damping + (1 - damping)).alias("score")
    scores = edges.groupBy("node").agg(*degree_aggs, lit(1.0).alias("score"))
    for iteration in range(n_iterations):
        if iteration and iteration % _ITERATIONS_PER_PASS == 0:
            scores = materialize(scores)
        # Use a shuffle hash join to avoid sorting the edges in every iteration.
        rates = scores.select("node", *rate_cols).hint("shuffle_hash")
        contributions = salted_edges.join(rates, ["node", "salt"]).groupBy("neighbour")
        scores = contributions.agg(*degree_aggs, new_score).withColumnRenamed(
            "neighbour", "node"
        )
    return scores.drop("node_strength")


def _jump_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    next_hops = pointers.toDF("root", "next_root", "next_depth", "next_arrived")
    return lookup_join(
        nodes, next_hops, ["root"], spread_by="node", how="left"
    ).selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_arrived, true) AS arrived",
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for key, other_key in [("a", "b"), ("b", "a")]:
        joined = lookup_join(
            edges, roots.toDF(key, "root"), [key], spread_by=other_key, how="left"
        )
        edges = joined.withColumn(key, coalesce("root", key)).drop("root")
    return edges.filter("a <> b").select(*edge_columns("a", "b")).distinct()
