"""Graph algorithms over DataFrames of edges with the columns `source` and `target`.

Each iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playstats.functions.numbers import truncating_div
from playstats.operators.codes import DictionaryEncoder
from playstats.operators.relational import join_null_safe, repartition_for_output
from playstats.scratch import IterationState, cached, materialize


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    both_directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    return edges.select(
        inline(both_directions), *edges.drop("source", "target").columns
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, with `weight` summed over the two directions."""
    return (
        add_reverse_edges(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated `node` to a `component`, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the
    node with the smallest hash among itself and its neighbours. This shrinks any graph by a constant
    factor, so even a long chain takes O(log n) iterations, each smaller than the last.
    """
    contractions, state = [], IterationState()
    for iteration in count():
        edges = state.advance(
            add_reverse_edges(edges.filter("source != target")).distinct()
        )
        if edges.isEmpty():
            break
        source_priority, target_priority = (
            struct(
                xxhash64(lit(iteration), endpoint).alias("priority"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
        leaders = edges.groupBy(col("source").alias("node")).agg(
            F.min(least(source_priority, target_priority))["node"].alias("leader")
        )
        contractions.append(materialize(leaders))
        for endpoint in ("source", "target"):
            relabelled = edges.join(
                contractions[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("leader", endpoint)

    components = edges.select(
        col("source").alias("node"), col("target").alias("component")
    )
    for contraction in reversed(contractions):
        joined = contraction.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialize(components)


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_slice: int = 10_000,
) -> DataFrame:
    """Compute the PageRank `score` and total `incoming` weight of each `node`. Edges must have a `weight`.

    A node distributes its score in proportion to its outgoing edge weights, or evenly to all nodes if it
    has no outgoing edges, so the scores always sum to 1. The edges are shuffled once; after that only
    scores are shuffled. Nodes with more than `edges_per_slice` edges are salted across tasks to limit skew.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.select(
            stack(lit(2), "source", "weight", lit(None), "target", lit(None), "weight")
        )
        .toDF("node", "outgoing", "incoming")
        .groupBy("node")
        .agg(
            F.sum("outgoing").alias("outgoing"),
            zeroifnull(F.sum("incoming")).alias("incoming"),
            (truncating_div(F.count("outgoing"), edges_per_slice) + 1).alias("slices"),
        )
    )
    normalized_edges = edges.join(nodes, col("source") == col("node")).select(
        "node",
        pmod(F.hash("target"), "slices").alias("slice"),
        "target",
        expr("weight / outgoing").alias("share"),
    )
    # Zero-weight self-loops keep every node, and its slice count, in each iteration's output.
    self_loops = nodes.selectExpr(
        "node", "0 as slice", "node as target", "0d as share", "slices"
    )
    transitions = materialize(
        normalized_edges.unionByName(self_loops, allowMissingColumns=True)
    )

    num_nodes = max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    state = IterationState()
    with cached(
        repartition_for_output(
            transitions, ["node", "slice"], transitions.count()
        ).sortWithinPartitions("node", "slice")
    ) as transitions:
        for _ in range(iterations):
            salted_scores = scores.selectExpr(
                "node", "explode(sequence(0, slices - 1)) as slice", "score"
            )
            contributions = state.advance(
                transitions.join(salted_scores, ["node", "slice"])
                .groupBy(col("target").alias("node"))
                .agg(
                    F.sum(col("share") * col("score")).alias("received"),
                    F.max("slices").alias("slices"),
                )
            )
            propagated_mass = contributions.agg(zeroifnull(F.sum("received"))).first()[
                0
            ]
            scores = contributions.withColumn(
                "score",
                (1 - damping * propagated_mass) / num_nodes + damping * col("received"),
            )
    return scores.join(nodes, "node").select("node", "score", "incoming")


def label_communities(edges: DataFrame, max_iterations: int = 500) -> DataFrame:
    """Assign a community `label` to each `node` of an undirected, weighted graph by label propagation.

    Nodes repeatedly adopt the neighbouring label with the highest modularity gain (Barber and Clark,
    2009), which prevents the graph from collapsing into one community. Each iteration skips a
    pseudorandom quarter of the nodes to avoid label oscillation. The algorithm converges when every
    node already has its best label, and raises `RuntimeError` if that takes more than `max_iterations`.

    The edges are dictionary-encoded and partitioned once, and the labels are shuffled to match them.
    Broadcast joins are avoided because they would collect every node to the driver in every iteration.
    """
    edges = materialize(edges)
    encoder = DictionaryEncoder(
        edges.groupBy(col("source").alias("node")).agg(F.sum("weight").alias("degree")),
        "node",
    )
    total_degree = encoder.table.agg(F.sum("degree")).first()[0]
    labels = encoder.table.dropna(subset=["node"]).withColumn("label", col("code"))
    state = IterationState()
    encoded_edges = encoder.encode(edges, "target").join(
        labels.hint("shuffle_hash"), col("source") == col("node")
    )
    # Zero-weight self-loops ensure that each node's current label is among its candidates.
    self_loops = labels.selectExpr("code", "code as target", "0d as weight", "degree")
    adjacency = materialize(
        encoded_edges.select(*self_loops.columns).unionByName(self_loops)
    )

    volume_without_node = col("volume") - when(col("present"), col("degree")).otherwise(
        0
    )
    modularity_gain = F.round(
        col("pull") - col("degree") * volume_without_node / total_degree, 9
    )
    with cached(
        repartition_for_output(adjacency, ["target"], adjacency.count())
    ) as adjacency:
        for iteration in range(max_iterations):
            volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
            candidates = (
                adjacency.join(
                    labels.selectExpr("code as target", "label").hint("shuffle_hash"),
                    "target",
                )
                .groupBy("code", "degree", "label")
                .agg(
                    F.sum("weight").alias("pull"),
                    bool_or(expr("code = target")).alias("present"),
                )
            )
            best_labels = (
                # The null-safe join reshuffles both sides, which lets Spark split partitions skewed by a common label.
                join_null_safe(
                    candidates, volumes.hint("shuffle_hash"), ["label"], "inner"
                )
                .groupBy("code")
                .agg(F.max(struct(modularity_gain, "label"))["label"].alias("choice"))
            )
            skip_update = pmod(xxhash64(lit(iteration), "node"), lit(4)) == 0
            labels = state.advance(
                labels.join(best_labels.hint("merge"), "code")
                .withColumn("restless", col("choice") != col("label"))
                .withColumn(
                    "label", when(skip_update, col("label")).otherwise(col("choice"))
                )
                .drop("choice")
            )
            if labels.filter("restless").isEmpty():
                return materialize(
                    encoder.decode(labels.select("node", "label"), "label")
                )
    raise RuntimeError(
        f"The communities have not settled after {max_iterations} iterations"
    )
