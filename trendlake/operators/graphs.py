"""Algorithms on undirected graphs, given as edge lists with the node columns ``a`` and ``b``."""

import math
from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.session import scoped_settings
from trendlake.storage import checkpoint, stage

_STEPS_PER_CHECKPOINT = 7
_MAX_CHECKPOINTS = 100
EDGES_PER_PARTITION = 100_000
_MIN_LINKS_PER_TASK = 20_000
_MAX_LINKS_PER_TASK = 2_000_000

# PageRank iterations have the same plan, so reuse generated code and plan for the measured size
# instead of replanning after every shuffle. Edges then stay partitioned and only scores shuffle.
_STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, keeping other columns."""
    directions = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("neighbour"))
        for x, y in ("ab", "ba")
    ]
    return edges_df.select(F.inline(F.array(*directions)), "*").drop("a", "b")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, identified by a member node.

    Each iteration contracts the graph by merging every node into the minimum of itself and its
    neighbours under a new pseudo-random order. The graph shrinks by a constant factor each time,
    even for a chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges_df = stage(edges_df.select("a", "b"))
    contractions = []
    for iteration in count():
        leaders_df = _select_leaders(edges_df, iteration)
        contractions.append(leaders_df)
        for endpoint in "ab":
            edges_df = edges_df.join(
                leaders_df.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
            "new_a", "new_b"
        ).alias("b")
        edges_df = stage(
            edges_df.filter(F.col("new_a") != F.col("new_b"))
            .select(*endpoints)
            .distinct()
        )
        if edges_df.isEmpty():
            break

    components_df = contractions.pop().toDF("node", "component")
    for leaders_df in reversed(contractions):
        joined_df = leaders_df.join(
            components_df.toDF("leader", "component"), "leader", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components_df


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = symmetrize_edges(edges_df.withColumn("offer", min_endpoint))
    return checkpoint(
        candidates_df.groupBy("node").agg(
            F.min_by("offer", hash_node("offer")).alias("leader")
        )
    )


def page_rank(
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    links_per_slice: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return each ``node`` with its ``strength`` (total edge ``weight``) and PageRank ``score``.

    Scores sum to 1, and each is guaranteed to be within the relative ``tolerance``. On an
    undirected graph, Chebyshev acceleration takes a third as many steps as power iteration.
    """
    spark = edges_df.sparkSession
    directed_edges_df = symmetrize_edges(checkpoint(edges_df))
    nodes_df = checkpoint(
        directed_edges_df.groupBy("node").agg(
            F.sum("weight").alias("strength"),
            F.count("*").alias("links"),
            F.ceil(F.count("*") / links_per_slice).alias("slices"),
        )
    )
    node_count, edge_count, max_slices = nodes_df.agg(
        F.count("*"), F.sum("links"), F.max("slices")
    ).head()
    if node_count == 0:
        return nodes_df.select("node", "strength", F.lit(0.0).alias("score"))

    parallelism = min(
        spark.sparkContext.defaultParallelism, edge_count / _MIN_LINKS_PER_TASK
    )
    num_partitions = math.ceil(max(parallelism, edge_count / _MAX_LINKS_PER_TASK))
    keys = ["node", "slice"] if max_slices > 1 else ["node"]
    transitions_df = stage(
        _build_transitions(directed_edges_df, nodes_df).select(
            *keys, "neighbour", "share"
        )
    )
    with scoped_settings(
        spark,
        _STATIC_PLAN_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        transitions_df = transitions_df.repartition(*keys).persist()
        try:
            scores_df = _iterate_until_converged(
                nodes_df, transitions_df, keys, damping, tolerance
            )
        finally:
            transitions_df.unpersist()
    return scores_df.withColumn("score", F.col("score") / node_count)


def _build_transitions(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each ``node`` to each ``neighbour``.

    Edges of high-degree nodes are salted into slices so that no single task handles all of them.
    Every node also gets a self-loop with a null share that carries its state to the next iteration.
    """
    transitions_df = edges_df.join(nodes_df, "node").select(
        "node",
        F.pmod(F.xxhash64("neighbour"), "slices").alias("slice"),
        "neighbour",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    self_loops_df = nodes_df.select(
        "node", F.lit(0).alias("slice"), F.col("node").alias("neighbour")
    )
    return transitions_df.unionByName(self_loops_df, allowMissingColumns=True)


def _iterate_until_converged(
    nodes_df: DataFrame,
    transitions_df: DataFrame,
    keys: list[str],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Return each ``node`` with its ``strength`` and converged ``score``, scaled to a mean of 1."""

    def get_node_state(col_name: str) -> Column:
        return F.max(F.when(F.col("share").isNull(), F.col(col_name)))

    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    dst_node = F.col("neighbour").alias("node")
    power_update = (1 - damping) + damping * F.sum(F.col("score") * F.col("share"))
    state_cols = [
        get_node_state("strength").alias("strength"),
        get_node_state("slices").alias("slices"),
        get_node_state("score").alias("previous"),
        (power_update - get_node_state("score")).alias("residual"),
    ]
    prev_score = get_node_state("previous")
    delta = power_update - get_node_state("previous")

    state_df = nodes_df.withColumns({"score": F.lit(1.0), "previous": F.lit(1.0)})
    weights = _chebyshev_weights(damping)
    for _ in range(_MAX_CHECKPOINTS):
        for weight in islice(weights, _STEPS_PER_CHECKPOINT):
            messages_df = transitions_df.join(
                state_df.select("*", slice_ids).hint("shuffle_hash"), keys
            )
            state_df = messages_df.groupBy(dst_node).agg(
                (prev_score + weight * delta).alias("score"), *state_cols
            )
        state_df = checkpoint(state_df)
        scores_df = state_df.select(
            "node", "strength", F.col("previous").alias("score"), "residual"
        )
        if _has_converged(tolerance, scores_df, damping):
            return scores_df.drop("residual")
    raise RuntimeError(f"PageRank did not reach a relative error of {tolerance}.")


def _has_converged(tolerance: float, scores_df: DataFrame, damping: float) -> bool:
    """Check whether the residuals guarantee that all scores are within ``tolerance``.

    Residuals of up to ``(1 - damping) * (e + c * strength)`` give errors of up to
    ``e * score + c * strength``. Each of the two terms may use half of the tolerance.
    """
    required_c = (F.abs("residual") / (1 - damping) - tolerance / 2) / F.col("strength")
    allowed_c = tolerance / 2 * F.col("score") / (1 + tolerance) / F.col("strength")
    return scores_df.agg(F.max(required_c) <= F.min(allowed_c)).first()[0]


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        # Rounded weights soon become constant, which lets Spark reuse its generated code.
        yield round(weight, 3)
