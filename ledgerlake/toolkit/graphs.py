"""Iterative graph algorithms on edge tables. Each iteration is materialized to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerlake.functions.money import zero_if_null
from ledgerlake.toolkit.files import work_folder
from ledgerlake.toolkit.joins import fits_broadcast, skew_safe_join
from ledgerlake.toolkit.scratch import (
    truncate_lineage,
    persisted,
    get_scratch_dir,
    materialize_to_path,
)
from ledgerlake.toolkit.session import get_shuffle_partitions

_WEIGHT_COLUMNS = ("in_weight", "out_weight")

# Outgoing weight per additional salt. Salting spreads a hub node's outgoing edges across several tasks.
_WEIGHT_PER_SALT = 1_000_000
_MIN_EDGES_PER_TASK = 100_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (src, dst) edge and its reverse."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (src, dst) edges, labelling each component with one of its node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-ranked
    of itself and its neighbours, with ranks rehashed every iteration. The graph shrinks by a constant factor
    each time, so even a long chain takes a logarithmic number of iterations.
    """
    spark = edges.sparkSession
    with work_folder(spark, get_scratch_dir(spark)) as work_dir:
        edges = materialize_to_path(edges.select("src", "dst"), f"{work_dir}/edges-0")
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                materialize_to_path(
                    _find_min_neighbours(edges, seed=len(mappings)),
                    f"{work_dir}/merges-{len(mappings)}",
                )
            )
            edges = materialize_to_path(
                _contract_edges(edges, mappings[-1]),
                f"{work_dir}/edges-{len(mappings)}",
            )

        components = mappings.pop()
        for mapping in reversed(mappings):
            resolved = skew_safe_join(
                mapping, components.toDF("component", "final"), ["component"], "left"
            )
            components = resolved.select(
                "node", coalesce("final", "component").alias("component")
            )
        return truncate_lineage(components)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_column: str) -> Column:
        # The first iteration orders by node ID, which collapses a star centred on its smallest node in one step.
        rank = xxhash64(lit(seed), node_column) if seed else lit(0)
        return struct(rank.alias("rank"), col(node_column).alias("node"))

    min_neighbour = F.min(least(sort_key("src"), sort_key("dst")))["node"]
    return (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(min_neighbour.alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    src_mapped_edges = skew_safe_join(edges, mapping.toDF("src", "one"), ["src"])
    return (
        skew_safe_join(src_mapped_edges, mapping.toDF("dst", "other"), ["dst"])
        .where(col("one") != col("other"))
        .select(
            least("one", "other").alias("src"), greatest("one", "other").alias("dst")
        )
        .distinct()
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over directed (src, dst, weight) edges, returning (node, in_weight, out_weight, score).

    Dangling nodes (those without outgoing edges) distribute their score across all nodes, so the scores sum to 1.
    """
    edges = truncate_lineage(edges)
    nodes = truncate_lineage(_compute_node_weights(edges))
    is_dangling = col("out_weight") == 0
    node_count, dangling_count = nodes.agg(count("*"), count_if(is_dangling)).first()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))

    scores = nodes.withColumn("score", lit(1 / node_count))
    dangling_mass = dangling_count / node_count
    dangling_mass_expr = zero_if_null(F.sum(when(is_dangling, col("score")))).alias(
        "stranded"
    )
    broadcast_scores = fits_broadcast(nodes)
    with persisted(_build_salted_links(edges, nodes)) as links:
        for _ in range(iterations):
            base_score, observation = (
                1 - damping + damping * dangling_mass
            ) / node_count, Observation()
            incoming_scores = _propagate_scores(nodes, links, scores, broadcast_scores)
            updated_scores = incoming_scores.withColumn(
                "score", base_score + damping * col("score")
            )
            scores = truncate_lineage(
                updated_scores.observe(observation, dangling_mass_expr)
            )
            dangling_mass = observation.get["stranded"]
    return scores


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.select("src", lit(0), "weight").union(
        edges.select("dst", "weight", lit(0))
    )
    sum_exprs = (F.sum(name).alias(name) for name in _WEIGHT_COLUMNS)
    return endpoints.toDF("node", *_WEIGHT_COLUMNS).groupBy("node").agg(*sum_exprs)


def _salt_count() -> Column:
    return floor(col("out_weight") / _WEIGHT_PER_SALT) + 1


def _build_salted_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Salt edges and normalize by source out-weight, partitioning and sorting once for every iteration's join."""
    links = skew_safe_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    ).select(
        "src",
        pmod(xxhash64("dst"), _salt_count()).alias("salt"),
        "dst",
        (col("weight") / col("out_weight")).alias("share"),
    )
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession),
        edges.count() // _MIN_EDGES_PER_TASK + 1,
    )
    return links.repartition(num_partitions, "src", "salt").sortWithinPartitions(
        "src", "salt"
    )


def _propagate_scores(
    nodes: DataFrame, links: DataFrame, scores: DataFrame, broadcast_scores: bool
) -> DataFrame:
    """Distribute each node's score across its outgoing links and sum the incoming contributions for every node."""
    exploded_salts = explode(sequence(lit(0), _salt_count() - 1))
    salted_scores = scores.select(
        col("node").alias("src"), exploded_salts.alias("salt"), "score"
    )
    contributions = links.join(
        broadcast(salted_scores) if broadcast_scores else salted_scores, ["src", "salt"]
    ).select(col("dst").alias("node"), (col("score") * col("share")).alias("score"))
    return (
        nodes.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in _WEIGHT_COLUMNS),
            zero_if_null(F.sum("score")).alias("score"),
        )
    )
