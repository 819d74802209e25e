"""Single-linkage clustering within groups of any size, without enumerating pairs or collecting a group in one task.

A task compares the members of a tile, which is bounded in rows and bytes, and emits only a spanning forest of their
connected components. A group that fits in one block is a single tile. A larger group takes two passes:

1. The group is split into small blocks, and a few pivot members are replicated to every block. Near-duplicates all
   link to the pivots, so a large set of them merges into one cluster, the group's core, at linear cost.
2. Members outside the core are compared with all members, two blocks per tile. Only pairs within the core are
   skipped, since they cannot change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerlake.llm.frames import Materializer
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join

Comparison = Callable[[Sequence[bytes]], np.ndarray]

_NUM_PIVOTS = 6
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class BlockSize:
    """Upper bounds on the average block size. These affect performance, never the result.

    Small blocks reduce comparisons in the first pass, and large blocks reduce replication in the second.
    """

    first_rows: int = 64
    rows: int = 512
    payload_bytes: int = 2**20

    def weight(self, max_rows: int) -> Column:
        """Return the bytes a member counts against the `payload_bytes` budget in a block of up to `max_rows` rows."""
        min_bytes = max(self.payload_bytes // max_rows, 1)
        return least(
            greatest(octet_length("payload"), lit(min_bytes)), lit(self.payload_bytes)
        )

    def blocks(self, weight: Column) -> Column:
        return ceil(weight / self.payload_bytes)


def find_spanning_edges(
    members: DataFrame,
    compare: Comparison,
    block_size: BlockSize,
    materialize: Materializer,
) -> DataFrame:
    """Return distinct (src, dst) edges that give the same connected components as all within-group links would.

    `members` has the columns group and node, both long, and a binary payload. `compare` maps payloads to a symmetric
    adjacency matrix marking the linked pairs.
    """
    members = materialize(members)
    n_blocks = block_size.blocks(
        F.sum(block_size.weight(min(block_size.first_rows, block_size.rows)))
    )
    large_groups = materialize(
        members.groupBy("group")
        .agg(
            n_blocks.alias("blocks"),
            count("*").alias("count"),
            F.min("node").alias("first"),
        )
        .where(col("blocks") > 1)
    )
    members_with_stats = skew_safe_join(
        members, broadcast_if_small(large_groups), ["group"], "left"
    )
    forest = materialize(
        _link_tiles(_build_blocks_with_pivots(members_with_stats), compare)
    )
    if not large_groups.isEmpty():
        roots = forest.groupBy("group", "node").agg(F.min("root").alias("root"))
        clustered = skew_safe_join(
            members_with_stats.where(col("blocks") > 1),
            roots,
            ["group", "node"],
            "left",
        )
        clustered = materialize(clustered.withColumn("root", coalesce("root", "node")))
        forest = forest.union(
            _link_tiles(
                _build_comparison_tiles(clustered, block_size, materialize), compare
            )
        )
    return forest.select(
        least("node", "root").alias("src"), greatest("node", "root").alias("dst")
    ).distinct()


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _build_blocks_with_pivots(members_with_stats: DataFrame) -> DataFrame:
    """Assign members to blocks. Pivots go to every block and sort first, so their clusters get consistent roots."""
    is_sampled = pmod(xxhash64("node", "group"), "count") < _NUM_PIVOTS
    is_pivot = coalesce(is_sampled | (col("node") == col("first")), lit(False))
    assigned_block = array(coalesce(_assign_block("blocks"), lit(0)))
    tile_ids = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(
        assigned_block
    )
    return members_with_stats.select(
        "group",
        explode(tile_ids).alias("tile"),
        is_pivot.alias("leads"),
        "node",
        "payload",
    )


def _build_comparison_tiles(
    clustered: DataFrame, block_size: BlockSize, materialize: Materializer
) -> DataFrame:
    """Pair blocks into tiles, numbering non-core blocks first. Each member's node is replaced by its cluster root."""
    largest_cluster = F.max(struct("weight", "root"))
    layouts = (
        clustered.groupBy("group", "root")
        .agg(F.sum(block_size.weight(block_size.rows)).alias("weight"))
        .groupBy("group")
        .agg(
            largest_cluster["root"].alias("core"),
            block_size.blocks(largest_cluster["weight"]).alias("inner"),
            block_size.blocks(F.sum("weight") - largest_cluster["weight"]).alias(
                "outer"
            ),
        )
        .where(col("outer") > 0)
    )
    in_core = col("root") == col("core")
    n_outer_blocks = col("outer")
    n_blocks = col("outer") + col("inner")
    assigned_block = when(in_core, n_outer_blocks + _assign_block("inner")).otherwise(
        _assign_block(n_outer_blocks)
    )
    tile_id = least("own", "other") * n_blocks + greatest("own", "other")
    return (
        skew_safe_join(clustered, broadcast_if_small(materialize(layouts)), ["group"])
        .withColumn("own", assigned_block)
        .withColumn(
            "other",
            explode(
                sequence(lit(0), when(in_core, n_outer_blocks).otherwise(n_blocks) - 1)
            ),
        )
        .where(col("other") != col("own"))
        .select(
            "group",
            tile_id.alias("tile"),
            in_core.alias("leads"),
            col("root").alias("node"),
            "payload",
        )
    )


def _link_tiles(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Return (group, node, root) for each non-root node, where `root` is the first node of its component in a tile."""
    schema = pa.schema([(name, pa.int64()) for name in ("group", "node", "root")])

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        rows = (row for batch in batches for row in _iter_rows(batch))
        for (group, _), tile_rows in groupby(rows, key=lambda row: row[:2]):
            _, _, nodes, payloads = zip(*tile_rows)
            for node, root_index in zip(nodes, _component_roots(compare(payloads))):
                if node != nodes[root_index]:
                    yield group, node, nodes[root_index]

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema)

    return (
        tiles.repartition("group", "tile")
        .sortWithinPartitions("group", "tile", desc("leads"), "node")
        .select("group", "tile", "node", "payload")
        .mapInArrow(iter_edge_batches, "group long, node long, root long")
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    *keys, payloads = batch.columns
    return zip(
        *(key.to_numpy().tolist() for key in keys),
        (payload.as_py() for payload in payloads),
    )


def _component_roots(adjacency: np.ndarray) -> list[int]:
    """Return, for each row of an adjacency matrix, the smallest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots.tolist()
