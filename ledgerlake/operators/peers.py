"""Exact top-k correlated peers per ticker, computed without materializing a row per pair.

Tickers are hashed into a few groups. Each task takes a pair of groups (a tile), correlates them with blocked matrix
multiplication and emits only the top k peers per ticker, so memory per task is bounded and no pair is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from ledgerlake.functions.numerics import pairwise_correlation
from ledgerlake.operators.bars import compute_daily_returns
from ledgerlake.toolkit.scratch import truncate_lineage
from ledgerlake.toolkit.session import get_shuffle_partitions

# Peers are ranked on a rounded correlation, so that floating-point noise cannot break a real tie.
_RANKING_DECIMAL_PLACES = 9
_CANDIDATE_SCHEMA = (
    "ticker string, peer string, common_days long, correlation double, score double"
)
_TILES_PER_CORE = 2


def correlated_peers(
    bars: DataFrame,
    count: int = 5,
    min_common_days: int = 100,
    block_size: int = 1000,
    group_size: int = 40_000,
) -> DataFrame:
    """Find each ticker's top `count` peers by return correlation over their overlapping days.

    Each series is shuffled once per group, so the group count is just high enough to keep all cores busy and limit
    groups to about `group_size` tickers. Each matrix multiplication takes `block_size` tickers from each group.
    """
    series = truncate_lineage(_collect_return_series(bars, min_common_days))
    target_tiles = _TILES_PER_CORE * bars.sparkSession.sparkContext.defaultParallelism
    num_groups = math.ceil(
        max(math.sqrt(2 * target_tiles), series.count() / group_size)
    )
    min_group = least("group", "other")
    max_group = greatest("group", "other")
    candidates = (
        series.withColumn("group", pmod(xxhash64("ticker"), lit(num_groups)))
        .withColumn("other", explode(sequence(lit(0), lit(num_groups - 1))))
        .withColumn("tile", (max_group * (max_group + 1) / 2 + min_group).cast("int"))
        .repartitionById(num_groups * (num_groups + 1) // 2, "tile")
        .groupBy("tile")
        .applyInArrow(
            _make_tile_ranker(count, min_common_days, block_size), _CANDIDATE_SCHEMA
        )
    )
    peer_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("score"), "peer")
    )
    ranked = candidates.select(
        "ticker", peer_rank.alias("place"), "peer", "common_days", "correlation"
    )
    return ranked.where(col("place") <= count)


def _collect_return_series(bars: DataFrame, min_days: int) -> DataFrame:
    """Return one row per eligible ticker, with its epoch days and returns as parallel arrays."""
    observation = struct(
        unix_date("price_date").alias("days"), col("daily_return").alias("returns")
    )
    return (
        compute_daily_returns(bars)
        .where(col("daily_return").isNotNull())
        .groupBy("ticker")
        .agg(collect_list(observation).alias("series"))
        .select("ticker", "series.days", "series.returns")
        .where(
            (size("days") >= min_days) & (array_min("returns") < array_max("returns"))
        )
    )


def _make_tile_ranker(
    count: int, min_common_days: int, block_size: int
) -> Callable[[pa.Table], pa.Table]:
    candidate_dtype = [
        ("peer", "i8"),
        ("common_days", "i8"),
        ("correlation", "f8"),
        ("score", "f8"),
    ]

    def merge_top_peers(
        current: np.ndarray,
        peers: np.ndarray,
        overlap: np.ndarray,
        correlation: np.ndarray,
    ) -> np.ndarray:
        """Merge a new block of peers with each ticker's current top peers and return the top `count`."""
        score = np.fmax(
            np.round(correlation, _RANKING_DECIMAL_PLACES), -np.inf, order="C"
        )
        candidates = np.empty_like(current)
        for candidate in candidates.T:
            # Peers are sorted by ticker and argmax returns the first maximum, so ties are broken alphabetically.
            max_idx = np.arange(len(current)), score.argmax(axis=1)
            candidate["peer"], candidate["common_days"] = (
                peers[max_idx[1]],
                overlap[max_idx],
            )
            candidate["correlation"], candidate["score"] = (
                correlation[max_idx],
                score[max_idx],
            )
            score[max_idx] = -np.inf
        merged = np.hstack([current, candidates])
        return np.take_along_axis(
            merged, np.lexsort((merged["peer"], -merged["score"]))[:, :count], axis=1
        )

    def rank_tile(tile: pa.Table) -> pa.Table:
        sort_idx = pc.sort_indices(tile["ticker"]).to_numpy()
        tickers = tile["ticker"].take(sort_idx)
        days, returns, group, other_group = (
            tile[name].to_numpy()[sort_idx]
            for name in ("days", "returns", "group", "other")
        )
        calendar = np.sort(pc.unique(pc.list_flatten(tile["days"])).to_numpy())

        def split_into_blocks(mask: np.ndarray) -> list[np.ndarray]:
            indices = np.flatnonzero(mask)
            return [
                indices[start : start + block_size]
                for start in range(0, len(indices), block_size)
            ]

        def build_return_matrix(block: np.ndarray) -> np.ndarray:
            dense = np.full((len(block), len(calendar)), np.nan)
            row_idx = np.repeat(np.arange(len(block)), list(map(len, days[block])))
            dense[row_idx, calendar.searchsorted(np.concatenate(days[block]))] = (
                np.concatenate(returns[block])
            )
            return dense

        top_peers = np.zeros((len(tile), count), candidate_dtype)
        top_peers["score"] = -np.inf
        for left in split_into_blocks(group <= other_group):
            left_returns = build_return_matrix(left)
            # Within the same group, skip earlier blocks, which have already been compared with this one.
            for right in split_into_blocks(
                (group > other_group)
                | ((group == other_group) & (np.arange(len(tile)) >= left[0]))
            ):
                overlap, correlation = pairwise_correlation(
                    left_returns, build_return_matrix(right), min_common_days
                )
                if left[0] == right[0]:
                    np.fill_diagonal(correlation, np.nan)
                else:
                    top_peers[right] = merge_top_peers(
                        top_peers[right], left, overlap.T, correlation.T
                    )
                top_peers[left] = merge_top_peers(
                    top_peers[left], right, overlap, correlation
                )

        valid_idx = np.nonzero(np.isfinite(top_peers["score"]))
        columns = {name: top_peers[name][valid_idx] for name, _ in candidate_dtype}
        return pa.table(
            {
                "ticker": tickers.take(valid_idx[0]),
                **columns,
                "peer": tickers.take(columns["peer"]),
            }
        )

    return rank_tile
