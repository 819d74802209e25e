"""Item-to-item recommendations of tickers that a user has not bought yet.

The model stores a ranked list of suggestions per ticker, scored by co-occurrence: the fraction of its buyers who
first bought the other ticker shortly before or after it. A candidate takes its highest score across the user's
owned tickers, and candidates with no co-occurrence are ranked by popularity. For a user who owns n tickers, the
top k lie within the first n + k entries of each list, so the result is exact without scoring every ticker.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from ledgerlake.functions.sides import is_buy
from ledgerlake.learning.training import HoldoutResult, report_holdout
from ledgerlake.operators.positions import POSITION_KEY
from ledgerlake.toolkit.graphs import symmetrize_edges
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.ordered import OrderedGroups
from ledgerlake.toolkit.scratch import truncate_lineage

# Pseudocount added to each ticker's buyer count so that rarely bought tickers do not produce high scores.
_SHRINKAGE = 30


def first_purchases(trades_df: DataFrame) -> DataFrame:
    """Return the first purchase timestamp for each user and ticker."""
    return (
        trades_df.where(is_buy())
        .groupBy(*POSITION_KEY)
        .agg(F.min("traded_at").alias("first_bought"))
    )


def _rank_within_groups(
    df: DataFrame, group_keys: Sequence[str], score_col: str
) -> DataFrame:
    ordered_groups = OrderedGroups.of(
        df.withColumn("negated", -col(score_col)), group_keys, ["negated", "ticker"]
    )
    return ordered_groups.running_sum(position=lit(1)).to_frame().drop("negated")


def fit_recommender(owned_df: DataFrame, model_path: str, lookback: int = 3) -> None:
    """Save each ticker's ranked suggestions and the overall popularity ranking.

    Each first purchase co-occurs with the user's previous `lookback` first purchases.
    """
    history = OrderedGroups.of(owned_df, ["user_id"], ["first_bought", "ticker"])
    lag_cols = [f"bought_{offset}_before" for offset in range(1, lookback + 1)]
    for offset, name in enumerate(lag_cols, start=1):
        history = history.lag(name, col("ticker"), offset)
    edges_df = history.to_frame().select(
        col("ticker").alias("src"), explode(array(*lag_cols)).alias("dst")
    )
    cooccurrence_df = truncate_lineage(
        symmetrize_edges(edges_df.dropna())
        .groupBy("src", col("dst").alias("ticker"))
        .count()
    )

    buyer_counts_df = owned_df.groupBy("ticker").agg(count("*").alias("buyers"))
    suggestions_df = skew_safe_join(
        _rank_within_groups(cooccurrence_df, ["src"], "count"),
        buyer_counts_df.withColumnRenamed("ticker", "src"),
        ["src"],
    )
    strength = (col("count") / (col("buyers") + _SHRINKAGE)).alias("strength")
    suggestions_df.select("src", "position", "ticker", strength).write.parquet(
        f"{model_path}/suggestions"
    )
    _rank_within_groups(buyer_counts_df, [], "buyers").write.parquet(
        f"{model_path}/popularity"
    )


def _candidate_depths(owned_df: DataFrame, top_k: int) -> DataFrame:
    """Return the maximum number of ranked entries to scan per user to find `top_k` unowned tickers."""
    return owned_df.groupBy("user_id").agg((count("*") + top_k).alias("depth"))


def _explode_ranks(depth: Column) -> Column:
    return explode(sequence(lit(1), depth)).alias("position")


def _popular_candidates(owned_df: DataFrame, model_path: str, top_k: int) -> DataFrame:
    """Return popularity-based candidates, with negative strengths so they rank below all co-occurrence candidates."""
    popularity_df = owned_df.sparkSession.read.parquet(f"{model_path}/popularity")
    ranks_df = _candidate_depths(owned_df, top_k).select(
        "user_id", _explode_ranks(col("depth"))
    )
    strength = -col("position").cast("double")
    return skew_safe_join(ranks_df, popularity_df, ["position"]).select(
        *POSITION_KEY, strength.alias("strength")
    )


def _suggested_candidates(
    owned_df: DataFrame, model_path: str, top_k: int
) -> DataFrame:
    suggestions_df = owned_df.sparkSession.read.parquet(f"{model_path}/suggestions")
    seeds_df = skew_safe_join(
        owned_df.select("user_id", col("ticker").alias("src")),
        _candidate_depths(owned_df, top_k),
        ["user_id"],
    )
    lengths_df = suggestions_df.groupBy("src").agg(count("*").alias("length"))
    ranks_df = skew_safe_join(seeds_df, lengths_df, ["src"]).select(
        "user_id", "src", _explode_ranks(least("depth", "length"))
    )
    return skew_safe_join(ranks_df, suggestions_df, ["src", "position"]).select(
        *POSITION_KEY, "strength"
    )


def _top_unowned_candidates(
    candidates_df: DataFrame, owned_df: DataFrame, top_k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("strength"), "ticker")
    )
    return (
        candidates_df.groupBy(*POSITION_KEY)
        .agg(F.max("strength").alias("strength"))
        .join(owned_df, list(POSITION_KEY), "left_anti")
        .select("user_id", rank.alias("place"), "ticker")
        .where(col("place") <= top_k)
    )


def recommend(owned_df: DataFrame, model_path: str, top_k: int = 5) -> DataFrame:
    """Return each user's `top_k` unowned tickers using the saved model."""
    candidates_df = _suggested_candidates(owned_df, model_path, top_k).union(
        _popular_candidates(owned_df, model_path, top_k)
    )
    return _top_unowned_candidates(candidates_df, owned_df, top_k)


def evaluate_recommender(
    trades_df: DataFrame, split_date: dt.date, model_path: str, top_k: int = 5
) -> HoldoutResult:
    """Train on purchases before `split_date` and count the users who later bought a recommended ticker.

    The baseline recommends the most popular tickers that the user does not own.
    """
    first_purchases_df = truncate_lineage(first_purchases(trades_df))
    is_train = col("first_bought").cast("date") < split_date
    train_df = first_purchases_df.where(is_train)
    fit_recommender(train_df, model_path)
    recommendations_df = truncate_lineage(recommend(train_df, model_path, top_k))
    baseline_df = _top_unowned_candidates(
        _popular_candidates(train_df, model_path, top_k), train_df, top_k
    )

    test_df = first_purchases_df.where(~is_train)
    for join_key in POSITION_KEY:
        test_df = skew_safe_join(
            test_df, train_df.select(join_key).distinct(), [join_key], "left_semi"
        )
    metrics_df = (
        test_df.join(recommendations_df, list(POSITION_KEY), "left")
        .join(
            baseline_df.withColumnRenamed("place", "baseline_place"),
            list(POSITION_KEY),
            "left",
        )
        .groupBy("user_id")
        .agg(F.min("place").alias("hit"), F.min("baseline_place").alias("baseline_hit"))
        .agg(count("*"), count("hit"), count("baseline_hit"))
        .toDF("test_users", "hits", "baseline_hits")
    )
    return report_holdout(recommendations_df, metrics_df, model_path)
