"""Mixing sources to target weights by Poisson resampling, using only DataFrame functions.

A source's repetition rate is its target size in the mixture divided by its actual size. Each document's copy count is
sampled from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document. No step
collects a source into one task, so a dominant source causes no skew, and the texts are shuffled once, on a hash that
distributes them evenly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerlake.llm.frames import uniform, unique_column_name
from ledgerlake.toolkit.joins import broadcast_if_small
from ledgerlake.toolkit.scratch import truncate_lineage


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each source's size, its target_share of the mixture and the mean copy count (`rate`) that achieves it.

    `weights` need not sum to 1, and omitted sources get zero weight. Without `weights`, a source's weight is its size
    to the power 1 / `temperature`. The mixture is `epochs` times the size of the corpus. `size` measures a document,
    by default in characters; null counts as 0. A null source is treated like any other source. The weight of a source
    that is absent or has size 0 is redistributed among the rest.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and temperature must be positive"
        )
    size = length("text") if size is None else size
    source_sizes = truncate_lineage(
        docs.groupBy("source").agg(F.sum(greatest(size, lit(0))).alias("size"))
    )
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    weighted = source_sizes.withColumn("weight", when(col("size") > 0, weight))

    def sum_column(column: str) -> Column:
        # Sum as decimals so the result is independent of summation order.
        return weighted.agg(
            F.sum(col(column).cast("decimal(38,12)")).cast("double")
        ).scalar()

    weighted = weighted.withColumn(
        "weight", try_divide("weight", weighted.agg(F.max("weight")).scalar())
    )
    target_share = coalesce(try_divide("weight", sum_column("weight")), lit(0.0))
    rate = coalesce(
        try_divide(col("target_share") * epochs * sum_column("size"), "size"), lit(0.0)
    )
    return weighted.select(
        "source", "size", target_share.alias("target_share")
    ).withColumn("rate", rate)


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, with the mean taken from `rates` (source, rate).

    Adds or replaces the columns copy_no (1-based) and shuffle_key. Rows are repartitioned and sorted within partitions
    by that key, which randomly shuffles the whole mixture. The same seed gives the same rows regardless of input
    partitioning. Sources without a rate are dropped. Rows with null ids or texts are sampled like any other, duplicate
    rows get the same copy count, and an empty input gives an empty mixture.
    """
    source_col, rate_col, copies_col = (
        unique_column_name(docs, name) for name in ("rated_source", "rate", "copies")
    )
    rate_lookup = broadcast_if_small(
        truncate_lineage(rates.select("source", "rate").toDF(source_col, rate_col))
    )
    uniform_sample = uniform(lit(seed), "doc_id", "text")
    copy_numbers = when(col(copies_col) > 0, sequence(lit(1), copies_col))
    return (
        docs.join(rate_lookup, col("source").eqNullSafe(col(source_col)))
        .withColumn(copies_col, poisson_quantile(uniform_sample, col(rate_col)))
        .withColumn("copy_no", explode(copy_numbers))
        .withColumn("shuffle_key", xxhash64("copy_no", lit(seed), "doc_id", "text"))
        .drop(source_col, rate_col, copies_col)
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`.

    Terms are computed in log space to avoid underflow for a large mean. The search stops where the remaining tail
    probability is below double-precision machine epsilon.
    """

    def build_state(count: Column, log_term: Column, remaining: Column) -> Column:
        return struct(
            count.alias("count"),
            log_term.alias("log_term"),
            (remaining - exp(log_term)).alias("missing"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(
            count, acc["log_term"] + log(mean / count), acc["missing"]
        )
        return when(acc["missing"] > 0, next_state).otherwise(acc)

    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 16).cast("int"))
    return aggregate(
        counts, build_state(lit(0), -mean.cast("double"), probability), update_state
    )["count"]


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        weight_map[col("source")]
    )
