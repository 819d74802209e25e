"""Join and union helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, octet_length

from ledgerlake.functions.money import zero_if_null

BROADCAST_BYTE_LIMIT = 64 * 2**20

# Conservative size estimate for a numeric or small struct value, including hash table overhead.
_BYTES_PER_COLUMN = 48


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def skew_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on keys that may be heavily skewed in `left_df`. The left columns come first in the result.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. An adjacent aggregate or window on the same
    keys prevents that. Adding the key hash to the join condition gives the join its own shuffles.
    """
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Keys of different types do not hash alike: {', '.join(mismatched)}"
        )
    aliases = {key: f"_table_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    key_conditions = [
        expr(f"`{key}` {equality_op} `{alias}`") for key, alias in aliases.items()
    ]
    hash_condition = F.hash(*aliases) == F.hash(*aliases.values())
    return left_df.join(
        right_df.withColumnsRenamed(aliases), [hash_condition, *key_conditions], how
    ).drop(*aliases.values())


def fits_broadcast(df: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Return whether the estimated size is within `byte_limit`. Assumes string and fixed-width columns."""
    string_sizes = (
        zero_if_null(octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_size = sum(string_sizes, lit(_BYTES_PER_COLUMN * len(df.columns)))
    return df.agg(zero_if_null(F.sum(row_size))).first()[0] <= byte_limit


def broadcast_if_small(
    df: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits within `byte_limit`. Otherwise the join shuffles as usual."""
    return broadcast(df) if fits_broadcast(df, byte_limit) else df
