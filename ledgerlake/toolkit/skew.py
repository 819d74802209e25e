"""Hot key detection for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, map_from_arrays, when, xxhash64

from ledgerlake.toolkit.session import get_shuffle_partitions

HOT_KEY_SETTING = "spark.ledgerlake.hotKeyMinRows"
_DEFAULT_MIN_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 500


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of `keys`, and the number of average-sized partitions each would fill."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    partitions: Sequence[int] = ()

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> HotKeys:
        """Find keys larger than an average partition. `num_partitions` defaults to the shuffle partition count.

        The result is bounded, as there cannot be more hot keys than partitions. Keys with fewer rows
        than `spark.ledgerlake.hotKeyMinRows` are not worth splitting. Counts are estimated from a sample:
        they only affect how work is distributed, never which rows are processed.
        """
        spark = df.sparkSession
        num_partitions = num_partitions or get_shuffle_partitions(spark)
        min_rows = int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_MIN_ROWS)))
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        sample_df = df.select(xxhash64(*keys).alias("key")).sample(fraction, seed=0)
        key_counts = dict(
            sample_df.rollup("key")
            .count()
            .orderBy(desc("count"))
            .take(num_partitions + 1)
        )
        threshold = max(key_counts.pop(None, 0) / num_partitions, min_rows * fraction)
        hashes = sorted(key for key, count in key_counts.items() if count > threshold)
        return cls(
            keys, hashes, [math.ceil(key_counts[key] / threshold) for key in hashes]
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def salts(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        if not self:
            return lit(1)
        buckets_by_hash = map_from_arrays(
            lit(list(self.hashes)), lit(list(self.partitions))
        )
        return when(self.match(), buckets_by_hash[xxhash64(*self.keys)]).otherwise(1)
