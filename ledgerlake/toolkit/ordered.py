"""Skew-safe running aggregates and lags over groups of any size.

A window function sends all rows of a key to one task, which becomes a straggler when one account or
ticker dominates a table. `OrderedGroups` range-partitions such keys into consecutive slices, evaluates
the window within each slice, and combines the result with a summary of the preceding slices.
Other keys are not split, and a table without hot keys uses a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    monotonically_increasing_id,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage
from ledgerlake.toolkit.session import get_shuffle_partitions
from ledgerlake.toolkit.skew import HotKeys

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, nulls first, with methods that add window columns.

    Tied rows get consecutive positions in a nondeterministic order. To keep that order consistent
    across steps, number the rows with `running_sum` and pass the resulting column to `ordered_by`.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool
    descending: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect hot keys and split them into slices. Without keys, treat the whole table as one hot group."""
        if not keys:
            return cls(_slice(df, order), keys, order, sliced=True)
        hot_keys = HotKeys.find(df, keys)
        if not hot_keys:
            return cls(df, keys, order, sliced=False)
        sliced_df = _slice(df.where(hot_keys.match()), [*keys, *order])
        unsliced_df = df.where(~hot_keys.match())
        return cls(
            sliced_df.unionByName(unsliced_df, allowMissingColumns=True),
            keys,
            order,
            sliced=True,
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(self, rows=self.rows.withColumns(columns))

    def regrouped(self, keys: Sequence[str], order: Sequence[str]) -> OrderedGroups:
        """Regroup by the same or finer keys, in any order. Only groups that are already hot can yield hot keys."""
        if not self.sliced:
            return OrderedGroups(self.rows, keys, order, sliced=False)
        resliced = OrderedGroups.of(
            truncate_lineage(self._hot_rows().drop(_SLICE_COLUMN)), keys, order
        )
        unsliced_df = self.rows.where(col(_SLICE_COLUMN).isNull()).drop(_SLICE_COLUMN)
        return replace(
            resliced,
            rows=resliced.rows.unionByName(unsliced_df, allowMissingColumns=True),
        )

    def ordered_by(self, *order: str) -> OrderedGroups:
        """Set a sort order that breaks ties. It must be consistent with the current order."""
        return replace(self, order=order)

    def reversed(self) -> OrderedGroups:
        return replace(self, descending=not self.descending)

    def running_sum(self, **exprs: Column) -> OrderedGroups:
        """Add cumulative sums through the current row. Each ignores nulls and is null until its first non-null value."""
        return self._running(exprs, F.sum, lambda acc, x: coalesce(acc + x, acc, x))

    def running_max(self, **exprs: Column) -> OrderedGroups:
        """Add cumulative maximums through the current row, ignoring nulls."""
        return self._running(exprs, F.max, greatest)

    def lag(self, name: str, value: Column, offset: int = 1) -> OrderedGroups:
        """Add a column with the value from `offset` rows earlier, or null if the group has no such row."""
        local_lag = F.lag(value, offset).over(self._within_slice())
        if not self.sliced:
            return self.with_columns(**{name: local_lag})

        reverse_row_number = F.row_number().over(self.reversed()._within_slice())
        tails_df = (
            self._hot_rows()
            .select(
                *self.keys,
                _SLICE_COLUMN,
                reverse_row_number.alias("from_end"),
                value.alias("value"),
            )
            .where(col("from_end") <= offset)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(sort_array(collect_list(struct("from_end", "value"))).alias("tail"))
        )
        preceding_tails = collect_list("tail").over(
            self._across_slices().rowsBetween(-offset, -1)
        )
        lookback_values = F.slice(flatten(reverse(preceding_tails)), 1, offset)
        row_number = F.row_number().over(self._within_slice())
        lagged = when(row_number > offset, local_lag).otherwise(
            get(_CARRY_COLUMN, offset - row_number)["value"]
        )
        return self._carry(tails_df, lookback_values, {name: lagged})

    def _running(
        self,
        exprs: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_aggs = {
            name: aggregate(expr).over(running_window) for name, expr in exprs.items()
        }
        if not self.sliced:
            return self.with_columns(**local_aggs)

        slice_aggs = (aggregate(expr).alias(name) for name, expr in exprs.items())
        totals_df = self._hot_rows().groupBy(*self.keys, _SLICE_COLUMN).agg(*slice_aggs)
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_expr = struct(
            *(aggregate(name).over(preceding_window).alias(name) for name in exprs)
        )
        return self._carry(
            totals_df,
            carry_expr,
            {
                name: combine(col(_CARRY_COLUMN)[name], local_aggs[name])
                for name in exprs
            },
        )

    def _carry(
        self, per_slice_df: DataFrame, carry_expr: Column, columns: dict[str, Column]
    ) -> OrderedGroups:
        # Hot keys span contiguous ranges of slices, so there are fewer summary rows than hot keys plus
        # slices: at most twice the number of shuffle partitions, regardless of table size.
        summary_df = broadcast(
            per_slice_df.select(
                *self.keys, _SLICE_COLUMN, carry_expr.alias(_CARRY_COLUMN)
            )
        )
        # Repartition explicitly: duplicate rows compress so well that AQE would coalesce their slices.
        repartitioned_df = self.rows.repartition(
            get_shuffle_partitions(self.rows.sparkSession), *self.keys, _SLICE_COLUMN
        )
        joined_df = skew_safe_join(
            repartitioned_df,
            summary_df,
            [*self.keys, _SLICE_COLUMN],
            "left",
            null_safe=True,
        )
        return replace(self, rows=joined_df.withColumns(columns).drop(_CARRY_COLUMN))

    def _hot_rows(self) -> DataFrame:
        return self.rows.where(col(_SLICE_COLUMN).isNotNull())

    def _within_slice(self) -> WindowSpec:
        partition_columns = [*self.keys, _SLICE_COLUMN] if self.sliced else self.keys
        return Window.partitionBy(*partition_columns).orderBy(
            *map(self._directed, self.order)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self._directed(_SLICE_COLUMN))

    def _directed(self, column: str) -> Column:
        return desc(column) if self.descending else asc(column)


def _slice(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows into evenly sized, consecutive slices and add a slice ID column.

    The row ID lets identical rows span ranges; sorting first keeps the IDs stable across task retries.
    Range boundaries are resampled on every evaluation, so the result is checkpointed to keep them fixed.
    """
    return truncate_lineage(
        df.sortWithinPartitions(xxhash64(*df.columns), *df.columns)
        .withColumn("_row_id", monotonically_increasing_id())
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *order, "_row_id")
        .withColumn(_SLICE_COLUMN, spark_partition_id())
        .drop("_row_id")
    )
