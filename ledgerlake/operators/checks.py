"""Data quality checks. All checks on a table share one scan, and a failing check never blocks the others."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    struct,
    typeof,
    when,
)

from ledgerlake.functions.money import zero_if_null
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join, union_all

WHOLE_TABLE = "table"
OVERALL = "overall"
PASSED, FAILED = "PASSED", "FAILED"

RESULT_SCHEMA = "dataset string, check_name string, column_name string, observed long, success boolean, arguments string"

# Helper columns for keyed checks: each distinct value's row count, and whether it is in the reference table.
_ROWS, _LISTED = "_rows", "_listed"
_ROW_COLUMN = "_row"


@dataclass(frozen=True)
class Check:
    """A check that sums `amount` over a table and passes if the total is within `bounds`.

    If `key` is set, `amount` is evaluated once per distinct value of that column instead of once per row.
    If the table is missing a column in `needs`, the check fails with a null observed value.
    """

    name: str
    column: str
    amount: Column
    needs: Sequence[str]
    arguments: Mapping[str, object] = field(default_factory=dict)
    bounds: tuple[int, int] = (0, 0)
    key: str | None = None
    listing: DataFrame | None = None


def row_count(min_rows: int, max_rows: int) -> Check:
    return Check(
        "row_count",
        WHOLE_TABLE,
        lit(1),
        [],
        {"min": min_rows, "max": max_rows},
        bounds=(min_rows, max_rows),
    )


def column_exists(column: str) -> Check:
    return Check("column_exists", column, lit(0), [column])


def not_null(column: str) -> Check:
    """Expect no null values. A floating-point NaN counts as null; the string "NaN" does not."""
    is_nan = typeof(column).isin("float", "double") & (
        col(column).cast("string") == "NaN"
    )
    return Check("not_null", column, col(column).isNull() | is_nan, [column])


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Expect every non-null value to be in `values`, a short list of literals."""
    return Check(
        "accepted_values",
        column,
        ~col(column).isin(*values),
        [column],
        {"values": list(values)},
    )


def expect_values_in_table(
    column: str, reference_df: DataFrame, reference_name: str
) -> Check:
    """Expect every non-null value to exist in the same column of a reference table, which may be of any size."""
    unmatched_count = when(col(column).isNotNull() & col(_LISTED).isNull(), col(_ROWS))
    arguments = {"values_of": reference_name}
    return Check(
        "accepted_values",
        column,
        unmatched_count,
        [column],
        arguments,
        key=column,
        listing=reference_df,
    )


def between(
    column: str, min_value: Decimal | int, max_value: Decimal | int | None = None
) -> Check:
    """Expect every non-null value to be within the inclusive bounds."""
    is_out_of_range = (
        col(column) < min_value
        if max_value is None
        else ~col(column).between(min_value, max_value)
    )
    return Check(
        "between",
        column,
        is_out_of_range,
        [column],
        {"min": min_value, "max": max_value},
    )


def expect_unique(column: str) -> Check:
    """Expect non-null values to be unique. Counts distinct duplicated values, not rows."""
    return Check(
        "unique",
        column,
        col(column).isNotNull() & (col(_ROWS) > 1),
        [column],
        key=column,
    )


def expect_no_rows_where(
    name: str, violation: Column, required_columns: Sequence[str]
) -> Check:
    """Expect no rows to match the custom `violation` predicate."""
    return Check(name, WHOLE_TABLE, violation, required_columns)


def count_null_cells(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return reduce(
        lambda left, right: left + right,
        (col(name).isNull().cast("int") for name in columns),
    )


def run_checks(dataset: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row per check, in `RESULT_SCHEMA`.

    Row-level checks share a scan with the first keyed check; each additional keyed check scans only its own column.
    """
    columns = set(df.columns)
    runnable = [check for check in checks if columns.issuperset(check.needs)]
    row_checks = [check for check in runnable if check.key is None]
    first_batch, *other_batches = [
        [check] for check in runnable if check.key is not None
    ] or [[]]
    results = [
        _run_checks_in_one_scan(dataset, df, batch)
        for batch in [first_batch + row_checks, *other_batches]
        if batch
    ]
    if unrunnable := [check for check in checks if not columns.issuperset(check.needs)]:
        results.append(fail_unrunnable_checks(df.sparkSession, dataset, unrunnable))
    return union_all(results)


def fail_unrunnable_checks(
    spark: SparkSession, dataset: str, checks: Sequence[Check]
) -> DataFrame:
    """Return failed results for checks that cannot run because their dataset or column is missing."""
    return _build_results(
        dataset,
        spark.range(1, numPartitions=1),
        checks,
        [lit(None).cast("long")] * len(checks),
    )


def _run_checks_in_one_scan(
    dataset: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Run the checks in a single scan. Only the first check may have a key."""
    aliases = [f"_check_{index}" for index in range(len(checks))]
    amounts = [check.amount.cast("long") for check in checks]
    key = checks[0].key
    reference_df = checks[0].listing
    if key is not None:
        subtotals = (
            F.sum(amount).alias(alias)
            for alias, amount in zip(aliases[1:], amounts[1:])
        )
        df = df.groupBy(key).agg(count("*").alias(_ROWS), *subtotals)
        amounts[1:] = aliases[1:]
    if reference_df is not None:
        df = df.join(
            reference_df.select(key).distinct().withColumn(_LISTED, lit(True)),
            key,
            "left",
        )
    totals = df.agg(
        *(
            zero_if_null(F.sum(amount)).alias(alias)
            for alias, amount in zip(aliases, amounts)
        )
    )
    return _build_results(dataset, totals, checks, [col(alias) for alias in aliases])


def _build_results(
    dataset: str,
    single_row_df: DataFrame,
    checks: Sequence[Check],
    observed: Sequence[Column],
) -> DataFrame:
    check_metadata = [
        {
            "check_name": check.name,
            "column_name": check.column,
            "low": check.bounds[0],
            "high": check.bounds[1],
            "arguments": json.dumps(check.arguments, default=float),
        }
        for check in checks
    ]
    schema = "array<struct<check_name: string, column_name: string, low: long, high: long, arguments: string>>"
    return (
        single_row_df.select(posexplode(array(*observed)).alias("number", "observed"))
        .withColumn(
            "check", get(from_json(lit(json.dumps(check_metadata)), schema), "number")
        )
        .select(
            lit(dataset).alias("dataset"),
            "check.check_name",
            "check.column_name",
            "observed",
            col("observed")
            .between(col("check.low"), col("check.high"))
            .eqNullSafe(True)
            .alias("success"),
            "check.arguments",
        )
    )


def find_failing_rows(
    dataset: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return (dataset, check_name, column_name, bad_value, row) for each row and row-level check that it fails.

    `row` is a struct of all input columns, and `bad_value` is the value rejected by an accepted-values or uniqueness
    check. Each check returns as many rows as its observed count, so a duplicated value returns one of its rows.
    Row count checks and checks with a missing column return no rows.
    """

    def build_failure_struct(check: Check, violation: Column) -> Column:
        bad_value = (
            col(check.column)
            if check.name in ("accepted_values", "unique")
            else lit(None)
        )
        name_fields = lit(check.name).alias("check_name"), lit(check.column).alias(
            "column_name"
        )
        return when(
            violation.cast("boolean"),
            struct(*name_fields, bad_value.cast("string").alias("bad_value")),
        )

    def explode_failures(source_df: DataFrame, failures: Sequence[Column]) -> DataFrame:
        exploded_df = source_df.where(coalesce(*failures).isNotNull()).select(
            inline(array(*failures)), _ROW_COLUMN
        )
        return exploded_df.where(col("check_name").isNotNull())

    runnable = [
        check
        for check in checks
        if check.needs and set(df.columns).issuperset(check.needs)
    ]
    base_df = df.withColumn(_ROW_COLUMN, struct("*"))
    joined_df = base_df
    failures = [build_failure_struct(column_exists(WHOLE_TABLE), lit(False))]
    duplicate_dfs = []
    for index, check in enumerate(runnable):
        if check.listing is not None:
            reference_df = (
                check.listing.select(check.key)
                .distinct()
                .withColumn(f"{_LISTED}{index}", lit(True))
            )
            joined_df = skew_safe_join(
                joined_df, broadcast_if_small(reference_df), [check.key], "left"
            )
            failures.append(
                build_failure_struct(
                    check,
                    col(check.key).isNotNull() & col(f"{_LISTED}{index}").isNull(),
                )
            )
        elif check.key is not None:
            key_counts = base_df.groupBy(check.key).agg(
                count("*").alias(_ROWS), any_value(_ROW_COLUMN).alias(_ROW_COLUMN)
            )
            duplicate_dfs.append(
                explode_failures(
                    key_counts, [build_failure_struct(check, check.amount)]
                )
            )
        else:
            failures.append(build_failure_struct(check, check.amount))
    failing_df = union_all([explode_failures(joined_df, failures), *duplicate_dfs])
    return failing_df.select(lit(dataset).alias("dataset"), "*").withColumnRenamed(
        _ROW_COLUMN, "row"
    )


def summarize_results(results: DataFrame) -> DataFrame:
    """Return passed and total check counts with a status, per dataset and overall. Empty results count as a failure."""
    # The placeholder guarantees an overall row; its null `success` does not affect the counts.
    placeholder_df = results.sparkSession.range(1, numPartitions=1).select(
        lit(OVERALL), lit(None)
    )
    return (
        results.select(
            explode(array("dataset", lit(OVERALL))).alias("dataset"), "success"
        )
        .union(placeholder_df)
        .groupBy("dataset")
        .agg(
            count("success").alias("total_checks"),
            count_if("success").alias("passed_checks"),
            when(bool_and("success"), PASSED).otherwise(FAILED).alias("status"),
        )
    )
