"""Tests that results are unaffected by executor loss."""

import pytest

from ledgerlake.queries.catalog import get_all_queries
from ledgerlake.queries.plain_sql import build_statement
from ledgerlake.sources.csv_files import read_lines
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["cash_ledger", "ma_signal", "portfolio_rank", "copy_trading_groups"]
)
def test_result_is_recomputed_correctly_after_executor_loss(
    spark, awkward_dir, hot_keys, name
):
    result = get_all_queries()[name](spark, awkward_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, build_statement(name), awkward_dir)


def test_line_numbers_are_stable_when_file_splits_change_after_executor_loss(
    spark, tmp_path, configure
):
    (tmp_path / "a.csv").write_text("\n".join(map(str, range(1, 500))))
    configure("spark.sql.files.maxPartitionBytes", 300)
    lines = read_lines(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", 700)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(lines, "line_no", "line_text") == [
        (line_no, str(line_no)) for line_no in range(1, 500)
    ]
