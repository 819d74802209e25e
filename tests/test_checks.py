"""Tests for data quality checks and validation reports, covering passing and failing cases."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.operators import checks, suites
from ledgerlake.plans.validation import ValidationFailed, check_models, validate_sources
from ledgerlake.queries.plain_sql import build_statement
from ledgerlake.queries.quality import failing_rows, validation_summary
from ledgerlake.schemas import BARS, TRADES
from tests.builders import (
    make_bar,
    csv_lines,
    make_df,
    to_local_path,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_matches_sql

SINGLE_ROW_BOUNDS = {BARS: (1, 1), TRADES: (1, 1)}


@pytest.fixture(scope="module")
def watchlist(spark):
    return make_df(spark, ticker=["AAA"])


@pytest.fixture(scope="module")
def sound_files(spark):
    return {
        BARS: csv_lines(spark, a=[",".join(BARS.columns), "2024-01-02,AAA,1,1,1,1,0"]),
        TRADES: csv_lines(
            spark, a=[",".join(TRADES.columns), "2024-01-02,u1,AAA,1,0.01,BUY,0.01"]
        ),
    }


def test_run_checks_evaluates_all_check_types(spark):
    df = make_df(
        spark,
        name=["a", "a", "a", "b", "z", "z", None, None],
        size=[1, 2, 3, 4, 5, None, 0, 9],
    )
    suite = [
        checks.row_count(8, 8),
        checks.not_null("name"),
        checks.accepted_values("size", [0, 1, 2, 3, 4, 5, 9]),
        checks.expect_values_in_table(
            "name", make_df(spark, name=["a", "a", "b"]), "names"
        ),
        checks.between("size", 1, 5),
        checks.expect_unique("name"),
        checks.expect_unique("size"),
        checks.expect_no_rows_where("small", col("size") > 4, ["size"]),
        checks.column_exists("name"),
        checks.column_exists("absent"),
        checks.not_null("absent"),
    ]
    assert collect_sorted_rows(
        checks.run_checks("things", df, suite),
        "check_name",
        "column_name",
        "observed",
        "success",
    ) == [
        ("accepted_values", "name", 2, False),
        ("accepted_values", "size", 0, True),
        ("between", "size", 2, False),
        ("column_exists", "absent", None, False),
        ("column_exists", "name", 0, True),
        ("not_null", "absent", None, False),
        ("not_null", "name", 2, False),
        ("row_count", "table", 8, True),
        ("small", "table", 2, False),
        ("unique", "name", 2, False),
        ("unique", "size", 0, True),
    ]


def test_model_checks_detect_duplicate_keys_and_negative_values(spark, watchlist):
    models = {
        "dim_stocks": make_df(
            spark, ticker=["AAA", "AAA"], avg_close_price=[1, 1], trading_days=[1, 1]
        ),
        "fct_daily_portfolio_value": make_df(
            spark,
            user_id=["u1"],
            value_date=["2024-01-02"],
            total_portfolio_value=[-1],
            stocks_held=[1],
        ),
    }
    results = check_models(models, watchlist)
    assert results.count() == 39
    assert collect_sorted_rows(results.where("observed > 0"), "check_name") == [
        ("non_negative",),
        ("unique",),
    ]
    assert ("dim_users", 6, 0, "FAILED") in collect_sorted_rows(
        checks.summarize_results(results)
    )


def test_valid_files_pass_and_report_includes_check_arguments(
    warehouse, sound_files, watchlist
):
    report = validate_sources(warehouse, sound_files, watchlist, SINGLE_ROW_BOUNDS)
    report.raise_on_failure()
    assert collect_sorted_rows(report.summary) == [
        ("overall", 35, 35, "PASSED"),
        ("stock_prices", 18, 18, "PASSED"),
        ("transactions", 17, 17, "PASSED"),
    ]
    (report_file,) = to_local_path(report.path).glob("dataset=stock_prices/*.json")
    records = map(json.loads, report_file.read_text().splitlines())
    results_by_check = {
        (record["check_name"], record["column_name"]): record for record in records
    }
    assert json.loads(results_by_check["between", "close"]["arguments"]) == {
        "min": 0.01,
        "max": 100000,
    }


def test_summary_reports_missing_table_and_column_without_raising(
    spark, watchlist, tmp_path
):
    watchlist.write.parquet(str(tmp_path / "watchlist.parquet"))
    bars = table(spark, "raw_prices", [make_bar("2024-01-02", "AAA", 10)] * 2000)
    bars.drop("open").write.parquet(str(tmp_path / "raw_prices.parquet"))
    passed_counts = dict(
        collect_sorted_rows(
            validation_summary(spark, str(tmp_path)), "dataset", "passed_checks"
        )
    )
    assert (passed_counts.pop("stock_prices"), passed_counts.pop("overall")) == (16, 16)
    assert list(passed_counts.values()) == [0] * 7


def test_missing_dataset_fails_after_report_is_saved(warehouse, sound_files, watchlist):
    report = validate_sources(
        warehouse, {BARS: sound_files[BARS]}, watchlist, SINGLE_ROW_BOUNDS
    )
    assert ("transactions", 17, 0, "FAILED") in collect_sorted_rows(report.summary)
    with pytest.raises(ValidationFailed, match="17 checks failed"):
        report.raise_on_failure()


def test_not_null_flags_float_nan_but_not_nan_string(spark):
    df = make_df(spark, number=[1.0, float("nan"), None], text=["NaN", "", None])
    results = checks.run_checks(
        "any", df, [checks.not_null("number"), checks.not_null("text")]
    )
    assert collect_sorted_rows(results, "column_name", "observed") == [
        ("number", 2),
        ("text", 1),
    ]


def test_summary_reports_failure_when_no_checks_ran(spark):
    assert collect_sorted_rows(
        checks.summarize_results(spark.createDataFrame([], checks.RESULT_SCHEMA))
    ) == [("overall", 0, 0, "FAILED")]


def test_failing_row_count_matches_observed_violations(spark, watchlist):
    df = make_df(
        spark,
        user_id=["u1", "u1", None],
        value_date=["day"] * 3,
        total_portfolio_value=[5, 5, -1],
        stocks_held=[1, 1, 2],
        ticker=["AAA", "AAA", "ZZZ"],
    )
    suite = [
        *suites.model_suites(watchlist)["fct_daily_portfolio_value"],
        checks.expect_unique("user_id"),
        checks.expect_values_in_table("ticker", watchlist, "watchlist"),
        checks.accepted_values("stocks_held", [2]),
    ]
    failing_df = checks.find_failing_rows("any", df, suite)
    assert collect_sorted_rows(
        failing_df,
        "check_name",
        "column_name",
        "bad_value",
        "row.total_portfolio_value",
    ) == [
        ("accepted_values", "stocks_held", "1", 5),
        ("accepted_values", "stocks_held", "1", 5),
        ("accepted_values", "ticker", "ZZZ", -1),
        ("non_negative", "table", None, -1),
        ("not_null", "user_id", None, -1),
        ("unique", "user_id", "u1", 5),
    ]
    assert checks.run_checks("any", df, suite).agg(F.sum("observed")).first()[0] == 6


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_failing_rows_match_sql_and_include_full_record(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    failing_df = failing_rows(spark, data_dir)
    assert_matches_sql(
        failing_df.drop("record"), build_statement("failing_row_keys"), data_dir
    )
    for row in failing_df.collect():
        record = json.loads(row.record)
        assert record["ticker"] == row.ticker and row.column_name in {*record, "table"}
