"""End-to-end CLI tests using synthetic input files."""

import pytest

from ledgerlake.cli import main
from ledgerlake.schemas import BARS, TRADES
from tests.awkward_data import write_table
from tests.builders import collect_sorted_rows


@pytest.fixture
def paths(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        ",".join(BARS.columns) + "\n2024-01-02,AAA,10,12,9,11,500\n"
    )
    (tmp_path / "trades.csv").write_text(
        ",".join(TRADES.columns) + "\n2024-01-02,u1,AAA,3,10,BUY,30\n"
    )
    write_table(tmp_path, "watchlist", [["AAA"]])
    write_table(
        tmp_path,
        "price_feed",
        [[1, "AAA", "2024-01-02 00:00:00-05:00", 10.0, 12.0, 9.0, 11.004, 500]],
    )
    return {
        "warehouse": f"--warehouse={tmp_path}/ware house",
        "prices": f"--price-files={tmp_path}/prices.csv",
        "trades": f"--trade-files={tmp_path}/trades.csv",
        "no_trades": f"--trade-files={tmp_path}/absent",
        "watchlist": f"--watchlist={tmp_path}/watchlist.parquet",
        "feed": f"--feed={tmp_path}/price_feed.parquet",
    }


COMMANDS_BY_INGESTION_MODE = {
    "by file": [
        "load {prices} {trades}",
        "build",
        "test-models {watchlist}",
        "monitor {watchlist} --as-of 2024-01-03",
    ],
    "by topic": [
        "publish {prices} {trades}",
        "consume",
        "build --source landed",
        "repair --source landed",
    ],
    "consumer first": [
        "consume",
        "publish {prices} {trades}",
        "consume",
        "build --source landed",
    ],
    "nightly": ["export-feeds {feed}", "nightly {feed} {trades} {watchlist}"],
    "in one go": [
        "files-to-marts {prices} {trades} {watchlist} --price-rows 1 9 --trade-rows 1 9"
    ],
}


def run_cli(command, paths):
    return main([*(arg.format(**paths) for arg in command.split()), paths["warehouse"]])


@pytest.mark.parametrize("route", COMMANDS_BY_INGESTION_MODE)
def test_all_ingestion_modes_produce_same_mart(spark, paths, tmp_path, route):
    assert [
        run_cli(command, paths) for command in COMMANDS_BY_INGESTION_MODE[route]
    ] == [0] * len(COMMANDS_BY_INGESTION_MODE[route])
    mart = spark.table("marts.fct_user_pnl")
    assert all(str(tmp_path) in path for path in mart.inputFiles())
    assert collect_sorted_rows(
        mart, "user_id", "current_market_value", "total_pnl"
    ) == [("u1", 33, 3)]


@pytest.mark.parametrize(
    "command",
    [
        "validate-files {prices} {trades} {watchlist}",
        "validate-files {prices} {no_trades} {watchlist} --price-rows 1 9",
        "load {prices} {no_trades}",
        "publish {prices} {no_trades}",
    ],
)
def test_failed_checks_and_missing_files_return_exit_code_one(paths, command):
    assert run_cli(command, paths) == 1


def test_queries_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "user_pnl" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "price_profile",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
