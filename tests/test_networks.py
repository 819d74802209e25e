"""Tests comparing the graph algorithms with brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerlake.operators import copy_trading
from ledgerlake.operators.copy_trading import copy_trading_groups
from ledgerlake.operators.rotation import rank_tickers_by_rotation
from ledgerlake.operators.staging import clean_trades
from ledgerlake.queries import activity
from ledgerlake.queries.common import read_trades
from ledgerlake.toolkit.graphs import connected_components
from tests.builders import collect_sorted_rows, table, make_trade


def brute_force_groups(purchases):
    orders = defaultdict(set)
    for traded_at, user, ticker, *_ in purchases:
        orders[user].add((traded_at, ticker))
    neighbors = defaultdict(set)
    for user_a, user_b in itertools.permutations(orders, 2):
        if (
            len({traded_at[:10] for traded_at, _ in orders[user_a] & orders[user_b]})
            >= 3
        ):
            neighbors[user_a].add(user_b)

    def find_component(user):
        component = {user}
        while (
            expanded := component.union(*(neighbors[member] for member in component))
        ) != component:
            component = expanded
        return component

    return sorted(
        (
            user,
            min(find_component(user)),
            len(find_component(user)),
            len(neighbors[user]),
        )
        for user in neighbors
    )


def test_each_long_chain_forms_one_component(spark):
    edges = (
        spark.range(600)
        .where("id != 299")
        .select(col("id").alias("src"), (col("id") + 1).alias("dst"))
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert collect_sorted_rows(components.drop("component")) == [
        (0, 299, 300),
        (300, 600, 301),
    ]


@pytest.mark.parametrize("crowd_size", [2, 9, 1000])
def test_groups_are_independent_of_crowd_size_and_salting(
    spark, monkeypatch, crowd_size
):
    monkeypatch.setattr("ledgerlake.operators.copy_trading._BUYERS_PER_SALT", 4)
    rng = random.Random(1)
    orders = [
        (f"2024-01-{day:02} 10:00:00", ticker)
        for day in range(1, 9)
        for ticker in "ABCD"
    ]
    weights = [rng.choice([1, 1, 6]) for _ in orders]
    baskets = [rng.choices(orders, weights, k=rng.randint(2, 7)) for _ in range(35)]
    purchases = [
        make_trade(traded_at, f"u{user:02}", ticker, 1)
        for user in range(55)
        for traded_at, ticker in rng.choice(baskets)
        + rng.sample(orders, rng.randint(0, 1))
    ]
    expected = brute_force_groups(purchases)
    assert len({group_id for _, group_id, _, _ in expected}) > 1
    groups = copy_trading_groups(
        clean_trades(table(spark, "raw_trades", purchases)), crowd_size=crowd_size
    )
    assert collect_sorted_rows(groups) == expected


@pytest.mark.parametrize("signed_orders", [4, 24])
def test_partially_overlapping_orders_do_not_explode_candidate_pairs(
    spark, monkeypatch, signed_orders
):
    monkeypatch.setattr(copy_trading, "_SIGNED_ORDERS", signed_orders)
    rng, num_accounts = random.Random(2), 600
    orders = [
        (f"2024-01-{day:02} 10:00:00", ticker)
        for day in range(1, 21)
        for ticker in "AB"
    ]
    purchases = [
        make_trade(traded_at, f"u{user:03}", ticker, 1)
        for user in range(num_accounts)
        for traded_at, ticker in rng.sample(orders, 9 if user % 100 == 0 else 4)
    ]
    trades = clean_trades(table(spark, "raw_trades", purchases))
    assert collect_sorted_rows(copy_trading_groups(trades)) == brute_force_groups(
        purchases
    )
    # A third of all pairs of accounts share an order.
    assert (
        copy_trading._find_candidate_pairs(
            copy_trading._find_shared_orders(trades), 3
        ).count()
        < 0.06 * num_accounts**2 / 2
    )


def test_large_group_is_counted_without_enumerating_pairs(spark):
    num_accounts = 40_000
    purchases = spark.range(num_accounts * 3).selectExpr(
        "format_string('u%05d', id DIV 3) AS user_id",
        "make_timestamp_ntz(2024, 1, int(id % 3) + 1, 10, 0, 0) AS traded_at",
        "'AAA' AS ticker",
        "10.00 AS price_per_share",
        "'BUY' AS transaction_type",
    )
    groups = (
        copy_trading_groups(purchases)
        .groupBy("group_id", "group_size", "direct_links")
        .count()
    )
    assert collect_sorted_rows(groups) == [
        ("u00000", num_accounts, num_accounts - 1, num_accounts)
    ]


@pytest.mark.parametrize("few_nodes", [True, False])
def test_rotation_rank_matches_reference_power_iteration(
    spark, awkward_dir, monkeypatch, few_nodes
):
    monkeypatch.setattr("ledgerlake.toolkit.graphs.fits_broadcast", lambda _: few_nodes)
    monkeypatch.setattr("ledgerlake.toolkit.graphs._WEIGHT_PER_SALT", 5)
    trades = (
        read_trades(spark, awkward_dir)
        .where("transaction_type IN ('BUY', 'SELL')")
        .collect()
    )
    sorted_trades = sorted(
        (row.user_id, row.traded_at, row.transaction_type == "BUY", row.ticker)
        for row in trades
    )
    edges = Counter(
        (sale[3], purchase[3])
        for sale, purchase in itertools.pairwise(sorted_trades)
        if sale[0] == purchase[0]
        and purchase[2]
        and not sale[2]
        and sale[3] != purchase[3]
    )
    outgoing, incoming = (
        Counter(edge[endpoint] for edge in edges.elements()) for endpoint in (0, 1)
    )
    scores = dict.fromkeys(outgoing | incoming, 1 / len(outgoing | incoming))
    for _ in range(20):
        contributions = dict.fromkeys(
            scores,
            sum(scores[node] for node in scores if not outgoing[node]) / len(scores),
        )
        for (src, dst), weight in edges.items():
            contributions[dst] += scores[src] * weight / outgoing[src]
        scores = {
            node: 0.15 / len(scores) + 0.85 * contributions[node] for node in scores
        }

    expected = [
        (n, incoming[n], outgoing[n], pytest.approx(scores[n], rel=1e-12))
        for n in sorted(scores)
    ]
    assert (
        collect_sorted_rows(activity.ticker_rotation_rank(spark, awkward_dir))
        == expected
    )


def test_rotation_rank_handles_dangling_node_and_empty_graph(spark):
    rotation = [
        make_trade("2024-01-02", "u1", "AAA", -1),
        make_trade("2024-01-03", "u1", "BBB", 1),
    ]
    ranked = rank_tickers_by_rotation(
        clean_trades(table(spark, "raw_trades", rotation)), iterations=2
    )
    src_score = 0.075 + 0.85 * (1 - (0.075 + 0.85 * 0.25)) / 2
    assert collect_sorted_rows(ranked) == [
        ("AAA", 0, 1, pytest.approx(src_score)),
        ("BBB", 1, 0, pytest.approx(1 - src_score)),
    ]
    assert rank_tickers_by_rotation(
        clean_trades(table(spark, "raw_trades", rotation[:1]))
    ).isEmpty()
