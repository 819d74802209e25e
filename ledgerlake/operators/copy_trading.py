"""Detect accounts that copy each other's purchases.

An order is identified by a purchase's ticker, time and price. Two accounts are linked if they placed the
same order on at least `min_days` days. A self-join on the order is only feasible for orders with few buyers.
For crowded orders (those with many buyers), accounts with identical sets of them form a cohort, which is
represented by its leader and whose link counts are derived from its size. Leaders are joined on signatures
(hashes of two orders from different days), which are rarely shared when buyer sets only partly overlap.
The few leaders with too many orders for signatures are paired by prefix filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerlake.functions.sides import is_buy
from ledgerlake.functions.times import day_start
from ledgerlake.toolkit.graphs import symmetrize_edges, connected_components
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.ordered import OrderedGroups
from ledgerlake.toolkit.scratch import truncate_lineage
from ledgerlake.toolkit.session import get_shuffle_partitions

# Target number of buyers per salt bucket of an order.
_BUYERS_PER_SALT = 256

# Maximum crowded orders per account for generating signatures, since the signature count grows quadratically.
_SIGNED_ORDERS = 24


def copy_trading_groups(
    trades: DataFrame, min_days: int = 3, crowd_size: int = 32
) -> DataFrame:
    """Group linked accounts into connected components and count each account's direct links.

    Orders with at least `crowd_size` buyers are crowded. This threshold affects performance but never the result.
    """
    orders = truncate_lineage(_find_shared_orders(trades))
    uncrowded_orders = orders.where(col("buyers") < crowd_size)
    crowded_orders = orders.where(col("buyers") >= crowd_size)
    pair_days = _pair_accounts_by_order(uncrowded_orders).withColumn(
        "in_crowd", lit(False)
    )
    if crowded_orders.isEmpty():
        links = truncate_lineage(_build_links(pair_days, min_days))
        return _assign_groups(links, _count_pair_links(links))

    cohorts = truncate_lineage(_find_cohorts(crowded_orders, min_days))
    leaders = cohorts.where(col("user_id") == col("leader")).select("user_id")
    leader_pairs = truncate_lineage(
        _find_candidate_pairs(
            skew_safe_join(crowded_orders, leaders, ["user_id"]), min_days
        )
    )
    candidate_pairs = pair_days.select("src", "dst").union(leader_pairs).distinct()
    crowded_pair_days = _find_shared_order_days(
        candidate_pairs, crowded_orders
    ).withColumn("in_crowd", lit(True))
    links = truncate_lineage(_build_links(pair_days.union(crowded_pair_days), min_days))

    # Links that qualify on crowded orders alone are counted per cohort; the rest are counted per account pair.
    pair_links = links.where(~col("by_crowds_alone")).select("src", "dst")
    cohort_links = leader_pairs.join(
        links.where("by_crowds_alone"), ["src", "dst"], "left_semi"
    )
    intra_cohort_links = cohorts.where(col("user_id") != col("leader")).select(
        "user_id", "leader"
    )
    edges = pair_links.union(cohort_links).union(intra_cohort_links)
    return _assign_groups(
        edges,
        _count_pair_links(pair_links).union(_count_cohort_links(cohorts, cohort_links)),
    )


def _find_shared_orders(trades: DataFrame) -> DataFrame:
    """Return one row per account and order shared with another account. Midnight (unknown time) is excluded."""
    orders = (
        trades.where(is_buy() & (col("traded_at") != day_start(col("traded_at"))))
        .select("user_id", "ticker", "traded_at", "price_per_share")
        .distinct()
    )
    order_key = ["ticker", "traded_at", "price_per_share"]
    shared_orders = (
        orders.groupBy(*order_key)
        .agg(count("*").alias("buyers"))
        .where(col("buyers") > 1)
    )
    day = col("traded_at").cast("date")
    return skew_safe_join(orders, shared_orders, order_key).select(
        "user_id", struct(*order_key).alias("order"), day.alias("day"), "buyers"
    )


def _pair_accounts_by_order(
    orders: DataFrame, other_orders: DataFrame | None = None
) -> DataFrame:
    """Return (src, dst, day) per pair of an order's buyers, one from `other_orders` if given. Hot keys are salted."""
    num_salts = ceil(col("buyers") / _BUYERS_PER_SALT)
    exploded_salt = explode(sequence(lit(0), num_salts - 1))
    user_salt = pmod(xxhash64("user_id"), num_salts)
    left_orders, pair_filter = (
        (orders, "one < other")
        if other_orders is None
        else (other_orders, "one != other")
    )
    left = left_orders.select(
        col("user_id").alias("one"), "order", "day", exploded_salt.alias("salt")
    )
    right = orders.select(
        col("user_id").alias("other"), "order", user_salt.alias("salt")
    )
    repartitioned_left = left.repartition(
        get_shuffle_partitions(orders.sparkSession), "order", "salt"
    )
    pairs = repartitioned_left.join(right, ["order", "salt"]).where(pair_filter)
    return pairs.select(
        least("one", "other").alias("src"), greatest("one", "other").alias("dst"), "day"
    )


def _build_links(pair_days: DataFrame, min_days: int) -> DataFrame:
    return (
        pair_days.groupBy("src", "dst", "day")
        .agg(F.max("in_crowd").alias("in_crowd"))
        .groupBy("src", "dst")
        .agg(
            count("*").alias("days"),
            (count_if("in_crowd") >= min_days).alias("by_crowds_alone"),
        )
        .where(col("days") >= min_days)
    )


def _find_cohorts(crowded_orders: DataFrame, min_days: int) -> DataFrame:
    """Return (user_id, leader, members) for accounts with crowded orders on at least `min_days` days."""
    # Compute a 128-bit fingerprint of each account's order set without collecting the set.
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "order")) for seed in (1, 2)))
    accounts = (
        crowded_orders.groupBy("user_id")
        .agg(fingerprint.alias("fingerprint"), count_distinct("day").alias("days"))
        .where(col("days") >= min_days)
    )
    cohorts = accounts.groupBy("fingerprint").agg(
        F.min("user_id").alias("leader"), count("*").alias("members")
    )
    return skew_safe_join(accounts, cohorts, ["fingerprint"]).select(
        "user_id", "leader", "members"
    )


def _find_candidate_pairs(orders: DataFrame, min_days: int) -> DataFrame:
    """Return a superset of the account pairs linked by these orders."""
    if min_days < 2:
        return _pair_accounts_by_order(orders).select("src", "dst").distinct()
    orders = truncate_lineage(
        skew_safe_join(orders, orders.groupBy("user_id").count(), ["user_id"])
    )
    exceeds_order_limit = col("count") > _SIGNED_ORDERS
    pairs = _pair_accounts_by_order(
        _find_shared_signatures(orders.where(~exceeds_order_limit))
    )
    if not orders.where(exceeds_order_limit).isEmpty():
        prefixes = truncate_lineage(_apply_prefix_filter(orders, min_days))
        pairs = pairs.union(
            _pair_accounts_by_order(prefixes, prefixes.where(exceeds_order_limit))
        )
    return pairs.select("src", "dst").distinct()


def _find_shared_signatures(orders: DataFrame) -> DataFrame:
    """Like `_find_shared_orders`, but `order` is a hash of two of an account's orders from different days."""
    orders_by_user = orders.groupBy("user_id").agg(
        collect_list(struct("day", xxhash64("order"))).alias("orders")
    )
    signatures = (
        orders_by_user.withColumn("first", explode("orders"))
        .withColumn("second", explode("orders"))
        .where(col("first.day") < col("second.day"))
        .select("user_id", xxhash64("first", "second").alias("order"), "first.day")
    )
    shared_signatures = (
        signatures.groupBy("order")
        .agg(count("*").alias("buyers"))
        .where(col("buyers") > 1)
    )
    return skew_safe_join(signatures, shared_signatures, ["order"])


def _apply_prefix_filter(orders: DataFrame, min_days: int) -> DataFrame:
    """Prune each account's orders to a prefix such that every linked pair still shares at least one order.

    With orders sorted by popularity, the least popular order that a linked pair shares is followed, in
    both accounts, by orders on at least `min_days - 1` other days. The most popular orders can therefore be skipped.
    """
    popularity = struct("buyers", "order")
    daily_max_popularity = orders.groupBy("user_id", "day").agg(
        F.max(popularity).alias("cutoff")
    )
    cutoffs = (
        OrderedGroups.of(daily_max_popularity, ["user_id"], ["cutoff"])
        .reversed()
        .running_sum(days=lit(1))
        .to_frame()
        .where(col("days") == min_days)
        .select("user_id", "cutoff")
    )
    return skew_safe_join(orders, cutoffs, ["user_id"]).where(
        popularity <= col("cutoff")
    )


def _find_shared_order_days(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """Return (src, dst, day) for every order both accounts placed, joining from the account with fewer orders.

    That account's orders are replicated across salt buckets, one for every `_BUYERS_PER_SALT` of its pairs.
    """
    order_counts = orders.groupBy("user_id").count()
    src_has_fewer = col("src_orders") <= col("dst_orders")
    for endpoint in ("src", "dst"):
        pairs = skew_safe_join(
            pairs, order_counts.toDF(endpoint, f"{endpoint}_orders"), [endpoint]
        )
    pairs = truncate_lineage(
        pairs.withColumn(
            "user_id", when(src_has_fewer, col("src")).otherwise(col("dst"))
        )
    )
    salt_counts = pairs.groupBy("user_id").agg(
        ceil(count("*") / _BUYERS_PER_SALT).alias("salts")
    )
    exploded_salt = explode(sequence(lit(0), col("salts") - 1))
    salted_orders = skew_safe_join(orders, salt_counts, ["user_id"]).select(
        "user_id", "order", "day", exploded_salt.alias("salt")
    )
    return (
        skew_safe_join(pairs, salt_counts, ["user_id"])
        .withColumn("salt", pmod(xxhash64("src", "dst"), "salts"))
        .repartition(get_shuffle_partitions(pairs.sparkSession), "user_id", "salt")
        .join(salted_orders, ["user_id", "salt"])
        .withColumn("user_id", when(src_has_fewer, col("dst")).otherwise(col("src")))
        .join(orders, ["user_id", "order"], "left_semi")
        .select("src", "dst", "day")
    )


def _count_pair_links(links: DataFrame) -> DataFrame:
    return symmetrize_edges(links).select(
        col("src").alias("user_id"), lit(1).alias("links")
    )


def _count_cohort_links(cohorts: DataFrame, cohort_links: DataFrame) -> DataFrame:
    """Count each account's links to the other members of its cohort and to all members of linked cohorts."""
    cohort_sizes = cohorts.where(col("user_id") == col("leader")).select(
        "leader", "members"
    )
    neighbour_sizes = (
        symmetrize_edges(cohort_links)
        .join(cohort_sizes.toDF("dst", "members"), "dst")
        .select("src", "members")
    )
    link_counts = (
        cohort_sizes.union(neighbour_sizes)
        .groupBy("leader")
        .agg((F.sum("members") - 1).alias("links"))
    )
    return skew_safe_join(cohorts, link_counts, ["leader"]).select("user_id", "links")


def _assign_groups(edges: DataFrame, link_counts: DataFrame) -> DataFrame:
    members = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    degrees = link_counts.groupBy("user_id").agg(F.sum("links").alias("direct_links"))
    enriched_members = skew_safe_join(members, groups, ["component"]).join(
        degrees, "user_id"
    )
    return enriched_members.select("user_id", "group_id", "group_size", "direct_links")
