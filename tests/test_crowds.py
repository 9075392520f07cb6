"""A hot product in every basket and a guest user with a third of the orders cause no task skew."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from basketry.analytics.orders import basket_overlaps
from basketry.mining.histories import with_profiles
from basketry.operators.baskets import build_baskets, orders_per_product, with_users
from basketry.operators.pairs import count_stripes, split_into_tiles
from basketry.schemas import LINE_FEED, ORDER_FEED
from basketry.session import GROUP_LIMIT_SETTING
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import create_local_dataframe, materialize
from basketry.star import StarSchema
from basketry.streaming.live_orders import join_line_and_order_messages
from tests.measuring import largest_task_share
from tests.snapshots import BAG, GUEST, make_message, order, write_snapshot

ORDERS, BASKET_SIZE = 900, 4


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    rng = Random(1)
    orders = [
        order(n, GUEST if n % 3 == 0 else 2 + n // 6, n + 1) for n in range(ORDERS)
    ]
    lines = [
        (n, product, position, 0)
        for n in range(ORDERS)
        for position, product in enumerate(
            [BAG, *rng.sample(range(2, 400), BASKET_SIZE - 1)]
        )
    ]
    folder = tmp_path_factory.mktemp("crowded")
    return write_snapshot(folder, basket_orders=orders, order_products_prior=lines)


@pytest.fixture
def star(spark, crowded_shop, as_if_huge, configure):
    configure(GROUP_LIMIT_SETTING, 100)
    return read_lake_star(spark, crowded_shop)


def test_partial_pair_counts_are_balanced_across_products(star):
    sorted_baskets = build_baskets(star.lines).withColumn(
        "products", F.sort_array("products")
    )
    stripes = count_stripes(
        split_into_tiles(sorted_baskets, "products", True),
        orders_per_product(sorted_baskets),
    )
    partner_counts = dict(stripes.groupBy("a").agg(F.sum(F.size("partners"))).collect())
    assert BAG not in partner_counts and max(partner_counts.values()) < 0.01 * sum(
        partner_counts.values()
    )


def test_profile_join_spreads_skewed_user_across_partitions(star):
    user_baskets = materialize(
        with_users(build_baskets(star.lines), star.orders, by=["order_number"]), "owned"
    )
    profiles = star.orders.groupBy("user_id").count()
    joined = with_profiles(user_baskets, star.lines.select("product_id"), profiles)
    with_partition_ids = materialize(
        joined.withColumn("task", F.spark_partition_id()), "joined"
    )
    sizes = (
        with_partition_ids.where(F.col("user_id") == GUEST)
        .groupBy("task")
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == ORDERS // 3 * BASKET_SIZE and sizes.max() < 0.3 * sizes.sum()


def test_message_join_spreads_placeholder_order_across_tasks(spark, as_if_huge):
    lines = create_local_dataframe(
        spark, [make_message(n, 0, (0, n, 1, 0)) for n in range(800)], LINE_FEED.schema
    )
    orders = create_local_dataframe(
        spark, [make_message(1, 0.5, order(0, GUEST))], ORDER_FEED.schema
    )
    joined = join_line_and_order_messages(
        lines.withColumnRenamed("feed_id", "line_feed_id"), orders, parts=64
    )
    assert joined.count() == 800 and largest_task_share(joined) < 0.3


def test_basket_overlaps_scans_lines_once_with_skewed_user(spark, star):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    lines = star.lines.mapInArrow(count_scanned_rows, star.lines.schema)
    instrumented_star = StarSchema(
        lambda name: lines if name == "fact_order_product" else star.table(name)
    )
    assert basket_overlaps(instrumented_star).collect()
    assert rows_scanned.value == ORDERS * BASKET_SIZE
