"""Order history mining: product substitutes, sequential patterns and similar users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.mining.affinity import compute_support_threshold
from basketry.operators.baskets import (
    build_basket_sequences,
    build_baskets,
    explode_products,
    get_primary_aisles,
    purchases,
    with_users,
)
from basketry.operators.minhash import find_similar_sets
from basketry.operators.pairs import split_into_tiles
from basketry.operators.scans import Scan, Scanner, scan_per_group
from basketry.operators.skew import find_skewed_keys, salted_join
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.star import StarSchema


def substitutes(star: StarSchema, min_users: int = 3) -> DataFrame:
    """Find same-aisle product pairs where one replaced the other in a user's next basket."""
    basket_sequences = build_basket_sequences(star.orders, star.lines)
    aisles = get_primary_aisles(star.products)

    def diff_baskets(left_col: str, right_col: str, output_col: str) -> DataFrame:
        product = F.explode(F.array_except(left_col, right_col)).alias("product_id")
        with_aisles = basket_sequences.select("order_id", "user_id", product).join(
            aisles, "product_id"
        )
        return with_aisles.withColumnRenamed("product_id", output_col)

    dropped = diff_baskets("previous_products", "products", "from_product_id")
    added = diff_baskets("products", "previous_products", "to_product_id")
    return (
        dropped.join(added.hint("merge"), ["order_id", "aisle_id", "user_id"])
        .groupBy("from_product_id", "to_product_id", "aisle_id")
        .agg(F.count("*").alias("switches"), F.count_distinct("user_id").alias("users"))
        .filter(F.col("users") >= min_users)
    )


def purchase_sequences(
    star: StarSchema, min_users: int = 10, min_support: float = 0.05
) -> DataFrame:
    """Mine frequent sequences of two or three products across users' orders.

    Full user histories are never collected. Whether a precedes b depends only on the first order
    with a and the last with b, so each user is reduced to one first/last span per frequent product.
    """
    user_baskets = materialize(
        with_users(build_baskets(star.lines), star.orders, by=["order_number"]), "owned"
    )
    total_users = user_baskets.select("user_id").distinct().count()
    threshold = compute_support_threshold(total_users, min_users, min_support)
    spans = materialize(_compute_purchase_spans(user_baskets, threshold), "spans")

    def count_frequent(user_patterns: DataFrame) -> DataFrame:
        counts = user_patterns.groupBy(user_patterns.columns).agg(
            F.count("*").alias("users")
        )
        return counts.filter(F.col("users") >= threshold)

    products = materialize(
        count_frequent(spans.select("product_id")), "frequent_products"
    )
    profiles = (
        spans.join(products, "product_id", "left_semi")
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("product_id", "first", "last")).alias("spans"))
    )
    profiles = materialize(profiles, "profiles")
    ordered_pairs = (
        split_into_tiles(profiles, "spans")
        .withColumn("a", F.explode("tile_rows"))
        .withColumn("b", F.explode("tile_columns"))
        .filter("a.first < b.last")
    )
    pairs = count_frequent(
        ordered_pairs.selectExpr("a.product_id AS a", "b.product_id AS b")
    )
    pairs = materialize(pairs, "frequent_pairs")
    triples = count_frequent(
        _find_sequential_triples(
            with_profiles(user_baskets, products, profiles), pairs.select("a", "b")
        )
    )
    sequences = pairs.selectExpr("array(a, b) AS product_ids", "users").unionByName(
        triples.selectExpr("array(a, b, c) AS product_ids", "users")
    )
    return sequences.withColumn("support", F.col("users") / total_users)


def lookalike_users(
    star: StarSchema, min_products: int = 10, min_jaccard: float = 0.5
) -> DataFrame:
    """Find pairs of users with similar product sets, such as two accounts in one household."""
    product_sets = (
        purchases(star.orders, star.lines)
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.collect_set("product_id").alias("members"))
        .filter(F.size("members") >= min_products)
    )
    return find_similar_sets(product_sets, min_jaccard).toDF(
        "user_a", "user_b", "shared", "jaccard"
    )


def with_profiles(
    user_baskets: DataFrame, products: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join each purchase of ``products`` to its user's profile and add ``number_before``.

    ``number_before`` is the number of the user's previous order containing the product. Each row is
    later exploded over the profile, so the join is salted to spread skewed users across partitions.
    """
    previous_order_scan = Scan(
        ["user_id", "product_id"],
        ["order_number", "order_id"],
        previous={"number_before": F.col("order_number")},
    )

    def add_previous_order(baskets: DataFrame, scanner: Scanner) -> DataFrame:
        return scanner(
            _explode_purchases(baskets).join(products, "product_id", "left_semi"),
            previous_order_scan,
        )

    skewed_keys = find_skewed_keys(_explode_purchases(user_baskets), "user_id")
    return salted_join(
        scan_per_group(user_baskets, "user_id", add_previous_order),
        profiles,
        "user_id",
        skewed_keys,
    )


def _explode_purchases(user_baskets: DataFrame) -> DataFrame:
    return user_baskets.select(
        "user_id", "order_number", "order_id", explode_products()
    )


def _compute_purchase_spans(user_baskets: DataFrame, min_purchases: int) -> DataFrame:
    """Return each user's ``first`` and ``last`` order number per product meeting ``min_purchases``."""
    user_purchases = _explode_purchases(user_baskets)
    frequent_products = (
        user_purchases.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_purchases)
    )
    return (
        user_purchases.join(
            materialize(frequent_products, "selling_products"),
            "product_id",
            "left_semi",
        )
        .groupBy("user_id", "product_id")
        .agg(F.min("order_number").alias("first"), F.max("order_number").alias("last"))
    )


def _find_sequential_triples(
    middle_purchases: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return one row per user and purchase sequence (a, b, c) whose three pairs are all frequent.

    Each sequence is anchored on the user's earliest purchase of b after their first purchase of a.
    """
    return (
        middle_purchases.withColumn("opener", F.explode("spans"))
        .filter(
            "opener.first < order_number AND coalesce(number_before <= opener.first, true)"
        )
        .selectExpr(
            "opener.product_id AS a", "product_id AS b", "order_number", "spans"
        )
        .join(pairs, ["a", "b"], "left_semi")
        .withColumn("closer", F.explode("spans"))
        .filter("closer.last > order_number")
        .selectExpr("a", "b", "closer.product_id AS c")
        .join(pairs.toDF("b", "c"), ["b", "c"], "left_semi")
        .join(pairs.toDF("a", "c"), ["a", "c"], "left_semi")
    )


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitutes in the data lake to suggest when a product is out of stock."""
    return substitutes(read_lake_star(spark, data_dir))


def frequent_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent purchase sequences from the data lake's order histories."""
    return purchase_sequences(read_lake_star(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs in the data lake whose product sets have a Jaccard index of at least 0.5."""
    return lookalike_users(read_lake_star(spark, data_dir))
