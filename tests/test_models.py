"""Test that models beat their baselines on held-out data and handle messy and empty datasets."""

from __future__ import annotations

from itertools import filterfalse, islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.models.aisles import AISLE_QUALITY_TABLE, suggest_aisles
from basketry.models.embeddings import (
    EMBEDDING_QUALITY_TABLE,
    SEARCH_QUALITY_TABLE,
    embed_products,
    find_nearest_products,
)
from basketry.models.missions import (
    MISSION_PRODUCTS_TABLE,
    MISSION_QUALITY_TABLE,
    find_missions,
)
from basketry.models.order_gaps import GAP_QUALITY_TABLE, forecast_gaps
from basketry.models.recommendations import RECOMMENDATION_QUALITY_TABLE, recommend
from basketry.models.reorders import REORDER_QUALITY_TABLE, forecast_reorders
from basketry.models.segments import SEGMENT_PROFILES_TABLE, segment
from basketry.sources.lake import read_lake_star
from basketry.sources.warehouse import create_scratch_warehouse
from basketry.star import StarSchema
from tests.comparing import to_multiset, fetch_sql_rows
from tests.running import start_cases
from tests.snapshots import write_snapshot

PURCHASES_JOIN = "fact_lines JOIN fact_orders USING (order_id)"


def override_tables(star, **tables):
    return StarSchema(lambda name: tables[name] if name in tables else star.table(name))


def has_enough_cases(cases, min_cases, shop):
    """Return whether there are enough cases to evaluate a model. The larger dataset must have enough."""
    assert len(cases) >= min_cases or not shop.endswith("sf0.01")
    return len(cases) >= min_cases


def products_by_user(shop, eval_set):
    query = f"SELECT user_id, list(product_id) FROM {PURCHASES_JOIN} WHERE eval_set = '{eval_set}'"
    return {
        user: set(products)
        for user, products in fetch_sql_rows(f"{query} GROUP BY 1", shop)
    }


def reorders_are_foreseen(warehouse, star, shop):
    query = f"""
        WITH targets AS (
            SELECT user_id, order_id, bool_or(eval_set = 'train') AS is_train
            FROM fact_orders WHERE eval_set IN ('train', 'test') GROUP BY ALL
        ),
        history AS (
            SELECT DISTINCT user_id, product_id
            FROM {PURCHASES_JOIN} ANTI JOIN targets USING (user_id, order_id) WHERE eval_set = 'prior'
        )
        SELECT user_id, order_id, product_id, is_train AND order_id % 5 = 0, is_train,
            (order_id, product_id) IN (SELECT (order_id, product_id) FROM basket_items)
        FROM targets JOIN history USING (user_id)
    """
    ground_truth = fetch_sql_rows(query, shop)
    predictions = forecast_reorders(warehouse, star).collect()
    assert to_multiset([row[:4] for row in predictions]) == to_multiset(
        [row[:4] for row in ground_truth]
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    held_out = {row[:3]: row[5] for row in ground_truth if row[3]}
    if has_enough_cases(held_out, 2_000, shop):
        labels = np.array([held_out[row[:3]] for row in predictions if row.held_out])
        probabilities = pd.Series(
            [row.probability for row in predictions if row.held_out]
        )
        auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
            ~labels
        ).sum()
        base_rate = np.mean([row[5] for row in ground_truth if row[4] and not row[3]])
        loss, baseline_loss = (
            -np.log(np.where(labels, p, 1 - p)).mean()
            for p in (probabilities, base_rate)
        )
        assert auc >= 0.78 and loss <= 0.9 * baseline_loss
        metrics = warehouse.read(REORDER_QUALITY_TABLE).first()
        assert (metrics.area_under_roc, metrics.log_loss) == pytest.approx(
            (auc, loss), abs=1e-3
        )


def gaps_are_foreseen(warehouse, star, shop):
    query = """
        SELECT user_id, order_id, list(eval_set),
            max(days_since_prior_order) FILTER (days_since_prior_order BETWEEN 0 AND 30)
        FROM fact_orders GROUP BY ALL
    """
    orders = fetch_sql_rows(query, shop)
    test_gaps = {row[:2]: row[3] for row in orders if "test" in row[2]}
    predictions = forecast_gaps(warehouse, star).collect()
    assert to_multiset([row[:2] for row in predictions]) == to_multiset(list(test_gaps))
    assert all(0 <= row.predicted_days <= 30 for row in predictions)
    eval_pairs = [
        (row.predicted_days, test_gaps[row[:2]])
        for row in predictions
        if test_gaps[row[:2]] is not None
    ]
    if has_enough_cases(eval_pairs, 300, shop):
        predicted, actual = np.transpose(eval_pairs)
        median_gap = np.median(
            [row[3] for row in orders if "train" in row[2] and row[3] is not None]
        )
        mae = np.abs(predicted - actual).mean()
        assert mae <= 0.9 * np.abs(median_gap - actual).mean()
        assert warehouse.read(
            GAP_QUALITY_TABLE
        ).first().mean_absolute_error == pytest.approx(mae)


def aisles_are_told_from_names(warehouse, star, shop):
    query = """
        SELECT product_id,
            min(aisle_id) FILTER (aisle_id IN (SELECT aisle_id FROM aisles)) AS known,
            known NOTNULL AND product_id % 5 = 0, count(nullif(product_name, '')) > 0
        FROM products WHERE product_id NOTNULL GROUP BY product_id
    """
    predictions = suggest_aisles(warehouse, star).collect()
    actual = [(*row[:3], row.predicted_aisle_id is not None) for row in predictions]
    assert to_multiset(actual) == to_multiset(fetch_sql_rows(query, shop))
    eval_rows = [
        row
        for row in predictions
        if row.held_out and row.predicted_aisle_id is not None
    ]
    if has_enough_cases(eval_rows, 500, shop):
        accuracy = np.mean(
            [row.predicted_aisle_id == row.known_aisle_id for row in eval_rows]
        )
        assert accuracy >= 0.8
        assert warehouse.read(AISLE_QUALITY_TABLE).first().accuracy == pytest.approx(
            accuracy
        )


def recommendations_beat_best_sellers(warehouse, star, shop):
    prior = products_by_user(shop, "prior")
    train = products_by_user(shop, "train")
    buyer_counts = to_multiset(
        [(product,) for products in prior.values() for product in products]
    )
    best_sellers = [
        product
        for (product,) in sorted(
            buyer_counts, key=lambda key: (-buyer_counts[key], key)
        )
    ]
    recs_by_user = dict(
        list(recommend(warehouse, star).orderBy("rank").toPandas().groupby("user_id"))
    )
    assert recs_by_user.keys() == {
        user for user, purchased in prior.items() if len(purchased) < len(buyer_counts)
    }
    hits, baseline_hits = [], []
    for user, recs in recs_by_user.items():
        baseline_recs = list(
            islice(filterfalse(prior[user].__contains__, best_sellers), 10)
        )
        assert list(recs["rank"]) == list(range(1, len(baseline_recs) + 1))
        assert recs.product_id.is_unique and prior[user].isdisjoint(recs.product_id)
        assert all((product,) in buyer_counts for product in recs.product_id)
        assert recs.score.is_monotonic_decreasing and np.isfinite(recs.score).all()
        if new_products := train.get(user, set()) - prior[user]:
            hits.append(not new_products.isdisjoint(recs.product_id))
            baseline_hits.append(not new_products.isdisjoint(baseline_recs))
    if has_enough_cases(hits, 500, shop):
        assert sum(hits) > sum(baseline_hits)
        expected = (len(hits), np.mean(hits), np.mean(baseline_hits))
        assert tuple(
            warehouse.read(RECOMMENDATION_QUALITY_TABLE).first()
        ) == pytest.approx(expected)


def segments_are_about_as_tight_as_the_best_of_ten_runs(warehouse, star, shop):
    query = f"""
        SELECT DISTINCT user_id, order_id, product_id, department_id
        FROM {PURCHASES_JOIN} JOIN products USING (product_id) WHERE department_id NOTNULL
    """
    purchases = pd.DataFrame(
        fetch_sql_rows(query, shop), columns=["user", "order", "product", "part"]
    )
    counts = pd.crosstab(purchases.user, purchases.part)
    assignments = segment(warehouse, star).toPandas().set_index("user_id").sort_index()
    assert assignments.purchases.to_dict() == counts.sum(axis=1).to_dict()
    if assignments.empty:
        return
    shares = counts.div(counts.sum(axis=1), axis=0)

    def compute_distances(centroids):
        return np.linalg.norm(shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2)

    def compute_kmeans_cost(seed):
        previous_labels = None
        labels = compute_distances(shares.sample(8, random_state=seed)).argmin(axis=1)
        while not np.array_equal(previous_labels, labels):
            distances = compute_distances(shares.groupby(labels).mean())
            previous_labels = labels
            labels = distances.argmin(axis=1)
        return (distances.min(axis=1) ** 2).sum()

    segments = shares.groupby(assignments.segment.to_numpy())
    assigned_dists = np.linalg.norm(shares - segments.transform("mean"), axis=1)
    assert assignments.segment.between(
        0, 7
    ).all() and assignments.distance.to_numpy() == pytest.approx(assigned_dists)
    assert (
        np.mean(
            assigned_dists <= compute_distances(segments.mean()).min(axis=1) + 1e-12
        )
        >= 0.95
    )
    assert (assigned_dists**2).sum() <= 1.2 * min(map(compute_kmeans_cost, range(10)))
    sizes = dict(
        warehouse.read(SEGMENT_PROFILES_TABLE).select("segment", "users").collect()
    )
    assert sizes == segments.size().to_dict()


def every_basket_gets_a_mix_of_missions(warehouse, star, shop):
    mixtures = find_missions(warehouse, star).collect()
    baskets = fetch_sql_rows("SELECT DISTINCT order_id FROM fact_lines", shop)
    assert to_multiset([(row.order_id,) for row in mixtures]) == to_multiset(baskets)
    assert np.allclose([sum(row.topic_mix) for row in mixtures], 1)
    assert all(row.topic == np.argmax(row.topic_mix) for row in mixtures)
    if has_enough_cases(mixtures, 10_000, shop):
        metrics = warehouse.read(MISSION_QUALITY_TABLE).first()
        assert metrics.log_loss < metrics.baseline_log_loss - 0.1
        refit_df = find_missions(warehouse, star, tolerance=1e-5).select(
            "order_id", "topic"
        )
        assert warehouse.read(MISSION_QUALITY_TABLE).first().passes > metrics.passes
        assert (
            to_multiset(refit_df) - to_multiset([row[:2] for row in mixtures])
        ).total() < 0.05 * len(mixtures)


def every_product_gets_a_vector(warehouse, star, shop):
    embeddings_df = embed_products(warehouse, star)
    norms = {
        product: np.linalg.norm(vector).round(9)
        for product, vector in embeddings_df.collect()
    }
    assert norms.keys() == {
        product for product, _ in fetch_sql_rows("FROM product_baskets", shop)
    }
    assert set(norms.values()) <= {0, 1}
    related_df = find_nearest_products(warehouse, embeddings_df).where(
        "related_id != product_id"
    )
    assert to_multiset(related_df.select("product_id")) == {
        (key,): 5 for key in norms if norms[key]
    }
    if has_enough_cases(norms, 5_000, shop):
        metrics = warehouse.read(EMBEDDING_QUALITY_TABLE).first()
        assert metrics.win_rate > metrics.baseline_win_rate + 0.1
        assert warehouse.read(SEARCH_QUALITY_TABLE).first().recall >= 0.95
        refit_df = find_nearest_products(
            warehouse, embed_products(warehouse, star, tolerance=4e-4)
        )
        before, after = (
            to_multiset(df.select("product_id", "related_id"))
            for df in (related_df, refit_df)
        )
        assert (before & after).total() >= 0.9 * before.total()


@pytest.fixture(scope="module")
def outcomes(request, spark, messy_shop, larger_shop, empty_shop):
    shops = {"messy": messy_shop, "larger": larger_shop, "empty": empty_shop}

    def run_check(claim, shop):
        claim(
            create_scratch_warehouse(spark),
            read_lake_star(spark, shops[shop]),
            shops[shop],
        )

    yield from start_cases(request, run_check)


@pytest.mark.parametrize(
    "claim",
    [
        recommendations_beat_best_sellers,
        every_product_gets_a_vector,
        every_basket_gets_a_mix_of_missions,
        reorders_are_foreseen,
        segments_are_about_as_tight_as_the_best_of_ten_runs,
        aisles_are_told_from_names,
        gaps_are_foreseen,
    ],
)
@pytest.mark.parametrize("shop", ["larger", "messy", "empty"])
def test_model_passes_quality_checks(outcomes, request, claim, shop):
    outcomes[request.node.name].result()


def with_other_held_out_lines(star):
    held_out = star.orders.where("eval_set = 'train' AND order_id % 5 = 0").collect()
    is_held_out = F.col("order_id").isin([row.order_id for row in held_out])
    product = F.when(is_held_out, 2).otherwise(F.col("product_id"))
    return override_tables(
        star, fact_order_product=star.lines.withColumn("product_id", product)
    )


def with_other_test_gaps(star):
    gap = F.expr("if(eval_set = 'test', 3, days_since_prior_order)")
    return override_tables(
        star, fact_order=star.orders.withColumn("days_since_prior_order", gap)
    )


def with_spaced_capital_names(star):
    name = F.expr("replace(upper(product_name), ' ', '  ')")
    return override_tables(
        star, dim_product=star.products.withColumn("product_name", name)
    )


@pytest.fixture(scope="module")
def reruns(request, spark, small_shop):
    def compare_predictions(model, change):
        star = read_lake_star(spark, small_shop)
        before, after = (
            {
                row[:-1]: row[-1]
                for row in model(create_scratch_warehouse(spark), source).collect()
            }
            for source in (star, change(star))
        )
        assert before and after == pytest.approx(before)

    yield from start_cases(request, compare_predictions)


@pytest.mark.parametrize(
    ("model", "change"),
    [
        (forecast_reorders, with_other_held_out_lines),
        (forecast_gaps, with_other_test_gaps),
        (suggest_aisles, with_spaced_capital_names),
    ],
)
def test_predictions_ignore_held_out_labels_and_name_formatting(
    reruns, request, model, change
):
    reruns[request.node.name].result()


@pytest.fixture(scope="module")
def three_missions(spark, tmp_path_factory):
    """Build a star schema where each basket samples one of three product groups: 0-9, 10-19 or 20-29."""
    rng = Random(7)
    lines = [
        (order_id, order_id % 3 * 10 + product, position, 0)
        for order_id in range(900)
        for position, product in enumerate(rng.sample(range(10), 5), start=1)
    ]
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("missions"), order_products_prior=lines
    )
    return read_lake_star(spark, snapshot_dir)


def test_recovers_synthetic_missions(warehouse, three_missions):
    mixed_basket_df = warehouse.spark.range(4, 14).selectExpr("-1L", "id", "id", "0L")
    star = override_tables(
        three_missions, fact_order_product=three_missions.lines.union(mixed_basket_df)
    )
    mixtures_df = find_missions(warehouse, star, topics=3)
    topic_mix = mixtures_df.where("order_id = -1").first().topic_mix
    assert sorted(topic_mix) == pytest.approx([0, 0.4, 0.6], abs=0.1)
    groups_df = (
        mixtures_df.where("order_id >= 0")
        .selectExpr("topic", "order_id % 3")
        .distinct()
    )
    assert sorted(topic for topic, _ in groups_df.collect()) == [0, 1, 2]
    top_products_df = warehouse.read(MISSION_PRODUCTS_TABLE).where("probability > 0.03")
    assert to_multiset(
        top_products_df.selectExpr("topic", "product_id DIV 10")
    ) == dict.fromkeys(to_multiset(groups_df), 10)


def test_related_products_belong_to_same_mission(warehouse, three_missions):
    embeddings_df = embed_products(warehouse, three_missions, dimensions=3)
    related = find_nearest_products(warehouse, embeddings_df, size=9).collect()
    assert len(related) == 30 * 9
    assert all(row.product_id // 10 == row.related_id // 10 for row in related)


def test_products_only_in_held_out_orders_have_related_products(
    warehouse, three_missions
):
    # Give only the third mission's baskets the order IDs that the evaluation fit holds out.
    order_id = F.expr("5 * order_id + if(product_id >= 20, 0, 1)")
    lines_df = three_missions.lines.withColumn("order_id", order_id)
    star = override_tables(three_missions, fact_order_product=lines_df)
    related_df = find_nearest_products(
        warehouse, embed_products(warehouse, star, dimensions=3), size=9
    )
    assert to_multiset(related_df.selectExpr("product_id", "related_id DIV 10")) == {
        (product, product // 10): 9 for product in range(30)
    }
    assert warehouse.read(EMBEDDING_QUALITY_TABLE).first().held_out_pairs == 0
