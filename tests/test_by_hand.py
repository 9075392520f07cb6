"""Check jobs against hand-computed results on synthetic data, independently of the reference SQL."""

from __future__ import annotations

from datetime import timedelta

import pytest

from basketry.analytics import dashboard, orders, products, shoppers, sketches
from basketry.models import (
    aisles,
    embeddings,
    missions,
    order_gaps,
    recommendations,
    reorders,
    segments,
)
from basketry.plans import catalog, sample
from basketry.quality import facts, lake
from basketry.streaming import live_lines, live_orders, trends
from tests.comparing import to_multiset
from tests.running import start_cases
from tests.snapshots import WEEK_START, make_message, order, write_snapshot

TEA, MILK, SOAP, LOOSE, UNKNOWN = 1, 2, 3, 4, 9
# User 10 placed orders 13, 11 and 12 in sequence. User 20 skips order_number 2 and duplicates 3.
SHOP = {
    "basket_orders": [
        (13, 10, "prior", 1, 0, 8, None),
        (11, 10, "prior", 2, 0, 9, 5.0),
        (11, 10, "prior", 2, 0, 9, 5.0),
        (12, 10, "train", 3, 1, 8, 7.0),
        (21, 20, "prior", 1, 7, 8, 4.0),
        (22, 20, "Prior", 3, 1, 9, 2.0),
        (23, 20, "test", 3, 1, 9, 1.0),
        (31, None, "prior", 1, 0, 8, None),
    ],
    "order_products_prior": [
        (13, MILK, 2, 0),
        (13, TEA, 1, 0),
        (11, TEA, 1, 1),
        (11, TEA, 1, 1),
        (21, TEA, 1, 1),
        (21, SOAP, 1, 0),
        (22, LOOSE, 3, 0),
        (99, TEA, 1, 0),
    ],
    "order_products_train": [
        (12, TEA, 1, 1),
        (12, MILK, 2, 0),
        (12, UNKNOWN, 0, 0),
        (12, None, 3, 0),
    ],
    "products": [
        (TEA, "Tea", 1, 1),
        (TEA, "Tea", 1, 1),
        (MILK, "Milk", 1, 1),
        (SOAP, "Soap", 1, 2),
        (LOOSE, "Loose", 7, 2),
    ],
    "aisles": [(1, "front")],
    "departments": [(1, "food"), (2, "home"), (2, "Home")],
    "order_feed": [
        make_message(1, 0.5, order(41, 10, 4)),
        make_message(2, 0.75, order(42, 10, 5), late_hours=2),
        make_message(3, 30, order(41, 10, 4)),
        make_message(4, 0.25, order(43, 20, 4), late_hours=50),
        make_message(5, 0.25, order(44, None)),
    ],
    "line_feed": [
        make_message(1, 1.5, (41, TEA, 1, 1)),
        make_message(2, 1.5, (41, TEA, 1, 1), late_hours=60),
        make_message(3, 1.75, (41, MILK, 1, 0), late_hours=30),
        make_message(4, 0, (43, MILK, 1, 1)),
        make_message(5, 6, (45, UNKNOWN, 1, 0)),
        make_message(6, 0, (43, None, 2, 0)),
    ],
    "product_feed": [
        make_message(1, 1.75, (MILK, "Whole milk", 1, 1)),
        make_message(2, 7, (9, "New", 1, 1)),
    ],
}


def timestamp_at(hours):
    return WEEK_START + timedelta(hours=hours)


EXPECTED = {
    live_orders.stream_match_lines_to_orders: [
        (1, 1, 41, TEA, 10),
        (2, 1, 41, TEA, 10),
        (3, None, 41, MILK, None),
        (4, 4, 43, MILK, 20),
        (5, None, 45, UNKNOWN, None),
    ],
    live_orders.stream_user_latest_order: [
        (10, 42, 5, 2, 9, timestamp_at(0.75), 2),
        (20, 43, 4, 2, 9, timestamp_at(0.25), 1),
    ],
    live_lines.stream_load_order_lines: [
        (timestamp_at(1.5), 41, TEA, 1, 1),
        (timestamp_at(1.75), 41, MILK, 1, 0),
        (timestamp_at(0), 43, MILK, 1, 1),
        (timestamp_at(6), 45, UNKNOWN, 1, 0),
    ],
    live_lines.stream_reordered_percentage: [(MILK, 2, 50.0), (UNKNOWN, 1, 0.0)],
    trends.stream_hourly_orders: [
        (timestamp_at(0), 2, 1, 1),
        (timestamp_at(30), 1, 1, 0),
    ],
    trends.stream_department_demand: [
        *((timestamp_at(start), 1, 2, 2) for start in (-18, -12, -6, 0)),
        *((timestamp_at(start), None, 1, 1) for start in (-12, -6, 0, 6)),
    ],
    catalog.lines_with_catalog_as_of: [
        (1, timestamp_at(1.5), 41, TEA, 1, "Tea", 1, 1, True),
        (2, timestamp_at(1.5), 41, TEA, 1, "Tea", 1, 1, True),
        (3, timestamp_at(1.75), 41, MILK, 2, "Whole milk", 1, 1, True),
        (4, timestamp_at(0), 43, MILK, 1, "Milk", 1, 1, False),
        (5, timestamp_at(6), 45, UNKNOWN, None, None, None, None, None),
    ],
    dashboard.dash_totals: [(6, 2, 11, 36.36)],
    dashboard.dash_orders_by_hour: [(8, 3, 0.5), (9, 3, 0.5)],
    dashboard.dash_orders_by_dow: [(0, 2, 2 / 6), (1, 3, 3 / 6), (7, 1, 1 / 6)],
    dashboard.dash_orders_by_department: [
        (1, "food", 4, 2),
        (2, "home", 2, 1),
        (2, "Home", 2, 1),
    ],
    dashboard.dash_reorder_rate_by_department: [
        (1, "food", 8, 50.0),
        (2, "home", 2, 0.0),
        (2, "Home", 2, 0.0),
    ],
    dashboard.dash_top_products: [
        (1, TEA, "Tea", 4, 66.67),
        (2, MILK, "Milk", 2, 0.0),
        (3, SOAP, "Soap", 2, 0.0),
    ],
    shoppers.user_first_last_order: [(10, 13, 1, 12, 3, 3), (20, 21, 1, 23, 3, 3)],
    shoppers.user_engagement: [
        (10, 3, 7, 3, 7 / 3, 3 / 7, 1.0),
        (20, 3, 3, 3, 1.5, 1 / 3, 1.0),
    ],
    shoppers.user_order_timeline: [
        (10, 13, 1, 1, None, 0),
        (10, 11, 2, 2, 5, 5),
        (10, 12, 3, 3, 7, 12),
        (20, 21, 1, 1, 4, 0),
        (20, 22, 3, 2, 2, 2),
        (20, 23, 3, 3, 1, 3),
    ],
    shoppers.user_retention_curve: [(3, 2, 2, 1.0, 0.0)],
    shoppers.user_product_history: [
        (10, TEA, 3, 1, 3, 0, 3, 1.0),
        (10, MILK, 2, 1, 3, 0, 1, 2 / 3),
        (10, UNKNOWN, 1, 3, 3, 0, 1, 1.0),
        (20, TEA, 1, 1, 1, 1, 1, 0.5),
        (20, SOAP, 1, 1, 1, 1, 1, 0.5),
        (20, LOOSE, 1, 2, 2, 0, 1, 1.0),
    ],
    shoppers.buy_again_list: [(10, 1, TEA, 3, 3), (10, 2, MILK, 2, 3)],
    orders.order_cart_sequence: [
        (13, [TEA, MILK], 2, 0),
        (11, [TEA, TEA], 2, 2),
        (12, [UNKNOWN, TEA, MILK], 3, 1),
        (21, [TEA, SOAP], 2, 1),
        (22, [LOOSE], 1, 0),
        (99, [TEA], 1, 0),
    ],
    orders.consecutive_basket_overlap: [
        (10, 11, 13, 1, 0, 1, 0.5),
        (10, 12, 11, 1, 2, 0, 1 / 3),
        (20, 22, 21, 0, 1, 2, 0.0),
    ],
    products.product_retention: [
        (TEA, 2, 1, 3, 2, 2 / 3),
        (MILK, 1, 1, 1, 0, 0.0),
        (SOAP, 1, 0, 1, 0, 0.0),
        (LOOSE, 1, 0, 0, 0, None),
        (UNKNOWN, 1, 0, 0, 0, None),
    ],
    products.product_repurchase_days: [(TEA, 2, 6.0, 6.0), (MILK, 1, 12.0, 12.0)],
    sketches.approx_buyers_by_category: [
        *(("product", product_id, 1) for product_id in (MILK, SOAP, LOOSE)),
        ("product", TEA, 2),
        ("aisle", 1, 2),
        ("aisle", 7, 1),
        ("department", 1, 2),
        ("department", 2, 1),
        ("total", None, 2),
    ],
    lake.dq_repeated_keys: [
        ("order", 11, None, 2, 1),
        ("line", 11, TEA, 2, 1),
        ("product", TEA, None, 2, 1),
        ("department", 2, None, 2, 2),
    ],
    lake.dq_orphan_keys: [
        ("line_order", 99, 1),
        ("line_product", UNKNOWN, 1),
        ("line_product", None, 1),
        ("product_aisle", 7, 1),
        ("order_line", 31, 1),
    ],
    lake.dq_value_rules: [
        ("eval_set", 8, 1),
        ("order_number", 8, 0),
        ("order_dow", 8, 1),
        ("order_hour_of_day", 8, 0),
        ("days_since_prior_order", 6, 0),
        ("add_to_cart_order", 12, 1),
        ("reordered", 12, 0),
        ("line_file", 11, 1),
    ],
    facts.dq_report_coverage: [
        (TEA, 6, 1, 0, 0, 5, 4 / 6, 4 / 5),
        (MILK, 2, 0, 0, 0, 2, 0.0, 0.0),
        (SOAP, 1, 0, 0, 0, 1, 0.0, 0.0),
        (LOOSE, 1, 0, 0, 1, 0, 0.0, None),
        (UNKNOWN, 1, 0, 1, 0, 0, 0.0, None),
    ],
    facts.dq_order_sequence: [(20, 3, 1, 1, 1)],
    facts.dq_cart_positions: [(21, 1, 0, 1, 0), (22, 3, 2, 0, 0), (12, 2, 0, 0, 1)],
    facts.dq_reordered_flag: [(20, 21, 1, TEA, 1, 0), (10, 12, 3, MILK, 0, 1)],
    facts.dq_aisle_departments: [(1, 1, 2, 8, True), (1, 2, 1, 1, False)],
}
# (filter condition, columns, expected rows) for jobs whose output is only partly predictable.
EXPECTED_PARTS = {
    lake.dq_column_profile: (
        "column_name IN ('user_id', 'department')",
        "*",
        [
            ("basket_orders", "user_id", 8, 1, 2, 10, 20, True, False),
            ("departments", "department", 3, 0, 3, None, None, False, True),
        ],
    ),
    reorders.predict_reorders: (
        "probability BETWEEN 0 AND 1",
        "user_id order_id product_id",
        [(10, 12, TEA), (10, 12, MILK), (20, 23, TEA), (20, 23, SOAP)],
    ),
    order_gaps.predict_next_order_gap: (
        "predicted_days <= 30",
        "user_id order_id",
        [(20, 23)],
    ),
    recommendations.recommend_new_products: (
        "true",
        "user_id product_id",
        [(10, SOAP), (20, MILK)],
    ),
    segments.segment_users: ("distance = 0", "user_id purchases", [(10, 5), (20, 3)]),
    aisles.predict_product_aisle: (
        "known_aisle_id IS NULL",
        "*",
        [(LOOSE, None, False, 1)],
    ),
    embeddings.product_embeddings: (
        "forall(embedding, x -> x = 0)",
        "product_id",
        [(LOOSE,)],
    ),
    embeddings.related_products: (
        f"product_id = {MILK} AND rank < 3",
        "related_id",
        [(SOAP,), (UNKNOWN,)],
    ),
    missions.basket_topics: (
        "true",
        "order_id",
        [(n,) for n in (11, 12, 13, 21, 22, 99)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    snapshot = write_snapshot(tmp_path_factory.mktemp("by_hand"), **SHOP)

    def check_output(job):
        condition, columns, expected = EXPECTED_PARTS.get(job) or (
            "true",
            "*",
            EXPECTED[job],
        )
        assert to_multiset(
            job(spark, snapshot).filter(condition).select(columns.split())
        ) == to_multiset(expected)

    yield from start_cases(request, check_output)


@pytest.mark.parametrize("job", [*EXPECTED_PARTS, *EXPECTED])
def test_job_output_matches_hand_computed_rows(outcomes, request, job):
    outcomes[request.node.name].result()


def test_percentage_rounds_half_up(spark, tmp_path):
    # 1/32 is exactly 3.125%, which half-even rounding would turn into 3.12.
    lines = [(n, TEA, 1, int(n == 0)) for n in range(32)]
    snapshot = write_snapshot(tmp_path, order_products_prior=lines)
    assert dashboard.dash_totals(spark, snapshot).first().reordered_percentage == 3.13


def test_default_sample_keeps_ten_percent_of_users_with_full_history(spark, tmp_path):
    order_rows = [order(n, n // 2) for n in range(4_000)]
    lines = [(n // 3, TEA, 1, 0) for n in range(12_000)]
    snapshot = write_snapshot(
        tmp_path, basket_orders=order_rows, order_products_prior=lines
    )
    history_sizes = to_multiset(
        [row[1:] for row in sample.sample_user_histories(spark, snapshot).collect()]
    )
    assert history_sizes == {(2, 6): pytest.approx(200, abs=50)}
