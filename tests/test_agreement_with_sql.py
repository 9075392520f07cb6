"""Jobs with exact results return the same rows as their reference SQL queries."""

from __future__ import annotations

import pytest

from basketry.analytics import dashboard, orders, products, shoppers
from basketry.mining import affinity, cart_paths, histories
from basketry.plans import catalog, elt, ingest, load, merge, refresh, reports
from basketry.quality import csv_files, facts, lake
from basketry.sqltext import load_sql
from basketry.streaming import arrivals, live_lines, live_orders, trends
from tests.comparing import assert_matches_sql
from tests.running import start_cases

STATEMENTS = {
    ingest.ingest_csv_to_lake: "plans/file_verdicts",
    load.load_warehouse: "plans/load_summary",
    reports.build_reports: "plans/report_summary",
    elt.elt_end_to_end: "plans/reorder_report_from_csv",
    load.daily_strict_reload: "plans/strict_reload_attempts",
    reports.rpt_order_product: "plans/user_report",
    reports.rpt_reordered_percentage: "plans/reorder_report",
    ingest.csv_orders_to_lake: "plans/ingested_orders",
    ingest.csv_products_to_lake: "plans/ingested_products",
    csv_files.csv_bad_lines: "quality/bad_lines",
    csv_files.csv_infer_types: "quality/inferred_types",
    load.stage_orders: "plans/staged_orders",
    load.stage_order_lines: "plans/staged_lines",
    load.load_dimensions: "plans/dimension_rows",
    load.load_fact_order: "plans/ranged_orders",
    load.load_fact_order_product: "plans/ranged_lines",
    facts.fact_range_stats: "quality/range_stats",
    reports.order_lines_wide: "plans/wide_lines",
    dashboard.dash_totals: "analytics/headline_totals",
    dashboard.dash_orders_by_hour: "analytics/orders_by_hour",
    dashboard.dash_orders_by_dow: "analytics/orders_by_weekday",
    dashboard.dash_orders_by_department: "analytics/orders_by_department",
    dashboard.dash_reorder_rate_by_department: "analytics/department_reorder_rates",
    dashboard.dash_top_products: "analytics/top_products",
    dashboard.dash_top_products_per_aisle: "analytics/top_products_per_aisle",
    dashboard.dash_category_drilldown: "analytics/category_drilldown",
    dashboard.dash_department_time_cube: "analytics/department_time_cube",
    shoppers.user_first_last_order: "analytics/first_and_last_orders",
    orders.order_cart_sequence: "analytics/cart_sequences",
    merge.merge_orders: "plans/merged_orders",
    merge.merge_order_lines: "plans/merged_lines",
    catalog.dim_product_history: "plans/product_versions",
    catalog.lines_with_catalog_as_of: "plans/lines_with_versions",
    catalog.catalog_export_diff: "plans/catalog_diff",
    refresh.refresh_reports_incremental: "plans/reorder_report_after_feeds",
    lake.dq_column_profile: "quality/column_profile",
    lake.dq_repeated_keys: "quality/repeated_keys",
    lake.dq_orphan_keys: "quality/orphan_keys",
    lake.dq_value_rules: "quality/value_rules",
    facts.dq_report_coverage: "quality/report_coverage",
    facts.dq_order_sequence: "quality/broken_order_sequences",
    facts.dq_cart_positions: "quality/broken_carts",
    facts.dq_reordered_flag: "quality/wrong_reorder_flags",
    facts.dq_aisle_departments: "quality/split_aisles",
    shoppers.user_engagement: "analytics/engagement_profiles",
    shoppers.user_order_timeline: "analytics/order_timelines",
    shoppers.user_retention_curve: "analytics/retention_curve",
    shoppers.user_product_history: "analytics/product_histories",
    orders.basket_size_distribution: "analytics/basket_sizes",
    orders.reorder_rate_by_gap: "analytics/gap_reorder_rates",
    orders.reorder_rate_by_cart_position: "analytics/position_reorder_rates",
    orders.consecutive_basket_overlap: "analytics/basket_overlaps",
    shoppers.buy_again_list: "analytics/favourite_products",
    products.product_retention: "analytics/buyer_retention",
    products.product_repurchase_days: "analytics/repurchase_days",
    products.product_abc_classes: "analytics/abc_classes",
    affinity.product_pair_rules: "mining/pair_rules",
    affinity.bought_together_top: "mining/closest_partners",
    cart_paths.cart_aisle_transitions: "mining/aisle_transitions",
    histories.product_substitutes: "mining/substitutes",
    affinity.frequent_itemsets: "mining/common_itemsets",
    histories.frequent_purchase_sequences: "mining/purchase_sequences",
    affinity.product_bundles: "mining/bundles",
    arrivals.stream_ingest_new_files: "streaming/arrival_summary",
    live_lines.stream_load_order_lines: "streaming/distinct_line_messages",
    live_lines.stream_reordered_percentage: "streaming/live_percentages",
    trends.stream_hourly_orders: "streaming/hourly_orders",
    live_orders.stream_match_lines_to_orders: "streaming/line_matches",
    trends.stream_department_demand: "streaming/department_demand",
    live_orders.stream_user_latest_order: "streaming/latest_orders",
    affinity.approx_frequent_pairs: "mining/common_pairs",
}

# Jobs that switch query plans when the data is skewed by a hot user, order or product key.
SKEW_AWARE = [
    reports.rpt_order_product,
    reports.rpt_reordered_percentage,
    reports.order_lines_wide,
    dashboard.dash_orders_by_department,
    dashboard.dash_category_drilldown,
    dashboard.dash_department_time_cube,
    catalog.dim_product_history,
    lake.dq_repeated_keys,
    facts.dq_cart_positions,
    facts.dq_reordered_flag,
    shoppers.user_engagement,
    shoppers.user_order_timeline,
    shoppers.user_product_history,
    shoppers.buy_again_list,
    orders.order_cart_sequence,
    orders.consecutive_basket_overlap,
    products.product_retention,
    products.product_repurchase_days,
    products.product_abc_classes,
    affinity.bought_together_top,
    affinity.frequent_itemsets,
    cart_paths.cart_aisle_transitions,
    histories.product_substitutes,
    histories.frequent_purchase_sequences,
]


@pytest.fixture(scope="module")
def comparisons(request, spark, huge_session, messy_shop, small_shop, empty_shop):
    snapshots = {
        "messy": messy_shop,
        "small": small_shop,
        "empty": empty_shop,
        "crowded": messy_shop,
    }

    def compare_with_sql(job, shop):
        result_df = job(huge_session if shop == "crowded" else spark, snapshots[shop])
        assert_matches_sql(result_df, load_sql(STATEMENTS[job]), snapshots[shop])

    yield from start_cases(request, compare_with_sql)


@pytest.mark.parametrize("job", SKEW_AWARE)
@pytest.mark.parametrize("shop", ["crowded"])
def test_skew_aware_plan_matches_reference_sql(comparisons, request, shop, job):
    comparisons[request.node.name].result()
