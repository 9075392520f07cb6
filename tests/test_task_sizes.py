"""Task count scales with order volume while task size stays bounded."""

from __future__ import annotations

import pytest

from basketry.analytics.dashboard import (
    dash_category_drilldown,
    dash_department_time_cube,
)
from basketry.analytics.products import product_retention
from basketry.analytics.shoppers import user_product_history
from basketry.plans.load import create_warehouse_with_fact
from basketry.plans.reports import rpt_order_product
from basketry.quality.facts import dq_cart_positions
from basketry.quality.lake import dq_orphan_keys, dq_repeated_keys
from basketry.schemas import FACT_LINE
from basketry.session import (
    TASK_BYTES_SETTING,
    session_for_data_size,
    get_shuffle_partitions,
)
from basketry.sources.warehouse import Warehouse
from tests.measuring import force_evaluation, measure_work
from tests.snapshots import write_uniform_snapshot

QUERIES = [
    user_product_history,
    dq_repeated_keys,
    dq_orphan_keys,
    dq_cart_positions,
    dash_department_time_cube,
    product_retention,
    dash_category_drilldown,
    rpt_order_product,
]


@pytest.fixture(scope="module")
def shops(tmp_path_factory):
    return [
        write_uniform_snapshot(tmp_path_factory.mktemp("shop"), size)
        for size in (2_000, 8_000)
    ]


@pytest.fixture
def small_tasks(configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    # Otherwise AQE coalesces shuffles this small by core count instead of target partition size.
    configure("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    configure(TASK_BYTES_SETTING, 16_000)


@pytest.mark.parametrize("query", QUERIES)
def test_quadrupling_orders_does_not_double_rows_per_task(
    spark, shops, small_tasks, query
):
    small_metrics, large_metrics = (
        measure_work(spark, lambda path=shop: force_evaluation(query(spark, path)))
        for shop in shops
    )
    assert 0 < large_metrics.per_task < 2 * small_metrics.per_task


def test_warehouse_shuffle_partitions_scale_with_fact_table_size(
    spark, shops, small_tasks
):
    reopened_warehouse = Warehouse(
        spark, create_warehouse_with_fact(spark, shops[1], FACT_LINE).name
    )
    assert get_shuffle_partitions(reopened_warehouse.star().lines.sparkSession) > 10
    assert get_shuffle_partitions(spark) == 2


def test_sizing_reuses_adequate_session_and_preserves_smaller_partition_size(
    spark, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1MB")
    sized_session = session_for_data_size(spark, 2**30)
    assert sized_session.conf.get("spark.sql.files.maxPartitionBytes") == "1MB"
    assert (
        session_for_data_size(spark, 2**20) is spark
        and session_for_data_size(sized_session, 2**30) is sized_session
    )
