"""Loads shuffle only rows that are not already clustered in the lake, and compress their output."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from basketry.plans import load
from basketry.plans.elt import build_steps, run_build
from basketry.schemas import FACT_LINE
from basketry.sources.lake import Lake, read_lake_star
from basketry.sources.store import TableStore
from tests.comparing import to_multiset
from tests.measuring import measure_work
from tests.snapshots import order, write_snapshot

FIRST_IDS = (0, FACT_LINE.ranges.end)
SORTED_LINES = [
    (first_id + n, n % 7 + position, position, n % 2)
    for first_id in FIRST_IDS
    for n in range(1_500)
    for position in range(1, 41)
]
LATE = [(250_000, 1, 1, 0), (250_000, 1, 1, 0), (-5, 2, 1, 0), SORTED_LINES[0]]
TRAIN = [(7, 3, 41, 0), (250_001, 3, 1, 0), SORTED_LINES[0]]
INCOMPLETE = [(None, 1, 1, 0), (7, None, 42, 0)]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("shop"),
        basket_orders=[order(7, 1)],
        order_products_prior=SORTED_LINES + LATE + INCOMPLETE,
        order_products_train=TRAIN,
    )


def open_parquet_files(df):
    return [pq.ParquetFile(urlparse(file).path) for file in df.inputFiles()]


def test_resumed_build_does_not_shuffle_presorted_lines(spark, shop, warehouse):
    steps = build_steps(Lake(spark, shop))
    run_build(warehouse, "nightly", dict(list(steps.items())[:4]))
    metrics = measure_work(spark, lambda: run_build(warehouse, "nightly", steps))
    assert metrics.shuffled < len(SORTED_LINES) / 10
    assert to_multiset(warehouse.star().lines) == to_multiset(
        SORTED_LINES + LATE + TRAIN
    )
    assert to_multiset(warehouse.read(FACT_LINE.quarantine)) == to_multiset(INCOMPLETE)
    subpartitions = []
    for file in open_parquet_files(warehouse.read(FACT_LINE.name)):
        columns = file.read().to_pydict()
        [subpartition] = set(map(FACT_LINE.ranges.cell_holding, columns["order_id"]))
        assert columns["add_to_cart_order"] == sorted(columns["add_to_cart_order"])
        subpartitions.append(subpartition)
    assert to_multiset(subpartitions) == {
        (0, 0): 2,
        (2, 0): 1,
        (None, 4): 1,
        (None, 999): 1,
    }


def test_task_over_sort_limit_falls_back_to_shuffle(spark, shop, monkeypatch):
    monkeypatch.setattr(load, "MOST_SORTED_ROWS", len(SORTED_LINES) - 1)
    unclustered, clustered = load.split_by_clustering(
        read_lake_star(spark, shop).lines, FACT_LINE
    )
    assert clustered is None and unclustered.count() == len(SORTED_LINES + LATE + TRAIN)


@pytest.mark.parametrize(("named", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_configured(
    spark, tmp_path, configure, named, used
):
    if named:
        configure("spark.sql.parquet.compression.codec", named)
    with TableStore(spark, str(tmp_path)).change() as draft:
        [file] = open_parquet_files(
            draft.replace("numbers", spark.range(10).coalesce(1))
        )
    assert file.metadata.row_group(0).column(0).compression == used
