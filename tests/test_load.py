"""Star schema loads are validated, range-partitioned and atomic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketry.errors import RequiredValueError, SchemaMismatchError
from basketry.functions.ranges import IdRanges
from basketry.plans.ingest import ingest
from basketry.plans.load import create_fact, load_fact, load_star
from basketry.schemas import FACT_LINE, FACT_ORDER, FACTS, TRAIN_LINES
from basketry.sources.lake import Lake, raw_zone
from basketry.sources.scratch import create_local_dataframe
from basketry.sources.warehouse import create_scratch_warehouse
from tests.comparing import to_multiset
from tests.measuring import measure_work
from tests.snapshots import EDGE_IDS, order, write_files, write_snapshot


@pytest.fixture(scope="module")
def loaded(spark, messy_shop):
    warehouse = create_scratch_warehouse(spark)
    for _ in range(2):
        load_star(spark, messy_shop, warehouse.name)
    return warehouse


def load_train_lines(warehouse, folder, **columns):
    write_snapshot(folder, order_products_prior=[(1, 2, 1, 0)])
    pq.write_table(pa.table(columns), folder / f"{TRAIN_LINES.table}.parquet")
    with warehouse.change() as draft:
        load_fact(draft, Lake(warehouse.spark, str(folder)), FACT_LINE)


@pytest.mark.parametrize("fact", FACTS.values(), ids=FACTS)
def test_loaded_and_quarantined_rows_reconcile_with_lake(
    spark, loaded, messy_shop, fact
):
    stored, quarantined, staged = (
        spark.table(f"{loaded.name}.{name}").select(fact.schema.names)
        for name in (fact.name, fact.quarantine, fact.staging)
    )
    lake_rows = to_multiset(Lake(spark, messy_shop).read(*fact.entities))
    assert not quarantined.isEmpty()
    assert (
        to_multiset(stored) + to_multiset(quarantined)
        == to_multiset(staged)
        == lake_rows
    )
    assert all(messy_shop in file for file in staged.inputFiles())


@pytest.mark.parametrize("fact", FACTS.values(), ids=FACTS)
def test_files_are_range_partitioned_and_sorted(loaded, fact):
    paths = [Path(urlparse(file).path) for file in loaded.read(fact.name).inputFiles()]
    assert len(paths) == len({path.parent for path in paths}) > 3
    for path in paths:
        columns = pq.ParquetFile(path).read().to_pydict()
        [(range_key, subfolder)] = {
            fact.ranges.cell_holding(value) for value in columns[fact.range_id]
        }
        partition = "__HIVE_DEFAULT_PARTITION__" if range_key is None else range_key
        assert path.parts[-3:-1] == (
            f"{fact.range_column}={partition}",
            f"subfolder={subfolder}",
        )
        assert columns[fact.sort_columns[0]] == sorted(columns[fact.sort_columns[0]])


def test_ingest_updates_staging_immediately_and_leaves_facts_unchanged(
    spark, warehouse, tmp_path
):
    lake_path = str(tmp_path / "lake")

    def ingest_order(order_id):
        csv_text = ",".join(FACT_ORDER.schema.names) + f"\n{order_id},1,prior,1,2,9,\n"
        ingest(
            spark,
            write_files(tmp_path / str(order_id), {"orders.csv": csv_text}),
            lake_path,
        )

    def read_order_ids(table):
        return [
            row.order_id for row in spark.table(f"{warehouse.name}.{table}").collect()
        ]

    ingest_order(1)
    load_star(spark, lake_path, warehouse.name)
    ingest_order(2)
    with pytest.raises(OSError), raw_zone(spark, lake_path).change() as draft:
        draft.append("orders", draft.read("orders"))
        raise OSError("stopped before publishing")
    assert (read_order_ids("stg_order"), read_order_ids("fact_order")) == ([2], [1])
    assert read_order_ids("stg_order_product") == []
    # The scan reads both release records, but only the current one of the three written versions.
    assert measure_work(spark, lambda: read_order_ids("stg_order")).read == 3


def test_strict_load_rolls_back_on_null_in_required_column(spark, warehouse, tmp_path):
    valid_snapshot = write_snapshot(
        tmp_path / "good", basket_orders=[order(1, 1)], aisles=[(1, "old")]
    )
    orders_with_null = [order(2, 2), order(3, None)]
    invalid_snapshot = write_snapshot(
        tmp_path / "bad", basket_orders=orders_with_null, aisles=[(1, "new")]
    )
    load_star(spark, valid_snapshot, warehouse.name, strict=True)
    with pytest.raises(RequiredValueError, match="1 rows"):
        load_star(spark, invalid_snapshot, warehouse.name, strict=True)
    assert to_multiset(warehouse.star().orders) == to_multiset([order(1, 1)])
    assert to_multiset(spark.table(f"{warehouse.name}.stg_order")) == to_multiset(
        [order(1, 1)]
    )
    assert to_multiset(spark.table(f"{warehouse.name}.dim_aisle")) == to_multiset(
        [(1, "old")]
    )


def test_columns_are_matched_by_name_and_cast_losslessly(warehouse, tmp_path):
    int32_ids = pa.array([7], pa.int32())
    load_train_lines(
        warehouse,
        tmp_path,
        reordered=[1.0],
        product_id=int32_ids,
        add_to_cart_order=[3],
        order_id=[5],
    )
    assert to_multiset(warehouse.star().lines) == to_multiset(
        [(1, 2, 1, 0), (5, 7, 3, 1)]
    )


@pytest.mark.parametrize(
    ("flag", "failure", "complaint"),
    [
        ({"reordered": [1.5]}, Exception, "reordered cannot hold 1.5"),
        ({"reordered": [1e30]}, Exception, "reordered cannot hold"),
        ({"reordered": ["1"]}, SchemaMismatchError, "reordered is string"),
        ({}, SchemaMismatchError, "missing columns: reordered"),
    ],
)
def test_rejects_lossy_casts_and_schema_mismatches(
    warehouse, tmp_path, flag, failure, complaint
):
    ids = {"order_id": [5], "product_id": [7], "add_to_cart_order": [3]}
    with pytest.raises(failure, match=complaint):
        load_train_lines(warehouse, tmp_path, **ids, **flag)
    assert not warehouse.latest().tables


def test_create_fact_creates_empty_typed_table_only_if_missing(
    spark, warehouse, loaded
):
    create_fact(warehouse, FACT_ORDER)
    create_fact(loaded, FACT_ORDER)
    created, existing = (
        spark.table(f"{w.name}.fact_order") for w in (warehouse, loaded)
    )
    assert created.dtypes == existing.dtypes
    assert created.isEmpty() and not existing.isEmpty()


@pytest.mark.parametrize("ranges", [IdRanges(), IdRanges(-10, 100_000, 7)])
def test_python_and_spark_assign_ids_to_same_partition(spark, ranges):
    ids = create_local_dataframe(spark, [(value,) for value in EDGE_IDS], "id bigint")
    range_by_id = dict(ids.select("id", ranges.column("id")).collect())
    assert range_by_id == {value: ranges.holding(value) for value in EDGE_IDS}
    subpartition_by_id = dict(ids.select("id", ranges.cell("id")).collect())
    assert subpartition_by_id == {
        value: ranges.cell_holding(value) for value in EDGE_IDS
    }
