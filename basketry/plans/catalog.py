"""Track product catalog changes that a full reload of the dimension would overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.constraints import has_required_values
from basketry.operators.scans import Scan, Scanner, scan_per_group
from basketry.operators.tables import top_per_group, union_all
from basketry.operators.versions import get_latest_messages, upsert
from basketry.plans.ingest import csv_products_to_lake
from basketry.schemas import (
    LINE_FEED,
    LINE_SCHEMA,
    MESSAGE_VERSION,
    PRODUCT_FEED,
    PRODUCT_SCHEMA,
)
from basketry.sources.feeds import read_feed
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse

PRODUCT_HISTORY = "dim_product_history"
PRODUCT_STATES = "dim_product_states"
TRACKED_COLUMNS = ["product_name", "aisle_id", "department_id"]


def update_product_history(
    warehouse: Warehouse, products: DataFrame, messages: DataFrame
) -> None:
    """Update the SCD Type 2 history of each product's name, aisle and department.

    ``products`` provides the initial states and is only used on the first call. All states are
    stored alongside the history, since a late-arriving message can turn a no-op update into a
    change. Versions are rebuilt only for the products that appear in ``messages``.
    """
    updates = messages.dropna(subset="product_id").select(
        *PRODUCT_SCHEMA.names, *MESSAGE_VERSION
    )
    with warehouse.change() as draft:
        is_initial_load = PRODUCT_HISTORY not in draft
        existing = (
            _build_initial_states(products)
            if is_initial_load
            else draft.read(PRODUCT_STATES)
        )
        states = get_latest_messages(
            union_all([updates, existing]), ["product_id", "sent_at"]
        )
        states = draft.replace(PRODUCT_STATES, states)
        if is_initial_load:
            history = build_product_versions(states)
        else:
            affected = states.join(
                updates.select("product_id").distinct(), "product_id", "left_semi"
            )
            history = upsert(
                draft.read(PRODUCT_HISTORY),
                build_product_versions(affected),
                ["product_id"],
            )
        draft.replace(PRODUCT_HISTORY, history)


def build_product_versions(states: DataFrame) -> DataFrame:
    """Assign a version number and validity period to each state that differs from the previous one."""
    keys, order_by = ["product_id"], ["sent_at"]
    state = F.struct(*TRACKED_COLUMNS)

    def assign_versions(group_states: DataFrame, scanner: Scanner) -> DataFrame:
        with_previous = scanner(
            group_states, Scan(keys, order_by, previous={"state_before": state})
        )
        changes = with_previous.filter(~state.eqNullSafe(F.col("state_before")))
        version_scan = Scan(
            keys,
            order_by,
            running={"version": F.lit(1)},
            following={"valid_to": F.col("sent_at")},
        )
        return scanner(changes, version_scan)

    return scan_per_group(states, "product_id", assign_versions).select(
        "product_id",
        F.col("version").cast("int"),
        *TRACKED_COLUMNS,
        F.col("sent_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def with_catalog_as_of(line_messages: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each complete line message to the product version valid when it was sent.

    Lines for an unknown product, or from before its first version, are kept with nulls. Versions
    are first joined to the days on which their product sold, so each line is compared only with
    that day's versions, regardless of history length.
    """
    lines = line_messages.filter(has_required_values(LINE_SCHEMA)).withColumn(
        "day", F.to_date("sent_at")
    )
    daily_versions = history.join(
        lines.select("product_id", "day").distinct(), "product_id"
    ).filter("nvl(date(valid_from) <= day, true) AND nvl(day <= date(valid_to), true)")
    join_condition = F.expr(
        "line.product_id = held.product_id AND line.day = held.day"
        " AND nvl(valid_from <= sent_at, true) AND nvl(sent_at < valid_to, true)"
    )
    # Materialize the versions so Spark can broadcast them if small, or else split skewed products.
    joined = lines.alias("line").join(
        materialize(daily_versions, "versions").alias("held"), join_condition, "left"
    )
    return joined.select(
        "feed_id",
        "sent_at",
        "order_id",
        "line.product_id",
        "version",
        *TRACKED_COLUMNS,
        "is_current",
    )


def catalog_diff(old_products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Return the rows found in only one catalog, labeled ``added``, ``removed`` or ``changed``.

    Null names are treated as empty strings, because CSV cannot distinguish the two.
    """
    combined = old_products.withColumn("side", F.lit("old")).unionByName(
        new_products.withColumn("side", F.lit("new"))
    )
    combined = combined.dropna(subset="product_id").fillna({"product_name": ""})
    presence_flags = [
        F.bool_or(F.col("side") == side).alias(f"in_{side}") for side in ("old", "new")
    ]
    unmatched = (
        combined.groupBy(PRODUCT_SCHEMA.names)
        .agg(*presence_flags)
        .filter("in_old != in_new")
    )
    unmatched = unmatched.selectExpr(
        "if(in_old, 'old', 'new') AS side", *PRODUCT_SCHEMA.names
    )
    change_type = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
    presence_by_id = combined.groupBy("product_id").agg(*presence_flags)
    return unmatched.join(presence_by_id, "product_id").select(
        *unmatched.columns, change_type.otherwise("changed").alias("change")
    )


def _build_initial_states(products: DataFrame) -> DataFrame:
    order_by = [F.asc_nulls_last(name) for name in TRACKED_COLUMNS]
    deduplicated = top_per_group(
        products.dropna(subset="product_id"), "product_id", order_by, 1
    )
    return deduplicated.select(PRODUCT_SCHEMA.names)


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history from a snapshot's catalog and recorded product feed."""
    warehouse = create_scratch_warehouse(spark)
    messages = read_feed(spark, data_dir, PRODUCT_FEED)
    update_product_history(
        warehouse, read_lake_star(spark, data_dir).products, messages
    )
    return warehouse.read(PRODUCT_HISTORY)


def lines_with_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a snapshot's recorded line feed with point-in-time product attributes."""
    messages = read_feed(spark, data_dir, LINE_FEED)
    return with_catalog_as_of(messages, dim_product_history(spark, data_dir))


def catalog_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a snapshot's products against a reload from its archived catalog files."""
    return catalog_diff(
        read_lake_star(spark, data_dir).products, csv_products_to_lake(spark, data_dir)
    )
