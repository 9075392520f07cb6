"""Data quality checks on raw lake data, to run before a warehouse load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from basketry.functions.measures import total, valid_gap_days
from basketry.operators.skew import apply_with_single_shuffle
from basketry.operators.tables import union_all
from basketry.schemas import (
    AISLES,
    DEPARTMENTS,
    ENTITIES,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)
from basketry.sources.lake import Lake
from basketry.sources.scratch import create_local_dataframe

VALUE_TYPES = ("bigint", "double", "string")


def column_profile(lake: Lake) -> DataFrame:
    """Profile every column: row count, null count, exact distinct count and integer min/max.

    A required column fails if it contains nulls. All values go through a single aggregation,
    tagged with a compact column index instead of the table and column names.
    """
    columns = [(entity, field) for entity in ENTITIES for field in entity.schema]
    unpivoted = union_all(
        lake.read(entity).select(
            F.inline(
                F.array(
                    [
                        _build_value_struct(columns.index((entity, f)), f)
                        for f in entity.schema
                    ]
                )
            )
        )
        for entity in ENTITIES
    )
    is_null = F.expr(" AND ".join(f"as_{dtype} IS NULL" for dtype in VALUE_TYPES))
    column_stats = (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min("as_bigint").alias("min_value"),
            F.max("as_bigint").alias("max_value"),
        )
    )
    column_metadata = create_local_dataframe(
        lake.spark,
        [
            (i, entity.table, f.name, not f.nullable)
            for i, (entity, f) in enumerate(columns)
        ],
        "number int, table_name string, column_name string, required boolean",
    )
    passed = ~F.col("required") | (F.col("null_count") == 0)
    return (
        column_metadata.join(column_stats, "number", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .select("table_name", "column_name", *column_stats.columns[1:], "required")
        .withColumn("passed", passed)
    )


def repeated_keys(lake: Lake) -> DataFrame:
    """Find duplicate keys and count their distinct rows as ``variants``.

    A single variant means harmless exact duplicates; multiple variants fan out report rows.
    """
    lines = lake.read(PRIOR_LINES, TRAIN_LINES).dropna(subset="order_id")
    find_duplicate_lines = partial(
        _find_duplicate_keys, "line", ["order_id", "product_id"]
    )
    return union_all(
        [
            _find_duplicate_keys("order", ["order_id"], lake.read(ORDERS)),
            apply_with_single_shuffle(lines, "order_id", find_duplicate_lines),
            _find_duplicate_keys("product", ["product_id"], lake.read(PRODUCTS)),
            _find_duplicate_keys("aisle", ["aisle_id"], lake.read(AISLES)),
            _find_duplicate_keys(
                "department", ["department_id"], lake.read(DEPARTMENTS)
            ),
        ]
    ).select("entity", "id", "second_id", "copies", "variants")


def orphan_keys(lake: Lake) -> DataFrame:
    """Find unmatched join keys, which inner joins silently drop, with the row count for each."""
    orders = lake.read(ORDERS)
    products = lake.read(PRODUCTS)
    lines = lake.read(PRIOR_LINES, TRAIN_LINES)
    orders_requiring_lines = orders.filter(F.col("eval_set").isin("prior", "train"))
    return union_all(
        [
            _find_orphan_keys("line_order", lines, orders, "order_id"),
            _find_orphan_keys("line_product", lines, products, "product_id"),
            _find_orphan_keys("product_aisle", products, lake.read(AISLES), "aisle_id"),
            _find_orphan_keys(
                "product_department", products, lake.read(DEPARTMENTS), "department_id"
            ),
            _find_orphan_keys("order_line", orders_requiring_lines, lines, "order_id"),
        ]
    )


def value_rules(lake: Lake) -> DataFrame:
    """Count values outside their documented range, which type and null checks do not catch."""
    order_rules = {
        "eval_set": F.col("eval_set").isin("prior", "train", "test"),
        "order_number": F.col("order_number") >= 1,
        "order_dow": F.col("order_dow").between(0, 6),
        "order_hour_of_day": F.col("order_hour_of_day").between(0, 23),
        "days_since_prior_order": valid_gap_days().isNotNull(),
    }
    line_rules = {
        "add_to_cart_order": F.col("add_to_cart_order") >= 1,
        "reordered": F.col("reordered").isin(0, 1),
    }
    return union_all(
        [
            _check_columns(lake.read(ORDERS), order_rules),
            _check_columns(lake.read(PRIOR_LINES, TRAIN_LINES), line_rules),
            _check_line_files(lake),
        ]
    )


def _build_value_struct(column_index: int, field: StructField) -> Column:
    field_type = field.dataType.simpleString()
    value_exprs = [
        f"CAST({field.name if dtype == field_type else 'NULL'} AS {dtype}) AS as_{dtype}"
        for dtype in VALUE_TYPES
    ]
    return F.expr(f"struct({column_index} AS number, {', '.join(value_exprs)})")


def _find_duplicate_keys(entity: str, key: list[str], rows: DataFrame) -> DataFrame:
    variants = rows.dropna(subset=key).groupBy(rows.columns).count()
    return (
        variants.groupBy(
            [F.col(name).alias(alias) for name, alias in zip(key, ("id", "second_id"))]
        )
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .filter(F.col("copies") > 1)
        .withColumn("entity", F.lit(entity))
    )


def _find_orphan_keys(
    relation: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    key_counts = child_df.groupBy(key).agg(F.count("*").alias("row_count"))
    parent_keys = parent_df.select(key).distinct().withColumn("known", F.lit(True))
    # Avoid an anti join: Spark would push it below the aggregate, where the key may be skewed.
    orphans = key_counts.join(parent_keys, key, "left").filter(F.col("known").isNull())
    return orphans.selectExpr(
        f"'{relation}' AS relation", f"{key} AS missing_id", "row_count"
    )


def _check_columns(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    rule_results = [
        F.struct(
            F.lit(column).alias("rule"),
            F.count(column).alias("checked"),
            F.count_if(F.col(column).isNotNull() & ~is_valid).alias("violations"),
        )
        for column, is_valid in rules.items()
    ]
    return rows.agg(F.array(rule_results).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _check_line_files(lake: Lake) -> DataFrame:
    """Check that each line of a known order comes from the file matching the order's eval_set."""
    line_entities = {"prior": PRIOR_LINES, "train": TRAIN_LINES}
    lines = union_all(
        lake.read(entity).select("order_id", F.lit(name).alias("file"))
        for name, entity in line_entities.items()
    )
    eval_set_flags = [
        F.bool_or(F.col("eval_set").eqNullSafe(name)).alias(name)
        for name in line_entities
    ]
    orders = lake.read(ORDERS).groupBy("order_id").agg(*eval_set_flags)
    is_wrong_file = F.expr("NOT if(file = 'prior', prior, train)")
    return (
        lines.groupBy("order_id", "file")
        .count()
        .join(orders, "order_id")
        .agg(
            F.lit("line_file").alias("rule"),
            total("count").alias("checked"),
            total(F.when(is_wrong_file, F.col("count"))).alias("violations"),
        )
    )


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in a lake, showing whether a strict load would pass."""
    return column_profile(Lake(spark, data_dir))


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in a lake and whether their rows are identical."""
    return repeated_keys(Lake(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan keys in a lake, whose rows are dropped from the reports."""
    return orphan_keys(Lake(spark, data_dir))


def dq_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values in a lake have the correct type but violate a validation rule."""
    return value_rules(Lake(spark, data_dir))
