"""Second job: rebuild the star schema from the lake.

Dimensions are copied as is. Facts are read through staging views, validated, partitioned by id
range and sorted. Every load fully overwrites its table, so the job is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.errors import RequiredValueError
from basketry.functions.constraints import has_required_values, build_lossless_casts
from basketry.functions.measures import total
from basketry.operators.tables import union_all
from basketry.schemas import DIMENSIONS, FACT_LINE, FACT_ORDER, FACTS, ORDER_FEED, Fact
from basketry.session import run_in_parallel
from basketry.sources.feeds import split_daily_deliveries, read_feed
from basketry.sources.lake import Lake
from basketry.sources.scratch import create_local_dataframe
from basketry.sources.store import SUBFOLDER, Draft
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse

ATTEMPT_SCHEMA = "delivery_day date, rows_offered bigint, bad_rows bigint, loaded boolean, table_rows bigint"
# Rebalance before writing if the output files would average fewer rows than this.
SMALL_FILE_ROWS = 50_000
# Rebalance before sorting if a task reads more rows than this, e.g. from one huge row group.
MOST_SORTED_ROWS = 5_000_000


def load_star(
    spark: SparkSession, lake_folder: str, warehouse_name: str, strict: bool = False
) -> None:
    """Overwrite the three dimensions, two staging views and two facts in a single release.

    Rows missing a required value go to the fact's quarantine table or, if ``strict``, fail the
    whole load.
    """
    lake = Lake(spark, lake_folder)
    with Warehouse(spark, warehouse_name).change() as draft:
        fact_tasks = [
            partial(load_fact, draft, lake, fact, strict) for fact in FACTS.values()
        ]
        dimension_tasks = [
            partial(load_dimension, draft, lake, name) for name in DIMENSIONS
        ]
        run_in_parallel(spark, fact_tasks + dimension_tasks)


def load_dimension(draft: Draft, lake: Lake, name: str) -> None:
    """Copy a dimension from the lake without cleaning it or changing its schema."""
    draft.replace(name, lake.spark.sql(lake.sql(DIMENSIONS[name])))


def load_fact(draft: Draft, lake: Lake, fact: Fact, strict: bool = False) -> None:
    """Stage a fact from the lake and overwrite its table with the staged rows."""
    replace_fact(draft, fact, stage_fact(draft, lake, fact), strict, scanned=True)


def stage_fact(draft: Draft, lake: Lake, fact: Fact) -> DataFrame:
    """Add the fact's staging view to the release; return its rows as of when ``lake`` was opened.

    The view copies no data and tracks the lake, so later ingests are visible in it immediately.
    """
    sources = {entity: lake.spark.sql(lake.sql(entity)) for entity in fact.entities}
    casts = {
        entity: build_lossless_casts(df.schema, fact.schema)
        for entity, df in sources.items()
    }
    draft.notes[fact.staging] = " UNION ALL ".join(
        f"SELECT {', '.join(casts[entity])} FROM ({lake.sql(entity, following=True)})"
        for entity in fact.entities
    )
    return union_all(df.selectExpr(casts[entity]) for entity, df in sources.items())


def create_fact(warehouse: Warehouse, fact: Fact) -> None:
    """Create an empty table with the fact's schema if it does not exist."""
    with warehouse.change() as draft:
        if fact.name not in draft:
            store_fact(
                draft, fact, create_local_dataframe(warehouse.spark, [], fact.schema)
            )


def replace_fact(
    draft: Draft,
    fact: Fact,
    staged_df: DataFrame,
    strict: bool = False,
    scanned: bool = False,
) -> None:
    """Validate the types and required values of ``staged_df`` and overwrite the fact table.

    Set ``scanned`` if the rows come directly from a file scan, to skip the shuffle for those that
    are already clustered.
    """
    typed_df = staged_df.selectExpr(build_lossless_casts(staged_df.schema, fact.schema))
    is_valid = has_required_values(fact.schema)
    valid_df = typed_df.filter(is_valid)
    unclustered_df, clustered_df = (
        split_by_clustering(valid_df, fact) if scanned else (valid_df, None)
    )
    write_tasks = [partial(store_fact, draft, fact, unclustered_df, clustered_df)]
    if strict:
        if invalid_count := typed_df.filter(~is_valid).count():
            raise RequiredValueError(fact.name, invalid_count)
        draft.drop(fact.quarantine)
    else:
        rejected_df = typed_df.filter(~is_valid).hint("rebalance")
        write_tasks.append(partial(draft.replace, fact.quarantine, rejected_df))
    run_in_parallel(draft.spark, write_tasks)


def store_fact(
    draft: Draft, fact: Fact, rows: DataFrame, placed: DataFrame | None = None
) -> DataFrame:
    """Overwrite the fact with validated ``rows`` and ``placed``, superseding earlier merges."""
    draft.drop(fact.corrections)
    draft.drop(fact.merge_log)
    return draft.replace(
        fact.name, partition_by_range(rows, fact, placed), fact.range_column
    )


def split_by_clustering(
    scanned: DataFrame, fact: Fact
) -> tuple[DataFrame, DataFrame | None]:
    """Split a file scan into rows that need a shuffle and already clustered rows, if any.

    A ``piece`` is the rows of one cell in one input file. Exports sorted by id have large pieces,
    which the reading tasks can write directly as well-sized files. Piece sizes are measured, so
    the input does not have to be sorted.
    """
    piece_id = F.xxhash64(F.input_file_name(), fact.ranges.cell(fact.range_id))
    tagged_df = scanned.withColumn("piece", piece_id)
    large_pieces = (
        tagged_df.groupBy("piece", F.spark_partition_id().alias("task"))
        .count()
        .withColumn("task_rows", F.sum("count").over(Window.partitionBy("task")))
        .groupBy("piece")
        .agg(F.avg("count").alias("file_rows"), F.max("task_rows").alias("task_rows"))
        .filter(f"file_rows >= {SMALL_FILE_ROWS} AND task_rows <= {MOST_SORTED_ROWS}")
        .select("piece")
        .collect()
    )
    if not large_pieces:
        return scanned, None
    large_pieces_df = F.broadcast(
        create_local_dataframe(scanned.sparkSession, large_pieces, "piece bigint")
    )
    unclustered_df, clustered_df = (
        tagged_df.join(large_pieces_df, "piece", how)
        for how in ("left_anti", "left_semi")
    )
    return unclustered_df.drop("piece"), clustered_df.drop("piece")


def partition_by_range(
    rows: DataFrame, fact: Fact, placed: DataFrame | None = None
) -> DataFrame:
    """Add the fact's partition columns and cluster the rows to produce a few sorted files.

    Rebalancing co-locates each cell's rows but splits skewed cells. ``placed`` holds additional
    rows that are already clustered, e.g. from the fact's own files, and skip the shuffle.
    """
    partition_cols = {
        fact.range_column: fact.ranges.column(fact.range_id),
        SUBFOLDER: fact.ranges.subfolder(fact.range_id),
    }
    partitioned_df = rows.withColumns(partition_cols).hint("rebalance", *partition_cols)
    if placed is not None:
        partitioned_df = partitioned_df.unionByName(placed.withColumns(partition_cols))
    return partitioned_df.sortWithinPartitions(*partition_cols, *fact.sort_columns)


def reload_strictly(
    warehouse: Warehouse, fact: Fact, messages_df: DataFrame
) -> DataFrame:
    """Overwrite the fact with each daily delivery in turn and return one row per attempt.

    A single missing required value fails the whole delivery and leaves the table unchanged.
    """
    spark = warehouse.spark
    create_fact(warehouse, fact)
    attempts = []
    for day, delivery_df in split_daily_deliveries(messages_df).items():
        try:
            with warehouse.change() as draft:
                replace_fact(draft, fact, delivery_df, strict=True)
            invalid_count = 0
        except RequiredValueError as exc:
            invalid_count = exc.bad_rows
        input_count, table_count = run_in_parallel(
            spark, [delivery_df.count, warehouse.read(fact.name).count]
        )
        attempts.append(
            (day, input_count, invalid_count, invalid_count == 0, table_count)
        )
    return create_local_dataframe(spark, attempts, ATTEMPT_SCHEMA)


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct ids, quarantined rows and range partitions of each loaded table."""
    release = warehouse.latest()
    summaries = [_summarize_table(name, release.read(name)) for name in DIMENSIONS]
    for fact in FACTS.values():
        staged_df = warehouse.spark.table(f"{warehouse.name}.{fact.staging}")
        rejected_count = (
            release.read(fact.quarantine).count() if fact.quarantine in release else 0
        )
        partition_count = len(set(release.table(fact.name).partitions))
        summaries.append(_summarize_table(fact.staging, staged_df))
        summaries.append(
            _summarize_table(
                fact.name, release.read(fact.name), rejected_count, partition_count
            )
        )
    return union_all(summaries)


def _summarize_table(
    name: str,
    rows: DataFrame,
    rejected_count: int = 0,
    partition_count: int | None = None,
) -> DataFrame:
    id_counts_df = rows.groupBy(F.col(rows.columns[0]).alias("id")).count()
    return id_counts_df.agg(
        F.lit(name).alias("table_name"),
        total("count").alias("row_count"),
        F.count("id").alias("distinct_ids"),
        F.lit(rejected_count).cast("bigint").alias("rejected_rows"),
        F.lit(partition_count).cast("bigint").alias("ranges"),
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lake into a scratch warehouse and summarize the seven tables."""
    warehouse = create_scratch_warehouse(spark)
    load_star(spark, data_dir, warehouse.name)
    return load_summary(warehouse)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lake's dimensions into a scratch warehouse and union them under a common schema."""
    lake = Lake(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.change() as draft:
        run_in_parallel(
            spark, [partial(load_dimension, draft, lake, name) for name in DIMENSIONS]
        )
    dimension_dfs = []
    for name, entity in DIMENSIONS.items():
        id_col, name_col, *foreign_keys = entity.schema.names
        columns = [
            f"'{name}' AS table_name",
            f"{id_col} AS id",
            f"{name_col} AS name",
            *foreign_keys,
        ]
        dimension_dfs.append(warehouse.read(name).selectExpr(columns))
    return union_all(dimension_dfs)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a lake's orders through their staging view, including nulls and duplicates."""
    return _read_staging_view(spark, data_dir, FACT_ORDER)


def stage_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a lake's prior and train order lines through a single staging view."""
    return _read_staging_view(spark, data_dir, FACT_LINE)


def load_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lake's order fact and return the stored rows, including ``user_range``."""
    return create_warehouse_with_fact(spark, data_dir, FACT_ORDER).read(FACT_ORDER.name)


def load_fact_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lake's order line fact and return the stored rows, including ``order_range``."""
    return create_warehouse_with_fact(spark, data_dir, FACT_LINE).read(FACT_LINE.name)


def daily_strict_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict full reload for each day of a recorded order feed and return the outcomes."""
    messages_df = read_feed(spark, data_dir, ORDER_FEED)
    return reload_strictly(create_scratch_warehouse(spark), FACT_ORDER, messages_df)


def create_warehouse_with_fact(
    spark: SparkSession, lake_folder: str, fact: Fact
) -> Warehouse:
    """Create a scratch warehouse and load one fact into it."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.change() as draft:
        load_fact(draft, Lake(spark, lake_folder), fact)
    return warehouse


def _read_staging_view(spark: SparkSession, lake_folder: str, fact: Fact) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    with warehouse.change() as draft:
        stage_fact(draft, Lake(spark, lake_folder), fact)
    return spark.table(f"{warehouse.name}.{fact.staging}")
