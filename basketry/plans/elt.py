"""The end-to-end ELT pipeline (ingest, load, report) and a resumable warehouse build."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.tables import union_all
from basketry.plans.ingest import ingest
from basketry.plans.load import load_dimension, load_fact, load_star
from basketry.plans.reports import (
    REORDER_REPORT,
    USER_REPORT,
    rebuild_reports,
    store_reorder_report,
    store_user_report,
)
from basketry.schemas import DIMENSIONS, FACTS
from basketry.sources.archive import CATALOG_ARCHIVE, ORDER_ARCHIVE, restore_landing
from basketry.sources.lake import Lake
from basketry.sources.scratch import new_scratch_folder
from basketry.sources.store import Draft
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse

logger = logging.getLogger(__name__)

BUILD_METADATA_KEY = "build"
RETRY_DELAY_SECONDS = 5.0

Step = Callable[[Draft], None]


def run_elt(
    spark: SparkSession,
    landing_folder: str,
    lake_folder: str,
    warehouse_name: str,
    strict: bool = False,
) -> DataFrame:
    """Run ingest, load and report, stopping at the first failure. Returns the file report."""
    file_report = ingest(spark, landing_folder, lake_folder)
    load_star(spark, lake_folder, warehouse_name, strict)
    rebuild_reports(spark, warehouse_name)
    return file_report


def build_steps(lake: Lake, strict: bool = False) -> dict[str, Step]:
    """Map each table of a full build to the step that writes it, in dependency order."""
    fact_step = partial(load_fact, lake=lake, strict=strict)
    return {
        **{name: partial(load_dimension, lake=lake, name=name) for name in DIMENSIONS},
        **{name: partial(fact_step, fact=fact) for name, fact in FACTS.items()},
        USER_REPORT: store_user_report,
        REORDER_REPORT: store_reorder_report,
    }


def run_build(
    warehouse: Warehouse,
    build_id: str,
    steps: Mapping[str, Step],
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Publish each step's table in order, skipping those this build has already completed.

    A table and its completion marker are published in the same release, so a run can be safely
    interrupted at any point. A failed step is retried once. A new ``build_id`` reruns all steps.
    """
    with warehouse.change() as draft:
        build = draft.notes.get(BUILD_METADATA_KEY)
        if build is None or build["id"] != build_id:
            build = {"id": build_id, "runs": 0, "finished": {}}
        draft.notes[BUILD_METADATA_KEY] = {**build, "runs": build["runs"] + 1}
    if build["finished"]:
        # The previous run may have stopped between publishing a table and updating its view.
        warehouse.register_views()
    for table, step in steps.items():
        if table in build["finished"]:
            logger.info("%s was finished in run %s", table, build["finished"][table])
            continue
        try:
            _publish_step(warehouse, table, step)
        except Exception:
            logger.warning(
                "%s failed; trying again in %s s", table, retry_delay, exc_info=True
            )
            time.sleep(retry_delay)
            _publish_step(warehouse, table, step)


def build_summary(warehouse: Warehouse) -> DataFrame:
    """Return the run number and row count for each completed table of the latest build."""
    release = warehouse.latest()
    return union_all(
        release.read(table).agg(
            F.lit(table).alias("table_name"),
            F.lit(run_number).alias("built_in_run"),
            F.count("*").alias("row_count"),
        )
        for table, run_number in release.notes[BUILD_METADATA_KEY]["finished"].items()
    )


def _publish_step(warehouse: Warehouse, table: str, step: Step) -> None:
    with warehouse.change() as draft:
        step(draft)
        build = draft.notes[BUILD_METADATA_KEY]
        draft.notes[BUILD_METADATA_KEY] = {
            **build,
            "finished": {**build["finished"], table: build["runs"]},
        }


def elt_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs on a snapshot's archived files and return the reorder report."""
    landing = restore_landing(spark, data_dir, ORDER_ARCHIVE, CATALOG_ARCHIVE)
    warehouse = create_scratch_warehouse(spark)
    run_elt(spark, landing, new_scratch_folder(spark, "lake"), warehouse.name)
    return warehouse.read(REORDER_REPORT)
