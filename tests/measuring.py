"""Helpers for collecting I/O and shuffle metrics from Spark's status store."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class WorkMetrics(NamedTuple):
    """Counts of rows read from files or caches, written to files, and shuffled.

    ``per_task`` is the mean number of shuffled rows per task, in the stage where that is highest.
    """

    read: int
    written: int
    shuffled: int
    per_task: float


def measure_work(spark: SparkSession, action: Callable[[], object]) -> WorkMetrics:
    group_id = uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return measure_job_group(spark, group_id)


def force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def measure_job_group(spark: SparkSession, group_id: str) -> WorkMetrics:
    """Return the metrics for a job group. A streaming query uses its run id as the group id."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return WorkMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(
            (stage.shuffleReadRecords() / max(1, stage.numTasks()) for stage in stages),
            default=0,
        ),
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
