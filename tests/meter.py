"""Helpers that use Spark task metrics to count the rows a job reads, shuffles and writes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    shuffled_rows: int
    written_rows: int


def collect_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()

    def get_latest_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = context.statusStore().jobsList(None)
        return (
            -1
            if jobs.isEmpty()
            else max(map(int, jobs.head().stageIds().mkString(",").split(",")))
        )

    previous_stage_id = get_latest_stage_id()
    job()
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(previous_stage_id + 1, get_latest_stage_id() + 1)
    ]


def measure_job(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    stages = collect_stages(spark, job)
    return JobMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
    )


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in collect_stages(spark, job))


def rows_per_task(spark: SparkSession, job: Callable[[], object]) -> float:
    """Return the average number of rows per task in the stage with the largest shuffle read."""
    largest_stage = max(
        collect_stages(spark, job), key=lambda stage: stage.shuffleReadRecords()
    )
    return largest_stage.shuffleReadRecords() / largest_stage.numTasks()
