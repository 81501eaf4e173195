"""Helpers for collecting Spark stage metrics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Completed task count and shuffle records written for a stage."""

    tasks: int
    shuffled_rows: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            stages.append(
                StageMetrics(stage.numCompleteTasks(), stage.shuffleWriteRecords())
            )


def shuffled_rows(spark: SparkSession, job: Callable, data_dir: str) -> list[int]:
    """Run a job and return the number of shuffle records written by each stage."""
    with stages_run(spark) as stages:
        job(spark, data_dir).write.format("noop").mode("append").save()
    return [stage.shuffled_rows for stage in stages]
