"""Collect input and shuffle metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Total input rows, total shuffle write rows, and the maximum shuffle read rows of any single task."""

    rows_read: int = 0
    rows_shuffled: int = 0
    largest_task: int = 0


def _scala_seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield `WorkloadMetrics` for all stages run inside the block. The metrics are populated on exit."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    status_store = scala_context.statusStore()
    job_ids = range(first_job_id, scala_context.dagScheduler().numTotalJobs())
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in _scala_seq_to_list(status_store.job(job_id).stageIds())
    }:
        stage = status_store.lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        for task in _scala_seq_to_list(
            status_store.taskList(stage_id, stage.attemptId(), stage.numTasks())
        ):
            shuffle_read_rows = (
                task.taskMetrics().get().shuffleReadMetrics().recordsRead()
            )
            metrics.largest_task = max(metrics.largest_task, shuffle_read_rows)
