"""Capture the Spark job count and the rows read and written by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def capture_spark_metrics(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield a namespace whose ``jobs``, ``rows_read`` and ``rows_written`` are set on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    # Spark may already have evicted skipped stages from its status store.
    retained_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    ]
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]
    metrics.jobs = len(job_ids)
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)
