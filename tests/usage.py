"""Measure the resource usage of Spark jobs from the session's stage metrics."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4


class ResourceUsage(NamedTuple):
    shuffled_bytes: int
    shuffled_rows: int
    stage_memory: int


def measure_resource_usage(spark, action: Callable[[], object]) -> ResourceUsage:
    """Return total shuffle writes for the jobs ``action`` triggers, and the highest peak execution
    memory (sorts, aggregations and joins) of any stage, summed across that stage's tasks.
    """
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return ResourceUsage(
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(stage.peakExecutionMemory() for stage in stages),
    )
