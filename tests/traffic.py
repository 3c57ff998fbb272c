"""Helpers for collecting shuffle metrics from the Spark jobs run in a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def shuffle_write_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)


def shuffle_write_records(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)
