"""Collect stage metrics from Spark's status store."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def measured(spark):
    """Yield metric totals for the stages run in a ``with`` block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield totals
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    for stage_id in {
        stage_id for job_id in job_ids for stage_id in _stages_of(tracker, job_id)
    }:
        stage = context.statusStore().lastStageAttempt(stage_id)
        totals["read_rows"] += stage.inputRecords()
        totals["shuffled_rows"] += stage.shuffleWriteRecords()
        totals["shuffled_bytes"] += stage.shuffleWriteBytes()
        totals["writers_memory"] += (
            stage.peakExecutionMemory() if stage.outputBytes() else 0
        )


def _stages_of(tracker, job_id):
    job_info = tracker.getJobInfo(job_id)
    return job_info.stageIds if job_info else []
