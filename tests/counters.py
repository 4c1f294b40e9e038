"""Helpers for collecting Spark task input metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of input records its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
