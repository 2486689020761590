"""Helpers for measuring the execution memory that Spark tasks use for sorting and hashing."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_peak_write_memory(
    spark: SparkSession, action: Callable[[], object], min_rows: int
) -> int:
    """Return the peak memory in bytes among ``action``'s stages that wrote ``min_rows`` or more."""
    sc = spark.sparkContext
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)

    def iter_stages_newest_first():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        store = sc._jsc.sc().statusStore()
        stages = store.stageList(None, False, False, no_quantiles, None).iterator()
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    peak_memory_bytes = []
    for stage in iter_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        if stage.outputRecords() >= min_rows:
            peak_memory_bytes.append(stage.peakExecutionMemory())
    return max(peak_memory_bytes)


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the max shuffle rows read by an ``action`` task that sorted or hashed and wrote rows."""
    sc = spark.sparkContext
    store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()

    def get_job_ids():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    action()
    shuffle_row_counts = []
    for stage_id in {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = store.taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            metrics = tasks.next().taskMetrics().get()
            write_metrics = metrics.outputMetrics(), metrics.shuffleWriteMetrics()
            if metrics.peakExecutionMemory() and any(
                m.recordsWritten() for m in write_metrics
            ):
                shuffle_row_counts.append(metrics.shuffleReadMetrics().recordsRead())
    return max(shuffle_row_counts)
