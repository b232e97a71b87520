"""Helper for collecting Spark stage metrics in tests."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stage_metrics(
    spark: SparkSession, metric_name: str, action: Callable[[], object]
) -> list[int]:
    """Run `action` and return the given metric, such as `shuffleWriteBytes`, for each stage it triggers."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return [
        getattr(jvm_context.statusStore().lastStageAttempt(stage_id), metric_name)()
        for stage_id in tracked_ids
    ]
