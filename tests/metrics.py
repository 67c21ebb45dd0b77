"""Collect per-stage I/O and shuffle metrics from Spark's status store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    """Input records, output records, and shuffle write records and bytes, with one entry per stage."""

    read: list[int]
    written: list[int]
    shuffled: list[int]
    shuffled_bytes: list[int]


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run ``action`` and return the metrics of its stages. No other Spark jobs may run concurrently."""
    context = spark.sparkContext._jsc.sc()

    def list_stages() -> list:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)

    # Stages are listed newest first.
    baseline_stage_id = next((stage.stageId() for stage in list_stages()), -1)
    action()
    metrics = StageMetrics([], [], [], [])
    for stage in list_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.read.append(stage.inputRecords())
        metrics.written.append(stage.outputRecords())
        metrics.shuffled.append(stage.shuffleWriteRecords())
        metrics.shuffled_bytes.append(stage.shuffleWriteBytes())
    return metrics
