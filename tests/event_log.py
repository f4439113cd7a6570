"""Capture Spark's event log to inspect the plans and task metrics of a block of code."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


class CapturedEvents:
    """Spark events captured in a ``recorded`` block, available after the block exits."""

    def __init__(self):
        self.events: list[dict] = []

    def operators(self) -> list[str]:
        """Return the operators of every physical plan, including plans that write staged tables."""
        nodes = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        for node in nodes:
            nodes.extend(node["children"])
        return [node["simpleString"] for node in nodes]

    def per_task(self, group: str, metric: str) -> list[list[int]]:
        """Return the per-task values of a metric, grouped by stage."""
        values_by_stage = defaultdict(list)
        for event in self.events:
            if "Task Metrics" in event:
                values_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"][group][metric]
                )
        return list(values_by_stage.values())

    def rows_read(self) -> int:
        return sum(map(sum, self.per_task("Input Metrics", "Records Read")))

    def n_passes(self, n_rows: int) -> int:
        """Count full scans of ``n_rows`` rows, ignoring stages that read fewer rows."""
        rows_per_stage = map(sum, self.per_task("Input Metrics", "Records Read"))
        return sum(n_read // n_rows for n_read in rows_per_stage)

    def rows_written(self) -> int:
        return sum(map(sum, self.per_task("Output Metrics", "Records Written")))

    def largest_shuffle(self) -> list[int]:
        """Return the number of rows written by each task in the largest shuffle."""
        return max(
            self.per_task("Shuffle Write Metrics", "Shuffle Records Written"), key=sum
        )


@contextmanager
def recorded(spark, scratch: Path) -> Iterator[CapturedEvents]:
    """Capture Spark events in a ``with`` block, writing the event log under ``scratch``."""
    log_dir = scratch / f"events-{uuid.uuid4().hex}"
    captured = CapturedEvents()
    log_dir.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    settings = context.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        settings.set(name, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "run",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        settings,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield captured
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    captured.events = [
        json.loads(line) for line in (log_dir / "run").read_bytes().splitlines()
    ]
