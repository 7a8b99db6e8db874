"""Helpers for collecting task metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def counting_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Log events to ``folder/events`` and yield input row counts per stage, populated on exit."""
    records_read = Counter()
    with _capture_events(spark, folder) as events:
        yield records_read
    for event in events:
        if "Task Metrics" in event:
            records_read[event["Stage ID"]] += event["Task Metrics"]["Input Metrics"][
                "Records Read"
            ]


@contextmanager
def counting_shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Log events to ``folder/events`` and yield shuffle write row counts per stage, populated on exit."""
    records_written = Counter()
    with _capture_events(spark, folder) as events:
        yield records_written
    for event in events:
        if "Task Metrics" in event:
            records_written[event["Stage ID"]] += event["Task Metrics"][
                "Shuffle Write Metrics"
            ]["Shuffle Records Written"]


@contextmanager
def sizing_window_tasks(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Log events to ``folder/events`` and yield shuffle read row counts per window task, populated on exit."""
    task_sizes, window_stage_ids = [], set()
    with _capture_events(spark, folder) as events:
        yield task_sizes
    for event in events:
        if "Stage Info" in event and any(
            '"Window"' in rdd.get("Scope", "")
            for rdd in event["Stage Info"]["RDD Info"]
        ):
            window_stage_ids.add(event["Stage Info"]["Stage ID"])
        elif "Task Metrics" in event and event["Stage ID"] in window_stage_ids:
            task_sizes.append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )


@contextmanager
def sizing_tasks(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Log events to ``folder/events`` and yield shuffle read row counts for every task, populated on exit."""
    task_sizes = []
    with _capture_events(spark, folder) as events:
        yield task_sizes
    for event in events:
        if "Task Metrics" in event:
            task_sizes.append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )


@contextmanager
def _capture_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        events.extend(map(json.loads, log_file))
