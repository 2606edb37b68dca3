"""Capture Spark task metrics from an event log during part of a test."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def shuffle_reads(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of shuffle records read by each task."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    records_read = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield records_read
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            records_read.append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
