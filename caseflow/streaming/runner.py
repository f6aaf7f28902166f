"""Starting, waiting for and stopping streaming queries."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caseflow import paths

AVAILABLE_NOW = "available-now"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """Apply a trigger: ``available-now`` (read what exists, then stop) or an interval
    such as ``"0 seconds"`` (back-to-back batches) or ``"5 seconds"``."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_query(writer: DataStreamWriter, trigger: str, spark: SparkSession,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` under ``trigger``.

    ``state_partitions`` sets the number of state (shuffle) partitions of a query whose
    checkpoint is new; a restarted query keeps the number recorded in its checkpoint. A
    stream clones the session's settings when it starts, so the setting is applied only
    for the start and the session keeps its own value.
    """
    writer = with_trigger(writer, trigger)
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query that owns ``checkpoint``, once it has started.

    A checkpoint that is built again at the same path belongs to a query with another id.
    """
    return json.loads(paths.read_text(spark, f"{checkpoint}/metadata"))["id"]


def await_all(queries: Iterable[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query has stopped; re-raise the first failure."""
    for query in queries:
        if timeout_s is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_s)
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error


def drain_and_stop(*stages: Iterable[StreamingQuery]) -> None:
    """Let interval-triggered queries read all available input, stage by stage, then stop.

    A later stage reads what an earlier one writes, so each stage is drained only after the
    stages before it.
    """
    stages = [list(stage) for stage in stages]
    for stage in stages:
        for query in stage:
            query.processAllAvailable()
    every = [query for stage in stages for query in stage]
    for query in every:
        query.stop()
    await_all(every)
