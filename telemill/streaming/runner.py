"""Run a job on each micro-batch of a stream with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.times import MINUTE_MS
from telemill.plans.settings import Schedule
from telemill.runtime.scratch import scratch_scope
from telemill.sinks import Marks, Target


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger settings. With `once`, the stream stops when caught up."""

    checkpoint: str
    once: bool = False
    poll_minutes: float = Schedule.poll_minutes


def start_stream(
    source: DataFrame,
    target: Target,
    options: StreamOptions,
    process_batch: Callable[[DataFrame, Marks], object],
) -> StreamingQuery:
    """Call `process_batch(batch, marks)` on each micro-batch; its last commit must include `marks`.

    On restart, Spark replays the in-flight batch. The batch is skipped if the target already has
    its commit markers.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        query_id = target.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        marks = {f"stream/{query_id}": batch_id}
        if target.has_reached(marks):
            return
        # Readers have had a full trigger interval to finish with the files the last batch replaced.
        target.vacuum()
        with scratch_scope():
            process_batch(batch, marks)
        target.tidy()

    interval = f"{round(options.poll_minutes * MINUTE_MS)} milliseconds"
    trigger = {"availableNow": True} if options.once else {"processingTime": interval}
    writer = source.writeStream.foreachBatch(process_batch_once).trigger(**trigger)
    return writer.option("checkpointLocation", options.checkpoint).start()


def get_step_markers(marks: Marks, step: str) -> Marks:
    """Return the commit markers for one step of a batch that has multiple commits."""
    return {f"{name}/{step}": batch_id for name, batch_id in marks.items()}
