"""Replay stored tables through a streaming job in their original arrival order."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from telemill.runtime.files import SharedPath
from telemill.runtime.parallel import run_concurrently
from telemill.runtime.scratch import create_scratch_folder
from telemill.sources.landing import Landing, read_feed
from telemill.streaming.runner import StreamOptions


class Replay:
    """Replays landing table rows unchanged, in batches split at the arrival times in `cuts`."""

    def __init__(
        self, landing: Landing, tables: Sequence[str], cuts: Sequence[datetime]
    ):
        self._landing = landing
        self._tables = tables
        self._cuts = sorted(cuts)
        self._folder = create_scratch_folder(landing.spark, "replay")
        self.checkpoint = f"{self._folder}/checkpoint"
        for table in tables:
            SharedPath(landing.spark, self._location(table)).make_folder()

    def feed(self, table: str) -> DataFrame:
        """Return a streaming DataFrame of the table's replayed rows."""
        return read_feed(self._landing.spark, self._folder, table)

    def deliveries(self) -> Iterator[None]:
        """Write the next batch of every table on each iteration."""
        for start, end in pairwise([None, *self._cuts, None]):
            write_tasks = [
                partial(self._land, table, start, end) for table in self._tables
            ]
            run_concurrently(self._landing.spark, write_tasks)
            yield

    def run(self, start_query: Callable[[StreamOptions], StreamingQuery]) -> None:
        """After each batch is written, restart the query from its checkpoint and let it catch up."""
        for _ in self.deliveries():
            start_query(StreamOptions(self.checkpoint, once=True)).awaitTermination()

    def run_nonstop(
        self, start_query: Callable[[StreamOptions], StreamingQuery]
    ) -> None:
        """Start the query once and keep it running until all batches are processed."""
        query = start_query(StreamOptions(self.checkpoint, poll_minutes=0))
        try:
            for _ in self.deliveries():
                query.processAllAvailable()
        finally:
            query.stop()

    def _land(self, table: str, start: datetime | None, end: datetime | None) -> None:
        df = getattr(self._landing, table)
        arrival_time = col(
            "received_at" if "received_at" in df.columns else "fetched_at"
        )
        if start is not None:
            df = df.where(arrival_time >= start)
        if end is not None:
            df = df.where(arrival_time < end)
        df.write.mode("append").parquet(self._location(table))

    def _location(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"
