"""Shared runner for the streaming jobs."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlex.session import with_setting
from ledgerlex.sources.batch_table import BatchTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes micro-batches to ``table`` with exactly-once semantics.

    Micro-batch n is written as batch n of the table, after the optional ``prepare`` transform.
    On restart, Spark replays an uncommitted micro-batch with the same ID and input, overwriting
    any partial output. No job sets a watermark, so late rows are never dropped.
    Keyed tables are compacted periodically. ``settings`` apply only to this query.
    """

    updates: DataFrame
    table: BatchTable
    prepare: Callable[[DataFrame, int], DataFrame] | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    compact_every: int = 50

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(self._store)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        with ExitStack() as stack:
            for name, value in self.settings.items():
                stack.enter_context(
                    with_setting(self.updates.sparkSession, name, value)
                )
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(
            self.prepare(batch_df, batch_id) if self.prepare else batch_df, batch_id
        )
        if self.table.key and batch_id % self.compact_every == 0:
            # The current batch may still be replayed, so only compact earlier batches.
            self.table.compact(through=batch_id - 1)
