"""A streaming table sink with exactly-once semantics.

After an interruption, Spark replays the last micro-batch. Merges and overwrites are idempotent.
Appends commit the batch ID together with their rows, so a replayed batch is skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from balancete.filesystem import HadoopPath
from balancete.scratch import temporary_stages
from balancete.sources.tables import QuarantineHandler, Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with its streaming query ID and batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    def append_once(
        self,
        df: DataFrame,
        table: Table,
        quarantine_fn: QuarantineHandler | None = None,
    ) -> None:
        """Append ``df`` unless this batch has already been committed to the table."""
        if table.marks.get(self.stream_id, -1) < self.number:
            table.append(df, {self.stream_id: self.number}, quarantine_fn)


def start(
    stream_df: DataFrame,
    target: Table,
    batch_handler: Callable[[MicroBatch], object],
    trigger_interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch, checkpointing in the target table's directory.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and terminates, which suits scheduled runs.
    """
    checkpoint_dir = f"{target.path}/checkpoint"

    @temporary_stages()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_metadata = json.loads(
            HadoopPath(target.spark, f"{checkpoint_dir}/metadata").read_text()
        )
        batch_handler(MicroBatch(batch_df, query_metadata["id"], batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()
