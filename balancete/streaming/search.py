"""Stream processing for name search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from balancete.jobs.merging import merge_rows
from balancete.plans.search import aggregate_hourly_traffic
from balancete.scratch import stage
from balancete.sources.tables import Table
from balancete.streaming.sink import MicroBatch, start


def count_hourly_requests(
    requests_df: DataFrame, target: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly request counts, counting late or duplicated requests exactly once.

    Without a watermark, ``dropDuplicates`` would keep every request in the state store indefinitely.
    Deduplicated requests are stored in a table instead. Duplicates share a timestamp, so each batch
    reads only the affected day partitions and recomputes their hourly counts.
    """
    requests_df = requests_df.withColumn("day", col("requested_at").cast("date"))
    seen_table = target.companion("seen_requests").create(
        requests_df.schema, partition_by=["day"]
    )
    target.create(aggregate_hourly_traffic(seen_table.read_partitions([])).schema)

    def update_counts(batch: MicroBatch) -> None:
        batch_df = stage(batch.rows.distinct())
        (days,) = batch_df.agg(collect_set(col("day").cast("string"))).first()
        batch.append_once(
            batch_df.join(seen_table.read_partitions(days), "request_id", "left_anti"),
            seen_table,
        )
        merge_rows(
            aggregate_hourly_traffic(seen_table.read_partitions(days)),
            target,
            ["hour_start"],
        )

    return start(requests_df, target, update_counts, trigger_interval)
