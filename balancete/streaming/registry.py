"""Stream processing for registry change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.jobs.merging import merge_rows
from balancete.operators.ranking import first_per_group
from balancete.sources.tables import Table
from balancete.streaming.sink import MicroBatch, start

_RECENCY_COLUMNS = ("changed_at", "seq")
