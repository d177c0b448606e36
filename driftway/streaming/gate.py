"""Decision log of count-triggered cycles, in order of arrival time however the stream delivers it.

The stream's state is one count per hour of arrival. After each micro-batch the log is worked out anew from all counts,
so hours that arrive late or in pieces, restarts and replays lead to the same log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftway.operators.lifecycle import DEFAULT_THRESHOLD
from driftway.plans.storage import overwrite
from driftway.streaming.aggregates import utc_hour_start

LOG = "hour bigint, staged bigint, pending bigint, decision string, cycle bigint, claimed bigint"


def arrivals_by_update_hour(objects: DataFrame) -> DataFrame:
    """Object versions per UTC hour of ``updated_at``."""
    return objects.groupBy(utc_hour_start(F.col("updated_at")).alias("batch")).agg(F.count("*").alias("staged"))


def gate_decisions(hours: DataFrame, opening: int, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """After each hour's arrivals: a cycle that claims all pending rows if there are ``threshold`` of them, else none.

    ``opening`` rows are pending before the first hour. There is one row per hour, so one task walks through them. They
    move there by a shuffle: ``coalesce`` would have that task hold the memory of all partitions that count.
    """
    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, cycles = opening, 0
        for batch in batches:
            rows = []
            for hour, staged in zip(batch["hour"], batch["staged"]):
                pending, due = waiting + staged, waiting + staged >= threshold
                cycles, waiting = cycles + due, 0 if due else pending
                rows.append((hour, staged, pending, "cycle" if due else "buffered", cycles if due else None, pending if due else 0))
            out = pd.DataFrame(rows, columns=["hour", "staged", "pending", "decision", "cycle", "claimed"])
            yield out.astype({"cycle": "Int64"})

    in_order = hours.select(F.unix_seconds("batch").alias("hour"), "staged").repartition(1).sortWithinPartitions("hour")
    return in_order.mapInPandas(decide, LOG).select(F.timestamp_seconds("hour").alias("batch"), "staged", "pending", "decision", "cycle", "claimed")


def start_gate_log(objects_stream: DataFrame, opening: int, log_path: str, checkpoint: str,
                   threshold: int = DEFAULT_THRESHOLD, available_now: bool = True) -> StreamingQuery:
    """Keep the decision log at ``log_path`` current while objects arrive."""
    def write(hours: DataFrame, batch_id: int) -> None:
        overwrite(gate_decisions(hours, opening, threshold), log_path)

    w = arrivals_by_update_hour(objects_stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()
