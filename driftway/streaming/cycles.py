"""Count-triggered cycles driven by a stream of landed objects.

Each micro-batch stages its objects and adds their ids to the pending set.
When at least ``threshold`` ids are pending, a cycle claims all of them,
loads the entity tables and settles every claimed row, and the pending set
starts empty again. Micro-batches run one after another, so no lock is
needed, and rows staged while a cycle runs stay pending for the next one.

The pending set is carried from batch to batch as a small table written per
micro-batch (``pending/batch=<id>``): only the first batch compares staging
with the claim and outcome logs. Before anything is claimed, the ids up for
claiming are written to ``offered/batch=<id>``. A replayed micro-batch reads
them back, so it reaches the same decision, claims the same rows under the
same cycle id and settles those that its predecessor left open.

Staged rows lie in one folder per micro-batch, which a replay overwrites. Each
pending id carries its batch, so a cycle reads only the folders it needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftway.plans.cycle import CycleState, run_cycle, unlogged_ids
from driftway.plans.ingest import staged_rows_from_objects
from driftway.plans.storage import append_absent, overwrite, path_exists

DEFAULT_THRESHOLD = 10
BEFORE_STREAM = -1  # stands for a batch id where a row was staged before the stream began
GATE_SCHEMA = "batch_id long, pending long, threshold int, decision string, cycle_id string, claimed long"


def cycle_id_for_batch(batch_id: int, run_tag: str) -> str:
    """Eight hex characters that depend on the whole run tag and batch id, so runs over one log don't share ids."""
    return hashlib.sha256(f"{run_tag}/{batch_id}".encode()).hexdigest()[:8]


def start_threshold_cycles(objects_stream: DataFrame, base_staging: DataFrame, base_logs: Sequence[DataFrame],
                           specs, state: CycleState, checkpoint: str, run_tag: str,
                           threshold: int = DEFAULT_THRESHOLD, available_now: bool = True) -> StreamingQuery:
    """Stage each micro-batch of objects and run a cycle whenever enough rows are pending.

    ``base_staging`` and ``base_logs`` are the staging rows and claim/outcome
    logs that existed before the stream; new rows go to ``state.root/staging``,
    one folder per micro-batch.
    One gate decision per micro-batch is kept in ``state.root/gate``.
    """
    columns = ["id", "object_name", "status", "raw_payload"]

    def path(table: str, batch_id: int) -> str:
        return f"{state.root}/{table}/batch={batch_id}"

    def pending_before(spark: SparkSession, batch_id: int) -> DataFrame:
        if path_exists(spark, path("pending", batch_id - 1)):
            return spark.read.parquet(path("pending", batch_id - 1))
        return unlogged_ids(base_staging, state, base_logs).withColumn("arrived_in", F.lit(BEFORE_STREAM))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = overwrite(staged_rows_from_objects(batch), path("staging", batch_id))
        if path_exists(spark, f"{path('offered', batch_id)}/_SUCCESS"):
            offered = spark.read.parquet(path("offered", batch_id))
        else:
            arrived = staged.select("id", F.lit(batch_id).cast("long").alias("arrived_in"))
            known = pending_before(spark, batch_id).unionByName(arrived).groupBy("id").agg(F.min("arrived_in").alias("arrived_in"))
            offered = overwrite(known, path("offered", batch_id))
        n = offered.count()
        cycle_id, claimed, pending = None, 0, offered
        if n >= threshold:
            cycle_id = cycle_id_for_batch(batch_id, run_tag)
            # Fewer than ``threshold`` ids were pending before this batch, unless they are older than the stream.
            batches = [r["arrived_in"] for r in offered.select("arrived_in").distinct().collect()]
            parts = [base_staging if b == BEFORE_STREAM else spark.read.parquet(path("staging", b)) for b in batches]
            current = reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])
            claimed = run_cycle(current, offered, specs, state, cycle_id).count()
            pending = offered.limit(0)
        overwrite(pending, path("pending", batch_id))
        gate = spark.createDataFrame(
            [(batch_id, n, threshold, "cycle" if cycle_id else "buffered", cycle_id, claimed)], GATE_SCHEMA
        ).withColumn("decided_at", F.current_timestamp())
        append_absent(gate, f"{state.root}/gate", ("batch_id",), unique=True)

    w = objects_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
