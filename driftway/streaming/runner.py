"""Starting streams over the service's tables and keeping their results in tables.

A stream's progress lives in its checkpoint folder; results are written per
micro-batch with ``foreachBatch``. Aggregating streams write their complete
state, which overwrites the result table, so replaying a micro-batch after a
failure writes the same table again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftway.session import is_folder
from driftway.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``folder``, one file or a folder of files, read as a stream of its Parquet files."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return folder_stream(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream, newest files in later micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def overwrite_each_batch(result_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return write


def start_complete(stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in complete mode, rewriting ``result_path`` per micro-batch."""
    w = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        overwrite_each_batch(result_path)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
