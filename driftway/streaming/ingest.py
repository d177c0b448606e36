"""Staging landed objects continuously.

Objects arrive as a stream (new Parquet files of object rows, or raw files
read with the ``binaryFile`` source). Each micro-batch is parsed on the
executors and appended to the staging table keyed on the object generation,
so a micro-batch replayed after a failure appends nothing twice. Progress is
kept in the checkpoint; a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftway.plans.ingest import append_objects_to_staging

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def object_file_stream(spark: SparkSession, path: str, clean_source: str | None = None,
                       archive_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files read whole as a stream of object rows.

    ``clean_source`` may be 'archive' (moved under ``archive_dir``) or 'delete'
    once a file's micro-batch has committed; by default sources are kept.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    base = path.rstrip("/") + "/"
    rel = F.expr(f"substring(path, instr(path, '{base.split('://')[-1]}') + {len(base.split('://')[-1])})")
    return df.select(
        F.regexp_extract(rel, r"^([^/]*)/", 1).alias("bucket"),
        F.regexp_replace(rel, r"^[^/]*/", "").alias("object_name"),
        F.xxhash64("path", "modificationTime").alias("generation"),
        F.col("modificationTime").alias("updated_at"),
        F.col("length").alias("size"),
        "content",
    )


def start_ingest(objects_stream: DataFrame, staging_path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str = "30 seconds") -> StreamingQuery:
    """Append every object version of the stream to the staging table, once."""

    def stage(batch: DataFrame, batch_id: int) -> None:
        append_objects_to_staging(batch, staging_path)

    w = objects_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(stage)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
