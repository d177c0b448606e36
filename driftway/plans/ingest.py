"""Staging landed objects: batch appends keyed on a deterministic id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway.operators.notifications import resolve_notice_versions
from driftway.operators.staging import stage_objects
from driftway.plans.storage import append_absent, path_exists
from driftway.session import materialize
from driftway.sources.landing import landed_files, released_files, spread_files, with_content
from driftway.sources.objects import with_payload

STAGING_KEY = ("id",)


def staged_rows_from_objects(objects: DataFrame) -> DataFrame:
    """Staging rows for object versions; the generation, unique per version, is the id."""
    staged = stage_objects(objects)
    return staged.select(
        F.col("generation").alias("id"), "generation", "bucket", "object_name",
        F.current_timestamp().alias("received_at"), "status", "raw_payload", "is_raw",
    )


def append_objects_to_staging(objects: DataFrame, staging_path: str) -> DataFrame:
    """Stage every object version not staged yet; a rerun appends nothing."""
    return append_absent(staged_rows_from_objects(objects), staging_path, STAGING_KEY, unique=True)


def staged_rows_from_notifications(notifications: DataFrame, objects: DataFrame) -> DataFrame:
    """Staging rows for finalize notices: one per message id, fetching the named version.

    Only the fetched versions' content is read, after the notices have been
    resolved on names and generations.
    """
    resolved = resolve_notice_versions(notifications, objects)
    fetched = resolved.join(objects.select("generation", "content"), "generation")
    staged = stage_objects(fetched, carry=("message_id",))
    return staged.select(
        "message_id", "bucket", "object_name", "generation",
        F.current_timestamp().alias("received_at"), "status", "raw_payload",
    )


def append_notifications_to_staging(notifications: DataFrame, objects: DataFrame, staging_path: str) -> DataFrame:
    """Stage the objects named by finalize notices; a rerun over the same notices appends nothing.

    Rows are known by message id. Each gets the next free staging id.
    """
    spark, new, first_id = notifications.sparkSession, staged_rows_from_notifications(notifications, objects), 0
    if path_exists(spark, staging_path):
        staged = spark.read.parquet(staging_path)
        new, first_id = new.join(staged.select("message_id"), "message_id", "left_anti"), (staged.agg(F.max("id")).first()[0] or 0) + 1
    new.withColumn("id", F.monotonically_increasing_id() + first_id).write.mode("append").parquet(staging_path)
    return spark.read.parquet(staging_path)


def stage_landed_files(spark: SparkSession, folder: str, staging_path: str, release: Callable[[str], None] | None = None) -> DataFrame:
    """Stage every file below ``folder`` as one payload row, then release the files whose rows are stored.

    The first folder of a file's path is its bucket, the rest its object name. ``release`` is the caller's way to
    remove (or move) a source file; it runs in tasks, after the rows are written. A file is known by path, size and
    time of change: one that is staged already, because it could not be released before, is released but not staged
    again. Returns the files found: bucket, object_name, status, raw_payload, size and source_left.
    """
    key = ["path", "size", "modified"]
    files = materialize(landed_files(spark, folder), "landed")
    new, first_id, found = files, 0, files.count()
    if path_exists(spark, staging_path):
        staged = spark.read.parquet(staging_path)
        new = files.join(staged.select(*key), key, "left_anti")
        first_id = (staged.agg(F.max("id")).first()[0] or 0) + 1
    rows = with_payload(with_content(spread_files(new.select(*key), found), folder)).select(
        (F.monotonically_increasing_id() + first_id).alias("id"), F.regexp_extract("path", r"^([^/]*)/", 1).alias("bucket"),
        F.regexp_replace("path", r"^[^/]*/", "").alias("object_name"), F.current_timestamp().alias("received_at"), F.lit("pending").alias("status"),
        "raw_payload", *key)
    rows.write.mode("append").parquet(staging_path)
    stored = spark.read.parquet(staging_path).join(files, key, "left_semi")
    released = materialize(released_files(spread_files(stored.select(*key), found), folder, release), "released")
    return stored.join(released, key).select("bucket", "object_name", "status", "raw_payload", "size", "source_left")
