"""Push notifications from the object store, and the objects they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINALIZE = "OBJECT_FINALIZE"


def _attr(name: str) -> Column:
    return F.try_element_at(F.col("message.attributes"), F.lit(name))


def decode_notifications(notifications: DataFrame) -> DataFrame:
    """Object-finalize events with bucket, object name, event type and message id.

    The event type must be exactly ``OBJECT_FINALIZE``; a missing attribute or
    message id becomes ''. The base64 ``data`` field is not read.
    """
    return notifications.where(_attr("eventType") == F.lit(FINALIZE)).select(
        F.coalesce(_attr("bucketId"), F.lit("")).alias("bucket"),
        F.coalesce(_attr("objectId"), F.lit("")).alias("object_name"),
        _attr("eventType").alias("event_type"),
        F.coalesce(F.col("message.messageId"), F.lit("")).alias("message_id"),
    )


def finalize_notices(notifications: DataFrame) -> DataFrame:
    """One finalize notice per message id, with the object generation it names (if any)."""
    decoded = notifications.where(_attr("eventType") == F.lit(FINALIZE)).select(
        F.coalesce(F.col("message.messageId"), F.lit("")).alias("message_id"),
        F.coalesce(_attr("bucketId"), F.lit("")).alias("bucket"),
        F.coalesce(_attr("objectId"), F.lit("")).alias("object_name"),
        _attr("objectGeneration").try_cast("bigint").alias("notice_generation"),
    )
    # Redelivered notices repeat whole rows; keep one per id, deterministically.
    first = F.min_by(F.struct("bucket", "object_name", "notice_generation"),
                     F.struct("bucket", "object_name", "notice_generation"))
    return decoded.groupBy("message_id").agg(first.alias("n")).select("message_id", "n.*")


def latest_object_versions(objects: DataFrame) -> DataFrame:
    """The newest version of each (bucket, object_name), with the number of versions."""
    newest = F.max_by(F.struct("generation", "size"), F.col("generation"))
    return objects.groupBy("bucket", "object_name").agg(
        newest.alias("v"), F.count(F.lit(1)).alias("versions")
    ).select("bucket", "object_name", "v.generation", "versions", "v.size")


def stale_notifications(notifications: DataFrame, objects: DataFrame) -> DataFrame:
    """Finalize notices whose object does not exist; an empty name matches nothing."""
    notices = finalize_notices(notifications)
    names = objects.select("bucket", "object_name").where(F.col("object_name") != "").distinct()
    return notices.join(names, ["bucket", "object_name"], "left_anti").select("message_id", "bucket", "object_name")


def resolve_notice_versions(notifications: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per message id with the object version to fetch.

    The version is the one whose generation the notice names, else the newest version of that name. Notices naming no
    existing object are dropped before one per message id is chosen, so none hides another that can be staged.
    """
    found = notice_targets(notifications, objects).where("generation is not null")
    versions = objects.select("generation", "bucket", "object_name")
    first = F.min(F.struct("bucket", "object_name", "generation")).alias("v")
    return found.join(versions, "generation").groupBy("message_id").agg(first).select("message_id", "v.*")


def notice_targets(notifications: DataFrame, objects: DataFrame) -> DataFrame:
    """Different finalize notices with the times each arrived and the version it leads to, NULL if its object is missing.

    The version is the one that the notice names, else the newest of its object.
    """
    notices = notifications.where(_attr("eventType") == F.lit(FINALIZE)).groupBy(
        F.coalesce(F.col("message.messageId"), F.lit("")).alias("message_id"),
        F.coalesce(_attr("bucketId"), F.lit("")).alias("bucket"),
        F.coalesce(_attr("objectId"), F.lit("")).alias("object_name"),
        _attr("objectGeneration").try_cast("bigint").alias("named"),
    ).agg(F.count("*").alias("notices"))
    name = ["bucket", "object_name"]
    newest = objects.groupBy(*name).agg(F.max("generation").alias("newest"))
    versions = objects.select(*name, F.col("generation").alias("named"), F.col("generation").alias("exact"))
    return notices.join(newest, name, "left").join(versions, [*name, "named"], "left").select(
        "message_id", "notices", F.coalesce("exact", "newest").alias("generation"))


def unannounced_objects(targets: DataFrame, objects: DataFrame) -> DataFrame:
    """Object versions that no notice of ``notice_targets`` leads to."""
    announced = targets.select("generation").where("generation is not null").distinct()
    return objects.select("generation", "bucket", "object_name").join(announced, "generation", "left_anti")


def ingest_report(notifications: DataFrame, targets: DataFrame, unannounced: DataFrame) -> DataFrame:
    """One row per fate with its count: what became of each notice, and the object versions that had none."""
    messages = targets.groupBy("message_id").agg(F.sum("notices").alias("notices"), F.count("generation").alias("found"))
    counts = messages.agg(
        F.count_if(F.col("found") > 0).alias("staged"), F.count_if(F.col("found") == 0).alias("missing_object"),
        F.coalesce(F.sum(F.col("notices") - 1), F.lit(0)).alias("redelivered"))
    fates = counts.unpivot([], ["staged", "missing_object", "redelivered"], "fate", "count")
    other = F.coalesce(_attr("eventType") != F.lit(FINALIZE), F.lit(True))
    ignored = notifications.agg(F.count_if(other).alias("count")).select(F.lit("ignored").alias("fate"), "count")
    return fates.union(ignored).union(unannounced.agg(F.count("*").alias("count")).select(F.lit("unannounced"), "count"))
