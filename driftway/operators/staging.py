"""Turning landed objects into staged rows, and checks over the staging buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.sources.objects import validation_reason, with_payload


def stage_objects(objects: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One pending staged row per object version, the payload parsed or wrapped as ``_raw``.

    ``carry`` names extra input columns to keep in front.
    """
    parsed = with_payload(objects.select(*carry, "generation", "bucket", "object_name", "content"))
    return parsed.select(
        *carry, "generation", "bucket", "object_name", F.lit("pending").alias("status"), "raw_payload", "is_raw"
    )


def validate_objects(objects: DataFrame) -> DataFrame:
    """Object versions whose content will not become a JSON object payload, with the first reason."""
    checked = objects.select("generation", "bucket", "object_name", validation_reason(F.col("content")).alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def redelivered_payloads(staging: DataFrame) -> DataFrame:
    """Objects staged more than once under different ids, with all their ids.

    Groups on (bucket, object_name, raw_payload); NULL payloads are equal. The
    payload enters the shuffle as its SHA-256 digest, not as text. The id list
    of a group is as long as the group, which is what it reports.
    """
    keyed = staging.select("bucket", "object_name", F.sha2("raw_payload", 256).alias("digest"), "id")
    grouped = keyed.groupBy("bucket", "object_name", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("copies") > 1).select("bucket", "object_name", "copies", "first_id", "ids")
