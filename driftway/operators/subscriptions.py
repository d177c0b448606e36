"""Subscription plans that users held over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftway.functions.payload import is_profiled, json_text, payload_fields, trim_space, with_parsed


def plan_sightings(staging: DataFrame) -> DataFrame:
    """``email``, ``plan``, ``received_at`` and ``id`` of each staged payload that names both, redeliveries once."""
    df = with_parsed(staging.select("id", "bucket", "object_name", "received_at", "raw_payload"), _f=payload_fields("raw_payload"))
    email, other, plan = (F.nullif(F.lower(trim_space(json_text(F.col("_f"), k))), F.lit("")) for k in ("email", "email_address", "plan"))
    named = df.where(is_profiled(F.col("_f"))).select(
        "id", "bucket", "object_name", "received_at", F.sha2("raw_payload", 256).alias("digest"),
        F.coalesce(email, other).alias("email"), plan.alias("plan"),
    ).where("email is not null and plan is not null")
    first = F.min(F.struct("received_at", "id", "email", "plan")).alias("s")
    return named.groupBy("bucket", "object_name", "digest").agg(first).select("s.*")


def subscription_history(staging: DataFrame) -> DataFrame:
    """Each address's consecutive periods under one plan, with start, end and the rows seen in the period.

    Rows are first reduced to runs within one address and day, which spreads an address with very many rows over
    tasks; the runs of an address are then joined where a plan goes on from one day to the next.
    """
    rows = plan_sightings(staging).withColumn("day", F.to_date("received_at"))
    in_day = Window.partitionBy("email", "day").orderBy("received_at", "id")
    changed = (~F.col("plan").eqNullSafe(F.lag("plan").over(in_day))).cast("int")
    runs = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_day)).groupBy("email", "day", "run").agg(
        F.first("plan").alias("plan"), F.min("received_at").alias("valid_from"), F.count("*").alias("rows"))

    of_email = Window.partitionBy("email").orderBy("day", "run")
    changed = (~F.col("plan").eqNullSafe(F.lag("plan").over(of_email))).cast("int")
    periods = runs.withColumn("changed", changed).withColumn("period", F.sum("changed").over(of_email).cast("int")).groupBy("email", "period").agg(
        F.first("plan").alias("plan"), F.min("valid_from").alias("valid_from"), F.sum("rows").alias("rows"))
    ends = F.lead("valid_from").over(Window.partitionBy("email").orderBy("period"))
    return periods.select("email", "period", "plan", "valid_from", ends.alias("valid_to"), "rows")
