"""Typed readings of individual payload fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.functions.payload import json_text, payload_fields
from driftway.functions.timestamps import parse_timestamp

# Payload keys that hold dates or times in the staged data.
TIME_KEYS = (
    "signed_up", "signup_date", "ordered_at", "order_date", "submitted_at", "timestamp",
    "counted_at", "trial_ends", "requested_ship_date",
)


def timestamp_fields(staging: DataFrame, keys: Sequence[str] = TIME_KEYS) -> DataFrame:
    """One row per (id, key) whose payload holds the key with a non-null value, read as a UTC timestamp."""
    fields = payload_fields("raw_payload")
    df = staging.select("id", "raw_payload", fields.alias("_f"))

    def is_number(key: str) -> Column:
        # Only a minus sign leaves it open whether text or a number is meant; the payload is parsed again just then.
        kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("raw_payload"), f"$.{key}", "variant"))
        return F.coalesce(F.when(json_text(F.col("_f"), key).startswith("-"), kind == "BIGINT"), F.lit(False))

    found = F.array_compact(F.array(*[
        F.when(json_text(F.col("_f"), k).isNotNull(),
               F.struct(F.lit(k).alias("key"), json_text(F.col("_f"), k).alias("value"),
                        is_number(k).alias("is_number")))
        for k in keys
    ]))
    exploded = df.select("id", F.explode(found).alias("t")).select("id", "t.*")
    return exploded.select("id", "key", "value", parse_timestamp(F.col("value"), F.col("is_number")).alias("ts"))
