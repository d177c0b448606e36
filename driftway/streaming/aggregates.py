"""Running aggregates over staged rows as they stream in.

State is schema-sized: one row per (stem, key), per (hour, stem) or per
entity. No watermark is set on purpose: rows staged days late must still
count, and the state does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.functions.names import object_stem
from driftway.operators.profiling import profile_keys
from driftway.operators.routing import route_flags
from driftway.specs import EntitySpec


def profile_keys_stream(staging_stream: DataFrame) -> DataFrame:
    """The key profile of every staged row seen so far (a streaming aggregate)."""
    return profile_keys(staging_stream)


def utc_hour_start(received_at: Column) -> Column:
    """Start of the UTC hour of an arrival time stored as a UTC wall clock (timestamp without zone)."""
    t = received_at
    zero = F.lit(0)
    return F.try_make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), zero, zero, timezone=F.lit("UTC")
    )


def arrivals_by_hour_stream(staging_stream: DataFrame) -> DataFrame:
    """Staged rows per (UTC hour of arrival, stem), late rows included.

    One-hour tumbling windows aligned to whole hours are exactly the hour of
    arrival, so the hour itself is the grouping key; it is built from the
    stored UTC wall clock and does not depend on the session time zone.
    """
    df = staging_stream.select(
        utc_hour_start(F.col("received_at")).alias("window_start"), object_stem(F.col("object_name")).alias("stem")
    )
    return df.groupBy("window_start", "stem").agg(F.count(F.lit(1)).alias("rows"))


def route_counts_stream(staging_stream: DataFrame, specs: Sequence[EntitySpec]) -> DataFrame:
    """Staged rows each entity takes (filters only, any status); 'none' for rows no entity takes."""
    flagged = route_flags(staging_stream, specs, with_status=False)
    taken = F.array_compact(F.array(*[F.when(F.col(f"take_{s.entity}"), F.lit(s.entity)) for s in specs]))
    entities = F.when(F.size(taken) == 0, F.array(F.lit("none"))).otherwise(taken)
    return flagged.select(F.explode(entities).alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("rows"))


def with_idle_entities(counts: DataFrame, specs: Sequence[EntitySpec]) -> DataFrame:
    """The route counts with a row of 0 for each entity, 'none' included, that no row went to."""
    names = counts.sparkSession.createDataFrame([(s.entity,) for s in specs] + [("none",)], "entity string")
    return names.join(counts, "entity", "left").select("entity", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
