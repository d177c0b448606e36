"""Connected components of an undirected graph held in DataFrames.

Minimum-label propagation with pointer jumping: every vertex starts with
itself as label; each round it takes the smallest label among itself and its
neighbours, then the label of its label. A round is two joins and one
partially aggregated ``groupBy``; a vertex with very many neighbours and a
component with very many vertices are dealt over many tasks. Labels are written every round to the
shared checkpoint folder, so lineage stays short and a lost executor
recomputes one round, not the whole history. Rounds stop when no label
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from driftway.operators.skew import any_hot, hot_keys, spread_join
from driftway.session import materialize, materialized_path, remove_materialized


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst`` of
    the same type. Returns ``v``, ``component``. Each round's labels are
    written under the shared work folder; a round's folder is deleted as soon
    as the next round no longer reads it, so disk use stays at two rounds.
    """
    spark = vertices.sparkSession
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adjacency_path = materialized_path(spark, "adjacency")
    adjacency = materialize(both.where(F.col("src") != F.col("dst")).distinct(), path=adjacency_path)
    degrees = adjacency.groupBy("src").agg(F.count("*").alias("degree"))
    ends = adjacency.count()
    crowded_path = materialized_path(spark, "crowded")
    crowded = any_hot(hot_keys(degrees, "src", "degree", ends), ends)
    if crowded is not None:
        crowded = materialize(crowded, path=crowded_path)
    previous = materialized_path(spark, "labels")
    labels = materialize(vertices.select("v").distinct().select("v", F.col("v").alias("component")), path=previous)
    vertex_count = labels.count()
    try:
        while True:
            current = labels.select("v", "component")
            sizes = current.groupBy("component").agg(F.count("*").alias("size"))
            large = any_hot(hot_keys(sizes, "component", "size", vertex_count), vertex_count)
            offered = spread_join(adjacency, current.withColumnRenamed("v", "src"), "src", crowded, "dst").select(
                F.col("dst").alias("v"), "component"
            )
            merged = current.unionByName(offered).groupBy("v").agg(F.min("component").alias("component"))
            # Pointer jumping: take the label of the label, halving long chains.
            hop = current.select(F.col("v").alias("component"), F.col("component").alias("hop"))
            jumped = spread_join(merged, hop, "component", large, "v").select("v", F.least("component", "hop").alias("component"))
            # The changed-label count is observed while the round is written: one job per round.
            seen = Observation()
            updated = jumped.join(current.withColumnRenamed("component", "old"), "v").select(
                "v", "component", (F.col("component") != F.col("old")).alias("changed")
            ).observe(seen, F.count_if("changed").alias("changed"))
            path = materialized_path(spark, "labels")
            labels = materialize(updated, path=path)
            remove_materialized(spark, previous)
            previous = path
            if seen.get["changed"] == 0:
                return labels.select("v", "component")
    finally:
        remove_materialized(spark, adjacency_path)
        if crowded is not None:
            remove_materialized(spark, crowded_path)


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of vertices in each vertex's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")
