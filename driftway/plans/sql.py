"""Running a caller's SQL over the service's tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register each table as a temporary view under its name and run ``sql`` in Spark's dialect."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
