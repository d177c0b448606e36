"""Reading the named Parquet tables the service keeps in one folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROD_ENTITIES = ("orders", "users", "feedback")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def scan_staging(staging: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Staged rows whose stored status is one of ``statuses``; the filter is pushed into the Parquet scan."""
    return staging.where(F.col("status").isin(*statuses))


def read_prod_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The live entity tables, keyed by entity."""
    return {e: read_table(spark, folder, f"prod_{e}") for e in PROD_ENTITIES}
