"""Writing and reading the service's Parquet tables.

State is append-only or rewritten whole; nothing is updated in place. Appends
are keyed: rows whose key is already in the target are left out, so replaying
a write adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_absent(df: DataFrame, path: str, key: Sequence[str], unique: bool = False) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``; return the table.

    Of rows that share a key one is written; ``unique`` says that none do, which saves a shuffle.
    """
    spark = df.sparkSession
    key = list(key)
    new = df if unique else df.dropDuplicates(key)
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*key).distinct()
        new = new.join(existing, key, "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
