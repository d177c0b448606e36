"""Schema evolution: conforming tables to a spec, evolving specs, backfilling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftway.operators.profiling import inferred_type, key_values, name_columns, type_counts
from driftway.specs import EntitySpec

_SPARK_TYPES = {"bigint": "bigint", "int": "int", "string": "string", "json": "string"}


def conform_table(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Give a table the spec's columns, order and types.

    Same-named columns are cast to the spec type (JSON text is kept as is);
    spec columns the table lacks are NULL; other columns are dropped. Rows are
    neither added nor removed.
    """
    have = set(df.columns)
    cols = []
    for f in spec.fields:
        t = _SPARK_TYPES[f.data_type]
        source = F.col(f"`{f.name}`").try_cast(t) if f.name in have else F.lit(None).cast(t)
        cols.append(source.alias(f.name))
    return df.select(*cols)


def spark_type_name(data_type) -> str:
    """'int', 'bigint' or 'string' for a table column; other types by their simple name."""
    return data_type.simpleString()


def key_columns(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For the payload keys of ``rows`` (per ``by`` group): column name, inferred type and non-null rows."""
    kv = key_values(rows, carry=by)
    typed = type_counts(kv, [*by, "key"]).select(
        *by, "key", inferred_type(F.col("key")).alias("inferred"), F.col("nonnull").alias("rows"), "oversized"
    )
    names = name_columns(rows, by=by)
    return typed.join(names, [*by, "key"])


def _widened(prod_type: Column, inferred: Column) -> Column:
    return (
        F.when(inferred.isNull() | (inferred == prod_type), prod_type)
        .when((prod_type == "int") & (inferred == "bigint"), F.lit("bigint"))
        .when((prod_type == "bigint") & (inferred == "int"), F.lit("bigint"))
        .otherwise(F.lit("string"))
    )


def schema_comparison(prod: DataFrame, rows: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Prod columns and payload keys side by side.

    Columns: column_name, prod_position (NULL for new keys), old_type, new_type, origin, rows.
    Prod columns come from the table's schema, keys from a profile of ``rows``
    (or from ``keys``, a ``key_columns`` result computed beforehand).
    """
    spark = prod.sparkSession
    prod_cols = spark.createDataFrame(
        [(i + 1, f.name, spark_type_name(f.dataType)) for i, f in enumerate(prod.schema.fields)],
        "prod_position int, column_name string, old_type string",
    )
    keys = key_columns(rows) if keys is None else keys
    joined = prod_cols.join(keys, "column_name", "full_outer")
    return joined.select(
        "column_name", "prod_position", "old_type",
        F.when(F.col("prod_position").isNotNull(), _widened(F.col("old_type"), F.col("inferred")))
        .otherwise(F.col("inferred")).alias("new_type"),
        F.when(F.col("prod_position").isNotNull(), F.lit("prod")).otherwise(F.lit("new")).alias("origin"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
    )


def evolve_schema(prod: DataFrame, rows: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """The evolved schema: prod columns in order (widened if needed), then new keys by name."""
    cmp = schema_comparison(prod, rows, keys)
    order = Window.orderBy(F.col("origin").desc(), F.col("prod_position"), F.col("column_name"))
    return cmp.select(
        F.row_number().over(order).cast("int").alias("position"),
        "column_name", F.col("new_type").alias("data_type"), "origin",
    )


def schema_drift(prod: DataFrame, rows: DataFrame) -> DataFrame:
    """New columns and type changes of ``rows`` against ``prod``, with affected row counts."""
    cmp = schema_comparison(prod, rows)
    change = F.when(F.col("origin") == "new", F.lit("new_column")).when(
        F.col("old_type") != F.col("new_type"), F.lit("type_change")
    )
    return cmp.select(
        "column_name", change.alias("change"), "old_type", "new_type", F.col("rows").cast("bigint").alias("rows")
    ).where(F.col("change").isNotNull())


def backfill(prod: DataFrame, new_rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Old rows conformed to the new spec, followed by the cycle's new rows; no row is lost."""
    return conform_table(prod, spec).unionByName(conform_table(new_rows, spec))
