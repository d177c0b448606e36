"""Landed objects: decoding file content into one JSON payload per object.

One object is one record, whatever it holds. Content that is exactly one JSON
text (UTF-8, optionally with a byte-order mark, or UTF-16/UTF-32 with a
byte-order mark) becomes that JSON value; anything else is wrapped as
``{"_raw": text}``, decoded as UTF-8 with invalid bytes replaced by U+FFFD.

Everything runs JVM-side except decoding UTF-16/UTF-32, which Spark's
``decode`` cannot do without raising on malformed input; those few rows go
through a small Arrow-batched pandas UDF that receives only their bytes.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Options that make Spark's JSON reader accept only standard JSON.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}
_JSON_SPACE = "[ \t\n\r]*"


@F.pandas_udf(StringType())
def decode_wide_text(content: pd.Series) -> pd.Series:
    """UTF-16 or UTF-32 bytes with a byte-order mark as text; NULL when malformed."""

    def one(b):
        if b is None:
            return None
        b = bytes(b)
        if b[:4] in (b"\xff\xfe\x00\x00", b"\x00\x00\xfe\xff"):
            encoding = "utf-32"
        elif b[:2] in (b"\xff\xfe", b"\xfe\xff"):
            encoding = "utf-16"
        else:
            return None
        try:
            return b.decode(encoding)
        except UnicodeDecodeError:
            return None

    return content.map(one)


def _prefix(content: Column, n: int) -> Column:
    return F.substring(content, 1, n)


def has_utf8_bom(content: Column) -> Column:
    return _prefix(content, 3) == F.lit(bytes.fromhex("efbbbf"))


def has_wide_bom(content: Column) -> Column:
    """A UTF-16 or UTF-32 byte-order mark."""
    return _prefix(content, 4).isin(bytes.fromhex("fffe0000"), bytes.fromhex("0000feff")) | _prefix(content, 2).isin(
        bytes.fromhex("fffe"), bytes.fromhex("feff")
    )


def content_text(content: Column) -> Column:
    """Content as text when it is valid in its encoding, else NULL."""
    utf8 = F.when(has_utf8_bom(content), F.substring(content, 4, 2147483647)).otherwise(content).cast("string")
    wide = decode_wide_text(F.when(has_wide_bom(content), content))
    return F.when(has_wide_bom(content), wide).when(F.is_valid_utf8(utf8), utf8)


def replaced_utf8(content: Column) -> Column:
    """Content as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def is_single_json(text: Column) -> Column:
    """True when the text is exactly one standard JSON value, with only white space around it.

    Spark's JSON readers stop at the end of the first value, so the text is
    checked twice: as the only element of an array and as the value of an
    object field. Trailing text breaks at least one of the two wrappers.
    """
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    wrapped = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v:string>", STRICT_JSON)
    is_null_literal = text.rlike(f"^{_JSON_SPACE}null{_JSON_SPACE}$")
    return F.coalesce(one_element & (wrapped.getField("v").isNotNull() | is_null_literal), F.lit(False))


def is_json_object_text(text: Column) -> Column:
    return text.rlike(r"^[ \t\n\r]*\{")


def with_payload(objects: DataFrame) -> DataFrame:
    """Add ``raw_payload`` (JSON text) and ``is_raw`` to rows carrying a binary ``content``."""
    text = content_text(F.col("content"))
    df = objects.withColumn("_text", text).withColumn("_json", is_single_json(F.col("_text")))
    raw = F.to_json(F.struct(replaced_utf8(F.col("content")).alias("_raw")))
    payload = F.when(F.col("_json"), F.regexp_replace(F.col("_text"), r"^\s+|\s+$", "")).otherwise(raw)
    return df.withColumn("raw_payload", payload).withColumn("is_raw", ~F.col("_json")).drop("_text", "_json")


def validation_reason(content: Column) -> Column:
    """First reason the content will not become a JSON object payload, or NULL."""
    text = content_text(content)
    return (
        F.when(F.length(content) == 0, F.lit("empty"))
        .when(text.isNull(), F.lit("not_text"))
        .when(~is_single_json(text), F.lit("not_json"))
        .when(~is_json_object_text(text), F.lit("not_object"))
    )


def read_object_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Objects from a folder of files: one row per file, read whole.

    Columns: bucket (first path segment under ``path``), object_name (the
    rest), generation (a hash of path and modification time), updated_at,
    size, content. Files whose names start with '_' or '.' are skipped by
    Spark's file source.
    """
    base = path.rstrip("/") + "/"
    df = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split("://")[-1]), "")
    return df.select(
        F.regexp_extract(rel, r"^([^/]*)/", 1).alias("bucket"),
        F.regexp_replace(rel, r"^[^/]*/", "").alias("object_name"),
        F.xxhash64("path", "modificationTime").alias("generation"),
        F.col("modificationTime").alias("updated_at"),
        F.col("length").alias("size"),
        "content",
    )


def _escape(s: str) -> str:
    return re.escape(s)
