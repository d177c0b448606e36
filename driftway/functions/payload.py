"""Column expressions over staged JSON payloads.

A staged payload is JSON text. It is parsed once per row into a map of its
top-level keys to their text (``payload_fields``); every other expression here
works on that map, so a query that reads thirty fields still parses each
payload a single time, JVM-side, inside whole-stage codegen.

Semantics, shared by every entity rule:

* a key is *present* when the top-level object has it, even with a JSON null;
  arrays, scalars, ``null`` and unparsable text have no keys;
* ``json_text`` is a string value as is, any other value as JSON text, and
  NULL for JSON null or an absent key;
* ``int_value`` accepts trimmed text that is a signed whole number in 32-bit
  range; other non-blank text is a *bad cast*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS_TYPE = "map<string,string>"

# Whole-number text, optionally signed, with surrounding white space.
_WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive computed columns (JSON parses) exactly once per row.

    A plain ``withColumn`` lets Catalyst push later filters below the
    projection by substituting the expression, so a filter with five key
    tests would parse the payload five more times. Attaching the columns
    through a one-row generator keeps filters that use them above the parse;
    filters on stored columns (such as ``status``) still reach the scan.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def payload_fields(raw: Column | str) -> Column:
    """Top-level fields of a JSON object payload as ``map<string,string>``.

    NULL when the payload is not a JSON object. Duplicate keys keep the last
    value. Nested values become compact JSON; numbers keep their JSON
    spelling (fractions in Java notation are respelled once, here, by
    ``number_spelling``).
    """
    raw = _col(raw)
    parsed = last_values(F.from_json(raw, FIELDS_TYPE))
    return F.transform_values(
        parsed, lambda _, v: F.when(v.contains("E"), number_spelling(v, raw)).otherwise(v)
    )


def last_values(fields: Column) -> Column:
    """A parsed map with the last value of each repeated key; the JSON reader keeps all of them."""

    def pruned(m: Column) -> Column:
        keys = F.map_keys(m)
        last = F.filter(F.map_entries(m), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(m)

    # Bound to a lambda variable, the map is parsed once however often it is read here.
    return F.element_at(F.transform(F.array(fields), pruned), 1)


def is_object(fields: Column) -> Column:
    """True when the payload is a JSON object (possibly empty)."""
    return fields.isNotNull()


def is_raw(fields: Column) -> Column:
    """True when the payload is the ``{"_raw": text}`` wrapper of non-JSON input."""
    return F.coalesce(F.map_contains_key(fields, F.lit("_raw")), F.lit(False))


def is_profiled(fields: Column) -> Column:
    """Payloads that take part in key profiling: objects without ``_raw``."""
    return is_object(fields) & ~is_raw(fields)


def has_key(fields: Column, key: str) -> Column:
    """``p ? key``: the key exists at the top level, even with a null value."""
    return F.coalesce(F.map_contains_key(fields, F.lit(key)), F.lit(False))


def has_any_key(fields: Column, keys: Sequence[str]) -> Column:
    """``p ?| keys``: at least one of the keys exists."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | has_key(fields, k)
    return cond


_JAVA_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def number_spelling(text: Column, raw: Column) -> Column:
    """Spell a JSON fraction the way JSON writers do: positional for 1e-4 <= |x| < 1e16, else ``1.5e+20``.

    The JVM's JSON reader renders large and tiny doubles in Java notation
    (``2.0748844E7``); those become ``20748844.0``. Text that the payload
    holds as a quoted string is left alone, so only number values change.
    """
    part = [F.regexp_extract(text, _JAVA_SCIENTIFIC, i) for i in range(5)]
    sign, lead = part[1], part[2]
    frac = F.regexp_replace(part[3], "0+$", "")
    exp = part[4].try_cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    big = F.when(n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))).otherwise(
        F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, n))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mantissa = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    scientific = F.concat(
        mantissa, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.format_string("%02d", F.abs(exp))
    )
    body = F.when((exp >= 0) & (exp < 16), big).when((exp < 0) & (exp >= -4), small).otherwise(scientific)
    java = text.rlike(_JAVA_SCIENTIFIC) & ~raw.contains(F.concat(F.lit('"'), text, F.lit('"')))
    return F.when(java, F.concat(sign, body)).otherwise(text)


def json_text(fields: Column, key: str) -> Column:
    """``p ->> key``: text of a field; JSON null and absent keys give NULL."""
    return F.try_element_at(fields, F.lit(key))


def blank_to_null(c: Column) -> Column:
    """``NULLIF(c, '')``; no trimming."""
    return F.nullif(c, F.lit(""))


def coalesce_aliases(texts: Sequence[Column], blank_mode: str) -> Column:
    """First usable value among synonym keys.

    ``keep``: first non-NULL value, blanks included.
    ``skip``: blank values are passed over.
    ``win`` / ``null``: first non-NULL value wins, then a blank becomes NULL.
    """
    texts = list(texts)
    if blank_mode == "keep":
        return F.coalesce(*texts) if len(texts) > 1 else texts[0]
    if blank_mode == "skip":
        cleaned = [blank_to_null(t) for t in texts]
        return F.coalesce(*cleaned) if len(cleaned) > 1 else cleaned[0]
    if blank_mode in ("win", "null"):
        first = F.coalesce(*texts) if len(texts) > 1 else texts[0]
        return blank_to_null(first)
    raise ValueError(f"unknown blank mode: {blank_mode!r}")


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def int_value(text: Column) -> Column:
    """Text to a 32-bit integer; NULL for NULL, blank or a bad cast."""
    return F.when(text.rlike(_WHOLE_NUMBER), trim_space(text).try_cast("int"))


def is_bad_int(text: Column) -> Column:
    """True when the text is non-blank after trimming but not a 32-bit whole number."""
    return F.coalesce(
        (trim_space(text) != F.lit("")) & int_value(text).isNull(),
        F.lit(False),
    )


def is_unreadable_int(text: Column) -> Column:
    """True when the text is neither empty nor a 32-bit whole number; unlike ``is_bad_int``, white space counts as text."""
    return F.coalesce((text != F.lit("")) & int_value(text).isNull(), F.lit(False))


def json_variant_fields(raw: Column | str, keys: Sequence[str]) -> Column:
    """Struct of the given top-level fields as Variant, for JSON-typed columns."""
    schema = "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">"
    return F.from_json(_col(raw), schema)


def variant_string(variant: Column) -> Column:
    """The string a Variant holds; NULL for numbers, booleans, arrays, objects and JSON null."""
    return F.when(F.schema_of_variant(variant) == F.lit("STRING"), F.variant_get(variant, "$", "string"))


def json_value_text(variant: Column, text: Column) -> Column:
    """``p -> key`` as JSON text; JSON null and absent keys give NULL.

    ``text`` is the field's ``json_text``, which keeps numbers as spelled in the
    payload; only string values, which it leaves unquoted, are rendered from
    the Variant.
    """
    return (
        F.when(variant.isNull() | F.is_variant_null(variant), F.lit(None).cast("string"))
        .when(F.schema_of_variant(variant) == F.lit("STRING"), F.to_json(variant))
        .otherwise(text)
    )
