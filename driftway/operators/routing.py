"""Routing staged payloads into entity tables.

Every operator here is a narrow projection over one scan of staging: the
payload is parsed once, each entity's filter and casts are plain Column
expressions, and nothing shuffles except the final aggregates of the reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.functions.payload import (
    blank_to_null,
    coalesce_aliases,
    has_any_key,
    int_value,
    is_bad_int,
    is_unreadable_int,
    json_text,
    json_value_text,
    json_variant_fields,
    payload_fields,
    with_parsed,
)
from driftway.sources.tables import scan_staging
from driftway.specs import LINEAGE_COLUMNS, EntitySpec

FIELDS = "_fields"
JSON_FIELDS = "_json"


def with_payload_fields(staging: DataFrame, specs: Sequence[EntitySpec] = ()) -> DataFrame:
    """Add the parsed payload map, and a Variant struct when a spec has JSON columns."""
    parsed = {FIELDS: payload_fields("raw_payload")}
    json_keys = sorted({k for s in specs for f in s.json_fields for k in f.source_keys})
    if json_keys:
        parsed[JSON_FIELDS] = json_variant_fields("raw_payload", json_keys)
    return with_parsed(staging, **parsed)


def _mode_for(spec: EntitySpec, keys: tuple[str, ...]) -> str:
    if keys == spec.identity_keys:
        return spec.blank_mode
    return "skip" if len(keys) > 1 else "keep"


def field_text(spec: EntitySpec, keys: tuple[str, ...]) -> Column:
    fields = F.col(FIELDS)
    return coalesce_aliases([json_text(fields, k) for k in keys], _mode_for(spec, keys))


def identity_value(spec: EntitySpec) -> Column:
    return field_text(spec, spec.identity_keys)


def entity_filter(spec: EntitySpec, with_status: bool = True) -> Column:
    """The rule's filter: status, key presence and, if required, a non-NULL identity."""
    cond = has_any_key(F.col(FIELDS), spec.any_keys)
    if spec.require_identity:
        cond = cond & identity_value(spec).isNotNull()
    if with_status:
        # A plain conjunct on a stored column, so Catalyst pushes it into the Parquet scan.
        cond = F.col("status").isin(*spec.statuses) & cond
    return cond


def entity_bad_cast(spec: EntitySpec, is_bad: Callable[[Column], Column] = is_bad_int) -> Column:
    """True when any int column of the spec holds a value that does not cast.

    Settling a cycle passes over white space. The entity tables take only an
    empty text as NULL: they pass ``is_unreadable_int``.
    """
    cond = F.lit(False)
    for f in spec.int_fields:
        cond = cond | is_bad(field_text(spec, f.source_keys))
    return cond


def field_value(spec: EntitySpec, f) -> Column:
    if f.is_lineage:
        source = LINEAGE_COLUMNS.get(f.name)
        if source is None:
            raise ValueError(f"lineage column {f.name!r} has no source")
        return F.col(source).cast(f.data_type)
    if f.data_type == "json":
        if len(f.source_keys) != 1:
            raise ValueError("JSON columns take exactly one source key")
        key = f.source_keys[0]
        return json_value_text(F.col(JSON_FIELDS).getField(key), json_text(F.col(FIELDS), key))
    text = field_text(spec, f.source_keys)
    if f.data_type == "int":
        return int_value(text)
    if f.data_type == "bigint":
        return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("bigint"))
    return blank_to_null(text) if f.blank_to_null else text


def entity_projection(spec: EntitySpec) -> list[Column]:
    return [field_value(spec, f).alias(f.name) for f in spec.fields]


def entity_rows(staging: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rows of one entity table: filter, lineage first, casts applied.

    Rows with a value that does not cast into an int column are left out;
    ``quarantined_rows`` lists them.
    """
    df = with_payload_fields(scan_staging(staging, spec.statuses), [spec])
    return df.where(entity_filter(spec, with_status=False) & ~entity_bad_cast(spec, is_unreadable_int)).select(
        *entity_projection(spec)
    )


def route_flags(staging: DataFrame, specs: Sequence[EntitySpec], with_status: bool = True,
                is_bad: Callable[[Column], Column] = is_bad_int) -> DataFrame:
    """Add ``take_<entity>`` and ``bad_<entity>`` flags for every spec, from one parse."""
    df = with_payload_fields(staging)
    cols = {}
    for s in specs:
        cols[f"take_{s.entity}"] = entity_filter(s, with_status)
        cols[f"bad_{s.entity}"] = entity_bad_cast(s, is_bad)
    return df.withColumns(cols)


def _taken_entities(specs: Sequence[EntitySpec]) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(f"take_{s.entity}"), F.lit(s.entity)) for s in specs]))


def route_entities(staging: DataFrame, specs: Sequence[EntitySpec]) -> DataFrame:
    """One row per (id, entity) a row's filters pass; entity NULL when none does.

    Filters are tested independently, so a row may go to several tables.
    """
    open_statuses = sorted({st for s in specs for st in s.statuses})
    flagged = route_flags(scan_staging(staging, open_statuses), specs)
    return flagged.select("id", F.explode_outer(_taken_entities(specs)).alias("entity"))


def settle_outcomes(flagged: DataFrame, specs: Sequence[EntitySpec]) -> DataFrame:
    """Outcome of each flagged row: unrouted, bad_cast or accepted, with loaded entities."""
    reason = rejection_reason(specs)
    entities = F.when(reason.isNull(), F.array_sort(_taken_entities(specs))).otherwise(
        F.array().cast("array<string>")
    )
    return flagged.select(
        "id",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        entities.alias("entities"),
    )


def rejection_reason(specs: Sequence[EntitySpec]) -> Column:
    """``unrouted`` when no rule takes a flagged row, ``bad_cast`` when a taking rule cannot cast it."""
    taken = F.lit(False)
    bad = F.lit(False)
    for s in specs:
        taken = taken | F.col(f"take_{s.entity}")
        bad = bad | (F.col(f"take_{s.entity}") & F.col(f"bad_{s.entity}"))
    return F.when(~taken, F.lit("unrouted")).when(bad, F.lit("bad_cast"))


def quarantined_rows(staging: DataFrame, specs: Sequence[EntitySpec]) -> DataFrame:
    """Open rows the rules cannot load: ``unrouted`` or ``bad_cast``, with the object name."""
    open_statuses = sorted({st for s in specs for st in s.statuses})
    flagged = route_flags(scan_staging(staging, open_statuses), specs)
    return (
        flagged.select("id", "object_name", rejection_reason(specs).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def audit_casts(staging: DataFrame, specs: Sequence[EntitySpec]) -> DataFrame:
    """Values of open rows that do not fit their int column, per (id, entity, column)."""
    open_statuses = sorted({st for s in specs for st in s.statuses})
    df = with_payload_fields(scan_staging(staging, open_statuses))
    findings = []
    for s in specs:
        for f in s.int_fields:
            text = field_text(s, f.source_keys)
            findings.append(
                F.when(entity_filter(s) & is_bad_int(text),
                       F.struct(F.lit(s.entity).alias("entity"), F.lit(f.name).alias("column_name"), text.alias("value")))
            )
    return (
        df.select("id", F.explode(F.array_compact(F.array(*findings))).alias("f"))
        .select("id", "f.entity", "f.column_name", "f.value")
    )


def rule_set_diff(staging: DataFrame, left: Sequence[EntitySpec], right: Sequence[EntitySpec],
                  statuses: Sequence[str] = ("pending", "processing")) -> DataFrame:
    """(id, entity) pairs where two rule sets disagree about taking an open row."""
    df = with_payload_fields(scan_staging(staging, statuses))
    by_entity_right = {s.entity: s for s in right}
    diffs = []
    for s in left:
        other = by_entity_right[s.entity]
        a = entity_filter(s, with_status=False)
        b = entity_filter(other, with_status=False)
        diffs.append(F.when(a != b, F.struct(F.lit(s.entity).alias("entity"), a.alias("in_plan"), b.alias("in_model"))))
    return (
        df.select("id", F.explode(F.array_compact(F.array(*diffs))).alias("d"))
        .select("id", "d.entity", "d.in_plan", "d.in_model")
    )
