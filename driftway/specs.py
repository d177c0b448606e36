"""Declarative entity rules.

One ``EntitySpec`` replaces the table DDL, the load plan and the model of an
entity, so they cannot disagree. Two rule sets ship with the library:

* ``plan`` reads open rows (pending, processing); identity must be present.
* ``model`` also reads accepted rows and turns blanks into NULL.

Specs are plain data. They can be written by hand, loaded from the
``entity_rules`` / ``field_specs`` configuration tables, or inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

LINEAGE_COLUMNS = {"source_id": "id", "source_object": "object_name"}
ENTITIES = ("orders", "users", "feedback")


@dataclass(frozen=True)
class FieldSpec:
    name: str
    source_keys: tuple[str, ...]
    data_type: str  # bigint | string | int | json
    blank_to_null: bool = False

    @property
    def is_lineage(self) -> bool:
        return not self.source_keys


@dataclass(frozen=True)
class EntitySpec:
    rule_id: str
    rule_set: str
    entity: str
    any_keys: tuple[str, ...]
    identity_keys: tuple[str, ...]
    require_identity: bool
    blank_mode: str
    statuses: tuple[str, ...]
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)

    @property
    def int_fields(self) -> tuple[FieldSpec, ...]:
        return tuple(f for f in self.fields if f.data_type == "int")

    @property
    def json_fields(self) -> tuple[FieldSpec, ...]:
        return tuple(f for f in self.fields if f.data_type == "json")

    @property
    def identity_field(self) -> FieldSpec | None:
        for f in self.fields:
            if f.source_keys == self.identity_keys:
                return f
        return None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def ddl(self) -> str:
        """Spark DDL of the entity table; JSON columns are stored as JSON text."""
        kinds = {"bigint": "bigint", "string": "string", "int": "int", "json": "string"}
        return ", ".join(f"`{f.name}` {kinds[f.data_type]}" for f in self.fields)


def lineage_fields() -> tuple[FieldSpec, ...]:
    return (FieldSpec("source_id", (), "bigint"), FieldSpec("source_object", (), "string"))


def _f(name: str, keys: tuple[str, ...] | None = None, data_type: str = "string", blank: bool = False) -> FieldSpec:
    return FieldSpec(name, keys if keys is not None else (name,), data_type, blank)


OPEN = ("pending", "processing")
OPEN_OR_ACCEPTED = ("pending", "processing", "accepted")

# The plan rule set: the hand-written load plan of the first cycle.
PLAN_ORDERS = EntitySpec(
    "plan.orders", "plan", "orders",
    ("item", "items", "customer_email", "customer"), ("customer_email",), True, "keep", OPEN,
    lineage_fields() + (
        _f("customer_email"), _f("item"), _f("quantity", None, "int", True), _f("price_cents", None, "int", True),
        _f("ordered_at"), _f("notes"), _f("items", None, "json"),
    ),
)
PLAN_USERS = EntitySpec(
    "plan.users", "plan", "users",
    ("name", "full_name", "email", "email_address", "plan"), ("email_address", "email"), True, "skip", OPEN,
    lineage_fields() + (
        _f("email", ("email_address", "email")), _f("name"), _f("full_name"), _f("plan"), _f("signed_up"),
        _f("signup_date"), _f("age", None, "int", True), _f("company"), _f("referral_code"), _f("tags", None, "json"),
    ),
)
PLAN_FEEDBACK = EntitySpec(
    "plan.feedback", "plan", "feedback",
    ("user", "email", "rating", "score", "comment", "feedback"), ("user", "email"), True, "skip", OPEN,
    lineage_fields() + (
        _f("email", ("user", "email")), _f("user"), _f("rating", None, "int", True), _f("score"), _f("comment"),
        _f("feedback"), _f("submitted_at"), _f("timestamp"),
    ),
)

# The model rule set: the staging models, which also read accepted rows.
MODEL_ORDERS = EntitySpec(
    "model.orders", "model", "orders",
    ("customer_email", "ordered_at", "order_date"), ("customer_email",), False, "null", OPEN_OR_ACCEPTED,
    lineage_fields() + (
        _f("customer_email", None, "string", True), _f("ordered_at", None, "string", True),
        _f("order_date", None, "string", True), _f("price_cents", None, "int", True),
        _f("quantity", None, "int", True), _f("item", None, "string", True), _f("items", None, "json"),
    ),
)
MODEL_USERS = EntitySpec(
    "model.users", "model", "users",
    ("email", "email_address"), ("email", "email_address"), False, "skip", OPEN_OR_ACCEPTED,
    lineage_fields() + (
        _f("email", ("email", "email_address"), "string", True), _f("full_name", ("name", "full_name"), "string", True),
        _f("plan", None, "string", True), _f("company", None, "string", True),
        _f("signup_date", ("signed_up",), "string", True), _f("age", None, "int", True),
        _f("tags", None, "json"), _f("referral_code", None, "string", True),
    ),
)
MODEL_FEEDBACK = EntitySpec(
    "model.feedback", "model", "feedback",
    ("rating", "score", "comment", "feedback"), ("user", "email"), False, "win", OPEN_OR_ACCEPTED,
    lineage_fields() + (
        _f("email", ("user", "email"), "string", True), _f("submitted_at", None, "string", True),
        _f("timestamp", None, "string", True), _f("rating", None, "int", True), _f("score", None, "string", True),
        _f("comment", None, "string", True), _f("feedback", None, "string", True),
    ),
)

RULE_SETS: dict[str, tuple[EntitySpec, ...]] = {
    "plan": (PLAN_ORDERS, PLAN_USERS, PLAN_FEEDBACK),
    "model": (MODEL_ORDERS, MODEL_USERS, MODEL_FEEDBACK),
}


def rule_set(name: str) -> tuple[EntitySpec, ...]:
    return RULE_SETS[name]


def spec_for(rule_id: str) -> EntitySpec:
    for specs in RULE_SETS.values():
        for s in specs:
            if s.rule_id == rule_id:
                return s
    raise KeyError(rule_id)


def specs_from_tables(entity_rules: DataFrame, field_specs: DataFrame) -> dict[str, EntitySpec]:
    """Build specs from the ``entity_rules`` and ``field_specs`` configuration tables.

    Both tables are configuration: one row for each rule and column. Repeated ``field_specs`` rows count once.
    """
    rules = entity_rules.collect()
    fields = field_specs.dropDuplicates(["rule_id", "position"]).collect()
    by_rule: dict[str, list] = {}
    for r in fields:
        by_rule.setdefault(r["rule_id"], []).append(r)
    out: dict[str, EntitySpec] = {}
    for r in rules:
        fs = sorted(by_rule.get(r["rule_id"], []), key=lambda x: x["position"])
        out[r["rule_id"]] = EntitySpec(
            r["rule_id"], r["rule_set"], r["entity"], tuple(r["any_keys"]), tuple(r["identity_keys"]),
            bool(r["require_identity"]), r["blank_mode"], tuple(r["statuses"]),
            tuple(FieldSpec(f["column_name"], tuple(f["source_keys"]), f["data_type"], bool(f["blank_to_null"])) for f in fs),
        )
    return out
