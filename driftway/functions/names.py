"""Names derived from object paths and payload keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased base names that would clash with SQL keywords or the lineage
# columns every entity table starts with; such names get a trailing '_'.
RESERVED_COLUMN_NAMES = (
    "select", "from", "where", "group", "order", "by", "table", "user", "limit",
    "join", "and", "or", "not", "null", "timestamp", "source_id", "source_object",
)


def object_stem(object_name: Column | str) -> Column:
    """Entity stem of an object path.

    The file name after the last '/', without its extension and without a final
    '-' plus digits: ``2026/03/01/evolve-order-000042.json`` gives ``evolve-order``.
    """
    c = F.col(object_name) if isinstance(object_name, str) else object_name
    base = F.regexp_extract(c, r"([^/]*)$", 1)
    no_ext = F.regexp_replace(base, r"\.[^.]*$", "")
    return F.regexp_replace(no_ext, r"-[0-9]+$", "")


def column_base_name(key: Column) -> Column:
    """Legal SQL column name for a payload key, before collisions are resolved.

    Lower case; each run of characters outside ``a-z0-9_`` becomes '_'; edge
    underscores are removed; empty or digit-first names get the prefix ``c_``;
    reserved names get a trailing '_'.
    """
    base = F.regexp_replace(F.lower(key), r"[^a-z0-9_]+", "_")
    base = F.regexp_replace(base, r"^_+|_+$", "")
    base = F.when((base == "") | base.rlike(r"^[0-9]"), F.concat(F.lit("c_"), base)).otherwise(base)
    return F.when(base.isin(*RESERVED_COLUMN_NAMES), F.concat(base, F.lit("_"))).otherwise(base)


def is_time_like(key: Column) -> Column:
    """Keys that hold dates or times and therefore stay text when typed."""
    return (
        key.contains("date") | key.contains("time") | key.endswith("_at") | (key == F.lit("signed_up"))
    )
