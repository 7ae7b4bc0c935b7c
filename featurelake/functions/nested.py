"""Column expressions that turn nested feature values into JSON text.

All of them are native Spark expressions (higher-order functions and
``to_json``), so they run inside the JVM with no Python worker. They keep the
lossy choices of the flat format on purpose: only the first variant of each
name kind and only the first address or source record survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}
_DROP_NULLS = {"ignoreNullFields": "true"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_map_last_wins(m) -> Column:
    """Drop earlier entries of a repeated map key, so the last value wins.

    Files written by other tools can hold a key twice in one map; Spark keeps
    both on read. The result has unique keys and the original order.
    """
    m = _col(m)
    entries = F.map_entries(m)

    def repeated_later(e, i):
        rest = F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1)))
        return F.exists(rest, lambda x: x["key"] == e["key"])

    kept = F.filter(entries, lambda e, i: ~repeated_later(e, i))
    # Repeated keys are rare: maps whose keys are already distinct pass through
    # unchanged, so the pairwise search runs only where a key repeats.
    distinct = F.size(F.array_distinct(F.map_keys(m))) == F.size(m)
    return F.when(m.isNull(), F.lit(None)).when(distinct, m).otherwise(F.map_from_entries(kept))


def first_variants(names) -> Column:
    """Map each name kind to its first variant; kinds with no variant are dropped."""
    firsts = F.transform_values(_col(names), lambda k, v: dedup_map_last_wins(F.get(v, 0)))
    return F.map_filter(firsts, lambda k, v: v.isNotNull())


def encode_names(names) -> Column:
    """``{kind: {value, language}}`` JSON of the first variant per kind; empty gives NULL."""
    firsts = first_variants(names)
    return F.when(F.size(firsts) > 0, F.to_json(firsts))


def encode_first_record(records) -> Column:
    """JSON object of the first record of a list of maps; NULL, [] or [{}] give NULL."""
    first = dedup_map_last_wins(F.get(_col(records), 0))
    return F.when(F.size(first) > 0, F.to_json(first))


def encode_brand(brand) -> Column:
    """``{names: first variant of the first kind, wikidata}``, NULL fields omitted."""
    brand = _col(brand)
    first_name = dedup_map_last_wins(F.get(F.get(F.map_values(brand["names"]), 0), 0))
    first_name = F.when(F.size(first_name) > 0, first_name)
    packed = F.struct(first_name.alias("names"), brand["wikidata"].alias("wikidata"))
    return F.when(first_name.isNotNull() | brand["wikidata"].isNotNull(), F.to_json(packed, _DROP_NULLS))


def encode_categories(categories) -> Column:
    """``{main, alternate}`` JSON with NULL fields omitted; all-NULL gives NULL."""
    c = _col(categories)
    packed = F.struct(c["main"].alias("main"), c["alternate"].alias("alternate"))
    return F.when(c["main"].isNotNull() | c["alternate"].isNotNull(), F.to_json(packed, _DROP_NULLS))


def encode_struct(struct_col, field_names: list[str]) -> Column:
    """JSON of a struct keeping NULL fields; a NULL or all-NULL struct gives NULL."""
    s = _col(struct_col)
    any_set = None
    for name in field_names:
        cond = s[name].isNotNull()
        any_set = cond if any_set is None else (any_set | cond)
    return F.when(any_set, F.to_json(s, _KEEP_NULLS))


def encode_list(values) -> Column:
    """JSON array text of a list; ``[]`` for empty, NULL stays NULL."""
    return F.to_json(_col(values))


def level_value(levels, i: int) -> Column:
    """Value of element ``i`` of an address level list, NULL when missing."""
    return F.get(_col(levels), i)["value"]


def address_state(levels) -> Column:
    """Level 0 of the address levels is the state or region."""
    return level_value(levels, 0)


def address_city(levels) -> Column:
    """Level 1 of the address levels is the city."""
    return level_value(levels, 1)


def address_depth(levels) -> Column:
    """Number of address levels; NULL list gives NULL, empty list 0."""
    return F.array_size(_col(levels)).cast("int")


def json_levels_value(levels_json, i: int) -> Column:
    """The same level lookup for address levels stored as JSON text."""
    return F.get_json_object(_col(levels_json), f"$[{i}].value")
