"""Reusable DataFrame -> DataFrame operators: projections, keys, joins, checks."""

from starloom.operators.checks import (
    bad_keys,
    count_key_violations,
    count_orphans,
    count_rows_violating,
    count_rule_violations,
    dates_outside,
    duplicates,
    flag_orphans,
    inconsistent,
    orphans,
    orphans_any,
    out_of_order,
    out_of_range,
    untrimmed,
    violating_rows,
)
from starloom.operators.joins import (
    bounded_broadcast,
    combine_bridges,
    bridge_keys,
    enrich,
    key_lookup,
    merge_sources,
    resolve_key,
    resolve_via,
)
from starloom.operators.keys import add_surrogate_key, key_order, newest_in_key_order, newest_per_key
from starloom.operators.projection import conform, normalize_columns, stamp

__all__ = [
    "add_surrogate_key",
    "bad_keys",
    "bounded_broadcast",
    "combine_bridges",
    "bridge_keys",
    "conform",
    "count_key_violations",
    "count_orphans",
    "count_rows_violating",
    "count_rule_violations",
    "dates_outside",
    "duplicates",
    "enrich",
    "flag_orphans",
    "inconsistent",
    "key_lookup",
    "key_order",
    "merge_sources",
    "newest_in_key_order",
    "newest_per_key",
    "normalize_columns",
    "orphans",
    "orphans_any",
    "out_of_order",
    "out_of_range",
    "resolve_key",
    "resolve_via",
    "stamp",
    "untrimmed",
    "violating_rows",
]
