"""Left joins that resolve natural keys, and size-checked broadcasts.

NULL keys never match and duplicate right-hand keys multiply rows, as in SQL.
Lookups are broadcast only after their size has been checked against a bound;
larger ones are stored and joined by a shuffle. Adaptive execution splits a hot
key only where nothing stands between the shuffles and their join, so the
stored lookup also keeps its own aggregates out of the way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import prefer
from starloom.operators.keys import newest_per_key
from starloom.runtime import stored

# Lookups are broadcast only under both bounds: rows, and bytes (measured for
# text, estimated by type for the rest).
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Estimated in-memory bytes per value, by type name; text adds its own length.
_VALUE_BYTES = {
    "string": 16, "binary": 16, "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4,
    "long": 8, "float": 4, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16,
}

_TEXT = ("string", "binary")

VERSIONS = ("all", "latest")


def row_width(df: DataFrame) -> int:
    """Estimated bytes of one row (8 bytes of row overhead plus each value)."""
    return 8 + sum(_VALUE_BYTES.get(f.dataType.typeName(), 16) for f in df.schema.fields)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` is under both bounds; each task sends one row of totals."""
    if max_rows <= 0:
        return False
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() in _TEXT]
    text_bytes = F.sum(reduce(add, texts, F.lit(0)).cast("bigint"))
    rows, text = df.agg(F.count(F.lit(1)), F.coalesce(text_bytes, F.lit(0))).first()
    return rows <= max_rows and rows * row_width(df) + text <= max_bytes


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT, derived: bool = False
) -> DataFrame:
    """Mark ``df`` for broadcast when its size is checked to be under both bounds.

    Above either bound the frame is stored and Spark plans a shuffle join. A
    ``derived`` frame takes joins to make, so it is stored first, and measured
    and joined from there.
    """
    if derived:
        df = stored(df, "lookup")
    if fits_broadcast(df, max_rows, max_bytes):
        return F.broadcast(df)
    return df if derived else stored(df, "lookup")


def merge_sources(
    primary: DataFrame,
    secondary: DataFrame,
    on: str,
    fallbacks: dict[str, Column] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``secondary`` onto ``primary`` on equal ``on`` values.

    ``fallbacks`` maps a primary column to the value used when it is NULL
    (``''`` counts as a value); ``drop`` removes helper columns afterwards.
    Rows only in ``secondary`` are dropped; duplicates multiply.
    """
    side = secondary.withColumnRenamed(on, "_merge_on")
    joined = primary.join(side, primary[on] == side["_merge_on"], "left").drop("_merge_on")
    for name, value in (fallbacks or {}).items():
        joined = joined.withColumn(name, prefer(F.col(name), value))
    return joined.drop(*drop)


def enrich(df: DataFrame, lookup: DataFrame, on: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join a lookup on ``on``; unmatched rows get NULL lookup columns."""
    return df.join(bounded_broadcast(lookup, max_broadcast_rows), on, "left")


def key_lookup(dim: DataFrame, on: str, key: str, versions: str = "all") -> DataFrame:
    """(natural key, surrogate) pairs of a dimension.

    ``all`` keeps every dimension row with the key; ``latest`` keeps the one
    with the highest surrogate per natural key.
    """
    if versions not in VERSIONS:
        raise ValueError(f"versions must be one of {VERSIONS}, not {versions!r}")
    pairs = dim.select(on, key)
    if versions == "latest":
        pairs = newest_per_key(pairs, on, key)
    return pairs.where(F.col(on).isNotNull())


def resolve_key(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    key: str,
    out: str | None = None,
    dim_on: str | None = None,
    versions: str = "all",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add the dimension surrogate for ``fact.on`` as column ``out``.

    Unmatched and NULL values give NULL; with ``versions='all'`` a natural key
    held by several dimension rows repeats the fact row once per row.
    """
    out = out or key
    lookup = key_lookup(dim, dim_on or on, key, versions).toDF("_lk_on", "_lk_key")
    lookup = bounded_broadcast(lookup, max_broadcast_rows)
    joined = fact.join(lookup, fact[on] == lookup["_lk_on"], "left").drop("_lk_on")
    if out in fact.columns and out != on:
        joined = joined.drop(out)
    if out == on:
        joined = joined.drop(on)
    return joined.withColumnRenamed("_lk_key", out)


def bridge_keys(
    bridge: DataFrame,
    via: str,
    dim: DataFrame,
    on: str,
    key: str,
    dim_on: str | None = None,
    versions: str = "all",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """(``via``, ``key``) for every bridge row, NULL when its id is unknown."""
    lookup = key_lookup(dim, dim_on or on, key, versions).toDF("_lk_on", key)
    lookup = bounded_broadcast(lookup, max_broadcast_rows)
    return bridge.join(lookup, bridge[on] == lookup["_lk_on"], "left").select(via, key)


def resolve_via(
    fact: DataFrame,
    bridge: DataFrame,
    via: str,
    dim: DataFrame,
    on: str,
    key: str,
    dim_on: str | None = None,
    versions: str = "all",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Two hops: fact to bridge on ``via``, bridge to dimension on ``on``.

    Every fact row of an order gets each key its bridge rows resolve to; a
    bridge row with an unknown id contributes one NULL and an order without
    bridge rows keeps one row with NULL. The bridge is resolved to keys first
    (against a broadcast dimension), so the large join is a single equi-join
    on ``via``.
    """
    keys = bridge_keys(bridge, via, dim, on, key, dim_on, versions, max_broadcast_rows)
    keys = keys.withColumnRenamed(via, "_via")
    return fact.join(keys, fact[via] == keys["_via"], "left").drop("_via")


def combine_bridges(one: DataFrame, other: DataFrame, via: str) -> DataFrame:
    """Two bridges as one: every pair of their rows per ``via``, NULL where one has no row.

    Joining a fact to the result gives the same rows as joining it to both in
    turn, with one join. NULL values of ``via`` match nothing and are left out.
    """
    one, other = one.where(F.col(via).isNotNull()), other.where(F.col(via).isNotNull())
    # Two joins, since adaptive execution splits hot keys of these but not of a full outer join.
    return one.join(other, via, "left").unionByName(
        other.join(one.select(via), via, "left_anti"), allowMissingColumns=True)


def resolve_orders(orders: DataFrame, customers: DataFrame, keys: DataFrame, via: str, on: str) -> DataFrame:
    """Each ``via`` and ``on`` that occur together, with all their keys from two lookups.

    ``customers`` is looked up by ``on`` and ``keys`` by ``via``. A fact joined
    to the result on both columns, NULL equal to NULL, is shuffled once instead
    of once for each lookup.
    """
    pairs = orders.select(via, on).distinct()
    return pairs.join(customers, on, "left").join(keys, via, "left")
