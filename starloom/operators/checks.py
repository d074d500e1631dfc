"""Data-quality predicates, violation finders and violation counters.

Finders return the offending rows, for inspection. Counters return one row
``(checked, violations)`` computed in a single pass with ``count_if``, so many
rules over one table share one scan. A predicate that evaluates to NULL is not
a violation unless the rule tests for NULL.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.functions.text import has_outer_spaces
from starloom.operators.joins import bounded_broadcast

WHOLE_NUMBERS = ("byte", "short", "integer", "long")

DateBound = _dt.date | str | Column | None


def _any(conditions: Sequence[Column]) -> Column:
    """OR over conditions where NULL counts as false."""
    out = F.lit(False)
    for cond in conditions:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def _bound(value: DateBound) -> Column | None:
    if value is None or isinstance(value, Column):
        return value
    return date_literal(value)


# Row predicates: true marks a violating row, never NULL.


def untrimmed(cols: Sequence[str]) -> Column:
    """Any listed column has leading or trailing spaces; NULL passes."""
    return _any([has_outer_spaces(c) for c in cols])


def out_of_range(c: str, lo: float | None = None, hi: float | None = None, required: bool = True) -> Column:
    """Value outside inclusive bounds, or NULL when ``required``."""
    col = F.col(c)
    checks = []
    if lo is not None:
        checks.append(col < F.lit(lo))
    if hi is not None:
        checks.append(col > F.lit(hi))
    if required:
        checks.append(col.isNull())
    return _any(checks)


def dates_outside(cols: Sequence[str], lo: DateBound = None, hi: DateBound = None) -> Column:
    """Any date before ``lo`` or after ``hi`` (both inclusive); NULL passes.

    A bound may be a column such as ``current_date()`` for "today".
    """
    lo_c, hi_c = _bound(lo), _bound(hi)
    first, last = (F.least(*cols), F.greatest(*cols)) if len(cols) > 1 else (F.col(cols[0]), F.col(cols[0]))
    return _any([first < lo_c] * (lo_c is not None) + [last > hi_c] * (hi_c is not None))


def out_of_order(first: str, laters: Sequence[str]) -> Column:
    """``first`` is after any later column; equal dates and NULL pass."""
    earliest = F.least(*laters) if len(laters) > 1 else F.col(laters[0])
    return _any([F.col(first) > earliest])


def inconsistent(amount: str, qty: str, price: str, tolerance: float = 0.0) -> Column:
    """Amount differs from quantity times price, or any is NULL or not positive.

    The product is computed in double arithmetic; with ``tolerance`` 0 the
    comparison is exact.
    """
    a, q, p = F.col(amount), F.col(qty).cast("double"), F.col(price).cast("double")
    missing = a.isNull() | q.isNull() | p.isNull()
    not_positive = (a <= 0) | (q <= 0) | (p <= 0)
    if tolerance:
        differs = F.abs(a - q * p) > F.lit(tolerance)
    else:
        differs = a != q * p
    return _any([missing, not_positive, differs])


# Finders: the violating rows.


def violating_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def bad_keys(df: DataFrame, key: str) -> DataFrame:
    """Key groups that repeat or are NULL (a single NULL fails): key, rows."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return groups.where((F.col("rows") > 1) | F.col(key).isNull())


def duplicates(df: DataFrame, key: str) -> DataFrame:
    """Key groups held by more than one row, NULL being one group: key, rows."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return groups.where(F.col("rows") > 1)


def _parent_keys(parent: DataFrame, parent_on: str) -> DataFrame:
    """The distinct parent values, broadcast or stored, so that a hot child value can be split."""
    keys = parent.select(F.col(parent_on).alias("_parent_on")).where(F.col("_parent_on").isNotNull())
    return bounded_broadcast(keys.distinct())


def orphans(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Child rows whose ``on`` equals no parent value; NULL is an orphan."""
    keys = _parent_keys(parent, parent_on or on)
    return child.join(keys, child[on] == keys["_parent_on"], "left_anti")


def flag_orphans(
    child: DataFrame,
    parents: Sequence[tuple[DataFrame, str, str]],
) -> DataFrame:
    """Add one boolean column per ``(parent, child_col, parent_col)``: true when orphaned."""
    out = child
    for i, (parent, child_on, parent_on) in enumerate(parents):
        flag = f"_hit_{i}"
        keys = _parent_keys(parent, parent_on).withColumn(flag, F.lit(True))
        out = out.join(keys, out[child_on] == keys["_parent_on"], "left").drop("_parent_on")
        out = out.withColumn(f"_orphan_{i}", F.col(flag).isNull()).drop(flag)
    return out


def _without_gaps(parent: DataFrame, parent_on: str) -> tuple[int, int] | None:
    """The first and last of a parent's whole-number keys if it has all between, else None."""
    if parent.schema[parent_on].dataType.typeName() not in WHOLE_NUMBERS:
        return None
    key = F.col(parent_on)
    first, last, n = parent.agg(F.min(key), F.max(key), F.countDistinct(key)).first()
    return (first, last) if n and last - first + 1 == n else None


def _orphaned(child: DataFrame, parents: Sequence[tuple[DataFrame, str, str]]) -> tuple[DataFrame, Column, list[str]]:
    """The child rows, whether one is orphaned from any parent, and the helper columns this needs.

    Surrogate keys run from 1 without gaps, so that their bounds tell which
    values exist. Only other keys are looked up by a join.
    """
    missing, others = [], []
    for parent, child_on, parent_on in parents:
        bounds = _without_gaps(parent, parent_on)
        if bounds and child.schema[child_on].dataType.typeName() in WHOLE_NUMBERS:
            missing.append(~F.coalesce(F.col(child_on).between(*bounds), F.lit(False)))
        else:
            others.append((parent, child_on, parent_on))
    flags = [f"_orphan_{i}" for i in range(len(others))]
    return flag_orphans(child, others), _any([*missing, *map(F.col, flags)]), flags


def orphans_any(child: DataFrame, parents: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Rows missing from at least one parent, each reported once."""
    flagged, orphaned, flags = _orphaned(child, parents)
    return flagged.where(orphaned).drop(*flags)


# Counters: one row (checked, violations).


def count_rows_violating(df: DataFrame, predicate: Column) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count_if(predicate).cast("bigint").alias("violations"),
    )


def count_rule_violations(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """All row rules of one table in one aggregate: rule, checked, violations."""
    counts = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        *[F.count_if(p).cast("bigint").alias(f"_v{i}") for i, p in enumerate(predicates.values())],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"_v{i}").alias("violations"))
            for i, name in enumerate(predicates)
        ]
    )
    return counts.select("checked", F.inline(rows)).select("rule", "checked", "violations")


def count_key_violations(df: DataFrame, key: str, null_fails: bool) -> DataFrame:
    """Repeated key groups, plus one if ``null_fails`` and any key is NULL.

    With ``null_fails`` False a NULL key is an ordinary value: one NULL
    passes, two fail. Runs as one grouped aggregate (partial aggregation
    absorbs hot keys) followed by a one-row aggregate over the groups.
    """
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    if null_fails:
        bad = F.col(key).isNull() | (F.col("_n") > 1)
    else:
        bad = F.col("_n") > 1
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"),
        F.count_if(bad).cast("bigint").alias("violations"),
    )


def count_orphans(child: DataFrame, parents: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Child rows orphaned from at least one parent, counted once.

    For a single parent both tables are counted per key in one aggregate, which
    combines a hot key before the shuffle and needs no join.
    """
    if len(parents) == 1:
        parent, child_on, parent_on = parents[0]
        known = parent.select(F.col(parent_on).alias("key"), F.lit(0).alias("n")).where(F.col("key").isNotNull())
        keys = child.select(F.col(child_on).alias("key"), F.lit(1).alias("n")).unionByName(known)
        groups = keys.groupBy("key").agg(F.sum("n").alias("rows"), F.min("n").alias("unknown"))
        return groups.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.col("rows") * F.col("unknown")), F.lit(0)).cast("bigint").alias("violations"),
        )
    flagged, orphaned, _ = _orphaned(child, parents)
    return count_rows_violating(flagged, orphaned)
