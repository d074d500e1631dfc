"""Repeatable surrogate keys and newest-row selection.

``add_surrogate_key`` numbers rows 1..n in a total order without a global
window (which would pull the whole table into one task):

1. range-partition on the order columns plus a tie-breaker, so even a group of
   identical rows holding a third of the table is split over many tasks;
2. sort within each range, stamp the range id and position, and write that
   as a Parquet table in the shared folder (``spark.checkpoint.dir``): range
   bounds are sampled, so the stamping must be materialised once for counts
   and keys to agree, and the written table survives lost executors and lets
   later reads prune columns;
3. count rows per range: one number per range partition, so what reaches the
   driver is bounded by the partition count, not by the data; running sums
   of the counts become per-range offsets;
4. key = offset of the range + position within the range + 1, a plain
   projection over the written table (no join, no second pass).

Rows equal in every order column are interchangeable, so the keys are the same
for the same input however it is partitioned or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.runtime import new_run_dir

_TIE = "_sk_tie"
_PART = "_sk_part"
_POS = "_sk_pos"
# monotonically_increasing_id() puts the partition index above bit 33.
_POSITION_BITS = 33


def key_order(df: DataFrame, order_by: Sequence[str] = ()) -> list[str]:
    """The listed columns, then every other column, as the full sort order."""
    listed = list(order_by)
    return listed + [c for c in df.columns if c not in listed]


def add_surrogate_key(
    df: DataFrame,
    key_name: str,
    order_by: Sequence[str] = (),
    num_partitions: int | None = None,
    scratch: list[str] | None = None,
) -> DataFrame:
    """Append ``key_name``: a bigint 1..n following ``order_by``.

    Order is ascending with NULLs first and text by code point; columns not
    listed break ties in their table order. The key is appended as the last
    column; callers reorder with a ``select``. The folder of the written
    ranges is appended to ``scratch`` so a job can remove it once the keyed
    table has been stored.
    """
    spark = df.sparkSession
    order: list[Column] = [F.col(c).asc_nulls_first() for c in key_order(df, order_by)]
    ties = order + [F.col(_TIE).asc()]
    spread = df.withColumn(_TIE, F.monotonically_increasing_id())
    if num_partitions:
        spread = spread.repartitionByRange(num_partitions, *ties)
    else:
        spread = spread.repartitionByRange(*ties)
    ranges = new_run_dir(spark, f"keys-{key_name}")
    if scratch is not None:
        scratch.append(ranges)
    (
        spread.sortWithinPartitions(*ties)
        .withColumns({_PART: F.spark_partition_id(), _POS: F.monotonically_increasing_id()})
        .write.parquet(ranges)
    )
    stamped = spark.read.parquet(ranges)
    # One count per range: bounded by the number of partitions, not the data.
    counts = dict(stamped.groupBy(_PART).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for part in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col(_PART) + 1) if offsets else F.lit(0)
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), _POSITION_BITS)
    return stamped.withColumn(key_name, (offset + position + F.lit(1)).cast("bigint")).drop(_TIE, _PART, _POS)


def newest_per_key(df: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    """One row per natural key value: the row with the highest surrogate.

    NULL natural keys form one group. Runs as a hash aggregate with partial
    aggregation, so a hot natural key is reduced map-side before the shuffle.
    The surrogate must be unique.
    """
    others = [c for c in df.columns if c not in (natural_key, surrogate)]
    if not others:
        # A plain max keeps a fixed-width buffer, so Spark can use a hash aggregate.
        return df.groupBy(natural_key).agg(F.max(surrogate).alias(surrogate))
    best = F.max(F.struct(F.col(surrogate), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(natural_key).agg(best).select(
        natural_key, *[F.col(f"_best.{c}").alias(c) for c in [surrogate, *others]]
    )


def newest_in_key_order(df: DataFrame, natural_key: str, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per natural key, ``columns`` of the row that ``add_surrogate_key(df, ...,
    order_by)`` would number highest, without numbering anything.

    ``order_by`` must start with ``natural_key``. Within one natural key the
    highest surrogate goes to the row with the greatest remaining order tuple
    (NULLs lowest, as in the key order), which one ``max`` over a struct finds
    with map-side partial aggregation.
    """
    order = key_order(df, order_by)
    if order[0] != natural_key:
        raise ValueError(f"the key order must start with {natural_key!r}")
    rest = order[1:]
    best = F.max(F.struct(*[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(natural_key).agg(best).select(natural_key, *[F.col(f"_best.{c}").alias(c) for c in columns])
