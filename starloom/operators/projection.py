"""Projections: header normalisation, audit columns and conforming selects.

Each is a single narrow ``select``, so Catalyst collapses chains of them into
one projection and prunes unused source columns down to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions._col import ColumnOrName, as_column

INGEST_TS = "_ingest_ts"
SOURCE_SYSTEM = "_source_system"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip outer spaces from column names and lower-case them.

    Inner spaces stay: ``' ID '`` gives ``id`` and ``'Sub Cat'`` ``sub cat``.
    """
    return df.toDF(*[name.strip(" ").lower() for name in df.columns])


def stamp(df: DataFrame, system: str, at: _dt.datetime | Column | None = None) -> DataFrame:
    """Append ``_ingest_ts`` and ``_source_system`` to every row.

    ``at`` fixes the ingest time; by default it is the time the query runs
    (for a streaming query, the time of each micro-batch).
    """
    if at is None:
        ts = F.current_timestamp()
    elif isinstance(at, Column):
        ts = at.cast("timestamp")
    else:
        ts = F.lit(at).cast("timestamp")
    return df.withColumns({INGEST_TS: ts, SOURCE_SYSTEM: F.lit(system)})


def conform(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select, rename and order columns in one projection.

    ``columns`` maps each output name, in output order, to a source column name
    or an expression. Row count never changes.
    """
    return df.select(*[as_column(expr).alias(name) for name, expr in columns.items()])
