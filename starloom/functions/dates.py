"""Date parsing expressions that never throw, whatever the session's ANSI mode.

Source systems deliver dates either as ISO text (possibly with a time) or as
``yyyyMMdd`` numbers. Anything else, including impossible calendar days, reads
as NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._col import ColumnOrName, as_column

# An ISO date, optionally followed by one space and a wall-clock time
# (HH:mm, HH:mm:ss or HH:mm:ss.fraction). Outer spaces are removed first.
ISO_DATE_TEXT = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
)


def iso_date(c: ColumnOrName) -> Column:
    """Read ``yyyy-MM-dd`` text, a date or a timestamp as a date.

    Text must be an ISO date, optionally followed by a time after a space;
    outer spaces are ignored. Other text (``unknown``, ``31/12/2020``,
    ``2021-02-30``, ``''``) gives NULL. Dates and timestamps pass through their
    text form, so the same expression serves typed and untyped sources.
    """
    text = F.trim(as_column(c).cast("string"))
    return F.when(text.rlike(ISO_DATE_TEXT), F.substring(text, 1, 10).try_cast("date"))


def compact_date(c: ColumnOrName) -> Column:
    """Read a ``yyyyMMdd`` number (or digit text) as a date.

    The value must be exactly eight digits and a real calendar day: ``0``,
    ``32154``, ``2019032`` and ``20230230`` give NULL, ``20510101`` gives
    2051-01-01. Numbers go through bigint so that doubles read from text files
    (``2.0240101E7``) still parse.
    """
    # A filter on a date repeats its whole expression for every comparison. So it is kept short: long ones
    # make methods that the JVM only interprets.
    v = as_column(c).try_cast("bigint")
    text = v.cast("string")
    iso = F.overlay(F.overlay(text, F.lit("-"), 7, 0), F.lit("-"), 5, 0)
    return F.when(v.between(10000101, 99991231), iso.try_cast("date"))


def date_literal(value: str | _dt.date) -> Column:
    """A DATE literal from ISO text or a ``datetime.date``."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)
