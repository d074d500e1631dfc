"""Lenient casts and fallbacks.

``try_cast`` keeps the jobs independent of ``spark.sql.ansi.enabled``: bad
values become NULL instead of failing a 100 TB job on one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._col import ColumnOrName, as_column

# Flag spellings read as booleans, compared after trimming and lower-casing.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]


def as_int(c: ColumnOrName) -> Column:
    """32-bit integer; NULL for junk text or values out of range."""
    return as_column(c).try_cast("int")


def as_double(c: ColumnOrName) -> Column:
    """Double; NULL for junk text."""
    return as_column(c).try_cast("double")


def as_flag(c: ColumnOrName) -> Column:
    """Boolean from typed flags: ``yes`` is true, ``N`` false, ``on`` NULL.

    Case and outer spaces are ignored; anything else gives NULL.
    """
    word = F.lower(F.trim(as_column(c).cast("string")))
    return (
        F.when(word.isin(TRUE_WORDS), F.lit(True))
        .when(word.isin(FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def trailing_int(c: ColumnOrName) -> Column:
    """The run of digits at the very end of the text, as an int.

    ``EXTCU0000000042`` gives 42; ``CU0000000042X`` (no final digit) and
    numbers too large for 32 bits give NULL.
    """
    digits = F.regexp_extract(as_column(c), r"([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def prefer(primary: ColumnOrName, fallback: ColumnOrName) -> Column:
    """The primary value unless it is NULL; ``''`` counts as a value."""
    return F.coalesce(as_column(primary), as_column(fallback))


def backfill_amount(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """The amount as a double, or quantity times price when it is NULL.

    The product is taken in double arithmetic so large integers cannot
    overflow. Wrong or negative amounts are kept as they are.
    """
    return F.coalesce(
        as_double(amount),
        as_double(quantity) * as_double(price),
    )
