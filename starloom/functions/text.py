"""Text cleansing expressions.

Every function takes and returns a Column built from Spark's own string
functions, so the work stays inside whole-stage code generation. NULL in gives
NULL out. "Space" always means U+0020: tabs and other white space are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._col import ColumnOrName, as_column


def trimmed(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces; all-space text becomes ''."""
    return F.trim(as_column(c))


def proper_name(c: ColumnOrName) -> Column:
    """Trim, then title-case each space-separated word by Unicode rules.

    Only spaces separate words, so ``" o'neil mary-ann "`` gives
    ``O'neil Mary-ann`` and a word starting with ``ß`` starts with ``Ss``.
    """
    return F.initcap(trimmed(c))


def code(c: ColumnOrName) -> Column:
    """Trim and upper-case a short code; codes are never decoded."""
    return F.upper(trimmed(c))


def squeezed(c: ColumnOrName) -> Column:
    """Remove every space, inner ones included (``' P X '`` gives ``PX``)."""
    return F.replace(as_column(c), F.lit(" "), F.lit(""))


def key_prefix(c: ColumnOrName, n: int = 5) -> Column:
    """First ``n`` characters of the trimmed key with ``-`` read as ``_``.

    ``' TL-DR-K1'`` gives ``TL_DR``; a shorter key gives its whole text.
    """
    return F.translate(F.substring(trimmed(c), 1, n), "-", "_")


def initial(c: ColumnOrName) -> Column:
    """First character (``Female`` gives ``F``; ``''`` stays ``''``)."""
    return F.substring(as_column(c), 1, 1)


def has_outer_spaces(c: ColumnOrName) -> Column:
    """True when the text differs from itself trimmed; NULL for NULL."""
    col = as_column(c)
    return col != F.trim(col)
