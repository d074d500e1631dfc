"""Column expressions used to cleanse source extracts.

All are compositions of Spark's built-in functions: no Python runs per row.
"""

from starloom.functions.casts import (
    FALSE_WORDS,
    TRUE_WORDS,
    as_double,
    as_flag,
    as_int,
    backfill_amount,
    prefer,
    trailing_int,
)
from starloom.functions.dates import compact_date, date_literal, iso_date
from starloom.functions.text import (
    code,
    has_outer_spaces,
    initial,
    key_prefix,
    proper_name,
    squeezed,
    trimmed,
)

__all__ = [
    "FALSE_WORDS",
    "TRUE_WORDS",
    "as_double",
    "as_flag",
    "as_int",
    "backfill_amount",
    "code",
    "compact_date",
    "date_literal",
    "has_outer_spaces",
    "initial",
    "iso_date",
    "key_prefix",
    "prefer",
    "proper_name",
    "squeezed",
    "trailing_int",
    "trimmed",
]
