"""Look up the reference SQL (DuckDB dialect) of a query by its name.

The SQL lives beside each query's code in ``reference_sql`` modules, as
constants named after the query in upper case.
"""

from __future__ import annotations

from starloom.plans.gold import reference_sql as gold
from starloom.plans.jobs import reference_sql as jobs
from starloom.plans.quality import reference_sql as quality
from starloom.plans.reports import reference_sql as reports
from starloom.plans.silver import reference_sql as silver
from starloom.streaming import reference_sql as streaming

_MODULES = (silver, gold, reports, quality, jobs, streaming)


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``; KeyError if it has none."""
    for module in _MODULES:
        sql = getattr(module, name.upper(), None)
        if isinstance(sql, str):
            return sql
    raise KeyError(name)
