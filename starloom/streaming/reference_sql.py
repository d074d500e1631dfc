"""Reference SQL (DuckDB dialect) for the streaming queries, used as test oracles.

Streamed cleaning must end with exactly the rows of a batch clean.
"""

from starloom.plans.silver.reference_sql import SILVER_SALES

SALES_STREAM_CLEANING = SILVER_SALES
