"""starloom: a PySpark warehouse builder for retail sales extracts.

Source extracts are landed as audited raw tables, cleaned into typed silver
entities, keyed into a star schema of four dimensions and a sales fact,
checked by quality rules and published over JDBC. Every step is a DataFrame
operator built from Spark's own functions.
"""

__version__ = "0.1.0"
