"""Tables bucketed by a join key, so later joins on that key need no shuffle.

Spark only knows a table is bucketed through its catalog entry. Bucketed
tables are therefore written as external catalog tables at their lake path,
and re-registered over the existing files (with the same bucket spec) when a
later session reads them; the files themselves carry the bucket ids.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession


BUCKETS = "buckets"


def table_name(lake: str, layer: str, entity: str) -> str:
    """A catalog name unique to one lake folder and table."""
    digest = hashlib.sha1(lake.rstrip("/").encode()).hexdigest()[:12]
    return re.sub(r"[^0-9a-zA-Z_]", "_", f"starloom_{digest}_{layer}_{entity}")


def write_bucketed(df: DataFrame, path: str, name: str, key: str, buckets: int) -> None:
    """Replace the table at ``path`` with ``buckets`` files hashed and sorted on ``key``.

    The rows are first shuffled into the buckets, so each bucket is one file
    however many tasks produced the rows. The files' schema keeps the count.
    """
    (
        df.repartition(buckets, key)
        .withMetadata(key, {BUCKETS: buckets})
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(name)
    )


def read_bucketed(spark: SparkSession, path: str, name: str, key: str, buckets: int) -> DataFrame:
    """The bucketed table at ``path``, registering it under ``name`` if this session lacks it.

    Raises ValueError if the table was written with another number of buckets.
    """
    schema = spark.read.parquet(path).schema
    written = schema[key].metadata.get(BUCKETS)
    if written != buckets:
        raise ValueError(f"{path} has {written} buckets of {key}, not {buckets}")
    if spark.catalog.tableExists(name):
        details = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
        if details.get("Num Buckets") != str(buckets):
            spark.sql(f"DROP TABLE {name}")  # the entry only; the files stay
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
    return spark.table(name)
