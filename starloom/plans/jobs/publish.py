"""Publishing the gold tables to a relational database over JDBC.

Settings come from arguments or from the session configuration
(``spark.starloom.publish.host`` and so on), never from the process
environment. When host, database, user or password is missing, every table is
skipped with a warning. Otherwise the target schema is created if absent, with
one spelling (quoted) for both the DDL and the writes, so mixed-case names
work; then the dimensions and, last, the fact are each replaced in full.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.gold.star import DIMENSIONS, GOLD_TABLES
from starloom.sources.files import read_table, write_jdbc, write_parquet

log = logging.getLogger(__name__)

CONF_PREFIX = "spark.starloom.publish."
REQUIRED = ("host", "database", "user", "password")
PUBLISH_ORDER = (*DIMENSIONS, "fact_sales")
PUBLISHED, SKIPPED = "published", "skipped"


@dataclass(frozen=True)
class PublishSettings:
    host: str | None = None
    port: int = 5432
    database: str | None = None
    user: str | None = None
    password: str | None = None
    schema: str = "gold"
    driver: str = "org.postgresql.Driver"
    url: str | None = None
    quote: str = '"'
    batch_size: int | None = None
    num_partitions: int | None = None

    def missing(self) -> list[str]:
        """Names of required settings that are missing or empty."""
        return [name for name in REQUIRED if not getattr(self, name)]

    def jdbc_url(self) -> str:
        if self.url:
            return self.url
        return f"jdbc:postgresql://{self.host}:{self.port}/{self.database}"

    def quoted_schema(self) -> str:
        q = self.quote
        return f"{q}{self.schema.replace(q, q + q)}{q}"

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = CONF_PREFIX) -> PublishSettings:
        """Settings read from ``spark.starloom.publish.<field>`` session options."""
        values = {}
        for f in fields(cls):
            raw = spark.conf.get(prefix + f.name, None)
            if raw in (None, ""):
                continue
            values[f.name] = int(raw) if f.name in ("port", "batch_size", "num_partitions") else raw
        return cls(**values)


class JdbcSink:
    """Replaces tables in one database schema through Spark's JDBC writer."""

    def __init__(self, spark: SparkSession, settings: PublishSettings):
        self.spark = spark
        self.settings = settings

    def _properties(self) -> dict[str, str]:
        s = self.settings
        return {"user": s.user, "password": s.password, "driver": s.driver}

    def target(self, table: str) -> str:
        return f"{self.settings.quoted_schema()}.{table}"

    def connect(self):
        """A connection from the driver class, which may come from ``spark.jars``.

        Only the thread's class loader sees those jars, and DriverManager
        ignores drivers that other loaders brought.
        """
        s = self.settings
        jvm = self.spark.sparkContext._jvm
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        login = jvm.java.util.Properties()
        login.setProperty("user", s.user)
        login.setProperty("password", s.password)
        conn = loader.loadClass(s.driver).newInstance().connect(s.jdbc_url(), login)
        if conn is None:
            raise ValueError(f"{s.driver} does not accept the URL {s.jdbc_url()}")
        return conn

    def ensure_schema(self) -> None:
        """Create the schema if the database does not list it (one DDL statement)."""
        s = self.settings
        conn = self.connect()
        try:
            schemas = conn.getMetaData().getSchemas()
            existing = set()
            while schemas.next():
                existing.add(schemas.getString(1))
            if s.schema not in existing:
                stmt = conn.createStatement()
                try:
                    stmt.execute(f"CREATE SCHEMA {s.quoted_schema()}")
                finally:
                    stmt.close()
                if not conn.getAutoCommit():
                    conn.commit()
        finally:
            conn.close()

    def write(self, df: DataFrame, table: str) -> None:
        s = self.settings
        write_jdbc(df, s.jdbc_url(), self.target(table), self._properties(), s.num_partitions, s.batch_size)

    def count(self, table: str) -> int:
        df = self.spark.read.jdbc(self.settings.jdbc_url(), self.target(table), properties=self._properties())
        return df.count()


class FolderSink:
    """Publishes to Parquet tables at ``<root>/<schema>/<table>`` (for lakes without a database)."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "gold"):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def target(self, table: str) -> str:
        return f"{self.root}/{self.schema}/{table}"

    def ensure_schema(self) -> None:
        pass

    def write(self, df: DataFrame, table: str) -> None:
        write_parquet(df, self.target(table))

    def count(self, table: str) -> int:
        return self.spark.read.parquet(self.target(table)).count()


REPORT_SCHEMA = "table_name string, status string, row_count bigint"


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    settings: PublishSettings,
    sink=None,
    order: Sequence[str] = PUBLISH_ORDER,
) -> DataFrame:
    """Replace each table in the database, in ``order``; report status per table."""
    missing = settings.missing()
    if missing:
        log.warning("skipping publish: missing settings %s", ", ".join(missing))
        for table in order:
            log.warning("skipped publishing %s", table)
        return spark.createDataFrame([(t, SKIPPED, None) for t in order], REPORT_SCHEMA)
    sink = sink or JdbcSink(spark, settings)
    sink.ensure_schema()
    rows = []
    for table in order:
        sink.write(tables[table], table)
        rows.append((table, PUBLISHED, sink.count(table)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def publish_gold(spark: SparkSession, lake: str, settings: PublishSettings, sink=None) -> DataFrame:
    """Publish the five stored gold tables of ``lake``."""
    if settings.missing():
        return publish_tables(spark, {}, settings, sink)
    tables = {name: read_table(spark, lake, "gold", name) for name in GOLD_TABLES}
    return publish_tables(spark, tables, settings, sink)
