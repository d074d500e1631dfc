"""File and database I/O: CSV in, Parquet in and out, JDBC out.

Paths are Hadoop URIs (``hdfs://``, ``s3a://``, ``file:/``), listed through
the session's Hadoop file system, so discovery works the same on a laptop and
on a cluster's object store.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SOURCE_PREFIX = "source_"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """(name, full path, is directory) of the entries of ``folder``, by name."""
    fs, hpath = hadoop_path(spark, folder)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    entries = [(s.getPath().getName(), s.getPath().toString(), bool(s.isDirectory())) for s in fs.listStatus(hpath)]
    return sorted(entries)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multiline: bool = False) -> DataFrame:
    """A CSV file or folder of CSV parts with a header row.

    Types are inferred unless ``schema`` is given (declare it for large
    inputs: inference costs a full extra pass). Empty fields read as NULL;
    padding and text such as ``N/A`` are kept. A quote within a quoted cell is
    written twice. Cells may hold line breaks only with ``multiline``, which
    stops Spark from splitting a file.
    """
    reader = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).option("escape", '"').option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def source_files(
    spark: SparkSession, root: str, systems: Iterable[str] | None = None
) -> list[tuple[str, str, str]]:
    """(system, table, path) of every ``*.csv`` under ``root/source_<system>``.

    Systems are taken in name order (or as given); within a system files are
    taken in name order, without recursing. The table is the lower-cased file
    stem. A missing system folder yields nothing.
    """
    root = root.rstrip("/")
    if systems is None:
        names = [
            name[len(SOURCE_PREFIX):]
            for name, _, is_dir in list_children(spark, root)
            if is_dir and name.startswith(SOURCE_PREFIX)
        ]
    else:
        names = list(systems)
    found = []
    for system in names:
        for name, path, _ in list_children(spark, f"{root}/{SOURCE_PREFIX}{system}"):
            if name.lower().endswith(".csv"):
                found.append((system, name[: -len(".csv")].lower(), path))
    return found


def read_sources(
    spark: SparkSession,
    root: str,
    systems: Iterable[str] | None = None,
    schemas: Mapping[tuple[str, str], StructType | str] | None = None,
) -> dict[tuple[str, str], DataFrame]:
    """Every CSV source table under ``root``, keyed by (system, table)."""
    schemas = schemas or {}
    return {
        (system, table): read_csv(spark, path, schemas.get((system, table)))
        for system, table, path in source_files(spark, root, systems)
    }


def layer_path(lake: str, layer: str, *names: str) -> str:
    return "/".join([lake.rstrip("/"), layer, *names])


def read_table(spark: SparkSession, lake: str, layer: str, *names: str) -> DataFrame:
    """A stored layer table, such as ``(lake, 'silver', 'sales')``."""
    return spark.read.parquet(layer_path(lake, layer, *names))


def write_parquet(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``target``, creating parent folders.

    Layers hold every row several times over, so files are packed more tightly than by default.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    num_partitions: int | None = None,
    batch_size: int | None = None,
    truncate: bool = False,
) -> None:
    """Replace one database table with the rows of ``df``.

    ``properties`` carries ``user``, ``password`` and ``driver``. Each task
    writes over its own connection; ``num_partitions`` caps the connections
    and ``truncate`` keeps the table definition instead of dropping it.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    for name, value in properties.items():
        writer = writer.option(name, value)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    if batch_size:
        writer = writer.option("batchsize", batch_size)
    if truncate:
        writer = writer.option("truncate", "true")
    writer.save()
