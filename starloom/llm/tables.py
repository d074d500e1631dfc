"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.runtime import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, so that it can be sent to executors.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written under the session's shared folder and read back.

    This cuts the lineage: a lost executor costs its running tasks only.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that what is made from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; NULL counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each value of an Arrow list column of numbers as an array; NULL counts as empty."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    full = column.is_valid().to_numpy(zero_copy_only=False)
    for start, end, valid in zip(offsets[:-1], offsets[1:], full):
        yield values[start:end] if valid else values[:0]


def list_column(parts: list[np.ndarray], dtype: str = "int32") -> pa.Array:
    """An Arrow list column with one value for each array of ``parts``."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("int32")
    values = np.concatenate(parts).astype(dtype) if parts else np.empty(0, dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
