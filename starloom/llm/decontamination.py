"""Removal of benchmark passages from training documents.

Every run of ``WINDOW`` words of a benchmark item goes into a hash table that
all executors hold; documents are scanned word by word against it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starloom.llm.tables import list_column, lists, read_table, slices, stored, utf8

WINDOW = 10
TABLE_BYTES = 16 << 20

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Lower-cases A-Z and turns every byte that belongs to no word into a space.
NORMAL = bytes(c if WORD.fullmatch(bytes([c])) else 32 for c in bytes(range(256)).lower())


class WindowTable:
    """The items that hold each window of words; a shorter item is one window."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.holders: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = text.encode().translate(NORMAL).split()
            ids = np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in words], "int32")
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if size else 0):
                self.holders[size][ids[start:start + size].tobytes()].add(item)
        self.holders = {size: dict(windows) for size, windows in self.holders.items()}

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[int]]:
        """The number of words, whether each is hit, and the items found."""
        words = text.translate(NORMAL).split()
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), "int32", len(words))
        hit, items = np.zeros(len(ids), bool), set()
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for size, windows in self.holders.items():
            for start in np.flatnonzero(known[size:] - known[:-size] == size):
                found = windows.get(ids[start:start + size].tobytes())
                if found:
                    hit[start:start + size] = True
                    items |= found
        return len(ids), hit, items


def without_words(text: bytes, hit: np.ndarray) -> str:
    """``text`` without each run of hit words and the characters between them."""
    kept, end, inside = [], 0, False
    for word, gone in zip(WORD.finditer(text.lower()), hit):
        if gone and not inside:
            kept.append(text[end:word.start()])
        if gone:
            end = word.end()
        inside = gone
    return b"".join([*kept, text[end:]]).decode()


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text", window: int = WINDOW,
                         table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (their positions) and ``hit_items`` to each document.

    Words are runs of letters, digits and non-ASCII characters, in lower case.
    NULL texts have no words; items without an id or without words match
    nothing. A benchmark with more than ``table_bytes`` of text is split into
    tables of about that size, and the documents are scanned once for each.
    Columns with the added names are replaced; all others are kept.
    """
    added = StructType([StructField("n_words", LongType()), StructField("hit_words", ArrayType(LongType())),
                        StructField("hit_items", ArrayType(LongType()))])
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / table_bytes))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    none = F.array().cast("array<long>")
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_words": none, "hit_items": none})
    names = [name for name in found.columns if name not in added.names]
    schema = StructType([*(found.schema[name] for name in names), *added])
    for number in range(parts):
        rows = items.where(part == number).collect()  # one table's share
        table = docs.sparkSession.sparkContext.broadcast(WindowTable([tuple(row) for row in rows], window))

        def scan(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                counts, words, items = [], [], []
                before = zip(lists(batch.column("hit_words")), lists(batch.column("hit_items")))
                for text, (old_words, old_items) in zip(utf8(batch.column(text_col)), before):
                    count, hit, found = table.value.scan(text)
                    counts.append(count)
                    words.append(np.union1d(old_words, np.flatnonzero(hit)))
                    items.append(np.array(sorted(found | set(old_items.tolist())), "int64"))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in names), pa.array(counts, pa.int64()),
                     list_column(words, "int64"), list_column(items, "int64")], schema=batch_schema(batch, names))

        found = found.mapInArrow(scan, schema)
        if number + 1 < parts:
            found = stored(found, "decontamination")
    return found


def batch_schema(batch: pa.RecordBatch, names: list[str]) -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([*(batch.schema.field(name) for name in names), pa.field("n_words", pa.int64()),
                      pa.field("hit_words", longs), pa.field("hit_items", longs)])


def decontaminate(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, text_col: str = "text",
                  **options) -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    Documents with a hit go, or with ``spans_only`` just the words that are hit.
    """
    marked = mark_benchmark_words(docs, benchmark, text_col, **options)
    if not spans_only:
        return marked.where(F.size("hit_words") == 0).select(docs.columns)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for text, words in zip(batch.column(text_col).to_pylist(), lists(batch.column("hit_words"))):
                if len(words):
                    hit = np.zeros(int(words.max()) + 1, bool)
                    hit[words] = True
                    text = without_words(text.encode(), hit)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = [StructField(f.name, StringType()) if f.name == text_col else f for f in docs.schema]
    return marked.mapInArrow(cut, StructType(fields))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the benchmark items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_words(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.col("hit_items").cast("array<string>"))
    n_hit = F.size("hit_words").cast("long")
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
