"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts stay together. Groups are taken from the largest to
the smallest, and each goes to the shard with the least bytes so far.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import read_table, stored

SHARDS = 40
ROW_BYTES = 16
ITEMS_PER_SHARD = 256
CELLS_PER_SHARD = 256


def least_loaded(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for each item: the largest items first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda pair: (-pair[1], pair[0])):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def balance_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                   row_bytes: int = ROW_BYTES) -> DataFrame:
    """Each document's id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its text's UTF-8 bytes (NULL: none) plus ``row_bytes``.
    A group larger than 1 / (``shards`` * ITEMS_PER_SHARD) of all bytes is
    scheduled by itself; the others are first bundled by a hash of their text.
    So the scheduler sees a bounded number of items however many documents
    there are, while no bundle is large enough to unbalance the shards. A group
    that is larger than an even shard fills one alone. Slots number a shard's
    documents from 0 without gaps, in an order given by ids and texts. An empty
    table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")), "shard-sizes")
    items = shards * ITEMS_PER_SHARD

    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("digest"), F.lit(items)).cast("int")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    large = groups.where(F.col("size") * items > total).collect()  # fewer than `items` rows
    names = {row["digest"]: items + i for i, row in enumerate(sorted(large))}
    numbers = spark.createDataFrame(list(names.items()), "digest string, large int")
    item = F.coalesce("large", bundle)
    named = rows.join(F.broadcast(numbers), "digest", "left").withColumn("item", item)
    sizes = {row["item"]: row["size"] for row in named.groupBy("item").agg(F.sum("size").alias("size")).collect()}
    shard_of = spark.createDataFrame(list(least_loaded(sizes, shards).items()), "item int, shard int")
    placed = named.join(F.broadcast(shard_of), "item")

    cells = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(CELLS_PER_SHARD)).cast("int"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = cells.groupBy("shard", "cell").count()
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "digest"))
    return (cells.withColumn("place", place).join(F.broadcast(offsets), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return balance_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
