"""Which 64-bit keys of a text also occur in other texts.

Texts are dealt into blocks by a hash. Each block sends its distinct keys,
packed, to the buckets that own them, and gets back those that several texts
hold. A key that very many texts hold costs one entry for each block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import shuffle_partitions, utf8

BLOCKS_PER_PARTITION = 2
MARK = 128  # the bit of a class that says the key is marked


def text_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """The columns ``doc_id``, ``text`` and ``block``, and the number of blocks."""
    n = BLOCKS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    block = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(n)).cast("int")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       block.alias("block")), n


def addresses(keys: np.ndarray, buckets: int) -> np.ndarray:
    """A key's bucket in the upper and its last 32 bits in the lower half."""
    return (keys >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def shared_keys(blocks: DataFrame, n: int, keys_of: Callable, marks: bool = False) -> DataFrame:
    """For each block, the addresses of its keys that several texts hold.

    ``keys_of`` gives a text's distinct keys. Rows hold ``block``, ``bucket``,
    the sorted lower halves in ``keys``, and in ``classes`` the rounded binary
    logarithm of each key's number of texts. Two keys with one address count as
    the same, so a few keys may be listed that only one text holds. With
    ``marks``, ``keys_of`` gives two arrays, the second with the keys to mark;
    a key that any text marks has the bit ``MARK`` in its class everywhere.
    """
    def send(table: pa.Table) -> pa.Table:
        found = [keys_of(text) for text in utf8(table["text"].combine_chunks())]
        found, marked = zip(*found) if marks else (found, [])
        keys, counts = np.unique(addresses(np.concatenate(found), n), return_counts=True)
        owners, starts = np.unique(keys >> np.uint64(32), return_index=True)
        ends = np.append(starts[1:], len(keys))
        low, counts = keys.astype("<u4"), np.minimum(counts, MARK - 1 if marks else 255).astype("u1")
        if marks:
            counts[np.searchsorted(keys, np.unique(addresses(np.concatenate(marked), n)))] |= MARK
        return pa.table({
            "bucket": pa.array(owners.astype("int32")),
            "block": pa.array(np.full(len(owners), table["block"][0].as_py(), "int32")),
            "keys": pa.array([low[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    def reply(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(keys, "<u4") for keys in table["keys"].to_pylist()]
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "u1")
        _, place = np.unique(np.concatenate(parts), return_inverse=True)
        texts = np.bincount(place, counts & (MARK - 1) if marks else counts)[place]
        classes, ends = np.rint(np.log2(texts)).astype("u1"), np.cumsum([len(part) for part in parts])
        if marks:
            classes[np.bincount(place, counts >= MARK)[place] > 0] |= MARK
        keys, found = [], []
        for part, end in zip(parts, ends):
            several = texts[end - len(part):end] > 1
            keys.append(part[several].tobytes())
            found.append(classes[end - len(part):end][several].tobytes())
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "keys": pa.array(keys, pa.binary()), "classes": pa.array(found, pa.binary())})

    sent = blocks.groupBy("block").applyInArrow(send, "bucket int, block int, keys binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(reply, "block int, bucket int, keys binary, classes binary")


class SharedKeys:
    """One block's shared keys, to look up keys of its texts."""

    def __init__(self, table: pa.Table, buckets: int):
        self.buckets = buckets
        rows = sorted(zip(table["bucket"].to_pylist(), table["keys"].to_pylist(), table["classes"].to_pylist()))
        self.known = np.concatenate([np.empty(0, "u8"), *(
            np.frombuffer(keys, "<u4") | np.uint64(bucket << 32) for bucket, keys, _ in rows)])
        self.classes = np.frombuffer(b"".join(classes for *_, classes in rows) + b"\0", "u1")

    def classes_of(self, keys: np.ndarray) -> np.ndarray:
        """Each key's class, or 0 if no other text holds it."""
        wanted = addresses(keys, self.buckets)
        place = np.searchsorted(self.known, wanted)
        hit = np.append(self.known, np.uint64(2 ** 64 - 1))[place] == wanted
        return np.where(hit, self.classes[place], 0)
