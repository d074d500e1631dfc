"""Groups of near-duplicate texts by 64-bit SimHash fingerprints.

Two fingerprints link when they differ in at most 4 bits. Each is cut into
three segments. Either all segments have at most 2 differing bits, or one has 3
or more; then another is equal, and the third differs in a bit at most. So the
numbers of nearby Golay codewords of the segments, all three together or one
beside an equal segment, give keys of which linked fingerprints always share
one. Only fingerprints with a common key are compared.

Keys that very many fingerprints share, as the many edits of one text do, would
need all pairs. Their fingerprints are instead put under each of the 2081 words
within 2 bits. Those under one word are linked by that alone, and any two
linked ones meet under a word between them. So the work grows with the number
of fingerprints, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.golay import nearby_codewords
from starloom.llm.tables import read_table, shuffle_partitions, slices, stored, utf8

WORDS = 4
SEED = 42
DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CROWD = 256  # fingerprints under one key that are still compared pair by pair
HASHED_AT_ONCE = 1 << 16
LINKS = "a long, b long"


def fingerprint(text: bytes) -> int:
    """The majority, bit by bit, of the hashes of all runs of WORDS words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends, digest = ends[size - 1:].tolist(), xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHED_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + HASHED_AT_ONCE], ends[at:at + HASHED_AT_ONCE])], ">u8")
        counts += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``doc_id`` and ``fingerprint`` as a signed number."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text) for text in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("i8"))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        describe, "doc_id long, fingerprint long")


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each fingerprint, and for each key the fingerprint's place in ``prints``."""
    parts = [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    near = [nearby_codewords(part) for part in parts]
    width = near[0][0].shape[1]
    used = [np.arange(width) < counts[:, None] for _, counts in near]
    (a, b, c), (in_a, in_b, in_c) = [codes for codes, _ in near], used
    kinds = [((a[:, :, None, None] << 24 | b[:, None, :, None] << 12 | c[:, None, None, :]).reshape(len(prints), -1),
              (in_a[:, :, None, None] & in_b[:, None, :, None] & in_c[:, None, None, :]).reshape(len(prints), -1))]
    kinds += [(parts[i][:, None] << 12 | near[j][0], used[j]) for i in range(3) for j in range(3) if i != j]
    keys = np.concatenate([codes[mask] | kind << 40 for kind, (codes, mask) in enumerate(kinds)])
    return keys, np.concatenate([np.nonzero(mask)[0] for _, mask in kinds])


def near_words(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words within half the distance of each fingerprint, and the fingerprint's place for each."""
    masks = np.array([sum(1 << bit for bit in bits) for size in range(DISTANCE // 2 + 1)
                      for bits in combinations(range(64), size)], np.uint64)
    return (prints[:, None] ^ masks).ravel().view("i8"), np.repeat(np.arange(len(prints)), len(masks))


def spread(prints: DataFrame, keys_of, rows: int) -> DataFrame:
    """``key``, ``fingerprint`` for every key, dealt by key and sorted."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            values = batch.column(0).to_numpy()
            keys, places = keys_of(values.view("u8"))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[places])], ["key", "fingerprint"])

    return (prints.select("fingerprint").mapInArrow(emit, "key long, fingerprint long")
            .repartition(shuffle_partitions(prints.sparkSession), "key").sortWithinPartitions("key", "fingerprint"))


def joined_runs(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what all close pairs under equal, adjacent keys would join: one at most for each row."""
    labels, lag, left = np.arange(len(keys)), 0, np.arange(len(keys))
    pairs = []
    while len(left):
        lag += 1
        left = left[left + lag < len(keys)]
        left = left[keys[left + lag] == keys[left]]
        close = left[np.bitwise_count((prints[left] ^ prints[left + lag]).view("u8")) <= DISTANCE]
        pairs.append(np.stack([close, close + lag]))
    one, other = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), int)
    while len(one):
        low = np.minimum(labels[one], labels[other])
        before = labels.copy()
        np.minimum.at(labels, one, low)
        np.minimum.at(labels, other, low)
        labels = labels[labels]
        if (labels == before).all():
            break
    moved = np.flatnonzero(labels != np.arange(len(keys)))
    return prints[moved], prints[labels[moved]]


def links(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], ["a", "b"])


def close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links under each key; a fingerprint under a crowded key is given back as linked with itself."""
    keys, prints, crowd = np.empty(0, "i8"), np.empty(0, "i8"), None

    def settle(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        many = (counts[place] > CROWD) | (keys == crowd)
        yield links(prints[many], prints[many])
        yield links(*joined_runs(keys[~many], prints[~many]))

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if not len(keys):
            continue
        # The last key may go on in the next batch; once it is crowded, its rows needn't wait.
        last = keys[-1]
        end = np.searchsorted(keys, last)
        if len(keys) - end > CROWD or last == crowd:
            yield from settle(keys, prints)
            keys, prints, crowd = keys[:0], prints[:0], last
        else:
            yield from settle(keys[:end], prints[:end])
            keys, prints = keys[end:], prints[end:]
    yield from settle(keys, prints)


def shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each fingerprint with the first under the same word; all of them are close."""
    word, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        words, prints = (column.to_numpy() for column in batch.columns)
        starts = np.flatnonzero(np.concatenate([[words[0] != word], words[1:] != words[:-1]]))
        firsts = np.repeat(np.concatenate([[first if first is not None else 0], prints[starts]]),
                           np.diff(np.concatenate([[0], starts, [len(words)]])))
        word, first = words[-1], firsts[-1]
        apart = prints != firsts
        yield links(prints[apart], firsts[apart])


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """``a``, ``b``: enough of the links between distinct fingerprints to join every group."""
    found = stored(spread(prints, segment_keys, 256).mapInArrow(close_pairs, LINKS).distinct(), "close-prints")
    crowded = found.where("a = b").select(F.col("a").alias("fingerprint"))
    return found.where("a <> b").unionByName(spread(crowded, near_words, 64).mapInArrow(shared_words, LINKS).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable by links.

    A to Z count as lower case, and words are separated by ASCII white space.
    NULL and blank texts have the fingerprint 0, which links like any other.
    Rows that repeat an id are documents of their own under that id; a NULL id
    names no component, so a group without any other has a NULL component. An
    empty table gives an empty result; other columns are ignored.
    """
    rows = stored(fingerprints(docs, id_col, text_col), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-prints")
    roots = connected_components(linked_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(placed.join(names, "root").select("fingerprint", "component_id"), "print-groups")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their fingerprint in hexadecimal digits and their group of near duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
