"""Groups of similar texts, by an exact comparison of their sets of word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches 0.75.
A pair can do so only if, in any order of all shingles, the two sets share one
of their first few. Several orders are used at once: rare shingles come first
in all of them, and ties are broken by a different hash in each. Only pairs
that share a leading shingle in every order are verified.

Only the groups are found, not all links: two sets that others have joined
already may never be compared. So neither the linked pairs nor a document's
number of links can be had from here.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.hashing import mixed, span_hashes
from starloom.llm.shared_keys import SharedKeys, shared_keys, text_blocks
from starloom.llm.tables import list_column, read_table, stored, utf8

WORDS = 5
PERCENT = 75
ORDERS = 3
PARITY_WORDS = 8
FINE_WORDS = 128  # parities of more buckets, which also tell long sets apart
SKETCH = 16
UNSEEN = 99  # the class of shingles whose number of texts isn't looked up: last in every order


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct runs of WORDS words; a shorter text is one run."""
    chars = np.frombuffer(text.lower(), np.uint8)
    inside = (chars != 32) & ((chars < 9) | (chars > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    words = span_hashes(chars, starts, ends)
    size = min(WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(runs)]
    return np.unique(mixed(runs + np.uint64(size)))


def looked_up(keys: np.ndarray) -> np.ndarray:
    """Every second shingle, by its hash; their shares among other texts are enough to rule most texts out."""
    return keys[keys & np.uint64(1) == 0]


def leading(keys: np.ndarray, classes: np.ndarray, count: int) -> list[np.ndarray]:
    """The first ``count`` shingles in each order, without those that no other text holds."""
    found = []
    for order in range(ORDERS):
        first = np.lexsort((mixed(keys + np.uint64(order)), classes))[:count]
        found.append(keys[first][classes[first] > 0])
    return found


def parities(keys: np.ndarray) -> np.ndarray:
    """Whether each of FINE_WORDS * 64 hash buckets holds an odd number of shingles, packed.

    The bits in which two sets differ are at most as many as the shingles that
    only one of them has.
    """
    odd = np.bincount((mixed(keys) >> np.uint64(20)) % np.uint64(64 * FINE_WORDS), minlength=64 * FINE_WORDS) & 1
    return np.packbits(odd.astype(bool)).view("int64")


def coarse(fine: np.ndarray) -> np.ndarray:
    """The same parities for PARITY_WORDS * 64 larger buckets."""
    return np.bitwise_xor.reduce(fine.reshape(-1, PARITY_WORDS))


def shingle_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``n_shingles`` and, if it can link with any other, its set and leading shingles.

    A document that links with another shares three quarters of its shingles
    with it. So one with fewer shingles that occur elsewhere is left alone.
    """
    blocks, n = text_blocks(docs, id_col, text_col)

    def describe(table: pa.Table, shared: pa.Table) -> pa.Table:
        known = SharedKeys(shared, n)
        sizes, digests, sets, firsts, odd, common = [], [], [], [[] for _ in range(ORDERS)], [], []
        none = np.empty(0, "int64")
        texts = utf8(table["text"].combine_chunks())
        for text in texts:
            keys = shingles(text)
            even = keys & np.uint64(1) == 0
            classes = np.full(len(keys), UNSEEN)
            classes[even] = known.classes_of(keys[even])
            least = -(-len(keys) * PERCENT // 100)
            possible = len(keys) > 0 and np.count_nonzero(classes) >= least
            keys, classes = (keys, classes) if possible else (keys[:0], classes[:0])
            sizes.append(len(even))
            digests.append(hashlib.md5(keys.tobytes()).hexdigest() if possible else None)
            sets.append(keys.view("int64"))
            odd.append(parities(keys) if possible else none)
            common.append(float(classes[classes != UNSEEN].sum()) / max(1, len(keys)))
            for order, first in enumerate(leading(keys, classes, len(keys) - least + 1)):
                firsts[order].append(first.view("int64"))
        return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                         "text_md5": pa.array([hashlib.md5(text).hexdigest() for text in texts], pa.string()),
                         "digest": pa.array(digests, pa.string()), "commonness": pa.array(common, pa.float64()),
                         "shingles": list_column(sets, "int64"), "fine": list_column(odd, "int64"),
                         "parities": list_column([coarse(bits) if len(bits) else bits for bits in odd], "int64"),
                         **{f"first_{i}": list_column(found, "int64") for i, found in enumerate(firsts)}})

    firsts = ", ".join(f"first_{i} array<long>" for i in range(ORDERS))
    shared = shared_keys(blocks, n, lambda text: looked_up(shingles(text)))
    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        describe, "doc_id long, n_shingles long, text_md5 string, digest string, commonness double, "
                  f"shingles array<long>, fine array<long>, parities array<long>, {firsts}")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of set numbers whose similarity reaches the threshold.

    Their parities must leave room for a link, and they must share a leading
    shingle in every order, before all shingles are compared.
    """
    firsts = [f"first_{i}" for i in range(ORDERS)]
    bits = sets.select("node", "n_shingles", "fine")
    near = pairs.join(bits.alias("one"), F.col("a") == F.col("one.node")).join(
        bits.alias("other"), F.col("b") == F.col("other.node"))
    differing = F.aggregate(F.zip_with("one.fine", "other.fine", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    pairs = near.where(room_for(differing, F.col("one.n_shingles"), F.col("other.n_shingles"))).select("a", "b")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in (*firsts, "shingles")))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    for first in firsts:
        both = both.where(F.arrays_overlap(f"{first}_a", f"{first}_b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return both.where(common * 100 >= union * PERCENT).select("a", "b")


def room_for(differing: Column, size: Column, other_size: Column) -> Column:
    """Whether sets of these sizes can link if at least so many shingles are in only one of them."""
    return differing * (100 + PERCENT) <= (size + other_size) * (100 - PERCENT)


def may_link(one: str, other: str) -> Column:
    """Whether sizes and parities leave room for a link between two sets."""
    sizes = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    differing = reduce(add, (F.bit_count(F.get(f"{one}.parities", F.lit(i)).bitwiseXOR(
        F.get(f"{other}.parities", F.lit(i)))) for i in range(PARITY_WORDS)))
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * PERCENT) & room_for(differing, *sizes)


def open_pairs(leads: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets with different roots that share a leading shingle and may link.

    Long texts share hundreds of leading shingles, of which the smallest is
    enough. Each set's smallest ones are at hand, so a pair is passed over at a
    shingle if these have a smaller one in common. Few pairs come up twice, and
    none is lost. ``leads`` has a row for each set's ``key``.
    """
    sketch = sets.select("node", F.slice(F.array_sort("first_0"), 1, SKETCH).alias("sketch"))
    left = leads.join(sketch, F.col("one.node") == F.col("node")).select("key", "one", "root", "sketch")
    right = left.select(F.col("key").alias("other_key"), F.col("one").alias("other"), F.col("root").alias("other_root"),
                        F.col("sketch").alias("other_sketch"))
    smallest = F.array_min(F.array_intersect("sketch", "other_sketch"))
    return (left.join(right, (F.col("key") == F.col("other_key")) & (F.col("root") < F.col("other_root"))
                      & may_link("one", "other") & (F.coalesce(smallest, "key") >= F.col("key")))
            .select(F.col("one.node").alias("a"), F.col("other.node").alias("b")))


def link_sets(sets: DataFrame) -> DataFrame:
    """The components of the distinct sets: ``node``, ``root`` for each set with a link.

    First every set is compared with one central set for each leading shingle:
    the one whose shingles the most texts hold, usually the text that others
    were copied from. That joins most groups. Then all other pairs that share a
    leading shingle, and are not joined yet, are examined too; so no link that
    would join two groups is lost.
    """
    leads = stored(sets.select(F.struct("node", "n_shingles", "parities").alias("one"), "commonness",
                               F.explode("first_0").alias("key")), "leads")
    centres = stored(leads.groupBy("key").agg(F.max(F.struct("commonness", "one")).alias("best"), F.count("*").alias("n"))
                     .where("n > 1").select("key", F.col("best.one").alias("other")), "centres")
    stars = (leads.join(centres, "key").where((F.col("one.node") != F.col("other.node")) & may_link("one", "other"))
             .select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct())
    links = stored(verified(stars, sets), "links")
    roots = connected_components(links)

    placed = (leads.withColumn("node", F.col("one.node")).join(roots, "node", "left")
              .select("key", "one", F.coalesce("root", "node").alias("root")))
    # Of leading shingles that the same sets have, the smallest brings all their pairs.
    hashes = F.xxhash64("one.node"), F.xxhash64(F.lit(1), "one.node")
    split = (placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"),
                                       *(F.bit_xor(value).alias(f"hash_{i}") for i, value in enumerate(hashes)))
             .where("low < high").groupBy("n", "hash_0", "hash_1").agg(F.min("key").alias("key")).select("key"))
    left = stored(placed.join(split, "key", "left_semi"), "open-leads")
    pairs = open_pairs(left, sets).distinct()
    return connected_components(links.unionByName(verified(pairs, sets)))


def grouped_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``doc_id``, ``text_md5``, ``n_shingles``, ``component_id`` and ``root``.

    ``root`` is the same for the rows of a group, and NULL for rows that link with nothing.
    """
    rows = stored(shingle_sets(docs, id_col, text_col), "shingle-sets")
    found = rows.where("digest IS NOT NULL").withColumn("node", F.xxhash64("digest"))
    smallest = found.groupBy("node").agg(F.min("doc_id").alias("least"))
    sets = stored(found.join(smallest, "node").where(F.col("doc_id").eqNullSafe(F.col("least")))
                  .dropDuplicates(["node"]).drop("digest", "doc_id", "text_md5"), "distinct-sets")
    roots = link_sets(sets)
    placed = sets.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.groupBy("root").agg(F.min("least").alias("component"))
    named = stored(placed.join(names, "root").select("node", "root", "component"), "components")
    return (rows.select("doc_id", "text_md5", "n_shingles", F.when(F.col("digest").isNotNull(), F.xxhash64("digest")).alias("node"))
            .join(named, "node", "left")
            .select("doc_id", "text_md5", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "root"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are separated by ASCII white space and compared in lower case. Texts
    that are NULL or without words have no shingles and link with nothing. Equal
    sets are compared as one. Rows that repeat an id are documents of their own
    under that id; a NULL id names no component but that of its equals.
    """
    return grouped_rows(docs, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group, as ``doc_id`` and ``text_md5``.

    Ids may repeat, so only both together name a row. NULL ids come last, and a
    NULL text has the digest of an empty one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_md5")
    return (grouped_rows(docs, id_col, text_col).withColumn("row", row)
            .groupBy("root", F.when(F.col("root").isNull(), F.col("row")).alias("alone"))
            .agg(F.min("row").alias("first")).select("first.doc_id", "first.text_md5"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the size of their shingle set and their group of near copies."""
    return similar_groups(read_table(spark, folder, "documents"))
