"""Token ids of a corpus in shards of wavelet matrices.

Documents are tokenised in ascending id order and packed into shards. A shard
is one row of a compressed Parquet table: the ids of its documents, their
lengths, and the wavelet matrix of all their tokens, which supports access,
counting and search without decoding the shard.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.segment_table import SegmentTable
from starloom.llm.tables import list_column, read_table, shuffle_partitions, tokenizer_file, utf8
from starloom.llm.wavelet import WaveletMatrix
from starloom.runtime import new_run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARD_TOKENS = 1 << 21
TABLE_WORDS = 600_000
TABLE_PARTS = 300_000
# Characters that mean the same to Python's patterns as to the tokenizer's, and how it cuts them.
OTHER = re.compile("[^!-~À-ÖØ-öø-ÿ]")
PIECE = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@[-`{-~]+")
LETTERS = re.compile("[a-zß-öø-ÿ]+")
PROBE = "Ab, c.d's ÉTÉ 10-x'"
SHARD_SCHEMA = "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<int>, wavelet binary"


def words_of(text: bytes) -> list[bytes]:
    """The words between white space, with A-Z in lower case unless the text may hold a special token."""
    return (text if b"<|" in text else text.lower()).split()


@lru_cache(maxsize=2)
def word_table(definition: bytes) -> SegmentTable:
    """Ids of the words of ``words_of``, for a tokenizer that drops white space and case.

    A word not seen lately is cut as the tokenizer cuts it, and only parts not
    seen lately are segmented. Letters need no normalising, so they go straight
    to the merge model.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    full = Tokenizer.from_buffer(definition)
    merges = Tokenizer(full.model)
    # How the merge model spells the bytes of letters beyond ASCII.
    bytewise = ByteLevel(add_prefix_space=False, use_regex=False)
    spelling = {i: bytewise.pre_tokenize_str(chr(i))[0][0] for i in range(ord("ß"), ord("ÿ") + 1)}

    def ids(tokenizer, parts: list[str]) -> list[bytes]:
        return [array("H", found.ids).tobytes() for found in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def segment_parts(parts: list[str]) -> list[bytes]:
        letters = [part for part in parts if LETTERS.fullmatch(part)]
        found = dict(zip(letters, ids(merges, [part if part.isascii() else part.translate(spelling) for part in letters])))
        rest = [part for part in parts if part not in found]
        found.update(zip(rest, ids(full, rest)))
        return [found[part] for part in parts]

    parts_table = SegmentTable(segment_parts, capacity=TABLE_PARTS)

    def segment(words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        cuts = [[text] if OTHER.search(text) or "<|" in text else PIECE.findall(text.lower()) for text in texts]
        found = iter(parts_table.ids([part for cut in cuts for part in cut]))
        return [b"".join(islice(found, len(cut))) for cut in cuts]

    if full.get_vocab_size() > 1 << 16 or ids(full, [PROBE]) != [b"".join(segment(PROBE.encode().split()))]:
        raise ValueError("the tokenizer must drop white space and case, cut as assumed and have at most 65,536 ids")
    return SegmentTable(segment, capacity=TABLE_WORDS)


def write_token_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                       end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS,
                       tokenizer_dir: str | None = None, tokenizer_name: str = TOKENIZER) -> None:
    """Tokenise whole texts and write them to ``path`` in ascending id order.

    Every document gets ``end_id`` at its end, so a NULL or empty text has one
    token. NULL ids come first; repeated ids stay, ordered by their texts. A
    shard is closed once it holds ``shard_tokens``, so memory is bounded by
    that and the longest document.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_file(tokenizer_name, tokenizer_dir))
    end = np.array([end_id], "<u2").tobytes()

    def pack(part: int, shard: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u2")
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 2
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(ids)], pa.int64()),
             pa.array([doc_ids], pa.list_(pa.int64())), list_column([lengths]),
             pa.array([WaveletMatrix.from_ids(ids).to_bytes()], pa.binary())],
            names=["part", "shard", "n_tokens", "doc_ids", "lengths", "wavelet"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = word_table(definition.value), TaskContext.get().partitionId()
        shard, size, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids = table.encode(words_of(text)) + end
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids) // 2
                if size >= shard_tokens:
                    yield pack(part, shard, doc_ids, parts)
                    shard, size, doc_ids, parts = shard + 1, 0, [], []
        if parts:
            yield pack(part, shard, doc_ids, parts)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange(shuffle_partitions(spark), "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Each document's tokens, and how many tokens of all documents stand before them.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, wavelet in zip(*(column.to_pylist() for column in batch.columns)):
                ids = WaveletMatrix.from_bytes(wavelet).ids().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + starts, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "tokens"])

    placed = shards.drop("n_tokens").join(starts, ["part", "shard"])
    return placed.select("start", "doc_ids", "lengths", "wavelet").mapInArrow(
        decode, "doc_id long, start long, tokens binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, read them back, and digest each document's tokens."""
    path = new_run_dir(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), path)
    return read_token_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
