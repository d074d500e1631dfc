"""SentencePiece encoding and decoding of whole texts.

A text is cut before every white-space marker that follows another character.
No piece of the supported models continues across such a cut, so each distinct
marked word is segmented once per worker and its ids are joined back by
position, which gives exactly the ids of the library for the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from starloom.llm.segment_table import SegmentTable
from starloom.llm.tables import list_column, lists, read_table, slices, tokenizer_file, utf8

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
SPACED_WORD = re.compile(rb" *[^ ]+| +$")


@lru_cache(maxsize=2)
def processor(model: bytes):
    """The library's processor, if words can be segmented one by one."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    probe = "a  b"
    if pieces.vocab_size() > 1 << 16 or pieces.decode(pieces.encode(probe)) != probe:
        raise ValueError("the model must keep white space as it is and have at most 65,536 pieces")
    if any(MARKER in pieces.id_to_piece(i).lstrip(MARKER) for i in range(pieces.vocab_size())):
        raise ValueError("the model has pieces that cross a white-space marker")
    return pieces


@lru_cache(maxsize=2)
def word_table(model: bytes) -> SegmentTable:
    pieces = processor(model)

    marker = pieces.piece_to_id(MARKER)

    def segment(words: list[bytes]) -> list[bytes]:
        ids = pieces.encode([word.decode() for word in words], num_threads=1)
        return [array("H", found if word else [marker]).tobytes() for word, found in zip(words, ids)]

    return SegmentTable(segment, capacity=300_000)


def marked_words(text: bytes) -> list[bytes]:
    """``text`` cut into words; the marker before each word is left out.

    The library puts one marker before whatever it encodes, so a word is given
    without its first one. An empty word is a marker that stands alone.
    """
    if MARKER.encode() in text:
        text = text.replace(MARKER.encode(), b" ")
    if not text:
        return []
    if b"  " in text or text[0] == 32 or text[-1] == 32:
        return [word[1:] for word in SPACED_WORD.findall(b" " + text)]
    return text.split(b" ")


def encode_pieces(docs: DataFrame, text_col: str = "text", ids_col: str = "piece_ids",
                  model_dir: str | None = None, model_name: str = MODEL) -> DataFrame:
    """Add each text's piece ids, without begin or end ids.

    NULL and empty texts get an empty list. A column already named ``ids_col``
    is replaced; all others are kept.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_file(model_name, model_dir))
    kept = docs.drop(ids_col)
    names = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(model.value)
        for batch in slices(batches):
            ids = [np.frombuffer(table.encode(marked_words(text)), "<u2") for text in utf8(batch.column(text_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, list_column(ids)], names=[*names, ids_col])

    return kept.mapInArrow(encode, StructType([*kept.schema, StructField(ids_col, ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, ids_col: str = "piece_ids", text_col: str = "decoded",
                  model_dir: str | None = None, model_name: str = MODEL) -> DataFrame:
    """Replace the ids by the text that the library decodes from them (NULL: empty)."""
    model = encoded.sparkSession.sparkContext.broadcast(tokenizer_file(model_name, model_dir))
    kept = [field for field in encoded.schema if field.name not in (ids_col, text_col)]
    names = [field.name for field in kept]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = processor(model.value)
        for batch in slices(batches):
            texts = [pieces.decode(ids.tolist()) if len(ids) else "" for ids in lists(batch.column(ids_col))]
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*names, text_col])

    return encoded.mapInArrow(decode, StructType([*kept, StructField(text_col, StringType())]))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of piece ids, and digests of the ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_digests(docs).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encode_digests(docs: DataFrame) -> DataFrame:
    """All columns but the text, with the digests of its ids and of the decoded text."""
    encoded = (encode_pieces(docs).drop("text")
               .withColumn("n_tokens", F.size("piece_ids").cast("long"))
               .withColumn("ids_sha256", F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256)))
    return decode_pieces(encoded).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
