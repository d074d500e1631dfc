"""Clean a corpus of documents for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, personal data is masked, and the rest is encoded.
Each stage is stored before the next one begins, so a lost executor costs no
more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import decontaminate
from starloom.llm.personal_data import mask_personal_data
from starloom.llm.sentence_pieces import encode_pieces
from starloom.llm.similar_texts import first_of_groups
from starloom.llm.tables import read_table, stored
from starloom.llm.toxicity import THRESHOLD, known_labels, score_toxicity, train_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't call toxic."""
    weights = train_toxicity(docs, known_labels(read_table(spark, sf_dir, "labels")))
    scored = score_toxicity(docs, weights, score_col="toxicity_score")
    return scored.where(F.col("toxicity_score") < THRESHOLD).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows that repeat id and text stay once."""
    kept = first_of_groups(docs).withColumnRenamed("doc_id", "kept_id")
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (digest == F.col("text_md5")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' SentencePiece ids in place of their texts."""
    return encode_pieces(docs).drop("text").withColumn("n_tokens", F.size("piece_ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("similar_texts", keep_one_of_similar),
    ("decontamination", reject_contaminated),
    ("personal_data", mask_private),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the stored result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
