"""A toxicity classifier over character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio between
toxic and clean texts, and a logistic regression is trained on the scaled
features. Scoring a text is then one table lookup for each of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starloom.llm.tables import read_table, slices, stored, utf8

ORDERS = (4, 5)
BUCKETS = 1 << 20
SAMPLE_ROWS = 12_000
MIN_DEPENDENCE = 16.0  # of an n-gram on the label, as a log-likelihood ratio
THRESHOLD = 0.3
UNTRAINED = -20.0  # the intercept that makes every score nearly 0


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The hash bucket of the n-gram at each position, for each order."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    for order in ORDERS:
        size = max(0, len(chars) - order + 1)
        mixed = np.full(size, order, np.uint32)
        for i in range(order):
            mixed = (mixed ^ chars[i:i + size]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        yield mixed & np.uint32(BUCKETS - 1)


def dependence(counts: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """How strongly each bucket's presence depends on the label: the log-likelihood ratio statistic."""
    share = counts.sum(axis=0) / n_texts.sum()
    total = np.zeros(counts.shape[1])
    for found, n in zip(counts, n_texts):
        for seen, expected in ((found, n * share), (n - found, n * (1 - share))):
            total += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return total


def fit_weights(texts: list[str], toxic: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """A weight for each bucket, and the intercept at the end.

    With labels of one kind only, the intercept alone tells their share. Without
    texts it says that nothing is toxic.
    """
    present = [np.unique(np.concatenate(list(ngram_buckets(text)))) for text in texts]
    weights = np.zeros(BUCKETS + 1)
    n_toxic = int(toxic.sum())
    weights[-1] = np.log((n_toxic + 0.5) / (len(texts) - n_toxic + 0.5)) if texts else UNTRAINED
    if n_toxic in (0, len(texts)):
        return weights
    n_texts = np.array([len(texts) - n_toxic, n_toxic])
    counts = np.zeros((2, BUCKETS))
    for found, label in zip(present, toxic):
        counts[int(label)][found] += 1
    chosen = np.flatnonzero(dependence(counts, n_texts) >= MIN_DEPENDENCE)
    rates = (counts[:, chosen] + 0.5) / (n_texts[:, None] + 1)
    ratio = np.log(rates[1] / rates[0])

    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    kept = [place[found][place[found] >= 0] for found in present]
    columns = np.concatenate(kept)
    rows = np.repeat(np.arange(len(kept)), [len(found) for found in kept])
    values = ratio[columns]
    slope, learned, intercept = np.zeros(len(chosen)), np.zeros(len(chosen)), weights[-1]
    for _ in range(steps):  # AdaGrad over the whole sample
        margin = intercept + np.bincount(rows, learned[columns] * values, len(kept))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        gradient = np.bincount(columns, error[rows] * values, len(chosen)) / len(kept) + penalty * learned
        slope += gradient ** 2
        learned -= 0.05 * gradient / np.sqrt(slope + 1e-12)
        intercept -= 0.5 * error.mean()
    weights[chosen] = learned * ratio
    weights[-1] = intercept
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                    id_col: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of the different labelled texts with the smallest hashes, at most ``sample_rows``.

    They are chosen by their hashes alone; then only their texts are fetched.
    """
    digest = F.xxhash64(text_col)
    known = labels.select(id_col, F.col(label_col).cast("double").alias("label")).dropna()
    hashes = docs.where(F.col(text_col).isNotNull()).select(id_col, digest.alias("digest"))
    texts = stored(hashes.join(known, id_col).groupBy("digest", "label").agg(F.min(id_col).alias(id_col)), "labelled-hashes")
    # Twice the share that is wanted is surely enough, so no task has to sort or send its whole part.
    share = min(1.0, 2 * sample_rows / max(1, texts.count()))
    low = texts.where(F.col("digest") <= int((share - 0.5) * 2 ** 64) - 1) if share < 1 else texts
    chosen = low.orderBy("digest", "label").limit(sample_rows).withColumnRenamed("digest", "wanted")
    return docs.join(F.broadcast(chosen), id_col).where(digest == F.col("wanted")).select(
        F.col(text_col).alias("text"), "label").distinct()


def train_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   id_col: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Train on at most ``sample_rows`` different texts with their labels, chosen by a hash of the text.

    Copies with the same label count once, so they can't displace other texts.
    Rows without a text or a label are left out. The fit runs in one task.
    Where nothing is labelled, the model finds no text toxic.
    """
    sample = labelled_sample(docs, labels, text_col, label_col, id_col, sample_rows)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            found += batch.column(1).to_pylist()
        weights = fit_weights(texts, np.array(found)).astype("float32").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], names=["weights"])

    found = sample.coalesce(1).sortWithinPartitions("text", "label").mapInArrow(fit, "weights binary").first()
    return np.frombuffer(found["weights"], "float32") if found else fit_weights([], np.array([]))


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic (NULL counts as empty).

    A column already named ``score_col`` is replaced; all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = docs.drop(score_col)
    names = kept.columns

    def margin(text: str) -> float:
        found = [buckets[shared.value[buckets] != 0] for buckets in ngram_buckets(text)]
        return float(shared.value[-1] + shared.value[np.unique(np.concatenate(found))].sum(dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            margins = np.array([margin(text.decode()) for text in utf8(batch.column(text_col))])
            scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*names, score_col])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField(score_col, DoubleType())]))


def held_out(id_col: str = "doc_id"):
    """Whether a document's label is kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def known_labels(labels: DataFrame) -> DataFrame:
    """The toxicity labels that may be learned from."""
    return labels.select("doc_id", "toxic").where(~held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether its label is held out, its toxicity score and the label predicted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weights = train_toxicity(docs, known_labels(read_table(spark, folder, "labels")))
    return score_toxicity(docs, weights).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
