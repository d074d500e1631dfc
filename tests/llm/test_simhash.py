"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import golay, simhash

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ß", "", "rt", "é")]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def plain_groups(prints):
    """Each fingerprint's smallest index reachable by steps of at most 4 bits."""
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    labels = np.arange(len(values))
    while True:
        least = np.where(near, labels, len(labels)).min(1)
        if (least == labels).all():
            return labels.tolist()
        labels = least


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    others = words ^ 1 << rng.integers(0, 23, 3000) ^ 1 << rng.integers(0, 23, 3000)
    (one, n_one), (other, n_other) = golay.nearby_codewords(words), golay.nearby_codewords(others)
    for a, b, n, m in zip(one.tolist(), other.tolist(), n_one, n_other):
        assert set(a[:n]) & set(b[:m])


@pytest.mark.parametrize("crowd", [256, 3])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, crowd):
    """Few long texts with many small edits; a low limit sends them through the words between them."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(4)
    texts = []
    for _ in range(4):
        words = rng.choices(WORDS, k=400)
        for _ in range(40):
            words[rng.randrange(400)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), None, "", " \n", "one", "ONE", "a b", "a\tb\x0b", "k" * 9000, "é" * 50]
    rows = [(i + 5, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    found = {row["doc_id"]: row for row in simhash.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(text) for text in texts]
    assert [found[i + 5]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == prints
    assert [found[i + 5]["component_id"] - 5 for i in range(len(texts))] == plain_groups(prints)
    assert len(set(plain_groups(prints))) < len(set(prints)) - 20


def test_odd_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "c"), (3, "c"), (None, "d e")], schema)
    found = simhash.near_duplicate_groups(docs).groupBy("doc_id", "component_id").agg(F.count("*")).collect()
    assert sorted(map(str, map(tuple, found))) == ["(3, 3, 3)", "(None, 3, 1)", "(None, None, 1)"]
