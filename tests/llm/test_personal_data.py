"""Personal data spans against a plain search; addresses, numbers and texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if passes(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@x.yy", ".", "+", "-", " ", "(", "7", "42", "+1 555 0100 22", "4242 4242 4242 4242", "1.2.3.4",
             "255.", "256.", "555-010-2233", "é", "🙂", "%", "token ", "ab12" * 6]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]


def test_base_spans_equal_a_plain_search(spark, odd_texts):
    texts = spark.createDataFrame([(text,) for text in odd_texts], "text string")
    for text, spans in texts.select("text", personal_data.proposals(F.col("text"))).collect():
        want = base_spans(text)
        assert [(x["kind"], x["start"], x["end"]) for x in spans if x["base"]] == want, text
        assert all(x["end"] <= start or end <= x["start"] for x in spans if not x["base"] for _, start, end in want)


def test_columns_for_whole_documents(spark, odd):
    texts = dict(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect())
    rows = personal_data.personal_data_spans(spark, odd).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = base_spans(texts[row["doc_id"]])
        listed = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(","))
        for kind in PLAIN:
            assert row[f"n_{kind}"] == sum(found == kind for found, *_ in spans)


def test_masks_equal_plain_replacement(spark, odd_texts):
    rows = [(text, "x") for text in [*odd_texts, None, "", " ".join(f"u{i}@x.com" for i in range(20_000))]]
    docs = spark.createDataFrame(rows, "text string, spans string")
    classifier = personal_data.train_span_classifier(docs.select(personal_data.proposals(F.col("text")).alias("spans")))
    found = docs.select("text", personal_data.accepted(personal_data.proposals(F.col("text")), classifier)).collect()
    want = []
    for text, spans in found:
        at, out = 0, []
        for span in spans:
            if span["start"] >= at:
                out += [text[at:span["start"]], f"<{span['kind']}>"]
            at = max(at, span["end"])
        want.append(text and "".join(out) + text[at:])
    got = personal_data.mask_personal_data(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, want)) == sorted(str(row["text"]) for row in got.collect())


def test_reliability_is_estimated_from_votes_alone():
    """Three labelers are right nine times in ten, the fourth votes by chance."""
    rng, votes, truth = random.Random(1), {}, {}
    for _ in range(20_000):
        real = rng.random() < 0.4
        pattern = (*(int(real == (rng.random() < 0.9)) for _ in range(3)), rng.randint(0, 1))
        votes[pattern] = votes.get(pattern, 0) + 1
        truth[pattern] = truth.get(pattern, 0) + real
    belief = personal_data.estimate_reliability(list(votes.items()))
    for found, pattern in zip(belief, votes):
        assert abs(found - truth[pattern] / votes[pattern]) < 0.05, pattern
