"""Every operator against a plain version on small rows, odd ones included."""

import gzip
import hashlib
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import (decontamination, nearest_vectors, personal_data, sentence_pieces,
                          shard_balance, similar_texts, token_shards, toxicity, warc)
from starloom.llm.tables import tokenizer_file
from starloom.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ß", "", "rt", "é")]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(30, 90))) for _ in range(12)]
    passage = " ".join(rng.choices(WORDS, k=25))
    near = [text.replace(" ", " new ", 1) for text in base[:6]]
    return [*base, *base[:3], *near, base[6] + " " + passage, passage + "  " + base[7], None, "", " ", "one", "a  b ",
            "▁x é̃ 🙂\n\t", "k" * 5000, "One\r\nTwo", base[0].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "src0", len(text or "")) for i, text in enumerate(texts)]
    rows += [(None, texts[1], None, None, None), (4, texts[4], "en", "src0", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def pairs(docs):
    return [(row["doc_id"], row["text"] or "") for row in docs.collect()]


def test_wavelet_matrix_answers_like_the_plain_array():
    ids = np.random.default_rng(1).integers(0, 300, 2000).astype("u2")
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.from_ids(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    for i in (0, 63, 64, 1999):
        assert matrix.access(i) == ids[i]
    for token in (int(ids[0]), int(ids[7]), 299, 5000):
        found = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(found)
        assert matrix.count(token, 100, 900) == ((found >= 100) & (found < 900)).sum()
        assert [matrix.locate(token, k) for k in range(len(found))] == found.tolist()
    with pytest.raises(IndexError):
        matrix.locate(5000, 0)


def test_token_shards_hold_the_tokenizer_s_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_buffer(tokenizer_file(token_shards.TOKENIZER))
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(docs, path, shard_tokens=100)
    rows = sorted(token_shards.read_token_shards(spark, path).collect(), key=lambda row: row["start"])
    want = [(doc_id, np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes())
            for doc_id, text in pairs(docs)]
    assert sorted(map(str, want)) == sorted(str((row["doc_id"], bytes(row["tokens"]))) for row in rows)
    assert [row["start"] for row in rows] == [sum(len(r["tokens"]) // 4 for r in rows[:i]) for i in range(len(rows))]


def test_word_table_equals_the_tokenizer_on_odd_strings():
    """Made-up strings around everything that the tokenizer treats in its own way."""
    from tokenizers import Tokenizer

    definition = tokenizer_file(token_shards.TOKENIZER)
    plain, table, rng = Tokenizer.from_buffer(definition), token_shards.word_table(definition), random.Random(0)
    parts = ["'", "'s", "'S", "'re", "'LL", "<|", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "É", "E\u0301", "ß", "İ", "Σ", "a", "B",
             "12", " ", "  ", "\n", "\x0b", "\x1c", "\0", "\xa0", "\u2003", "×", "÷", "ª", "µ", "²", "_", "-", ",", "!?", "🙂", "漢字"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        ids = np.frombuffer(table.encode(token_shards.words_of(text.encode())), "<u2").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, text


def test_shards_are_balanced_and_keep_equal_texts_together(docs):
    rows = shard_balance.balance_shards(docs, shards=3).collect()
    loads = [sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(3)]
    assert max(loads) <= 2 * min(loads)  # one text is as large as a third of all
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(
            r["shard"] == shard for r in rows)))
    shards = {}
    for row in rows:
        assert shards.setdefault((row["size"], row["text_crc32"]), row["shard"]) == row["shard"]


def test_warc_round_trip_with_revisits_and_filters(spark, docs, tmp_path):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://x.example/\n").alias("url"),
                        F.col("text").alias("html"))
    warc.register(spark)
    path = str(tmp_path / "archive")
    warc.archive_records(pages).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    rows = {row["record_id"]: row for row in read.collect()}
    texts = {str(doc_id): text.encode() for doc_id, text in pairs(docs) if doc_id is not None}
    for name, text in texts.items():
        row = rows[name]
        first = min(int(other) for other, payload in texts.items() if payload == text)
        again = len(text) >= 100 and first != int(name)
        assert row["record_type"] == ("revisit" if again else "response")
        assert row["refers_to"] == (str(first) if again else None)
        assert row["payload_bytes"] == len(text) and row["payload_digest"] == hashlib.sha256(text).hexdigest()
        assert again or bytes(row["payload"]) == text
    revisits = read.where("record_type = 'revisit'").count()
    assert revisits == sum(row["record_type"] == "revisit" for row in read.collect()) > 0


def test_ordinary_archives_are_read(spark, tmp_path):
    """A made-up archive with records as crawlers write them."""
    def block(kind, content, more=b""):
        return (b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <%s>\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
                % (kind, kind, more, len(content), content))

    http = b"Content-Type: application/http\r\n"
    parts = [block(b"warcinfo", b"software: x\r\n", b"Content-Type: application/warc-fields\r\n"),
             block(b"request", b"GET / HTTP/1.1\r\nHost: x.example\r\n\r\n", http),
             block(b"response", b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\nbody", http
                   + b"WARC-Target-URI: http://x.example/caf\xe9\r\n"),
             block(b"response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding:\r\n chunked\r\n\r\n3\r\nabc\r\n2;x\r\nde\r\n0\r\n\r\n", http),
             block(b"response", b"HTTP/1.1 204 No Content\r\nServer: x", http),
             block(b"revisit", b"HTTP/1.1 200 OK\r\n\r\n", http), block(b"metadata", b"")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "b.warc.gz").write_bytes(warc.gzip_member(parts[0]) + gzip.compress(b"".join(parts[1:])))
    (tmp_path / "c.warc.gz").write_bytes(b"")
    warc.register(spark)
    want = [("warcinfo", 13, b"software: x\r\n"), ("request", 0, b""), ("response", 4, b"body"), ("response", 5, b"abcde"),
            ("response", 0, b""), ("revisit", None, None), ("metadata", 0, b"")]
    read = spark.read.format("warc").load(str(tmp_path))
    got = [(r["record_type"], r["payload_bytes"], None if r["payload"] is None else bytes(r["payload"]))
           for r in read.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want * 2))
    assert read.where("target_uri = 'http://x.example/café'").count() == 2
    heads = spark.read.format("warc").option("payloads", "false").load(str(tmp_path)).where("record_type = 'response'")
    assert sorted(row["payload_bytes"] for row in heads.collect()) == [0, 0, 4, 4, 5, 5]


def test_unwanted_records_are_not_inflated():
    """The made-up payload of the second record is damaged, which only inflating it would show."""
    rows = [{"record_id": str(i), "record_type": "response", "target_uri": None, "payload_digest": None,
             "refers_to": None, "payload_bytes": 200_000, "payload": random.Random(i).randbytes(200_000)} for i in (1, 2, 3)]
    first, second, third = map(warc.record, rows)
    file = io.BytesIO(first + second[:-1000] + bytes(1000) + third)
    assert gzip.decompress(first).endswith(rows[0]["payload"] + b"\r\n\r\n")
    wanted = {"record_id": "3"}
    found = [row for stream in warc.archive_streams(file, wanted) for row in warc.records(stream, wanted, True)]
    assert [row[-1] for row in found] == [rows[2]["payload"]]


def test_benchmark_words_in_several_tables(spark, docs, texts):
    words = texts[3].split()
    items = [(7, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(words[5:20]))), (8, "one"), (9, None), (10, "--"), (None, "one"), (11, "zz " * 12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clashing = docs.withColumn("n_words", F.lit("mine"))
    rows = decontamination.mark_benchmark_words(clashing, benchmark, table_bytes=60).collect()
    found = {row["doc_id"]: (len(row["hit_words"]), row["hit_items"]) for row in rows}
    assert found[3] == (15, [7]) and found[0] == (0, [])
    assert found[texts.index("one")] == (1, [8])
    kept = decontamination.decontaminate(docs, benchmark, spans_only=True)
    text = next(row["text"] for row in kept.collect() if row["doc_id"] == 3)
    assert text.split() == words[:5] + words[20:]
    assert 3 not in [row["doc_id"] for row in decontamination.decontaminate(docs, benchmark).collect()]


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults in made-up texts."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = rng.choices(WORDS, k=40)
        if i % 4 == 0:
            words[rng.randrange(40)] = "grumpf" + rng.choice(WORDS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train_toxicity(labelled.drop("toxic"), labelled.where("doc_id < 400"))
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 400"), weights).collect()
    assert np.mean([(row["score"] >= 0.3) == bool(row["toxic"]) for row in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= row["score"] <= 1 for row in toxicity.score_toxicity(odd, weights).collect())


def test_copies_of_a_text_take_one_place_in_the_toxicity_sample(spark):
    """Made-up insults in made-up texts."""
    rng = random.Random(6)
    rows = [(" ".join(rng.choices(WORDS, k=20)) + " grumpf" * (i % 2), i % 2) for i in range(200)]
    texts = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    _, *first = texts.orderBy(F.xxhash64("text")).first()
    both = texts.unionByName(spark.createDataFrame([(i, *first) for i in range(200, 500)], texts.schema))
    weights = toxicity.train_toxicity(both, both, sample_rows=200)
    assert (weights == toxicity.train_toxicity(texts, texts, sample_rows=200)).all() and weights[:-1].any()
    few = toxicity.labelled_sample(both, both, sample_rows=50).collect()
    assert {row["text"] for row in few} == {row["text"] for row in texts.orderBy(F.xxhash64("text")).limit(50).collect()}


def test_without_labels_nothing_is_toxic(spark, docs):
    labels = spark.createDataFrame([(1, None), (5000, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, known)).select("score").collect()
        assert len(scores) == docs.count() and all(0 <= row["score"] < 0.01 for row in scores)
    none = docs.limit(0)
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)).count() == 0


def test_pieces_equal_the_library_s(docs):
    pieces = sentence_pieces.processor(tokenizer_file(sentence_pieces.MODEL))
    encoded = sentence_pieces.encode_pieces(docs)
    assert sorted(map(str, ((row["doc_id"], row["piece_ids"]) for row in encoded.collect()))) == sorted(
        map(str, ((doc_id, pieces.encode(text)) for doc_id, text in pairs(docs))))
    decoded = sentence_pieces.decode_pieces(encoded).collect()
    assert all(row["decoded"] == (row["text"] or "").replace("▁", " ") for row in decoded)


def test_personal_data_spans_and_masks(spark):
    """Made-up addresses and numbers."""
    texts = ["a@b.com%x@y.zz", "😀 1.2.3.4.5.6.7.8 999.1.1.1 x 4242 4242 4242 4242", "+1 (017) 555-7713--", None, "",
             "+1" + " " * 9000 + "2", "9" * 20000, "a" * 50000 + "@b.cc"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        personal_data.listed(personal_data.proposals(F.col("text"))).alias("spans")).collect()
    assert [row["spans"] for row in rows] == [
        "email:0:7,email:7:14", "ip:2:9,ip:10:17,card:30:49", "phone:0:17", "", "", "", "", "email:0:50005"]
    masked = personal_data.mask_personal_data(spark.createDataFrame([("hi a@b.com!",), (None,)], "text string"))
    assert {row["text"] for row in masked.collect()} == {"hi <email>!", None}


def test_similar_groups_against_all_pairs(docs):
    rows = pairs(docs)
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        size = min(5, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min(doc_id for (doc_id, _), x in zip(rows, root) if x == r and doc_id is not None) for r in set(root)}
    got = similar_texts.similar_groups(docs).collect()
    assert sorted(str((r["doc_id"], r["n_shingles"], r["component_id"])) for r in got) == sorted(
        str((doc_id, len(found), least[r])) for (doc_id, _), found, r in zip(rows, sets, root))


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    values = np.random.default_rng(4).normal(size=(300, 16)).astype("float32")
    values[5] = values[6]
    rows = [(i, value.tolist()) for i, value in enumerate(values)]
    rows += [(300, None), (320, [0.0] * 16), (340, [float("nan")] * 16), (None, values[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors.nearest_by_codes(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    assert {row["query_id"] for row in got} == set(range(0, 300, 20))
    exact = values.astype(float)
    hits = 0
    for query in range(0, 300, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(300), -scores))[:5].tolist()
        hits += len(set(best) & {row["vec_id"] for row in got if row["query_id"] == query})
    assert hits >= 0.9 * len(got)


def test_pipeline_rejects_what_the_classifier_calls_toxic(spark, sf001, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "train_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity",
                        lambda docs, weights, score_col: docs.withColumn(score_col, F.col("doc_id") / 10))
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    kept = corpus_pipeline.reject_toxic(spark, docs, sf001).collect()
    assert {row["doc_id"] for row in kept} == {i for i in range(10) if i / 10 < toxicity.THRESHOLD}


def test_pipeline_tells_rows_with_one_id_apart(spark, texts):
    near = [text.replace(" ", " new ", 1) for text in texts[:3]]
    rows = [(1, texts[0]), (2, texts[1]), (2, near[0]), (None, texts[2]), (None, near[2]), (None, near[1]), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert len(kept) == 4 and {(1, texts[0]), (2, texts[1]), (3, None)} < set(kept)


def test_pipeline_keeps_the_columns_of_documents(spark, sf001):
    columns = spark.read.parquet(f"{sf001}/documents.parquet").columns
    result = corpus_pipeline.run(spark, sf001)
    assert set(columns) - {"text"} < set(result.columns)
    assert 100 < result.count() < 200


def test_long_similar_texts_meet_about_once(spark):
    """Sets with hundreds of common leading shingles are one pair, not one for each shingle."""
    rng = np.random.default_rng(3)
    keys = rng.integers(-2 ** 62, 2 ** 62, 400)
    rows = [(node, 1200, rng.permutation(keys)[:300].tolist(), [0] * similar_texts.PARITY_WORDS) for node in range(4)]
    sets = spark.createDataFrame(rows, "node long, n_shingles int, first_0 array<long>, parities array<long>")
    leads = sets.select(F.explode("first_0").alias("key"), F.struct("node", "n_shingles", "parities").alias("one"),
                        F.col("node").alias("root"))
    pairs = [tuple(row) for row in similar_texts.open_pairs(leads, sets).collect()]
    assert set(pairs) == {(a, b) for a in range(4) for b in range(a + 1, 4)}
    assert len(pairs) < 10
