"""Personal data found by weak supervision, with DataFrame functions only.

Patterns propose spans. Four labelers (shape, gazetteer, context, variety) vote
on each; expectation-maximisation estimates from the votes alone how reliable
each labeler is, and a logistic classifier is trained on the resulting
probabilities. Valid emails, IP addresses, card and phone numbers always stay;
the classifier decides on the other proposals.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table, stored

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "secret")
# Possessive, and begun only where a run of characters begins (or the last
# match ended), so that very long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "secret": r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{20,}+",
}
# What a text must hold before a pattern's matches are worked out.
HINTS = PATTERNS | {"email": "@", "phone": r"\+[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}"}
IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Words that announce personal data or a credential.
GAZETTEER = ("account", "address", "call", "card", "contact", "email", "fax", "host", "ip", "key", "login", "mail",
             "mobile", "password", "phone", "secret", "tel", "telephone", "token", "user")
VOTES = ("shape", "gazetteer", "context", "variety")
CONTEXT = 24
BLOCK = 256
SPAN = "struct<start:int,rank:int,end:int,kind:string,base:boolean,votes:array<int>>"


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int") * (i % 2 + 1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def votes(kind: str, match: Column, before: Column, after: Column) -> Column:
    """1 for each labeler that takes the match for personal data."""
    shape = match.rlike("^(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$") if kind == "secret" else F.lit(True)
    context = before.rlike(r"""(?:^|[\s"'=:(<])$""") & after.rlike(r"""^(?:$|[\s"',;.!?)>])""")
    variety = F.size(F.array_distinct(F.split(match, ""))) >= 6
    gazetteer = before.rlike(rf"(?i)\b(?:{'|'.join(GAZETTEER)})\b[^\w]*$")
    return F.array(*(vote.cast("int") for vote in (shape, gazetteer, context, variety)))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` names it, also in inner functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column],
            emit: Callable[[Column, Column], Column], emitted: str) -> Column:
    """``emit(state, item)`` for each item, the state before the first being ``start`` and then ``step(state, item)``.

    ``emitted`` is the type of what ``emit`` gives. Items are taken in blocks,
    since appending to an array copies it: the states between blocks are found
    first, and only a block's own results are gathered one by one.
    """
    def blocks(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                           lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))

    def states(blocks: Column) -> Column:
        return F.aggregate(blocks, F.array(start), lambda found, block: F.concat(
            found, F.array(F.aggregate(block, F.element_at(found, -1), step))))

    def results(block: Column, state: Column) -> Column:
        first = F.struct(state.alias("state"), F.array().cast(f"array<{emitted}>").alias("found"))
        return F.aggregate(block, first, lambda now, item: F.struct(
            step(now["state"], item).alias("state"),
            F.concat(now["found"], F.array(emit(now["state"], item).cast(emitted))).alias("found")),
            lambda now: now["found"])

    def joined(items: Column) -> Column:
        return bound(blocks(items), lambda parts: F.flatten(F.zip_with(
            parts, F.slice(states(parts), F.lit(1), F.size(parts)), results)))

    return bound(items, lambda items: F.when(F.size(items) > 0, joined(items)).otherwise(
        F.array().cast(f"array<{emitted}>")))


def spans_of(kind: str, text: Column) -> Column:
    """The valid matches of one kind, left to right, in code points."""
    def length(pair: Column) -> Column:
        return F.length(pair["before"]) + F.length(pair["match"])

    def span(at: Column, pair: Column) -> Column:
        start = at + F.length(pair["before"])
        found = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (at + length(pair)).alias("end"),
                         F.lit(kind).alias("kind"), F.lit(kind in BASE_KINDS).alias("base"),
                         votes(kind, pair["match"], F.substring(pair["before"], -CONTEXT, CONTEXT),
                               pair["after"]).alias("votes")).cast(SPAN)
        return F.when(valid(kind, pair["match"]), found)

    def pairs(gaps: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
        after = F.transform(F.slice(gaps, F.lit(2), F.size(gaps)), lambda gap: F.substring(gap, 1, 1))
        zipped = F.arrays_zip(matches.alias("match"), gaps.alias("before"), after.alias("after"))
        return F.slice(zipped, F.lit(1), F.size(gaps) - 1)

    found = running(bound(F.split(text, PATTERNS[kind], -1), pairs), F.lit(0),
                    lambda at, pair: at + length(pair), span, SPAN)
    return F.when(text.rlike(HINTS[kind]), F.filter(found, lambda x: x.isNotNull())).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def without_overlaps(spans: Column) -> Column:
    """The sorted spans less those of further kinds that overlap one of a base kind."""
    flagged = f"struct<span:{SPAN},free:boolean>"
    ahead = running(spans, F.lit(0), lambda end, x: F.when(x["base"], F.greatest(end, x["end"])).otherwise(end),
                    lambda end, x: F.struct(x.alias("span"), (x["base"] | (x["start"] >= end)).alias("free")), flagged)
    behind = running(F.reverse(ahead), F.lit(2 ** 31 - 1),
                     lambda start, x: F.when(x["span"]["base"], x["span"]["start"]).otherwise(start),
                     lambda start, x: F.when(x["free"] & (x["span"]["base"] | (x["span"]["end"] <= start)), x["span"]),
                     SPAN)
    return F.reverse(F.filter(behind, lambda x: x.isNotNull()))


def proposals(text: Column) -> Column:
    """All proposed spans of a text by start and kind; NULL and empty texts have none.

    A proposal that overlaps one of the four base kinds is left out.
    """
    text = F.coalesce(text, F.lit(""))
    return bound(F.array_sort(F.concat(*(spans_of(kind, text) for kind in KINDS))), lambda spans: F.when(
        F.exists(spans, lambda x: ~x["base"]), without_overlaps(spans)).otherwise(spans))


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """The probability that each vote pattern is personal data, by expectation-maximisation.

    ``patterns`` holds each pattern with its count. The first guess is the share
    of positive votes; counts are smoothed, so no labeler is taken for perfect.
    """
    belief = [sum(votes) / len(votes) for votes, _ in patterns]
    for _ in range(rounds):
        odds = [0.0] * len(patterns)
        mass = [1 + sum(n * (b if side else 1 - b) for (_, n), b in zip(patterns, belief)) for side in (0, 1)]
        for k in range(len(VOTES)):
            yes = [(0.5 + sum(n * v[k] * (b if side else 1 - b) for (v, n), b in zip(patterns, belief))) / mass[side]
                   for side in (0, 1)]
            # A labeler is never worse than chance.
            yes[1] = max(yes[1], yes[0])
            for i, (votes, _) in enumerate(patterns):
                odds[i] += math.log(yes[1] / yes[0]) if votes[k] else math.log(
                    max(1e-6, 1 - yes[1]) / max(1e-6, 1 - yes[0]))
        prior = math.log(mass[1] / mass[0])
        belief = [sigmoid(prior + x) for x in odds]
    return belief


def train_span_classifier(spans: DataFrame, spans_col: str = "spans", steps: int = 500) -> dict[str, list[float]]:
    """For each kind, the weights of the votes and an intercept.

    Trained on the counts of all vote patterns, of which there are few however
    many spans there are. Without any span, the classifier goes by the votes.
    """
    votes = spans.select(F.explode(spans_col).alias("span")).select("span.kind", "span.votes")
    rows = [(row["kind"], tuple(row["votes"]), row["count"]) for row in votes.groupBy("kind", "votes").count().collect()]
    labels = estimate_reliability([(votes, n) for _, votes, n in rows])
    weights = [1.0] * len(VOTES)
    offsets = dict.fromkeys(KINDS, -len(VOTES) / 2)
    total = sum(n for *_, n in rows)
    for _ in range(steps):
        slopes, shifts = [1e-3 * w for w in weights], dict.fromkeys(KINDS, 0.0)
        for (kind, votes, n), label in zip(rows, labels):
            error = (sigmoid(offsets[kind] + sum(w * v for w, v in zip(weights, votes))) - label) * n / total
            shifts[kind] += error
            slopes = [slope + error * vote for slope, vote in zip(slopes, votes)]
        weights = [w - slope for w, slope in zip(weights, slopes)]
        offsets = {kind: offset - shifts[kind] for kind, offset in offsets.items()}
    return {kind: [*weights, offsets[kind]] for kind in KINDS}


def accepted(spans: Column, classifier: dict[str, list[float]]) -> Column:
    """The spans of the base kinds, and the others that the classifier takes for personal data."""
    def keep(span: Column) -> Column:
        score = F.lit(False)
        for kind in KINDS[len(BASE_KINDS):]:
            *weights, offset = classifier[kind]
            margin = reduce(lambda total, k: total + F.get(span["votes"], F.lit(k)) * weights[k],
                            range(len(weights)), F.lit(offset))
            score = F.when(span["kind"] == kind, margin >= 0).otherwise(score)
        return span["base"] | score

    return F.filter(spans, keep)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of the sorted spans replaced by its kind in angle brackets.

    Where spans overlap, the first one is replaced and the rest of the others goes.
    """
    def cut(chars: Column, start: Column, end: Column) -> Column:
        # Four bytes a character, so that a piece is found without reading what stands before it.
        return F.decode(F.substring(chars, start * 4 + 1, F.greatest((end - start) * 4, F.lit(0))), "UTF-32")

    def replaced(chars: Column) -> Column:
        pieces = running(spans, F.lit(0), lambda at, x: F.greatest(at, x["end"]), lambda at, x: F.when(
            x["start"] >= at, F.concat(cut(chars, at, x["start"]), F.lit("<"), x["kind"], F.lit(">"))).otherwise(""), "string")
        last = F.array_max(F.transform(spans, lambda x: x["end"]))
        return F.concat(F.array_join(pieces, ""), cut(chars, last, F.length(text)))

    return F.when(F.size(spans) > 0, bound(F.encode(text, "UTF-32"), replaced)).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, as ``masked`` does; NULL texts stay NULL.

    The proposed spans are stored with the documents, since the classifier is trained on all of them first.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), proposals(F.col(text_col)).alias("spans")),
                  "personal-data")
    classifier = train_span_classifier(rows)
    text = bound(accepted(F.col("spans"), classifier), lambda spans: masked(F.col("doc")[text_col], spans))
    return rows.select(*((text if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each base kind, a digest of their spans, and all spans found."""
    docs = read_table(spark, folder, "documents")
    rows = stored(docs.select("doc_id", proposals(F.col("text")).alias("spans")), "personal-data")
    spans = F.col("spans")
    kinds = F.transform(spans, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return rows.select("doc_id", *counts, F.sha2(listed(F.filter(spans, lambda x: x["base"])), 256).alias("base_sha256"),
                       listed(accepted(spans, train_span_classifier(rows))).alias("spans"))
