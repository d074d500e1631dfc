"""Conversation trees and repairs against plain versions, on made-up conversations with odd rows."""

import hashlib
import random
from collections import defaultdict
from functools import cache
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starloom.llm import conversation_repair, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string, kind string"
EMPTY = hashlib.sha256(b"").hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: shared beginnings, copies, NULLs, repeated rows, blank and unfinished texts."""
    rng = random.Random(5)
    lines = ["Go on.", "why?", "A b  c", "", " \n", "Stop!", "é ß 🙂", "x" * 3000]
    roles = ["user", "assistant", "system", "tool", None, "", "user", "assistant"]
    made = []
    for conv_id in range(60):
        start = made[-1][1][:rng.randint(0, 4)] if made and rng.random() < 0.7 else []
        turns = [*start, *((rng.choice(roles), rng.choice([*lines, None])) for _ in range(rng.randint(0, 5)))]
        made.append((conv_id, turns))
    found = [(conv_id, turn if rng.random() < 0.95 else None, *row) for conv_id, turns in made
             for turn, row in enumerate(turns)]
    found += [(77, i, "user" if i % 2 == 0 else "assistant", f"{i} is a turn{'' if i % 7 == 0 else '.'}")
              for i in range(900)]
    return [*found, *found[:5], (None, 1, "user", "nobody")]


def conversations(rows):
    ordered = sorted(((conv_id, turn is not None, turn or 0, role or "", text or "")
                      for conv_id, turn, role, text in rows if conv_id is not None))
    return {conv_id: [(turn if known else None, role, text) for _, known, turn, role, text in turns]
            for conv_id, turns in groupby(ordered, lambda row: row[0])}


def plain_trie(sequences):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, sequence in sorted(sequences.items()):
        ends[tuple(sequence)].append(conv_id)
        for depth in range(len(sequence) + 1):
            members[tuple(sequence[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(node[-1][1].encode().split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, ids in members.items())


@pytest.mark.parametrize("block", [4096, 3])
def test_trie_equals_a_plain_one(spark, rows, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    turns = spark.createDataFrame([(*row, "clash", "clash") for row in rows], TURNS).repartition(5)
    ids = spark.createDataFrame([(conv_id,) for conv_id in [*{row[0] for row in rows}, 1000, 1001]], "conv_id long")
    sequences = {conv_id: [turn[1:] for turn in found] for conv_id, found in conversations(rows).items()}
    found = conversation_trie.prefix_trie(turns, ids).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, found.collect())) == plain_trie({1000: [], 1001: [], **sequences})
    assert conversation_trie.prefix_trie(turns).where("depth = 0").first()["n_convs"] == len(sequences)


def test_no_conversations_have_no_nodes_and_nothing_to_repair(spark):
    turns = spark.createDataFrame([], TURNS)
    assert conversation_trie.prefix_trie(turns).count() == 0
    assert conversation_repair.repaired_turns(turns).count() == 0
    assert conversation_repair.repair_report(turns).count() == 0


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        words = text.encode().split()
        found.append("blank" if not words else "duplicate" if (role, text) in seen else
                     None if words[-1][-1:] in (b".", b"!", b"?") else "truncated")
        seen.add((role, text))
    return found


def plain_repair(turns, faults):
    """The cheapest edits and the repaired turns, by trying all of them from the end."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @cache
    def best(i, state, inserts=2):
        found = []
        if i == len(turns):
            if state in ("", "a"):
                found.append((0, "", ()))
        else:
            _, role, text = turns[i]
            cost, audit, rest = best(i + 1, state)
            found.append((cost + 2, "D" + audit, rest))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] else 0
                for letter, name, price in [("K", role, 0), *(("R", name, 1) for name in names.values())]:
                    if name and name[0] in follow[state]:
                        cost, audit, rest = best(i + 1, name[0])
                        found.append((cost + price + extra, letter + audit, ((name, text), *rest)))
        if inserts:
            for name in names.values():
                if name[0] in follow[state]:
                    cost, audit, rest = best(i, name[0], inserts - 1)
                    found.append((cost + 5, "I" + audit, ((name, ""), *rest)))
        return min(found, default=(10 ** 9, "", ()))

    for i in range(len(turns), 0, -50):  # keeps the recursion shallow
        for state in follow:
            best(i, state)
    return best(0, "")


def plain_report(turns):
    faults = faults_of(turns)
    cost, audit, repaired = plain_repair(tuple(turns), tuple(faults))
    numbers = {turn for turn, *_ in turns if turn is not None}
    pairs = [one[1][:1] + other[1][:1] for one, other in zip(turns, turns[1:])]
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, conversation_repair.FAULTS),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest(spark, rows):
    want = {conv_id: plain_report(turns) for conv_id, turns in conversations(rows).items()}
    turns = spark.createDataFrame([(*row, "clash", "clash") for row in rows], TURNS).repartition(5)
    found = {row["conv_id"]: tuple(row)[1:] for row in conversation_repair.repair_report(turns).collect()}
    assert found == want
    kept = conversation_repair.repaired_turns(turns).where("edit <> 'D'").groupBy("conv_id").agg(
        F.sha2(F.concat_ws("\n", F.collect_list(F.concat_ws(":", "repaired_role", "text"))), 256))
    assert dict(map(tuple, kept.collect())) == {conv_id: row[-1] for conv_id, row in want.items() if row[-1] != EMPTY}


def test_a_conversation_may_span_batches_and_leave_memory(spark, rows, monkeypatch):
    """Conversations in pieces of a few turns, all kept in files, give the same edits."""
    turns = conversation_repair.sorted_turns(spark.createDataFrame([(*row, "", "") for row in rows], TURNS)).toPandas()

    def reports(frames):
        found = conversation_repair.summaries(conversation_repair.repair(frames))
        return [row for frame in found for row in frame.itertuples(index=False, name=None)]

    whole = reports(iter([turns]))
    for size, memory in ((7, 64 << 20), (7, 0), (1, 2000)):
        monkeypatch.setattr(conversation_repair, "IN_MEMORY", memory)
        assert reports(turns.iloc[i:i + size] for i in range(0, len(turns), size)) == whole
