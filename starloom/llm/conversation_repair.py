"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns are kept, given another role or deleted,
and empty turns are inserted. Conversations are dealt to tasks, sorted by turn
and read as a stream. For each turn only the best way to reach every state is
kept. As costs count relative to the cheapest way, few combinations occur; each
is worked out once, and a turn's back pointers are the number of its
combination. A conversation too large for memory waits in a temporary file of
the task, which nothing else reads.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import shuffle_partitions

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
INITIALS = "sua"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # the roles that may follow; a state is named by the last role
COMPLETE = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")
FAULTS = ("blank", "duplicate", "truncated")
SPACE = " \t\n\x0b\x0c\r"
IN_MEMORY = 64 << 20

EDITS = ("conv_id long, turn long, role string, fault string, edit string, cost long, repaired_role string, "
         "text string")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def with_inserts(state: str) -> Iterator[tuple[str, str]]:
    """The states that up to two inserted turns lead to, and the roles inserted."""
    yield state, ""
    one = "u" if state != "u" else "a"
    yield one, one
    two = "a" if one == "u" else "u"
    yield two, one + two


class CheapestEdits:
    """Steps between combinations of costs and orders of the four states, each worked out once.

    A combination lists (state, cost above the least, rank of its edits in
    alphabetical order). Of equally cheap edits the alphabetically least win.
    Two states' edits never start one another, so their ranks decide for good.
    """

    def __init__(self):
        self.combinations = {(("", 0, 0),): 0}
        self.known = [(("", 0, 0),)]
        self.steps: dict[tuple[int, int], int] = {}
        self.after: list[int] = []
        self.back: list[dict[str, tuple[str, str, str]]] = []

    def step(self, combination: int, kind: int) -> int:
        """The number of the step from a combination over a turn of a kind."""
        found = self.steps.get((combination, kind))
        if found is None:
            found = self.steps[combination, kind] = self.work_out(self.known[combination], *divmod(kind, 3))
        return found

    def work_out(self, ways: tuple, initial: int, fault: int) -> int:
        best: dict[str, tuple] = {}
        for state, cost, rank in ways:
            for here, inserted in with_inserts(state):
                paid = cost + COSTS[INSERT] * len(inserted)
                options = [(DELETE, "-", here, COSTS[DELETE])]
                if fault < 2:
                    extra = TRUNCATED_COST * fault
                    options += [(REROLE, role, role, COSTS[REROLE] + extra) for role in NEXT[here] if role in ROLES]
                    if initial < 3 and INITIALS[initial] in NEXT[here]:
                        options.append((KEEP, INITIALS[initial], INITIALS[initial], COSTS[KEEP] + extra))
                for edit, role, end, price in options:
                    way = (paid + price, rank, INSERT * len(inserted) + edit, state, inserted + role)
                    best[end] = min(best.get(end, way), way)
        least = min(way[0] for way in best.values())
        ranks = {end: i for i, end in enumerate(sorted(best, key=lambda end: best[end][1:3]))}
        combination = tuple(sorted((end, way[0] - least, ranks[end]) for end, way in best.items()))
        if combination not in self.combinations:
            self.combinations[combination] = len(self.known)
            self.known.append(combination)
        self.after.append(self.combinations[combination])
        self.back.append({end: (way[3], way[2], way[4]) for end, way in best.items()})
        return len(self.back) - 1

    def forward(self, kinds: list[int], combination: int = 0) -> tuple[np.ndarray, int]:
        """The steps over turns of these kinds, and the combination they end in."""
        steps = np.empty(len(kinds), np.uint16)
        for i, kind in enumerate(kinds):
            steps[i] = found = self.step(combination, kind)
            combination = self.after[found]
        return steps, combination

    def end(self, combination: int) -> tuple[str, str]:
        """The best last state, and the roles inserted after it."""
        ways = [(cost + COSTS[INSERT] * len(inserted), rank, inserted, state)
                for state, cost, rank in self.known[combination]
                for here, inserted in with_inserts(state) if here in COMPLETE]
        return min(ways)[:1:-1]

    def backward(self, steps: np.ndarray, state: str) -> tuple[list[str], list[str], str]:
        """Each turn's edits and their roles, and the state before the first turn."""
        edits, roles = [], []
        for step in steps[::-1].tolist():
            state, edit, role = self.back[step][state]
            edits.append(edit)
            roles.append(role)
        return edits[::-1], roles[::-1], state


class Spool:
    """A list of objects, kept in a temporary file once they are large."""

    def __init__(self):
        self.items, self.size, self.file = [], 0, None

    def append(self, item: object, size: int) -> None:
        self.size += size
        self.items.append(item)
        if self.file or self.size > IN_MEMORY:
            new = self.items if self.file is None else self.items[-1:]
            self.file = self.file or TemporaryFile()
            self.file.seek(0, 2)
            places = []
            for one in new:
                places.append(self.file.tell())
                pickle.dump(one, self.file)
            self.items[-len(new):] = places

    def __getitem__(self, i: int) -> object:
        if self.file is None:
            return self.items[i]
        self.file.seek(self.items[i])
        return pickle.load(self.file)

    def __len__(self) -> int:
        return len(self.items)


def edited(turns: pd.DataFrame, edits: list[str], roles: list[str]) -> pd.DataFrame:
    """A row for each edit, in order; ``edits`` has one letter for each turn, and one for each insertion beside it."""
    rows = turns.take(np.repeat(np.arange(len(turns)), [len(edit) for edit in edits])).reset_index(drop=True)
    edit, role = (pd.Series(list("".join(parts)), dtype=object) for parts in (edits, roles))
    new = edit == INSERT
    cost = edit.map(COSTS) + TRUNCATED_COST * ((rows["fault"] == "truncated") & edit.isin([KEEP, REROLE]))
    return pd.DataFrame({
        "conv_id": rows["conv_id"], "turn": rows["turn"].astype("Int64").mask(new | ~rows["numbered"]), "role": rows["role"].mask(new, None),
        "fault": rows["fault"].mask(new, None), "edit": edit, "cost": cost.astype("int64"),
        "repaired_role": rows["role"].where(edit == KEEP, role.map(ROLES)).mask(edit == DELETE, None),
        "text": rows["text"].mask(new, "")})


def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of sorted conversations, which may go on from one frame to the next."""
    table = CheapestEdits()
    conv_id, combination, turns, steps = None, 0, Spool(), Spool()

    def finish() -> Iterator[pd.DataFrame]:
        """The edits of the conversation that has been read in parts."""
        state, after = table.end(combination)
        found = Spool()
        for i in range(len(steps))[::-1]:
            edits, roles, state = table.backward(steps[i], state)
            if i == len(steps) - 1:
                edits[-1] += INSERT * len(after)
                roles[-1] += after
            found.append((edits, roles), 100 * len(edits))
        for i in range(len(turns)):
            yield edited(turns[i], *found[len(found) - 1 - i])

    for frame in frames:
        if frame.empty:
            continue
        ids, kinds = frame["conv_id"].to_numpy(), frame["kind"].tolist()
        starts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        whole: tuple[list[str], list[str]] = [], []
        first = 0
        for start, end in zip(starts, starts[1:]):
            if start or ids[0] != conv_id:
                if len(turns):
                    yield from finish()
                conv_id, combination, turns, steps = ids[start], 0, Spool(), Spool()
            found, combination = table.forward(kinds[start:end], combination)
            if len(turns) or end == len(ids):
                part = frame.iloc[start:end]
                turns.append(part, int(part["text"].str.len().sum()) + 200 * len(part))
                steps.append(found, found.nbytes)
                first = first if start else end
            else:
                state, after = table.end(combination)
                edits, roles, _ = table.backward(found, state)
                edits[-1] += INSERT * len(after)
                roles[-1] += after
                whole[0].extend(edits)
                whole[1].extend(roles)
        if whole[0]:
            yield edited(frame.iloc[first:first + len(whole[0])], *whole)
    if len(turns):
        yield from finish()


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Each task's conversations turn by turn, with the fault and the kind of every turn."""
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        F.col("turn").isNotNull().alias("numbered"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition(shuffle_partitions(turns.sparkSession), "conv_id")
    copies = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("numbered", "turn")
    shown = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(shown == "", FAULTS[0]).when(F.row_number().over(copies) > 1, FAULTS[1])
             .when(~F.right(shown, F.lit(1)).isin(*".!?"), FAULTS[2]))
    # 3 times the role's place in INITIALS, or 3 for other roles; plus 1 if truncated, 2 if to be deleted
    place = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    role = F.when((F.col("role") == "") | (place == 0), 3).otherwise(place - 1)
    kind = role * 3 + F.when(F.col("fault").isNull(), 0).when(F.col("fault") == FAULTS[2], 1).otherwise(2)
    return (rows.withColumn("fault", fault).withColumn("kind", kind)
            .sortWithinPartitions("conv_id", "numbered", "turn", "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """A row for each edit of every conversation, in the order of its turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered
    by ``turn`` (NULL first), then by role and text; a NULL role or text counts
    as empty, and rows without ``conv_id`` are left out. ``fault`` is the first
    that holds: ``blank``, ``duplicate`` of an earlier turn, or ``truncated``, if
    the text doesn't end a sentence. The first two must be deleted, and keeping
    a truncated turn costs extra. ``repaired_role`` and ``text`` of all rows but
    deletions are the repaired conversation. An empty table gives an empty
    result; other columns are ignored.
    """
    return sorted_turns(turns).mapInPandas(repair, EDITS)


def summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation, from its edits in order."""
    names = [field.split()[0] for field in REPORT.split(", ")]
    current = None

    def row() -> tuple:
        gaps = last_turn - first_turn + 1 - n_turns if n_turns else 0
        return (current, gaps, *(counts[fault] for fault in FAULTS), illegal, cost, "".join(audit), digest.hexdigest())

    for frame in frames:
        done = []
        frame = frame.astype(object).where(frame.notna(), None)
        for conv_id, turn, role, fault, edit, price, repaired_role, text in frame.itertuples(index=False, name=None):
            if conv_id != current:
                if current is not None:
                    done.append(row())
                current, counts, illegal, cost, audit = conv_id, dict.fromkeys((*FAULTS, None), 0), 0, 0, []
                digest, separator, initial = hashlib.sha256(), "", None
                first_turn = last_turn = None
                n_turns = 0
            if edit != INSERT:
                illegal += initial is not None and initial + role[:1] not in LEGAL_PAIRS
                initial = role[:1]
                if turn is not None and turn != last_turn:
                    first_turn, last_turn, n_turns = turn if first_turn is None else first_turn, turn, n_turns + 1
            if edit != DELETE:
                digest.update(f"{separator}{repaired_role}:{text}".encode())
                separator = "\n"
            counts[fault] += 1
            cost += price
            audit.append(edit)
        yield pd.DataFrame(done, columns=names)
    if current is not None:
        yield pd.DataFrame([row()], columns=names)


def repair_report(turns: DataFrame) -> DataFrame:
    """What the repair of each conversation found and did, taken from the rows of ``repaired_turns`` as they are made.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` the neighbouring roles that may not follow each other, and
    ``audit`` lists the edits' letters.
    """
    return sorted_turns(turns).mapInPandas(lambda frames: summaries(repair(frames)), REPORT)
