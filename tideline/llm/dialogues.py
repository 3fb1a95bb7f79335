"""Repair of conversations whose turns are missing, repeated, blank, cut off or out of turn.

A repaired conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn. The cheapest edits lead there, found by
dynamic programming over (turn, what the conversation so far ends in). Of
several cheapest ones the least by its letters is taken ("D"elete, "I"nsert,
"K"eep, "R"erole). To compare whole paths at once, every node of the optimal
arcs is ranked by the next 1, 2, 4, ... edits: two ranks of one length give the
rank of twice that length, and pointers to the node after it double likewise.

Conversations can have any length. Turns are put in order by a range shuffle
and cut into slabs. A slab is solved for each way to enter and leave it; the
costs and ranks of those few ways are all that is needed to join slabs up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.llm.common import stored

#: A slab ends at this many turns or characters, whichever comes first.
SLAB_TURNS, SLAB_CHARS = 1024, 1 << 18
EDIT_COSTS = {"D": 2, "K": 0, "R": 1}
INSERT_COST, TRUNCATED_COST = 5, 5
WHITE = " \t\n\x0b\f\r"

#: What a conversation ends in so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Inserts that complete a conversation ending in each state.
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: What can happen at a turn, up to two inserts before it included, by letters. None begins with another.
EDITS = sorted("I" * inserts + edit for inserts in range(3) for edit in EDIT_COSTS)
#: More than any path costs.
NEVER = 1 << 40

FINE, TRUNCATED, BLANK, DUPLICATE = ".tbd"


def next_role(state: int) -> tuple[str, int]:
    """The role that an inserted or reroled turn gets, and the state after it."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


@lru_cache(None)
def _edits_at(initial: str, fault: str) -> tuple[np.ndarray, np.ndarray]:
    """Cost of and state after every edit, by state before, for one kind of turn."""
    costs, after = np.full((len(STATES), len(EDITS)), NEVER), np.zeros((len(STATES), len(EDITS)), np.int64)
    for before in STATES:
        for k, (*inserts, edit) in enumerate(EDITS):
            state = before
            for _ in inserts:
                state = next_role(state)[1]
            cost = INSERT_COST * len(inserts) + EDIT_COSTS[edit]
            if edit != "D":
                state = next_role(state)[1] if edit == "R" else FOLLOWS.get(initial, {}).get(state)
                if state is None or fault in (BLANK, DUPLICATE):
                    continue
                cost += TRUNCATED_COST * (fault == TRUNCATED)
            costs[before, k], after[before, k] = cost, state
    return costs, after


class SlabPaths:
    """The least of the cheapest edits of a slab, from every state before to every state after it."""

    def __init__(self, initials: str, faults: str):
        n, ways = len(faults), len(STATES) ** 2
        #: Cost and first edit, by node (turn, state before the turn, state after the slab).
        costs = np.where(np.eye(len(STATES), dtype=bool), 0, NEVER)
        self.edits = np.zeros((n, *costs.shape), np.int64)
        pointers = np.zeros((n + 1, *costs.shape), np.int64)
        pointers[n] = n * ways + np.arange(ways).reshape(costs.shape)
        for i in reversed(range(n)):
            cost, after = _edits_at(initials[i], faults[i])
            all_costs = np.minimum(cost[:, :, None] + costs[after], NEVER)
            self.edits[i] = first = all_costs.argmin(1)  # edits are in order, so the least of the cheapest
            costs = all_costs.min(1)
            pointers[i] = (i + 1) * ways + np.take_along_axis(after, first, 1) * len(STATES) + np.arange(len(STATES))
        self.costs = costs
        ranks = np.append(self.edits.ravel() + 1, np.zeros(ways, np.int64))
        #: Node after 1, 2, 4, ... edits.
        self.pointers, length = [pointers.ravel()], 1
        while length < n:
            pointer = self.pointers[-1]
            ranks = np.unique(ranks * (ranks.max() + 1) + ranks[pointer], return_inverse=True)[1]
            self.pointers.append(pointer[pointer])
            length *= 2
        self.ranks = ranks[:ways].reshape(costs.shape)

    def between(self, before: int, after: int) -> list[str]:
        """The edits at each turn on the path between two states."""
        path = np.array([before * len(STATES) + after])
        for pointer in self.pointers:
            path = np.append(path, pointer[path])
        return [EDITS[k] for k in self.edits.ravel()[path[: len(self.edits)]]]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    """Rows in batches of ``size``."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _mapped(df: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """The rows that ``each`` makes of the rows of every partition, in order."""
    schema = StructType.fromDDL(columns)
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _batches(each(_records(batches)), arrow), schema)


def _slabs(turns: DataFrame, id_type: str, slab_turns: int) -> DataFrame:
    """Slabs of (conversation, turn, role, text), in order of ``place``."""
    order = ["conversation", "turn", "role", "text", "row"]
    last = F.right(F.rtrim(F.translate("text", WHITE, " " * len(WHITE))), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(*".!?"), FINE).otherwise(TRUNCATED)
    ordered = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).select("conversation", "turn", "role", "text", fault.alias("fault"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        place = TaskContext.get().partitionId() << 32
        for conversation, group in groupby(rows, key=itemgetter(0)):
            slab, chars = [], 0
            for _, turn, role, text, fault in group:
                slab.append((turn, role, text, fault, blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()))
                chars += len(text)
                if len(slab) == slab_turns or chars >= SLAB_CHARS:
                    yield packed(conversation, place, slab)
                    place, slab, chars = place + 1, [], 0
            if slab:
                yield packed(conversation, place, slab)
                place += 1

    def packed(conversation, place: int, slab: list[tuple]) -> tuple:
        turns, roles, texts, faults, digests = zip(*slab)
        return conversation, place, turns, roles, texts, "".join(role[:1] or " " for role in roles), "".join(faults), digests

    columns = f"conversation {id_type}, place bigint, turns array<bigint>, roles array<string>, texts array<string>, initials string, faults string, digests array<binary>"
    return stored(_mapped(ordered, cut, columns), "dialogue-slabs")


def _solved(slabs: DataFrame, id_type: str) -> DataFrame:
    """Per slab: its faults with repeated turns marked, and the cost and rank of every way through."""
    told = slabs.select("conversation", "place", F.explode(F.array_distinct("digests")).alias("digest"))
    known = told.groupBy("conversation", "digest").agg(F.min("place").alias("place"), F.count("*").alias("n")).filter("n > 1")
    again = told.alias("t").join(known.alias("k"), F.expr("t.conversation <=> k.conversation and t.digest = k.digest and t.place > k.place"))
    again = again.groupBy("t.place").agg(F.collect_list("t.digest").alias("again"))

    def solve(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, place, initials, faults, digests, again in rows:
            seen, marked = set(again or ()), []
            for fault, digest in zip(faults, digests):
                marked.append(DUPLICATE if fault != BLANK and digest in seen else fault)
                seen.add(digest)
            paths = SlabPaths(initials, "".join(marked))
            yield conversation, place, "".join(marked), paths.costs.ravel().tolist(), paths.ranks.ravel().tolist()

    facts = slabs.select("conversation", "place", "initials", "faults", "digests").join(again, "place", "left").select("conversation", "place", "initials", "faults", "digests", "again")
    return stored(_mapped(facts, solve, f"conversation {id_type}, place bigint, marked string, costs array<bigint>, ranks array<bigint>"), "dialogue-costs")


def best_ways(slabs: list[tuple[list[int], list[int]]]) -> tuple[int, list[tuple[int, int]]]:
    """Cost of a whole conversation and the states (before, after) each of its slabs, from their (costs, ranks)."""
    to_go = [[INSERT_COST * len(CLOSING[state]) for state in STATES]]
    for costs, _ in reversed(slabs):
        to_go.append([min(costs[before * len(STATES) + after] + to_go[-1][after] for after in STATES) for before in STATES])
    state, ways = NOTHING, []
    for costs, ranks in slabs:
        to_go.pop()
        way = min((costs[k] + to_go[-1][k % len(STATES)], ranks[k], k) for k in range(state * len(STATES), (state + 1) * len(STATES)))[2]
        ways.append(divmod(way, len(STATES)))
        state = ways[-1][1]
    return sum(costs[a * len(STATES) + b] for (costs, _), (a, b) in zip(slabs, ways)) + INSERT_COST * len(CLOSING[state]), ways


def _repaired_turns(state: int, edits: Iterator[str], roles: list[str], texts: list[str]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that edits leave, from ``state`` on."""
    for (*inserts, edit), role, text in zip(edits, roles, texts):
        for insert in inserts:
            new, state = next_role(state)
            yield insert, new, ""
        if edit == "K":
            state = FOLLOWS[role[:1]][state]
            yield edit, role, text
        elif edit == "R":
            role, state = next_role(state)
            yield edit, role, text


def _closing_turns(state: int) -> Iterator[tuple[str, str, str]]:
    for insert in CLOSING[state]:
        role, state = next_role(state)
        yield insert, role, ""


def _repaired(turns: DataFrame, ids: DataFrame | None, id_col: str, slab_turns: int, each: Callable, columns: str) -> DataFrame:
    """What ``each(id, slabs)`` makes of every conversation's slabs, a stream of (slab's turns, initials, marked faults, edits, repaired turns, total cost)."""
    id_type = turns.schema[id_col].dataType.simpleString()
    told = turns.select(F.col(id_col).alias("conversation"), F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    slabs = _slabs(told, id_type, slab_turns)
    solved = _solved(slabs, id_type)

    def choose(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(rows, key=itemgetter(0)):
            parts = list(group)
            cost, ways = best_ways([(costs, ranks) for _, _, _, costs, ranks in parts])
            for (_, place, marked, _, _), (before, after) in zip(parts, ways):
                yield conversation, place, 0, marked, before, after, place == parts[-1][1], cost

    by_conversation = solved.repartition("conversation").sortWithinPartitions("conversation", "place")
    chosen = _mapped(by_conversation, choose, f"conversation {id_type}, place bigint, part int, marked string, before int, after int, final boolean, cost bigint")
    parts = chosen.unionByName(slabs.select("conversation", "place", F.lit(1).alias("part"), "turns", "roles", "texts", "initials"), allowMissingColumns=True)
    if ids is not None:
        parts = parts.unionByName(ids.select(F.col(id_col).alias("conversation"), F.lit(-1).cast("bigint").alias("place")).distinct(), allowMissingColumns=True)

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(rows, key=itemgetter(0)):
            yield from each(conversation, slabs_of(group))

    def slabs_of(group: Iterator[tuple]) -> Iterator[tuple]:
        for _, place, part, marked, before, after, final, cost, *slab in group:
            if part == 0:
                way = marked, before, after, final, cost
            elif part == 1:
                marked, before, after, final, cost = way
                turns, roles, texts, initials = slab
                edits = SlabPaths(initials, marked).between(before, after)
                left = list(_repaired_turns(before, edits, roles, texts))
                if final:
                    edits.append(CLOSING[after])
                    left += _closing_turns(after)
                yield turns, initials, marked, edits, left, cost

    # One task reads a conversation from begin to end, a slab at a time.
    whole = parts.repartition("conversation").sortWithinPartitions("conversation", "place", "part")
    return _mapped(whole, repair, f"`{id_col}` {id_type}, {columns}")


def repaired_turns(turns: DataFrame, *, slab_turns: int = SLAB_TURNS, id_col: str = "conv_id") -> DataFrame:
    """The turns of every repaired conversation: id, ``position`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).

    ``turns`` has the id, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by number, null numbers first, ties by role and
    text. A null role or text counts as one space. Rows with a null id are one
    conversation. Conversations of which nothing is left have no row.
    """

    def each(conversation, slabs: Iterator[tuple]) -> Iterator[tuple]:
        position = 0
        for *_, left, _ in slabs:
            for edit, role, text in left:
                yield conversation, position, role, text, edit
                position += 1

    return _repaired(turns, None, id_col, slab_turns, each, "position bigint, role string, text string, edit string")


def dialogue_reports(turns: DataFrame, *, ids: DataFrame | None = None, slab_turns: int = SLAB_TURNS, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: what was wrong with it, what its repair costs, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, ``illegal`` neighbours whose roles
    do not follow each other. ``audit`` has the letters of all edits and
    ``repaired_sha256`` the digest of the ``role:text`` lines that are left.
    Conversations of ``ids`` without any turn get zeros, no edits and the
    digest of nothing. Turns are read as in :func:`repaired_turns`.
    """

    def each(conversation, slabs: Iterator[tuple]) -> Iterator[tuple]:
        first = last = None
        numbers = illegal = total = lines = 0
        faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        audit, digest, before = [], sha256(), ""
        for turns, initials, marked, edits, left, total in slabs:
            for turn in turns:
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            illegal += sum(a + b not in ("su", "ua", "au") for a, b in zip(before + initials, initials if before else initials[1:]))
            before = initials[-1]
            for fault in faults:
                faults[fault] += marked.count(fault)
            audit += edits
            for _, role, text in left:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        gaps = 0 if first is None else last - first + 1 - numbers
        yield conversation, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

    return _repaired(turns, ids, id_col, slab_turns, each, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")
