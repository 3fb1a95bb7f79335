"""Repair of conversations. All turns here are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm.dialogues import SlabPaths, best_ways, dialogue_reports, repaired_turns

COLUMNS = "conv_id long, turn long, role string, text string"


def by_search(rows):
    """Repair of (role, text) rows by growing every prefix of edits, cheapest and least first."""
    faults, seen = [], set()
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    level = {"": (0, "", ())}  # roles so far -> (cost, edits, turns)
    best = lambda found, roles, new: found.__setitem__(roles, min(found[roles], new)) if roles in found else found.__setitem__(roles, new)
    shape = re.compile("(s?(ua)*u?)?")

    def with_inserts(found):
        for _ in range(2):
            for roles, (cost, edits, turns) in list(found.items()):
                for role in ("user", "assistant"):
                    if shape.fullmatch(roles + role[0]) and len(roles) < 2 * len(rows) + 2:
                        best(found, roles + role[0], (cost + 5, edits + "I", (*turns, (role, ""))))
        return found

    for (role, text), fault in zip(rows, faults):
        after = {}
        for roles, (cost, edits, turns) in with_inserts(level).items():
            best(after, roles, (cost + 2, edits + "D", turns))
            if fault not in ("blank", "duplicate"):
                for letter, new, price in [("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)]:
                    if new and shape.fullmatch(roles + new[0]):
                        best(after, roles + new[0], (cost + price + 5 * (fault == "truncated"), edits + letter, (*turns, (new, text))))
        level = after
    cost, edits, turns = min(found for roles, found in with_inserts(level).items() if re.fullmatch("(s?(ua)+)?", roles))
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, edits, turns


def report(conv_id, turns):
    rows = [(role, text) for _, role, text in turns]
    counts, cost, edits, left = by_search(rows)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return conv_id, gaps, *counts, illegal, cost, edits, sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def made_up(rnd, n):
    """Turns in order, with every kind of fault."""
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "A. ", "One. Two", "é. "]
    numbers = sorted([rnd.choice([None, *range(2 * n)]) for _ in range(n)], key=lambda x: -1 if x is None else x)
    rows = [(turn, rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rnd.choice(texts) + rnd.choice(["", f"{rnd.randrange(99)}."])) for turn in numbers]
    return sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1].encode(), r[2].encode()))


@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from(".tbd")), min_size=1, max_size=12), st.integers(1, 5))
@settings(max_examples=200, deadline=None)
def test_slabs_join_up_to_the_whole(kinds, size):
    initials, faults = map("".join, zip(*kinds))
    cuts = [(initials[i : i + size], faults[i : i + size]) for i in range(0, len(kinds), size)]

    def solve(parts):
        paths = [SlabPaths(*part) for part in parts]
        cost, ways = best_ways([(p.costs.ravel().tolist(), p.ranks.ravel().tolist()) for p in paths])
        return cost, [edit for p, way in zip(paths, ways) for edit in p.between(*way)], ways[-1][1]

    assert solve(cuts) == solve([(initials, faults)])


@pytest.mark.parametrize("slab_turns", [3, 1024])
def test_reports_equal_a_search(spark, slab_turns):
    rnd = random.Random(3)
    talks = {i: made_up(rnd, rnd.randrange(1, 12)) for i in range(120)} | {None: made_up(rnd, 5)}
    rows = [(i, *turn) for i, turns in talks.items() for turn in turns]
    rnd.shuffle(rows)
    found = dialogue_reports(spark.createDataFrame(rows, COLUMNS), slab_turns=slab_turns)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((report(i, turns) for i, turns in talks.items()), key=repr)


def test_turns_that_are_left(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "user", "Hello."), (2, 0, "user", ""), (3, 0, "user", "A?"), (3, 0, "user", "A?"), (3, 1, None, "B."), (4, None, "assistant", None)]
    turns = spark.createDataFrame([(*row, 9, "x") for row in rows], COLUMNS + ", position int, edit string")
    assert sorted(map(tuple, repaired_turns(turns).collect())) == [
        (1, 0, "system", "Be brief.", "K"), (1, 1, "user", "Hi.", "K"), (1, 2, "assistant", "Hello.", "R"),
        (3, 0, "user", "A?", "K"), (3, 1, "assistant", "B.", "R"),
    ]


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 5, "user", "Hi.")], COLUMNS)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    nothing = (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert sorted(map(tuple, dialogue_reports(turns, ids=ids).collect()), key=repr) == sorted([(1, 0, 0, 0, 0, 0, 2, "D", sha256().hexdigest()), (2, *nothing), (None, *nothing)], key=repr)
    assert dialogue_reports(turns.limit(0)).collect() == [] == repaired_turns(turns.limit(0)).collect()


def test_a_very_long_conversation(spark):
    """Made-up turns, half of them one repeated text, in several slabs."""
    n = 5000
    turns = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id % 4 < 2, 'Same.', concat('No ', id, '.')) as text")
    (row,) = dialogue_reports(turns).collect()
    assert (row.gaps, row.duplicate, row.illegal, row.cost) == (0, n // 2 - 2, 0, 2 * (n // 2 - 2))
    assert row.audit == "KKKK" + "DDKK" * (n // 4 - 1)
