"""Conversation repair against an exhaustive search from the end of each conversation."""

from __future__ import annotations

import functools
import hashlib
import random
import re

from keyedflow.llm import dialogues

SHAPE = "conv_id long, turn long, role string, text string, note string"


def cheapest(turns: list[tuple]) -> tuple[int, str]:
    """Least (cost, edits) over all edits of (role initial, fault) turns, up to two inserts at a place."""
    def roles(initials: str) -> str:
        return "x" if not initials else initials[-1]

    def allowed(last: str, new: str) -> bool:
        return last + new in ("xs", "xu", "su", "ua", "au")

    @functools.cache
    def best(i: int, last: str, inserts: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in "xa" else []
        if inserts < 2:
            found += [(3 + c, "I" + e) for new in "ua" if allowed(last, new)
                      for c, e in [best(i, new, inserts + 1)]]
        if i < len(turns):
            initial, fault = turns[i]
            extra = 3 if fault == dialogues.TRUNCATED else 0
            found += [(4 + c, "D" + e) for c, e in [best(i + 1, last, 0)]]
            if fault in (None, dialogues.TRUNCATED):
                if allowed(last, initial):
                    found += [(extra + c, "K" + e) for c, e in [best(i + 1, initial, 0)]]
                found += [(3 + extra + c, "R" + e) for new in "ua" if allowed(last, new)
                          for c, e in [best(i + 1, new, 0)]]
        return min(found, default=(10 ** 9, ""))
    return best(0, roles(""), 0)


def repaired(turns: list[tuple]) -> str:
    rows = [(1, i, initial, "", fault) for i, (initial, fault) in enumerate(turns)]
    return "".join(edit[1] for edit in dialogues._edits(rows))


def cost(edits: str, turns: list[tuple]) -> int:
    total, left = 0, iter(turns)
    for edit in edits:
        total += dialogues.COST[edit]
        if edit != "I" and next(left)[1] == dialogues.TRUNCATED and edit != "D":
            total += 3
    return total


def test_edits_are_the_cheapest_and_least():
    chance = random.Random(3)
    faults = [None] * 6 + [dialogues.BLANK, dialogues.DUPLICATE, dialogues.TRUNCATED]
    for _ in range(4000):
        turns = [(chance.choice("suuaat"), chance.choice(faults)) for _ in range(chance.randint(1, 14))]
        edits = repaired(turns)
        assert (cost(edits, turns), edits) == cheapest(turns), turns


def test_long_conversations_are_handed_out_as_they_come():
    chance, most = random.Random(4), 0
    repair = dialogues.Repair()
    given = handed = 0
    for i in range(20_000):
        edits = list(repair.add((1, i, "", "", None), chance.choice("uuaas"),
                                chance.choice([None, None, None, dialogues.BLANK, dialogues.TRUNCATED])))
        given, handed = given + 1, handed + sum(e.what != "I" for e in edits)
        most = max(most, given - handed)
    assert handed + sum(e.what != "I" for e in repair.finish()) == given
    assert most < 100


def expected(rows: list[tuple]) -> tuple:
    """Report of one conversation's (turn, role, text) rows, worked out turn by turn."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = (dialogues.BLANK if not shown else dialogues.DUPLICATE if (role, text) in seen
                 else None if shown[-1] in ".!?" else dialogues.TRUNCATED)
        seen.add((role, text))
        turns.append((role[:1], fault))
    total, edits = cheapest(turns)
    out, left, last = [], iter(rows), "x"
    for edit in edits:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if last == "u" else "user"
        last = role[0]
        out.append(f"{role}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[0] + b[0] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == kind for _, f in turns) for kind in (dialogues.BLANK, dialogues.DUPLICATE, dialogues.TRUNCATED)],
            sum(p not in ("su", "ua", "au") for p in pairs), total, edits,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_reports_equal_the_search_for_odd_conversations(spark):
    # made-up turns with nulls, repeated numbers and rows, and roles that don't exist
    chance = random.Random(5)
    texts = ["Yes.", "Why?", "no end", " \t\n", "", None, "Fine! ", "é.", "x" * 100_000]
    rows = [(c, chance.choice([None, *range(8)]), chance.choice(["user", "assistant", "system", "tool", "", None]),
             chance.choice(texts), "n") for c in range(150) for _ in range(chance.randint(1, 9))]
    rows += [(None, 1, "user", "Hello.", "n"), (None, 2, "assistant", "Hello.", "n")]
    rows += [(500, 1, "user", "Again.", "n")] * 3000
    listed = spark.createDataFrame([(r[0],) for r in rows] + [(900,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in dialogues.repair_reports(
        spark.createDataFrame(rows, SHAPE).repartition(4), listed).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found.pop(900) == nothing
    cases: dict = {}
    for row in rows:
        cases.setdefault(row[0], []).append(row[1:4])
    assert found.keys() == cases.keys()
    for conversation, turns in cases.items():
        if conversation != 500:
            assert found[conversation] == expected(turns), turns
    # a lone user turn repeated: an answer (3) costs less than deleting it too (4)
    assert found[500][:6] == (0, 0, 2999, 0, 2999, 4 * 2999 + 3)
    assert found[500][6] == "K" + "D" * 2999 + "I"


def test_an_empty_table_has_no_reports(spark):
    assert dialogues.repair_reports(spark.createDataFrame([], SHAPE)).count() == 0
    assert dialogues.edited_turns(spark.createDataFrame([], SHAPE)).count() == 0
