"""Repairs of conversations against a plain search through all edits.

All turns are made up for the tests, broken ones on purpose.
"""

import functools
import hashlib
import random

import pytest

from tidemark.llm import conversations
from tidemark.llm.conversations import Repair

SCHEMA = "conv_id long, turn long, role string, text string, conv string, n int, block string, code int"


def expected(rows):
    """Report, and repaired turns, of one conversation's rows in order."""
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    following = {"": "u", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(at, last, inserted=0):
        """(cost, audit, repaired turns) from row ``at`` on, after a turn of role initial ``last``."""
        found = []
        role = {"u": "user", "a": "assistant"}[following[last]]
        if at == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            cost, audit, turns = best(at, role[0], inserted + 1)
            found.append((cost + 3, "I" + audit, (f"{role}:", *turns)))
        if at < len(rows):
            cost, audit, turns = best(at + 1, last)
            found.append((cost + 4, "D" + audit, turns))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                _, own, text = rows[at]
                if own[:1] == following[last] or (own[:1] == "s" and not last):
                    cost, audit, turns = best(at + 1, own[0])
                    found.append((cost + extra, "K" + audit, (f"{own}:{text}", *turns)))
                cost, audit, turns = best(at + 1, role[0])
                found.append((cost + extra + 3, "R" + audit, (f"{role}:{text}", *turns)))
        return min(found, default=(10**9, "", ()))

    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = "".join(role[:1] or " " for _, role, _ in rows)
    cost, audit, repaired = best(0, "")
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1)), cost, audit), list(repaired)


def random_rows(rng, size):
    turns = sorted(rng.sample(range(2 * size + 1), size))
    rows = [(turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]),
             rng.choice([f"Text {rng.randrange(size + 1)}.", f"Text {rng.randrange(size + 1)}!\n ", f"cut {turn}", "", " \n", None]))
            for turn in turns]
    return [row for row in rows for _ in range(rng.choice([1, 1, 1, 1, 2]))]


@pytest.mark.parametrize("block", [1024, 3])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    rows = {conv: random_rows(rng, rng.randrange(1, 9)) for conv in range(150)}
    rows[None] = random_rows(rng, 40)
    rows[777] = [(None, "user", "Hello?"), (0, "assistant", "Yes.")]
    table = [(conv, *row, "c", 1, "b", 2) for conv, some in rows.items() for row in some]
    rng.shuffle(table)
    repair = Repair(spark.createDataFrame(table, SCHEMA))
    reports = {row[0]: tuple(row[1:]) for row in repair.reports().collect()}
    assert reports == {conv: expected(some)[0] for conv, some in rows.items()}
    after = {}
    for row in sorted(repair.turns_after().collect(), key=lambda row: row.position):
        after.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
        assert row.position == len(after[row.conv_id]) - 1
    repaired = {conv: turns for conv, some in rows.items() if (turns := expected(some)[1])}
    assert after == repaired
    assert dict(map(tuple, repair.digests().collect())) == {
        conv: hashlib.sha256("\n".join(turns).encode()).hexdigest() for conv, turns in repaired.items()}


def test_no_conversations(spark):
    repair = Repair(spark.createDataFrame([], SCHEMA))
    assert [part.count() for part in (repair.reports(), repair.turns_after(), repair.digests())] == [0, 0, 0]
