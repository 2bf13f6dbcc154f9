"""Repair of conversations against a search over all repairs.  All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from adcohort.llm.conversation_repair import repair, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, letters, repaired turns): always goes on from the cheapest, then the least, repair so far."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, end, out = heapq.heappop(queue)
        if (i, end) in done:
            continue
        done.add((i, end))
        if i == len(turns) and end in ("", "a"):
            return cost, letters, out
        new = AFTER[end]
        heapq.heappush(queue, (cost + 2, letters + "I", i, new, (*out, (NAMES[new], ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, end, out))
            if fault in (None, "truncated"):
                cost += fault is not None
                heapq.heappush(queue, (cost + 2, letters + "R", i + 1, new, (*out, (NAMES[new], text))))
                if role and role[0] in ("su" if not end else new):
                    heapq.heappush(queue, (cost, letters + "K", i + 1, role[0], (*out, (role, text))))


def with_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        signs = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = ("blank" if not signs else "duplicate" if (role, text) in seen
                 else None if signs[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_equal_a_full_search(spark):
    draw = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hi.", "Yes!", "Why? ", "no", "", None, " \n", "a.", "b.", "c.", "d."]
    table = {i: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.choice((1, 2, 5, 9)))]
             for i in range(400)}
    table[None] = [("user", f"{i}.") for i in range(3000)]
    rows = [(i, k, role, text, "clashing") for i, turns in table.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    conversations = spark.createDataFrame([*((i,) for i in table), (999,), (999,)], "conv_id long")
    found = {r.conv_id: r for r in summarize_repairs(turns, conversations).collect()}
    assert found.keys() == {*table, 999}
    assert (found[999].cost, found[999].audit, found[999].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    for i, conversation in table.items():
        faulty = with_faults(conversation)
        cost, letters, repaired = cheapest(faulty)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        assert (found[i].cost, found[i].audit, found[i].repaired_sha256) == (cost, letters, digest)
        for fault in ("blank", "duplicate", "truncated"):
            assert found[i][fault] == sum(f == fault for _, _, f in faulty)


def test_repaired_turns_and_gaps(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind.", ""), (1, 2, "assistant", "Hello!", ""),
                                   (1, 5, "user", "Bye.", ""), (1, 5, "user", "Bye.", ""),
                                   (1, None, "user", " ", "")], SCHEMA)
    assert [(r.edit, r.role, r.text, r.turn) for r in repair(turns).orderBy("position").collect()] == [
        ("D", "user", " ", None), ("K", "system", "Be kind.", 0), ("I", "user", "", None),
        ("K", "assistant", "Hello!", 2), ("K", "user", "Bye.", 5), ("D", "user", "Bye.", 5),
        ("I", "assistant", "", None)]
    row = summarize_repairs(turns, turns).first()
    assert (row.gaps, row.blank, row.duplicate, row.illegal) == (3, 1, 1, 3)


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair(empty).count() == 0 and summarize_repairs(empty, empty).count() == 0
