"""The chat turns in this file are made up for the test."""

import hashlib
import heapq
import random
import re

from lakesmith.llm.dialogues import BLANK, DUPLICATE, FINE, TRUNCATED, Search, apply_repairs, conversation_digests, find_repairs


def cheapest(faults, initials):
    """Uniform-cost search over whole edit strings: the first accepted one is cheapest and first in ASCII order."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, said = heapq.heappop(heap)
        if i == len(faults) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        key = i, said[-1:], said in ("", "s")
        if key in done:
            continue
        done.add(key)
        steps = [("I", 3, i, said + x) for x in "ua"]
        if i < len(faults):
            steps.append(("D", 4, i + 1, said))
            if faults[i] <= TRUNCATED:
                extra = 3 if faults[i] == TRUNCATED else 0
                steps.append(("K", extra, i + 1, said + (initials[i] or "?")))
                steps += [("R", 3 + extra, i + 1, said + x) for x in "ua"]
        for edit, more, j, after in steps:
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(heap, (cost + more, audit + edit, j, after))


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(2)
    for _ in range(1500):
        n = rng.randint(0, 9)
        faults = rng.choices([FINE, TRUNCATED, BLANK, DUPLICATE], [6, 1, 1, 1], k=n)
        initials = [rng.choice(["u", "a", "u", "a", "s", "t", ""]) for _ in range(n)]
        assert Search(faults, initials).run() == cheapest(faults, initials), (faults, initials)


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(4)
    faults = rng.choices([FINE, TRUNCATED, BLANK], [8, 1, 1], k=30_000)
    initials = [rng.choice("uaua" "s") for _ in faults]
    cost, audit = Search(faults, initials).run()
    assert len(audit) - audit.count("I") == len(faults)
    assert cost == 4 * audit.count("D") + 3 * (audit.count("I") + audit.count("R")) + 3 * sum(
        f == TRUNCATED and e != "D" for f, e in zip(faults, audit.replace("I", "")))
    short = Search(faults[:200], initials[:200]).run()
    assert short == cheapest(faults[:200], initials[:200])


def test_conversations_are_repaired_and_digested(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! "), (1, 5, "user", "What now"),
        (2, 0, "user", "Only a question?"),
        (3, None, "user", "One."), (3, None, "user", "One."), (3, 4, "assistant", "Two."), (3, 4, "user", " \n"),
        (4, 0, None, None), (4, 1, "tool", "\x1c"),
        (None, 0, "user", "No id."), (None, 1, "assistant", "Fine. " * 50_000),
    ]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, place int")
    repairs = find_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert got == {
        1: (2, 0, 0, 1, 0, 4, "KKKD"), 2: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 1, 1, 0, 1, 8, "KDKD"),
        4: (0, 1, 0, 1, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = apply_repairs(turns, repairs)
    kept: dict = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        kept.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert kept[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi! "]
    assert kept[2] == ["user:Only a question?", "assistant:"]
    assert kept[3] == ["user:One.", "assistant:Two."] and 4 not in kept
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in kept.items()}
    empty = turns.limit(0)
    assert find_repairs(empty).count() == apply_repairs(empty, find_repairs(empty)).count() == 0
