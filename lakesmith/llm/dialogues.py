"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

A repaired conversation is an optional system turn followed by pairs of a user and an assistant turn.  The
cheapest way there is found by iterative-deepening A*: a depth-first search that tries edits in ASCII order of
their initials and gives up where the cost of a path exceeds a bound, which rises until a path is accepted.  A
table keeps, for every turn and state, the cost that failed searches have proven to be too little.

The search sees one character per turn.  Texts stay in Spark and stream past the finished edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; keeping a turn is free
# States of the pattern (s?(ua)+)?: what each initial leads to.  START and PAIRED accept.
START, OPENED, ASKED, PAIRED = range(4)
NEXT = ({"s": OPENED, "u": ASKED}, {"u": ASKED}, {"a": PAIRED}, {"u": ASKED})
SPEAKER = "uuau"  # the user or assistant turn that each state can take
ROLES = {"u": "user", "a": "assistant"}
BLOCK = 16


class Search:
    """Cheapest edits of one conversation, given a fault and a role initial per turn.

    The end of a conversation is searched first, in steps of ``BLOCK`` turns, so that proven costs serve the
    searches that start further ahead and the time grows in proportion to the turns.
    """

    def __init__(self, faults: bytes | list[int], initials: str | list[str]) -> None:
        self.faults, self.initials = faults, initials
        n = len(faults)
        self.ahead = [0] * (n + 1)  # cost of the faults from each turn on
        for i in range(n - 1, -1, -1):
            self.ahead[i] = self.ahead[i + 1] + (0, CUT_OFF, DELETE, DELETE)[faults[i]]
        # Least cost from (turn, state) on; every failed search raises it.
        self.least = [[0] * 4 for _ in range(n + 1)]
        self.choice: list[list] = [[None] * 4 for _ in range(n + 1)]

    def edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits possible before turn ``i``: initial, cost, next turn and next state, in ASCII order."""
        more, fault = i < len(self.faults), self.faults[i] if i < len(self.faults) else None
        spoken = NEXT[state][SPEAKER[state]]
        if more:
            yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, spoken
        if more and fault <= TRUNCATED:
            extra = CUT_OFF if fault == TRUNCATED else 0
            if self.initials[i] in NEXT[state]:
                yield "K", extra, i + 1, NEXT[state][self.initials[i]]
            yield "R", REROLE + extra, i + 1, spoken

    def succeeds(self, i: int, state: int, budget: int) -> bool:
        """Whether the turns from ``i`` on can be repaired for ``budget``; a failure raises their least cost."""
        if self.least[i][state] > budget:
            return False
        if self.choice[i][state] or (i == len(self.faults) and state in (START, PAIRED)):
            return True
        beyond = None
        for edit, cost, j, after in self.edits(i, state):
            if self.succeeds(j, after, budget - cost):
                self.choice[i][state], self.least[i][state] = (edit, j, after), budget
                return True
            needed = cost + self.least[j][after]
            beyond = needed if beyond is None or needed < beyond else beyond
        self.least[i][state] = max(beyond, self.least[i][state])
        return False

    def run(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits; of equally cheap ones the first in ASCII order."""
        end = len(self.faults)
        for i in range(end - end % BLOCK, -1, -BLOCK):
            known = min(self.least[end]) - self.ahead[end]  # proven on top of the faults from there on
            for j in range(i, end):
                self.least[j] = [self.ahead[j] + known] * 4
            end = i
            for state in (START, OPENED, ASKED, PAIRED) if i else (START,):
                while not self.succeeds(i, state, self.least[i][state]):
                    pass
        i, state, audit = 0, START, []
        while self.choice[i][state]:
            edit, i, state = self.choice[i][state]
            audit.append(edit)
        return self.least[0][START], "".join(audit)


class _Turns:
    """Faults and role initials of one conversation, gathered turn by turn."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.faults, self.initials, self.seen = conv_id, bytearray(), [], set()
        self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        shown = text.rstrip(SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        self.faults.append(BLANK if not shown else DUPLICATE if key in self.seen else FINE if shown[-1] in ".!?" else TRUNCATED)
        self.seen.add(key)
        self.initials.append(role[:1])
        if turn is not None and turn != self.last:  # turns come in order
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1

    def report(self) -> dict:
        cost, audit = Search(self.faults, self.initials).run()
        pairs = zip(self.initials, self.initials[1:])
        return {
            "conv_id": self.conv_id, "gaps": 0 if self.first is None else self.last - self.first + 1 - self.distinct,
            "blank": self.faults.count(BLANK), "duplicate": self.faults.count(DUPLICATE),
            "truncated": self.faults.count(TRUNCATED), "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairs),
            "cost": cost, "audit": audit,
        }


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``conv_id, turn, role, text``.

    Returns one row per conversation: ``conv_id``; ``gaps``, the turn numbers missing between the first and
    the last; turns that are ``blank``, repeat an earlier one (``duplicate``) or end without a mark
    (``truncated``), each counted under the first fault that fits; ``illegal``, neighbours whose speakers do not
    take turns; the ``cost`` of the repair, and its edits as ``audit``, one initial each: Keep, Rerole to user or
    assistant, Delete, Insert an empty turn.

    Turns are taken in order of turn number (nulls first), role and text.  Null roles and texts count as empty;
    a null ``conv_id`` is a conversation of its own; other columns are not read.
    """
    schema = pa.schema([(f, pa.string() if f == "audit" else pa.int64()) for f in (x.split()[0] for x in _REPORT.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.report())
                    current = _Turns(conv_id)
                current.add(turn, role, text)
            if len(done) >= 1000:
                yield _batch(done, schema)
                done = []
        if current:
            done.append(current.report())
        yield _batch(done, schema)

    order = ["conv_id", "turn", "role", "text"]
    return _turns(turns).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, _REPORT)


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Repaired conversations: ``conv_id, place, edit, role, text``, without the deleted turns.

    ``repairs`` is the result of ``find_repairs`` on the same turns.  All turns of a conversation come in order
    in one partition; they stream through it and are never held together.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, place, state = None, "", 0, 0, START

        def inserted() -> Iterator[dict]:
            nonlocal at, place, state
            while audit[at : at + 1] == "I":
                speaker = SPEAKER[state]
                yield {"conv_id": conv_id, "place": place, "edit": "I", "role": ROLES[speaker], "text": ""}
                at, place, state = at + 1, place + 1, NEXT[state][speaker]

        for batch in batches:
            out = []
            for conv, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if edits is not None:  # the edits of a conversation come before its turns
                    conv_id, audit, at, place, state = conv, edits, 0, 0, START
                    out.extend(inserted())
                    continue
                edit, at = audit[at], at + 1
                if edit != "D":
                    speaker = SPEAKER[state] if edit == "R" else role[:1]
                    out.append({"conv_id": conv_id, "place": place, "edit": edit, "role": ROLES[speaker] if edit == "R" else role, "text": text})
                    place, state = place + 1, NEXT[state][speaker]
                out.extend(inserted())
            yield _batch(out, schema)

    edits = repairs.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                           F.lit(None).cast("string").alias("text"))
    rows = _turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text").union(edits)
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), "turn", "role", "text")
        .select("conv_id", "audit", "role", "text")
        .mapInArrow(run, "conv_id long, place long, edit string, role string, text string")
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, read straight from ``apply_repairs``."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append({"conv_id": current, "sha256": digest.hexdigest()})
                    digest, current = hashlib.sha256(), conv_id
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _batch(done, schema)
        if digest:
            yield _batch([{"conv_id": current, "sha256": digest.hexdigest()}], schema)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, "conv_id long, sha256 string")
