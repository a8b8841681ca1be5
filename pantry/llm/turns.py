"""Repair of conversations whose turns are missing, repeated, blank or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  The cheapest edits that give one are found by iterative-deepening
A*: a depth-first search tries edits in the order D, I, K, R under a cost bound and
starts again with the next larger bound when nothing fits.  What a failed state still
needs at least is remembered, so no state is searched twice for the same bound.  The
first way found is therefore the cheapest and, among equals, the first in that order.

Conversations longer than ``SEGMENT`` turns are searched segment by segment, once for
every role state the segment can end in, and the best way to each state is carried on.
Turns are passed on as soon as all ways agree on them, so a conversation of any length
takes little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns searched at once; longer conversations are cut.
SEGMENT = 48
#: Rows handed back to Spark at once.
ROWS_PER_BATCH = 2_000

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: Role states, by the turn kept last: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role has this initial.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a new or relabelled turn takes, and the state after it.
WANTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (START, ASSISTANT)

REPAIRED = ("turn bigint, role string, text string, fault string, edit string, repaired_role string, cost int")


def cheapest_edits(turns: list[tuple[str, str | None]], state: int, goals: tuple[int, ...],
                   at_end: bool) -> tuple[int, str, int] | None:
    """Cost, edits and final state of the cheapest way from ``state`` to one of ``goals``.

    ``turns`` holds role initials and faults.  Turns may be added after the last one
    only ``at_end`` of a conversation.  None if the goals cannot be reached.
    """
    needed = [0]
    for _, fault in reversed(turns):
        needed.append(needed[-1] + {BLANK: DELETE_COST, DUPLICATE: DELETE_COST, TRUNCATED: TRUNCATED_COST}.get(fault, 0))
    needed.reverse()
    failed: dict[tuple[int, int], int] = {}

    def moves(at: int, state: int):
        inside = at < len(turns)
        if inside:
            yield "D", at + 1, state, DELETE_COST
        after = WANTED[state][1]
        if inside or at_end:
            yield "I", at, after, INSERT_COST
        if inside and turns[at][1] not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if turns[at][1] == TRUNCATED else 0
            if kept := FOLLOWS.get((state, turns[at][0])):
                yield "K", at + 1, kept, extra
            yield "R", at + 1, after, REROLE_COST + extra

    def search(at: int, state: int, budget: int) -> tuple[str, int] | None:
        if at == len(turns) and state in goals:
            return "", state
        least = inf
        for edit, to, after, cost in moves(at, state):
            rest = cost + failed.get((to, after), needed[to])
            if rest <= budget:
                if found := search(to, after, budget - cost):
                    return edit + found[0], found[1]
                rest = cost + failed[to, after]
            least = min(least, rest)
        failed[at, state] = least
        return None

    bound = needed[0]
    while bound <= DELETE_COST * len(turns) + 3 * INSERT_COST:  # Deleting all turns costs no more.
        if found := search(0, state, bound):
            return bound, *found
        bound = failed[0, state]
    return None


class _Repair:
    """Edits of one conversation, given its turns in order."""

    def __init__(self):
        self.waiting: list[tuple] = []  # Turns not searched yet.
        self.pieces: list[list[tuple]] = []  # Searched segments whose edits are still open.
        #: Per role state: cost, place among the ways by their edits, edits of the open segments.
        self.ways = {START: (0, 0, ())}

    def _search(self, turns: list[tuple], at_end: bool) -> None:
        shape = [((role or "")[:1], fault) for _, role, _, fault in turns]
        found = []
        for state, (cost, place, edits) in self.ways.items():
            # Only deleting everything stays at the start, and system turns are never made up.
            ends = [USER, ASSISTANT] + [SYSTEM] * (state <= SYSTEM) + [START] * (state == START)
            for goals in [COMPLETE] if at_end else [(end,) for end in ends]:
                if way := cheapest_edits(shape, state, goals, at_end):
                    found.append((cost + way[0], place, way[1], way[2], (*edits, (state, way[1]))))
        best: dict[int, tuple] = {}
        for way in sorted(found, key=lambda w: w[:3]):
            best.setdefault(ASSISTANT if at_end else way[3], way)
        order = sorted(best.items(), key=lambda item: item[1][1:3])
        self.ways = {state: (way[0], place, way[4]) for place, (state, way) in enumerate(order)}
        self.pieces.append(turns)

    def _settled(self) -> Iterator[tuple]:
        """Repaired turns of the segments that all ways edit alike."""
        while self.pieces and len({edits[0] for _, _, edits in self.ways.values()}) == 1:
            state, edits = next(iter(self.ways.values()))[2][0]
            yield from _edited(self.pieces.pop(0), state, edits)
            self.ways = {s: (cost, place, edits[1:]) for s, (cost, place, edits) in self.ways.items()}

    def add(self, turn: tuple) -> Iterator[tuple]:
        if len(self.waiting) == SEGMENT:
            self._search(self.waiting, at_end=False)
            self.waiting = []
            yield from self._settled()
        self.waiting.append(turn)

    def finish(self) -> Iterator[tuple]:
        self._search(self.waiting, at_end=True)
        self.waiting = []
        yield from self._settled()


def _edited(turns: list[tuple], state: int, edits: str) -> Iterator[tuple]:
    """The turns with their edits, new turns included."""
    rest = iter(turns)
    for edit in edits:
        wanted, after = WANTED[state]
        if edit == "I":
            yield None, None, "", None, edit, wanted, INSERT_COST
            state = after
            continue
        turn, role, text, fault = next(rest)
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if edit == "D":
            yield turn, role, text, fault, edit, None, DELETE_COST
        elif edit == "K":
            yield turn, role, text, fault, edit, role, extra
            state = FOLLOWS[state, role[:1]]
        else:
            yield turn, role, text, fault, edit, wanted, REROLE_COST + extra
            state = after


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, dealt by conversation and in order within it.

    A turn is blank if it holds white space only, a duplicate if an earlier turn has its
    role and text, truncated if its last other character does not end a sentence.
    Turns of one number are ordered by role and text.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    return (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text")
            .repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield from zip(*batch.slice(start, ROWS_PER_BATCH).to_pydict().values())


def repair(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its fault and edit, plus new turns.

    Columns: conv_id; turn, role, text and fault as found; edit (K keep, R relabel, D
    delete, I insert); repaired_role, NULL for deleted turns; cost.  Rows of a
    conversation stay together and in order.  Blank and repeated turns are deleted; a
    NULL text is blank; a turn whose role is NULL or unknown is relabelled or deleted;
    repeated rows are repeated turns; rows without conv_id form one conversation.
    """
    faulty = with_faults(turns)
    kind = faulty.schema["conv_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
    schema = f"conv_id {kind.simpleString()}, {REPAIRED}"
    arrow = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)

    def edited(batches):
        def rows():
            conversation, current = None, None
            for conv_id, *turn in _rows(batches):
                if current is None or conv_id != conversation:
                    if current is not None:
                        yield from ((conversation, *row) for row in current.finish())
                    conversation, current = conv_id, _Repair()
                yield from ((conversation, *row) for row in current.add(tuple(turn)))
            if current is not None:
                yield from ((conversation, *row) for row in current.finish())
        yield from _batches(rows(), arrow)

    return faulty.mapInArrow(edited, schema)


SUMMARY = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`'s result, read in its order.

    gaps counts missing turn numbers; illegal counts neighbouring turns, as found, whose
    roles may not follow each other; audit strings the edits together; repaired_sha256 is
    the digest of the repaired conversation as lines of ``role:text``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {SUMMARY}"
    arrow = to_arrow_schema(repaired.sparkSession.createDataFrame([], schema).schema)

    def summaries(batches):
        def rows():
            conversation, current = None, None
            for conv_id, *turn in _rows(batches):
                if current is None or conv_id != conversation:
                    if current is not None:
                        yield conversation, *current.result()
                    conversation, current = conv_id, _Summary()
                current.add(*turn)
            if current is not None:
                yield conversation, *current.result()
        yield from _batches(rows(), arrow)

    return repaired.mapInArrow(summaries, schema)


class _Summary:
    def __init__(self):
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.edits: list[str] = []
        self.text = sha256()
        self.lines = 0

    def add(self, turn, role, text, fault, edit, repaired_role, cost):
        self.cost += cost
        self.edits.append(edit)
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.numbers += 1
            initial = (role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if edit != "D":
            self.text.update(f"{chr(10) if self.lines else ''}{repaired_role}:{text}".encode("utf-8", "surrogatepass"))
            self.lines += 1

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest())
