"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn followed by user and assistant in turn. The cheapest edits that make
it so are found by a Viterbi search over four states: nothing said yet, system, user or assistant spoke last. Each
state's best history, its survivor, is a path in one tree of edits, in which every node knows how many live on it.
As soon as all survivors share an edit, it is final and leaves the tree, so a conversation is repaired while it is
read and only the undecided end of it is held. Spark sorts the turns and streams them through; a conversation of any
length needs no more memory than its longest undecided stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs; a kept or reroled turn that is cut off adds TRUNCATED_COST.
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
SPEAKERS = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = " \t\n\x0b\f\r"

_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Who may speak next in each state, and the state that follows.
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_SOUND_ENDS = (_NOTHING, _ASSISTANT)
#: _CATCH_UP[p][q]: the most that any rest of the conversation can cost more from state p than from q. A survivor
#: that is dearer than another by more than this can't win any more, not even a tie.
_CATCH_UP = ((0, 0, 3, 6), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))


class _Edit:
    """A node of the tree: an edit, the turn it applies to, the resulting speaker, and how many paths go on from it."""

    __slots__ = ("before", "after", "users", "kind", "turn", "speaker")

    def __init__(self, before: _Edit | None, kind: str, turn: Any, speaker: str | None):
        self.before, self.kind, self.turn, self.speaker = before, kind, turn, speaker
        self.after: list[_Edit] = []
        self.users = 0
        if before is not None:
            before.users += 1
            before.after.append(self)


#: A possible survivor: its cost, the state it comes from, its new edits as (kind, turn, speaker), and their initials.
_Candidate = tuple[int, int, tuple, str]


class Repairer:
    """Repairs one conversation turn by turn; ``emit(kind, turn, speaker)`` is called for each edit once it is final."""

    def __init__(self, emit: Callable[[str, Any, str | None], None]):
        self.emit = emit
        self.root = _Edit(None, "", None, None)
        self.root.users = 1
        self.tips: dict[int, tuple[int, _Edit]] = {_NOTHING: (0, self.root)}
        # How the undecided ends of two survivors compare: -1 or 1 for the one that sorts first, or how many
        # inserted turns the second has beyond the first (above 1) or the first beyond the second (below -1), plus one.
        self.orders: dict[tuple[int, int], int] = {}
        self._settle(self._with_inserts({_NOTHING: (0, _NOTHING, (), "")}))

    def _compare(self, a: _Candidate, b: _Candidate) -> int:
        """Compare two candidates' complete undecided ends, in the terms of ``orders``; 0 if they are the same."""
        x, y = a[3], b[3]
        if a[1] != b[1]:
            known = self.orders[a[1], b[1]]
            if abs(known) == 1:
                return known
            x, y = (x, INSERT * (known - 1) + y) if known > 0 else (INSERT * (-known - 1) + x, y)
        if x == y:
            return 0
        if y.startswith(x):
            return len(y) - len(x) + 1
        if x.startswith(y):
            return len(y) - len(x) - 1
        return -1 if x < y else 1

    def _better(self, new: _Candidate, old: _Candidate | None) -> bool:
        """Whether a candidate is cheaper, or as cheap and sorts first."""
        return old is None or new[0] < old[0] or (new[0] == old[0] and self._compare(new, old) in (-1, 2, 3))

    def _with_inserts(self, found: dict[int, _Candidate]) -> dict[int, _Candidate]:
        """Let missing turns be inserted after the candidates; more than two in a row never pay."""
        for _ in range(2):
            for state, (cost, source, edits, initials) in list(found.items()):
                for speaker, after in _NEXT[state].items():
                    if speaker in SPEAKERS:
                        new = cost + COST[INSERT], source, (*edits, (INSERT, None, speaker)), initials + INSERT
                        if self._better(new, found.get(after)):
                            found[after] = new
        return found

    def add(self, turn: Any, speaker: str, fault: str | None) -> None:
        """Take the next turn: any value that names it, its role's initial and its fault."""
        found: dict[int, _Candidate] = {}

        def offer(state: int, cost: int, source: int, kind: str, role: str | None) -> None:
            new = cost + COST[kind], source, ((kind, turn, role),), kind
            if self._better(new, found.get(state)):
                found[state] = new

        for state, (cost, _) in self.tips.items():
            offer(state, cost, state, DELETE, None)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST if fault == TRUNCATED else 0
            for role, after in _NEXT[state].items():
                if role == speaker:
                    offer(after, cost, state, KEEP, role)
                elif role in SPEAKERS:
                    offer(after, cost, state, REROLE, role)
        self._settle(self._with_inserts(found))

    def _settle(self, found: dict[int, _Candidate]) -> None:
        """Make the candidates that can still win the new survivors, and emit what all of them share."""
        alive = {q: c for q, c in found.items() if all(c[0] <= other[0] + _CATCH_UP[p][q] for p, other in found.items())}
        self.orders = {(p, q): self._compare(a, b) for p, a in alive.items() for q, b in alive.items() if p != q}
        old, self.tips, made = self.tips, {}, {}
        for state, (cost, source, edits, initials) in alive.items():
            tip = old[source][1]
            for i, edit in enumerate(edits):
                step = source, initials[: i + 1], edit[2]
                tip = made[step] if step in made else made.setdefault(step, _Edit(tip, *edit))
            tip.users += 1
            self.tips[state] = cost, tip
        for _, tip in old.values():
            tip.users -= 1
            while not tip.users and tip.before is not None:  # nothing goes on from here
                tip.before.after.remove(tip)
                tip.before.users -= 1
                tip = tip.before
        while self.root.users == 1 and self.root.after:
            self._emit(self.root.after[0])

    def _emit(self, edit: _Edit) -> None:
        self.emit(edit.kind, edit.turn, edit.speaker)
        self.root, edit.before = edit, None

    def finish(self) -> int:
        """Emit the rest of the cheapest repair and return its whole cost."""
        best = None
        for state in _SOUND_ENDS:
            if state in self.tips and self._better((self.tips[state][0], state, (), ""), best):
                best = self.tips[state][0], state, (), ""
        path, tip = [], self.tips[best[1]][1]
        while tip is not self.root:
            path.append(tip)
            tip = tip.before
        for edit in reversed(path):
            self._emit(edit)
        return best[0]


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) with their first fault, sorted within each conversation.

    NULL roles and texts count as one space. Turns go by their number, NULLs first; equal numbers by role and text.
    All turns of a conversation come one after another in one partition, sorted on disk where they exceed memory.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    end = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(end == "", BLANK).when(F.col("place") > 1, DUPLICATE).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    placed = rows.repartition("conv_id").withColumn("place", F.row_number().over(same)).withColumn("fault", fault)
    return placed.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "place").drop("place")


def _blocks(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


_EDITS = "turn long, role string, text string, fault string, edit string, new_role string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order; of equally cheap ones the first by initials.

    Returns one row per turn and inserted turn: conv_id, turn, role, text (as in ``turns``, NULLs as one space),
    fault (blank, duplicate, truncated or NULL), edit (K keep, R other speaker, D delete, I insert) and new_role (NULL
    if deleted). Blank and repeated turns are always deleted. Inserted turns have an empty text and nothing else.
    Rows without conv_id are one conversation. Other columns are ignored.
    """
    marked = marked_turns(turns)
    kind = marked.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def edits() -> Iterator[tuple]:
            ready: list[tuple] = []
            current, repairer = None, None

            def emit(edit: str, row: tuple | None, speaker: str | None) -> None:
                role = row[2] if edit == KEEP else SPEAKERS.get(speaker)
                ready.append((current, *(row[1:] if row else (None, None, "", None)), edit, role))

            for row in _rows(read()):
                if repairer is None or row[0] != current:
                    if repairer is not None:
                        repairer.finish()
                    yield from ready
                    ready.clear()
                    current, repairer = row[0], Repairer(emit)
                repairer.add(row, row[2][:1], row[4])
                if len(ready) > 64:
                    yield from ready
                    ready.clear()
            if repairer is not None:
                repairer.finish()
            yield from ready

        def read() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        first = next(batches, None)
        if first is not None:
            text = pa.string()
            schema = pa.schema([("conv_id", first.schema.field(0).type), ("turn", pa.int64()), *((n, text) for n in ("role", "text", "fault", "edit", "new_role"))])
            yield from _blocks(edits(), schema)

    return marked.mapInArrow(run, f"conv_id {kind}, {_EDITS}")


class _Report:
    """What one conversation's edits add up to, kept as the edits pass by."""

    def __init__(self, conv_id: Any):
        self.conv_id, self.audit, self.digest, self.said = conv_id, [], hashlib.sha256(), False
        self.first = self.last = self.speaker = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            if self.speaker is not None and self.speaker + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.speaker = role[:1]
        if edit != DELETE:
            self.digest.update(("\n" * self.said + f"{new_role}:{text}").encode())
            self.said = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def conversation_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose order it needs: call it on that result directly.

    gaps (turn numbers missing between the first and the last), blank, duplicate and truncated turns, illegal (turns
    that don't follow the speaker before them), cost, audit (the edits' initials) and repaired_sha256, of the repaired
    turns as ``role:text`` lines.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            report = None
            for conv_id, *edit in _rows(read()):
                if report is None or report.conv_id != conv_id:
                    if report is not None:
                        yield report.row()
                    report = _Report(conv_id)
                report.add(*edit)
            yield report.row()

        def read() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        first = next(batches, None)
        while first is not None and not len(first):
            first = next(batches, None)
        if first is not None:
            counts = ((n, pa.int64()) for n in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"))
            yield from _blocks(reports(), pa.schema([("conv_id", first.schema.field(0).type), *counts, ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    return edits.mapInArrow(run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
