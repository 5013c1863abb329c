"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every turn is kept (K, free), given the role
that its place needs (R, 3) or deleted (D, 4); turns without text can be
inserted anywhere (I, 3).  Blank turns and repeated ones must be deleted; a turn
cut off before the end of its sentence costs 3 more if it stays.

The cheapest edits are found with a Viterbi search that keeps one survivor for
each role a conversation can stand at.  Survivors are leaves of a tree of
edits.  What lies above their last common ancestor is decided and is handed
out at once, so a conversation is streamed and only the open edits are held.
Equally cheap survivors are told apart by all their open edits: the string of
initials that is least in ASCII order wins.

* A null role or text counts as one space.  A role counts by its first letter;
  one other than s, u or a can't be kept.
* Turns are taken in the order of their numbers, nulls first, and turns with
  one number in the order of role and text.
* Rows without a conversation id form a conversation of their own.
* An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3

# Where a conversation can stand: at its start or after a turn of a role.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
MADE = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
COMPLETE = (START, ASSISTANT)
# From any place a conversation can get to any other, or end, by deleting one turn
# and inserting one; a survivor dearer by more than that can't win.
DETOUR = COST[DELETE] + COST[INSERT]


class Edit:
    """A node of the tree: an edit of one turn and the edits that follow it."""

    __slots__ = ("children", "depth", "parent", "role", "row", "what")

    def __init__(self, parent: Edit | None, what: str, role: str | None, row: tuple | None):
        self.parent, self.what, self.role, self.row = parent, what, role, row
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Edit] = []

    def precedes(self, other: Edit) -> bool:
        """Whether the initials up to this edit come before those up to the other."""
        a, b = self, other
        while a.depth > b.depth:
            a = a.parent
        while b.depth > a.depth:
            b = b.parent
        if a is b:
            return self.depth < other.depth
        while a.parent is not b.parent:
            a, b = a.parent, b.parent
        return a.what < b.what


class Repair:
    """Edits of one conversation, handed out as soon as they are certain."""

    def __init__(self) -> None:
        self.root = Edit(None, "", None, None)
        self.survivors: dict[int, tuple[int, Edit]] = {START: (0, self.root)}

    @staticmethod
    def _offer(best: dict, place: int, cost: int, edit: Edit) -> None:
        known = best.get(place)
        if known is None or cost < known[0] or (cost == known[0] and edit.precedes(known[1])):
            best[place] = (cost, edit)

    def _with_inserts(self) -> dict[int, tuple[int, Edit]]:
        best = dict(self.survivors)
        for place, (cost, edit) in self.survivors.items():
            after, role = MADE[place]
            self._offer(best, after, cost + COST[INSERT], Edit(edit, INSERT, role, None))
        return best

    def _settle(self, best: dict[int, tuple[int, Edit]]) -> Iterator[Edit]:
        """Take over new survivors, drop what only the old ones used and hand out what all share."""
        limit = min(cost for cost, _ in best.values()) + DETOUR
        old, self.survivors = self.survivors, {p: s for p, s in best.items() if s[0] <= limit}
        alive = {id(edit) for _, edit in self.survivors.values()}
        for _, edit in self.survivors.values():
            while edit is not self.root and not any(edit is c for c in edit.parent.children):
                edit.parent.children.append(edit)
                edit = edit.parent
        for _, edit in old.values():
            while edit is not self.root and not edit.children and id(edit) not in alive:
                if any(edit is c for c in edit.parent.children):
                    edit.parent.children.remove(edit)
                edit = edit.parent
        while len(self.root.children) == 1 and id(self.root) not in alive:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root

    def add(self, row: tuple, initial: str, fault: str | None) -> Iterator[Edit]:
        """Take the next turn; yields the edits that are now certain."""
        best: dict[int, tuple[int, Edit]] = {}
        extra = CUT_OFF if fault == TRUNCATED else 0
        for place, (cost, edit) in self._with_inserts().items():
            self._offer(best, place, cost + COST[DELETE], Edit(edit, DELETE, None, row))
            if fault in (BLANK, DUPLICATE):
                continue
            kept = AFTER[place].get(initial)
            if kept is not None:
                self._offer(best, kept, cost + extra, Edit(edit, KEEP, None, row))
            after, role = MADE[place]
            self._offer(best, after, cost + extra + COST[REROLE], Edit(edit, REROLE, role, row))
        return self._settle(best)

    def finish(self) -> Iterator[Edit]:
        """Edits still open at the end of the conversation."""
        best: dict[int, tuple[int, Edit]] = {}
        for place, (cost, edit) in self._with_inserts().items():
            if place in COMPLETE:
                self._offer(best, START, cost, edit)
        last, open_edits = best[START][1], []
        while last is not self.root:
            open_edits.append(last)
            last = last.parent
        return reversed(open_edits)


def with_faults(conversations: DataFrame) -> DataFrame:
    """Turns of each conversation together and in order, with the first ``fault`` of each.

    One shuffle by conversation serves both the search for repeated turns and
    the repair.  A very long conversation is sorted in one task, which spills
    to disk, and is then streamed.
    """
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("seen"), DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    return (turns.withColumn("seen", seen).select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


EDITS = pa.schema([
    ("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
    ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string())])
EDITS_SQL = ("conv_id long, edit string, role string, text string, turn long, old_role string, fault string")


def _edits(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of sorted rows (conv_id, turn, role, text, fault)."""
    def told(edit: Edit) -> tuple:
        if edit.row is None:
            return conversation, INSERT, edit.role, "", None, None, None
        _, turn, role, text, fault = edit.row
        return conversation, edit.what, edit.role or role, text, turn, role, fault

    repair, conversation = None, None
    for row in rows:
        if repair is None or row[0] != conversation:
            if repair is not None:
                yield from map(told, repair.finish())
            repair, conversation = Repair(), row[0]
        yield from map(told, repair.add(row, row[2][:1], row[4]))
    if repair is not None:
        yield from map(told, repair.finish())


def _rows(batches: Iterable[pa.RecordBatch], slice_rows: int = 1024) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), slice_rows):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, slice_rows).columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, rows_each: int = 1024) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def out() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                          schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == rows_each:
            yield out()
            held = []
    if held:
        yield out()


def edited_turns(conversations: DataFrame) -> DataFrame:
    """Every edit, in order within its conversation: K, R, D or I.

    ``role`` and ``text`` are those of the repaired turn (of the deleted one
    for D), ``turn``, ``old_role`` and ``fault`` those of the given turn.  The
    repaired conversation is what has another edit than D.
    """
    turns = with_faults(conversations).withColumn("conv_id", F.col("conv_id").cast("long")).withColumn(
        "turn", F.col("turn").cast("long"))
    return turns.mapInArrow(lambda batches: _batches(_edits(_rows(batches)), EDITS), EDITS_SQL)


REPORT = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("repaired_sha256", pa.string())])
REPORT_SQL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
NOTHING = hashlib.sha256(b"").hexdigest()


def _reports(edits: Iterable[tuple]) -> Iterator[tuple]:
    """One row per conversation from its edits, which follow each other in order."""
    conversation, audit = None, None

    def report() -> tuple:
        missing = last - first + 1 - turns if turns else 0
        return (conversation, missing, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest())

    for conv_id, edit, role, text, turn, old_role, fault in edits:
        if audit is None or conv_id != conversation:
            if audit is not None:
                yield report()
            conversation, audit, digest = conv_id, bytearray(), hashlib.sha256()
            faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
            first = last = before = None
            turns = illegal = cost = written = 0
        audit += edit.encode()
        cost += COST[edit] + (CUT_OFF if fault == TRUNCATED and edit != DELETE else 0)
        if edit != DELETE:
            digest.update((("\n" if written else "") + f"{role}:{text}").encode())
            written += 1
        if edit == INSERT:
            continue
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
        before = old_role[:1]
    if audit is not None:
        yield report()


def repair_reports(conversations: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text of every conversation.

    ``listed`` names, in ``conv_id``, conversations to report even if they have
    no turns.
    """
    # the edits of a conversation are still together and in order
    found = edited_turns(conversations).mapInArrow(
        lambda batches: _batches(_reports(_rows(batches)), REPORT), REPORT_SQL)
    if listed is None:
        return found
    ids = listed.select(F.col("conv_id").cast("long").alias("listed_id")).distinct()
    joined = ids.join(found, F.col("listed_id").eqNullSafe(F.col("conv_id")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select(F.col("listed_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(NOTHING)).alias("repaired_sha256"))
