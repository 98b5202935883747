"""Conversations brought into the form that chat training expects, at the least cost in edits.

A repaired conversation has an optional system turn and then pairs of a user
and an assistant turn; having no turns at all is fine too.  Turns can be kept,
given the other role, deleted or inserted, and turns without text or repeated
ones must go.  Of the cheapest repairs the one whose edits spell the least
string wins, so a rerun repairs alike.

For every position the search holds one sequence of edits per role that may
come last.  Sequences share their beginnings as linked nodes.  Each node knows
its ancestors 1, 2, 4 ... edits back and a rolling hash of its whole sequence,
so the first difference of two equally cheap sequences is found in
logarithmically many steps.

Turns are sorted by conversation and streamed.  As soon as all sequences still
held agree on their first edits, those turns are passed on, so even one
conversation with a large share of all turns needs little memory.  It is read
by one task, as its edits and its digest follow from each other in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FAULTS = ("blank", "duplicate", "truncated")
SPACE = " \t\n\x0b\x0c\r"

#: The initial of the last turn, "" before any, decides what may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Whatever follows one sequence can follow any other for at most this much more.
CATCH_UP = 2 * INSERT_COST + DELETE_COST

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Edits:
    """The last edit of a sequence, linked to those before it."""

    __slots__ = ("back", "edit", "hash", "size")

    def __init__(self, before: Edits | None, edit: str):
        if before is None:
            self.back, self.edit, self.hash, self.size = (), "", 0, 0
            return
        back, up = [before], before
        while len(up.back) >= len(back):
            up = up.back[len(back) - 1]
            back.append(up)
        self.back, self.edit = tuple(back), edit
        self.hash, self.size = (before.hash * _BASE + ord(edit)) % _PRIME, before.size + 1

    def first(self, size: int) -> Edits:
        """The node at which the sequence had ``size`` edits."""
        node = self
        while node.size > size:
            node = node.back[(node.size - size).bit_length() - 1]
        return node

    def after(self, start: Edits) -> str:
        """The edits that came after ``start``."""
        found, node = [], self
        while node is not start:
            found.append(node.edit)
            node = node.back[0]
        return "".join(reversed(found))


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the edits of ``a`` spell a lesser string than those of ``b``."""
    size = min(a.size, b.size)
    x, y = a.first(size), b.first(size)
    if x.hash != y.hash:
        for step in reversed(range(len(x.back))):
            if step < len(x.back) and x.back[step].hash != y.back[step].hash:
                x, y = x.back[step], y.back[step]
        if alike(x.back[0], y.back[0]):
            return x.edit < y.edit
    elif alike(x, y):
        return a.size < b.size
    root = a.first(0)
    return a.after(root) < b.after(b.first(0) if b.first(0) is not root else root)


def alike(x: Edits, y: Edits) -> bool:
    """Whether two sequences with equal hashes are equal, compared back to the node they share."""
    while x is not y and x.size:
        if x.edit != y.edit:
            return False
        x, y = x.back[0], y.back[0]
    return True


class Repair:
    """The cheapest edits of a conversation, turn by turn."""

    def __init__(self) -> None:
        self.root = Edits(None, "")
        self.live = {"": (0, self.root)}
        self.insert(self.live)

    @staticmethod
    def offer(live: dict[str, tuple[int, Edits]], last: str, cost: int, before: Edits, edit: str) -> None:
        known = live.get(last)
        if known is None or cost < known[0]:
            live[last] = cost, Edits(before, edit)
        elif cost == known[0]:
            new = Edits(before, edit)
            if comes_first(new, known[1]):
                live[last] = cost, new

    def insert(self, live: dict[str, tuple[int, Edits]]) -> None:
        for target, sources in (("u", ("", "s", "a")), ("a", ("u",))):
            for last in sources:
                if last in live:
                    cost, edits = live[last]
                    self.offer(live, target, cost + INSERT_COST, edits, INSERT)

    def read(self, role: str, fault: str | None) -> None:
        """Take the next turn; ``role`` is the initial of its role."""
        live: dict[str, tuple[int, Edits]] = {}
        stays = fault is None or fault == "truncated"
        extra = TRUNCATED_COST if fault else 0
        for last, (cost, edits) in self.live.items():
            self.offer(live, last, cost + DELETE_COST, edits, DELETE)
            if stays:
                if role and role in NEXT[last]:
                    self.offer(live, role, cost + extra, edits, KEEP)
                new = NEXT[last][-1]
                if new != role:
                    self.offer(live, new, cost + extra + REROLE_COST, edits, REROLE)
        self.insert(live)
        most = min(cost for cost, _ in live.values()) + CATCH_UP
        self.live = {last: found for last, found in live.items() if found[0] <= most}

    def settled(self) -> str:
        """Edits that all sequences begin with and that were not returned before."""
        nodes = [edits for _, edits in self.live.values()]
        size = min(n.size for n in nodes)
        nodes = [n.first(size) for n in nodes]
        step = size.bit_length()
        while step >= 0:
            if nodes[0].size >> step and any(n.back[step] is not nodes[0].back[step] for n in nodes):
                nodes = [n.back[step] for n in nodes]
            else:
                step -= 1
        shared = nodes[0] if all(n is nodes[0] for n in nodes) else nodes[0].back[0]
        edits = shared.after(self.root)
        root = Edits(None, "")
        moved = {id(shared): root}
        for last, (cost, node) in self.live.items():
            path = []
            while id(node) not in moved:
                path.append(node)
                node = node.back[0]
            new = moved[id(node)]
            for old in reversed(path):
                new = moved[id(old)] = Edits(new, old.edit)
            self.live[last] = cost, new
        self.root = root
        return edits

    def rest(self) -> str:
        """The remaining edits once no turn follows."""
        ends = [self.live[last] for last in ("", "a") if last in self.live]
        least = min(cost for cost, _ in ends)
        best = [edits for cost, edits in ends if cost == least]
        return (best[-1] if len(best) == 2 and comes_first(best[1], best[0]) else best[0]).after(self.root)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with what became of it, and the turns that were inserted.

    Columns: the conversation's id, ``step`` (numbers its rows from 0), ``edit``
    (K kept, R other role, D deleted, I inserted), ``cost``, ``turn``, ``role``
    and ``text`` as given, ``fault`` (blank, duplicate, truncated or null) and
    ``new_role``, null for deleted turns.  An inserted turn has an empty text
    and no turn number or role of its own.  Rows of a conversation are in order
    and lie next to each other in one partition.

    Turns are ordered by number, those without one first, then by role and
    text.  Roles count by their initial; a null role or text is an empty one.
    A text is blank without a character other than white space, a duplicate if
    role and text came before, and truncated if it doesn't end in ``.``, ``!``
    or ``?``.  Turns with a null id are one conversation.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    body = F.rtrim("text", F.lit(SPACE))
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(body == "", FAULTS[0]).when(F.col("seen"), FAULTS[1])
             .when(~(body.endswith(".") | body.endswith("!") | body.endswith("?")), FAULTS[2]))
    ordered = (rows.withColumn("seen", seen).withColumn("fault", fault).repartition("id")
               .sortWithinPartitions(F.col("id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text", "seen"))
    return (ordered.drop("seen").mapInArrow(repaired, "id long, step long, edit string, cost int, turn long, role string, text string, fault string, new_role string")
            .withColumnRenamed("id", id_col))


class Output:
    """Collects edited turns of one batch of rows."""

    def __init__(self, rows: pa.Table, roles: list[str], faults: list[str | None]):
        self.rows, self.roles, self.faults = rows, roles, faults
        self.owner, self.row, self.step, self.edit, self.cost, self.new_role = [], [], [], [], [], []

    def add(self, edits: str, start: int, at: int, last: str, step: int) -> tuple[int, str, int]:
        """Apply ``edits`` to the rows from ``at`` on, of the conversation that row ``start`` belongs to; returns where the next edits go on."""
        for edit in edits:
            turn = None if edit == INSERT else at
            cost, new = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit], None
            if edit == KEEP:
                new, last = self.roles[at], self.roles[at][0]
            elif edit != DELETE:
                last = NEXT[last][-1]
                new = ROLES[last]
            if edit in (KEEP, REROLE) and self.faults[at]:
                cost += TRUNCATED_COST
            self.owner.append(start)
            self.row.append(turn)
            self.step.append(step)
            self.edit.append(edit)
            self.cost.append(cost)
            self.new_role.append(new)
            at, step = at + (turn is not None), step + 1
        return at, last, step

    def batch(self) -> pa.RecordBatch:
        row = pa.array(self.row, pa.int64())
        ids = self.rows.column("id").take(pa.array(self.owner, pa.int64()))
        turn, role, text, fault = (self.rows.column(c).take(row) for c in ("turn", "role", "text", "fault"))
        columns = {"id": ids, "step": pa.array(self.step, pa.int64()), "edit": pa.array(self.edit, pa.string()), "cost": pa.array(self.cost, pa.int32()),
                   "turn": turn, "role": role, "text": text.fill_null(""), "fault": fault, "new_role": pa.array(self.new_role, pa.string())}
        return pa.table(columns).combine_chunks().to_batches()[0]


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns of sorted ``(id, turn, role, text, fault)`` rows."""
    held: pa.Table | None = None
    repair, last, step = Repair(), "", 0
    #: Of the first conversation's rows at hand, how many the search has read and how many were passed on.
    known = passed = 0

    def read(rows: pa.Table, ended: bool) -> Iterator[pa.RecordBatch]:
        """Repair the conversations in ``rows``; unless ``ended``, the last one may go on, and its undecided turns are held."""
        nonlocal held, repair, last, step, known, passed
        ids = rows.column("id").combine_chunks()
        number, missing = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero((np.diff(number) != 0) | (missing[1:] != missing[:-1])) + 1).tolist(), len(rows)]
        out = Output(rows, rows.column("role").to_pylist(), rows.column("fault").to_pylist())
        for start, end in zip(bounds[:-1], bounds[1:]):
            for i in range(start + known, end):
                repair.read(out.roles[i][:1], out.faults[i])
            if end < len(rows) or ended:
                out.add(repair.rest(), start, start + passed, last, step)
                repair, last, step, known, passed = Repair(), "", 0, 0, 0
            else:
                at, last, step = out.add(repair.settled(), start, start + passed, last, step)
                first = min(at, end - 1)
                held, known, passed = rows.slice(first), end - first, at - first
        if out.row:
            yield out.batch()

    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            yield from read(rows if held is None else pa.concat_tables([held, rows]), False)
    if held is not None:
        yield from read(held, True)


@dataclass
class Audit:
    """Running figures of one conversation."""

    id: int | None
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys((*FAULTS, "illegal", "cost", "gaps"), 0))
    edits: list[str] = field(default_factory=list)
    digest: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    kept: int = 0
    turn: int | None = None
    role: str | None = None

    def add(self, edit: str, cost: int, turn: int | None, role: str | None, text: str, fault: str | None, new_role: str | None) -> None:
        self.edits.append(edit)
        self.counts["cost"] += cost
        if fault:
            self.counts[fault] += 1
        if edit != INSERT:
            if turn is not None:
                self.counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
                self.turn = turn
            self.counts["illegal"] += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
            self.role = role
        if new_role is not None:
            self.digest.update(f"{chr(10) if self.kept else ''}{new_role}:{text}".encode())
            self.kept += 1


def audit_conversations(repaired_turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, the edits made and the digest of what is left.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` the neighbouring turns whose roles don't follow each other.
    ``repaired_sha256`` covers the repaired ``role:text`` lines.
    """
    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit: Audit | None = None
        for batch in batches:
            done = []
            for own, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is None or audit.id != own:
                    done += [audit] if audit else []
                    audit = Audit(own)
                audit.add(*turn)
            yield figures(done)
        yield figures([audit] if audit else [])

    def figures(audits: list[Audit]) -> pa.RecordBatch:
        columns = {"id": pa.array([a.id for a in audits], pa.int64())}
        columns |= {c: pa.array([a.counts[c] for a in audits], pa.int64()) for c in ("gaps", *FAULTS, "illegal", "cost")}
        return pa.RecordBatch.from_pydict(columns | {"audit": pa.array(["".join(a.edits) for a in audits], pa.string()),
                                                     "repaired_sha256": pa.array([a.digest.hexdigest() for a in audits], pa.string())})

    counts = ", ".join(f"{c} long" for c in ("gaps", *FAULTS, "illegal", "cost"))
    return (repaired_turns.select(id_col, "edit", "cost", "turn", "role", "text", "fault", "new_role")
            .mapInArrow(audited, f"id long, {counts}, audit string, repaired_sha256 string").withColumnRenamed("id", id_col))
