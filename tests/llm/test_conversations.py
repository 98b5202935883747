"""Conversation repair against a search through all edits; every conversation here is made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from roadstats.llm import conversations
from roadstats.llm.conversations import Edits, Repair, alike, comes_first

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Least cost, and the least string of edits among the cheapest, over all edits of ``(initial, fault)`` turns."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    ways = [[("D", 4, "")] + ([] if fault in ("blank", "duplicate") else [("K", 3 * bool(fault), role), ("R", 3 + 3 * bool(fault), "u"), ("R", 3 + 3 * bool(fault), "a")])
            for role, fault in turns]
    for chosen in itertools.product(*ways):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            roles = added[0] + "".join(role + more for (_, _, role), more in zip(chosen, added[1:]))
            if LEGAL.fullmatch(roles):
                cost = sum(c for _, c, _ in chosen) + 3 * sum(map(len, added))
                audit = "I" * len(added[0]) + "".join(edit + "I" * len(more) for (edit, _, _), more in zip(chosen, added[1:]))
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_edits_are_the_least_of_the_cheapest():
    draw = random.Random(1)
    for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4) * 12:
        turns = [(draw.choice("suaux"), draw.choice((None, None, None, "truncated", "blank", "duplicate"))) for _ in range(n)]
        whole, parts, edits = Repair(), Repair(), ""
        for role, fault in turns:
            whole.read(role, fault)
            parts.read(role, fault)
            edits += parts.settled()
        found = whole.rest()
        assert found == edits + parts.rest()
        assert found == cheapest(turns)[1]


def test_sequences_compare_like_their_strings():
    draw, nodes = random.Random(2), [(Edits(None, ""), "")]
    for _ in range(400):
        node, text = draw.choice(nodes[-8:])
        edit = draw.choice("DK")
        nodes.append((Edits(node, edit), text + edit))
    for (a, x), (b, y) in itertools.product(draw.sample(nodes, 80), repeat=2):
        assert comes_first(a, b) == (x < y)
        assert a.hash != b.hash or a.size != b.size or alike(a, b) == (x == y)


def test_equal_hashes_of_other_edits_are_noticed(monkeypatch):
    monkeypatch.setattr(conversations, "_PRIME", 1)
    test_sequences_compare_like_their_strings()


@pytest.mark.parametrize("rows_at_once", [1, 3, 10000])
def test_repaired_conversations(spark, rows_at_once):
    draw = random.Random(3)
    rows = [(c, t if draw.random() < 0.95 else None, draw.choice(("user", "assistant", "assistant", "system", "tool", None)), draw.choice(("Yes.", "No", "", None, " \t", f"Number {t}!")))
            for c in [*range(60), None] for t in range(draw.randrange(1, 5))]
    rows += [(100, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(200) if t != 50]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    try:
        repaired = conversations.repair_conversations(turns)
        got = {r.conv_id: r for r in conversations.audit_conversations(repaired).collect()}
        steps = sorted(repaired.collect(), key=lambda r: (str(r.conv_id), r.step))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert set(got) == {c for c, *_ in rows}
    for c, found in got.items():
        own = sorted(((t, r or "", x or "") for i, t, r, x in rows if i == c), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        faults = ["blank" if not x.strip() else "duplicate" if (r, x) in [o[1:] for o in own[:i]] else None if x[-1] in ".!?" else "truncated" for i, (_, r, x) in enumerate(own)]
        assert [found[f] for f in conversations.FAULTS] == [faults.count(f) for f in conversations.FAULTS]
        numbers = {t for t, *_ in own if t is not None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert found.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        if len(own) < 5:
            assert (found.cost, found.audit) == cheapest([(r[:1] or " ", f) for (_, r, _), f in zip(own, faults)])
        kept = [(r.new_role, r.text) for r in steps if r.conv_id == c and r.edit != "D"]
        assert LEGAL.fullmatch("".join(r[0] for r, _ in kept))
        assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest()
        assert [(r.turn, r.role, r.text) for r in steps if r.conv_id == c and r.edit != "I"] == own
    assert got[100].gaps == 1 and got[100].audit.count("K") >= 198


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.audit_conversations(conversations.repair_conversations(nothing)).count() == 0
