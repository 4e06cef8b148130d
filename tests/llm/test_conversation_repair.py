"""Repairs against trying every sequence of edits."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
import xxhash

from tabflow.llm.conversation_repair import ConversationRepair, best_repair, row_cell, span_cell

SOUND = re.compile("(s?(ua)+)?")


def _cheapest(rows):
    """Cheapest (cost, audit) over (initial, fault) rows, by searching edits in order of cost and audit."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit
        # What follows depends on the last role only, and on whether there is one.
        if (at, roles[-1:]) in done or not SOUND.fullmatch(roles + {"": "", "s": "ua", "u": "a", "a": ""}.get(roles[-1:], "!")):
            continue
        done.add((at, roles[-1:]))
        steps = [(3, "I", at, role) for role in "ua"]
        if at < len(rows):
            initial, fault = rows[at]
            steps.append((4, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [(extra, "K", at + 1, initial), *((3 + extra, "R", at + 1, role) for role in "ua")]
        for more, edit, then, role in steps:
            heapq.heappush(queue, (cost + more, audit + edit, then, roles + role))
    raise AssertionError


def test_every_short_conversation():
    kinds = [("s", None), ("u", None), ("a", None), ("a", "truncated"), ("x", None), ("u", "blank")]
    for n in range(5):
        for rows in itertools.product(kinds, repeat=n):
            assert best_repair(span_cell([row_cell(*r) for r in rows])) == _cheapest(rows), rows


def test_longer_conversations():
    rng = random.Random(2)
    for _ in range(300):
        rows = [(rng.choice("suuaa?"), rng.choice([None, None, "truncated", "duplicate"])) for _ in range(rng.randint(5, 14))]
        assert best_repair(span_cell([row_cell(*r) for r in rows])) == _cheapest(rows), rows


def _hash(text):
    value = xxhash.xxh64(text.encode(), seed=42).intdigest()
    return value - (value >> 63 << 64)


def _expected(turns):
    seen, rows = set(), []
    filled = [(turn, role or " ", " " if text is None else text) for turn, role, text in turns]
    for turn, role, text in sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, t[1], _hash(t[2]))):
        body = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((turn, role, text, fault))
    numbers = {r[0] for r in rows} - {None}
    faults = [sum(r[3] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, audit = _cheapest([(r[1][0], r[3]) for r in rows])
    left, out = iter(rows), []
    for edit in audit:
        row = None if edit == "I" else next(left)
        if edit != "D":
            role = row[1] if edit == "K" else "assistant" if out and out[-1].startswith("u") else "user"
            out.append(f"{role}:{row[2] if row else ''}")
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit, digest), out


@pytest.mark.parametrize("partitions", [1, 7])
def test_table_of_odd_conversations(spark, partitions):
    # Made-up chat turns with gaps, nulls, repeats, unknown roles and one conversation that holds most rows.
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "x y.  ", "é😀.", "1"]
    talks = {k: [] for k in range(40)}
    for k in range(400):
        conv = 0 if k % 2 else rng.randrange(38)
        role = rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None])
        turn = rng.choice([None, *range(2000)]) if conv == 0 else rng.choice([None, *range(12)])
        text = f"{rng.random()}." if conv == 0 and k % 3 else rng.choice([*texts, "", None])
        talks[conv].append((turn, role, text))
    rows = [(conv, *t, 1) for conv, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repair = ConversationRepair(table, spark.createDataFrame([(k,) for k in talks], "conv_id long"))
        found = {r.conv_id: tuple(r)[1:] for r in repair.report_with_digests().collect()}
        left = {k: [] for k in talks}
        for r in repair.repaired().orderBy("conv_id", "place").collect():
            left[r.conv_id].append(f"{r.role}:{r.text}")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {k: _expected(turns) for k, turns in talks.items()}
    assert found == {k: row for k, (row, _) in expected.items()}
    assert left == {k: out for k, (_, out) in expected.items()}


def test_a_copy_follows_its_turn(spark):
    # Made-up turns: the first one ends inside a sentence and is repeated under the same number.
    rows = [(1, 0, "user", "and then"), (1, 0, "user", "and then"), (1, 1, "assistant", "Yes.")]
    found = ConversationRepair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).report.first()
    assert (found.duplicate, found.truncated, found.cost, found.audit) == (1, 1, 7, "KDK")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert ConversationRepair(empty).report_with_digests().count() == 0
