"""Least-cost repair of conversations by weighted interval parsing (CYK).

A sound conversation has a system turn or none, then user and assistant turns in
alternation: s?(ua)+, or nothing. The states between turns are START, SYSTEM, USER
and ASSISTANT, by the turn before. The repair grammar has a symbol [p q] for every
two states, meaning rows and edits that lead from p to q, with the rules

    [p q] -> [p r] [r q]        and        [p q] -> an edit of one row.

The cell of a span holds for each symbol the least (cost, audit), an audit being the
initials of its edits. Rows are closed under insertion after them, then neighbouring
spans are combined bottom-up, doubling their length. One split per span is enough:
all splits of a span give the same cell, as the grammar is regular. Nor does a tie
depend on what follows: of two audits over the same rows at the same cost, neither
begins with the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import new_run_folder, share_package

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a turn, by the state before it and the turn's initial.
TURNS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (START, ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")
RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

Cell = dict[tuple[int, int], tuple[int, str]]

ORDER = ("conv_id", "turn", "role", "text_hash")
PIECE = (
    "conv_id long, piece long, rows long, first_turn long, last_turn long, turns long, blank long, duplicate long, "
    "truncated long, illegal long, first string, last string, cell map<string, string>"
)
HEADER = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def expected_turn(state: int) -> str:
    """The role of an inserted or renamed turn after `state`."""
    return "assistant" if state == USER else "user"


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, audit + rest)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """No row at all: any number of inserted turns."""
    one: Cell = {(p, p): (0, "") for p in STATES}
    one |= {(p, TURNS[p, expected_turn(p)[0]]): (INSERT, "I") for p in STATES}
    return combine(one, one)  # two insertions reach every state that can be reached


INSERTIONS = _insertions()


@lru_cache(maxsize=1 << 12)
def row_cell(initial: str, fault: str | None) -> Cell:
    """One row under each possible edit, closed under insertion after it."""
    edits: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if fault not in (BLANK, DUPLICATE):
        extra = UNFINISHED if fault == TRUNCATED else 0
        for p in STATES:
            edits[p, TURNS[p, expected_turn(p)[0]]] = (RENAME + extra, "R")
            if (p, initial) in TURNS:
                edits[p, TURNS[p, initial]] = (extra, "K")
    return combine(edits, INSERTIONS)


def span_cell(cells: list[Cell]) -> Cell:
    """The cell of consecutive spans, combined bottom-up by length."""
    while len(cells) > 1:
        cells = [combine(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0] if cells else {(p, p): (0, "") for p in STATES}


@lru_cache(maxsize=1 << 16)
def _short_span(rows: tuple[tuple[str, str | None], ...]) -> Cell:
    return span_cell([row_cell(*row) for row in rows])


def best_repair(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, ties to the least audit."""
    whole = combine({(START, q): best for (p, q), best in INSERTIONS.items() if p == START}, cell)
    return min(best for (_, q), best in whole.items() if q in SOUND_ENDS)


AT_ONCE = 64


class _Piece:
    """Consecutive rows of one conversation, summed up as they come."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.rows, self.turns, self.illegal = conv_id, 0, 0, 0
        self.first_turn = self.last_turn = None
        self.first = self.last = ""
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.spans: list[Cell] = []
        self.waiting: list[tuple[str, str | None]] = []

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if self.rows:
            self.illegal += self.last + initial not in SOUND_PAIRS
        else:
            self.first = initial
        self.rows, self.last = self.rows + 1, initial
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        self.waiting.append((initial, fault))
        if len(self.waiting) == AT_ONCE:
            self.close()

    def close(self) -> Cell:
        if self.waiting:
            self.spans.append(_short_span(tuple(self.waiting)))
            self.waiting = []
        return span_cell(self.spans)

    def row(self, piece: int) -> dict:
        cell = {f"{p}{q}": f"{cost} {audit}" for (p, q), (cost, audit) in self.close().items()}
        return {
            "conv_id": self.conv_id, "piece": piece, "rows": self.rows, "first_turn": self.first_turn, "last_turn": self.last_turn,
            "turns": self.turns, **self.faults, "illegal": self.illegal, "first": self.first, "last": self.last, "cell": cell,
        }


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


_LONGS = ("conv_id", "piece", "rows", "first_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "illegal")
PIECE_ARROW = pa.schema([*((n, pa.int64()) for n in _LONGS), ("first", pa.string()), ("last", pa.string()), ("cell", pa.map_(pa.string(), pa.string()))])
HEADER_ARROW = pa.schema([*((n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order to one piece per conversation; a long one may lie in several tasks."""

    def pieces() -> Iterator[dict]:
        piece, place = None, TaskContext.get().partitionId()
        for conv_id, turn, initial, fault in _rows(batches):
            if piece is None or piece.conv_id != conv_id:
                if piece is not None:
                    yield piece.row(place)
                piece = _Piece(conv_id)
            piece.add(turn, initial, fault)
        if piece is not None:
            yield piece.row(place)

    yield from _batches(pieces(), PIECE_ARROW)


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in order to one header per conversation."""

    def headers() -> Iterator[dict]:
        held: list[dict] = []
        for row in _rows(batches):
            piece = dict(zip(PIECE_ARROW.names, row, strict=True))
            if held and held[0]["conv_id"] != piece["conv_id"]:
                yield _header(held)
                held = []
            held.append(piece)
        if held:
            yield _header(held)

    yield from _batches(headers(), HEADER_ARROW)


def _header(pieces: list[dict]) -> dict:
    filled = [p for p in pieces if p["rows"]]
    illegal = sum(p["illegal"] for p in filled) + sum(a["last"] + b["first"] not in SOUND_PAIRS for a, b in zip(filled, filled[1:], strict=False))
    dated = [p for p in filled if p["turns"]]
    turns = sum(p["turns"] for p in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:], strict=False))
    cells = [{(int(key[0]), int(key[1])): (int(cell.split(" ")[0]), cell.split(" ")[1]) for key, cell in p["cell"]} for p in filled]
    cost, audit = best_repair(span_cell(cells))
    return {
        "conv_id": pieces[0]["conv_id"],
        "gaps": dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0,
        **{fault: sum(p[fault] for p in filled) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": illegal,
        "cost": cost,
        "audit": audit,
    }


REPAIRED = "conv_id long, place long, role string, text string"


def repaired_rows(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Apply an audit to a conversation's (role, text) rows."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = expected_turn(state)
        state = TURNS[state, role[:1]]
        yield role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, Iterator[tuple[str, str]]]]:
    """Each conversation's id, audit and rows, one conversation after another."""
    rows = _rows(batches)
    ahead = next(rows, None)

    def own(conv_id: int | None) -> Iterator[tuple[str, str]]:
        nonlocal ahead
        ahead = next(rows, None)
        while ahead is not None and ahead[0] == conv_id and ahead[1] is None:
            yield ahead[2], ahead[3]
            ahead = next(rows, None)

    while ahead is not None:
        conv_id, audit = ahead[0], ahead[1]
        turns = own(conv_id)
        yield conv_id, audit, turns
        for _ in turns:  # deleted rows at the end, which nobody asked for
            pass


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[dict]:
        for conv_id, audit, rows in _conversations(batches):
            digest, between = hashlib.sha256(), b""
            for role, text in repaired_rows(audit, rows):
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    yield from _batches(found(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[dict]:
        for conv_id, audit, rows in _conversations(batches):
            for place, (role, text) in enumerate(repaired_rows(audit, rows)):
                yield {"conv_id": conv_id, "place": place, "role": role, "text": text}

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    yield from _batches(found(), schema)


def _fault(text: Column, seen_before: Column) -> Column:
    """The first fault of a turn: it has no characters, it repeats an earlier one, or it ends inside a sentence."""
    last = F.regexp_extract(text, "([^\\x20\\x09-\\x0D])[\\x20\\x09-\\x0D]*\\z", 1)
    return F.when(last == "", BLANK).when(seen_before, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)


def _is_copy() -> Column:
    """Puts a turn before its copies of the same number."""
    return F.coalesce(F.col("fault") == DUPLICATE, F.lit(False))


class ConversationRepair:
    """Repairs of all conversations in a table of turns (conv_id, turn, role, text).

    `report` has a row per conversation: gaps in the turn numbers, turns by their
    first fault (blank, duplicate, truncated), illegal neighbours, the cost of the
    cheapest repair and its audit. Turns are kept (K, free), renamed to user or
    assistant (R, 3), deleted (D, 4; blank and duplicate ones always) or inserted
    without text (I, 3); a truncated turn that stays costs 3 more.

    Turns are taken in order of their number, null first, then of role and of a hash of the text.
    Null roles and texts count as one space. Rows without a conversation count as one
    conversation. `conversations` may name further ids to report, such as those that
    have lost all turns. Other columns are ignored.

    A long conversation is parsed in several tasks. Its repaired turns then pass
    through one task in order, one at a time, as a digest of them needs.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None) -> None:
        spark = turns.sparkSession
        share_package(spark)
        role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
        rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
        earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
        marked = rows.withColumn("fault", _fault(F.col("text"), earlier)).withColumn("text_hash", F.xxhash64("text"))
        path = new_run_folder(spark, "conversations")
        marked.write.parquet(path)
        self.rows = spark.read.parquet(path)

        lined_up = self.rows.orderBy(*ORDER, _is_copy()).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
        pieces = lined_up.mapInArrow(_parse, PIECE)
        if conversations is not None:
            ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            pieces = pieces.unionByName(ids.select("conv_id", F.lit(-1).cast("long").alias("piece"), F.lit(0).cast("long").alias("rows")), allowMissingColumns=True)
        path = new_run_folder(spark, "repairs")
        pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(_join_pieces, HEADER).write.parquet(path)
        self.report = spark.read.parquet(path)

    def _with_audits(self) -> DataFrame:
        """Each conversation's audit, followed by its rows in order."""
        none = F.lit(None).cast("string")
        audits = self.report.select("conv_id", "audit", none.alias("role"), none.alias("text"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("long").alias("text_hash"), none.alias("fault"), F.lit(0).alias("kind"))
        rows = self.rows.select("conv_id", none.alias("audit"), "role", "text", "turn", "text_hash", "fault", F.lit(1).alias("kind"))
        both = audits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER[1:], _is_copy())
        return both.select("conv_id", "audit", "role", "text")

    def repaired(self) -> DataFrame:
        """The repaired conversations: conv_id, place from 0, role and text."""
        return self._with_audits().mapInArrow(_repairs, REPAIRED)

    def digests(self) -> DataFrame:
        """conv_id and the SHA-256 of the repaired turns as `role:text` lines."""
        return self._with_audits().mapInArrow(_digests, "conv_id long, repaired_sha256 string")

    def report_with_digests(self) -> DataFrame:
        """`report` with the digest of each repaired conversation."""
        digests = self.digests().withColumnRenamed("conv_id", "repaired_id")
        joined = self.report.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")))
        return joined.drop("repaired_id")
