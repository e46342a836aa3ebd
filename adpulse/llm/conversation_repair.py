"""Repair the turn structure of conversations at the least cost.

A sound conversation is one optional system turn and then user and assistant
turns in alternation, ending with the assistant.  Turns can be kept, given
another role, deleted or inserted.

Every turn is a symbol for its role and its fault.  What a stretch of turns can
cost is a small min-plus matrix: for each role before and after the stretch the
cheapest edits and their record.  Re-Pair finds the stretches that many
conversations share, and each gets its matrix once, from those of its two parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import saved

KEEP, DELETE, INSERT, REROLE = "KDIR"
COSTS = {KEEP: 0, DELETE: 4, INSERT: 3, REROLE: 3}
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

# What came last: nothing, a system, a user or an assistant turn.  A
# conversation may end at the first and the last of these.
STATES = range(4)
COMPLETE = (0, 3)
INITIALS = " sua"
FOLLOWS = {1: (0,), 2: (0, 1, 3), 3: (2,)}
ROLES = {2: "user", 3: "assistant"}

# A record of edits: text, or two records one after the other.
Rope = str | tuple["Rope", "Rope"]
Row = dict[int, tuple[int, Rope]]
Matrix = dict[int, Row]


def letters(rope: Rope) -> Iterator[str]:
    open_ = [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            yield from part
        else:
            open_ += part[::-1]


def _put(row: Row, state: int, cost: int, rope: Rope) -> None:
    """Keep the cheaper edits, among equals those whose record comes first.

    No record is the start of an equally dear one, so what follows them never
    changes which comes first.
    """
    if state in row:
        if cost > row[state][0]:
            return
        if cost == row[state][0]:
            order = next((a < b for a, b in zip(letters(rope), letters(row[state][1])) if a != b), False)
            if not order:
                return
    row[state] = cost, rope


def after(row: Row, matrix: Matrix) -> Row:
    """What a row of a matrix becomes when ``matrix`` follows."""
    out: Row = {}
    for middle, (cost, rope) in row.items():
        for state, (more, then) in matrix.get(middle, {}).items():
            _put(out, state, cost + more, (rope, then) if rope and then else rope or then)
    return out


def times(first: Matrix, second: Matrix) -> Matrix:
    return {state: after(row, second) for state, row in first.items()}


def _steps(edit: str, role: int, extra: int = 0) -> Iterator[tuple[int, int, int, str]]:
    for before in FOLLOWS[role]:
        yield before, role, COSTS[edit] + extra, edit


def _matrix(steps: Iterable[tuple[int, int, int, str]]) -> Matrix:
    out: Matrix = {state: {} for state in STATES}
    for before, state, cost, rope in steps:
        _put(out[before], state, cost, rope)
    return out


NOTHING = _matrix((s, s, 0, "") for s in STATES)
# Up to two insertions; more would come back to where they started.
INSERTED = _matrix([(s, s, 0, "") for s in STATES] + [step for role in ROLES for step in _steps(INSERT, role)])
INSERTED = times(INSERTED, INSERTED)

# Symbols of turns: 1 must go; then four for each initial, and four if truncated.
MUST_GO = 1


def turn_matrix(symbol: int) -> Matrix:
    """The edits of one turn, with insertions before it."""
    steps = [(s, s, COSTS[DELETE], DELETE) for s in STATES]
    if symbol != MUST_GO:
        extra = TRUNCATED_COST * ((symbol - 2) // 4)
        initial = (symbol - 2) % 4
        steps += _steps(KEEP, initial, extra) if initial else []
        steps += [step for role in ROLES for step in _steps(REROLE, role, extra)]
    return times(INSERTED, _matrix(steps))


TURNS = {symbol: turn_matrix(symbol) for symbol in range(1, 10)}


def re_pair(row: np.ndarray, symbols: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol until none repeats.

    Rule ``i`` makes the symbol ``symbols + i``.  Zeros separate and never pair.
    """
    rules: list[tuple[int, int]] = []
    while len(row) > 1:
        pairs = np.where((row[:-1] > 0) & (row[1:] > 0), row[:-1] << 32 | row[1:], 0)
        found, uses = np.unique(pairs[pairs > 0], return_counts=True)
        if not len(found) or uses.max() < 2:
            break
        pair = int(found[uses.argmax()])
        at = np.flatnonzero(pairs == pair)
        # In a run of equal symbols every second pair overlaps the one before.
        count = np.arange(len(at))
        new = np.append(True, np.diff(at) != 1)
        at = at[(count - np.maximum.accumulate(np.where(new, count, 0))) % 2 == 0]
        row = row.copy()
        row[at] = symbols + len(rules)
        row = np.delete(row, at + 1)
        rules.append((pair >> 32, pair & 0xFFFFFFFF))
    return row, rules


PLACE = ["conv_id", "turn", "role", "h1", "h2"]
PLANNED = ("conv_id long, turn long, role string, h1 long, h2 long, piece long, blank long, duplicate long, "
           "truncated long, costs array<long>, audits array<string>")


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matrix of every conversation, in pieces where a batch ends within it.

    A batch has its own grammar.  Its first piece may continue a conversation and
    has a matrix row for every state; the others start from nothing.
    """
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        times_seen = batch["n"].to_numpy()
        conv = np.repeat(batch["conv_id"].fill_null(0).to_numpy(), times_seen)
        none = np.repeat(batch["conv_id"].is_null().to_numpy(zero_copy_only=False), times_seen)
        initial = np.array([INITIALS.find(r[:1] or " ") for r in batch["role"].to_pylist()]).clip(0)
        blank, open_, first = (batch[c].to_numpy(zero_copy_only=False) for c in ("blank", "open", "first"))
        source = np.repeat(np.arange(batch.num_rows), times_seen)
        again = np.append(False, source[1:] == source[:-1]) | ~first[source]
        blank = blank[source]
        duplicate, truncated = again & ~blank, open_[source] & ~again & ~blank
        symbol = np.where(blank | again, MUST_GO, 2 + initial[source] + 4 * truncated)
        starts = np.flatnonzero(np.append(True, (conv[1:] != conv[:-1]) | (none[1:] != none[:-1])))
        row, rules = re_pair(np.insert(symbol, starts, 0), len(TURNS) + 1)
        known = dict(TURNS)
        for a, b in rules:
            known[len(known) + 1] = times(known[a], known[b])
        costs, audits = [], []
        for i, stretch in enumerate(np.split(row, np.flatnonzero(row == 0))[1:]):
            total = NOTHING if i == 0 else {0: NOTHING[0]}
            for s in stretch[1:].tolist():
                total = times(total, known[s])
            entries = [r.get(state) for r in total.values() for state in STATES]
            costs.append([e[0] if e else None for e in entries])
            audits.append(["".join(letters(e[1])) if e else None for e in entries])
        place = {c: batch[c].take(pa.array(source[starts])) for c in PLACE}
        sums = {name: np.add.reduceat(flags.astype(np.int64), starts)
                for name, flags in (("blank", blank), ("duplicate", duplicate), ("truncated", truncated))}
        yield pa.RecordBatch.from_pydict({
            **place, "piece": np.full(len(starts), number), **sums,
            "costs": pa.array(costs, pa.list_(pa.int64())), "audits": pa.array(audits, pa.list_(pa.string()))})


class Repair:
    """One conversation: first the pieces of its plan arrive, then its turns in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.total: Row = {0: (0, "")}
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.cost, self.audit, self.edits = 0, None, iter("")
        self.state, self.illegal, self.initial = 0, 0, None
        self.first = self.last = None
        self.turns = 0

    def plan(self, row: dict) -> None:
        entries = list(zip(row["costs"], row["audits"]))
        matrix = {i // 4: {s: e for s, e in enumerate(entries[i:i + 4]) if e[0] is not None}
                  for i in range(0, len(entries), 4)}
        self.total = after(self.total, matrix)
        for name in self.counts:
            self.counts[name] += row[name]

    def decide(self) -> None:
        best: Row = {}
        for state, (cost, rope) in after(self.total, INSERTED).items():
            if state in COMPLETE:
                _put(best, 0, cost, rope)
        self.cost, rope = best[0]
        self.audit = "".join(letters(rope))
        self.edits = iter(self.audit)

    def _turn(self, text: str, role: str | None = None) -> tuple[str, str]:
        """One turn of the result; without a role it is the one that has to follow."""
        self.state = INITIALS.index(role[0]) if role else 3 if self.state == 2 else 2
        return role or ROLES[self.state], text

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, str]]:
        """The turns of the result up to and with this one."""
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        for edit in self.edits:
            if edit == INSERT:
                yield self._turn("")
                continue
            if edit != DELETE:
                yield self._turn(text, role if edit == KEEP else None)
            return

    def rest(self) -> Iterator[tuple[str, str]]:
        return (self._turn("") for _ in self.edits)

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


def _sorted_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Plans and turns of each conversation together: known ids, plan pieces, turns in order."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    h1 = F.xxhash64("text")
    rows = rows.withColumns({"h1": h1, "h2": F.xxhash64(F.lit("again"), "text")})
    light = saved(rows.select(*PLACE, (bare == "").alias("blank"),
                              (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open"))
                  .groupBy(*PLACE, "blank", "open").agg(F.count(F.lit(1)).alias("n")), "turns")
    # The first of equal turns is found by grouping alone, so one turn repeated
    # in most of a long conversation meets in no task.
    same = ["conv_id", "role", "h1", "h2"]
    first = (light.groupBy(*same).agg(F.min(F.struct("turn")).alias("f"), F.first("blank").alias("blank"),
                                      F.first("open").alias("open"))
             .select("conv_id", F.col("f.turn").alias("turn"), "role", "h1", "h2", "blank", "open",
                     F.lit(0).cast("long").alias("n"), F.lit(True).alias("first")))
    marked = (light.withColumn("first", F.lit(False)).unionByName(first)
              .groupBy(*PLACE, "blank", "open").agg(F.sum("n").alias("n"), F.max("first").alias("first")))
    plans = (marked.repartitionByRange(*PLACE).sortWithinPartitions(*PLACE).mapInArrow(_plan, PLANNED)
             .withColumn("kind", F.lit(1)))
    out = plans.unionByName(rows.withColumn("kind", F.lit(2)), allowMissingColumns=True)
    if conversations is not None:
        out = out.unionByName(conversations.select("conv_id").distinct().withColumn("kind", F.lit(0)),
                              allowMissingColumns=True)
    return out.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *PLACE[1:], "piece")


def _replay(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Repair, tuple[str, str] | None]]:
    """Every conversation with the turns of its result, one by one, and None at its end."""
    now: Repair | None = None

    def end() -> Iterator[tuple[Repair, tuple[str, str] | None]]:
        if now.audit is None:
            now.decide()
        yield from ((now, turn) for turn in now.rest())
        yield now, None

    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now.conv_id:
                if now is not None:
                    yield from end()
                now = Repair(row["conv_id"])
            if row["kind"] == 1:
                now.plan(row)
            elif row["kind"] == 2:
                if now.audit is None:
                    now.decide()
                yield from ((now, turn) for turn in now.add(row["turn"], row["role"], row["text"]))
    if now is not None:
        yield from end()


OUTPUT_ROWS = 1000


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``[conv_id, place, role, text]``: the repaired conversations, turn by turn from place 0.

    See :func:`repair_conversations`.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, place = [], 0
        for repair, turn in _replay(batches):
            if turn is None:
                place = 0
                continue
            out.append({"conv_id": repair.conv_id, "place": place, "role": turn[0], "text": turn[1]})
            place += 1
            if len(out) == OUTPUT_ROWS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _sorted_rows(turns, None).mapInArrow(run, "conv_id long, place long, role string, text string")


SUMMARY = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(),
           "truncated": pa.int64(), "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
           "repaired_sha256": pa.string()}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``[conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256]``.

    ``turns`` has ``conv_id, turn, role, text``; a NULL role or text is one
    space.  Turns go by number, NULL first, then by role and a hash of the text.
    ``gaps`` counts numbers missing between the first and the last.  A turn
    without a visible sign is ``blank``, one whose role and text came before a
    ``duplicate``, one that does not end like a sentence ``truncated``; the first
    of these that holds counts.  ``illegal`` counts neighbours out of order.

    ``audit`` lists the cheapest edits: K keeps a turn, R gives it the role that
    has to follow, D deletes it, I inserts an empty one; equally cheap ones go by
    the alphabet.  Blank and repeated turns must go, and truncated ones cost
    extra unless they go.  ``repaired_sha256`` digests the result's ``role:text``
    lines.

    Every id of ``turns`` has one row, NULL being an id of its own, and so has
    every id of ``conversations``, with zeros and an empty audit if it has no
    turns.  A conversation of any length is planned in pieces by many tasks; only
    its digest, which must see the text in order, is one task's stream.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, out = pa.schema(SUMMARY.items()), []
        digest, lines = hashlib.sha256(), 0
        for repair, turn in _replay(batches):
            if turn is not None:
                digest.update("{}{}:{}".format("\n" if lines else "", *turn).encode("utf-8"))
                lines += 1
                continue
            out.append({"conv_id": repair.conv_id, "gaps": repair.gaps, **repair.counts, "illegal": repair.illegal,
                        "cost": repair.cost, "audit": repair.audit, "repaired_sha256": digest.hexdigest()})
            digest, lines = hashlib.sha256(), 0
            if len(out) == OUTPUT_ROWS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    return _sorted_rows(turns, conversations).mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, repaired_sha256 string")
