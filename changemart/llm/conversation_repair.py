"""Repair the structure of conversations at least cost.

A sound conversation has turns of a user and an assistant in alternation, the
user first and the assistant last, perhaps after one system turn; or it has no turns.
Turns may be kept, given another role or deleted, and empty ones inserted. Blank
turns and turns said before must go, and a turn that breaks off costs more if it stays.

This is an edit distance to a small automaton, computed with tables of blocks
as the Four Russians did. A column of the distance matrix holds, for every state of
the automaton, the least cost of repairing the rest of the conversation. Less
its smallest entry, a column is one of few vectors, so for every vector and
every block of turns the vector before the block is looked up instead of
computed. Costs are taken from the end on, hence the vectors suffice to choose the
edits from the front: within a block they are expanded backwards, and the first edit
in the alphabet that keeps the cost least is taken.

Conversations may be of any length. Turns are sorted across tasks and cut into
fragments; a fragment says for every vector behind it which one results before
it, so fragments are repaired independently once these are chained.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.steps import SPACES, WORD_PATTERN, written

DELETE, INSERT, REROLE = 3, 2, 2
BROKEN_OFF = 1
#: States: nothing yet, after the system, after a user, after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn of a role leads to, by the state before it.
TURNS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "?": {}}
#: The state after the one user or assistant turn that is allowed.
NEXT = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
#: What a repair depends on, one symbol a turn: the role's letter, for a turn that breaks off its capital; x must go.
SYMBOLS = "sua?SUA!x"
BLOCK = 4
#: Turns of a fragment.
FRAGMENT = 1024


def role_letter(role: str | None) -> str:
    return role[0] if role and role[0] in "sua" else "?"


def symbol(role: str, fault: str) -> str:
    """What a repair depends on, from a role's letter and a fault."""
    return "x" if fault in (BLANK, DUPLICATE) else SYMBOLS[SYMBOLS.index(role) + 4 * (fault == TRUNCATED)]


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs by state when turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


#: Costs after the last turn: only an assistant may end a conversation.
END = with_inserts([0, 99, 99, 0])


def edits_of(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of the edits that take one turn, in the order of the alphabet."""
    yield "D", DELETE, state
    if symbol != "x":
        place = SYMBOLS.index(symbol)
        extra, role = BROKEN_OFF * (place >= 4), SYMBOLS[place % 4]
        if state in TURNS[role]:
            yield "K", extra, TURNS[role][state]
        yield "R", REROLE + extra, NEXT[state]


def costs_before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs by state before a turn, from those after it."""
    return with_inserts([min(cost + after[then] for _, cost, then in edits_of(symbol, state)) for state in range(4)])


class BlockTables:
    """For every normalised cost vector and block of turns: the vector before the block.

    Vectors are numbered; number 0 is the one after the last turn.
    """

    def __init__(self) -> None:
        def normal(costs: tuple[int, ...]) -> tuple[int, ...]:
            return tuple(c - min(costs) for c in costs)

        self.vectors = [normal(END)]
        steps = []
        for vector in self.vectors:  # grows until no turn leads to a new vector
            row = [normal(costs_before(symbol, vector)) for symbol in SYMBOLS]
            self.vectors += [v for v in dict.fromkeys(row) if v not in self.vectors]
            steps.append([self.vectors.index(v) for v in row])
        self.step = np.array(steps, np.int16)
        self.before = self.step
        for _ in range(BLOCK - 1):  # one more turn in front of the block
            self.before = self.step[self.before].transpose(0, 2, 1).reshape(len(self.vectors), -1)
        self.known: dict[tuple[str, int, int], tuple[str, int, int]] = {}

    def vector_before(self, block: str, after: int) -> int:
        if len(block) == BLOCK:
            number = 0
            for symbol in block:
                number = number * len(SYMBOLS) + SYMBOLS.index(symbol)
            return int(self.before[after, number])
        for symbol in reversed(block):
            after = int(self.step[after, SYMBOLS.index(symbol)])
        return after

    def borders(self, blocks: list[str], after: int) -> list[int]:
        """The vectors before every block, and the one behind the last."""
        found = [after]
        for block in reversed(blocks):
            found.append(self.vector_before(block, found[-1]))
        return found[::-1]

    def expanded(self, block: str, after: int, state: int) -> tuple[str, int, int]:
        """Edits of one block, their cost, and the state behind it."""
        key = (block, after, state)
        if key not in self.known:
            columns = [self.vectors[after]]
            for symbol in reversed(block):
                columns.append(costs_before(symbol, columns[-1]))
            columns.reverse()
            letters, total = "", 0
            for i, symbol in enumerate(block):
                while len(letters.replace("I", "")) == i:
                    edits = [(letter, cost, to, columns[i + 1][to]) for letter, cost, to in edits_of(symbol, state)]
                    edits.append(("I", INSERT, NEXT[state], columns[i][NEXT[state]]))
                    letter, cost, to, _ = min(e for e in edits if e[1] + e[3] == columns[i][state])
                    letters, total, state = letters + letter, total + cost, to
            self.known[key] = letters, total, state
        return self.known[key]

    def repair(self, turns: str, after: int = 0, state: int = EMPTY, last: bool = True) -> tuple[str, int, int]:
        """Edits of a fragment, their cost, and the state behind it.

        ``after`` is the vector behind the fragment, ``state`` the one before it. Of
        the cheapest sequences of edits, the first in the alphabet is returned.
        """
        blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
        letters, total = [], 0
        for block, border in zip(blocks, self.borders(blocks, after)[1:]):
            found, cost, state = self.expanded(block, border, state)
            letters.append(found)
            total += cost
        while last and END[state]:
            letters.append("I")
            total, state = total + INSERT, NEXT[state]
        return "".join(letters), total, state

    def summary(self, turns: str) -> tuple[list[int], list[int]]:
        """For every vector behind a fragment: the vector before it, and the state behind it by the state before it."""
        blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
        vectors = range(len(self.vectors))
        return (
            [self.borders(blocks, after)[0] for after in vectors],
            [self.repair(turns, after, state, last=False)[2] for after in vectors for state in range(4)],
        )


@lru_cache(1)
def tables() -> BlockTables:
    """The worker's tables, which later tasks go on using."""
    return BlockTables()


def apply_edits(letters: str, roles: list, texts: list, state: int) -> list[dict[str, str | None]]:
    """The turns that the edits of a fragment leave."""
    turns, row = [], 0
    for letter in letters:
        if letter in "IR":
            state = NEXT[state]
            turns.append({"role": NAMES[state], "text": texts[row] if letter == "R" else ""})
        elif letter == "K":
            state = TURNS[role_letter(roles[row])][state]
            turns.append({"role": roles[row], "text": texts[row]})
        row += letter != "I"
    return turns


def chained(fragments: pd.DataFrame) -> pd.DataFrame:
    """The vector behind every fragment of one conversation, and the state before it."""
    fragments = fragments.sort_values("fragment")
    after, behind = 0, []
    for vectors in reversed(fragments["vectors"].tolist()):
        behind.append(after)
        after = int(vectors[after])
    behind.reverse()
    state, before = EMPTY, []
    for vector, states in zip(behind, fragments["states"]):
        before.append(state)
        state = int(states[4 * vector + state])
    last = [False] * (len(fragments) - 1) + [True]
    return pd.DataFrame({"fragment": fragments["fragment"], "after": behind, "state": before, "last": last})


def with_faults(turns: DataFrame) -> DataFrame:
    """Every distinct row of (conv, turn, role, text) with its number of ``copies`` and the first copy's ``fault``.

    Turns with equal role and text are told by a digest, so the earliest of them is
    found without moving texts. It is then looked up as a row, not by what it
    says: a text that is said very often is spread over tasks.
    """
    keyed = turns.withColumn("said", F.md5(F.to_json(F.struct("role", "text")))).withColumn(
        "row", F.md5(F.concat_ws(":", "said", "turn"))
    )
    rows = keyed.groupBy("conv", "row").agg(
        *(F.first(c).alias(c) for c in ("turn", "role", "text", "said")), F.count("*").alias("copies")
    )
    first = (
        keyed.groupBy("conv", "said").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn", "row")).alias("first"))
        .select("conv", "first.row", F.lit(True).alias("new"))
    )
    text = F.coalesce("text", F.lit(""))
    fault = (
        F.when(~text.rlike(WORD_PATTERN), BLANK)
        .when(F.col("new").isNull(), DUPLICATE)
        .when(~F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return rows.join(first, ["conv", "row"], "left").select(
        "conv", "turn", "role", F.left("text", F.lit(64)).alias("beginning"), "said", "copies", fault.alias("fault"),
        F.when(~fault.isin(BLANK, DUPLICATE), F.col("text")).alias("text"),
    )


def cut_into_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of the sorted turns of a task; those that may be only a part of a conversation have a summary."""
    part, number, schema = TaskContext.get().partitionId(), 0, None
    conv, rows, complete = None, [], False

    def fragment(whole: bool) -> pa.RecordBatch:
        roles, texts, faults = zip(*rows)
        letters = "".join(map(role_letter, roles))
        turns = "".join(map(symbol, letters, faults))
        vectors, states = ([], []) if whole else tables().summary(turns)
        row = (conv, part << 32 | number, whole, letters, "".join(faults), turns, roles, texts, vectors, states)
        return pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip(row, schema)], schema=schema)

    for batch in batches:
        if schema is None:
            text, numbers = pa.string(), pa.list_(pa.int32())
            types = (batch.schema.field(0).type, pa.int64(), pa.bool_(), text, text, text, *[pa.list_(text)] * 2, numbers, numbers)
            schema = pa.schema(zip(("conv", "fragment", "whole", "role_letters", "faults", "symbols", "roles", "texts", "vectors", "states"), types))
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and key != conv:
                yield fragment(whole=complete)
                rows, number, complete = [], number + 1, True
            elif len(rows) == FRAGMENT:
                yield fragment(whole=False)
                rows, number, complete = [], number + 1, False
            conv = key
            rows.append(row)
    if rows:
        yield fragment(whole=False)


def repair_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        edits, costs, turns = [], [], []
        for symbols, roles, texts, after, state, last in zip(*(column.to_pylist() for column in batch.columns[4:])):
            letters, cost, _ = tables().repair(symbols, after, state, last)
            edits.append(letters)
            costs.append(cost)
            turns.append(apply_edits(letters, roles, texts, state))
        found = [pa.array(edits, pa.string()), pa.array(costs, pa.int64()), pa.array(turns, turn)]
        names = [*batch.schema.names[:4], "edits", "cost", "turns"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], *found], names)


def repaired(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The repaired conversations, in fragments of at most 1,024 turns.

    Columns: the conversation's id; ``fragment`` (fragments of a conversation follow
    each other in this order); of the turns before the repair ``role_letters`` (s, u, a,
    or ? for another role) and ``faults`` (b: blank; d: same role and text as an
    earlier turn; t: does not end in . ! or ?; -: none), a letter for every turn; ``edits``
    (D: deleted, I: inserted, K: kept, R: other role), their ``cost``; and ``turns``, the role
    and text of what results.

    Turns are taken in the order of their number, those without one first, equal
    numbers by role and text. A NULL text counts as blank, a NULL role as another
    role. Repeated rows are duplicates. A table without rows has no conversations.
    Other columns are ignored.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    narrow = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
    )
    order = ("conv", "turn", "role", "beginning", "said", "copy")
    ordered = (
        with_faults(narrow)
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv", "role", "text", F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    )
    fields = (
        f"conv {kind}, fragment long, whole boolean, role_letters string, faults string, symbols string, "
        "roles array<string>, texts array<string>, vectors array<int>, states array<int>"
    )
    fragments = written(ordered.mapInArrow(cut_into_fragments, fields), "conversations")
    places = (
        fragments.filter("not whole").select("conv", "fragment", "vectors", "states")
        .groupBy("conv").applyInPandas(chained, "fragment long, after int, state int, last boolean")
    )
    placed = fragments.join(places, "fragment", "left").select(
        F.col("conv").alias(conv_col), "fragment", "role_letters", "faults", "symbols", "roles", "texts",
        F.coalesce("after", F.lit(0)), F.coalesce("state", F.lit(EMPTY)), F.coalesce("last", F.lit(True)),
    )
    return placed.mapInArrow(
        repair_fragments,
        f"{conv_col} {kind}, fragment long, role_letters string, faults string, edits string, cost long, "
        "turns array<struct<role: string, text: string>>",
    )
