"""Repair of conversation structure with the fewest edits.

A conversation for training is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns are kept, dropped or given another role, and missing ones inserted, at the
least total cost. The costs to the end of a conversation, one per state of that pattern,
differ by bounded amounts, so shifted to a least value of 0 only a few vectors of them exist. Tables
made beforehand give the vector before every block of up to ``BLOCK`` turns from the one behind
it. A pass from the last turn to the first looks up one entry per full block; a pass
forwards expands each block from its end and takes, of equally cheap edits, the first by name.

Both passes stream over sorted rows, so a conversation of any length needs little memory. One task reads
a whole conversation, as the digest of its text has to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filefeed.session import ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 4
#: Edits in the order in which equally cheap ones are preferred.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED = 5
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The state after a turn whose role is free to choose, and that role.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
AT_END = (0, 10, 5, 0)
#: A turn's symbol is the place of its role's initial here; 4 more if truncated, 9 if it must go.
INITIALS = (None, "s", "u", "a", None)
MUST_GO = 9


def options(symbol: int, behind: tuple[int, ...], state: int) -> dict[str, tuple[int, int]]:
    """The cost to the end and the next state of each edit of a turn, with the costs behind it."""
    found = {DELETE: (COSTS[DELETE] + behind[state], state)}
    if symbol != MUST_GO:
        extra = TRUNCATED if symbol > 4 else 0
        found[REROLE] = (COSTS[REROLE] + extra + behind[NEXT[state]], NEXT[state])
        kept = FOLLOWS.get((state, INITIALS[(symbol - 1) % 4 + 1]))
        if kept is not None:
            found[KEEP] = (extra + behind[kept], kept)
    return found


def costs_before(symbol: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    costs = [min(cost for cost, _ in options(symbol, behind, state).values()) for state in STATES]
    for _ in STATES:
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Tables:
    """``before[block][v]`` is the cost vector before a block if ``v`` is the one behind it. A block's
    number has the symbol of its last turn as its last digit. ``edits[symbol, v, state]`` are the
    letters of a turn's edits, insertions before it included, and the state that follows."""

    def __init__(self) -> None:
        def least_zero(costs: tuple[int, ...]) -> tuple[int, ...]:
            return tuple(c - min(costs) for c in costs)

        self.vectors = [least_zero(AT_END)]
        single: list[list[int]] = [[] for _ in range(10)]
        for vector in self.vectors:
            for symbol in range(1, 10):
                found = least_zero(costs_before(symbol, vector))
                if found not in self.vectors:
                    self.vectors.append(found)
                single[symbol].append(self.vectors.index(found))
        single[0] = list(range(len(self.vectors)))
        self.before = [single[0]]
        for digits in range(BLOCK):
            self.before += [[single[top][v] for v in self.before[low]] for top in range(1, 10) for low in range(10 ** digits)]
        self.edits = {(s, v, q): self.cheapest(s, vector, q) for s in range(1, 10) for v, vector in enumerate(self.vectors) for q in STATES}

    @staticmethod
    def cheapest(symbol: int, behind: tuple[int, ...], state: int) -> tuple[str, int]:
        before = costs_before(symbol, behind)
        letters = ""
        while True:
            found = options(symbol, behind, state) | {INSERT: (COSTS[INSERT] + before[NEXT[state]], NEXT[state])}
            letter = min(k for k, (cost, _) in found.items() if cost == before[state])
            letters, state = letters + letter, found[letter][1]
            if letter != INSERT:
                return letters, state


@cache
def tables() -> Tables:
    return Tables()


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of each conversation in order, each with the ``edit`` that the cheapest repair makes.

    Turns are ordered by ``turn``, nulls first, then by role and text. ``fault`` is ``blank``,
    ``duplicate`` (role and text occurred before) or ``truncated`` (does not end in ``.``, ``!`` or ``?``),
    the first that holds, or null. ``edit`` is K (kept), R (``role`` is now user or assistant; it was
    ``old_role``), D (to be dropped) or I (an inserted turn with an empty text, where all columns but the
    conversation, role and text are null). Blank and duplicate turns are always dropped; a
    truncated one that stays adds to the cost. A null text is blank and a null role is an unknown one. Rows
    with a null conversation form one. Earlier columns named ``edit``, ``fault`` or ``old_role`` are replaced.
    """
    ship_package(turns.sparkSession)
    turns = turns.drop("edit", "fault", "old_role")
    body = F.rtrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE))
    rows = turns.select(F.struct(*turns.columns).alias("row"), F.col(conversation).alias("key"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
                        F.when(body == "", "blank").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    # A conversation lies in one partition, which both windows and the first pass share.
    rows = rows.repartition("key")
    copy = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn")))
    rows = rows.withColumn("copy", copy)
    backwards = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("copy") > 1, "duplicate").otherwise(F.col("fault"))
    initial = F.left("role", F.lit(1))
    symbol = F.when(fault.isin("blank", "duplicate"), MUST_GO).otherwise(
        F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4) + F.when(fault == "truncated", 4).otherwise(0))
    rows = rows.withColumn("left", F.row_number().over(Window.partitionBy("key").orderBy(*backwards)))
    rows = rows.sortWithinPartitions("key", *backwards).select("row", "key", "left", fault.alias("fault"), symbol.alias("symbol"))

    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = tables().before
        vector = block = 0
        unit = 1
        for batch in batches:
            blocks, vectors = [], []
            for left, symbol in zip(batch.column("left").to_pylist(), batch.column("symbol").to_pylist(), strict=True):
                if left == 1:
                    vector, block, unit = 0, 0, 1
                elif unit == 10 ** BLOCK:
                    vector, block, unit = before[block][vector], 0, 1
                blocks.append(block)
                vectors.append(vector)
                block += symbol * unit
                unit *= 10
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int32()), pa.array(vectors, pa.int32())], [*batch.schema.names, "block", "behind"])

    ahead = rows.mapInArrow(backward, T.StructType([*rows.schema.fields, T.StructField("block", T.IntegerType()), T.StructField("behind", T.IntegerType())]))
    ahead = ahead.repartition("key").sortWithinPartitions("key", F.desc("left"))
    schema = T.StructType([*turns.schema.fields, *(T.StructField(n, T.StringType()) for n in ("fault", "old_role", "edit"))])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, edits = tables().before, tables().edits
        state = 0
        for batch in batches:
            source, owner, letters, states = [], [], [], []
            for i, (left, symbol, block, behind) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("left", "symbol", "block", "behind")), strict=True)):
                made, after = edits[symbol, before[block][behind], state]
                for letter in made:
                    # Only the last letter is this turn's own; the others insert turns before it.
                    state = NEXT[state] if letter == INSERT else after
                    source.append(None if letter == INSERT else i)
                    owner.append(i)
                    letters.append(letter)
                    states.append(state)
                if left == 1:
                    while AT_END[state]:
                        state = NEXT[state]
                        source.append(None)
                        owner.append(i)
                        letters.append(INSERT)
                        states.append(state)
                    state = 0
            rows = batch.column("row")
            at = pa.array(source, pa.int64())
            columns = dict(zip((f.name for f in rows.type), (c.take(at) for c in rows.flatten()), strict=True))
            columns[conversation] = batch.column("key").take(pa.array(owner, pa.int64()))
            old = columns[role].to_pylist()
            columns[role] = pa.array([ROLES[s] if x in (INSERT, REROLE) else r for x, s, r in zip(letters, states, old, strict=True)], pa.string())
            columns[text] = columns[text].fill_null("") if None not in source else pa.array(
                ["" if s is None else t for s, t in zip(source, columns[text].to_pylist(), strict=True)], pa.string())
            columns |= {"fault": batch.column("fault").take(at), "old_role": pa.array(old, pa.string()), "edit": pa.array(letters, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return ahead.mapInArrow(forward, schema)


def report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What ``repair`` does to each conversation: one row with ``gaps`` (missing turn numbers between the
    least and the greatest), the number of ``blank``, ``duplicate`` and ``truncated`` turns,
    ``illegal`` neighbours, the ``cost``, all edits as ``audit`` and ``repaired_sha256`` of the lines ``role:text``.
    """
    names = ("blank", "duplicate", "truncated")
    key_type = turns.schema[conversation].dataType
    numbers = ("gaps", *names, "illegal", "cost")
    schema = T.StructType([T.StructField(conversation, key_type), *(T.StructField(n, T.LongType()) for n in numbers),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Summary | None = None
        for batch in batches:
            done = []
            keys = batch.column(conversation)
            for key, *row in zip(keys.to_pylist(), *(batch.column(c).to_pylist() for c in (turn, role, text, "fault", "old_role", "edit")), strict=True):
                if own is None or own.key != key:
                    if own is not None:
                        done.append(own.row())
                    own = Summary(key)
                own.add(*row)
            if done:
                yield pack(done, keys.type)
            last = keys.type
        if own is not None:
            yield pack([own.row()], last)

    def pack(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        types = [key, *[pa.int64()] * len(numbers), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema.names)

    # The rows come in order and are read as they come, so no further shuffle is needed.
    return repair(turns, conversation, turn, role, text).mapInArrow(summarise, schema)


class Summary:
    """Running counts over the rows of one conversation, in order."""

    def __init__(self, key: object) -> None:
        self.key = key
        self.turns = self.cost = self.illegal = 0
        self.least = self.last = None
        self.before: str | None = None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit = bytearray()
        self.digest = hashlib.sha256()
        self.lines = False

    def add(self, turn: int | None, role: str, text: str, fault: str | None, old_role: str | None, edit: str) -> None:
        self.audit += edit.encode()
        self.cost += COSTS[edit]
        if edit != DELETE:
            self.digest.update((("\n" if self.lines else "") + f"{role or ''}:{text}").encode())
            self.lines = True
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED if fault == "truncated" and edit != DELETE else 0
        initial = (old_role or "")[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None and turn != self.last:
            self.turns += 1
            self.least = turn if self.least is None else self.least
            self.last = turn

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.least + 1 - self.turns
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())
