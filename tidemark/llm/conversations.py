"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn, or no turn at all. Turns may be kept, given another role, deleted or
inserted. Blank and repeated turns have to be deleted, and each truncated turn that stays
costs extra. Of the cheapest repairs, the one whose audit comes first counts: the letters of
its edits in order (D deletes, I inserts, K keeps, R gives another role).

A conversation is cut into blocks of turns, so that a long one spreads over many tasks. A
turn is reduced to one number that says all the costs need to know. Costs are added up from
the end of each block. Then every edit that lies on a cheapest repair is ranked by the first
1, 2, 4 ... letters of the best audit that starts with it, with a pointer to where that part
ends. Ranks select the first edit, and the pointers lead along the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.llm.common import map_batches, written
from tidemark.operators.dedup import sequence_numbers

BLOCK = 1024  # turns
WHITE = r"\x20\x09-\x0D"
ROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs
NEVER = 1 << 40
INITIALS, FAULTS = " sua", ("", "truncated", "blank", "duplicate")
# States are the role initial written last: nothing, s, u or a. An insertion or a new role leads on to NEXT.
NEXT = np.array([2, 2, 3, 2])
FOLLOWS = {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}
LETTERS = "DIKR"
ENDING = np.array([0, 2 * INSERT, INSERT, 0])  # cost of completing what was written


def _edit_costs() -> tuple[np.ndarray, np.ndarray]:
    """Cost of D, I, K and R for each code of a turn and state, and the state each leads to."""
    costs = np.full((len(INITIALS) * len(FAULTS), 4, 4), NEVER)
    to = np.tile(np.stack([np.arange(4), NEXT, np.arange(4), NEXT], axis=1), (len(costs), 1, 1))
    costs[:, :, 0], costs[:, :, 1] = DELETE, INSERT
    for code in range(len(costs)):
        initial, fault = divmod(code, len(FAULTS))
        if fault < 2:
            costs[code, :, 3] = ROLE + fault * TRUNCATED
            for state in range(4):
                if (state, initial) in FOLLOWS:
                    costs[code, state, 2], to[code, state, 2] = fault * TRUNCATED, initial
    return costs, to


COSTS, TO = _edit_costs()


def _turn_costs() -> np.ndarray:
    """Least cost from state to state over one turn of each code, insertions before it included."""
    inserted = np.full((4, 4), NEVER)
    for state in range(4):
        for count, reached in ((2, NEXT[NEXT[state]]), (1, NEXT[state]), (0, state)):
            inserted[state, reached] = count * INSERT
    over = np.full((len(COSTS), 4, 4), NEVER)
    for code, state, edit in np.ndindex(COSTS.shape):
        if edit != 1:
            target = TO[code, state, edit]
            over[code, state, target] = min(over[code, state, target], COSTS[code, state, edit])
    return np.minimum((inserted[None, :, :, None] + over[:, None, :, :]).min(axis=2), NEVER)


OVER = _turn_costs()


def costs_to_end(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from every node to the end of its block and on, given the cost from there.

    Block ``b`` has the turns ``codes[starts[b]:starts[b + 1]]``. A node is a place between
    turns, one more than there are turns, and a state. ``ends`` has a row of four for each block.
    """
    sizes = np.diff(starts)
    last = starts[1:] + np.arange(len(sizes))  # the last place of each block
    costs = np.empty((len(codes) + len(sizes), 4), dtype=np.int64)
    costs[last] = ends
    for back in range(1, sizes.max(initial=0) + 1):
        due = np.flatnonzero(sizes >= back)
        code = codes[starts[due + 1] - back]
        costs[last[due] - back] = (OVER[code] + costs[last[due] - back + 1][:, None, :]).min(axis=2)
    return costs


def least_audits(codes: np.ndarray, starts: np.ndarray, costs: np.ndarray, final: np.ndarray) -> list[list[tuple[str, int]]]:
    """For each block and state before it: the first of the cheapest audits, and the state it ends in.

    Insertions after a block's last turn belong to the next block, if there is one (not ``final``).
    """
    sizes = np.diff(starts)
    places, blocks = len(costs), len(sizes)
    last = np.zeros(places, dtype=bool)
    last[starts[1:] + np.arange(blocks)] = True
    code = np.zeros(places, dtype=np.int64)
    code[~last] = codes
    # Arcs from each node by D, I, K and R; they are optimal if they lead to the node's own cost.
    place, state, edit = np.indices((places, 4, 4))
    target = np.minimum(place + (edit != 1), places - 1) * 4 + TO[code]
    spent = COSTS[code] + costs.reshape(-1)[target]
    spent[last] = NEVER
    spent[np.flatnonzero(last)[final], :, 1] = (INSERT + costs[np.flatnonzero(last)[final]][:, NEXT])
    arc_of = np.full((places, 4, 5), -1)
    best = spent == costs[:, :, None]
    ended = ~best.any(axis=2)  # the audit ends here: a fifth kind of arc, which leads to itself
    kinds = np.concatenate([ended[:, :, None], best], axis=2)
    arc_of[kinds] = np.arange(kinds.sum())
    arc_place, arc_state, letter = np.nonzero(kinds)
    to = np.where(letter == 0, arc_place * 4 + arc_state, target[arc_place, arc_state, np.maximum(letter - 1, 0)])

    def select(nodes: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The arc of least rank that leaves each node."""
        arcs = arc_of.reshape(-1, 5)[nodes]
        return np.take_along_axis(arcs, np.where(arcs < 0, NEVER, rank[arcs]).argmin(axis=1)[:, None], 1)[:, 0]

    # An edit's letter decides where it leads, so the arcs of a node differ in their first letter.
    rank, pointers = letter, [select(to, letter)]
    while (letter[pointers[-1]] > 0).any():
        rank = np.unique(rank * len(rank) + rank[pointers[-1]], return_inverse=True)[1]  # of twice as many letters
        pointers.append(pointers[-1][pointers[-1]])
    first = select(((starts[:-1] + np.arange(blocks))[:, None] * 4 + np.arange(4)).reshape(-1), rank)
    path = first[:, None]
    for pointer in reversed(pointers):
        path = np.stack([path, pointer[path]], axis=2).reshape(len(path), -1)
    names = np.frombuffer(("\0" + LETTERS).encode(), dtype=np.uint8)[letter[path]]
    audits = [row.tobytes().rstrip(b"\0").decode() for row in names]
    exits = arc_state[path[:, -1]].tolist()
    return [list(zip(audits[4 * b : 4 * b + 4], exits[4 * b : 4 * b + 4])) for b in range(blocks)]


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with their conversation as a value that is never null, and two hashes of role and text."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    return conversations.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                                role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("high"),
                                F.xxhash64(F.lit(1), role, text).alias("low"))


def _code(first: Column) -> Column:
    """A turn's role initial and its first fault as one number."""
    initial = F.greatest(F.instr(F.lit(INITIALS), F.substring("role", 1, 1)), F.lit(1)) - 1
    fault = F.when(F.col("blank"), 2).when(~first, 3).when(F.col("truncated"), 1).otherwise(0)
    return (initial * len(FAULTS) + fault).cast("int")


def _blocks(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The numbered turns without their texts, and their codes block by block."""
    slim = turns.select("conv", "turn", "role", "high", "low", (~F.col("text").rlike(f"[^{WHITE}]")).alias("blank"),
                        (~F.col("text").rlike(rf"[.!?][{WHITE}]*\z")).alias("truncated"))
    numbered = written(sequence_numbers(slim, ["conv"], ["turn", "role", "high", "low"], "n"), "turns")
    # Joined by number, so that a turn repeated very often does not fill one task.
    firsts = numbered.groupBy("conv", "high", "low").agg(F.min("n").alias("n")).select("conv", "n", F.lit(True).alias("first"))
    coded = numbered.join(firsts, ["conv", "n"], "left").select(
        "conv", F.floor((F.col("n") - 1) / BLOCK).alias("block"),
        F.struct("n", "turn", _code(F.coalesce("first", F.lit(False))).alias("code")).alias("row"))
    rows = F.array_sort(F.collect_list("row"))
    blocks = coded.groupBy("conv", "block").agg(rows.alias("rows")).select("conv", "block", "rows.turn", "rows.code")
    return numbered, written(blocks, "blocks")


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lists = batch.column("code")
    starts = np.asarray(lists.offsets).astype(np.int64)
    return np.asarray(lists.flatten()).astype(np.int64), starts - starts[0]


LATER = pa.list_(pa.struct([("block", pa.int64()), ("later", pa.list_(pa.int64()))]))


def _later_costs(blocks: DataFrame) -> DataFrame:
    """For blocks that others follow: the least cost from each state at their end on (``later``)."""

    def over_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, starts = _codes(batch)
        ends = [np.where(np.arange(4) == state, 0, NEVER) for state in range(4)]
        costs = np.stack([costs_to_end(codes, starts, end)[starts[:-1] + np.arange(len(batch))] for end in ends], axis=2)
        return pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("block"), pa.array(costs.reshape(-1, 16).tolist())],
                                          ["conv", "block", "over"])

    def from_end(batch: pa.RecordBatch) -> pa.RecordBatch:
        later = []
        for parts in batch.column("parts").to_pylist():
            costs = [ENDING]
            for part in parts[:0:-1]:
                costs.append((np.array(part["over"]).reshape(4, 4) + costs[-1]).min(axis=1))
            later.append([{"block": part["block"], "later": cost.tolist()} for part, cost in zip(parts[:-1], costs[:0:-1])])
        return pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(later, LATER)], ["conv", "later"])

    conv = blocks.schema["conv"]
    full = blocks.where((F.col("block") > 0) | (F.size("code") == BLOCK)).select("conv", "block", "code")
    over = map_batches(full, over_block, StructType([conv, *_fields("block long, over array<long>")]))
    parts = over.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "over"))).alias("parts"))
    later = map_batches(parts, from_end, StructType([conv, *_fields("later array<struct<block: long, later: array<long>>>")]))
    return later.select("conv", F.inline("later"))


def _fields(schema: str) -> list[StructField]:
    return StructType.fromDDL(schema).fields


PART = ("block long, blank long, duplicate long, truncated long, illegal long, first int, last int, turns long, "
        "first_turn long, last_turn long, cost long, audits array<string>, exits array<int>")
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _parts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Faults, cost and audits of each block."""
    codes, starts = _codes(batch)
    later = batch.column("later").to_pylist()
    final = np.array([row is None for row in later])
    costs = costs_to_end(codes, starts, np.array([ENDING if row is None else row for row in later]))
    audits = least_audits(codes, starts, costs, final)
    initials, faults = np.divmod(codes, len(FAULTS))
    sound = np.isin(initials[:-1] * 4 + initials[1:], [a * 4 + b for a, b in FOLLOWS if a])
    rows = []
    for b, (block, turns) in enumerate(zip(batch.column("block").to_pylist(), batch.column("turn").to_pylist())):
        start, end = starts[b], starts[b + 1]
        counts = np.bincount(faults[start:end], minlength=4)
        known = [turn for turn in turns if turn is not None]
        rows.append({
            "block": block, "blank": counts[2], "duplicate": counts[3], "truncated": counts[1],
            "illegal": (~sound[start : end - 1]).sum(), "first": initials[start], "last": initials[end - 1],
            "turns": len(set(known)), "first_turn": min(known, default=None), "last_turn": max(known, default=None),
            "cost": costs[start + b, 0], "audits": [audit for audit, _ in audits[b]], "exits": [state for _, state in audits[b]]})
    fields = [pa.field(name, kind) for name, kind in (
        *((name, pa.int64()) for name in ("block", "blank", "duplicate", "truncated", "illegal")), ("first", pa.int32()), ("last", pa.int32()),
        *((name, pa.int64()) for name in ("turns", "first_turn", "last_turn", "cost")), ("audits", pa.list_(pa.string())),
        ("exits", pa.list_(pa.int32())))]
    table = pa.RecordBatch.from_pylist(rows, pa.schema(fields))
    return pa.RecordBatch.from_arrays([batch.column("conv"), *table.columns], ["conv", *table.schema.names])


def _report(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each conversation from its blocks in order."""
    rows = []
    for parts in batch.column("parts").to_pylist():
        row = {name: sum(part[name] for part in parts) for name in ("blank", "duplicate", "truncated", "illegal", "turns")}
        first, last, audit, state = None, None, [], 0
        for i, part in enumerate(parts):
            row["illegal"] += i > 0 and (parts[i - 1]["last"] or -1, part["first"]) not in FOLLOWS
            if part["turns"]:
                row["turns"] -= last == part["first_turn"]
                first, last = part["first_turn"] if first is None else first, part["last_turn"]
            audit.append(part["audits"][state])
            state = part["exits"][state]
        gaps = 0 if first is None else last - first + 1 - row["turns"]
        rows.append({**row, "gaps": gaps, "cost": parts[0]["cost"], "audit": "".join(audit)})
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    table = pa.RecordBatch.from_pylist(rows, pa.schema([*((name, pa.int64()) for name in names), ("audit", pa.string())]))
    return pa.RecordBatch.from_arrays([batch.column("conv"), *table.columns], ["conv", *table.schema.names])


def _outputs(reports: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``n`` of the turn they come from, and the new role if any."""

    def list_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, audit in enumerate(batch.column("audit").to_pylist()):
                edits = np.frombuffer(audit.encode(), dtype=np.uint8)
                number = np.cumsum(edits != ord("I"))
                written_out = edits != ord("D")
                edits, number = edits[written_out], number[written_out]
                from_end = np.arange(len(edits))[::-1]  # the last turn is an assistant's
                role = np.where(from_end % 2 == 0, "assistant", "user")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv").take(pa.array(np.full(len(edits), at))), pa.array(np.arange(len(edits))),
                     pa.array(number, mask=edits == ord("I")), pa.array(role.tolist(), pa.string(), mask=edits == ord("K")) if len(edits)
                     else pa.array([], pa.string())], ["conv", "position", "n", "new_role"])

    schema = StructType([reports.schema["conv"], StructField("position", LongType()), StructField("n", LongType()),
                         StructField("new_role", StringType())])
    return reports.select("conv", "audit").mapInArrow(list_outputs, schema)


class Repair:
    """Reports and repaired turns of ``conversations`` (``conv_id``, ``turn``, ``role`` and ``text``).

    Turns are taken by number, unnumbered ones first; ties go by role and then by a hash of the
    text. A null role or text counts as a single blank. Other columns are left out. A null
    ``conv_id`` is a conversation like any other.
    """

    def __init__(self, conversations: DataFrame):
        self.turns = _turns(conversations)
        self.numbered, blocks = _blocks(self.turns)
        joined = blocks.join(_later_costs(blocks), ["conv", "block"], "left")
        parts = map_batches(joined.select("conv", "block", "turn", "code", "later"), _parts,
                            StructType([blocks.schema["conv"], *_fields(PART)]))
        names = [field.name for field in _fields(PART)]
        whole = parts.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(*names))).alias("parts"))
        self._reports = written(map_batches(whole, _report, StructType([blocks.schema["conv"], *_fields(REPORT)])), "reports")

    def reports(self) -> DataFrame:
        """Of each conversation: missing turn numbers, faults, pairs of roles that may not follow
        each other, and cost and audit of its repair."""
        return self._reports.select("conv.conv_id", *[field.name for field in _fields(REPORT)])

    def _placed(self) -> DataFrame:
        """Repaired turns; those that the conversation had several times can come repeatedly."""
        outputs = _outputs(self._reports)
        sources = self.numbered.select("conv", "n", "turn", "high", "low")
        kept = written(outputs.where("n IS NOT NULL").join(sources, ["conv", "n"]).withColumn("turn", F.struct("turn")), "kept-turns")
        texts = self.turns.withColumn("turn", F.struct("turn")).join(kept, ["conv", "turn", "high", "low"])
        columns = ["conv", "position", F.coalesce("new_role", "role").alias("role"), "text"]
        inserted = outputs.where("n IS NULL").select("conv", "position", "new_role", F.lit("").alias("text"))
        return texts.select(*columns).union(inserted)

    def turns_after(self) -> DataFrame:
        """The repaired conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``."""
        return self._placed().dropDuplicates(["conv", "position"]).select("conv.conv_id", "position", "role", "text")

    def digests(self) -> DataFrame:
        """``repaired_sha256`` of every repaired conversation that has turns: the hash of its
        ``role:text`` lines. Turns stream through in order, and none are held."""
        placed = self._placed()
        ordered = placed.repartition("conv").sortWithinPartitions("conv", "position")

        def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, position, running = None, None, None
            for batch in batches:
                done = []
                for conv, at, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                    if conv != current:
                        if running:
                            done.append((current, running.hexdigest()))
                        current, position, running = conv, None, hashlib.sha256()
                    if at != position:
                        running.update(("\n" if at else "").encode() + f"{role}:{text}".encode())
                        position = at
                yield _hashes(done, batch.schema.field("conv").type)
            if running:
                yield _hashes([(current, running.hexdigest())], batch.schema.field("conv").type)

        schema = StructType([placed.schema["conv"], StructField("repaired_sha256", StringType())])
        return ordered.mapInArrow(digest, schema).select("conv.conv_id", "repaired_sha256")


def _hashes(done: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], conv), pa.array([h for _, h in done], pa.string())],
                                      ["conv", "repaired_sha256"])
