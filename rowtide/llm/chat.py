"""Repair the order of roles in conversations and render them for training.

A conversation may open with a system turn; after that, user and assistant
take turns, the user first. Turns that break this order are repaired at the
least cost: a turn can join the one before it, change its role, or follow an
empty turn that is put in. Dynamic programming over the states of the legal
order ("after a user turn", ...) finds the cheapest repair of a whole
conversation.

Turns are sorted over all tasks by conversation, so a very long conversation
spans several tasks. A task then works out its part for every state in which
the part could begin and end, and the few figures of these parts decide which
of the repairs counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, \
    StructType

from rowtide.llm.batches import append_columns, column
from rowtide.llm.staging import written

STATES = ("start", "system", "user", "assistant")       # the role of the last turn
FOLLOWING = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}       # legal next roles
ROLES = {"system": 1, "developer": 1, "user": 2, "human": 2, "assistant": 3, "bot": 3, "model": 3, "gpt": 3}
MERGE, RELABEL, UNKNOWN, INSERT = 1.0, 2.0, 1.0, 3.0    # costs; UNKNOWN is naming a turn whose role is null or strange
FAR = float("inf")
OPEN, CLOSE, JOIN = "<|{}|>\n", "\n<|end|>\n", "\n"


def moves(role: int) -> list[list[tuple[float, int] | None]]:
    """The cheapest (cost, code) from each state to each other one for a turn of this role.

    A code holds the new role, 4 if the turn joins the last one, and 8 times the
    role of an empty turn before it. Of equal costs the smaller code wins.
    """
    table: list[list[tuple[float, int] | None]] = [[None] * 4 for _ in STATES]
    for before, after in product(range(4), range(1, 4)):
        named = 0.0 if after == role else RELABEL if role else UNKNOWN
        options = [(named, after)] if after in FOLLOWING[before] else []
        if before == after:
            options.append((named + MERGE, after + 4))
        options += [(named + INSERT, after + 8 * put) for put in FOLLOWING[before] if after in FOLLOWING[put]]
        table[before][after] = min(options, default=None)
    return table


MOVES = [moves(role) for role in range(4)]
ENDING = (0.0, INSERT, 0.0, 0.0)     # a lone system turn is followed by an empty user turn


def repair(roles: list[int], entry: int = 0) -> tuple[list[float], list[bytes]]:
    """For each last state: the least cost from the entry state, and one code per turn."""
    costs = [FAR] * 4
    costs[entry] = 0.0
    trail: list[list[tuple[int, int] | None]] = []
    for role in roles:
        new, came = [FAR] * 4, [None] * 4
        for before, after in product(range(4), range(4)):
            move = MOVES[role][before][after]
            if move and costs[before] + move[0] < new[after]:
                new[after], came[after] = costs[before] + move[0], (before, move[1])
        trail.append(came)
        costs = new
    codes = []
    for last in range(4):
        path, state = bytearray(), last
        if costs[last] < FAR:
            for came in reversed(trail):
                state, code = came[state]
                path.append(code)
        codes.append(bytes(reversed(path)))
    return costs, codes


def best_end(costs: list[float]) -> int:
    return min(range(4), key=lambda s: (costs[s] + ENDING[s], s))


def join_parts(parts: list[tuple[object, list[float]]]) -> list[tuple[int, int, bool, bool]]:
    """(entry, exit, opens, closes) of each part, from its conversation and costs[4 * entry + exit].

    Neighbouring parts of one conversation are solved together.
    """
    result: list[tuple[int, int, bool, bool]] = []
    first = 0
    while first < len(parts):
        end = first + 1
        while end < len(parts) and parts[end][0] == parts[first][0]:
            end += 1
        costs, trail = [0.0, FAR, FAR, FAR], []
        for _, own in parts[first:end]:
            reached = [min((costs[e] + own[4 * e + x], e) for e in range(4)) for x in range(4)]
            costs = [c for c, _ in reached]
            trail.append([e for _, e in reached])
        state, chosen = best_end(costs), []
        for came in reversed(trail):
            chosen.append((came[state], state))
            state = came[state]
        many = end - first
        result += [(e, x, i == 0, i == many - 1) for i, (e, x) in enumerate(reversed(chosen))]
        first = end
    return result


def role_number(name: str | None) -> int:
    """The state that a role name leads to, or 0 for a null or unknown one."""
    return ROLES.get((name or "").strip().lower(), 0)


def rendered(code: int, role: int, text: str, first: bool, last: bool) -> tuple[str, str, str]:
    """(role, action, piece of the finished text) of one turn by its repair code."""
    new, joins, put = code & 3, bool(code & 4), code >> 3
    piece = JOIN if joins else "" if first else CLOSE
    if put:
        piece += OPEN.format(STATES[put]) + CLOSE
    if not joins:
        piece += OPEN.format(STATES[new])
    piece += text
    if last:
        piece += CLOSE + (OPEN.format("user") + CLOSE if new == 1 else "")
    action = "merge" if joins else "keep" if new == role else "relabel"
    return STATES[new], "insert " * bool(put) + action, piece


def _repaired_parts(turns: DataFrame) -> DataFrame:
    """Sorted turns with ``part`` (task), ``place``, ``codes`` and, on the last row of a part at a task's edge, ``costs``.

    ``codes`` holds one code where the conversation lies within the task, else
    one for each pair of entry and exit state. A task holds one conversation's
    share of its rows at a time.
    """
    schema = StructType([*turns.schema.fields, StructField("part", IntegerType()), StructField("place", LongType()),
                         StructField("edge", IntegerType()), StructField("opens", BooleanType()),
                         StructField("closes", BooleanType()),
                         StructField("codes", BinaryType()), StructField("costs", ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, fragments = TaskContext.get().partitionId(), 0, 0
        held: list[pa.RecordBatch] = []

        def close(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal place, fragments
            roles = [role_number(r) for b in held for r in b.column(2).to_pylist()]
            edge = 1 if fragments == 0 else 2 if last else 0
            if edge:
                solved = [repair(roles, entry) for entry in range(4)]
                paths = [p.ljust(len(roles), b"\0") for _, codes in solved for p in codes]
                codes, costs = [bytes(x) for x in zip(*paths)], [c for own, _ in solved for c in own]
            else:
                own, paths = repair(roles)
                codes, costs = [bytes([c]) for c in paths[best_end(own)]], None
            fragments += 1
            at = 0
            for batch in held:
                rows = batch.num_rows
                final = at + rows == len(roles)
                yield pa.RecordBatch.from_arrays([
                    *batch.columns, pa.array([part] * rows, "int32"), pa.array(range(place, place + rows), "int64"),
                    pa.array([edge] * rows, "int32"), pa.array([at + i == 0 for i in range(rows)]), pa.array([False] * (rows - 1) + [final]),
                    pa.array(codes[at:at + rows], "binary"),
                    pa.array([None] * (rows - 1) + [costs if final else None], pa.list_(pa.float64()))], names=schema.names)
                at += rows
                place += rows
            held.clear()

        conversation = None
        for batch in batches:
            ids = batch.column(0).to_pylist()
            starts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            for a, b in zip(starts, starts[1:]):
                if a == b:
                    continue
                if held and ids[a] != conversation:
                    yield from close(False)
                conversation = ids[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield from close(True)

    return turns.mapInArrow(run, schema)


def format_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per turn: conversation, turn, ``place``, ``role``, ``action`` and ``rendered``.

    ``rendered`` is what the turn adds to the finished text of its conversation;
    joined by ``place`` these pieces give the whole chat. So a conversation of
    any length stays spread over many rows. ``action`` is keep, relabel or merge,
    with ``insert`` before it where an empty turn was put in. Turns come in order
    of their number (null first), then role and text. Null and unknown roles take
    whatever role fits; null texts are empty. Rows without a conversation id form
    one conversation.
    """
    turns = df.select(column(conversation).alias("conversation"), column(turn).alias("turn"), column(role).alias("role"),
                      column(text).alias("text"))
    order = ["conversation", "turn", "role", F.xxhash64("text")]
    parts = written(_repaired_parts(turns.repartitionByRange(*order).sortWithinPartitions(*order, "text")), "turns")
    edges = parts.where("costs is not null").select("part", "edge", "conversation", "costs").orderBy("part", "edge").collect()
    solved = join_parts([(r["conversation"], r["costs"]) for r in edges])     # two rows for each task at most
    chosen = {(r["part"], r["edge"]): s for r, s in zip(edges, solved)}

    def start():
        def run(part, edge, opens, closes, codes, roles, texts):
            made = []
            for p, e, first, last, code, name, body in zip(*(x.to_pylist() for x in (part, edge, opens, closes, codes, roles, texts))):
                entry, leave, opening, closing = chosen[p, e] if e else (0, 0, True, True)
                made.append(rendered(code[4 * entry + leave], role_number(name), body or "", first and opening, last and closing))
            return [list(x) for x in zip(*made)] or [[], [], []]
        return run

    made = append_columns(parts, ["part", "edge", "opens", "closes", "codes", "role", "text"], start, [
        StructField(c, StringType()) for c in ("new_role", "action", "rendered")], ["conversation", "turn", "part", "place"])
    return made.select(F.col("conversation").alias(conversation), F.col("turn").alias(turn),
                       (F.col("part").cast("long") * 2 ** 40 + F.col("place")).cast("long").alias("place"),
                       F.col("new_role").alias("role"), "action", "rendered")
