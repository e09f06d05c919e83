"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. A damaged one is mended by keeping, re-assigning,
deleting and inserting turns. Among the cheapest ways to do so, the one whose
*audit*, the initials of its edits in order, comes first in the alphabet is
taken.

Every point between two turns has a node for each stage of a conversation. From
the last turn backwards, each node gets the least cost of the rest. Edits that
keep to that cost link the nodes, and no two links of a node have the same
initial. Each node is then ranked by its least audit of 1, 2, 4, ... edits: the
rank of twice the length comes from a node's own rank and that of the node its
pointer leads to, and the pointers double likewise. The final ranks choose
between the stages in which a conversation can begin, and the doubled pointers
read out the path. A task does this for many conversations at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5     # costs; the last for leaving a turn cut short
AUDIT = " DIKR"     # initials by their code, in alphabetical order; 0: the end

# What a conversation waits for: its system turn, its first user turn, an
# assistant turn, another user turn or the end, or the end without any turn.
SYSTEM, FIRST, ANSWER, NEXT, NOTHING = range(5)
STAGES = 5
BEGINNINGS = (SYSTEM, FIRST, NOTHING)
WANTED = {SYSTEM: ("s", FIRST), FIRST: ("u", ANSWER), ANSWER: ("a", NEXT), NEXT: ("u", ANSWER)}
ROLE_OF = {FIRST: "user", ANSWER: "assistant", NEXT: "user"}

NO_WAY = 1 << 50
TURNS_AT_ONCE = 50_000      # a longer conversation is handled alone

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


@dataclass
class Turns:
    """Turns of several conversations in order. ``starts``: the first turn of
    each conversation, and one more entry at the end."""

    starts: np.ndarray
    initials: np.ndarray    # of the roles
    faults: np.ndarray      # 0 none, 1 blank, 2 duplicate, 3 truncated


def _edges(turns: Turns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least cost of the rest for every node, and the code of the first edit of
    its least audit with the node that it leads to. Node ``5 * (turn +
    conversation) + stage`` lies before a turn; each conversation has one more
    point at its end."""
    sizes = np.diff(turns.starts)
    points = turns.starts[:-1] + np.arange(len(sizes))
    total = int(sizes.sum() + len(sizes))
    cost = np.full((total, STAGES), NO_WAY, np.int64)
    code = np.zeros((total, STAGES), np.int8)
    leads = np.arange(total * STAGES).reshape(total, STAGES)
    order = np.argsort(-sizes, kind="stable")
    going_on = len(order) - np.searchsorted(sizes[order][::-1], np.arange(int(sizes.max(initial=0)) + 1))
    for back in range(int(sizes.max(initial=0)) + 1):
        who = order[:going_on[back]]
        at = points[who] + sizes[who] - back
        options = []        # stage, initial's code, cost, next point and stage
        if back == 0:
            options += [(stage, 0, np.zeros(len(who), np.int64), at, stage) for stage in (NEXT, NOTHING)]
        else:
            turn = turns.starts[who] + sizes[who] - back
            fault, initial = turns.faults[turn], turns.initials[turn]
            extra = np.where(fault == 3, TRUNCATED, 0) + np.where((fault == 1) | (fault == 2), NO_WAY, 0)
            for stage in range(STAGES):
                options.append((stage, 1, DELETE + cost[at + 1, stage], at + 1, stage))
                if stage in WANTED:
                    role, then = WANTED[stage]
                    rest = cost[at + 1, then] + extra
                    options.append((stage, 3, np.where(initial == role, KEEP, NO_WAY) + rest, at + 1, then))
                    if stage in ROLE_OF:
                        options.append((stage, 4, np.where(initial == role, NO_WAY, REROLE) + rest, at + 1, then))
        for stage, _, price, _, _ in options:
            cost[at, stage] = np.minimum(cost[at, stage], price)
        # One turn can be inserted before the rest, and a second one before that.
        for _ in range(2):
            for stage in ROLE_OF:
                cost[at, stage] = np.minimum(cost[at, stage], INSERT + cost[at, WANTED[stage][1]])
        options += [(stage, 2, INSERT + cost[at, WANTED[stage][1]], at, WANTED[stage][1]) for stage in ROLE_OF]
        for stage, initial_code, price, point, then in sorted(options, key=lambda x: -x[1]):
            best = price == cost[at, stage]
            code[at[best], stage] = initial_code
            leads[at[best], stage] = point[best] * STAGES + then
    return cost.ravel(), code.ravel(), leads.ravel()


def cheapest_edits(turns: Turns) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cost of each conversation, and its edits in order: the conversation,
    the initial's code and the node that each edit starts from."""
    cost, code, pointer = _edges(turns)
    count = len(turns.starts) - 1
    begins = (turns.starts[:-1] + np.arange(count))[:, None] * STAGES + np.array(BEGINNINGS)
    ends = code == 0
    rank, pointers = code.astype(np.int64), [pointer]
    while not ends[pointers[-1][begins]].all():
        # Ranks of twice the length: own rank first, then that of the pointer's node.
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    price = cost[begins]
    least = price.min(axis=1)
    chosen = np.argmin(np.where(price == least[:, None], rank[begins], np.iinfo(np.int64).max), axis=1)
    nodes, owner, place = begins[np.arange(count), chosen], np.arange(count), np.zeros(count, np.int64)
    for power in range(len(pointers) - 1, -1, -1):
        further = pointers[power][nodes]
        on = ~ends[further]
        nodes, owner = np.append(nodes, further[on]), np.append(owner, owner[on])
        place = np.append(place, place[on] + (1 << power))
    real = ~ends[nodes]
    order = np.lexsort((place[real], owner[real]))
    nodes = nodes[real][order]
    return least, owner[real][order], code[nodes], nodes


def _repair(rows: dict[str, list], starts: np.ndarray) -> dict[str, list]:
    """Results of complete conversations, given as sorted columns."""
    roles, texts, turn_no = rows["role"], rows["text"], rows["turn"]
    faults = np.where(rows["blank"], 1, np.where(rows["open"], 3, 0)).astype(np.int8)
    out: dict[str, list] = {name: [] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                                                  "repaired")}
    for a, b in zip(starts[:-1], starts[1:]):
        seen = set()
        for i in range(a, b):
            turn = (roles[i], texts[i])
            if turn in seen and faults[i] != 1:
                faults[i] = 2
            seen.add(turn)
        numbers = {n for n in turn_no[a:b] if n is not None}
        out["gaps"].append(max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        for name, fault in (("blank", 1), ("duplicate", 2), ("truncated", 3)):
            out[name].append(int((faults[a:b] == fault).sum()))
        out["illegal"].append(sum((x[:1], y[:1]) not in {("s", "u"), ("u", "a"), ("a", "u")}
                                  for x, y in zip(roles[a:b], roles[a + 1:b])))
    cost, owner, codes, nodes = cheapest_edits(Turns(starts, np.array([r[:1] for r in roles], "U1"), faults))
    out["cost"] = cost.tolist()
    out["audit"] = [""] * len(cost)
    out["repaired"] = [[] for _ in cost]
    bounds = np.searchsorted(owner, np.arange(len(cost) + 1))
    for one, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        out["audit"][one] = "".join(AUDIT[c] for c in codes[a:b])
        for code, node in zip(codes[a:b].tolist(), nodes[a:b].tolist()):
            turn, stage = node // STAGES - one, node % STAGES
            if AUDIT[code] != "D":
                out["repaired"][one].append({"role": roles[turn] if AUDIT[code] == "K" else ROLE_OF[stage],
                                             "text": "" if AUDIT[code] == "I" else texts[turn]})
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with the faults found, the cost and audit of the
    repair, and the repaired turns.

    Turns are taken by ``turn``, nulls first, and equal ones by role and text.
    The first fault of a turn counts: ``blank`` without a character other than
    white space, ``duplicate`` if role and text came before, ``truncated`` if it
    doesn't end in a full stop, exclamation or question mark. The first two kinds
    are deleted. ``gaps`` counts missing turn numbers, ``illegal`` neighbouring
    roles that don't follow each other. Null roles and texts count as one space.
    Other columns are ignored; an empty table gives an empty one. A conversation
    is repaired as a whole, so it must fit into the memory of one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    bare = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"),
                        (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open"))
    key = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def results(table: pa.Table, starts: list[int]) -> pa.RecordBatch:
            columns = {name: table.column(name).to_pylist() for name in table.column_names if name != "conv_id"}
            found = _repair(columns, np.array([*starts, table.num_rows]))
            keys = table.column("conv_id").take(pa.array(starts, pa.int64())).combine_chunks()
            kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            return pa.RecordBatch.from_arrays([keys, *[pa.array(v, t) for v, t in zip(found.values(), kinds)]],
                                              ["conv_id", *found])

        def complete(last: bool) -> Iterator[pa.RecordBatch]:
            """Results of all waiting conversations but the last one, which may go on."""
            table = pa.Table.from_batches(waiting)
            keys = table.column("conv_id").to_pylist()
            starts = [i for i, k in enumerate(keys) if i == 0 or k != keys[i - 1]]
            end = table.num_rows if last else starts.pop()
            if starts:
                yield results(table.slice(0, end), starts)
            waiting[:] = table.slice(end).to_batches()

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                if sum(b.num_rows for b in waiting) >= TURNS_AT_ONCE:
                    yield from complete(last=False)
        if waiting:
            yield from complete(last=True)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(run, f"conv_id {key}, {RESULT}"))
