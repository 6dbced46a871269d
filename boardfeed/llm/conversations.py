"""Repair of damaged conversations with the cheapest edits.

A repaired conversation has an optional system turn and then pairs of a user's
and an assistant's turn. Turns are kept, deleted, given another role or
inserted, each at a cost. The states of a conversation after each turn are the
nodes of a graph whose arcs are these edits, and a repair is a cheapest path;
among equally cheap ones the path whose edits read first in the alphabet.

The costs to the end come from a pass backwards over the turns, for all
conversations of a batch at once. Arcs on cheapest paths are the optimal ones.
Nodes are then ranked by the first edit of their best path, by the first two,
four and so on: a node's rank at twice the length follows from its own rank and
that of the node its doubled pointer leads to. The ranks choose between paths,
and the doubled pointers list a path's edits without walking it.

Turns are sorted across tasks, so that a very long conversation is spread over
many. Its blocks are solved for every state before and after, the states between
them are chosen from these small summaries, and each block then gives its part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardfeed.operators.storage import written

# States: nothing yet, after the system's turn, after a user's, after an assistant's.
START, N_STATES = 0, 4
# The state after one more user's or assistant's turn, whichever is due.
DUE = np.array([2, 2, 3, 2])
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
EDITS = b"\0DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
NEVER = 1 << 40
# What is missing at the end after each state.
TAILS = [b"", b"II", b"I", b""]
TAIL_COST = np.array([INSERT_COST * len(t) for t in TAILS])
# Turns that must go, and then by first letter of the role (s, u, a, other) complete and truncated ones.
MUST_GO = 0
LETTERS = "sua"
# Parts over which the copies of one repeated message are spread.
SPREAD = 32


def _edits_by_kind() -> tuple[np.ndarray, np.ndarray]:
    """For each kind of turn, edit and state: the next state and the cost."""
    following, cost = np.zeros((9, 5, N_STATES), np.int64), np.full((9, 5, N_STATES), NEVER)
    for kind in range(9):
        letter, truncated = (kind - 1) // 2, TRUNCATED_COST * ((kind - 1) % 2)
        following[kind, DELETE], cost[kind, DELETE] = np.arange(N_STATES), DELETE_COST
        following[kind, INSERT], cost[kind, INSERT] = DUE, INSERT_COST
        if kind == MUST_GO:
            continue
        following[kind, REROLE], cost[kind, REROLE] = DUE, REROLE_COST + truncated
        for state in range(N_STATES):
            if letter == 0 and state == START:
                following[kind, KEEP, state], cost[kind, KEEP, state] = 1, truncated
            elif letter in (1, 2) and DUE[state] == letter + 1:
                following[kind, KEEP, state], cost[kind, KEEP, state] = DUE[state], truncated
    return following, cost


NEXT, COST = _edits_by_kind()


class Repairs:
    """Cheapest paths through some runs of turns.

    Run p holds the turns ``start[p]:end[p]`` of ``kinds``; runs may share
    turns. ``end_cost[p]`` is what each state costs after its last turn.
    Node ``4 * layer + state`` is a state before a turn; a run's last layer
    comes after its last turn.
    """

    def __init__(self, kinds: np.ndarray, start: np.ndarray, end: np.ndarray, end_cost: np.ndarray) -> None:
        self.size = end - start
        self.first = np.concatenate([[0], np.cumsum(self.size + 1)])
        layers = int(self.first[-1])
        last = self.first[1:] - 1
        self.cost = np.full((layers, N_STATES), NEVER)
        self.cost[last] = end_cost
        # turn before which each layer stands
        self.turn = np.arange(layers) - np.repeat(self.first[:-1] - start, self.size + 1)
        longest = np.argsort(-self.size, kind="stable")
        active = np.searchsorted(-self.size[longest], -np.arange(1, self.size.max(initial=0) + 1), "right")
        for back, n in enumerate(active.tolist(), 1):
            at = last[longest[:n]] - back
            kind, after = kinds[self.turn[at]], self.cost[at + 1]
            best = np.minimum.reduce([COST[kind, e] + np.take_along_axis(after, NEXT[kind, e], 1) for e in (DELETE, KEEP, REROLE)])
            for _ in range(2):  # a third insertion in a row would only lead back
                best = np.minimum(best, INSERT_COST + best[:, DUE])
            self.cost[at] = np.minimum(best, NEVER)
        self._choose(kinds, last)

    def _choose(self, kinds: np.ndarray, last: np.ndarray) -> None:
        """The first edit of each node's best path, and pointers along it, doubled until they reach the end."""
        node = np.arange(self.cost.size)
        inner = np.ones(len(self.cost), bool)
        inner[last] = False
        layer = np.flatnonzero(inner)
        kind = kinds[self.turn[layer]]
        edit, pointer = np.zeros(self.cost.shape, np.int64), node.reshape(self.cost.shape).copy()
        for e in (REROLE, KEEP, INSERT, DELETE):  # the first in the alphabet is set last; no edit leads to two nodes
            target = 4 * (layer + (e != INSERT))[:, None] + NEXT[kind, e]
            optimal = (COST[kind, e] + self.cost.ravel()[target] == self.cost[layer]) & (self.cost[layer] < NEVER)
            row, state = np.nonzero(optimal)
            edit[layer[row], state] = e
            pointer[layer[row], state] = target[row, state]
        self.edit, self.pointers = edit.ravel(), [pointer.ravel()]
        while (self.edit[self.pointers[-1]] > 0).any():
            self.pointers.append(self.pointers[-1][self.pointers[-1]])

    def ranks(self) -> np.ndarray:
        """The order of all nodes by the edits of their best paths."""
        rank = self.edit
        for pointer in self.pointers:
            rank = np.unique(rank * (rank.max(initial=0) + 1) + rank[pointer], return_inverse=True)[1]
        return rank

    def paths(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes of each run's best path from state ``entry``, the run of each node, and the final states."""
        begin = 4 * self.first[:-1] + entry
        steps = 3 * self.size  # at most two insertions before each turn
        run = np.repeat(np.arange(len(begin)), steps)
        step = np.arange(len(run)) - np.repeat(np.cumsum(steps) - steps, steps)
        node = begin[run]
        for k, pointer in enumerate(self.pointers):
            node = np.where(step >> k & 1, pointer[node], node)
        node = np.where(step >> len(self.pointers) > 0, self.pointers[-1][node], node)
        on_path = self.edit[node] > 0
        return node[on_path], run[on_path], self.pointers[-1][begin] % 4

    def told(self, entry: np.ndarray, roles: list[str], texts: list[str]) -> tuple[list[bytes], list[list[str]], np.ndarray]:
        """For each run its edits, its repaired turns as ``role:text`` and its final state."""
        node, run, final = self.paths(entry)
        edits = np.frombuffer(EDITS, np.uint8)[self.edit[node]].tobytes()
        edge = np.searchsorted(run, np.arange(len(entry) + 1)).tolist()
        due = np.where(DUE[node % 4] == 2, "user", "assistant").tolist()
        lines = [
            None if e == DELETE else f"{roles[t]}:{texts[t]}" if e == KEEP else f"{d}:{texts[t]}" if e == REROLE else f"{d}:"
            for e, t, d in zip(self.edit[node].tolist(), self.turn[node // 4].tolist(), due, strict=True)
        ]
        return [edits[a:b] for a, b in zip(edge, edge[1:])], [[x for x in lines[a:b] if x is not None] for a, b in zip(edge, edge[1:])], final


def tail_lines(state: int) -> list[str]:
    """The empty turns that end a conversation after ``state``."""
    return ["user:", "assistant:"][2 - len(TAILS[state]) :]


FAULTS = ["blank", "duplicate", "truncated"]  # in the order in which they count
COUNTS = [*FAULTS, "illegal", "cost"]
REPAIRED = "conv_id {}, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"
# A conversation that other batches may go on with: its turns, and for each final state and state before, cost and rank.
BLOCK = ", task long, block long, letters binary, costs array<long>, ranks array<long>, kinds binary, roles array<string>, texts array<string>"

CHOSEN = "task long, block long, before long, after long, broken long, first boolean, last boolean"


def broken_pairs(letters: np.ndarray) -> np.ndarray:
    """Whether the second of two neighbouring roles may not follow the first; letters by place in LETTERS."""
    return ~np.isin(4 * letters[:-1] + letters[1:], [4 * LETTERS.index(a) + LETTERS.index(b) for a, b in ("su", "ua", "au")])


def digest(lines: list[str]) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def solve_batch(batch: pa.RecordBatch, task: int, block: int) -> list[dict]:
    """One row for each conversation in a batch of sorted turns.

    Those within the batch are repaired. The first and the last may go on in
    another batch; they are summed up for each state before and after.
    """
    conv = batch["conv_id"].dictionary_encode("encode").indices.to_numpy()
    edge = np.flatnonzero(np.r_[True, np.diff(conv) != 0, True])
    start, end = edge[:-1], edge[1:]
    letters, fault = (batch[c].to_numpy().astype(np.int64) for c in ("letter", "fault"))
    kinds = np.where((fault == 1) | (fault == 2), MUST_GO, 1 + 2 * letters + (fault == 3))
    roles, texts, ids = batch["role"].to_pylist(), batch["text"].to_pylist(), batch["conv_id"].take(pa.array(start)).to_pylist()
    broken = np.r_[broken_pairs(letters), False]
    broken[end - 1] = False
    counts = [np.add.reduceat(x.astype(np.int64), start).tolist() for x in (fault == 1, fault == 2, fault == 3, broken)]
    rows = [dict(zip(["conv_id", *COUNTS], r, strict=False)) for r in zip(ids, *counts, strict=True)]
    inner = slice(1, len(rows) - 1)
    repairs = Repairs(kinds, start[inner], end[inner], np.broadcast_to(TAIL_COST, (len(rows[inner]), N_STATES)))
    begin = np.full(len(rows[inner]), START)
    costs = repairs.cost[repairs.first[:-1], START].tolist()
    for row, cost, edits, lines, final in zip(rows[inner], costs, *repairs.told(begin, roles, texts), strict=True):
        row |= {"cost": cost, "audit": (edits + TAILS[final]).decode(), "repaired_sha256": digest(lines + tail_lines(final))}
    for k in {0, len(rows) - 1}:
        a, b = int(start[k]), int(end[k])
        ways = Repairs(kinds, np.full(N_STATES, a), np.full(N_STATES, b), np.where(np.eye(N_STATES, dtype=bool), 0, NEVER))
        first, ranks = ways.first[:-1], ways.ranks().reshape(-1, N_STATES)
        rows[k] |= {
            "task": task, "block": 2 * block + (k > 0), "letters": bytes([letters[a], letters[b - 1]]), "costs": ways.cost[first].ravel().tolist(),
            "ranks": ranks[first].ravel().tolist(), "kinds": kinds[a:b].astype(np.uint8).tobytes(), "roles": roles[a:b], "texts": texts[a:b],
        }
    return rows


def join_blocks(table: pa.Table) -> pa.Table:
    """The states before and after each block on the best path through one conversation."""
    table = table.sort_by([("task", "ascending"), ("block", "ascending")])
    costs, ranks = (np.array(table[c].to_pylist()).reshape(-1, N_STATES, N_STATES) for c in ("costs", "ranks"))
    ahead, choice = TAIL_COST, []
    for cost, rank in zip(costs[::-1], ranks[::-1], strict=True):
        total = cost + ahead[:, None]
        ahead = total.min(0)
        choice.append(np.where(total == ahead, rank, NEVER).argmin(0))
    states = [START]
    for best in choice[::-1]:
        states.append(int(best[states[-1]]))
    letters = np.frombuffer(b"".join(table["letters"].to_pylist()), np.uint8).astype(np.int64)
    number = np.arange(table.num_rows)
    broken = np.r_[False, broken_pairs(letters)[1::2]].astype(np.int64)
    return pa.table([table["task"], table["block"], states[:-1], states[1:], broken, number == 0, number == number[-1]], CHOSEN.replace(",", "").split()[::2])


def repaired_block(row: dict) -> dict:
    """The edits and repaired turns of one block between its two states."""
    kinds = np.frombuffer(row["kinds"], np.uint8).astype(np.int64)
    end_cost = np.where(np.arange(N_STATES) == row["after"], 0, NEVER)[None]
    repairs = Repairs(kinds, np.zeros(1, np.int64), np.array([len(kinds)]), end_cost)
    (edits,), (lines,), _ = repairs.told(np.array([row["before"]]), row["roles"], row["texts"])
    cost = int(repairs.cost[0, row["before"]])
    if row["last"]:
        edits, lines, cost = edits + TAILS[row["after"]], lines + tail_lines(row["after"]), cost + int(TAIL_COST[row["after"]])
    return row | {"audit": edits.decode(), "turns": "\n".join(lines) if lines else None, "cost": cost, "illegal": row["illegal"] + row["broken"]}


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Join sorted blocks, each conversation's turns passing through one digest."""
    for row in (r for batch in batches for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
        if row["first"]:
            done, audit, sha, empty = dict.fromkeys(COUNTS, 0) | {"conv_id": row["conv_id"]}, [], hashlib.sha256(), True
        if row["turns"] is not None:
            sha.update(row["turns"].encode() if empty else b"\n" + row["turns"].encode())
            empty = False
        audit.append(row["audit"])
        done |= {c: done[c] + row[c] for c in COUNTS}
        if row["last"]:
            yield done | {"audit": "".join(audit), "repaired_sha256": sha.hexdigest()}


def in_rows(schema: str, rows_of):
    """A function for mapInArrow from one that turns batches into dicts."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            yield pa.RecordBatch.from_pylist(rows, fields)

    return run, schema


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault and its role's letter, by conversation and turn across all tasks."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # equal rows travel as one with their number
    counted = written(rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("message", F.md5("text")))
    place = F.coalesce("turn", F.lit(-(2**63)))
    said = counted.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("message").alias("m")).agg(F.min(place).alias("first"), F.count("*").alias("n"))
    again = said.where("n > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("message") == F.col("m"))
    spread = counted.join(again, same & (F.pmod(F.xxhash64("turn"), F.lit(SPREAD)) == F.col("part")), "left")
    each = spread.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 1)
        .when((F.col("copy") > 1) | (place > F.col("first")), 2)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), 3)
        .otherwise(0)
    )
    initial = F.array_position(F.array(*map(F.lit, LETTERS)), F.substring("role", 1, 1))
    letter = F.when(initial > 0, initial - 1).otherwise(len(LETTERS))
    order = ["conv_id", "turn", "role", "text", "copy"]
    ready = written(each.select(*order, fault.alias("fault"), letter.alias("letter")))
    near = [F.substring("text", 1, 40) if c == "text" else F.col(c) for c in order]
    parts = int(ready.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ready.repartitionByRange(parts, *near).sortWithinPartitions(*order)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair ``turns(conv_id, turn, role, text)``, one row per conversation.

    Turns go by their number, those without one first and equal numbers by role
    and text. A turn's first fault counts: blank, a duplicate of an earlier role
    and text, or truncated (not ending in a full stop, exclamation or question
    mark). Returns conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbouring roles out of order), cost, audit (the edits
    as initials of delete, insert, keep and rerole) and repaired_sha256 (of the
    repaired turns as ``role:text``, one a line).

    Null roles and texts count as empty, rows without conv_id as one
    conversation, other columns are ignored. ``conversations(conv_id)`` lists
    conversations to report even if no turn of theirs is given.
    """
    schema = REPAIRED.format(dict(turns.dtypes)["conv_id"])

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        task = TaskContext.get().partitionId()
        return (solve_batch(b, task, k) for k, b in enumerate(batches) if b.num_rows)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        return ([repaired_block(r)] for b in batches for k in range(b.num_rows) for r in b.slice(k, 1).to_pylist())

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        return ([row] for row in whole_conversations(batches))

    rows = written(sorted_turns(turns).drop("turn", "copy").mapInArrow(*in_rows(schema + BLOCK, solved)))
    blocks = rows.where("task is not null")
    chosen = blocks.select("conv_id", "task", "block", "letters", "costs", "ranks").groupBy("conv_id").applyInArrow(join_blocks, CHOSEN)
    parts = blocks.join(chosen, ["task", "block"]).mapInArrow(*in_rows(schema + ", turns string, task long, block long, first boolean, last boolean", pieces))
    long = parts.repartition("conv_id").sortWithinPartitions("conv_id", "task", "block").mapInArrow(*in_rows(schema, joined))
    repaired = rows.where("task is null").select(*long.columns).union(long)

    numbers = turns.select("conv_id", F.col("turn").cast("long").alias("turn")).distinct().groupBy(F.col("conv_id").alias("id"))
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    ids = gaps if conversations is None else gaps.select("id").union(conversations.select("conv_id")).distinct().join(gaps.withColumnRenamed("id", "g"), F.col("id").eqNullSafe(F.col("g")), "left")
    filled = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(repaired, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, filled.get(c, F.lit(0).cast("long"))).alias(c) for c in ["gaps", *COUNTS, "audit", "repaired_sha256"])
    )
