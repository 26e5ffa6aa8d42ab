"""Repair conversations with the cheapest edits, and say which edits those were.

A conversation should read: perhaps a system turn, then turns of user and assistant in pairs. Turns
without text or said before have to go; others can stay, change their role or go, and missing turns
can be added. Costs come from a dynamic programme over the turns and the place reached in that
pattern. Among equally cheap repairs the one whose edits spell the least audit wins: all cheapest
edits are ranked by the audits that start with them, of 1, 2, 4 and more letters, and pointers
doubled in the same steps list the path.

A conversation's digest reads its texts in order, so one task reads a conversation. It never holds
one: turns arrive twice, first as codes of one byte each, then with their texts.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import steps

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
#: Faults of a turn, of which the first counts; a turn's code is 4 * role + fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
OTHER, SYSTEM, USER, ASSISTANT = range(4)
END = 16
#: Places in the pattern: nothing yet, then after a turn of the system, the user or the assistant.
START = 0
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Edits in the order of their letters; the first closes a conversation.
LETTERS = np.frombuffer(b"\nDIKR", dtype=np.uint8)
NEVER = 1 << 40
#: Codes that are worked on at once.
PIECE = 1 << 17


def edit_table() -> tuple[np.ndarray, np.ndarray]:
    """Cost and following place of each edit, by code, place and letter."""
    cost = np.full((END + 1, 4, len(LETTERS)), NEVER)
    place = np.zeros_like(cost)
    for at in range(4):
        cost[:, at, 2], place[:, at, 2] = INSERT, NEXT[at]
        if at in (START, ASSISTANT):
            cost[END, at, 0] = 0
        for code in range(END):
            role, fault = divmod(code, 4)
            cost[code, at, 1], place[code, at, 1] = DELETE, at
            if fault in (BLANK, DUPLICATE):
                continue
            extra = UNFINISHED if fault == TRUNCATED else 0
            cost[code, at, 4], place[code, at, 4] = REROLE + extra, NEXT[at]
            if role == NEXT[at] or (role == SYSTEM and at == START):
                cost[code, at, 3], place[code, at, 3] = KEEP + extra, role
    return cost, place


EDIT_COST, EDIT_PLACE = edit_table()


def code_costs() -> np.ndarray:
    """Least cost from place to place for each code, with up to two turns inserted before it."""
    direct = np.full((END + 1, 4, 4), NEVER)
    for letter in (0, 1, 3, 4):
        np.minimum.at(direct, (np.arange(END + 1)[:, None], np.arange(4), EDIT_PLACE[:, :, letter]), EDIT_COST[:, :, letter])
    return np.minimum(direct, np.minimum(INSERT + direct[:, NEXT], 2 * INSERT + direct[:, NEXT[NEXT]]))


CODE_COST = code_costs()


def remaining_costs(matrices: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least cost from each place before each code to the end, given the costs behind the last one.

    Neighbours merge in pairs, so that the number of steps is the logarithm of the length.
    """
    n = len(matrices)
    if n == 1:
        return np.stack([(matrices[0] + after).min(axis=1), after])
    pairs = n // 2
    merged = (matrices[0:2 * pairs:2, :, :, None] + matrices[1:2 * pairs:2, None]).min(axis=2)
    if n % 2:
        merged = np.concatenate([merged, matrices[-1:]])
    known = remaining_costs(merged, after)
    costs = np.empty((n + 1, 4), dtype=np.int64)
    costs[0:2 * pairs:2] = known[:pairs]
    costs[1:2 * pairs:2] = (matrices[1:2 * pairs:2] + known[1:pairs + 1, None]).min(axis=2)
    costs[2 * pairs:] = known[pairs:]
    return costs


def least_path(codes: np.ndarray, after: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Letters and costs of the cheapest edits with the least audit, from ``place`` on, and where they end."""
    costs = remaining_costs(CODE_COST[codes], after)
    n = len(codes)
    targets = 4 * (np.arange(n)[:, None, None] + (LETTERS != ord("I"))) + EDIT_PLACE[codes]
    node, letter = np.divmod(np.flatnonzero(
        EDIT_COST[codes] + costs.ravel()[targets] == np.minimum(costs[:n], NEVER - 1)[:, :, None]), len(LETTERS))
    target = targets.reshape(4 * n, -1)[node, letter]
    first = np.full(4 * n + 5, len(node))  # edits of a node lie together; there are none behind the last code
    first[node[::-1]] = np.arange(len(node))[::-1]
    jump = np.append(first[target], len(node))
    rank, jumps = np.append(letter + 1, 0), [jump]
    while (jump[:-1] < len(node)).any():
        rank = np.unique(rank * (len(rank) + len(LETTERS)) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
        jumps.append(jump)
    choices = np.flatnonzero(node == place)
    path = choices[np.argmin(rank[choices])][None]
    for jump in jumps:
        path = np.concatenate([path, jump[path]])
    path = path[path < len(node)]
    return LETTERS[letter[path]], EDIT_COST[codes[node[path] // 4], node[path] % 4, letter[path]], int(target[path[-1]]) % 4


@dataclass
class Conversation:
    """One conversation on its way through a task; ``write`` hashes what the edits leave of it."""

    head: dict
    codes: list = field(default_factory=list)
    audit: bytes = b""
    cost: int = 0
    done: int = 0
    role: str = ""
    digest: object = field(default_factory=hashlib.sha256)

    def add(self, role: str, text: str) -> None:
        self.digest.update((("\n" if self.role else "") + f"{role}:{text}").encode())
        self.role = role or " "

    def next_role(self) -> str:
        return "assistant" if self.role[:1] == "u" else "user"

    def insert(self) -> None:
        while self.audit[self.done:self.done + 1] == b"I":
            self.add(self.next_role(), "")
            self.done += 1

    def write(self, roles: list[str], texts: list[str]) -> None:
        for role, text in zip(roles, texts):
            self.insert()
            edit = self.audit[self.done]
            self.done += 1
            if edit != ord("D"):
                self.add(role if edit == ord("K") else self.next_role(), text)

    def close(self) -> dict:
        self.insert()
        return self.head | {"cost": self.cost, "audit": self.audit.decode(), "repaired_sha256": self.digest.hexdigest()}


def plan(conversations: list[Conversation]) -> None:
    """Set the audit and cost of each conversation."""
    codes = np.concatenate([part for one in conversations for part in (*one.codes, np.array([END], dtype=np.uint8))])
    pieces = [codes[at:at + PIECE] for at in range(0, len(codes), PIECE)]
    after = [np.array([0, NEVER, NEVER, NEVER])]
    for piece in pieces[:0:-1]:
        after.append(np.minimum(remaining_costs(CODE_COST[piece], after[-1])[0], NEVER))
    place, letters, costs = START, [], []
    for piece, behind in zip(pieces, reversed(after)):
        spelled, paid, place = least_path(piece, behind, place)
        letters.append(spelled)
        costs.append(paid)
    audits, total = np.concatenate(letters), np.concatenate([[0], np.cumsum(np.concatenate(costs))])
    ends = np.flatnonzero(audits == ord("\n"))
    for one, begin, end in zip(conversations, [0, *(ends[:-1] + 1)], ends):
        one.audit, one.cost, one.codes = audits[begin:end].tobytes(), int(total[end] - total[begin]), []


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
RESULT = pa.schema([(name, pa.int64()) for name in ("conv_id", *COUNTS, "cost")]
                   + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns come twice, first as codes and then as texts."""
    reading: list[Conversation] = []
    planned: deque[Conversation] = deque()
    current = None
    for batch in steps(batches):
        phase, place, code = (np.asarray(batch.column(name)) for name in ("phase", "place", "code"))
        starts = np.union1d(np.flatnonzero(place == 1), [0])
        sections = list(zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]))
        for begin, end in sections:
            if phase[begin] == 0:
                if place[begin] == 1:
                    reading.append(Conversation(batch.slice(begin, 1).select(["conv_id", *COUNTS]).to_pylist()[0]))
                reading[-1].codes.append(code[begin:end].astype(np.uint8))
        ready = len(reading) - (phase[-1] == 0)  # the codes of the last one may go on
        if ready:
            plan(reading[:ready])
            planned.extend(reading[:ready])
            reading = reading[ready:]
        closed = []
        for begin, end in sections:
            if phase[begin] == 1:
                if place[begin] == 1:
                    closed += [current.close()] if current else []
                    current = planned.popleft()
                part = batch.slice(begin, end - begin)
                current.write(part.column("role").to_pylist(), part.column("text").to_pylist())
        yield pa.RecordBatch.from_pylist(closed, RESULT)
    if current:
        yield pa.RecordBatch.from_pylist([current.close()], RESULT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the cheapest repair of each conversation (conv_id, turn, role, text).

    Turns count in the order of ``turn`` (nulls first), then role and text; a null role or text is one
    space. Returns a row per conv_id, null included: ``gaps`` in the turn numbers; turns that are
    ``blank``, else ``duplicate`` (role and text came before), else ``truncated`` (no closing mark);
    neighbours in ``illegal`` order; ``cost`` and ``audit`` of the repair (letters of Keep, Rerole,
    Delete and Insert) and ``repaired_sha256``, the digest of its lines ``role:text``.
    """
    own = Window.partitionBy("conv_id")
    ordered = own.orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    initial = F.substring("role", 1, 1)
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    before = F.lag(initial).over(ordered)
    rows = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id").withColumn("fault", fault)
            .select("*", F.row_number().over(ordered).alias("place"),
                    F.greatest(F.col("turn") - F.lag("turn").over(ordered) - 1, F.lit(0)).alias("skipped"),
                    (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("wrong")))
    counts = [F.coalesce(F.sum(value.cast("long")).over(own), F.lit(0)).alias(name) for name, value in zip(COUNTS, (
        F.col("skipped"), F.col("fault") == BLANK, F.col("fault") == DUPLICATE, F.col("fault") == TRUNCATED, F.col("wrong")))]
    twice = (rows.select("conv_id", "place", "role", "text", (4 * role + F.col("fault")).alias("code"), *counts)
             .withColumn("phase", F.explode(F.array(F.lit(0), F.lit(1))))
             .withColumn("text", F.when(F.col("phase") == 1, F.col("text"))))
    return (twice.sortWithinPartitions("conv_id", "phase", "place")
            .mapInArrow(repair, "conv_id long, " + ", ".join(f"{name} long" for name in COUNTS)
                        + ", cost long, audit string, repaired_sha256 string"))
