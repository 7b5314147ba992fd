"""Repairs of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty, or user and assistant take turns after at
most one system turn.  Every turn is kept, given another role or deleted, and
empty turns are inserted, at the lowest total cost; of several cheapest repairs
the one whose audit string (one letter for each edit) comes first is taken.

Costs to the end are found backwards over the turns.  The edits that keep to
them form a graph, in which each edit is ranked by the audit string that starts
with it: by its own letter first, then by its first 2, 4, 8 ... letters, as the
ranks of two halves give the rank of the whole.  The pointers from each half to
the next lead through the least path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.rows import batches_of, rows_of
from aidledger.llm.storage import limit_batches

#: Edits by letter, least first; their costs are below.
END, DELETE, INSERT, KEEP, REROLE = range(5)
LETTERS = b"\0DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

#: What a repaired conversation has so far: nothing, a system turn, or a user's or assistant's turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (True, False, False, True)
#: The only role that may follow by insertion or change, as the state that it leads to.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Where a kept turn leads, by the initial of its role.
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
AUDITS = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)
REPAIRED = "conv_id bigint, place bigint, edit string, role string, text string"

#: Turns whose edits are ranked together.
CHUNK = 20_000


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with nulls as empty texts and a checksum that orders those of equal number."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    rows = limit_batches(turns).select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def _final_costs() -> list[int]:
    costs = [0 if complete else None for complete in COMPLETE]
    while None in costs:
        costs = [INSERT_COST + costs[NEXT[s]] if c is None and costs[NEXT[s]] is not None else c for s, c in enumerate(costs)]
    return costs


FINAL_COSTS = _final_costs()


def _cheapest_edits(initials: list[str], faults: list[int]) -> tuple[int, list[tuple[int, int, int]]]:
    """The lowest cost of a repair, and the edits that lead to it from each row and state.

    Each edit is its letter, the node it starts from and the node it leads to;
    node ``4 * row + state`` stands before that row.  Edits are in order of
    their nodes and letters.
    """
    following, rows = FINAL_COSTS, []
    for row in range(len(initials), -1, -1):
        if row == len(initials):
            edits = [[(0, END, 4 * row + state)] if COMPLETE[state] else [] for state in range(4)]
        else:
            fault, kept, after = faults[row], KEPT.get(initials[row]), 4 * row + 4
            edits = [[(DELETE_COST + following[state], DELETE, after + state)] for state in range(4)]
            if fault in (FINE, TRUNCATED):
                extra = TRUNCATED_COST if fault else 0
                for state in range(4):
                    if kept and kept[state] is not None:
                        edits[state].append((extra + following[kept[state]], KEEP, after + kept[state]))
                    edits[state].append((extra + REROLE_COST + following[NEXT[state]], REROLE, after + NEXT[state]))
        costs = [min(options)[0] if options else None for options in edits]
        for _ in range(3):  # an insertion leads to another state before the same row
            for state in range(4):
                inserted = costs[NEXT[state]]
                if inserted is not None and (costs[state] is None or inserted + INSERT_COST < costs[state]):
                    costs[state] = inserted + INSERT_COST
        for state in range(4):
            edits[state].append((costs[NEXT[state]] + INSERT_COST, INSERT, 4 * row + NEXT[state]))
        rows.append([
            (letter, 4 * row + state, target)
            for state in range(4)
            for cost, letter, target in sorted(edits[state], key=lambda edit: edit[1])
            if cost == costs[state]
        ])
        following = costs
    return following[START], [edit for edits in reversed(rows) for edit in edits]


def least_audits(conversations: list[tuple[list[str], list[int]]]) -> list[tuple[int, str]]:
    """For the initials and faults of each conversation's turns: the lowest cost and the least audit string."""
    costs, edits, starts, base = [], [], [], 0
    for initials, faults in conversations:
        cost, some = _cheapest_edits(initials, faults)
        costs.append(cost)
        starts.append(base)
        edits += [(letter, node + base, target + base) for letter, node, target in some]
        base += 4 * len(initials) + 4
    letters, nodes, targets = np.array(edits, dtype=np.int64).reshape(-1, 3).T
    first = np.full(base, -1)
    first[nodes[::-1]] = np.arange(len(nodes))[::-1]
    # The edit that goes on after each one; the end goes on with itself.
    jump, rank, jumps = first[targets], letters, []
    while True:
        jumps.append(jump)
        if (letters[jump] == END).all():
            break
        _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
        jump = jump[jump]
    on_path = np.zeros(len(letters), dtype=bool)
    for start in starts:
        options = np.arange(first[start], first[start] + np.count_nonzero(nodes[first[start] : first[start] + 4] == start))
        on_path[options[np.argmin(rank[options])]] = True
    for jump in reversed(jumps):
        on_path[jump[on_path]] = True
    path = np.flatnonzero(on_path & (letters != END))
    # Before one row, insertions come ahead of what becomes of the row.
    path = path[np.lexsort((letters[path] != INSERT, nodes[path] // 4))]
    text = np.frombuffer(LETTERS, dtype=np.uint8)[letters[path]].tobytes().decode()
    ends = np.searchsorted(nodes[path] // 4, [start // 4 for start in starts] + [base // 4])
    return [(cost, text[at:end]) for cost, at, end in zip(costs, ends, ends[1:])]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its cheapest repair and the repair's audit string.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns come in
    order of ``turn``, nulls first; null roles and texts count as empty; rows
    without a ``conv_id`` form one conversation; an empty table gives no rows.

    * ``gaps``: numbers missing between the least and the greatest turn;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault, a
      text without any character but white space, a role and text seen before,
      or a text that doesn't end in ``.``, ``!`` or ``?``;
    * ``illegal``: neighbours whose roles can't follow each other;
    * ``audit``: D for each deleted, I inserted, K kept and R changed turn.

    Only a few bytes for each turn are gathered in one task: its number, the
    initial of its role, its fault and a checksum.  The texts aren't.
    """
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, BLANK).when(whole, FINE).otherwise(TRUNCATED)
    codes = _ordered_turns(turns).select(
        "conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")
    )

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def audits() -> Iterator[tuple]:
            waiting, turns_waiting = [], 0
            for conv_id, rows in groupby(rows_of(batches), key=lambda row: row["conv_id"]):
                initials, faults, numbers, seen = [], [], set(), set()
                for row in rows:
                    repeated = row["digest"] in seen
                    seen.add(row["digest"])
                    numbers.add(row["turn"])
                    initials.append(row["initial"])
                    faults.append(DUPLICATE if repeated and row["fault"] != BLANK else row["fault"])
                numbers.discard(None)
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                illegal = sum(one + other not in ("su", "ua", "au") for one, other in zip(initials, initials[1:]))
                counts = [faults.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)]
                waiting.append(((conv_id, gaps, *counts, illegal), (initials, faults)))
                turns_waiting += len(initials)
                if turns_waiting >= CHUNK:
                    yield from finished(waiting)
                    waiting, turns_waiting = [], 0
            if waiting:
                yield from finished(waiting)

        def finished(waiting: list) -> Iterator[tuple]:
            found = least_audits([codes for _, codes in waiting])
            return (report + result for (report, _), result in zip(waiting, found))

        return batches_of(audits(), AUDITS)

    return codes.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(audit, AUDITS)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, one row each in order of ``place`` (from 0).

    ``audits`` is what :func:`audit_conversations` gives for ``turns``.
    ``edit`` is the letter of what was done to the turn.  Spark sorts each
    conversation's turns behind its audit string, and they are edited one by
    one, so a conversation of any length fits.
    """
    rows = _ordered_turns(turns).select("conv_id", F.lit(1).alias("part"), "turn", "digest", "role", "text")
    leads = audits.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), key=lambda row: row["conv_id"]):
                state, place = START, 0
                for edit in next(rows)["text"]:
                    row = {"role": None, "text": ""} if edit == "I" else next(rows)
                    if edit == "D":
                        continue
                    state = KEPT[row["role"][0]][state] if edit == "K" else NEXT[state]
                    yield conv_id, place, edit, row["role"] if edit == "K" else ROLES[state], row["text"]
                    place += 1

        return batches_of(repaired(), REPAIRED)

    both = leads.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "part", "turn", "digest").mapInArrow(repair, REPAIRED)


def turn_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation's ``role:text`` lines.

    Reads the rows in the order in which :func:`repair_conversations` gives them.
    """
    columns = "conv_id bigint, repaired_sha256 string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), key=lambda row: row["conv_id"]):
                digest = hashlib.sha256()
                for place, row in enumerate(rows):
                    digest.update(f"{chr(10) if place else ''}{row['role']}:{row['text']}".encode())
                yield conv_id, digest.hexdigest()

        return batches_of(digests(), columns)

    return repaired.mapInArrow(read, columns)
