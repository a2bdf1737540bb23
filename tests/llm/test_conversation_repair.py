"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from shelfwork.llm import conversation_repair
from shelfwork.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from shelfwork.llm.role_alignment import END, OUTSIDE, Aligner, EditCosts
from tests.comparison import assert_rows, rows
from tests.llm.corpus import CONFLICTING_COLUMNS

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def find_min_cost_edits(
    symbols: str, costs: EditCosts = EditCosts()
) -> tuple[int, str, list[tuple]]:
    """Find the minimum-cost edits by best-first search, validating role order with a regex."""
    queue, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, position, initials, turns = heapq.heappop(queue)
        if position == len(symbols) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", initials) or (position, initials) in seen:
            continue
        seen.add((position, initials))
        edits = [
            (costs.insert, "I", initial, [(None, role)])
            for initial, role in ROLES.items()
        ]
        if symbol := symbols[position : position + 1]:
            edits.append((costs.delete, "D", "", []))
        if symbol and symbol != "x":
            penalty = costs.truncated * symbol.isupper()
            edits.append((penalty, "K", symbol.lower(), [(position, None)]))
            edits += [
                (costs.rerole + penalty, "R", i, [(position, role)])
                for i, role in ROLES.items()
            ]
        for edit_cost, edit, initial, turn in edits:
            next_state = (position + (edit != "I"), initials + initial, turns + turn)
            heapq.heappush(queue, (cost + edit_cost, audit + edit, *next_state))


def reference_repair(turns: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Return the report metrics and repaired turns for one conversation's (turn, role, text) rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    messages = [row[1:] for row in turns]
    defects = []
    symbols = ""
    for position, (role, text) in enumerate(messages):
        initial = role[0] if role[:1] in ("s", "u", "a") else "o"
        if not (non_whitespace := re.findall(r"[^\x20\x09-\x0D]", text)):
            defect, symbol = "blank", "x"
        elif (role, text) in messages[:position]:
            defect, symbol = "duplicate", "x"
        elif non_whitespace[-1] not in ".!?":
            defect, symbol = "truncated", initial.upper()
        else:
            defect, symbol = None, initial
        defects.append(defect)
        symbols += symbol
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    cost, audit, plan = find_min_cost_edits(symbols)
    repaired = [
        (role, "") if n is None else (role or messages[n][0], messages[n][1])
        for n, role in plan
    ]
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (gaps, *counts, illegal_transitions, cost, audit, digest), repaired


def make_edge_case_conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", " ", "", None]
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "Yes.",
        "Yes.",
        "No! \n",
        "é?",
        "cut",
        "a.\xa0",
        "\x1f",
    ]

    def generate_turns(count: int) -> list[tuple]:
        return [
            (
                rng.choice([i, i, i, 2 * i, -3, None]),
                rng.choice(roles),
                rng.choice([f"Remark {i}."] * 12 + texts),
            )
            for i in range(count)
        ]

    conversations = {conv_id: generate_turns(1 + conv_id % 9) for conv_id in range(60)}
    return conversations | {
        None: generate_turns(30),
        -1: generate_turns(150),
        -2: [(0, "user", "Again.")] * 40,
        -3: [(None, None, None)],
        2**63
        - 1: [
            (0, "user", "long " * 300_000 + "question?"),
            (1, "assistant", "Answer."),
        ],
    }


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=9, insert=1, truncated=0)]
)
def test_aligner_minimizes_cost_and_breaks_ties_by_audit_string(costs):
    aligner = Aligner(costs)
    for length in range(5):
        for symbols in map("".join, product("suaoUx", repeat=length)):
            assert aligner.edit(symbols + END, OUTSIDE, OUTSIDE) == find_min_cost_edits(
                symbols, costs
            )


def test_inserts_missing_turn_when_deletion_costs_more():
    cost, audit, turns = Aligner(EditCosts(rerole=9, delete=9)).edit(
        "suua" + END, OUTSIDE, OUTSIDE
    )
    assert (cost, audit, turns[2]) == (5, "KKIKK", (None, "assistant"))


@pytest.mark.parametrize("segment_bytes", [1 << 22, 1500], ids=["whole", "cut"])
def test_edge_case_conversations_match_reference_repair(
    spark, monkeypatch, segment_bytes
):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BYTES", segment_bytes)
    conversations = make_edge_case_conversations()
    input_rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    conflicting_columns = {
        name: lit(name)
        for name in [*CONFLICTING_COLUMNS, "segment", "place", "previous"]
    }
    segments = repair_conversations(
        spark.createDataFrame(input_rows, SCHEMA).withColumns(conflicting_columns)
    )

    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }
    assert_rows(
        repair_report(segments), [(key, *result[0]) for key, result in expected.items()]
    )
    assert_rows(
        repaired_turns(segments),
        [
            (key, n, *turn)
            for key, (_, turns) in expected.items()
            for n, turn in enumerate(turns)
        ],
    )
    ((max_segment_rows,),) = rows(
        segments.selectExpr("max(length(replace(audit, 'I')))")
    )
    assert (
        max_segment_rows <= segment_bytes // conversation_repair.ROW_OVERHEAD_BYTES + 1
    )


def test_empty_input_returns_no_rows(spark):
    segments = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair_report(segments).collect() == repaired_turns(segments).collect() == []
