"""Test conversation repair against a best-first search over all edit scripts. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
import tracemalloc
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from slotflow.llm.conversations import (
    repair_conversations,
    explode_repaired_turns,
    summarise_repairs,
)
from slotflow.llm.turn_edits import (
    min_cost_state_path,
    min_cost_edit_script,
    segment_transitions,
)
from slotflow.operators.frames import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
_WHITESPACE = " \t\n\v\f\r"


def _find_min_cost_repair(
    turns: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns of the minimum-cost script, breaking ties by audit string."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        edits = [(2, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        for role, text, defect in turns[position : position + 1]:
            edits.append((3, "D", 1, ()))
            if defect in (None, "truncated"):
                edits.append((bool(defect), "K", 1, ((role, text),)))
                edits += [
                    (2 + bool(defect), "R", 1, ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op, step, added_turns in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + op, position + step, result + added_turns),
            )


def brute_force_repairs(rows: list[tuple]) -> list[tuple]:
    conversations, summaries = defaultdict(list), []
    for conv_id, turn, *values in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, *(" " if v is None else v for v in values))
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [], {
            turn for is_numbered, turn, *_ in conv_rows if is_numbered
        }
        for *_, role, text in sorted(conv_rows):
            is_duplicate = any((role, text) == turn[:2] for turn in turns)
            last_char = text.rstrip(_WHITESPACE)[-1:]
            defect = (
                "blank"
                if not last_char
                else (
                    "duplicate"
                    if is_duplicate
                    else None if last_char in ".!?" else "truncated"
                )
            )
            turns.append((role, text, defect))
        cost, audit, result = _find_min_cost_repair(turns)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = [
            sum(turn[2] == defect for turn in turns)
            for defect in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        digest = hashlib.sha256("\n".join(map(":".join, result)).encode()).hexdigest()
        summaries.append(
            (conv_id, gaps, *defect_counts, invalid_transitions, cost, audit, digest)
        )
    return summaries


def _generate_conversations(seed: int) -> list[tuple]:
    """Generate short conversations, a skewed one with a third of all rows, and a long one with null turn numbers."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "admin", "User", "tool", "", None]

    def make_turn(conv_id: int | None, turn_number: int | None) -> tuple:
        text = f"Line {rng.randrange(150)}{rng.choice(['.', '!', '? \n', '', ', and'])}"
        return (
            conv_id,
            turn_number,
            rng.choice(roles),
            rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.1 else text,
        )

    rows = [
        make_turn(rng.choice([None, *range(90)]), rng.choice([None, *range(-2, 9)]))
        for _ in range(500)
    ]
    rows += [make_turn(100, rng.randrange(400)) for _ in range(300)] + [
        make_turn(101, None) for _ in range(60)
    ]
    return rows + rows[::17] + [(102, 1, "user", "Again.")] * 40


def test_edit_script_matches_brute_force_for_all_short_patterns():
    for kinds in (
        "".join(kinds)
        for length in range(5)
        for kinds in product("suaoSUAx", repeat=length)
    ):
        defects = [
            "blank" if kind == "x" else "truncated" if kind.isupper() else None
            for kind in kinds
        ]
        turns = [
            (kind.lower(), "", defect)
            for kind, defect in zip(kinds, defects, strict=True)
        ]
        assert (
            min_cost_edit_script(kinds)[:2] == _find_min_cost_repair(turns)[:2]
        ), kinds


def test_concatenated_segment_scripts_match_full_script():
    rng = random.Random(1)
    for _ in range(300):
        segments = [
            "".join(rng.choices("suuaaoSUAx", k=rng.randint(1, 5)))
            for _ in range(rng.randint(1, 5))
        ]
        state_pairs = pairwise(
            min_cost_state_path([segment_transitions(kinds) for kinds in segments])
        )
        audits = [
            min_cost_edit_script(kinds, *states).audit
            for kinds, states in zip(segments, state_pairs, strict=True)
        ]
        assert "".join(audits) == min_cost_edit_script("".join(segments)).audit


def test_edit_script_uses_sqrt_auxiliary_memory():
    kinds = "".join(random.Random(0).choices("suuaaoUx", k=100_000))
    min_cost_edit_script(kinds)
    tracemalloc.start()
    audit = min_cost_edit_script(kinds).audit
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 * len(audit)


@pytest.mark.parametrize("segment_bytes", [700, 1 << 22])
def test_repairs_are_independent_of_segment_size(spark, segment_bytes):
    rows = _generate_conversations(3)
    turns_df = (
        create_local_df(spark, rows, TURNS_SCHEMA)
        .repartition(5)
        .selectExpr("*", "1 AS segment", "2 AS kinds", "3 AS cost")
    )
    segments_df = repair_conversations(turns_df, segment_bytes=segment_bytes)
    assert_rows_equal(summarise_repairs(segments_df), brute_force_repairs(rows))
    max_segment_turns = segments_df.agg(
        F.max(F.length(F.translate("audit", "I", "")))
    ).first()[0]
    assert max_segment_turns <= segment_bytes // 128 + 1


def test_repaired_turns_include_edit_and_source_turn_number(spark):
    long_text = "Word. " * 2_000_000
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 2, "user", long_text),
        (1, 5, "user", "Hi?"),
    ]
    turns_df = create_local_df(
        spark, [*rows, (1, 6, "user", "Bye.")], TURNS_SCHEMA
    ).toDF("chat", "at", "who", "said")
    repaired_df = explode_repaired_turns(
        repair_conversations(turns_df, *turns_df.columns)
    ).sort("segment", "place")
    assert repaired_df.select("role", "text", "edit", "turn").collect() == [
        ("system", "Be brief.", "K", 0),
        ("user", "Hi?", "K", 1),
        ("assistant", "", "I", None),
        ("user", long_text, "K", 2),
        ("assistant", "Bye.", "R", 6),
    ]


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    assert summarise_repairs(
        repair_conversations(create_local_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
    turns_df = create_local_df(
        spark,
        [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")],
        TURNS_SCHEMA,
    )
    assert_rows_equal(
        summarise_repairs(repair_conversations(turns_df)).select("gaps", "audit"),
        [(None, "KK")],
    )
