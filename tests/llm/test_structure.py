"""Test conversation structure repair against a search over edit sequences, on synthetic chats."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from aulario.llm.structure import audit_structure, repair_structure
from aulario.llm.turn_edits import EMPTY, EditCosts, EditPlanner, applied, to_symbol
from tests.llm.structure_model import (
    expected_audit_row,
    find_cheapest_repair,
    classify_faults,
    sort_turns,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
EDGE_CASE_CONVERSATIONS = {
    None: [(0, "user", "No id?"), (1, "assistant", "None.")],
    -1: [(None, None, None), (None, "user", "b."), (None, "assistant", "a.")],
    -2: [(3, "user", " \t\r\n\x0b\x0c"), (9, "user", ""), (9, "user", "")],
    -3: [(0, "system", "Alone.")],
    -4: [
        (0, "user", "Twice. \n"),
        (0, "user", "Twice. \n"),
        (2**40, "assistant", "Odd.\xa0"),
    ],
    -5: [(0, "user", "long " * 300_000 + "?"), (1, "assistant", "\N{GRINNING FACE}")],
}


def conversations(count, max_length):
    rng = random.Random(count)

    def generate_turns(length):
        for _ in range(length):
            role = rng.choice(ROLES)
            suffix = rng.choice(["", ".", ".", "!", "? "])
            for _ in range(rng.choice([1, 1, 1, 2, 5])):
                yield role, f"{rng.randrange(3 * length)}{suffix}" * (
                    rng.random() > 0.1
                )

    def add_turn_numbers(turns):
        return [(n + n // 7 - (n % 9 == 1), *turn) for n, turn in enumerate(turns)]

    return {
        n: add_turn_numbers(generate_turns(rng.randint(1, max_length)))
        for n in range(count)
    } | EDGE_CASE_CONVERSATIONS


def table(spark, chats):
    rows = [(conv_id, *row) for conv_id, turns in chats.items() for row in turns]
    random.Random(0).shuffle(rows)
    turns_df = with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    return turns_df.withColumns(
        dict.fromkeys(["conversation", "fault", "cost", "nth"], F.lit(0))
    )


def run_edit_planner(planner, turns):
    symbols = [
        to_symbol(role, fault)
        for (role, _), fault in zip(turns, classify_faults(turns))
    ]
    edit_script, state, cost = planner.edits(symbols, EMPTY, planner.closing_costs)
    total_cost = cost + planner.closing_costs[state]
    assert (
        total_cost == applied(planner.crossing(symbols), planner.closing_costs)[EMPTY]
    )
    return total_cost, edit_script + planner.closing[state]


def test_all_short_conversations_get_first_minimum_cost_repair():
    planner = EditPlanner()
    templates = [
        *product(("system", "user", "assistant", "tool"), ("{}.", "{}")),
        ("user", ""),
    ]
    for length in range(5):
        for sequence in product(templates, repeat=length):
            turns = [(role, text.format(n)) for n, (role, text) in enumerate(sequence)]
            assert run_edit_planner(planner, turns) == find_cheapest_repair(turns)[:2]


def test_runs_of_varying_length_match_reference_repair():
    planner = EditPlanner()
    for role, text, length in product(
        ("system", "user", "tool"), ("{}.", "{}", ""), range(1, 20)
    ):
        run = [(role, text.format(n)) for n in range(length)]
        turns = [("user", "Hi."), *run, ("agent", "Ok.")]
        assert run_edit_planner(planner, turns) == find_cheapest_repair(turns)[:2]


def test_long_run_needs_few_matrix_operations(monkeypatch):
    calls = []
    monkeypatch.setattr(
        "aulario.llm.turn_edits.applied", lambda *a: calls.append(1) or applied(*a)
    )
    planner = EditPlanner()
    edit_script, _, cost = planner.edits(
        [to_symbol("user", None)] * 10**6, EMPTY, planner.closing_costs
    )
    assert (edit_script, cost) == ("KR" * 500_000, 500_000)
    assert len(calls) < 300


def test_custom_edit_costs_change_repair():
    turns = [("user", "Hello?")]
    assert run_edit_planner(EditPlanner(), turns) == (2, "D")
    assert run_edit_planner(EditPlanner(EditCosts(delete=9)), turns) == (5, "KI")
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


@pytest.mark.parametrize("part_turns", [1, 7, 1024])
def test_audit_matches_reference_for_any_part_size(spark, unmerged, part_turns):
    chats = conversations(40, 14)
    expected_ids_df = spark.createDataFrame([(0,), (77,), (77,)], "conv_id bigint")
    result_df = audit_structure(
        table(spark, chats), expected_ids_df, part_turns=part_turns
    )
    assert_same_rows(
        result_df,
        [
            (conv_id, *expected_audit_row(turns))
            for conv_id, turns in (chats | {77: []}).items()
        ],
    )


def test_parts_contain_whole_messages_and_last_part_is_flagged(spark):
    chats = conversations(10, 14)
    parts = repair_structure(table(spark, chats), part_turns=5).sort("part").collect()
    for conv_id, rows in chats.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.is_last for part in conv_parts] == [False] * (
            (len(rows) - 1) // 5
        ) + [True]
        _, _, messages = find_cheapest_repair([row[1:] for row in sort_turns(rows)])
        assert [
            tuple(message) for part in conv_parts for message in part.messages
        ] == messages


def test_skewed_conversation_with_duplicate_rows_spans_partitions(spark, unmerged):
    text_expr = "IF(id % 4 = 0, concat(id, '.'), 'Same.') AS text"
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "0 AS turn", "'user' AS role", text_expr
    )
    parts_df = repair_structure(turns_df, part_turns=100).withColumn(
        "task", F.spark_partition_id()
    )
    task_stats = (
        parts_df.groupBy("task")
        .agg(F.count("*"), F.sum("duplicate"), F.sum("cost"))
        .collect()
    )
    _, n_parts, duplicates, costs = zip(*task_stats)
    assert max(n_parts) < 100 and (sum(duplicates), sum(costs)) == (
        14_999,
        2 * 15_000 + 2_500,
    )


def test_empty_input_and_single_shuffle(spark):
    assert repair_structure(table(spark, {})).isEmpty()
    assert (
        get_executed_plan(audit_structure(table(spark, conversations(2, 3)))).count(
            "Exchange"
        )
        == 1
    )
