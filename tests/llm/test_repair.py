"""Test conversation repair against an exhaustive edit script search, using synthetic data."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import asdict
from hashlib import sha256
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hiretrace.llm import jobs, turn_edits
from hiretrace.llm.grammar import re_pair
from hiretrace.llm.repair import repair_conversations, build_repair_report
from hiretrace.llm.turn_edits import EditCosts, EditPlanner
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, create_df, read_generated_rows
from tests.support.tables import assert_same_rows, tuples

TURN_TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
ROLES = (
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "admin",
    "User",
    "tool",
    "",
    None,
)


def build_expected_report(rows):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [
        (conv_id, *brute_force.repair_conversation(turns))
        for conv_id, turns in conversations.items()
    ]


def make_random_rows(seed, lengths):
    rng = random.Random(seed)

    def random_text():
        return rng.choice(
            (f"Point {rng.randrange(40)}.", f"So {rng.random()}?\n", "and", " ")
        )

    return [
        (
            conv_id,
            rng.choice((n, n, n, n, 2 * n, -n, None)),
            rng.choice(ROLES),
            random_text(),
        )
        for conv_id, length in enumerate(lengths)
        for n in range(length)
    ]


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=8))
def test_grammar_expands_to_input_sequences(sequences):
    def expand(symbol):
        return (
            [symbol]
            if symbol < 3
            else [n for child in rules[symbol - 3] for n in expand(child)]
        )

    rules, roots = re_pair(sequences, 3)
    assert [expand(root) for root in roots] == sequences
    assert len(set(rules)) == len(rules)
    if pairs := [pair for sequence in sequences for pair in pairwise(sequence)]:
        assert pairs.count(rules[0]) == max(map(pairs.count, pairs))


def test_alternating_conversations_share_grammar_rules():
    rules, _ = re_pair([[1, 2] * 2**power for power in range(11)], 3)
    assert len(rules) == 11


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=9, insert=1, truncated=4)]
)
def test_planner_selects_first_min_cost_edit_script(monkeypatch, costs):
    monkeypatch.setattr(turn_edits, "GRAMMAR_SYMBOLS", 900)
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product("suaxSUAX-", repeat=size)
    ]
    texts += [
        "".join(random.Random(n).choices("suuuaaaxUA-", k=4 + n % 9))
        for n in range(150)
    ]
    plans = EditPlanner(costs).scripts(
        pa.array(f"{t}$" for t in texts), pa.array([0] * len(texts))
    )
    for text, plan in zip(texts, plans.to_pylist(), strict=True):
        rows = [
            (c.lower(), "", "blank" if c == "-" else c.isupper() * "truncated")
            for c in text
        ]
        audit = plan["script"].translate(str.maketrans("uaUA", "IIRR"))
        assert (plan["cost"], audit) == brute_force.find_min_cost_edits(
            rows, **asdict(costs)
        )[:2]


def test_returns_repaired_turns_and_audit(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Why?"),
        (1, 5, "user", "Because it"),
        (1, 6, "user", "Thanks!"),
        (1, 7, "assistant", "Welcome."),
        (1, 8, "user", "Bye."),
    ]
    (part,) = repair_conversations(create_df(spark, rows, TURN_TYPES)).collect()
    assert part[:-1] == (1, 0, 1, 2, 0, 1, 1, 3, 8, "KKDRKKKI")
    assert part.turns == [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("assistant", "Because it"),
        ("user", "Thanks!"),
        ("assistant", "Welcome."),
        ("user", "Bye."),
        ("assistant", ""),
    ]


def test_job_matches_brute_force(spark, corpus_dir):
    report_df = build_repair_report(jobs.repaired_conversations(spark, corpus_dir))
    rows = read_generated_rows(corpus_dir, "conversations", *TURN_TYPES)
    assert_same_rows(tuples(report_df), build_expected_report(rows))


@pytest.mark.parametrize("part_turns", [3, 512])
def test_report_is_independent_of_part_size(spark, part_turns):
    rows = make_random_rows(part_turns, [1, 2, 3, 4, 6, 9, 10, 27, 28, 70] * 3)
    rows += [
        (None, n // 2, ROLES[n], text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [
        (-1, -(2**63), "user", "word " * 4_000_000),
        (-1, 2**63 - 1, "assistant", "Yes."),
    ]
    rows += [(-2, None, None, None)]
    parts_df = repair_conversations(
        create_df(spark, rows, TURN_TYPES, clashing=True), part_turns=part_turns
    )
    assert_same_rows(tuples(build_repair_report(parts_df)), build_expected_report(rows))


def test_skewed_conversation_is_split_into_parts(spark):
    rows = [(7, None, "user", "Hello?")] * 3000
    rows += [(7, n, ROLES[n % 2], f"Line {n}.") for n in range(1, 3000)]
    parts_df = repair_conversations(create_df(spark, rows, TURN_TYPES), part_turns=50)
    assert max(len(part.audit) for part in parts_df.collect()) == 50
    (report,) = build_repair_report(parts_df).collect()
    assert (report.cost, report.audit) == (3 * 2999, "K" + "D" * 2999 + "K" * 2999)


def test_empty_input_reports_only_expected_conversations(spark):
    parts_df = repair_conversations(create_df(spark, [], TURN_TYPES))
    assert build_repair_report(parts_df).collect() == []
    report_df = build_repair_report(
        parts_df, expected=create_df(spark, [(4,), (4,), (None,)], TURN_TYPES)
    )
    empty_report = (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert_same_rows(tuples(report_df), [(4, *empty_report), (None, *empty_report)])
