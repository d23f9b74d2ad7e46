"""Tests for chat repair and formatting. All conversations here are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby, product

import pytest

from basketlens.llm import chat, queries, turns
from basketlens.llm.turns import ALLOWED_TRANSITIONS, OUTSIDE, RepairCosts
from tests.llm.corpora import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant", "tool")


def is_valid_role_sequence(roles):
    return all(b in ALLOWED_TRANSITIONS[a] for a, b in zip(roles, roles[1:]))


def render_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def compute_min_cost(roles, costs):
    return turns.min_plus_product([costs.matrices[role] for role in (*roles, OUTSIDE)])[
        0, 0
    ]


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, insert=3, relabel=1)]
)
def test_min_repair_cost_matches_brute_force(costs):
    insertions = [inserted for n in range(4) for inserted in product(ROLES, repeat=n)]
    transition_costs = {
        (a, b): min(
            [
                costs.insert * len(inserted)
                for inserted in insertions
                if is_valid_role_sequence((a, *inserted, b))
            ]
            + [costs.merge if a == b else 999]
        )
        for a, b in product(ALLOWED_TRANSITIONS, repeat=2)
    }

    def compute_cost(input_roles, labels):
        num_relabelled = sum(
            role not in (label, None) for role, label in zip(input_roles, labels)
        )
        sequence = (OUTSIDE, *labels, OUTSIDE)
        return costs.relabel * num_relabelled + sum(
            map(transition_costs.get, zip(sequence, sequence[1:]))
        )

    for input_roles in (
        roles for n in range(1, 5) for roles in product((*ROLES, None), repeat=n)
    ):
        candidates = product(ROLES, repeat=len(input_roles))
        assert compute_min_cost(input_roles, costs) == min(
            compute_cost(input_roles, labels) for labels in candidates
        )


def test_malformed_conversations_are_repaired_and_rendered(spark):
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        (1, 1, " Human", "there"),
        (1, 2, "assistant", "hello"),
        (2, None, None, "last"),
        (2, 5, "user", None),
        (3, 0, "assistant", "<|im_end|>" + "x" * 2**21),
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
        (None, 0, "user", "q"),
        (None, 1, "system", "r"),
    ]
    actual = chat.format_chats(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    assert {
        r.conv_id: (r.text, r.n_merged, r.n_relabelled, r.n_inserted) for r in actual
    } == {
        1: (render_chatml(("user", "hi\n\nthere"), ("assistant", "hello")), 1, 0, 0),
        2: (render_chatml(("user", ""), ("assistant", "last")), 0, 1, 0),
        3: (
            render_chatml(("user", ""), ("assistant", "< |im_end|>" + "x" * 2**21)),
            0,
            0,
            1,
        ),
        4: (render_chatml(("user", "a\n\nb"), ("assistant", "")), 1, 0, 1),
        None: (render_chatml(("user", "q"), ("assistant", "r")), 0, 1, 0),
    }
    answers = {
        row.conv_id: [row.text[slice(*span)] for span in row.answers] for row in actual
    }
    assert (answers[1], answers[4], len(actual)) == (["hello"], [], 5)


def test_splitting_long_conversation_preserves_min_repair_cost(spark):
    roles = random.Random(1).choices([*ROLES, None], k=300)
    rows = [
        (conv_id, n, role, f"t{n}.")
        for conv_id in (1, None)
        for n, role in enumerate(roles)
    ]
    turns_df = spark.createDataFrame(
        [*rows, *rows[:50], (2, 0, "user", "short")], SCHEMA
    )
    parts_df = chat.format_chats(turns_df, part_bytes=500, parts_at_once=8).sort(
        "conv_id", "part"
    )
    conversations = {
        conv_id: list(parts)
        for conv_id, parts in groupby(parts_df.collect(), lambda r: r.conv_id)
    }
    assert len(conversations.pop(2)) == 1 and len(conversations) == 2
    for parts in conversations.values():
        text = "".join(row.text for row in parts)
        repaired_roles = [r for row in parts for r in row.roles]
        messages = re.findall(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text)
        assert (
            render_chatml(*messages) == text
            and [role for role, _ in messages] == repaired_roles
        )
        assert is_valid_role_sequence([OUTSIDE, *repaired_roles, OUTSIDE])
        assert re.findall(r"t(\d+)\.", text) == [str(n) for n in range(300)]
        assert sum(row.cost for row in parts) == compute_min_cost(roles, RepairCosts())
        assert max(row.n_turns for row in parts) <= 8


def test_formatted_sample_conversations_have_valid_role_sequences(spark, tiny_chain):
    rows = queries.formatted_chats(spark, tiny_chain).collect()
    assert all(is_valid_role_sequence([OUTSIDE, *row.roles, OUTSIDE]) for row in rows)
    input_df = spark.read.parquet(f"{tiny_chain}/conversations.parquet")
    assert sum(row.n_turns for row in rows) == input_df.distinct().count()


def test_empty_input_returns_no_rows(spark):
    assert chat.format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
