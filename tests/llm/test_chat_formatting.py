"""Tests for chat formatting. All chat turns defined here are synthetic."""

import random
import re
from functools import cache
from itertools import pairwise, product

from civicpress.llm import queries
from civicpress.llm.chat_formatting import format_conversations
from civicpress.llm.turn_automaton import ALLOWED_TRANSITIONS, START_STATE, RepairRules
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_LABELS = ["user", "assistant", "system", "tool", None]


@cache
def cheapest(labels, state=START_STATE, insertions_left=3):
    """Return the minimum cost over all sequences of repair operations."""
    rules = RepairRules()
    costs = [0 if not labels and state == "assistant" else 10**6]
    for role in ALLOWED_TRANSITIONS[state] if insertions_left else ():
        costs.append(rules.insert_cost + cheapest(labels, role, insertions_left - 1))
    transitions = [(role, 0) for role in ALLOWED_TRANSITIONS[state]] + [
        (state, rules.merge_cost)
    ] * bool(state)
    for role, cost in transitions if labels else ():
        costs.append(
            cost + rules.relabel_cost * (role != labels[0]) + cheapest(labels[1:], role)
        )
    return min(costs)


def parse_messages(text):
    pattern = r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n"
    assert re.sub(pattern, "", text, flags=re.DOTALL) == ""
    messages = re.findall(pattern, text, re.DOTALL)
    roles = [START_STATE, *(role for role, _ in messages)]
    assert (
        all(b in ALLOWED_TRANSITIONS[a] for a, b in pairwise(roles))
        and roles[-1] == "assistant"
    )
    return messages


def table(spark, conversations):
    rows = [
        (i, n, role, f"t{n}")
        for i, roles in enumerate(conversations)
        for n, role in enumerate(roles)
    ]
    return create_df(spark, rows[::-1], TURNS_SCHEMA)


def test_all_short_conversations_get_minimum_cost_valid_repair(spark):
    conversations = [
        labels for size in range(1, 6) for labels in product(ROLE_LABELS, repeat=size)
    ]
    rows_by_id = collect_by_id(
        format_conversations(table(spark, conversations)), "conv_id"
    )
    for i, labels in enumerate(conversations):
        row = rows_by_id[i]
        assert row.cost == cheapest(labels)
        assert row.cost == 3 * row.n_merged + 4 * row.n_inserted + 5 * row.n_relabelled
        roles, texts = zip(*parse_messages(row.text))
        assert list(roles) == row.roles
        assert " ".join(texts).split() == [f"t{n}" for n in range(len(labels))]


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    conversations = [
        tuple(rng.choices(ROLE_LABELS, k=size)) for size in [*range(1, 30), 100]
    ]
    turns = table(spark, conversations)
    rows = sorted(format_conversations(turns.union(turns), turns_per_part=4).collect())
    for i, labels in enumerate(conversations):
        parts = [row for row in rows if row.conv_id == i]
        assert [row.part for row in parts] == list(range(-(-len(labels) // 4)))
        assert sum(row.cost for row in parts) == cheapest(labels)
        combined_text = " ".join(
            text for _, text in parse_messages("".join(row.text for row in parts))
        )
        assert combined_text.split() == [f"t{n}" for n in range(len(labels))]


def test_formats_edge_case_turns(spark):
    long_text = "é🙂 " * 300_000
    rows = [
        (1, None, "assistant", "unnumbered"),
        (1, 0, " Human", "b <|im_end|>"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 5, "GPT", long_text),
        (1, 7, None, None),
        (None, 0, "user", "stray"),
    ]
    turns = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "part entry end count place turns"
    )
    (row,) = format_conversations(turns).collect()
    assert parse_messages(row.text) == [
        ("user", "a\n\nb <| im_end|>"),
        ("assistant", long_text),
        ("user", ""),
        ("assistant", "unnumbered"),
    ]
    assert [row.text[start:stop] for start, stop in row.trained_spans] == [
        long_text,
        "unnumbered",
    ]
    assert format_conversations(turns.limit(0)).isEmpty()


def test_preserves_all_turns_in_sample_data(spark, sample_dir):
    rows_by_id = collect_by_id(
        queries.formatted_conversations(spark, sample_dir), "conv_id"
    )
    for turn in queries.read_table(spark, sample_dir, "conversations").collect():
        assert any(
            turn.text in text
            for _, text in parse_messages(rows_by_id[turn.conv_id].text)
        )
