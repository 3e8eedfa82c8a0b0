"""Repair conversation role sequences at minimum cost and render them for training.

Long conversations are split into parts so that no task needs a whole one in memory. Each part first
computes a small matrix of repair costs between every pair of automaton states. Chaining these
matrices determines the boundary states, and the parts are then repaired in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    create_map,
    expr,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicpress.llm.batches import sanitize_text
from civicpress.llm.turn_automaton import START_STATE, Automaton, RepairRules
from civicpress.operators.ordering import with_row_number
from civicpress.storage import checkpoint_with_count

TURNS_PER_PART = 4096

# Map alternative role names found in chat logs to canonical roles.
ROLE_ALIASES = {
    "ai": "assistant",
    "bot": "assistant",
    "developer": "system",
    "function": "tool",
    "gpt": "assistant",
    "human": "user",
    "model": "assistant",
}

_PARTS_PER_STEP = 256
_RESULT_SCHEMA = """
    conv_id long, part long, text string, roles array<string>,
    trained_spans array<struct<start: long, stop: long>>, n_turns long, n_merged long,
    n_relabelled long, n_inserted long, cost long"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages; ChatML by default.

    ``marker`` is the prefix of the template's control tokens. Occurrences in a turn's text are
    replaced with ``defused`` to prevent control token injection.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    marker: str = "<|im_"
    defused: str = "<| im_"
    trained_role: str = "assistant"


def format_conversations(
    conversations: DataFrame,
    rules: RepairRules = RepairRules(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one repaired row per ``conv_id`` and ``part`` of at most ``turns_per_part`` turns.

    Concatenating ``text`` in part order gives the full conversation. ``roles`` lists the roles of
    messages that start in the part, and ``trained_spans`` holds the code-point ranges of assistant
    text. Each row also has turn and repair counts and the total ``cost``. No text is dropped.

    Turns are deduplicated and ordered by ``turn`` with nulls last, then by role and text. Roles are
    trimmed, lowercased and resolved through aliases; null or unknown roles are relabelled. Null
    text is treated as empty, and rows with a null ``conv_id`` are filtered out. Other columns are
    ignored, and empty input gives an empty result.
    """
    turns = _clean_turns(conversations, rules)
    long_conv_ids, long_conv_count = checkpoint_with_count(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_part)
        .select("conv_id")
    )
    parts = _group_turns_by_part(
        turns.join(long_conv_ids, "conv_id", "left_anti").withColumn("part", lit(0))
    )
    parts = parts.withColumns(
        {"entry": lit(START_STATE), "end": lit(None).cast("string")}
    )
    if long_conv_count:
        long_conv_turns = turns.join(long_conv_ids, "conv_id", "left_semi")
        parts = parts.unionByName(
            _split_conversations(long_conv_turns, rules, turns_per_part)
        )
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def repair_and_render(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(rules)
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_STEP):
                chunk = batch.slice(start, _PARTS_PER_STEP).to_pylist()
                rendered = [_render_part(part, automaton, template) for part in chunk]
                yield pa.RecordBatch.from_pylist(rendered, schema)

    return parts.mapInArrow(repair_and_render, _RESULT_SCHEMA)


def _clean_turns(conversations: DataFrame, rules: RepairRules) -> DataFrame:
    roles = {role: role for role in rules.legal_turns if role != START_STATE}
    role_by_name = {
        alias: role for alias, role in ROLE_ALIASES.items() if role in roles
    } | roles
    role_lookup = create_map(
        *(lit(entry) for pair in role_by_name.items() for entry in pair)
    )
    return conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        try_element_at(role_lookup, lower(trim("role"))).alias("role"),
        sanitize_text("text"),
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct("unnumbered", "turn", "role", "text")))
    return turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))


def _split_conversations(
    turns: DataFrame, rules: RepairRules, turns_per_part: int
) -> DataFrame:
    """Split conversations into parts with ``entry`` and ``end`` states; the last ``end`` is null."""
    order_by = ["unnumbered", "turn", "role", "text"]
    numbered = with_row_number(
        turns.distinct(), ["conv_id"], order_by, "place"
    ).withColumn("part", expr(f"(place - 1) div {turns_per_part}"))

    def compute_transfer_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(rules)
        for batch in batches:
            costs = [
                automaton.transfer_costs(labels.as_py()) for labels in batch["labels"]
            ]
            column = pa.array(costs, pa.list_(pa.float64()))
            yield batch.drop_columns("labels").append_column("transfer", column)

    def resolve_boundary_states(part_costs: pa.Table) -> pa.Table:
        part_costs = part_costs.sort_by("part")
        states = Automaton(rules).boundary_states(part_costs["transfer"].to_pylist())
        return (
            part_costs.drop_columns("transfer")
            .append_column("entry", pa.array(states[:-1]))
            .append_column("end", pa.array([*states[1:-1], None], pa.string()))
        )

    boundaries = (
        numbered.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct("place", "role")))["role"].alias("labels"))
        .withColumn("conv_id", col("conv_id").cast("long"))
        .mapInArrow(
            compute_transfer_costs, "conv_id long, part long, transfer array<double>"
        )
        .groupBy("conv_id")
        .applyInArrow(
            resolve_boundary_states, "conv_id long, part long, entry string, end string"
        )
    )
    return _group_turns_by_part(numbered).join(boundaries, ["conv_id", "part"])


def _render_part(part: dict, automaton: Automaton, template: ChatTemplate) -> dict:
    """Repair and render a part, leaving its last message open if a later part may continue it."""
    turns, is_last = part["turns"], part["end"] is None
    moves = automaton.repair(
        [turn["role"] for turn in turns], part["entry"], part["end"]
    )
    closing_roles = automaton.closing(moves[-1].role) if is_last else ()
    fragments, roles, spans, length = [], [], [], 0

    def write(text: str) -> None:
        nonlocal length
        fragments.append(text)
        length += len(text)

    def start_messages(*message_roles: str) -> None:
        for role in message_roles:
            if roles or part["entry"] != START_STATE:
                write(template.closing)
            write(template.opening.format(role=role))
            roles.append(role)

    for turn, move in zip(turns, moves):
        if move.merged:
            write(template.between_merged)
        else:
            start_messages(*move.inserted, move.role)
        text = turn["text"].replace(template.marker, template.defused)
        if text and move.role == template.trained_role:
            spans.append({"start": length, "stop": length + len(text)})
        write(text)
    if is_last:
        start_messages(*closing_roles)
        write(template.closing)
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(fragments),
        "roles": roles,
        "trained_spans": spans,
        "n_turns": len(turns),
        "n_merged": sum(move.merged for move in moves),
        "n_relabelled": sum(
            move.role != turn["role"] for turn, move in zip(turns, moves)
        ),
        "n_inserted": sum(len(move.inserted) for move in moves) + len(closing_roles),
        "cost": sum(move.cost for move in moves)
        + len(closing_roles) * automaton.rules.insert_cost,
    }
