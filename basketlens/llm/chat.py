"""Repair conversation role sequences at minimum cost and render them with a chat template."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from basketlens.llm.corpus import text_or_empty
from basketlens.llm.offsets import with_offsets
from basketlens.llm.turns import (
    OUTSIDE,
    STATES,
    RepairCosts,
    min_plus_product,
    min_cost_path,
    normalize_role,
)
from basketlens.sources.scratch import materialize

# Target size of a conversation part. A part may exceed it by at most one turn.
PART_BYTES = 2**20
# Per-turn overhead in bytes, excluding the text.
TURN_BYTES = 64
PARTS_PER_GROUP = 1024

_RENDERED_SCHEMA = """
    text string, roles array<string>, answers array<struct<start: int, end: int>>,
    n_turns int, n_merged int, n_relabelled int, n_inserted int, cost double
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    joiner: str = "\n\n"

    def opening(self, role: str) -> str:
        return "" if role == OUTSIDE else f"{self.start}{role}\n"

    def closing(self, role: str) -> str:
        return "" if role == OUTSIDE else f"{self.end}\n"

    def escaped(self, text: str) -> str:
        """Insert a space into each template marker in the text to prevent message injection."""
        for marker in (self.start, self.end):
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
    parts_at_once: int = PARTS_PER_GROUP,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as valid conversations.

    Turns are merged, relabelled or separated by empty messages to minimize the conversation's total
    repair cost. Each output row has the ``text``, the ``roles`` of the messages starting in it,
    assistant spans (``answers``) for loss masking, and the repair counts and ``cost``. Inserted
    messages are excluded from ``answers``. A conversation larger than ``part_bytes`` is never held
    in one task: it is returned as multiple rows whose texts concatenate in ``part`` order.

    Turns are sorted by number (nulls last), then role and text, and duplicates are removed. Null
    text is treated as empty, and null or unknown roles are inferred. Rows with a null ``conv_id``
    form one conversation. Empty input gives no rows, and other columns are ignored.
    """
    if part_bytes < 1 or parts_at_once < 2:
        raise ValueError(
            "parts cannot be empty, and at least two must be joined at once"
        )
    turn = F.struct(
        F.isnull("turn").alias("last"), "turn", "role", text_or_empty().alias("text")
    )
    keyed_turns = turns.select(F.struct("conv_id").alias("key"), turn.alias("turn"))
    sized_turns = keyed_turns.withColumn(
        "size", F.octet_length("turn.text") + TURN_BYTES
    )
    conv_sizes = sized_turns.groupBy("key").agg(F.sum("size").alias("size"))
    long_keys = materialize(conv_sizes.where(F.col("size") > part_bytes).select("key"))

    short_convs = sized_turns.join(long_keys, "key", "left_anti")
    parts = _group_turns(
        short_convs.withColumns({"part": F.lit(0).cast("long"), "final": F.lit(True)})
    )
    parts = parts.withColumn("ends", _outside_boundary_states())
    if not long_keys.isEmpty():
        long_convs = sized_turns.join(long_keys, "key", "left_semi")
        parts = parts.unionByName(
            _split_conversations(long_convs, costs, part_bytes, parts_at_once)
        )

    render_udf = _make_batch_udf(
        lambda *part: _render(*part, costs, template), _RENDERED_SCHEMA
    )
    rendered = parts.withColumn("rendered", render_udf("turns", "final", "ends"))
    return rendered.select("key.conv_id", "part", "rendered.*")


def _group_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set("turn")).alias("turns")
    return turns.groupBy("key", "part").agg(sorted_turns, F.max("final").alias("final"))


def _split_conversations(
    turns: DataFrame, costs: RepairCosts, part_bytes: int, parts_at_once: int
) -> DataFrame:
    """Split long conversations into parts, each with its optimal boundary states in ``ends``."""
    turns_with_part = with_offsets(
        turns.distinct(), "size", ["turn"], by=["key"]
    ).selectExpr(
        "*", f"offset div {part_bytes:d} AS part", "offset + size = total AS final"
    )
    parts = _group_turns(turns_with_part)

    def compute_cost_matrix(roles: list[str | None], is_final: bool) -> np.ndarray:
        return min_plus_product(
            [costs.matrices[role] for role in _part_roles(roles, is_final)]
        ).ravel()

    matrix = _make_batch_udf(compute_cost_matrix, "array<double>")(
        "turns.role", "final"
    )
    boundary_states = _resolve_boundary_states(
        parts.select("key", "part", matrix.alias("matrix")), parts_at_once
    )
    return parts.join(boundary_states, ["key", "part"])


def _resolve_boundary_states(parts: DataFrame, group_size: int) -> DataFrame:
    """Find each part's boundary states by recursively combining cost matrices in groups."""
    group_id = F.expr(f"part div {group_size:d}").alias("part")
    members = F.sort_array(F.collect_list(F.struct("part", "matrix"))).alias("members")
    groups = materialize(parts.groupBy("key", group_id).agg(members))
    if groups.where("part > 0").isEmpty():
        groups = groups.withColumn("ends", _outside_boundary_states())
    else:
        product_udf = _make_batch_udf(
            lambda flat: min_plus_product(_to_square_matrices(flat)).ravel(),
            "array<double>",
        )
        group_costs = groups.select(
            "key", "part", product_udf("members.matrix").alias("matrix")
        )
        groups = groups.join(
            _resolve_boundary_states(group_costs, group_size), ["key", "part"]
        )

    path_udf = _make_batch_udf(
        lambda flat, endpoints: min_cost_path(_to_square_matrices(flat), *endpoints),
        "array<int>",
    )
    paths = groups.select(
        "key", "members.part", path_udf("members.matrix", "ends").alias("states")
    )
    exploded = paths.selectExpr("key", "states", "posexplode(part) AS (i, part)")
    return exploded.selectExpr("key", "part", "array(states[i], states[i + 1]) AS ends")


def _render(
    turns: list[dict],
    is_final: bool,
    boundary_states: list[int],
    costs: RepairCosts,
    template: ChatTemplate,
) -> dict[str, Any]:
    input_roles = _part_roles([turn["role"] for turn in turns], is_final)
    texts = [template.escaped(turn["text"]) for turn in turns] + [""]
    states = min_cost_path(
        [costs.matrices[role] for role in input_roles], *boundary_states
    )
    transitions = list(zip(input_roles, states, states[1:]))
    repairs = [costs.moves[role][src][dst] for role, src, dst in transitions]

    rendered, roles, answer_spans = "", [], []
    for (_, src, dst), repair, text in zip(transitions, repairs, texts):
        if repair.merged:
            rendered += template.joiner if text else ""
        else:
            padding = "".join(
                template.opening(r) + template.closing(r) for r in repair.inserted
            )
            rendered += (
                template.closing(STATES[src]) + padding + template.opening(STATES[dst])
            )
            roles += [*repair.inserted, STATES[dst]]
        if text and STATES[dst] == "assistant":
            answer_spans.append(
                {"start": len(rendered), "end": len(rendered) + len(text)}
            )
        rendered += text
    return {
        "text": rendered,
        "roles": [role for role in roles if role != OUTSIDE],
        "answers": answer_spans,
        "n_turns": len(turns),
        "n_merged": sum(repair.merged for repair in repairs),
        "n_relabelled": sum(role != STATES[dst] for role, _, dst in transitions),
        "n_inserted": sum(len(repair.inserted) for repair in repairs),
        "cost": sum(repair.cost for repair in repairs),
    }


def _part_roles(roles: list[str | None], is_final: bool) -> list[str | None]:
    """Normalize a part's roles, appending ``OUTSIDE`` if the part ends the conversation."""
    return [*map(normalize_role, roles), *([OUTSIDE] if is_final else [])]


def _outside_boundary_states() -> Column:
    return F.lit([STATES.index(OUTSIDE)] * 2)


def _to_square_matrices(flat: list[list[float]]) -> np.ndarray:
    return np.reshape(flat, (-1, len(STATES), len(STATES)))


def _make_batch_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return F.arrow_udf(apply, spark_type)
