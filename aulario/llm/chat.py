"""Repair the role order of conversations at minimum cost and render them as text.

A finite-state machine defines the valid role transitions. Dynamic programming over its states
decides whether to keep each turn, merge it into the previous message or relabel it, and where to
insert empty messages.

Long conversations are split into parts. Each part first computes its minimum cost between every
pair of states. A pass over these small cost matrices resolves the state at each part boundary. The
parts are then repaired in parallel, at the same total cost as the unsplit conversation.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.llm.batches import map_rows
from aulario.operators.joins import disable_broadcast, split_by_bloom_filter
from aulario.operators.ordered import (
    running_sum,
    with_running_aggregates,
    previous_non_null_value,
)
from aulario.sources.folders import materialize, materialize_and_count

START, END = "<start>", "<end>"
VALID_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
}
# Alternative role names used by common chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}
TURNS_PER_PART = 1024


class RepairStep(NamedTuple):
    """Repair for one turn: the empty messages ``inserted`` before it and its assigned ``role``."""

    inserted: tuple[str, ...]
    role: str
    merges: bool


@dataclass(frozen=True)
class RepairPolicy:
    """Valid role transitions and the cost of each repair action.

    By default, consecutive turns with the same role are merged, a wrong label between two correct
    ones is replaced, and an empty message is inserted for a missing question or answer. Turns are
    never relabelled to a ``reserved`` role, so ordinary content cannot become a system prompt.
    """

    legal: Mapping[str, Sequence[str]] = field(default_factory=VALID_TRANSITIONS.copy)
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    reserved: Sequence[str] = ("system",)
    merge_cost: int = 2
    relabel_cost: int = 3
    insert_cost: int = 4

    @cached_property
    def _bridges(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """Shortest sequence of messages to insert to reach each role from each state."""
        paths_by_state = {}
        for state, next_roles in self.legal.items():
            paths = dict.fromkeys(next_roles, ())
            queue = list(paths)
            for role in queue:
                unvisited = [
                    after for after in self.legal.get(role, ()) if after not in paths
                ]
                paths |= dict.fromkeys(unvisited, (*paths[role], role))
                queue += unvisited
            paths_by_state[state] = paths
        return paths_by_state

    def _options(
        self, state: str, label: str | None
    ) -> Iterator[tuple[int, RepairStep]]:
        for role, inserted in self._bridges[state].items():
            if (role == END) == (label == END):
                relabel_cost = self.relabel_cost * (role != label)
                yield relabel_cost + self.insert_cost * len(inserted), RepairStep(
                    inserted, role, False
                )
        if state != START and label != END:
            yield self.merge_cost + self.relabel_cost * (state != label), RepairStep(
                (), state, True
            )

    @cached_property
    def moves(self) -> dict[str | None, list[tuple[str, str, int, RepairStep]]]:
        """Candidate transitions for each label, as (state before, state after, cost, step)."""
        return {
            label: [
                (state, step.role, cost, step)
                for state in self.legal
                for cost, step in self._options(state, label)
                if step.role == label or step.role not in self.reserved
            ]
            for label in (*self.legal, None, END)
        }

    def label(self, role: str | None) -> str | None:
        """Return the canonical role, ignoring case and padding, or None if it is unknown."""
        name = (role or "").strip().lower()
        name = self.aliases.get(name, name)
        return name if name in self.legal and name != START else None


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. ``joint`` is the separator between merged turns.

    Any ``markers`` in a turn's text are escaped with a backslash after their first character, so
    the text cannot close its own message or open a new one.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: str) -> str:
        """Return the text with all markers escaped."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text


def find_min_cost_paths(
    start: str, stages: Iterable[Iterable[tuple]]
) -> dict[str, tuple[int, list]]:
    """Return the minimum cost and path to each reachable state, with one transition per stage.

    Each transition starts with (state before, state after, cost). Ties go to the first one listed.
    """
    best: dict[str, tuple] = {start: (0, None)}
    for transitions in stages:
        next_best: dict[str, tuple] = {}
        for transition in transitions:
            before, after, cost = transition[:3]
            if (
                before in best
                and best[before][0] + cost < next_best.get(after, (math.inf,))[0]
            ):
                next_best[after] = best[before][0] + cost, (transition, best[before][1])
        best = next_best

    def backtrack(backptr: tuple | None) -> Iterator[tuple]:
        while backptr:
            transition, backptr = backptr
            yield transition

    return {
        state: (cost, list(backtrack(backptr))[::-1])
        for state, (cost, backptr) in best.items()
    }


_MOVES_TYPE = "array<struct<before:string,after:string,cost:bigint>>"


def _compose_stages(repair: RepairPolicy, stages: list) -> list[tuple]:
    """Collapse consecutive stages into one that holds the minimum cost between each state pair."""
    return [
        (before, after, cost)
        for before in repair.legal
        for after, (cost, _) in find_min_cost_paths(before, stages).items()
    ]


def _turn_stages(repair: RepairPolicy, roles: Iterable[str | None]) -> list:
    return [repair.moves[repair.label(role)] for role in roles]


def _child_stages(children: list[dict]) -> list:
    return [
        [tuple(transition.values()) for transition in child["moves"]]
        for child in children
    ]


def _solve_min_cost_path(
    repair: RepairPolicy, stages: list, before: str, after: str
) -> tuple[int, list]:
    """Return the minimum cost and path between two states. Reaching ``END`` adds a final stage."""
    return find_min_cost_paths(before, stages + [repair.moves[END]] * (after == END))[
        after
    ]


def _part_key_schema(df: DataFrame) -> str:
    return (
        f"conversation {df.schema['conversation'].dataType.simpleString()}, part bigint"
    )


def _resolve_boundary_states(
    part_costs: DataFrame, repair: RepairPolicy, fan_in: int
) -> DataFrame:
    """Return the states ``before`` and ``after`` each ``part`` on the overall minimum-cost path.

    Parts are processed in groups of ``fan_in``. If a conversation has more than one group, the
    groups become the parts of a smaller problem, which is first solved recursively.
    """
    key_schema = _part_key_schema(part_costs)
    children_agg = F.sort_array(F.collect_list(F.struct("part", "moves"))).alias(
        "children"
    )
    group_id = F.floor(F.col("part") / fan_in).alias("part")
    groups = materialize(
        part_costs.groupBy("conversation", group_id).agg(children_agg), "chat-runs"
    )

    def compose_costs(conversation: dict, part: int, children: list) -> Iterator[tuple]:
        yield conversation, part, _compose_stages(repair, _child_stages(children))

    def propagate_states(
        conversation: dict, _: int, children: list, before: str, after: str
    ) -> Iterator[tuple]:
        _, path = _solve_min_cost_path(repair, _child_stages(children), before, after)
        for child, transition in zip(children, path):
            yield conversation, child["part"], transition[0], (
                after if child is children[-1] else transition[1]
            )

    if groups.filter("part > 0").isEmpty():
        groups_with_states = groups.withColumns(
            {"before": F.lit(START), "after": F.lit(END)}
        )
    else:
        group_states = _resolve_boundary_states(
            map_rows(groups, compose_costs, f"{key_schema}, moves {_MOVES_TYPE}"),
            repair,
            fan_in,
        )
        groups_with_states = groups.join(group_states, ["conversation", "part"])
    return map_rows(
        groups_with_states,
        propagate_states,
        f"{key_schema}, before string, after string",
    )


def _split_long_conversations(
    turns: DataFrame, repair: RepairPolicy, turns_per_part: int
) -> DataFrame:
    """Split conversations into one row per ``part``, with its ``turns`` and boundary states."""
    sort_cols = ["unplaced", "turn", "role", "text"]
    numbered = with_running_aggregates(
        turns.distinct(), ["conversation"], sort_cols, nth=running_sum(F.lit(1))
    )
    part = F.floor((F.col("nth") - 1) / turns_per_part).alias("part")
    grouped = numbered.groupBy("conversation", part)
    sorted_turns = F.sort_array(F.collect_list(F.struct("nth", "role")))
    part_roles = grouped.agg(sorted_turns["role"].alias("roles"))

    def compose_costs(conversation: dict, part_id: int, roles: list) -> Iterator[tuple]:
        yield conversation, part_id, _compose_stages(
            repair, _turn_stages(repair, roles)
        )

    part_costs = map_rows(
        part_roles, compose_costs, f"{_part_key_schema(turns)}, moves {_MOVES_TYPE}"
    )
    boundary_states = _resolve_boundary_states(part_costs, repair, turns_per_part)
    parts = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    )
    return parts.join(boundary_states, ["conversation", "part"])


def _render_part(
    repair: RepairPolicy,
    template: ChatTemplate,
    conversation: dict,
    part: int,
    turns: list[dict],
    before: str,
    after: str,
) -> Iterator[tuple]:
    stages = _turn_stages(repair, (turn["role"] for turn in turns))
    cost, path = _solve_min_cost_path(repair, stages, before, after)
    messages, roles, repairs = (
        [[]],
        [],
        [],
    )  # messages[0] continues a message from an earlier part
    for turn, (*_, step) in zip([*turns, {"turn": None}], path):
        new_roles = [
            *step.inserted,
            *([] if step.merges or step.role == END else [step.role]),
        ]
        messages += [[template.opening.replace("{role}", role)] for role in new_roles]
        roles += new_roles
        repairs += [(turn["turn"], "insert", role) for role in step.inserted]
        if step.role == END:
            break
        if step.role != repair.label(turn["role"]):
            repairs.append((turn["turn"], "relabel", step.role))
        if step.merges:
            repairs.append((turn["turn"], "merge", step.role))
        if (text := template.escaped(turn["text"])) != turn["text"]:
            repairs.append((turn["turn"], "escape", step.role))
        messages[-1] += [template.joint * step.merges, text]
    continuation, *new_messages = map("".join, messages)
    unclosed_text = template.closing.join(new_messages)
    yield conversation, part, after == END, len(
        turns
    ), cost, repairs, roles, unclosed_text, continuation


def _merge_split_messages(parts: DataFrame) -> DataFrame:
    """Append each part's continuation text (``carried``) to the part that opened the message."""
    parts = materialize(parts, "chat-parts")
    opening_part = F.when(F.size("roles") > 0, F.col("part"))
    continuations = parts.select(
        "conversation", "part", "carried", opening_part.alias("opener")
    )
    with_owner = with_running_aggregates(
        continuations,
        ["conversation"],
        ["part"],
        owner=previous_non_null_value(F.col("opener")),
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("part", "carried")))["carried"]
    tails = with_owner.filter("carried != ''").groupBy("conversation", "owner")
    tails = tails.agg(F.array_join(sorted_texts, "")).toDF(
        "conversation", "part", "tail"
    )
    joined = parts.join(disable_broadcast(tails), ["conversation", "part"], "left")
    return joined.withColumn("text", F.concat_ws("", "text", "tail")).drop("tail")


def format_conversations(
    turns: DataFrame,
    repair: RepairPolicy = RepairPolicy(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``part`` of up to ``turns_per_part`` turns. Parts are
    numbered from 0, and ``is_last`` marks the final one. Each row has ``n_turns``, the repair
    ``cost``, the list of ``repairs`` (``turn``, ``action``, ``role``), and the ``roles`` and full
    ``text`` of the messages that start in that part. Concatenating the texts in part order gives
    the rendered conversation. An insertion references the turn it precedes, or null at the end of
    the conversation. Escaping is reported as a zero-cost repair.

    Null text is treated as empty, and null or unknown roles are relabelled. Identical rows are
    deduplicated. Turns with the same number are ordered by role and text, and null turn numbers
    sort last. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input gives an empty result.
    """
    if turns_per_part < 2:
        raise ValueError("a part must have room for two turns")
    normalized = turns.select(
        F.struct("conv_id").alias(
            "conversation"
        ),  # The struct makes the join key null-safe
        F.isnull("turn").alias("unplaced"),
        F.col("turn").cast("long"),
        F.make_valid_utf8(F.col("role").cast("string")).alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turn_counts = normalized.groupBy("conversation").count()
    long_keys, n_long = materialize_and_count(
        turn_counts.filter(F.col("count") > turns_per_part), "long-chats"
    )
    long_df, short_df = split_by_bloom_filter(normalized, long_keys, "conversation")
    parts = short_df.groupBy("conversation").agg(
        F.lit(0).cast("long").alias("part"),
        F.sort_array(F.collect_set(F.struct(*normalized.columns[1:]))).alias("turns"),
        F.lit(START).alias("before"),
        F.lit(END).alias("after"),
    )
    schema = (
        f"{_part_key_schema(normalized)}, is_last boolean, n_turns int, cost bigint, "
        "repairs array<struct<turn:bigint,action:string,role:string>>, roles array<string>, "
        "text string, carried string"
    )
    render = partial(
        map_rows, function=partial(_render_part, repair, template), schema=schema
    )
    rendered = render(parts)
    if n_long:
        rendered_long = render(
            _split_long_conversations(long_df, repair, turns_per_part)
        )
        rendered = rendered.unionByName(_merge_split_messages(rendered_long))
    closed_text = F.concat_ws("", "text", F.when(F.size("roles") > 0, template.closing))
    return rendered.select(
        "conversation.*", *rendered.columns[1:-2], closed_text.alias("text")
    )
