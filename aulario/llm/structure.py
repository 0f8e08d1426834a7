"""Finding the faults of conversations and repairing their structure, with an audit of the edits.

The edits themselves are chosen in ``turn_edits``. A conversation that is too long for one task is
cut into parts. Two passes over a few numbers per part, one backwards for the costs that lie ahead
and one forwards for the states, let the parts be repaired side by side exactly as in one piece.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.llm.batches import map_rows
from aulario.llm.streams import map_ordered_groups
from aulario.llm.turn_edits import (
    AFTER_SYSTEM,
    BLANK,
    EXPECTED_TRANSITIONS,
    DUPLICATE,
    EMPTY,
    FAULTS,
    STATES,
    TRUNCATED,
    EditCosts,
    EditPlanner,
    applied,
    to_symbol,
)
from aulario.operators.joins import (
    disable_broadcast,
    salted_join,
    split_by_bloom_filter,
)
from aulario.operators.ordered import (
    running_sum,
    with_running_aggregates,
    previous_non_null_value,
)
from aulario.sources.folders import materialize, materialize_and_count

TURNS_PER_PART = 1024
METRICS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_MAX_LONG = 2**63 - 1
_ORDER = ["turn", "role", "text"]
_PART = ["conversation", "part"]
_METRICS_SCHEMA = ", ".join(f"{name} bigint" for name in METRICS)


def _classify_fault(is_repeat: Column) -> Column:
    last = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(is_repeat, DUPLICATE)
    return fault.when(~last.isin(*_SENTENCE_ENDS), TRUNCATED).alias("fault")


def _to_symbols(turns: list[dict]) -> list:
    return [to_symbol(turn["role"], turn["fault"]) for turn in turns]


def _schema_with_conversation_key(rows: DataFrame, columns: str) -> str:
    return (
        f"conversation {rows.schema['conversation'].dataType.simpleString()}, {columns}"
    )


def _group_as_single_part(rows: DataFrame, editor: EditPlanner) -> DataFrame:
    """Each conversation as a single part, with one shuffle."""
    same_wording = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    return (
        rows.repartition("conversation")
        .select("*", _classify_fault(F.row_number().over(same_wording) > 1))
        .groupBy("conversation")
        .agg(
            F.lit(0).cast("long").alias("part"),
            F.sort_array(F.collect_list(F.struct(*_ORDER, "fault"))).alias("turns"),
            F.lit(None).cast("struct<turn:bigint,role:string>").alias("previous"),
            F.lit(EMPTY).alias("state"),
            F.lit(list(editor.closing_costs)).alias("ahead"),
            F.lit(True).alias("is_last"),
        )
    )


def _compute_part_boundaries(outlines: DataFrame, editor: EditPlanner) -> DataFrame:
    """For each part, the ``state`` in which the repair enters it and the costs ``ahead`` of it."""

    def crossing(conversation: dict, part: int, turns: list) -> Iterator[tuple]:
        yield conversation, part, editor.crossing(_to_symbols(turns))

    def backwards(conversation: dict, parts: Iterator[tuple]) -> Iterator[tuple]:
        ahead = editor.closing_costs
        for nth, (part, matrix) in enumerate(parts):
            yield conversation, part, ahead, nth == 0
            ahead = applied(matrix, ahead)

    def exits(
        conversation: dict, part: int, turns: list, ahead: list, is_last: bool
    ) -> Iterator:
        after = [editor.edits(_to_symbols(turns), state, ahead)[1] for state in STATES]
        yield conversation, part, after, ahead, is_last

    def forwards(conversation: dict, parts: Iterator[tuple]) -> Iterator[tuple]:
        state = EMPTY
        for part, after, *border in parts:
            yield conversation, part, state, *border
            state = after[state]

    key = _schema_with_conversation_key(outlines, "part bigint")
    border = "ahead array<double>, is_last boolean"
    matrices = map_rows(outlines, crossing, f"{key}, matrix array<array<double>>")
    ahead = map_ordered_groups(
        matrices, [F.desc("part")], backwards, f"{key}, {border}"
    )
    informed = outlines.join(disable_broadcast(ahead), _PART)
    steps = map_rows(informed, exits, f"{key}, after array<int>, {border}")
    return map_ordered_groups(steps, ["part"], forwards, f"{key}, state int, {border}")


def _split_into_parts(
    rows: DataFrame, editor: EditPlanner, part_turns: int
) -> DataFrame:
    """Conversations of any length as parts; no task holds more than one part's turns."""
    running = {
        "nth": running_sum(F.lit(1)),
        "previous": previous_non_null_value(F.struct("turn", "role")),
    }
    # Equal rows are told apart by where they were read, so that they too can be spread.
    apart = rows.withColumn("copy", F.monotonically_increasing_id())
    numbered = with_running_aggregates(
        apart, ["conversation"], [*_ORDER, "copy"], **running
    )
    numbered = numbered.withColumn("digest", F.unhex(F.sha2("text", 256)))
    wording = ["conversation", "role", "digest"]
    firsts = numbered.groupBy(*wording).agg(F.min("nth").alias("first"))
    parts = materialize(
        salted_join(numbered, firsts, wording, ["nth"], "inner")
        .select("*", _classify_fault(F.col("nth") > F.col("first")))
        .groupBy("conversation", F.expr(f"(nth - 1) DIV {part_turns}").alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("nth", *_ORDER, "fault"))).alias(
                "turns"
            ),
            F.min_by("previous", "nth").alias("previous"),
        ),
        "conversation-parts",
    )
    outline = F.arrays_zip(
        F.col("turns.role").alias("role"), F.col("turns.fault").alias("fault")
    )
    borders = _compute_part_boundaries(
        parts.select(*_PART, outline.alias("turns")), editor
    )
    return parts.join(disable_broadcast(borders), _PART)


def _apply_edits(
    turns: list[dict], audit: str, state: int
) -> Iterator[tuple[str, str]]:
    remaining = iter(turns)
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(remaining)
        if edit != "D":
            role = turn["role"] if edit == "K" else EXPECTED_TRANSITIONS[state][0]
            state = AFTER_SYSTEM if role[0] == "s" else EXPECTED_TRANSITIONS[state][1]
            yield role, turn["text"]


def _repair_part(
    editor: EditPlanner,
    conversation: dict,
    part: int,
    turns: list[dict],
    previous: dict | None,
    state: int,
    ahead: list,
    is_last: bool,
) -> Iterator[tuple]:
    audit, after, cost = editor.edits(_to_symbols(turns), state, ahead)
    if is_last:
        audit = audit + editor.closing[after]
        cost = cost + editor.closing_costs[after]
    in_view = [previous, *turns] if previous else turns
    numbers = (turn["turn"] for turn in in_view if turn["turn"] is not None)
    gaps = sum(
        later - earlier - 1 for earlier, later in pairwise(numbers) if later > earlier
    )
    initials = pairwise(turn["role"][:1] for turn in in_view)
    illegal = sum(one + other not in _VALID_ROLE_PAIRS for one, other in initials)
    faults = Counter(turn["fault"] for turn in turns)
    measures = min(gaps, _MAX_LONG), *(faults[fault] for fault in FAULTS), illegal, cost
    yield conversation, part, is_last, *measures, audit, list(
        _apply_edits(turns, audit, state)
    )


def _repair_conversations(
    turns: DataFrame, costs: EditCosts, part_turns: int
) -> list[DataFrame]:
    """The repaired parts of the short conversations and, if there are any, of the long ones."""
    rows = turns.select(
        F.struct("conv_id").alias(
            "conversation"
        ),  # equal to itself even if the id is null
        F.col("turn").cast("long"),
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    sizes = rows.groupBy("conversation").count()
    too_long, n_long = materialize_and_count(
        sizes.filter(F.col("count") > part_turns), "long-chats"
    )
    editor = EditPlanner(costs)
    if n_long:
        long, short = split_by_bloom_filter(rows, too_long, "conversation")
        tables = [
            _group_as_single_part(short, editor),
            _split_into_parts(long, editor, part_turns),
        ]
    else:
        tables = [_group_as_single_part(rows, editor)]
    results = f"{_METRICS_SCHEMA}, audit string, messages array<struct<role:string,text:string>>"
    schema = _schema_with_conversation_key(
        rows, f"part bigint, is_last boolean, {results}"
    )
    return [map_rows(parts, partial(_repair_part, editor), schema) for parts in tables]


def repair_structure(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` with the cheapest edits.

    A turn's fault is the first that applies: ``blank`` (ASCII white space only), ``duplicate``
    (role and text as in an earlier turn) or ``truncated`` (it ends in none of ``.!?``). Blank and
    duplicate turns are deleted. Any other is kept, deleted or given the role user or assistant, and
    empty turns are inserted, until the roles' initials read ``(s?(ua)+)?``.

    Returns a row per ``conv_id`` and ``part`` of ``part_turns`` given turns, from 0 to the one that
    ``is_last``. It has the part's whole repaired ``messages``, the initials of its edits as
    ``audit``, their ``cost``, and counts of each fault, of ``gaps`` (turn numbers that are skipped,
    up to the largest long) and of ``illegal`` neighbours among the given roles. Of equally cheap
    repairs, the one whose audit sorts first is made.

    Turns go by number, those without one first, and then by role and text. A null role or text is
    empty, texts of any length are read in full, and a repeated row is a duplicate. Rows without
    ``conv_id`` form one conversation. Other columns are ignored; no rows give no rows.
    """
    parts = reduce(DataFrame.union, _repair_conversations(turns, costs, part_turns))
    return parts.select("conversation.*", *parts.columns[1:])


def _merge_part_audits(conversation: dict, parts: Iterator[tuple]) -> Iterator[tuple]:
    totals, audits, digest, joint = [0] * len(METRICS), [], hashlib.sha256(), ""
    for _, *measures, audit, transcript in parts:
        totals = [min(total + own, _MAX_LONG) for total, own in zip(totals, measures)]
        audits.append(audit)
        if transcript:
            digest.update(f"{joint}{transcript}".encode())
            joint = "\n"
    yield conversation, *totals, "".join(audits), digest.hexdigest()


def audit_structure(
    turns: DataFrame,
    expected: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """The repairs of ``repair_structure`` as one row per ``conv_id``, whatever ``part_turns`` is.

    In place of the messages stands ``repaired_sha256``, the digest of their lines ``role:text``.
    That digest cannot be computed in pieces, so the finished parts of a long conversation are
    streamed through it. A ``conv_id`` of the table ``expected`` that has no turn left gets zeros,
    an empty audit and the digest of the empty text.
    """
    lines = F.transform(
        "messages", lambda own: F.concat_ws(":", own["role"], own["text"])
    )
    transcript = F.array_join(lines, "\n").alias("transcript")
    short, *long = _repair_conversations(turns, costs, part_turns)
    digest = F.sha2(transcript, 256).alias("repaired_sha256")
    audits = short.select("conversation", *METRICS, "audit", digest)
    for parts in long:
        parts = parts.select(*_PART, *METRICS, "audit", transcript)
        schema = _schema_with_conversation_key(
            parts, f"{_METRICS_SCHEMA}, audit string, repaired_sha256 string"
        )
        audits = audits.union(
            map_ordered_groups(parts, ["part"], _merge_part_audits, schema)
        )
    if expected is not None:
        known = expected.select(F.struct("conv_id").alias("conversation")).distinct()
        nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        audits = (
            audits.join(known, "conversation", "full")
            .fillna(0, METRICS)
            .fillna(nothing)
        )
    return audits.select("conversation.*", *audits.columns[1:])
