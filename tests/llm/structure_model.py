"""Reference model of conversation structure repair, using uniform-cost search over edit scripts."""

import hashlib
import heapq
import re
from itertools import pairwise


def classify_faults(turns):
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_cheapest_repair(turns):
    """Return the minimum (cost, edit script, messages) tuple with a valid role sequence."""
    faults = list(classify_faults(turns))
    queue = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, edit_script, index, messages = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in messages)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, messages
        state = index, role_initials[-1:], len(edit_script)
        if state in visited or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        visited.add(state)
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((2, "D", 1, []))
        if index < len(turns) and faults[index] in (None, "truncated"):
            penalty = 5 * (faults[index] == "truncated")
            edits.append((penalty, "K", 1, [turns[index]]))
            edits += [
                (1 + penalty, "R", 1, [(role, turns[index][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit, step, added in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, edit_script + edit, index + step, messages + added),
            )


def sort_turns(rows):
    """Sort (turn, role, text) rows, replacing null roles and texts with empty strings."""
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def expected_audit_row(rows):
    """Return the expected metrics, edit script and digest for one conversation's rows."""
    turns = [row[1:] for row in sort_turns(rows)]
    turn_numbers = {row[0] for row in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        list(classify_faults(turns)).count, ("blank", "duplicate", "truncated")
    )
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, edit_script, messages = find_cheapest_repair(turns)
    digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return n_gaps, *fault_counts, n_invalid_transitions, cost, edit_script, digest
