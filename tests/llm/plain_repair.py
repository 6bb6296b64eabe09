"""Shortest-path reference implementation of conversation repair, used to verify the operator."""

import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"
ROLES = ("user", "assistant")


def detect_turn_faults(turns):
    """Yield the fault type of each (role, text) turn, or None if it has no fault."""
    seen = set()
    for role, text in turns:
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.strip(WHITESPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_edits(roles, faults):
    """Return the minimum (cost, audit) and the (role, source index) of each output turn."""
    queue, visited = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, pos, prev_role, path = heapq.heappop(queue)
        if pos == len(roles) and prev_role in ("", "a"):
            return cost, audit, path
        # An audit with the best audit as its prefix may still sort first once both are extended.
        best_cost, best_audit = visited.setdefault((pos, prev_role), (cost, audit))
        if cost > best_cost or not audit.startswith(best_audit):
            continue
        transitions = [(2, "I", role, None) for role in ROLES]
        if pos < len(roles):
            heapq.heappush(queue, (cost + 3, audit + "D", pos + 1, prev_role, path))
            if faults[pos] in (None, "truncated"):
                penalty = faults[pos] is not None
                transitions += [
                    (penalty, "K", roles[pos], pos),
                    *((2 + penalty, "R", r, pos) for r in ROLES),
                ]
        for edit_cost, edit, role, source_idx in transitions:
            if role and re.fullmatch("s|u|su|ua|au", prev_role + role[0]):
                next_state = pos + (edit != "I"), role[0], (*path, (role, source_idx))
                heapq.heappush(queue, (cost + edit_cost, audit + edit, *next_state))


def reference_repair(rows):
    """Return the report and repaired turns for one conversation's (turn, role, text) rows."""
    filled_rows = [
        (n, *(" " if value is None else value for value in rest)) for n, *rest in rows
    ]
    filled_rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = [row[1:] for row in filled_rows]
    turn_numbers = {row[0] for row in rows} - {None}
    roles = [role for role, _ in turns]
    faults = list(detect_turn_faults(turns))
    cost, audit, path = find_min_cost_edits(roles, faults)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)
    )
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    repaired = [
        (role, "" if source_idx is None else turns[source_idx][1])
        for role, source_idx in path
    ]
    return (gaps, *fault_counts, invalid_transitions, cost, audit), repaired
