"""Reference conversation repair: uniform-cost search over edit scripts, with lexicographic tie-breaking."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
LEGAL = re.compile("(s?(ua)+)?")
LEGAL_SO_FAR = re.compile("s?(ua)*u?")


def sort_turns(turns):
    """Sort (turn, role, text) rows by turn, nulls first, replacing null roles and texts with empty strings."""
    normalized = [(turn, role or "", text or "") for turn, role, text in turns]
    return sorted(
        normalized, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])
    )


def faults(turns):
    turn_faults = []
    for index, (_, role, text) in enumerate(turns):
        if not text.strip(WHITESPACE):
            turn_faults.append("blank")
        elif (role, text) in [earlier[1:] for earlier in turns[:index]]:
            turn_faults.append("duplicate")
        else:
            turn_faults.append(
                None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
    return turn_faults


def repair(turns, rerole=2, delete=3, insert=2, truncated=1):
    """Return the cost, edit script and (role, text) pairs of the minimum-cost repair. Turns must be sorted."""
    turn_faults = faults(turns)
    queue = [(0, "", 0, ())]
    visited = {}
    while True:
        cost, edit_script, consumed, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "-" for role, _ in repaired)
        if not LEGAL_SO_FAR.fullmatch(role_initials):
            continue
        if consumed == len(turns) and LEGAL.fullmatch(role_initials):
            return cost, edit_script, repaired
        # Prune this script if a cheaper or lexicographically smaller one reached the same (consumed, last role) state.
        if (
            visited.setdefault((consumed, role_initials[-1:]), edit_script)
            != edit_script
        ):
            continue
        edits = [(insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if consumed < len(turns):
            (_, original_role, text), penalty = turns[consumed], truncated * (
                turn_faults[consumed] == "truncated"
            )
            edits.append((delete, "D", 1, []))
            if turn_faults[consumed] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (rerole + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, advance, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    consumed + advance,
                    (*repaired, *added),
                ),
            )


def report(turns, **costs):
    """Return (gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) for one conversation."""
    turns = sort_turns(turns)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        (a[1][:1], b[1][:1]) not in [("s", "u"), ("u", "a"), ("a", "u")]
        for a, b in pairwise(turns)
    )
    cost, edit_script, repaired = repair(turns, **costs)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults(turns).count, ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        edit_script,
        digest,
    )
