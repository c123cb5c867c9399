"""Reference implementation of conversation repair, using uniform-cost search over edit scripts instead of a grammar."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise


def reference_min_cost_repair(turns):
    """Return the minimum cost, edit script and repaired turns for a list of (role, text, defect) tuples."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, consumed, role_initials, repaired = heapq.heappop(queue)
        state = consumed, len(role_initials), role_initials[-1:]
        if state in visited or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        visited.add(state)
        if consumed == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        transitions = [(3, "I", 0, (role, "")) for role in ("user", "assistant")]
        if consumed < len(turns):
            role, text, defect = turns[consumed]
            heapq.heappush(
                queue,
                (cost + 4, edit_script + "D", consumed + 1, role_initials, repaired),
            )
            if defect in (None, "truncated"):
                transitions += [(3 * bool(defect), "K", 1, (role, text))] * bool(role)
                transitions += [
                    (3 + 3 * bool(defect), "R", 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, step, turn in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    consumed + step,
                    role_initials + turn[0][0],
                    (*repaired, turn),
                ),
            )


def reference_repair_reports(rows):
    """Yield the expected repair report for each conversation, given (conv_id, turn, role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns = []
        for *_, role, text in sorted(conv_rows):
            last_char = text.strip(" \t\n\v\f\r")[-1:]
            is_duplicate = (role, text) in (turn[:2] for turn in turns)
            defect = (
                "blank"
                if not last_char
                else (
                    "duplicate"
                    if is_duplicate
                    else None if last_char in ".!?" else "truncated"
                )
            )
            turns.append((role, text, defect))
        turn_numbers = {turn for is_numbered, turn, *_ in conv_rows if is_numbered}
        missing_turn_count = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = [
            sum(turn[2] == defect for turn in turns)
            for defect in ("blank", "duplicate", "truncated")
        ]
        invalid_transition_count = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, edit_script, repaired = reference_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, missing_turn_count, *defect_counts, invalid_transition_count, cost, edit_script, digest
