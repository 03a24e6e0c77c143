"""Minimum-cost edit scripts that turn a sequence of turns into a valid dialogue, using O(sqrt(n)) memory.

A valid dialogue is either empty or an optional system turn followed by one or more user/assistant pairs. This state
machine has few states, so the remaining cost per state is a short vector, computed in a backward pass and checkpointed
every sqrt(n) turns. The forward pass recomputes one block at a time and picks the edits on a minimum-cost path,
breaking ties in ASCII order.

Each turn is encoded as one character, its kind: ``s``, ``u``, ``a`` or ``o`` (other) for its role, uppercase if
truncated, or ``x`` if it must be deleted. Edits are ``D`` (delete), ``I`` (insert), ``K`` (keep) or ``R`` (change role).
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf, isqrt
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
UNUSABLE_KIND = "x"

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATION_COST = 1

_STATES = range(FINISHED)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
_INSERTS_TO_FINISH = (0, 2, 1, 0)

StateCosts = tuple[float, ...]


class EditScript(NamedTuple):
    """A sequence of edits with its cost and resulting state."""

    cost: float
    audit: str
    state: int


def _candidate_edits(kind: str, state: int) -> Iterator[EditScript]:
    """Yield all candidate edits for one turn. Stops at two inserts, as a third repeats the state after the first."""
    for num_inserts in range(3):
        cost = INSERT_COST * num_inserts
        edits = "I" * num_inserts
        expected_role = _EXPECTED_ROLE[state][0]
        yield EditScript(cost + DELETE_COST, f"{edits}D", state)
        if kind != UNUSABLE_KIND:
            cost = cost + TRUNCATION_COST * kind.isupper()
            role = kind.lower()
            yield EditScript(
                cost + REROLE_COST, f"{edits}R", _NEXT_STATE[expected_role]
            )
            if role == expected_role or (role, state) == ("s", START):
                yield EditScript(cost, f"{edits}K", _NEXT_STATE[role])
        state = _NEXT_STATE[expected_role]


class _TransitionCache(dict):
    """Cache mapping (costs after a turn, turn kind) to (costs before the turn, best edit per state).

    Costs are normalized by subtracting their minimum, so there are few distinct vectors and each step is computed once.
    """

    def __missing__(
        self, key: tuple[StateCosts, str]
    ) -> tuple[StateCosts, list[EditScript]]:
        after, kind = key
        best_edits = [
            min(
                _candidate_edits(kind, state),
                key=lambda e: (e.cost + after[e.state], e.audit),
            )
            for state in _STATES
        ]
        totals = [edit.cost + after[edit.state] for edit in best_edits]
        self[key] = tuple(total - min(totals) for total in totals), best_edits
        return self[key]


_TRANSITION_CACHE = _TransitionCache()


def _costs_before(after: StateCosts, kind: str) -> StateCosts:
    return _TRANSITION_CACHE[after, kind][0]


def min_cost_edit_script(
    kinds: str, start_state: int = START, end_state: int = FINISHED
) -> EditScript | None:
    """Return the minimum-cost edit script between two states, or ``None`` if there is none.

    Ties are broken in ASCII order. Inserts follow the last turn only when ``end_state`` is ``FINISHED``.
    """
    if end_state == FINISHED:
        costs = tuple(INSERT_COST * num_inserts for num_inserts in _INSERTS_TO_FINISH)
    else:
        costs = tuple(0 if state == end_state else inf for state in _STATES)
    block_size = isqrt(len(kinds)) + 1
    checkpoints = []
    block_starts = range(0, len(kinds), block_size)
    for start in reversed(block_starts):
        checkpoints.append(costs)
        for kind in reversed(kinds[start : start + block_size]):
            costs = _costs_before(costs, kind)
    if costs[start_state] == inf:
        return None

    state, cost, edits = start_state, 0, bytearray()
    for start in block_starts:
        block = kinds[start : start + block_size]
        costs_after = list(
            accumulate(reversed(block[1:]), _costs_before, initial=checkpoints.pop())
        )
        for kind in block:
            best_edit = _TRANSITION_CACHE[costs_after.pop(), kind][1][state]
            state, cost = best_edit.state, cost + best_edit.cost
            edits += best_edit.audit.encode()
    num_inserts = _INSERTS_TO_FINISH[state] if end_state == FINISHED else 0
    return EditScript(
        cost + INSERT_COST * num_inserts, edits.decode() + "I" * num_inserts, end_state
    )


def segment_transitions(kinds: str) -> list[tuple[int, int, int]]:
    """Return every feasible (start state, end state, cost) for a segment of turns, sorted by edit script.

    Among scripts for the same turns that do not finish the dialogue, none is a prefix of another, so later segments
    cannot change the sort order.
    """
    scripts = (
        (start, min_cost_edit_script(kinds, start, end))
        for start in _STATES
        for end in (*_STATES, FINISHED)
    )
    feasible = sorted(
        (script.audit, start, script.state, script.cost)
        for start, script in scripts
        if script
    )
    return [transition[1:] for transition in feasible]


def min_cost_state_path(segments: Sequence[Sequence[Sequence[int]]]) -> list[int]:
    """Return the boundary states on a dialogue's minimum-cost path, given each segment's ``segment_transitions``."""
    remaining_costs, choices = {FINISHED: 0}, []
    for segment in reversed(segments):
        best: dict[int, tuple[float, int]] = {}
        for start, end, cost in segment:
            if (total := cost + remaining_costs.get(end, inf)) < best.get(
                start, (inf,)
            )[0]:
                best[start] = total, end
        remaining_costs = {start: total for start, (total, _) in best.items()}
        choices.append(best)
    return list(
        accumulate(reversed(choices), lambda state, best: best[state][1], initial=START)
    )


def apply_edit_script(
    kinds: str, start_state: int, edits: str
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each output turn's edit, input index (``None`` if inserted) and new role (``None`` if kept)."""
    state, index = start_state, 0
    for edit in edits:
        if edit != "D":
            role = None if edit == "K" else _EXPECTED_ROLE[state]
            yield edit, None if edit == "I" else index, role
            state = _NEXT_STATE[(role or kinds[index].lower())[0]]
        index += edit != "I"
