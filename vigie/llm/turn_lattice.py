"""The cheapest edits that turn a conversation's roles into an optional system turn and pairs of user and assistant turns.

The edits form a lattice: a node is the number of turns dealt with and the role that
came last, an arc is one edit.  An auction finds the shortest path.  Every node has a
price, at most the cost of any arc plus the price at its end.  A path grows from its
origin along arcs that meet this exactly; where none does, the node's price is raised and
the path gives the node up.
"""

from __future__ import annotations

from functools import lru_cache

#: Role that came last: none, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that must follow each, but for a system turn at the very start.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: Edits in the order that decides between equally cheap repairs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST, DELETE_COST, TRUNCATED_COST, INSERT_COST = 1, 2, 5, 5
#: Codes of turns: their role if it is one of three, and whether the text is whole, truncated or must go.
ROLE_CODES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
WHOLE, TRUNCATED, UNUSABLE = range(3)
#: Paths start from the nodes before every so many turns, the last ones first, so that none grows long.
TURNS_BETWEEN_ORIGINS = 16


def turn_code(role_initial: str, state: int) -> int:
    """One byte for all that the repair has to know of a turn."""
    return 3 * ROLE_CODES.get(role_initial, NOTHING) + state


def _arcs(codes: bytes, node: int) -> list[tuple[str, int, int]]:
    """``edit, cost, next node``, in the order of the edits."""
    turn, last = divmod(node, 4)
    following = FOLLOWING[last]
    insert = (INSERT, INSERT_COST, 4 * turn + following)
    if turn == len(codes):
        return [insert]
    role, state = divmod(codes[turn], 3)
    arcs = [(DELETE, DELETE_COST, node + 4), insert]
    if state != UNUSABLE:
        more = TRUNCATED_COST if state == TRUNCATED else 0
        if role == following or (role == SYSTEM and last == NOTHING):
            arcs.append((KEEP, more, 4 * turn + 4 + role))
        arcs.append((REROLE, REROLE_COST + more, 4 * turn + 4 + following))
    return arcs


def _auction(codes: bytes, origin: int, border: int, prices: list[int]) -> None:
    """Raise prices until the origin's is its distance to the end.  From ``border`` on, prices are distances already."""
    path = [origin]
    while path[-1] < border:
        node = path[-1]
        price, end = min((cost + prices[end], end) for _, cost, end in _arcs(codes, node))
        if prices[node] < price:
            prices[node] = price
            if len(path) > 1:
                path.pop()
        else:
            path.append(end)


def _distances(codes: bytes) -> list[int]:
    """A price for each node, no higher than its distance to the end, and equal to it on the shortest paths from the start."""
    last = 4 * len(codes)
    # After the last turn a conversation is complete if it is empty or ends with the assistant.
    prices = [0] * last + [0, INSERT_COST * 2, INSERT_COST, 0]
    border = last
    while border:
        start = max(0, border - 4 * TURNS_BETWEEN_ORIGINS)
        # No node of this stretch is nearer to the end than the nearest one at its border.
        prices[start:border] = [min(prices[border : border + 4])] * (border - start)
        for origin in range(start, start + 4):
            _auction(codes, origin, border, prices)
        border = start
    return prices


def _tight_arcs(codes: bytes, node: int, prices: list[int]) -> list[tuple[str, int]]:
    return [(edit, end) for edit, cost, end in _arcs(codes, node) if prices[node] == cost + prices[end]]


@lru_cache(maxsize=100_000)
def _repair_short(codes: bytes) -> tuple[int, str]:
    return _repair(codes)


def _repair(codes: bytes) -> tuple[int, str]:
    prices, last = _distances(codes), 4 * len(codes)
    complete = (last + NOTHING, last + ASSISTANT)
    # Prices off the shortest paths may be too low, so a tight arc can lead astray.  Find the nodes
    # from which tight arcs lead to the end; two looks at each turn's nodes follow its insertions.
    leads = bytearray(last + 4)
    for node in complete:
        leads[node] = 1
    for turn in range(len(codes), -1, -1):
        for _ in range(2):
            for node in range(4 * turn, 4 * turn + 4):
                if not leads[node]:
                    leads[node] = any(leads[end] for _, end in _tight_arcs(codes, node, prices))
    edits, node = [], 0
    while node not in complete:
        edit, node = next((edit, end) for edit, end in _tight_arcs(codes, node, prices) if leads[end])
        edits.append(edit)
    return prices[0], "".join(edits)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost and the initials of its edits in order; of equally cheap ones the first in ASCII order."""
    return _repair_short(codes) if len(codes) <= 64 else _repair(codes)
