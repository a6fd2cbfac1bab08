"""The cheapest edits that give a conversation an alternating structure, the least of them by name.

A conversation may hold a system turn, then user and assistant turns in pairs.
Edits are letters: D deletes a turn, I inserts an empty one, K keeps a turn,
R gives it the role that fits.  A node of the edit graph is a number of turns
read and the role written last; each letter leads from a node to one other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

USER, ASSISTANT, SYSTEM, OTHER = range(4)
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, REROLE, REPAIR = 4, 3, 3, 3  # costs; keeping a truncated turn costs REPAIR too
NEVER = 1 << 40
# The role written last: none, system, user, assistant.  An inserted or changed turn takes the role that follows.
STATES = 4
FOLLOWING = np.array([2, 2, 3, 2])
ENDS = np.array([0, NEVER, NEVER, 0])
KEPT = np.full((4, STATES), -1)  # state after keeping a role
KEPT[USER, [0, 1, 3]], KEPT[ASSISTANT, 2], KEPT[SYSTEM, 0] = 2, 3, 1


class Edits(NamedTuple):
    """``cost`` of each conversation, and its edit letters: all end to end, with the offsets of each."""

    cost: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray


def _costs(sizes: np.ndarray, first: np.ndarray, role: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost from every node to the end, and the cost and target of its four edits."""
    conversations = np.arange(len(sizes))
    layer = first + conversations  # a conversation of n turns has n + 1 layers of nodes
    total = int(sizes.sum()) + len(sizes)
    state = np.arange(STATES)
    price = np.full((total, STATES, 4), NEVER)
    target = np.zeros((total, STATES, 4), np.int64)
    turns = np.arange(len(role)) + np.repeat(conversations, sizes)
    below = (turns[:, None] + 1) * STATES
    price[:, :, 1] = INSERT
    target[:, :, 1] = np.arange(total)[:, None] * STATES + FOLLOWING
    price[turns, :, 0] = DELETE
    target[turns, :, 0] = below + state
    stays = (fault != BLANK) & (fault != DUPLICATE)
    more = np.where(fault == TRUNCATED, REPAIR, 0)
    after = KEPT[role]
    price[turns, :, 2] = np.where(stays[:, None] & (after >= 0), more[:, None], NEVER)
    target[turns, :, 2] = below + np.maximum(after, 0)
    price[turns, :, 3] = np.where(stays, REROLE + more, NEVER)[:, None]
    target[turns, :, 3] = below + FOLLOWING
    cost = np.full(total * STATES, NEVER)
    by_size = np.argsort(-sizes, kind="stable")
    longest = -sizes[by_size]
    for back in range(int(sizes.max(initial=0)) + 1):  # the last layer of all conversations, then the one before
        some = by_size[: np.searchsorted(longest, -back, "right")]
        at = layer[some] + sizes[some] - back
        if back:
            edits = price[at][:, :, [0, 2, 3]] + cost[target[at][:, :, [0, 2, 3]]]
            best = edits.min(2)
        else:
            best = np.tile(ENDS, (len(some), 1))
        for _ in range(2):  # more than two inserted turns in a row never pay
            best = np.minimum(best, INSERT + best[:, FOLLOWING])
        cost[at[:, None] * STATES + state] = best
    return cost, price.reshape(-1, 4), target.reshape(-1, 4)


def cheapest_edits(sizes: np.ndarray, role: np.ndarray, fault: np.ndarray) -> Edits:
    """Edits of conversations whose ``role`` and ``fault`` stand end to end, ``sizes`` turns each.

    Of several cheapest edits, the alphabetically least is found by prefix
    doubling: nodes are ranked by their first edit, then by the first two,
    four and so on, with pointers over as many edits.
    """
    first = np.cumsum(sizes) - sizes
    cost, price, target = _costs(sizes, first, role, fault)
    nodes = np.arange(len(cost))
    optimal = price + cost[target] == cost[:, None]
    done = ~optimal.any(1)
    best = optimal.argmax(1)
    rank = np.where(done, 0, best + 1)
    jumps = [np.where(done, nodes, target[nodes, best])]
    length = (~done).astype(np.int64)
    while True:
        jump = jumps[-1]
        _, rank = np.unique(rank * (len(nodes) + 5) + rank[jump], return_inverse=True)
        length = length + length[jump]
        if done[jump].all():
            break
        jumps.append(jump[jump])
    # Ranks cover whole audits now: of the optimal edits, take the least letter that leads to the least rest.
    order = np.where(optimal, np.arange(4) * (len(nodes) + 5) + rank[target], np.iinfo(np.int64).max)
    letter = LETTERS[order.argmin(1)]
    roots = (first + np.arange(len(sizes))) * STATES
    many = length[roots]
    offsets = np.concatenate([[0], np.cumsum(many)])
    node = np.repeat(roots, many)
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], many)
    for k, jump in enumerate(jumps):
        node = np.where(place >> k & 1, jump[node], node)
    return Edits(cost[roots], letter[node], offsets)
