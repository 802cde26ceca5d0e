"""Minimum-cost repair of role sequences with generalised LR (GLR) parsing.

Each candidate parse is a stack of LR states. The stacks share their lower nodes, and each row forks
every stack top by its allowed actions: keep, reassign the role or delete, after any inserted turns.
The grammar is left-linear, so all stacks with the same top accept the same continuations, and such
tops are merged into the one with the lowest (cost, audit), where the audit is the edit script. There
are thus never more tops than states, and a row takes constant work.

A long conversation is parsed in segments. Each segment is parsed from every possible entry state,
and the resulting *parse paths* are composed using the same (cost, audit) ordering.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# The grammar's terminals are the initials of these roles.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# Input symbols for a row that must be deleted, an unknown role, and a conversation's start and end.
UNUSABLE = "-"
OTHER_ROLE = "?"
BEGIN = "^"
END = "$"

# A conversation (C) is empty or a dialogue (D): an optional system turn, then user/assistant pairs.
_PRODUCTIONS = (("C", END), ("C", "D" + END), ("D", "ua"), ("D", "sua"), ("D", "Dua"))
_ASSIGNABLE_ROLES = "ua"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but retaining a truncated row costs extra."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"No cost may be negative, and an insertion not free: {self}"
            )


def _build_lr_table() -> tuple[list[dict[str, int]], list[list[tuple[str, int]]]]:
    """Build the transitions by symbol and the (head, length) reductions for each LR(0) state."""
    states = [
        frozenset({("", "C", 0), *((head, body, 0) for head, body in _PRODUCTIONS)})
    ]
    successors = []
    for items in states:
        transitions = {}
        for symbol in sorted({body[dot] for _, body, dot in items if dot < len(body)}):
            next_items = frozenset(
                (h, b, dot + 1) for h, b, dot in items if b[dot : dot + 1] == symbol
            )
            if next_items not in states:
                states.append(next_items)
            transitions[symbol] = states.index(next_items)
        successors.append(transitions)
    return successors, [
        [(h, dot) for h, b, dot in state if h and dot == len(b)] for state in states
    ]


_SUCCESSORS, _REDUCTIONS = _build_lr_table()


class _Node(NamedTuple):
    """A stack node, with the edits that led to it and the role initial that each edit produced."""

    cost: int
    audit: str
    roles: str
    state: int
    below: "_Node | None"


def _reduce_and_merge(tops: dict[int, _Node], node: _Node) -> Iterator[_Node]:
    """Fully reduce a node and merge it into ``tops``, yielding each new or improved stack top."""
    for head, length in _REDUCTIONS[node.state]:
        base = node
        for _ in range(length):
            base = base.below
        yield from _reduce_and_merge(
            tops, node._replace(state=_SUCCESSORS[base.state][head], below=base)
        )
    if not _REDUCTIONS[node.state] and (
        node.state not in tops or node[:2] < tops[node.state][:2]
    ):
        tops[node.state] = node
        yield node


def _shift(
    tops: dict[int, _Node], top: _Node, symbol: str, edit: str, cost: int
) -> list[_Node]:
    if symbol not in _SUCCESSORS[top.state]:
        return []
    roles = top.roles + symbol if edit else top.roles
    node = _Node(
        top.cost + cost, top.audit + edit, roles, _SUCCESSORS[top.state][symbol], top
    )
    return list(_reduce_and_merge(tops, node))


def _insert_turns(tops: dict[int, _Node], symbols: str, cost: int) -> None:
    """Shift synthetic turns until no stack top improves."""
    pending = list(tops.values())
    while pending:
        top = pending.pop()
        for symbol in symbols:
            pending += _shift(tops, top, symbol, "I", cost)


def _read(tops: dict[int, _Node], row: str, costs: EditCosts) -> dict[int, _Node]:
    _insert_turns(tops, _ASSIGNABLE_ROLES, costs.insert)
    next_tops: dict[int, _Node] = {}
    symbol = row[0]
    truncation_cost = costs.truncated * (len(row) > 1)
    for top in tops.values():
        if symbol == END:
            _shift(next_tops, top, END, "", 0)
            continue
        deleted = _Node(
            top.cost + costs.delete, top.audit + "D", top.roles + UNUSABLE, *top[3:]
        )
        list(_reduce_and_merge(next_tops, deleted))
        if symbol != UNUSABLE:
            _shift(next_tops, top, symbol, "K", truncation_cost)
            for new_role in _ASSIGNABLE_ROLES.replace(symbol, ""):
                _shift(next_tops, top, new_role, "R", costs.rerole + truncation_cost)
    return next_tops


def _build_entry_stacks() -> list[_Node]:
    """Build a stack for every state reachable between two rows, with the empty stack first."""
    tops = {0: _Node(0, "", "", 0, None)}
    _insert_turns(tops, "".join(ROLES), 1)
    return [tops[state]._replace(cost=0, audit="", roles="") for state in sorted(tops)]


_ENTRY_STACKS = _build_entry_stacks()


class ParsePath(NamedTuple):
    """The minimum-cost parse of a segment, from state ``entry`` to state ``exit``.

    ``audit`` holds the initial of each edit, and ``roles`` the initial of each resulting role.
    """

    entry: int
    exit: int
    cost: int
    audit: str
    roles: str


def parse_segment(rows: Sequence[str], costs: EditCosts) -> list[ParsePath]:
    """Return the parse paths through consecutive rows, sorted by audit.

    A row is its role's initial, ``OTHER_ROLE`` or ``UNUSABLE``, with a second character if it is
    truncated. ``BEGIN`` and ``END`` may enclose the rows; with both, there is exactly one path.
    """
    has_begin = rows[0] == BEGIN
    paths = []
    for stack in _ENTRY_STACKS[:1] if has_begin else _ENTRY_STACKS:
        tops = {stack.state: stack}
        for row in rows[has_begin:]:
            tops = _read(tops, row, costs)
        paths += [ParsePath(stack.state, top.state, *top[:3]) for top in tops.values()]
    return sorted(paths, key=lambda path: path.audit)


def compose_paths(
    segments: Sequence[Sequence[tuple]],
) -> list[tuple[int, int, int, tuple[int, ...]]]:
    """Return the best (entry, exit, cost, route) paths across segments, sorted by audit.

    Each consecutive segment lists its (entry, exit, cost) paths in audit order, and a route holds an
    index into each list. Insertions belong to the next row, so no audit in a segment is a prefix of
    another. Routes therefore sort like the concatenated audits, which need not be shuffled.
    """
    best = {(entry, entry): (0, ()) for entry, *_ in segments[0]}
    for paths in segments:
        extended = {}
        for (origin, state), (total_cost, route) in best.items():
            for index, (entry, exit_state, cost, *_) in enumerate(paths):
                if entry == state:
                    candidate = total_cost + cost, (*route, index)
                    extended[origin, exit_state] = min(
                        candidate, extended.get((origin, exit_state), candidate)
                    )
        best = extended
    return sorted(
        ((*states, *cost_and_route) for states, cost_and_route in best.items()),
        key=lambda path: path[3],
    )
