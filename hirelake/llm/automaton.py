"""One deterministic automaton for many byte patterns.

Patterns become one NFA, the subset construction makes it deterministic, merging equal
states makes it minimal, and two arrays hold the result: next state by (state, byte class)
and, by state, a bit for each pattern of which a match can end here. Patterns use literals,
``\\`` escapes, ``[...]`` classes, groups, ``|``, ``?``, ``*`` and ``+``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: About how many bytes each lane of a scan covers.
LANE = 256


@dataclass
class Automaton:
    classes: np.ndarray  # class of each byte
    table: np.ndarray  # states * classes, flat: next state
    ends: np.ndarray  # bits of the patterns that can end in a state
    resets: np.ndarray  # whether a byte leads every state to the first one


class _Nfa:
    def __init__(self):
        self.free: list[list[int]] = []  # moves without a byte
        self.on: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append([])
        return len(self.free) - 1

    def add(self, pattern: bytes, fold: bool) -> tuple[int, int]:
        """First and last state of ``pattern``."""
        first, last, at = self._either(pattern, 0, fold)
        if at != len(pattern):
            raise ValueError(f"unexpected {pattern[at:]!r}")
        return first, last

    def _either(self, p, at, fold):
        first, last = self.state(), self.state()
        while True:
            a, b, at = self._row(p, at, fold)
            self.free[first].append(a)
            self.free[b].append(last)
            if p[at : at + 1] != b"|":
                return first, last, at
            at += 1

    def _row(self, p, at, fold):
        first = last = self.state()
        while at < len(p) and p[at : at + 1] not in (b"|", b")"):
            if p[at : at + 1] == b"(":
                a, b, at = self._either(p, at + 1, fold)
                at += 1
            else:
                chars, at = _chars(p, at, fold)
                a, b = self.state(), self.state()
                self.on[a].append((chars, b))
            if (times := p[at : at + 1]) in (b"?", b"*", b"+"):
                at += 1
                if times != b"?":
                    self.free[b].append(a)
                if times != b"+":
                    skip = self.state()
                    self.free[a].append(skip)
                    self.free[b].append(skip)
                    b = skip
            self.free[last].append(a)
            last = b
        return first, last, at

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _chars(p: bytes, at: int, fold: bool) -> tuple[frozenset[int], int]:
    def one(at):
        return (p[at + 1], at + 2) if p[at : at + 1] == b"\\" else (p[at], at + 1)

    found: set[int] = set()
    if p[at : at + 1] == b"[":
        at += 1
        while p[at : at + 1] != b"]":
            low, at = one(at)
            high = low
            if p[at : at + 1] == b"-" and p[at + 1 : at + 2] != b"]":
                high, at = one(at + 1)
            found.update(range(low, high + 1))
        at += 1
    else:
        low, at = one(at)
        found.add(low)
    if fold:
        found |= {ord(chr(c).swapcase()) for c in found if chr(c).isalpha() and c < 128}
    return frozenset(found), at


def compile_patterns(patterns: list[tuple[bytes, bool]]) -> Automaton:
    """Build the automaton of (pattern, whether case is ignored) pairs; matches may begin anywhere."""
    nfa = _Nfa()
    parts = [nfa.add(*p) for p in patterns]
    start = nfa.closure([first for first, _ in parts])

    sets = sorted({chars for moves in nfa.on for chars, _ in moves}, key=sorted)
    kinds: dict[tuple, int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.uint8)
    byte_of = [int(np.argmax(classes == k)) for k in range(len(kinds))]

    index, table, todo = {start: 0}, [], [start]
    for states in todo:  # grows while sets of states are found
        row = []
        for byte in byte_of:
            to = nfa.closure([t for s in states for chars, t in nfa.on[s] if byte in chars]) | start
            if to not in index:
                index[to] = len(index)
                todo.append(to)
            row.append(index[to])
        table.append(row)
    moves = np.array(table)
    ends = np.array([sum(1 << i for i, (_, last) in enumerate(parts) if last in s) for s in todo])

    # States are equal when they end the same patterns and lead to equal states.
    _, group = np.unique(ends, return_inverse=True)
    while True:
        _, keep, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    order = np.argsort(finer[keep] != finer[0], kind="stable")  # the first state comes first
    rank = np.empty(len(keep), int)
    rank[finer[keep][order]] = np.arange(len(keep))
    small = rank[finer[moves[keep[order]]]]
    resets = (small == 0).all(axis=0)[classes]
    return Automaton(classes, small.astype(np.int32).ravel(), ends[keep[order]].astype(np.uint8), resets)


def _run(dfa: Automaton, kind: np.ndarray, starts: np.ndarray, length: np.ndarray, state: np.ndarray, found: np.ndarray | None = None) -> np.ndarray:
    """States in which the lanes end that begin at ``starts`` in ``state``; fills ``found`` on the way."""
    order = np.argsort(-length, kind="stable")
    at, state, length = starts[order], state[order], length[order]
    width = len(dfa.table) // len(dfa.ends)
    for n in np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left"):  # lanes that go on
        state[:n] = dfa.table[state[:n] * width + kind[at[:n]]]
        if found is not None:
            found[at[:n]] = dfa.ends[state[:n]]
        at[:n] += 1
    last = np.empty_like(state)
    last[order] = state
    return last


def scan(dfa: Automaton, data: np.ndarray) -> np.ndarray:
    """For each byte, the bits of the patterns of which a match can end there.

    The bytes are cut into lanes that advance together, a byte at a time. A lane begins after
    a byte that resets every state, if one is near. Otherwise it begins anywhere: the lanes
    before such ones are first run from every state that a lane can end in, which tells the
    state each lane really begins in. The time grows with the bytes, whatever they are.
    """
    grid = np.arange(LANE, len(data), LANE)
    cuts = np.append(np.flatnonzero(dfa.resets[data]) + 1, len(data) + LANE)
    near = cuts[np.searchsorted(cuts, grid)]
    inside = near >= grid + LANE
    starts = np.append(0, np.where(inside, grid, near))
    length = np.diff(np.append(starts, len(data)))
    kind = dfa.classes[data]
    state = np.zeros(len(starts), np.int32)

    before = np.flatnonzero(inside)  # lanes followed by one that begins anywhere
    if len(before):
        ends, todo = {}, [0]
        for s in todo:  # grows while new states are met
            ends[s] = _run(dfa, kind, starts[before], length[before], np.full(len(before), s, np.int32))
            todo += sorted(set(np.unique(ends[s]).tolist()) - set(todo))
        for i, lane in enumerate(before.tolist()):
            state[lane + 1] = ends[int(state[lane])][i]

    found = np.zeros(len(data), np.uint8)
    _run(dfa, kind, starts, length, state, found)
    return found
