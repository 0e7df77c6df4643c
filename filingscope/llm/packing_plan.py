"""How many pieces of which length share a sequence, decided on the length histogram alone.

A configuration is a multiset of lengths that fits one sequence.  The linear
program over configurations asks for the fewest sequences that cover all
lengths.  Multiplicative weights solve it: lengths covered least weigh most,
and a knapsack dynamic program finds the configuration of greatest weight.
The rounded solution is filled up, best fit first, with the pieces left over.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Steps into which a sequence is divided for the knapsack.
_STEPS = 256
_ROUNDS = 800
_LEARNING_RATE = 0.3
#: Share of all tokens, in the shortest pieces, that is kept back to fill gaps.
_FILLER = 0.03


class Runs(NamedTuple):
    """Pieces ``first .. first + count - 1`` of a length lie at ``offset`` of successive sequences."""

    length: np.ndarray
    first: np.ndarray
    count: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def configurations(demand: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """Copies and contents of configurations that cover ``demand`` (pieces by size in steps)."""
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    wanted, covered, found = demand[sizes].astype(float), np.zeros(len(sizes)), {}
    for _ in range(_ROUNDS):
        value = np.exp(_LEARNING_RATE * (covered.min() - covered)) / wanted
        best, last = np.zeros(_STEPS + 1), np.full(_STEPS + 1, -1)
        for room in range(1, _STEPS + 1):
            k = np.searchsorted(sizes, room, "right")
            best[room] = best[room - 1]
            if k:
                gain = value[:k] + best[room - sizes[:k]]
                top = gain.argmax()
                if gain[top] > best[room]:
                    best[room], last[room] = gain[top], top
        content, room = np.zeros(len(sizes), int), _STEPS
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                content[last[room]] += 1
                room -= sizes[last[room]]
        used = content > 0
        copies = (wanted[used] / content[used]).min()
        covered += copies * content / wanted
        key = content.tobytes()
        found[key] = (found.get(key, (0.0,))[0] + copies, content)
    scale = np.average(covered, weights=wanted * sizes)
    full = []
    for copies, content in found.values():
        by_size = np.zeros(_STEPS + 1, int)
        by_size[sizes] = content
        full.append((copies / scale, by_size))
    return sorted(full, key=lambda x: (-(x[1] @ np.arange(_STEPS + 1)), -x[0]))


class _Bins:
    """Groups of equally filled sequences, found by the room that they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(capacity + 1)]
        self.open = np.zeros(capacity + 1, bool)

    def put(self, copies: int, items: list[tuple[int, int]]) -> None:
        room = self.capacity - sum(length for length, _ in items)
        self.by_room[room].append((copies, items))
        self.open[room] = True

    def fill(self, length: int, first: int, count: int) -> None:
        """Place pieces where the least room suffices; open new sequences when none does."""
        while count:
            room = length + int(self.open[length:].argmax())
            if not self.open[room]:
                each = min(count, self.capacity // length)
                copies = count // each
                self.put(copies, [(length, first + i * copies) for i in range(each)])
                first, count = first + each * copies, count - each * copies
                continue
            copies, items = self.by_room[room].pop()
            self.open[room] = bool(self.by_room[room])
            taken = min(copies, count)
            if taken < copies:
                self.put(copies - taken, [(size, start + taken) for size, start in items])
            self.put(taken, [*items, (length, first)])
            first, count = first + taken, count - taken


def plan(histogram: np.ndarray) -> Runs:
    """Sequences for ``histogram[length]`` pieces of each length, the last length being the capacity."""
    capacity = len(histogram) - 1
    left, next_piece = histogram.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64)
    lengths = np.arange(capacity + 1)
    step = -(-capacity // _STEPS)
    filler = np.cumsum(lengths * left) <= _FILLER * (lengths @ left)
    size = -(-lengths // step)
    bins = _Bins(capacity)
    for copies, content in configurations(np.bincount(size, left * ~filler, _STEPS + 1)):
        used = np.flatnonzero(content)
        stock = np.bincount(size, left * ~filler, _STEPS + 1).astype(np.int64)
        todo = min(round(copies), *(stock[used] // content[used]))
        groups = [(int(todo), [])] if todo else []
        for slot in np.repeat(used, content[used]) if todo else ():
            cut = []
            for copies_left, items in groups:
                while copies_left:
                    length = int(np.flatnonzero((size == slot) & ~filler & (left > 0))[-1])
                    taken = min(copies_left, int(left[length]))
                    cut.append((taken, [*items, (length, int(next_piece[length]))]))
                    items = [(x, start + taken) for x, start in items]
                    left[length] -= taken
                    next_piece[length] += taken
                    copies_left -= taken
            groups = cut
        for group in groups:
            bins.put(*group)
    for length in np.flatnonzero(left)[::-1]:
        bins.fill(int(length), int(next_piece[length]), int(left[length]))
    rows, sequence = [], 0
    for copies, items in (group for groups in bins.by_room for group in groups):
        offset = 0
        for length, first in items:
            rows.append((length, first, copies, sequence, offset))
            offset += length
        sequence += copies
    return Runs(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)
