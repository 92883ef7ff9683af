"""A byte-level double-array trie (Aoe, IEEE TSE 1989) with search vectorized over all offsets."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.

    The root is state 0. ``value[s]`` is the value of the key ending at ``s``, or -1 if none does.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each key length with the start offsets and values of its matches in ``data``.

        ``data`` must end with a sentinel byte that appears in no key.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.intp)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            active = np.flatnonzero(self.check[next_states] == states)
            starts = starts[active]
            states = next_states[active]
            length = length + 1
            values = self.value[states]
            yield length, starts[values >= 0], values[values >= 0]


def build_trie(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie from non-empty keys and non-negative values, allocating slots first-fit."""
    size = 256 * (sum(map(len, values)) + 2)
    occupied = bytearray(size)
    occupied[:256] = b"\1" * 256
    base, check, value = {}, {}, {}
    # Slots rejected for one branching node rarely fit the next, so they are not retried.
    search_from = {False: 0, True: 0}
    queue = deque([(0, 0, sorted(values))])
    while queue:
        state, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            value[state] = values[keys.pop(0)]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        min_byte, is_branching = min(children), len(children) > 1
        slot = occupied.index(0, search_from[is_branching])
        while any(occupied[slot - min_byte + byte] for byte in children):
            slot = occupied.index(0, slot + 1)
        base[state], search_from[is_branching] = slot - min_byte, slot
        for byte, group in children.items():
            child = base[state] + byte
            occupied[child], check[child] = 1, state
            queue.append((child, depth + 1, group))

    arrays = [
        np.full(max(check, default=0) + 256, fill, np.intp) for fill in (0, -1, -1)
    ]
    for array, entries in zip(arrays, (base, check, value)):
        array[list(entries)] = list(entries.values())
    return DoubleArrayTrie(*arrays)
