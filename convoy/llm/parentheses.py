"""Trees as balanced parentheses: one pair for each node, opened in preorder."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """Answers for many nodes at once where each one's pair closes.

    The excess at a place is the number of pairs open there. Blocks of places
    know their least excess, and so do pairs of blocks, pairs of those and so
    on. A node closes where the excess first falls below its own, which is
    looked for in its own block, else in the next one that falls so low.
    """

    def __init__(self, opened: np.ndarray):
        """``opened``: the places of all opening parentheses, ascending."""
        self.opened = opened
        steps = np.full(2 * len(opened), -1, np.int64)
        steps[opened] = 1
        self.excess = np.cumsum(steps)
        high = len(opened) + 1
        self.blocks = np.append(self.excess, np.full(-len(steps) % BLOCK, high)).reshape(-1, BLOCK)
        self.least = [self.blocks.min(axis=1)]
        while len(self.least[-1]) > 1:
            if len(self.least[-1]) % 2:
                self.least[-1] = np.append(self.least[-1], high)
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))

    def closed(self) -> np.ndarray:
        """The place of each closing parenthesis, in the order of ``opened``."""
        parts = np.array_split(self.opened, len(self.opened) // 100_000 + 1)
        return np.concatenate([self._closed(part) for part in parts])

    def _closed(self, places: np.ndarray) -> np.ndarray:
        below = self.excess[places] - 1
        block, column = np.divmod(places, BLOCK)
        fits = (self.blocks[block] <= below[:, None]) & (np.arange(BLOCK) > column[:, None])
        found = np.where(fits.any(axis=1), block, -1)
        column = fits.argmax(axis=1)
        far = np.flatnonzero(found < 0)
        found[far] = self._next_block(block[far], below[far])
        column[far] = (self.blocks[found[far]] <= below[far, None]).argmax(axis=1)
        return found * BLOCK + column

    def _next_block(self, block: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first block after ``block`` whose least excess is ``below`` or less."""
        node, level = block.copy(), np.full(len(block), -1)
        for height, least in enumerate(self.least[:-1]):
            rising = np.flatnonzero(level < 0)
            beside = node[rising] + 1
            fits = (node[rising] % 2 == 0) & (least[np.minimum(beside, len(least) - 1)] <= below[rising])
            node[rising] = np.where(fits, beside, node[rising] // 2)
            level[rising[fits]] = height
        for height in range(len(self.least) - 1, 0, -1):
            falling = np.flatnonzero(level == height)
            left = 2 * node[falling]
            node[falling] = left + (self.least[height - 1][left] > below[falling])
            level[falling] = height - 1
        return node


def interval_minima(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The least of ``values[first:first + size]`` for each interval, none of them empty."""
    found = np.empty(len(first), values.dtype)
    level = np.frexp(size.astype(float))[1] - 1
    for height in range(int(level.max(initial=-1)) + 1):
        own = np.flatnonzero(level == height)
        found[own] = np.minimum(values[first[own]], values[first[own] + size[own] - (1 << height)])
        values = np.minimum(values[:-(1 << height)], values[1 << height:])
    return found
