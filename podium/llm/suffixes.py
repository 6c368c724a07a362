"""Deep-shallow sorting of text positions by the bytes that follow them.

The first bytes order most positions (shallow, one sort by two words of eight
bytes).  Groups that share them are put into blind tries (deep): a trie
compares each position with one member of its group only, and branches on the
place and value of the first difference.  All tries grow a level at a time.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 2


def byte_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    words = np.empty(len(text) + 8, ">u8")
    for shift in range(8):
        part = padded[shift : shift + (len(padded) - shift) // 8 * 8].view(">u8")
        words[shift::8] = part[: len(words[shift::8])]
    return words[: len(text)].astype(np.uint64)


def first_difference(words: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of positions a and b, at most ``depth``."""
    common = np.full(len(a), depth, np.int64)
    open_ = np.arange(len(a))
    for at in [*range(0, depth - 8, 8), depth - 8]:
        other = words[a[open_] + at] ^ words[b[open_] + at]
        differs = other != 0
        zeros = sum((other[differs] < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        common[open_[differs]] = at + zeros
        open_ = open_[~differs]
    return common


def sort_positions(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the positions by their next ``depth`` bytes, and where each group of equals begins.

    Every position needs ``depth`` bytes of text after it; ``depth`` is at least 16.
    """
    words = byte_words(text)
    keys = [words[starts + 8 * i] for i in range(SHALLOW_WORDS)]
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    group = np.cumsum(new) - 1
    active = np.arange(len(order))
    while len(active):
        # Groups of one are done.
        sizes = np.bincount(group[active], minlength=group[-1] + 1)
        active = active[sizes[group[active]] > 1]
        if not len(active):
            break
        mine = group[active]
        begins = np.flatnonzero(np.diff(mine, prepend=-1))
        head = starts[order[active[begins]]][np.cumsum(np.diff(mine, prepend=-1) != 0) - 1]
        at = starts[order[active]]
        common = first_difference(words, at, head, depth)
        same = common >= depth
        byte = np.where(same, 0, text[np.minimum(at + common, len(text) - 1)]).astype(np.int64)
        side = np.where(same, 0, np.where(byte > text[np.minimum(head + common, len(text) - 1)], 1, -1))
        near = np.where(side > 0, depth - common, common)
        # Smaller than the head: early differences first; larger: late ones first.
        moved = np.lexsort((byte, near, side, mine))
        order[active] = order[active[moved]]
        parts = [x[moved] for x in (mine, side, np.where(same, 0, near), byte)]
        breaks = np.zeros(len(active), bool)
        breaks[1:] = np.logical_or.reduce([p[1:] != p[:-1] for p in parts]) & (parts[0][1:] == parts[0][:-1])
        new[active] |= breaks
        group = np.cumsum(new) - 1
        active = active[side[moved] != 0]
    return order, np.flatnonzero(new)
