"""Word-aligned integer coding: as many values as fit share a 64-bit word.

The top four bits of a word select how many values the other sixty hold and
how wide they are. A value of more than 60 bits is stored apart, and its word
holds its place there. Values are coded in blocks that start at a known word,
so all blocks are coded and decoded side by side with array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
# Values in a word by selector, and their widths in bits; selector 15 escapes.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 1])
WIDTHS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 60])
_ESCAPE = 15


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the word at which each block starts, and the escaped values."""
    values = values.astype(np.uint64)
    escaped = np.flatnonzero(values >> np.uint64(60))
    large = values[escaped]
    values[escaped] = np.arange(len(escaped), dtype=np.uint64)
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + 60), np.uint64)
    body = np.zeros(blocks * BLOCK, np.uint64)
    body[: len(values)] = values
    padded[:, :BLOCK] = body.reshape(blocks, BLOCK)

    # Halves are exact as floats, whose exponent is the number of bits.
    low, high = (np.frexp((padded & np.uint64(2**32 - 1)).astype(float))[1].astype(np.uint8), padded >> np.uint64(32))
    widest = np.where(high > 0, np.frexp(high.astype(float))[1] + 32, low).astype(np.uint8) if high.any() else low
    widest[escaped // BLOCK, escaped % BLOCK] = 61
    choice, reach = np.full((blocks, BLOCK), _ESCAPE, np.uint8), 1
    for selector in range(1, _ESCAPE):
        if step := int(COUNTS[selector]) - reach:
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        choice[widest[:, :BLOCK] <= WIDTHS[selector]] = selector

    lines, place, starts, owners = np.arange(blocks), np.zeros(blocks, np.int64), [], []
    while len(lines):
        starts.append(place)
        owners.append(lines)
        place = place + COUNTS[choice[lines, place]]
        lines, place = lines[place < BLOCK], place[place < BLOCK]
    owner = np.concatenate(owners) if owners else lines
    order = np.argsort(owner, kind="stable")
    owner, start = owner[order], (np.concatenate(starts) if starts else place)[order]
    selectors = choice[owner, start]
    words = selectors.astype(np.uint64) << np.uint64(60)
    flat, start = padded.reshape(-1), owner * (BLOCK + 60) + start
    for selector in np.unique(selectors):
        here, lanes = selectors == selector, np.arange(COUNTS[selector])
        parts = flat[start[here][:, None] + lanes] << (lanes * WIDTHS[selector]).astype(np.uint64)
        words[here] |= np.bitwise_or.reduce(parts, axis=1)
    return words, np.searchsorted(owner, np.arange(blocks)), large


def decode(words: np.ndarray, block_starts: np.ndarray, escaped: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that ``encode`` was given, as uint64."""
    blocks = len(block_starts)
    out = np.zeros((blocks, BLOCK + 60), np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.intp)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    owner = np.repeat(np.arange(blocks), np.diff(np.append(block_starts, len(words))))
    place = owner * (BLOCK + 60) + before - before[block_starts][owner]
    for selector in np.unique(selectors):
        here, lanes, width = selectors == selector, np.arange(COUNTS[selector]), int(WIDTHS[selector])
        values = (words[here][:, None] >> (lanes * width).astype(np.uint64)) & np.uint64((1 << width) - 1)
        out.reshape(-1)[place[here][:, None] + lanes] = escaped[values.astype(np.intp)] if selector == _ESCAPE else values
    return out[:, :BLOCK].reshape(-1)[:count]
