"""Words, shingles and their 64-bit hashes, computed on whole texts.

A word is a longest run of characters other than the space and the ASCII
control characters tab to carriage return; A-Z is lower-cased. Both are the
rules of ``bytes.lower`` and ``bytes.split`` on UTF-8.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(WORD_PATTERN.encode())
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(int(_MIX), -1, 2**64))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    """One uint64 per word, in text order."""
    found = words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values, so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, in text order."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if length > 16:  # differences of running sums give the same hashes
        sums = np.append(np.uint64(0), np.cumsum(hashes * np.cumprod(np.full(len(hashes), _UNMIX))))
        return spread((sums[length:] - sums[:-length]) * np.cumprod(np.full(len(hashes), _MIX))[length - 1 :])
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _MIX + hashes[i : i + count]
    return spread(total)


def shingle_set(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted distinct shingles; a text with fewer words is one shingle, and a
    text without words has none."""
    hashes = word_hashes(text)
    return np.unique(runs(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def word_starts(data: bytes) -> list[int]:
    """Place of each word in a UTF-8 text, and the text's end."""
    return [found.start() for found in _WORD.finditer(data)] + [len(data)]

