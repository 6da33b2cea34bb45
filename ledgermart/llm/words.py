"""Words of many texts at once: numpy splits a block of texts and hashes every word in a few passes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D

#: 0 separates words, 1 is part of a word (letters, digits, bytes beyond ASCII), 2 is punctuation.
KINDS = np.array([0 if c <= 32 or c == 127 else 1 if c >= 128 or chr(c).isalnum() else 2 for c in range(256)],
                 np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a block in order: the text each belongs to, its 64-bit hash and kind, and words per text."""

    text: np.ndarray
    hash: np.ndarray
    kind: np.ndarray
    per_text: np.ndarray


def prefix_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2 to the 64th."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def split_words(texts: list[str], powers: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Words are runs of letters and digits or runs of punctuation, compared in lower case for ASCII letters.

    Sums of byte values times powers of an odd base give every word's hash from two running totals. ``powers`` are
    those of :func:`prefix_powers`, for callers with many blocks.
    """
    raw = [text.encode("utf-8", "replace").lower() for text in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    kinds = KINDS[data]
    change = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)))
    ends_all = np.append(change[1:], len(data))
    inside = kinds[change] > 0
    starts, ends = change[inside], ends_all[inside]
    up, down = powers if powers and len(powers[0]) > len(data) else prefix_powers(len(data) + 1)
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _MIX)
    totals = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=totals[1:])
    hashes = mixed((totals[ends] - totals[starts]) * down[starts])
    bounds = np.cumsum([len(x) + 1 for x in raw]) if raw else np.zeros(0, np.int64)
    text = np.searchsorted(bounds, starts, "right")
    return Words(text, hashes, kinds[starts], np.bincount(text, minlength=len(texts)))
