"""Runs of chosen characters in texts, split piece by piece."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

PIECE_BYTES = 1 << 20

#: Distinct entries that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000

ASCII_LETTERS = range(ord("a"), ord("z") + 1)
ASCII_DIGITS = range(ord("0"), ord("9") + 1)
BEYOND_ASCII = range(0x80, 0x100)


def run_table(*kept: Iterable[int]) -> bytes:
    """Translation of bytes that lower-cases ``A-Z``, keeps the bytes in ``kept`` and turns all others into spaces."""
    inside = {byte for part in kept for byte in part}
    lowered = bytes(range(256)).lower()
    return bytes(byte if byte in inside else 32 for byte in lowered)


def runs(text: str, table: bytes, encoding: str = "utf-8", piece_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The runs of ``text`` in order, in lists of about ``piece_bytes``, so that long texts need little memory."""
    data = text.encode(encoding, "replace").translate(table)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + piece_bytes)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop
