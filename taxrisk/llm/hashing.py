"""64-bit hashes of the words of many texts at once, and of runs of consecutive words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CUT = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK = 1 << 20  # bytes that are hashed at once, which bounds the memory beside the hashes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(length: int, base: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in order, cut at white space into pieces of bounded length."""
    at = 0
    while len(text) - at > _BLOCK and (cut := _CUT.search(text, at + _BLOCK)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def _blocks(texts: Sequence[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    owners, parts, size = [], [], 0
    for i, piece in ((i, piece) for i, text in enumerate(texts) for piece in pieces(text)):
        if parts and size + len(piece) > _BLOCK:
            yield owners, parts
            owners, parts, size = [], [], 0
        owners.append(i)
        parts.append(piece)
        size += len(piece) + 1
    if parts:
        yield owners, parts


def hash_words(texts: Sequence[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, one text after the other, and the bounds of each text among them.

    Words are runs of bytes other than ASCII white space; ``lower`` treats A-Z as a-z.
    """
    codes, up, down = _LOWER_CODES if lower else _CODES, _powers(1, 1), _powers(1, 1)
    counts, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint64)]
    for owners, parts in _blocks(texts):
        buffer = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        if len(buffer) > len(up):
            up, down = _powers(len(buffer), int(_BASE)), _powers(len(buffer), int(_INVERSE))
        space = _SPACE[buffer]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(codes[buffer] * up[: len(buffer)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
        tops = np.cumsum([len(p) + 1 for p in parts])
        np.add.at(counts, owners, np.diff(np.searchsorted(starts, tops), prepend=0))
    return np.concatenate(found), np.concatenate(([0], np.cumsum(counts)))


def hash_runs(units: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive units, built from runs of doubled lengths."""
    count = max(len(units) - length + 1, 0)
    runs, done, size, power, doubled = np.zeros(count, np.uint64), 0, 1, int(_BASE), units
    while count and done < length:
        if length & size:
            runs = runs * np.uint64(power) + doubled[done : done + count]
            done += size
        if done < length:
            doubled = doubled[:-size] * np.uint64(power) + doubled[size:]
        size, power = size * 2, power * power % (1 << 64)
    return mix(runs)


def byte_codes(buffer: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit number for each byte."""
    return _CODES[buffer]
