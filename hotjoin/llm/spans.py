"""Array helpers for finding repeated passages in long sequences of units (bytes or words).

A unit is a 64-bit number. Every stretch of units gets an identifier that depends on its content
only, so tasks that never talk to each other name equal stretches alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Most units that are handled at once; the low bits of an anchor's sort key hold its position.
POSITION_BITS = 20
PIECE = 1 << 19

_LOW = np.uint64((1 << POSITION_BITS) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_32 = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _32)) * _MIX
    x = (x ^ (x >> _32)) * _MIX
    return x ^ (x >> _32)


def join_ids(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifier of a stretch from those of its beginning and of a later part of it."""
    x = first * _ODD + later
    return (x ^ (x >> _32)) * _MIX


def refine(ids: np.ndarray, length: int, target: int) -> np.ndarray:
    """Identifiers of stretches of ``target`` units from those of ``length`` units.

    Each step pairs the identifier at a position with the one at a later offset, so it at most
    doubles the length and reuses what the step before has found.
    """
    while length < target:
        step = min(length, target - length)
        ids = join_ids(ids[:-step], ids[step:]) if len(ids) > step else ids[:0]
        length += step
    return ids


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def pieces(lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Deal sequences into batches of at most about ``PIECE`` units, as (sequence, begin, end).

    A longer sequence is cut into parts that overlap by ``window - 1`` units, so that every window
    lies in exactly one part.
    """
    batch, held = [], 0
    for i, n in enumerate(lengths.tolist()):
        for begin in range(0, max(n - window + 1, 0), PIECE - window):
            end = min(n, begin + PIECE - 1)
            if batch and held + end - begin > PIECE:
                yield batch
                batch, held = [], 0
            batch.append((i, begin, end))
            held += end - begin
    if batch:
        yield batch


def anchored_runs(units: np.ndarray, ends: np.ndarray, window: int, gram: int, wanted: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Cut the windows of concatenated sequences into runs that share an anchor.

    The anchor of a window is its gram with the least hash, the leftmost one in a tie; equal
    windows therefore have equal anchors at the same offset. ``ends`` holds where each sequence
    ends; windows that are not ``wanted`` are left out. Returns, per run, ``begin`` (its first window), ``count``, ``anchor`` (the gram's
    identifier), ``path`` (the identifier of all units that the run covers), and per window ``ids``.
    """
    grams = refine(mix(units.astype(np.uint64) + _ODD), 1, gram)
    ids = refine(grams, gram, window)
    grams = mix(grams)
    order = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_min(order, window - gram + 1) & _LOW).astype(np.int64)
    # Windows across the end of a sequence are no windows.
    inside = np.zeros(len(ids) + 1, np.int8)
    starts = np.concatenate(([0], ends[:-1]))
    np.add.at(inside, starts, 1)
    np.add.at(inside, np.minimum(np.maximum(ends - window + 1, starts), len(ids)), -1)
    valid = np.cumsum(inside[:-1]).astype(bool)
    if wanted is not None:
        valid &= wanted
    new = valid.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
    begin = np.flatnonzero(new)
    stop = valid.copy()
    stop[:-1] &= new[1:] | ~valid[1:]
    last = np.flatnonzero(stop)
    count = last - begin + 1
    # A run covers less than two windows' length, so its first and last window cover it all.
    path = join_ids(join_ids(ids[begin], ids[last]), count.astype(np.uint64))
    return {"begin": begin, "count": count, "anchor": grams[at[begin]], "path": path, "ids": ids}
