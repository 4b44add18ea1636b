"""Counting quotient filters: exact, compact counters of word sequences.

A sequence of word numbers is packed into one number, which is scrambled in a way that can
be undone.  The leading bits, its quotient, say where it stands and aren't stored; the
rest, its remainder, is stored in full.  So nothing is lost, and filters whose entries are
in order merge into one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class Counts(NamedTuple):
    """Scrambled sequences in two halves, in order, and how often each occurs."""

    left: np.ndarray
    right: np.ndarray
    times: np.ndarray


def _part(value: np.ndarray, odd: np.uint64, half: int) -> np.ndarray:
    return ((value + np.uint64(1)) * odd) >> np.uint64(64 - half)


def scramble(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of word numbers of ``bits`` bits (even, at most 32) -> the two halves of each."""
    small, half = np.uint64(bits // 2), words.shape[1] * bits // 2
    digits = np.stack([words >> small, words & ((np.uint64(1) << small) - np.uint64(1))], axis=2).reshape(len(words), 2 * words.shape[1])
    left, right = np.zeros((2, len(words)), np.uint64)
    for i in range(words.shape[1]):
        left, right = left << small | digits[:, i], right << small | digits[:, words.shape[1] + i]
    for odd in _ODD:
        left, right = right, left ^ _part(right, odd, half)
    return left, right


def unscramble(left: np.ndarray, right: np.ndarray, size: int, bits: int) -> np.ndarray:
    small, half = np.uint64(bits // 2), size * bits // 2
    for odd in reversed(_ODD):
        left, right = right ^ _part(left, odd, half), left
    mask = (np.uint64(1) << small) - np.uint64(1)
    digits = [side >> small * np.uint64(i) & mask for side in (left, right) for i in reversed(range(size))]
    return np.stack([digits[i] << small | digits[i + 1] for i in range(0, 2 * size, 2)], axis=1)


def count(left: np.ndarray, right: np.ndarray, times: np.ndarray | None, half: int) -> Counts:
    """Sum up equal sequences.  What is already in order is merged, not sorted again."""
    if half <= 32:
        order = np.argsort(left << np.uint64(half) | right, kind="stable")
    else:
        order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.ones(len(left), bool)
    first[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    at = np.flatnonzero(first)
    sums = np.diff(at, append=len(left)) if times is None else np.add.reduceat(times[order], at) if len(at) else times
    return Counts(left[at], right[at], sums.astype(np.int64))


def _trimmed(values: np.ndarray, bits: int) -> bytes:
    """The ``bits`` lowest bits of each value, one after the other."""
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)]
    return np.packbits(np.unpackbits(octets, axis=1, count=bits, bitorder="little")).tobytes() if bits else b""


def _widened(data: bytes, bits: int, count: int) -> np.ndarray:
    wide = np.zeros((count, 8), np.uint8)
    if bits:
        flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
        wide[:, :-(-bits // 8)] = np.packbits(flat, axis=1, bitorder="little")
    return wide.view("<u8")[:, 0]


def pack(counts: Counts, half: int, shard_bits: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """The filter of one shard, whose entries share the first ``shard_bits`` bits: the bits of
    its quotients, how many entries each quotient has, both halves of the remainders, and
    the counts."""
    quotient_bits = min(half - shard_bits, max(0, len(counts.left).bit_length() - 1))
    rest = half - shard_bits - quotient_bits
    quotient = (counts.left >> np.uint64(rest) if rest < 64 else counts.left * np.uint64(0)) & np.uint64((1 << quotient_bits) - 1)
    runs = np.bincount(quotient.astype(np.int64), minlength=1 << quotient_bits)
    narrow = lambda values: values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()
    return quotient_bits, narrow(runs), _trimmed(counts.left, rest), _trimmed(counts.right, half), narrow(counts.times)


def unpack(packed: tuple[int, bytes, bytes, bytes, bytes], half: int, shard: int, shard_bits: int) -> Counts:
    quotient_bits, runs, left, right, times = packed
    runs = np.frombuffer(runs, f"u{len(runs) >> quotient_bits}").astype(np.int64)
    size, rest = int(runs.sum()), half - shard_bits - quotient_bits
    high = np.repeat(np.arange(len(runs), dtype=np.uint64), runs) | np.uint64(shard << quotient_bits)
    low = _widened(left, rest, size)
    return Counts((high << np.uint64(rest) if rest < 64 else high * np.uint64(0)) | low, _widened(right, half, size),
                  np.frombuffer(times, f"u{len(times) // size}").astype(np.int64) if size else np.zeros(0, np.int64))


def merge(filters: list[Counts], half: int) -> Counts:
    """One filter with the sums of several."""
    return count(*(np.concatenate(part) for part in zip(*filters)), half)
