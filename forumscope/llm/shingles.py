"""Per-document and per-tile NumPy routines for the Jaccard join.

A shingle set is a sorted array of 64-bit hashes. None of these filters produces false negatives.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)
MIN_BITMAP_BITS = 256


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles, ignoring ASCII case.

    A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    count = len(words) - width + 1
    shingles = hashes[:count]
    for offset in range(1, width):
        shingles = shingles * ODD + hashes[offset : offset + count]
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def band_keys(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return blocking keys such that two sets share a key if their similarity meets ``threshold``.

    Size bands are powers of two, and a pair is matched in the band of its smaller set, where the
    two differ in at most ``d`` shingles. The hash range is split into more than ``d`` partitions,
    so the sets agree on at least one whole partition (Deng et al., 2015), and the largest such
    partition is among the ``d + 1`` largest of each set. Each key hashes a band, a partition and
    the shingles in that partition.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64)
    numerator, denominator = threshold.as_integer_ratio()
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), shingles.cumsum()))
    keys = []
    for band in range(math.ceil(size * threshold).bit_length(), size.bit_length() + 1):
        max_size = (1 << band) - 1
        n_partitions = (max_size * (denominator - numerator) // numerator + 1) * 5 // 4
        n_keys = min(size, max_size) * (denominator - numerator) // numerator + 1
        bounds = np.arange(n_partitions, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_partitions
        )
        offsets = np.concatenate((shingles.searchsorted(bounds), [size]))
        largest = (offsets[:-1] - offsets[1:]).argsort(kind="stable")[:n_keys]
        salts = (largest * 64 + band).view(np.uint64) * ODD
        keys.append(
            prefix_sums[offsets[largest + 1]] - prefix_sums[offsets[largest]] + salts
        )
    return np.concatenate(keys).view(np.int64)


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap with two to four bits per shingle.

    Each shingle flips the bit it hashes to. A shared shingle flips the same bit in both bitmaps, so
    their Hamming distance is at most the size of the symmetric difference (Sandes et al., 2017).
    """
    n_bits = max(2 << len(shingles).bit_length(), MIN_BITMAP_BITS)
    counts = np.bincount(
        (shingles >> np.uint64(16)).view(np.int64) % n_bits, minlength=n_bits
    )
    return np.packbits(counts & 1).tobytes()


def bitmap_matrix(bitmaps: list[bytes]) -> np.ndarray:
    """Stack bitmaps as matrix rows, XOR-folding wider ones to the narrowest width."""
    width = min(map(len, bitmaps)) // 8
    rows = (np.frombuffer(bits, np.uint64).reshape(-1, width) for bits in bitmaps)
    return np.array([np.bitwise_xor.reduce(row) for row in rows])


def find_tile_candidates(
    bitmaps: np.ndarray, sizes: np.ndarray, split: int | None, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile row with its candidate matches among earlier rows, closest bitmap first.

    If ``split`` is given, only rows at or after it are compared, and only with rows before it.
    """
    numerator, denominator = threshold.as_integer_ratio()
    for row in range(split or 1, len(sizes)):
        end = row if split is None else split
        distances = np.bitwise_count(bitmaps[:end] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        total = sizes[:end] + sizes[row]
        max_overlap = np.minimum(
            (total - distances) // 2, np.minimum(sizes[:end], sizes[row])
        )
        candidates = np.flatnonzero(
            denominator * max_overlap >= numerator * (total - max_overlap)
        )
        yield row, candidates[distances[candidates].argsort(kind="stable")]


def intersection_size(left: bytes, right: bytes) -> int:
    """Return the intersection size of two sorted, non-empty shingle sets."""
    first = np.frombuffer(left, np.uint64)
    second = np.frombuffer(right, np.uint64)
    return np.count_nonzero(
        second.take(second.searchsorted(first), mode="clip") == first
    )
