"""Shingle hashing, SuperMinHash signatures (Ertl, 2017) and LSH band keys."""

from collections.abc import Sequence

import numpy as np
import xxhash

from shelfcast.llm.hashing import hash_uint64

NUM_SLOTS = 256

# Signatures are computed in batches of about this many elements, to fit in the CPU cache.
_ELEMENT_BATCH_SIZE = 1 << 16

# Odd multiplier for the polynomial hash that combines a shingle's word hashes.
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's ``shingle_words``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words has one shingle, and a text without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - shingle_words + 1, 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(words))):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a signature of ``NUM_SLOTS`` values for each set.

    Two signatures agree in a slot with probability equal to their sets' Jaccard similarity.
    """
    signatures = np.empty((len(sets), NUM_SLOTS), np.uint64)
    sizes = np.array([len(members) for members in sets], np.int64)
    size_order = np.argsort(
        sizes
    )  # Sets of similar size finish in a similar number of iterations.
    split_points = (
        np.flatnonzero(np.diff(sizes[size_order].cumsum() // _ELEMENT_BATCH_SIZE)) + 1
    )
    for batch_indices in filter(len, np.split(size_order, split_points)):
        signatures[batch_indices] = _compute_slot_minima(
            [sets[index] for index in batch_indices]
        )
    return signatures


def slots_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at ``threshold`` is <= ``miss_rate``."""
    widths = range(NUM_SLOTS, 0, -1)
    return next(
        (w for w in widths if (1 - threshold**w) ** (NUM_SLOTS // w) <= miss_rate), 1
    )


def compute_band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of ``band_width`` slots to a key, salted by position to keep bands distinct."""
    num_bands = NUM_SLOTS // band_width
    salted = (signatures + (np.arange(NUM_SLOTS, dtype=np.uint64) << 48))[
        :, : num_bands * band_width
    ]
    return (
        hash_uint64(salted)
        .reshape(-1, num_bands, band_width)
        .sum(axis=2)
        .view(np.int64)
    )


def _compute_slot_minima(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each slot's minimum by iterating over a Fisher-Yates slot permutation per element.

    At rank ``j``, an element's candidate value is ``j`` plus a random fraction, in fixed point. A set
    terminates early once all its slots are filled, since no later candidate can be smaller.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    minima = np.full((len(sets), NUM_SLOTS), empty_sentinel, np.uint64)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    swaps = np.empty((0, len(elements)), np.uint8)
    while len(elements):
        rank = len(swaps)
        hashes = hash_uint64(elements, rank)
        swap_positions = (rank + (((hashes >> 32) * (NUM_SLOTS - rank)) >> 32)).astype(
            np.uint8
        )
        candidates = (hashes & 0xFFFFFFFF) + (rank << 32)
        np.minimum.at(
            minima.ravel(),
            set_indices * NUM_SLOTS + _resolve_permuted_slots(swap_positions, swaps),
            candidates,
        )
        is_active = (minima.max(axis=1) == empty_sentinel)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        swaps = np.vstack([swaps, swap_positions]).compress(is_active, axis=1)
    return minima


def _resolve_permuted_slots(positions: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Find the slot at the given position in each element's permutation by undoing its swaps."""
    slots = positions.copy()
    for rank in reversed(range(len(swaps))):
        slots[slots == swaps[rank]] = rank
    return slots
