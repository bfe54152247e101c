"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A sketch holds the few shingles with the smallest values under one hash function, in text order.
Repeated shingles are distinguished by their occurrence index. Two texts share a sketch only if
those shingle occurrences appear in both in the same order, so sketches approximate edit similarity,
whereas plain MinHash only measures set similarity.
"""

import numpy as np

from riskstream.llm.arrays import lengths_to_offsets

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def compute_sketches(
    shingles: np.ndarray, lengths: np.ndarray, n_sketches: int, n_minima: int
) -> np.ndarray:
    """Return int64 sketch hashes with one row per text and one column per hash function.

    ``shingles`` holds the concatenated int64 shingle hashes of all texts, at least one per text.
    """
    occurrence_hashes = _hash_with_occurrence_index(shingles.view(np.uint64), lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    positions = np.arange(len(occurrence_hashes), dtype=np.uint64)
    seeds = _splitmix64(np.arange(1, n_sketches + 1, dtype=np.uint64)) | np.uint64(1)
    sketches = np.empty((len(lengths), n_sketches), np.uint64)
    selected_positions = np.empty((n_minima, len(lengths)), np.int64)
    for sketch_index, seed in enumerate(seeds):
        # Pack the hash into the high bits and the position into the low bits, so min gives argmin.
        packed_keys = occurrence_hashes * seed & _HIGH_32_BITS_MASK | positions
        for min_positions in selected_positions:
            min_positions[:] = (
                np.minimum.reduceat(packed_keys, starts) & ~_HIGH_32_BITS_MASK
            )
            packed_keys[min_positions] |= _HIGH_32_BITS_MASK
        digest = np.full(len(lengths), seed)
        for position in np.sort(selected_positions, axis=0):
            digest = _splitmix64(digest ^ occurrence_hashes[position])
        sketches[:, sketch_index] = digest
    return sketches.view(np.int64)


def _hash_with_occurrence_index(
    shingles: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each shingle with the number of times it has already occurred in its text."""
    text_salts = _splitmix64(np.arange(len(lengths), dtype=np.uint64))
    salted_hashes = shingles ^ np.repeat(text_salts, lengths)
    order = np.argsort(salted_hashes, kind="stable")
    sorted_hashes = salted_hashes[order]
    rank = np.arange(len(order))
    is_run_start = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    occurrence_index = np.empty(len(order), np.uint64)
    occurrence_index[order] = rank - np.maximum.accumulate(
        np.where(is_run_start, rank, 0)
    )
    return _splitmix64(_splitmix64(shingles) + occurrence_index)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
