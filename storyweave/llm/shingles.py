"""Task-local word shingling and exact Jaccard matching within a bounded block of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from storyweave.operators.batches import concat_ranges

# 2^64 divided by the golden ratio; any large odd number would work.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `n_words` words.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `n_words` words produces a single shingle, and a text without words produces none.
    """
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(split_texts)
    is_word = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(split_texts).filter(is_word).to_numpy()
    words = words.filter(is_word).cast(pa.binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))

    # Zero-pad each text so that a short text's single shingle can extend past its end.
    lengths = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(lengths + n_words) - lengths - n_words
    padded = np.zeros(len(words) + n_words * len(texts), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes[words.indices.to_numpy()]
    shingles = padded
    for shift in range(1, n_words):
        shingles = shingles[:-1] * HASH_MULTIPLIER + padded[shift:]
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + n].view(np.int64))
        for start, n in zip(starts, counts)
    )
    return [np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_shingles]


def find_spanning_edges(
    sets: list[np.ndarray], components: np.ndarray, probes: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield edges connecting the `components` of sets with Jaccard similarity >= `percent`%.

    The sets at the indices `probes` are compared with every set. Edges implied by earlier ones
    are skipped, so there are fewer edges than sets.
    """
    sizes = np.array([len(members) for members in sets])
    components = components.copy()
    for probe, diff_sizes in zip(
        probes, _symmetric_difference_sizes(sets, sizes, probes)
    ):
        size_sums = sizes + sizes[probe]
        probe_component = components[probe]
        is_match = (
            100 * (size_sums - diff_sizes) >= percent * (size_sums + diff_sizes)
        ) & (components != probe_component)
        if is_match.any():
            matched_components = np.unique(components[is_match])
            yield from ((probe_component, other) for other in matched_components)
            components[np.isin(components, matched_components)] = probe_component
            if (components == probe_component).all():
                return


def _symmetric_difference_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, probes: np.ndarray
) -> Iterator[np.ndarray]:
    """For each probe, yield the size of its symmetric difference with every set.

    For a shingle present in most sets, the inverted index stores the sets that lack it. This
    preserves symmetric differences and reduces a near-duplicate to its few edits.
    """
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    common_ids = np.flatnonzero(2 * counts > len(sets))
    is_common = 2 * counts[shingle_ids] > len(sets)
    is_missing = np.ones((len(sets), len(common_ids)), bool)
    is_missing[
        set_ids[is_common], np.searchsorted(common_ids, shingle_ids[is_common])
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.append(set_ids[~is_common], missing_rows)
    shingle_ids = np.append(shingle_ids[~is_common], common_ids[missing_cols])

    n_postings = np.bincount(shingle_ids, minlength=len(counts))
    postings = set_ids[np.argsort(shingle_ids)]
    offsets = np.cumsum(n_postings) - n_postings
    n_shingles = np.bincount(set_ids, minlength=len(sets))
    shingles_by_set = np.split(
        shingle_ids[np.argsort(set_ids)], np.cumsum(n_shingles)[:-1]
    )
    for probe in probes:
        matches = postings[
            concat_ranges(
                offsets[shingles_by_set[probe]], n_postings[shingles_by_set[probe]]
            )
        ]
        yield n_shingles + n_shingles[probe] - 2 * np.bincount(
            matches, minlength=len(sets)
        )
