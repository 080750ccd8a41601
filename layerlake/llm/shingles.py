"""Similarity sketches and exact Jaccard comparison for word shingle sets.

Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set holds its distinct
n-grams of `width` words. A shorter text forms a single shingle, and a text without words has none.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from layerlake.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_slices,
    mix_hash64,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max

# Low bits of a sketch value that hold the hash. The high bits hold the round, so earlier rounds always sort first.
_VALUE_BITS = np.uint64(48)


def hashed_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the shingle set of each text as sorted 64-bit hashes."""
    for batch_slice in iter_batch_slices(texts):
        words = split_words(pc.ascii_lower(texts[batch_slice]))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        for codes in words.per_text():
            hashes = word_hashes[codes]
            span = min(width, len(codes))
            shingles = hashes[: len(codes) - span + 1]
            for offset in range(1, span):
                shingles = (
                    mix_hash64(shingles) + hashes[offset : offset + len(shingles)]
                )
            yield _sorted_distinct(shingles)


def fast_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Sketch a non-empty set following Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).

    Each of the first `size` rounds hashes every shingle to a bin, which keeps its minimum value.
    Each of the next `size` rounds assigns all shingles to one fixed bin, so no bin stays empty. Two
    sketches match in a bin with probability equal to the Jaccard similarity, with concentration
    bounds like those of independent trials. Further rounds have no effect once all bins are filled,
    which takes about `size` * log(`size`) insertions.
    """
    # `minimum.at` is many times slower unless the sketch and the values have exactly the same dtype.
    sketch = np.full(size, _EMPTY_BIN, np.uint64)
    rounds_per_batch = ceil(size * (log(size) + 1) / len(shingles))
    for start in range(0, size, rounds_per_batch):
        hashes, values = _hash_shingles_by_round(
            shingles, np.arange(start, min(start + rounds_per_batch, size))
        )
        bins = ((hashes >> _VALUE_BITS) * np.uint64(size)) >> (
            np.uint64(64) - _VALUE_BITS
        )
        np.minimum.at(sketch, bins.view(np.int64).ravel(), values.ravel())
        if sketch.max() != _EMPTY_BIN:
            return sketch
    empty_bins = np.flatnonzero(sketch == _EMPTY_BIN)
    sketch[empty_bins] = _hash_shingles_by_round(shingles, size + empty_bins)[1].min(
        axis=1
    )
    return sketch


def band_keys(sketch: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per band, salted by position so that keys differ across bands."""
    salted_hashes = mix_hash64(
        sketch + np.arange(len(sketch), dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def find_spanning_edges(
    texts: pa.Array,
    labels: np.ndarray,
    probes: Sequence[int],
    width: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Compare `probes` with all `texts` by exact Jaccard similarity, and yield spanning edges between matching labels.

    Texts that share a label are already known to be connected. Every text must contain at least one word.
    """
    text_ids, shingle_ids = _exact_shingle_sets(texts, width)
    set_sizes = np.bincount(text_ids)
    doc_freqs = np.bincount(shingle_ids)
    is_shared = doc_freqs[shingle_ids] > 1
    text_ids = text_ids[is_shared]
    shingle_ids = shingle_ids[is_shared]
    bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    can_match = (
        np.diff(bounds) * threshold.denominator >= set_sizes * threshold.numerator
    )
    labels, in_probe = labels.copy(), np.zeros(len(doc_freqs), bool)
    for probe in probes:
        if not can_match[probe] or not (can_match & (labels != labels[probe])).any():
            continue
        probe_shingles = shingle_ids[bounds[probe] : bounds[probe + 1]]
        in_probe[probe_shingles] = True
        overlap = np.bincount(text_ids[in_probe[shingle_ids]], minlength=len(texts))
        in_probe[probe_shingles] = False
        is_similar = (
            overlap * threshold.denominator
            >= (set_sizes + set_sizes[probe] - overlap) * threshold.numerator
        )
        matched_labels = np.unique(labels[is_similar & (labels != labels[probe])])
        yield from ((int(labels[probe]), label) for label in matched_labels.tolist())
        labels[np.isin(labels, matched_labels)] = labels[probe]


def _hash_shingles_by_round(
    shingles: np.ndarray, rounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and sketch values, each with one row per round and one column per shingle."""
    rounds = rounds.astype(np.uint64)[:, None]
    hashes = mix_hash64(shingles + (rounds + np.uint64(1)) * GOLDEN_GAMMA)
    return hashes, (rounds << _VALUE_BITS) | (
        hashes & ((np.uint64(1) << _VALUE_BITS) - np.uint64(1))
    )


def _exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, shingle) pairs, sorted by text. Shingles are dictionary-encoded, not hashed."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    pad_code = len(words.vocabulary)
    text_ids = np.repeat(np.arange(len(texts)), lengths)
    positions = np.arange(len(text_ids))
    ends = words.bounds[1:][text_ids]
    is_start = (positions + width <= ends) | (positions == words.bounds[text_ids])
    text_ids = text_ids[is_start]
    positions = positions[is_start]
    ends = ends[is_start]
    shingle_ids = words.codes[positions].astype(np.int64)
    for offset in range(1, width):
        next_codes = np.where(
            positions + offset < ends,
            words.codes.take(positions + offset, mode="clip"),
            pad_code,
        )
        shingle_ids = (
            pc.dictionary_encode(shingle_ids * (pad_code + 1) + next_codes)
            .indices.to_numpy()
            .astype(np.int64)
        )
    pairs = _sorted_distinct((text_ids << 32) | shingle_ids)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
