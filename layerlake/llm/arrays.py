"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudo-random permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def iter_batch_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield batch slices of about `target_bytes` to bound task memory. Individual texts are never split.

    Unused Arrow memory is released afterwards because Python workers are reused across tasks.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The `vocabulary` indices for text i are `codes[bounds[i]:bounds[i + 1]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> Iterator[np.ndarray]:
        return (
            self.codes[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts yield no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    word_offsets = np.concatenate(
        [[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))]
    )
    encoded = pc.dictionary_encode(tokens.filter(is_word))
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets[token_lists.offsets.to_numpy()],
    )
