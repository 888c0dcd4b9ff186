"""Word shingle sets, with MinHash signatures, parity bitmaps and exact Jaccard similarity.

Text is ASCII-lowercased and split on ASCII whitespace. Its shingles are the distinct n-grams of
``width`` words. A shorter text forms a single shingle, and a text with no words has an empty set.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmix.llm.batches import (
    DictionaryEncodedWords,
    to_list_array,
    hash_strings,
    lengths_to_offsets,
)
from wattmix.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_PARITY_BITS_PER_SHINGLE = 2


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for each text in a batch, as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, words: DictionaryEncodedWords, word_hashes: np.ndarray, width: int
    ) -> Self:
        """Build shingle sets from dictionary-encoded words and their vocabulary hashes."""
        # Zero-pad each text so that shingles do not cross text boundaries.
        starts = words.offsets + np.arange(len(words.offsets)) * (width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[np.arange(len(words.codes)) + words.owners * (width - 1)] = word_hashes[
            words.codes
        ]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= _GOLDEN
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]

        shingle_counts = np.maximum(words.counts - (width - 1), words.counts > 0)
        offsets = lengths_to_offsets(shingle_counts)
        valid_indices = np.arange(offsets[-1]) + np.repeat(
            (starts - offsets)[:-1], shingle_counts
        )
        hashes = _mix_hash_bits(rolling_hashes[valid_indices])
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets])

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> Self:
        """Build shingle sets from raw texts."""
        words = DictionaryEncodedWords.of(
            pc.ascii_split_whitespace(pc.ascii_lower(texts))
        )
        return cls.of(words, hash_strings(words.vocabulary), width)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def minhashes(self, num_perm: int) -> np.ndarray:
        """Return ``num_perm`` 32-bit MinHash values per set. Empty sets get the maximum uint32.

        Hash functions come from the strongly universal family ``(a * x + b) mod 2**64 >> 32``.
        """
        coeffs = _mix_hash_bits(
            np.arange(1, 2 * num_perm + 1, dtype=np.uint64) * _GOLDEN
        ).reshape(-1, 2)
        keys = self.hashes >> 32
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        permuted = np.empty_like(keys)
        min_hashes = np.full(
            (num_perm, len(non_empty)), np.iinfo(np.uint64).max, np.uint64
        )
        for row, (a, b) in zip(min_hashes, coeffs):
            np.multiply(keys, a, out=permuted)
            permuted += b
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return (min_hashes.T >> 32).astype(np.uint32, order="C")

    def bands(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Split each MinHash signature into LSH bands and hash each band with its band number."""
        signatures = self.minhashes(num_bands * rows_per_band).reshape(
            -1, num_bands, rows_per_band
        )
        keys = _mix_hash_bits(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(rows_per_band):
            keys = _mix_hash_bits(keys + signatures[:, :, row])
        return keys.view(np.int64)

    def parity_bitmaps(self) -> pa.Array:
        """Return a bitmap per set, 2**k 64-bit words long, in which each shingle flips one bit.

        Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower
        bound on the size of the sets' symmetric difference. XORing a bitmap's halves gives the
        half-size bitmap of the same set.
        """
        min_bits = np.maximum(self.sizes * _PARITY_BITS_PER_SHINGLE, 64)
        num_bits = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
        starts = lengths_to_offsets(num_bits)
        bit_indices = self.hashes.view(np.int64) & np.repeat(num_bits - 1, self.sizes)
        flips = np.bincount(
            np.repeat(starts[:-1], self.sizes) + bit_indices, minlength=starts[-1]
        )
        return to_list_array(np.packbits(flips % 2 == 1).view(np.int64), starts // 64)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's shingles as unhashed word tuples."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def exact_jaccard(left_texts: pa.Array, right_texts: pa.Array, width: int) -> pa.Array:
    """Compute each pair's Jaccard similarity on unhashed shingles. Texts must contain words."""
    similarities = np.empty(len(left_texts))
    for row, pair in enumerate(zip(left_texts, right_texts)):
        left, right = (
            shingle_set(text.as_buffer().to_pybytes(), width) for text in pair
        )
        overlap = len(left & right)
        similarities[row] = overlap / (len(left) + len(right) - overlap)
    return pa.array(similarities)
