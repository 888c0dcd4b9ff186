"""Arrow and NumPy helpers for processing batches of text inside Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from wattmix.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Keep each slice's working set close to the CPU cache size, regardless of Spark's batch size.
SLICE_BYTES = 2**21
_BYTES_PER_ROW = 2**10


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each. A per-row overhead bounds the row count."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    )
    boundaries = [0, *split_points.tolist(), len(texts)]
    yield from map(slice, boundaries, boundaries[1:])
    # Python workers are reused across tasks, and Arrow would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``kernel`` slice by slice in a scalar Arrow UDF. Nulls are passed as empty strings."""

    @arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return apply_kernel(coalesce(text, lit("")))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """The flattened words of a batch of texts, stored as ``codes`` that index ``vocabulary``.

    This lets word-level features be computed once per distinct word instead of per occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.Array) -> Self:
        """Encode one list of tokens per text, dropping empty tokens."""
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
