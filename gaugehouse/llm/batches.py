"""NumPy and Arrow helpers that bound per-task memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT_BYTES_PER_BATCH = 4 << 20


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a function to a text column in batches of a few megabytes. The column must not contain nulls."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [func(texts[batch]) for batch in text_slices(texts, _TEXT_BYTES_PER_BATCH)]
        )

    return apply_in_batches(text)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks. The Arrow and libc allocators would otherwise each retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit_bytes: int) -> Iterator[slice]:
    """Apply `bounded_slices` to the byte lengths of `texts`, which must not contain nulls."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices
