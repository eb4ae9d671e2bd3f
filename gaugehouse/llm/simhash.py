"""SimHash (Charikar, 2002): 64-bit fingerprints that match in most bits for similar texts."""

from collections.abc import Callable
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.llm.batches import map_texts

BITS = 64
_SEED = 42
_HASHES_PER_BATCH = 16_384


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined word shingle. A text with too few words forms a single shingle."""
    words = text.split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(words_per_shingle, len(words)))
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def bitwise_majority_vote(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Return a signed 64-bit integer with the bits that are set in over half of the hashes, by integer weight."""
    bit_votes = np.zeros(BITS)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        batch_slice = slice(start, start + _HASHES_PER_BATCH)
        bits = np.unpackbits(
            hashes[batch_slice].view(np.uint8), bitorder="little"
        ).reshape(-1, BITS)
        bit_votes += weights[batch_slice] @ bits.astype(np.float64)
    return int(
        np.packbits(2 * bit_votes > weights.sum(), bitorder="little").view("<i8")[0]
    )


def fingerprint_column(text: Column, fingerprint_fn: Callable[[str], int]) -> Column:
    """Apply `fingerprint_fn` to each text in Arrow batches. Texts must not be null."""
    return map_texts(
        text,
        lambda texts: pa.array(map(fingerprint_fn, texts.to_pylist()), pa.int64()),
        "bigint",
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")
