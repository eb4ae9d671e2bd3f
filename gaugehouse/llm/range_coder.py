"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id is a weighted sum of four predictions:

* order 2: the id that followed the previous occurrence of the last two ids,
* order 1: the id that followed the previous occurrence of the last id,
* order 0: the frequencies of the ids so far, recounted at fixed positions in the block,
* a uniform distribution over the ids that have not been counted.

After each id, the weights shift towards the components that predicted it. The model and coder are reset for
every block, so blocks can be decoded independently and NumPy can vectorise each step across many blocks.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from gaugehouse.llm.batches import sizes_to_offsets

BLOCK_TOKENS = 4096
_RECOUNT_POSITIONS = (0, 32, 128, 384, 1024, 2048, 3072)
_COUNT_BITS = 12
MAX_VOCABULARY = 2 ** (31 - _COUNT_BITS) - BLOCK_TOKENS

# The hash table sizes (in bits) for orders 1 and 2, and the number of ids used to rebuild them after a recount.
_CONTEXT_BITS = (9, 11)
_CONTEXT_HISTORY_SIZE = 256
# The fractional parts of the golden ratio and of sqrt(2), which hash evenly spaced slots uniformly.
_HASH_FACTORS = np.uint32(0x9E3779B1), np.uint32(0x6A09E667)
_LEARNING_RATE = np.float32(1 / 32)
_MIN_WEIGHT = np.float32(1 / 1024)
# Weight update: new weight = _KEPT * old weight + _LEARNED * share of the last id's probability + _GRANTED.
_KEPT = 1 - _LEARNING_RATE
_LEARNED = _LEARNING_RATE * (1 - 4 * _MIN_WEIGHT)
_GRANTED = _LEARNING_RATE * _MIN_WEIGHT

_PROBABILITY_BITS = 24
_WORD_BITS = 32
_MIN_RANGE = 1 << 30
_FULL_RANGE = _MIN_RANGE << _WORD_BITS


class _CumulativeFrequencyTable:
    """Maps ids to positions in each block's cumulative distribution, given one row of history per block.

    The distribution has a slot for each id in the history, in sorted order, followed by one for each id in the
    vocabulary. An id's table *entry* packs its first slot and its count into one integer.
    """

    def __init__(self, history: np.ndarray, vocabulary_size: int) -> None:
        (blocks, self._counted), self._vocabulary_size = history.shape, vocabulary_size
        self._sorted = _sort_rows(history)
        is_first = np.ones(history.shape, bool)
        np.not_equal(self._sorted[:, 1:], self._sorted[:, :-1], out=is_first[:, 1:])
        run_starts = np.flatnonzero(is_first).astype(np.int32)
        row_offsets = np.arange(blocks + 1, dtype=np.int32) * self._counted
        self._seen = self._sorted.take(run_starts).astype(np.intp)
        self._counts = np.diff(run_starts, append=row_offsets[-1])
        self._borders = np.searchsorted(run_starts, row_offsets)
        self._places = (
            run_starts - np.repeat(row_offsets[:-1], np.diff(self._borders))
        ) << _COUNT_BITS | self._counts

    def places_of(self, ids: np.ndarray) -> np.ndarray:
        """Look up the packed entry for each id in its row's table."""
        entry_by_id = (
            np.arange(
                self._counted, self._counted + self._vocabulary_size, dtype=np.int32
            )
            << _COUNT_BITS
        )
        entries = np.empty(ids.shape, np.int32)
        default_entries = entry_by_id.take(self._seen)
        for row_ids, row_entries, (start, stop) in zip(
            ids, entries, pairwise(self._borders.tolist())
        ):
            seen_ids = self._seen[start:stop]
            entry_by_id[seen_ids] = self._places[start:stop]
            entry_by_id.take(row_ids, out=row_entries, mode="clip")
            entry_by_id[seen_ids] = default_entries[start:stop]
        return entries

    def counted_places(self) -> np.ndarray:
        """Return the packed entry for the id in each history slot, in row-major order."""
        return (
            np.repeat(self._places, self._counts)
            if self._counted
            else np.zeros(1, np.int32)
        )

    def name_ids(self, slots: np.ndarray) -> None:
        """Convert slots to token ids in place, using each row's table."""
        id_by_slot = np.arange(-self._counted, self._vocabulary_size).astype(
            slots.dtype
        )
        for row_slots, history in zip(slots, self._sorted):
            id_by_slot[: self._counted] = history
            row_slots[:] = id_by_slot.take(row_slots, mode="clip")


class _MixtureModel:
    """The mixture models for a batch of blocks that are all at the same position.

    Each id is represented by its first slot. The probability intervals of the ids predicted by orders 1 and 2
    are widened by the weights of those orders.
    """

    def __init__(self, blocks: int, vocabulary_size: int) -> None:
        if vocabulary_size > MAX_VOCABULARY:
            raise ValueError(
                f"The coder takes vocabularies of at most {MAX_VOCABULARY} ids."
            )
        self.vocabulary_size = vocabulary_size
        self.last_id = np.full(blocks, vocabulary_size - 1, np.int32)
        bits = np.repeat(_CONTEXT_BITS, blocks).astype(np.uint32)
        table_offsets = sizes_to_offsets(1 << bits).astype(np.uint32)
        self.followers = np.zeros(
            table_offsets[-1], np.min_scalar_type(vocabulary_size + BLOCK_TOKENS)
        )
        self.first_cells = table_offsets[:-1].reshape(2, blocks)
        self.unused_bits = (32 - bits).reshape(2, blocks)
        self.contexts = np.zeros((2, blocks), np.uint32)
        self.weights = np.full((4, blocks), 0.25, np.float32)
        self.shares = np.empty((4, blocks), np.int32)

    def recount(self, history: np.ndarray) -> _CumulativeFrequencyTable:
        """Rebuild order 0 from `history`. This reassigns all slots, so orders 1 and 2 are rebuilt from recent ids."""
        blocks, history_length = history.shape
        self.counted = np.full(blocks, history_length, np.int32)
        available_range = 0.999 * (2**_PROBABILITY_BITS - self.vocabulary_size)
        slot_counts = np.array([self.vocabulary_size, max(history_length, 1), 1, 1])
        self.full_widths = (
            np.repeat(available_range / slot_counts, blocks)
            .astype(np.float32)
            .reshape(self.weights.shape)
        )

        table = _CumulativeFrequencyTable(history, self.vocabulary_size)
        recent_slots = (
            table.places_of(history[:, -_CONTEXT_HISTORY_SIZE:]).view(np.uint32)
            >> _COUNT_BITS
        )
        hashes = recent_slots * _HASH_FACTORS[0]
        self.followers.fill(0)
        for order, contexts in enumerate(
            (hashes[:, 1:], hashes[:, :-1] + recent_slots[:, 1:] * _HASH_FACTORS[1])
        ):
            buckets = self.first_cells[order, :, None] + (
                contexts[:, :-1] >> (32 - _CONTEXT_BITS[order])
            )
            self.followers.put(buckets, recent_slots[:, 2:])
            self.contexts[order] = contexts[:, -1] if history_length else 0
        return table

    def predict(self) -> None:
        """Compute the next id's distribution: each component's interval width and the two predicted slots."""
        self.widths = (self.weights * self.full_widths).astype(np.int32)
        self.widths[0] += 1
        self.cells = (self.first_cells + (self.contexts >> self.unused_bits)).astype(
            np.intp
        )
        self.guesses = self.followers.take(self.cells, mode="clip").astype(np.int32)

    def learn(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update each block's model with the entry of its next id, and return that id's interval start and size."""
        slots = entries >> _COUNT_BITS
        shares = self.shares
        prediction_offsets = self.widths[2:] * (self.guesses < slots)
        start = (
            self._unguessed_start(slots) + prediction_offsets[0] + prediction_offsets[1]
        )
        shares[0] = slots >= self.counted
        np.bitwise_and(entries, 2**_COUNT_BITS - 1, out=shares[1])
        shares[2:] = self.guesses == slots
        shares *= self.widths
        size = shares[0] + shares[1] + shares[2] + shares[3]

        self.weights *= _KEPT
        self.weights += shares.astype(np.float32) * (_LEARNED / size.astype(np.float32))
        self.weights += _GRANTED
        self.followers[self.cells[0]] = self.followers[self.cells[1]] = slots.astype(
            self.followers.dtype
        )
        np.add(
            self.contexts[0],
            slots.view(np.uint32) * _HASH_FACTORS[1],
            out=self.contexts[1],
        )
        np.multiply(slots.view(np.uint32), _HASH_FACTORS[0], out=self.contexts[0])
        return start, size

    def slots_at(self, targets: np.ndarray) -> np.ndarray:
        """For each block, return a slot of the id whose interval contains the target cumulative frequency."""
        unseen_width, seen_width, *prediction_widths = self.widths
        order1_start, order2_start = map(self._unguessed_start, self.guesses)
        # Removing a prediction's interval maps the targets inside it to the start of the predicted id.
        order2_start += prediction_widths[0] * (order1_start <= order2_start)
        for start, width in (
            (order2_start, prediction_widths[1]),
            (order1_start, prediction_widths[0]),
        ):
            targets = np.maximum(targets - width, np.minimum(targets, start))
        seen_mass = np.minimum(targets, seen_width * self.counted)
        # A target falls beyond the last slot only past the end of an encoded block, or in a corrupt one.
        return _fast_integer_divide(seen_mass, seen_width) + np.minimum(
            _fast_integer_divide(targets - seen_mass, unseen_width), self.last_id
        )

    def _unguessed_start(self, slots: np.ndarray) -> np.ndarray:
        seen_slots = np.minimum(slots, self.counted)
        return seen_slots * self.widths[1] + (slots - seen_slots) * self.widths[0]


def encode_blocks(blocks: Sequence[np.ndarray], vocabulary_size: int) -> list[bytes]:
    """Encode each block of 1 to `BLOCK_TOKENS` ids independently of the other blocks."""
    lengths = np.array([len(block) for block in blocks])
    model = _MixtureModel(len(blocks), vocabulary_size)
    ids = np.zeros((len(blocks), lengths.max()), model.followers.dtype)
    for row, block in zip(ids, blocks):
        row[: len(block)] = block

    # Each column holds one encoded block as a base-2^32 number. Digits may overflow; carries are propagated at the end.
    digits = np.zeros(
        (3 + lengths.max() * _PROBABILITY_BITS // (_WORD_BITS - 1), len(blocks)),
        np.int64,
    )
    flat_digits = digits.ravel()
    write_pos = np.arange(len(blocks), 2 * len(blocks))
    low = np.zeros(len(blocks), np.int64)
    span = np.full(len(blocks), _FULL_RANGE)
    final_pos = write_pos.copy()
    final_low = low.copy()
    distinct_lengths = set(lengths.tolist())
    for start, stop in _iter_recount_intervals(lengths.max()):
        entries = model.recount(ids[:, :start]).places_of(ids[:, start:stop])
        for encoded_count, column in enumerate(_iter_columns(entries), start=start + 1):
            model.predict()
            interval_start, interval_size = model.learn(column)
            span >>= _PROBABILITY_BITS
            low += span * interval_start
            span *= interval_size
            if encoded_count in distinct_lengths:
                finished = lengths == encoded_count
                final_pos[finished], final_low[finished] = (
                    write_pos[finished],
                    low[finished],
                )
            (to_rescale,) = (span < _MIN_RANGE).nonzero()
            flush_pos = write_pos[to_rescale]
            flat_digits[flush_pos], write_pos[to_rescale], low[to_rescale] = (
                low[to_rescale],
                flush_pos + len(blocks),
                0,
            )
            span[to_rescale] <<= _WORD_BITS
    flat_digits[final_pos] = final_low
    return _propagate_carries(digits, final_pos // len(blocks) + 1)


def decode_blocks(
    codes: Sequence[bytes], lengths: Sequence[int], vocabulary_size: int
) -> list[np.ndarray]:
    """Decode the ids of each block. Corrupt input silently produces wrong ids, which only a checksum can detect."""
    model = _MixtureModel(len(codes), vocabulary_size)
    words = [
        np.frombuffer(code + bytes(8), ">u4", len(code) // 4 + 2) for code in codes
    ]
    read_pos = (
        sizes_to_offsets(np.array([len(block_words) for block_words in words]))[:-1] + 2
    )
    words = np.concatenate(words, dtype=np.uint32)
    value = words[read_pos - 2].astype(np.int64) << _WORD_BITS | words[read_pos - 1]
    span = np.full(len(codes), _FULL_RANGE)
    ids = np.empty((len(codes), max(lengths)), model.followers.dtype)
    for start, stop in _iter_recount_intervals(max(lengths)):
        table = model.recount(ids[:, :start])
        history_entries = table.counted_places()
        row_offsets = np.arange(len(codes), dtype=np.int32) * start
        columns = np.empty((stop - start, len(codes)), ids.dtype)
        for column in columns:
            model.predict()
            span >>= _PROBABILITY_BITS
            targets = value.view(np.uint64) // span.view(np.uint64)
            slots = model.slots_at(
                targets.astype(np.int32) & (2**_PROBABILITY_BITS - 1)
            )
            is_seen = (slots < model.counted).astype(np.int32)
            entries = slots << _COUNT_BITS
            entries += (
                history_entries.take((row_offsets + slots) * is_seen, mode="clip")
                - entries
            ) * is_seen
            column[:] = entries >> _COUNT_BITS
            interval_start, interval_size = model.learn(entries)
            value -= span * interval_start
            span *= interval_size
            (to_rescale,) = (span < _MIN_RANGE).nonzero()
            refill_pos = read_pos[to_rescale]
            value[to_rescale], read_pos[to_rescale] = (
                value[to_rescale] << _WORD_BITS | words.take(refill_pos, mode="clip"),
                refill_pos + 1,
            )
            span[to_rescale] <<= _WORD_BITS
        ids[:, start:stop] = columns.T
        table.name_ids(ids[:, start:stop])
    return [row[:length] for row, length in zip(ids, lengths)]


def _iter_recount_intervals(length: int) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) positions between consecutive recounts."""
    return pairwise(
        [*(position for position in _RECOUNT_POSITIONS if position < length), length]
    )


def _sort_rows(matrix: np.ndarray) -> np.ndarray:
    """Sort each row in ascending order. Uses int32 because most CPUs lack SIMD sorting for narrower types."""
    result = np.empty_like(matrix)
    for start in range(0, len(matrix), 32):
        result[start : start + 32] = np.sort(
            matrix[start : start + 32].astype(np.int32), axis=1
        )
    return result


def _iter_columns(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the columns as contiguous arrays, copied in small chunks so that they stay in the CPU cache."""
    for start in range(0, matrix.shape[1], 32):
        yield from matrix[:, start : start + 32].copy().T.copy()


def _fast_integer_divide(dividends: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Compute integer division using floats, which is faster and is exact below 2^24."""
    return (dividends.astype(np.float32) / divisors.astype(np.float32)).astype(np.int32)


def _propagate_carries(digits: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Carry each overflow into the preceding digit, and return the first `lengths[i]` digits of column i as bytes."""
    words = np.empty((lengths.max(), len(lengths)), ">u4")
    carry = 0
    for position in reversed(range(len(words))):
        words[position] = total = digits[position] * (position < lengths) + carry
        carry = total >> _WORD_BITS
    return [
        column[:length].tobytes()
        for column, length in zip(_iter_columns(words), lengths)
    ]
