"""Array helpers for the work inside tasks: slices of texts, ragged lists and word hashes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A slice of this size keeps the arrays derived from it near the processor.
SLICE_BYTES = 1 << 19

# A slice has at most 2 ** ROW_BITS rows, so a row's number fits beside a hash in one sort key.
ROW_BITS = 12

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)


class RaggedArray(NamedTuple):
    """Lists laid end to end. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The number of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of lists of these lengths, its list and its place in that list."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - lengths_to_offsets(lengths)[owner]


def run_offsets(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.ones(len(ordered) + 1, dtype=bool)
    changes[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(changes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Ragged values as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_batch_spans(
    offsets: np.ndarray, size: int, max_rows: int = 1 << ROW_BITS
) -> Iterator[slice]:
    """Consecutive runs of lists that hold at most ``size`` values, or one longer list alone."""
    start, n_rows = 0, len(offsets) - 1
    while start < n_rows:
        fitting = (
            int(np.searchsorted(offsets, int(offsets[start]) + size, side="right")) - 1
        )
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of strings or binaries that are not null, without a copy."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return RaggedArray(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def wrap_with_markers(
    texts: pa.Array, before: bytes = b"", after: bytes = b" "
) -> RaggedArray:
    """The bytes of each text between two markers."""
    return to_utf8_bytes(
        pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
    )


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, of about ``size`` bytes each."""
    return (
        texts[span] for span in iter_batch_spans(to_utf8_bytes(texts).offsets, size)
    )


def sliding_window_ints(data: np.ndarray, width: int) -> np.ndarray:
    """The little-endian integer of ``width`` bytes that starts at each byte."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_tokens(text: RaggedArray, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """A 64-bit hash of each of the ascending byte ranges, listed by the text they lie in."""
    eights = sliding_window_ints(text.values, 8)
    lengths = ends - starts
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long = np.flatnonzero(lengths > 8)
    n_further = (lengths[long] - 1) // 8
    owner, step = expand_indices(n_further)
    token, skipped = long[owner], 8 * (step + 1)
    further = (
        eights[starts[token] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[token] - skipped, 8)]
    )
    further = mix64(further + skipped.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long] += np.add.reduceat(further, lengths_to_offsets(n_further)[:-1])
    return RaggedArray(mix64(hashes), np.searchsorted(starts, text.offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or a control character from tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII letters."""
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def is_word_part(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII letters or digits, or belong to a character beyond ASCII."""
    return is_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)


def hash_words(text: RaggedArray) -> RaggedArray:
    """Hashes of the runs between white space, in texts that each end in white space."""
    edges = np.flatnonzero(np.diff(is_space(text.values), prepend=True))
    return hash_tokens(text, edges[0::2], edges[1::2])
