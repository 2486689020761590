"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorised over independent blocks.

The top 4 bits of each 64-bit word select how many equal-width values are packed into the other 60.
Ids are stored as ``id + 1``. The value 0 is an escape code: the id is the next entry in a separate
escape array, so a rare large id does not increase the bit width of its neighbours. Words never span
blocks, and each block's word and escape offsets are stored, so any range of ids can be decoded
independently.
"""

from typing import NamedTuple

import numpy as np

from editpulse.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024

# Values per word and bits per value, indexed by Simple-8b selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


class PackedIds(NamedTuple):
    """Encoded token ids. Both offset arrays have one entry per block plus a final end offset."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids in the range 0 to ``2 ** 32 - 1``. The last block is padded with id 0."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**32:
        raise ValueError("ids must fit in 32 bits without a sign")
    # Escape an id when that takes less space than the slots lost to a wider selector.
    escape_type, limit = (
        (np.uint16, 2**15) if ids.max(initial=0) < 2**16 else (np.uint32, 2**20)
    )
    values = np.zeros(len(ids) + -len(ids) % BLOCK_IDS, np.uint32)
    values[: len(ids)] = ids
    escape_idx = np.flatnonzero(values >= limit - 1)
    escapes = values[escape_idx].astype(escape_type)
    values += 1
    values[escape_idx] = 0

    densest_selectors = _find_densest_selectors(values.reshape(-1, BLOCK_IDS)).ravel()
    starts = _find_word_starts(densest_selectors)
    selectors = densest_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        selected_words = words[word_idx]
        offsets = starts[word_idx]
        for slot in range(COUNTS[selector]):
            selected_words |= values[offsets + slot].astype(np.uint64) << int(
                slot * WIDTHS[selector]
            )
        words[word_idx] = selected_words
    block_offsets = np.arange(0, len(values) + 1, BLOCK_IDS)
    return PackedIds(
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escape_idx, block_offsets),
        words,
        escapes,
    )


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> 60).view(np.int64)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        selected_words = words[word_idx]
        offsets = starts[word_idx]
        for slot in range(COUNTS[selector]):
            values[offsets + slot] = (selected_words >> slot * width) & (2**width - 1)
    escape_idx = np.flatnonzero(values == 0)
    values -= 1
    values[escape_idx] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[end_block]
    ]
    return values[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _find_densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    selectors = np.full(blocks.shape, len(COUNTS) - 1, np.uint8)
    window_max = blocks
    for selector in reversed(range(len(COUNTS) - 1)):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:, :-n_extra], window_max[:, n_extra:])
        fits = window_max < 2 ** int(WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[positions % BLOCK_IDS != 0]
    return np.flatnonzero(is_start)
