"""Deduplicate the words in a batch so that each is tokenized only once.

Texts are split only at guaranteed pre-token boundaries, so a text's token ids are the
concatenation of its chunks' ids.
"""

import os
import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from editpulse.llm.arrays import is_letter, to_list_array, to_utf8_bytes

# Maps each string to its list of token ids.
Encoder = Callable[[pa.Array], pa.ListArray]

# Letters whose classification, composition and lowercasing are the same in every Unicode version.
LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def byte_alphabet() -> list[str]:
    """Return each byte's character in byte-level vocabularies: itself if visible, else a substitute."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


def find_punctuation_after_letters(
    data: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    """Return the positions of ASCII punctuation that follows a Latin letter and is in no special token."""
    is_punctuation = np.zeros(256, bool)
    is_punctuation[
        [ord(char) for char in set(string.punctuation).difference(*special_tokens)]
    ] = True
    positions = 2 + np.flatnonzero(
        (data[2:] > 0x20) & (data[2:] < 0x7F) & ~is_letter(data[2:])
    )
    follows_accented = (
        (data[positions - 2] == 0xC3)
        & (data[positions - 1] != 0x97)
        & (data[positions - 1] != 0xB7)
    )
    return positions[
        is_punctuation[data[positions]]
        & (is_letter(data[positions - 1]) | follows_accented)
    ]


def encode_in_chunks(
    texts: pa.Array,
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    encode: Encoder,
) -> pa.ListArray:
    """Encode texts in chunks, splitting before each byte that ``find_boundaries`` marks."""
    data, offsets = to_utf8_bytes(texts)
    is_boundary = np.append(find_boundaries(data), True)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    ids = concat_lists(
        encode_distinct(chunks, encode), np.searchsorted(chunk_offsets, offsets)
    )
    # Arrow's memory pool would retain these large buffers, which NumPy cannot reuse for the next batch.
    pa.default_memory_pool().release_unused()
    return ids


def encode_distinct(strings: pa.Array, encode: Encoder) -> pa.ListArray:
    """Encode each distinct string once and map the results back to the input positions."""
    dictionary_array = strings.dictionary_encode()
    return encode(dictionary_array.dictionary).take(dictionary_array.indices)


def dispatch_by_pattern(
    strings: pa.Array, pattern: str, on_match: Encoder, fallback: Encoder
) -> pa.ListArray:
    """Apply ``on_match`` to strings matching the pattern and ``fallback`` to the rest, preserving order."""
    matches = pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
    results = [on_match(strings.filter(matches)), fallback(strings.filter(~matches))]
    indices = (
        np.where(matches, np.cumsum(matches), len(results[0]) + np.cumsum(~matches)) - 1
    )
    return pa.concat_arrays(results).take(indices)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
