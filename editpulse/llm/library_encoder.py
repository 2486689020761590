"""Token encoding with the tokenizers library, deduplicating words first where that is safe."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from editpulse.llm.arrays import (
    is_space,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from editpulse.llm.chunks import (
    LATIN_LETTER,
    dispatch_by_pattern,
    byte_alphabet,
    encode_distinct,
    encode_in_chunks,
    find_punctuation_after_letters,
)

# Preprocessing steps, in tokenizer JSON format, that lowercase words and drop whitespace.
_WORD_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


class LibraryEncoder:
    """Encodes full texts without adding special tokens, truncating or padding.

    Supports any tokenizer. If the tokenizer drops whitespace, words are independent, so each
    distinct word is encoded once. Plain Latin words then go directly to the model, because
    normalization and pre-tokenization would only lowercase them and apply the byte-level mapping.
    """

    def __init__(self, definition: str) -> None:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        self._special_tokens = [token["content"] for token in spec["added_tokens"]]
        self._by_word = _encodes_words_independently(spec)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._through_all_steps(texts)
        return encode_in_chunks(texts, self._word_edges, self._encode_chunks)

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        is_boundary = is_space(data)
        is_boundary[find_punctuation_after_letters(data, self._special_tokens)] = True
        return is_boundary

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        return dispatch_by_pattern(
            pc.ascii_ltrim_whitespace(chunks),
            f"^{LATIN_LETTER}+$",
            lambda words: encode_distinct(pc.utf8_lower(words), self._through_model),
            self._through_all_steps,
        )

    def _through_model(self, words: pa.Array) -> pa.ListArray:
        byte_to_char = [*byte_alphabet()]
        byte_to_char[ord(" ")] = " "
        mapped_text = (
            " ".join(words.to_pylist())
            .encode()
            .decode("latin-1")
            .translate(byte_to_char)
        )
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, mapped_text.split()):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _through_all_steps(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for batch in iter_text_slices(texts):
            encoded = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(chain.from_iterable(enc.ids for enc in encoded), np.int32)
            parts.append(
                to_list_array(ids, lengths_to_offsets([len(enc) for enc in encoded]))
            )
        return pa.concat_arrays(parts)


def _encodes_words_independently(spec: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        """Check that no plain word contains the token and chunking cannot change its matches."""
        content = token["content"]
        is_simple = (
            content.isascii() and content.split() == [content] and not content.isalpha()
        )
        return is_simple and not token["single_word"]

    has_word_steps = all(spec.get(name) == step for name, step in _WORD_STEPS.items())
    is_deterministic = not spec["model"].get("dropout")
    return (
        has_word_steps
        and is_deterministic
        and all(map(is_split_safe, spec["added_tokens"]))
    )
