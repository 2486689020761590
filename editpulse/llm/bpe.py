"""Byte-level BPE encoding and decoding, with merges driven by an index of pair occurrences.

Each task stores the distinct pre-tokens of its texts as a linked list of symbols, and maps each
adjacent pair that has a merge rank to all of its positions. It then processes the active ranks in
ascending order, merging all positions of a rank at once and indexing the resulting pairs under
their own, higher ranks. Ranks that never occur cost nothing, and no shuffle is needed.
"""

import heapq
import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from editpulse.llm.arrays import (
    expand_indices,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    iter_batch_spans,
    to_utf8_bytes,
)
from editpulse.llm.chunks import (
    LATIN_LETTER,
    dispatch_by_pattern,
    byte_alphabet,
    encode_in_chunks,
    concat_lists,
    find_punctuation_after_letters,
)
from editpulse.llm.columns import map_texts

# Bytes of a partition's text per pair index. A task needs about ten times as much memory.
INDEX_BYTES = 8 << 20

_ID_BATCH_SIZE = 1 << 18
_NO_SYMBOL = -1


class BytePairCodec:
    """A byte-level BPE encoder and decoder, loaded from the tokenizers library's JSON format.

    Output matches that library's when it neither adds nor skips special tokens. Truncation and
    padding are ignored. Files that require other features, such as a normalizer, are rejected.

    Encoding and decoding are column expressions, so row ids, duplicate rows, extra columns and
    empty DataFrames need no special handling. Executors do not need access to the file.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        ]
        self.merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).reshape(-1, 3)
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.ranks = pd.Index(_pair_keys(self.merges[:, 0], self.merges[:, 1]))
        _require_ascending_ranks(self.merges, self.byte_ids)

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {id_: token.encode() for token, id_ in self.special_ids.items()}
        for token, id_ in vocab.items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = token.translate(char_to_byte).encode("latin-1")
        # The last entry is an empty placeholder for all unknown ids.
        self.spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        return map_texts(self.encode_array, "array<int>", text, INDEX_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array yields an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for span in iter_batch_spans(batch.offsets.to_numpy(), _ID_BATCH_SIZE):
                    yield self.decode_array(batch[span])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str, with_ids: bool = True) -> Column:
        """Encode and decode in one pass, to validate or compare runs without moving decoded text.

        Returns a struct of ``n_tokens``, ``ids_sha256`` (of the comma-separated decimal ids),
        ``decoded_sha256`` and, if ``with_ids`` is set, ``ids``.
        """

        def round_trip_slice(texts: pa.Array) -> pa.Array:
            ids = self.encode_array(texts)
            id_digests = []
            decoded_digests = []
            for span in iter_batch_spans(ids.offsets.to_numpy(), _ID_BATCH_SIZE):
                id_batch = pa.concat_arrays([ids[span]])
                id_digests += _sha256_digests(
                    pc.binary_join(id_batch.cast(pa.list_(pa.string())), ",")
                )
                decoded_digests += _sha256_digests(self.decode_array(id_batch))
            n_tokens = ids.value_lengths().cast(pa.int64())
            fields = {
                "n_tokens": n_tokens,
                "ids_sha256": id_digests,
                "decoded_sha256": decoded_digests,
            }
            return pa.record_batch(
                {**fields, "ids": ids} if with_ids else fields
            ).to_struct_array()

        schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
        return map_texts(
            round_trip_slice, schema + ", ids array<int>" * with_ids, text, INDEX_BYTES
        )

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Encode one Arrow batch of texts. ``encode`` calls this inside each task."""
        return encode_in_chunks(texts, self._certain_cuts, self._encode_chunks)

    def decode_array(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode one Arrow batch of id lists. ``decode`` calls this inside each task."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        data, offsets = to_utf8_bytes(
            self.spellings.take(np.where(ids < 0, unknown_id, ids.clip(max=unknown_id)))
        )
        n_ids = id_lists.value_lengths().fill_null(0).to_numpy()
        text_offsets = offsets[lengths_to_offsets(n_ids)]
        texts = [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string())

    def _certain_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark guaranteed pre-token starts: a space before a word, or punctuation after a letter."""
        next_bytes = data[1:]
        starts_word = ((next_bytes > 0x20) & (next_bytes < 0x7F)) | (next_bytes == 0xC3)
        starts_word |= ((next_bytes > 0xC3) & (next_bytes < 0xE1)) | (next_bytes > 0xE3)
        for first_byte in {token.encode()[0] for token in self.special_ids}:
            starts_word &= next_bytes != first_byte
        is_boundary = data == 0x20
        is_boundary[:-1] &= starts_word
        is_boundary[find_punctuation_after_letters(data, list(self.special_ids))] = True
        return is_boundary

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        def to_singleton_lists(words: pa.Array) -> pa.ListArray:
            return to_list_array(words, np.arange(len(words) + 1))

        pre_tokens = dispatch_by_pattern(
            chunks, f"^ ?{LATIN_LETTER}+$", to_singleton_lists, self._pre_tokenize
        )
        return concat_lists(
            _PairIndex(self, pre_tokens.values).merge_all(),
            pre_tokens.offsets.to_numpy(),
        )

    def _pre_tokenize(self, chunks: pa.Array) -> pa.ListArray:
        """Split on special tokens, then with the tokenizers library's regex and Unicode tables."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def iter_pre_tokens(chunk: str) -> Iterator[str]:
            for part in special_pattern.split(chunk):
                if part in self.special_ids:
                    yield part
                else:
                    yield from (
                        part[start:stop] for _, (start, stop) in pre_tokenize(part)
                    )

        return pa.array(
            [[*iter_pre_tokens(chunk)] for chunk in chunks.to_pylist()],
            pa.list_(pa.string()),
        )


class _PairIndex:
    """A linked list of the symbols of many pre-tokens, with pair positions indexed by merge rank."""

    def __init__(self, codec: BytePairCodec, pre_tokens: pa.Array) -> None:
        self.codec = codec
        data, self.offsets = to_utf8_bytes(pre_tokens)
        # Both ends of every pre-token link to one extra sentinel position, which has no symbol.
        sentinel = len(data)
        self.symbols = np.append(codec.byte_ids[data], np.int32(_NO_SYMBOL))
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[self.offsets - 1] = self.before[self.offsets] = sentinel
        is_special = pc.is_in(
            pre_tokens, pa.array(list(codec.special_ids), pa.string())
        )
        for index in pc.indices_nonzero(is_special).to_pylist():
            self.symbols[self.offsets[index] : self.offsets[index + 1]] = _NO_SYMBOL
            self.symbols[self.offsets[index]] = codec.special_ids[
                pre_tokens[index].as_py()
            ]

        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, sentinel, _ID_BATCH_SIZE):
            self._file(
                np.arange(start, min(start + _ID_BATCH_SIZE, sentinel), dtype=np.int32)
            )

    def merge_all(self) -> pa.ListArray:
        """Apply every merge and return the token ids of each pre-token."""
        while self.active_ranks:
            self._merge(heapq.heappop(self.active_ranks))
        remaining = np.flatnonzero(self.symbols != _NO_SYMBOL)
        return to_list_array(
            self.symbols[remaining], np.searchsorted(remaining, self.offsets)
        )

    def _merge(self, rank: int) -> None:
        left_id, right_id, merged_id = self.codec.merges[rank].tolist()
        positions = np.concatenate(self.positions.pop(rank))
        # Lazy deletion: entries invalidated by an earlier merge are only dropped here.
        positions = positions[
            (self.symbols[positions] == left_id)
            & (self.symbols[self.after[positions]] == right_id)
        ]
        if not len(positions):
            return
        if left_id == right_id:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.after[positions]
        following = self.after[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged_id, _NO_SYMBOL
        self.after[positions], self.before[following] = following, positions
        preceding = self.before[positions]
        self._file(
            np.concatenate([preceding[self.symbols[preceding] != merged_id], positions])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop every second pair in a run of identical symbols, since pairs merge left to right."""
        run_ids = np.cumsum(
            np.concatenate([[True], self.after[positions[:-1]] != positions[1:]])
        )
        return positions[expand_indices(np.diff(run_offsets(run_ids)))[1] % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at these positions by merge rank."""
        keys = _pair_keys(self.symbols[positions], self.symbols[self.after[positions]])
        entries = np.sort(_pair_keys(self.codec.ranks.get_indexer(keys), positions))
        entries = entries[np.searchsorted(entries, 0) :]
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_bounds = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[run_bounds[:-1]].tolist(), pairwise(run_bounds.tolist())
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:stop])


def _sha256_digests(texts: pa.Array) -> list[str]:
    data, offsets = to_utf8_bytes(texts)
    return [sha256(data[start:stop]).hexdigest() for start, stop in pairwise(offsets)]


def _pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two 32-bit integers into a 64-bit key, which is negative if either input is."""
    return high.astype(np.int64) << 32 | low.astype(np.int64)


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a normalizer": spec.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added tokens that involve white space": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        ),
        **{option: model.get(option) for option in options},
    }
    if found := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: it has {', '.join(found)}"
        )


def _require_ascending_ranks(merges: np.ndarray, byte_ids: np.ndarray) -> None:
    known_ids = set(byte_ids.tolist())
    for left_id, right_id, merged_id in merges.tolist():
        if (
            left_id not in known_ids
            or right_id not in known_ids
            or merged_id in known_ids
        ):
            raise ValueError(
                "each merge must make a new token from the tokens of lower ranks"
            )
        known_ids.add(merged_id)
