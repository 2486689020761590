"""Benchmark decontamination using word-level approximate matching.

An item that allows ``k`` word insertions, deletions or substitutions is split into ``k + 1``
pieces. By the pigeonhole principle, any passage within that edit distance contains at least one
piece unchanged. Tasks look up exact pieces by hash, then compute the edit distance around each hit
with the bit-parallel algorithm of Myers (1999). No match within the edit budget is missed.

Words are runs of letters and digits, so matching ignores punctuation and line breaks. Matching is
also case-insensitive. In Chinese and Japanese, each character is treated as a word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from editpulse.lineage import materialize_as_table
from editpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    expand_indices,
    wrap_with_markers,
    hash_tokens,
    is_word_part,
    to_list_array,
)
from editpulse.llm.columns import (
    map_texts,
    unique_column_name,
    text_digest,
    sanitize_text,
)

# Approximate limit on the benchmark text sent to tasks in a single index.
INDEX_BYTES = 32 << 20

# Longer pieces are indexed by a prefix of this many words, which does not reduce recall.
_MAX_KEY_WORDS = 8
_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds: the maximum word error rate and the minimum item length in words."""

    error_rate: float = 0.2
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError("error_rate must be in [0, 1) and min_words positive")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Add ``matches``, the ``benchmark`` items found in each row, and a ``contaminated`` flag.

    The benchmark must have ``item_id`` and ``text`` columns. Each match contains ``edits`` (the
    edit distance of the best passage), ``item_id``, ``item_words`` and ``end_word`` (the 1-based
    position of the passage's last word in the text). Matches are sorted by edit distance, with
    ties broken by the smaller id and then the earlier passage.

    Null or empty texts never match, nor do items that are null or shorter than ``min_words``.
    Items are deduplicated. Matching depends only on the text, so null ids and duplicate rows are
    preserved. Existing ``matches`` and ``contaminated`` columns are overwritten and all others are
    kept. Either DataFrame may be empty.
    """
    matched = _with_matches(docs, "matches", benchmark, tolerance)
    return matched.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving all columns unchanged."""
    matches_col = unique_column_name(docs, "matches")
    return (
        _with_matches(docs, matches_col, benchmark, tolerance)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame, output_col: str, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Add a matches column. Large benchmarks are searched in shards and the hits joined back."""
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    n_shards = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // INDEX_BYTES + 1
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<edits: int, item_id: {id_type}, item_words: int, end_word: int>>"
    )

    def search_shard(shard_id: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        return map_texts(
            PieceIndex(shard_items.toArrow(), tolerance).search, return_type, "text"
        )

    if n_shards == 1:
        return docs.withColumn(output_col, sort_array(search_shard(0)))
    digest_col = unique_column_name(docs, "digest")
    hits_col = unique_column_name(docs, "found")
    keyed_docs = docs.withColumn(digest_col, text_digest())
    shard_hits = (
        keyed_docs.select(digest_col, explode(search_shard(i)).alias(hits_col))
        for i in range(n_shards)
    )
    hits = reduce(DataFrame.union, map(materialize_as_table, shard_hits))
    hits_by_digest = hits.groupBy(digest_col).agg(
        sort_array(collect_set(hits_col)).alias(hits_col)
    )
    matched = keyed_docs.join(materialize_as_table(hits_by_digest), digest_col, "left")
    return matched.withColumn(output_col, coalesce(hits_col, array())).drop(
        digest_col, hits_col
    )


def find_best_passage(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage of ``text`` closest to ``pattern``.

    Bit ``i`` of ``vert_pos`` or ``vert_neg`` marks a vertical delta of +1 or -1 from row ``i`` to
    row ``i + 1`` in the current column of the edit distance matrix. Python's arbitrary-precision
    integers allow patterns of any length.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class PieceIndex:
    """Lookup index of benchmark item pieces, sorted by hash."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.words = _extract_word_hashes(items["text"].combine_chunks())
        self.lengths = np.diff(self.words.offsets)
        self.budgets = np.floor(
            np.round(self.lengths * tolerance.error_rate, 9)
        ).astype(np.int64)

        n_pieces = (self.budgets + 1) * (self.lengths >= tolerance.min_words)
        item, piece_idx = expand_indices(n_pieces)
        start, stop = (
            (piece_idx + offset) * self.lengths[item] // n_pieces[item]
            for offset in (0, 1)
        )
        words_per_key = np.minimum(stop - start, _MAX_KEY_WORDS)
        self.key_lengths = set(words_per_key.tolist())
        keys = np.zeros(len(item), np.uint64)
        for n_words, ngrams in self._grams(self.words.values):
            length_mask = words_per_key == n_words
            keys[length_mask] = ngrams[
                self.words.offsets[item[length_mask]] + start[length_mask]
            ]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.piece_items = item[order]
        self.piece_starts = start[order]
        self.maybe_key = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe_key[_filter_slots(keys)] = True

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of benchmark matches for each text."""
        words = _extract_word_hashes(texts)
        best_matches = {}
        for row, item, start, stop in self._windows(words):
            pattern = self.words.values[
                self.words.offsets[item] : self.words.offsets[item + 1]
            ]
            edits, end = find_best_passage(
                pattern.tolist(), words.values[start:stop].tolist()
            )
            if edits <= self.budgets[item]:
                match = edits, start + end - words.offsets[row]
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )
        match_rows = np.array(
            sorted(key + match for key, match in best_matches.items()), np.int32
        )
        row, item, edits, end = match_rows.reshape(-1, 4).T
        matches = pa.StructArray.from_arrays(
            [edits, self.item_ids.take(item), self.lengths[item].astype(np.int32), end],
            ["edits", "item_id", "item_words", "end_word"],
        )
        return to_list_array(matches, np.searchsorted(row, np.arange(len(texts) + 1)))

    def _windows(self, words: RaggedArray) -> list[list[int]]:
        """Return candidate windows around hits as ``[row, item, start, stop]``, merging overlaps."""
        positions, piece_idx = self._hits(words.values)
        row = np.searchsorted(words.offsets, positions, side="right") - 1
        item = self.piece_items[piece_idx]
        aligned_start = positions - self.piece_starts[piece_idx]
        max_edits = self.budgets[item]
        start = np.maximum(aligned_start - max_edits, words.offsets[row])
        stop = np.minimum(
            aligned_start + self.lengths[item] + max_edits, words.offsets[row + 1]
        )
        windows = np.column_stack([row, item, start, stop])[
            np.lexsort((aligned_start, item, row))
        ]
        row, item, start, stop = windows.T
        is_boundary = np.ones(len(windows) + 1, bool)
        is_boundary[1:-1] = (
            (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (start[1:] > stop[:-1])
        )
        return np.column_stack(
            [windows[is_boundary[:-1], :3], stop[is_boundary[1:]]]
        ).tolist()

    def _hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and piece index of each exact key match."""
        positions = [np.zeros(0, np.int64)]
        pieces = [np.zeros(0, np.int64)]
        for _, ngrams in self._grams(words):
            candidates = np.flatnonzero(self.maybe_key[_filter_slots(ngrams)])
            first_idx = np.searchsorted(self.keys, ngrams[candidates])
            hit_idx, offset = expand_indices(
                np.searchsorted(self.keys, ngrams[candidates], side="right") - first_idx
            )
            positions.append(candidates[hit_idx])
            pieces.append(first_idx[hit_idx] + offset)
        return np.concatenate(positions), np.concatenate(pieces)

    def _grams(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed key length with the rolling hashes of all n-grams of that length."""
        ngrams = words
        for n_words in range(1, max(self.key_lengths, default=0) + 1):
            if n_words in self.key_lengths:
                yield n_words, ngrams
            ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + words[n_words:]


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _extract_word_hashes(texts: pa.Array) -> RaggedArray:
    text_bytes = wrap_with_markers(pc.utf8_lower(texts))
    data = text_bytes.values
    in_word = is_word_part(text_bytes.values)
    multibyte_starts = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    prefix = data[multibyte_starts].astype(np.int64) << 8 | data[multibyte_starts + 1]
    # Exclude Latin-1 symbols and general, CJK and full-width punctuation by UTF-8 prefix.
    in_word[multibyte_starts[prefix < 0xC300, None] + np.arange(2)] = False
    in_word[
        multibyte_starts[np.isin(prefix, [0xE280, 0xE281, 0xE380, 0xEFBC]), None]
        + np.arange(3)
    ] = False
    # Kana and ideographs (U+3040 to U+9FFF) are single-character tokens.
    cjk_starts = multibyte_starts[(prefix >= 0xE381) & (prefix < 0xEA00)]

    boundaries = np.diff(in_word, prepend=False)
    boundaries[cjk_starts] = boundaries[cjk_starts + 3] = True
    boundaries = np.flatnonzero(boundaries)
    start_idx = np.flatnonzero(in_word[boundaries])
    return hash_tokens(text_bytes, boundaries[start_idx], boundaries[start_idx + 1])
