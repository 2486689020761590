"""Data selection with importance resampling (DSIR; Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted in one pass, one on the target
documents and one on the full raw corpus. A document's log importance weight is its log-likelihood
ratio under the two models. Gumbel top-k sampling then draws ``k`` documents without replacement,
in proportion to their weights.

A single raw model cannot capture that rare abusive words are concentrated in a few documents. Given
examples of such unwanted text, the raw model becomes a mixture with a component for it (see
``markers``). Documents far more likely under that component than under the target get low weights.

The noise is derived from a row hash and all sums use integers, so selection is deterministic across
task retries. The top-k threshold is found with histograms, which avoids sorting texts or weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from editpulse.lineage import materialize_as_table, step_tables
from editpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    RaggedArray,
    wrap_with_markers,
    hash_tokens,
    is_space,
    is_word_part,
    mix64,
    lengths_to_offsets,
    run_offsets,
    iter_batch_spans,
    to_utf8_bytes,
)
from editpulse.llm.columns import map_texts, sanitize_text
from editpulse.llm.markers import (
    N_FORMS,
    distinct_token_buckets,
    compute_log_lifts,
    hash_word_forms,
)
from editpulse.operators.skew import broadcast_if_small

# Scale factor for storing log values as fixed-point integers.
_SCALE = 1 << 24
_HISTOGRAM_BINS = 1 << 14
_COUNT_COLUMNS = "raw", "target", "target_forms", "unwanted_forms", "unwanted_uses"

# The default sample size is the number of rows with at least this weight.
PLAUSIBLE_WEIGHT = 1e-6

# Log weights of longer texts are normalized to this many tokens. Otherwise small model errors
# would accumulate and penalize long documents for their length alone.
PASSAGE_TOKENS = 1024


@dataclass(frozen=True)
class ImportanceModel:
    """Fixed-point log probability ratios per hash bucket.

    ``log_ratios`` compares target n-grams with those of the raw corpus. Each row of ``lifts``
    compares the word forms of unwanted text at one severity level with the target's.
    ``unwanted_share`` is the combined mixture weight of these levels in the raw model.
    """

    log_ratios: np.ndarray
    lifts: np.ndarray
    unwanted_share: float

    def resample(
        self, docs: DataFrame, k: int | None = None, seed: int = 0
    ) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, the noisy ``sample_key`` and ``selected`` per row.

        ``k`` defaults to the number of rows with a weight of at least ``PLAUSIBLE_WEIGHT``, so a
        clean corpus is not downsampled. Rows tied with the k-th, such as its duplicates, are also
        selected. Null, empty or blank texts have a null weight and are never selected. Ids may be
        null, other columns are ignored, and empty input returns no rows.
        """
        weights_df = materialize_as_table(self._weigh(docs, seed))
        return weights_df.select(
            "doc_id",
            (col("weight") / _SCALE).alias("log_weight"),
            (col("key") / _SCALE).alias("sample_key"),
            coalesce(
                col("key") >= _find_kth_largest_key(weights_df, k), lit(False)
            ).alias("selected"),
        )

    def keep_selected(
        self, docs: DataFrame, k: int | None = None, seed: int = 0
    ) -> DataFrame:
        """Filter to the rows that ``resample`` selects, leaving all columns unchanged.

        Weights are recomputed because that is cheaper than shuffling the texts for a join.
        """
        with step_tables(docs.sparkSession) as materialize:
            threshold = _find_kth_largest_key(materialize(self._weigh(docs, seed)), k)
        return docs.filter(self._weight() + _gumbel_noise(seed) >= threshold)

    def _weigh(self, docs: DataFrame, seed: int) -> DataFrame:
        weights_df = docs.select(
            "doc_id", self._weight().alias("weight"), _gumbel_noise(seed).alias("noise")
        )
        return weights_df.select(
            "doc_id", "weight", (col("weight") + col("noise")).alias("key")
        )

    def _weight(self) -> Column:
        return map_texts(self._weigh_slice, "long", "text")

    def _weigh_slice(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        ngrams = _grams(*tokens, len(self.log_ratios))
        n_tokens = np.diff(ngrams.offsets) // 2
        normalizer = _SCALE * np.maximum(n_tokens / PASSAGE_TOKENS, 1)
        log_weights = _sum_bucket_values(self.log_ratios, ngrams) / normalizer
        if unwanted_share := self.unwanted_share:
            word_forms = hash_word_forms(*tokens)
            lifts = [
                _sum_bucket_values(level_lifts, word_forms) / normalizer
                for level_lifts in self.lifts
            ]
            log_unwanted = math.log(unwanted_share / len(lifts)) + np.logaddexp.reduce(
                lifts
            )
            log_weights = -np.logaddexp(
                math.log1p(-unwanted_share) - log_weights, log_unwanted
            )
        return pa.array(_to_fixed_point(log_weights), mask=n_tokens == 0)


def fit_importance_model(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = 10_000,
    smoothing: float = 100.0,
    unwanted_ids: DataFrame | None = None,
) -> ImportanceModel:
    """Fit the raw model on all ``docs`` and the target model on those in ``target_ids``.

    Tokens are case-sensitive runs of word characters or of punctuation. The target model is
    smoothed towards the raw model with ``smoothing`` pseudocounts per bucket, so n-grams missing
    by chance from a small target set do not disqualify a document. Without target documents, all
    weights are equal. Duplicate documents are counted each time, while duplicate, null and
    unmatched ids have no effect.

    ``unwanted_ids`` identifies negative examples characterized by a few words, such as toxic text.
    They have no effect unless some words distinguish them. A document in both sets is treated as
    unwanted.
    """
    labels = target_ids.select("doc_id", lit(True).alias("wanted"))
    if unwanted_ids is not None:
        labels = labels.union(unwanted_ids.select("doc_id", lit(False)))
    bucket_counts = _aggregate_bucket_counts(docs, labels, n_buckets)
    (raw, target), form_counts = (
        bucket_counts[:2, :n_buckets],
        bucket_counts[2:, :N_FORMS],
    )
    raw = (raw + 1) / (raw + 1).sum()
    target = target + smoothing * n_buckets * raw
    lifts = _to_fixed_point(compute_log_lifts(*form_counts))
    unwanted_share = (
        form_counts[1].sum() / form_counts[:2].sum() if lifts.any() else 0.0
    )
    return ImportanceModel(
        _to_fixed_point(np.log(target / target.sum() / raw)), lifts, unwanted_share
    )


def _aggregate_bucket_counts(
    docs: DataFrame, labels: DataFrame, n_buckets: int
) -> np.ndarray:
    """Compute a row of bucket counts for each of ``_COUNT_COLUMNS`` in one pass over ``docs``."""
    schema = ", ".join(f"{name} long" for name in ("bucket", *_COUNT_COLUMNS))
    with step_tables(docs.sparkSession) as materialize:
        labels = materialize(
            labels.groupBy("doc_id").agg(bool_and("wanted").alias("wanted"))
        )
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        labelled_texts = texts.join(broadcast_if_small(labels), "doc_id", "left").drop(
            "doc_id"
        )
        partial_counts = labelled_texts.mapInArrow(
            partial(_count_buckets, n_buckets=n_buckets), schema
        )
        bucket, *totals = (
            partial_counts.groupBy("bucket").sum(*_COUNT_COLUMNS).toArrow().columns
        )
    bucket_counts = np.zeros((len(_COUNT_COLUMNS), max(n_buckets, N_FORMS)))
    bucket_counts[:, bucket.to_numpy()] = [total.to_numpy() for total in totals]
    return bucket_counts


def _gumbel_noise(seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return floor(-log(-log((bits + 0.5) / 2**52)) * _SCALE)


def _find_kth_largest_key(weights_df: DataFrame, k: int | None) -> int:
    """Find the exact k-th largest key by iterative histogram refinement."""
    plausible_count_expr = count_if(
        col("weight") >= math.log(PLAUSIBLE_WEIGHT) * _SCALE
    )
    n_plausible, n_keys, low, high = weights_df.agg(
        plausible_count_expr, count("key"), F.min("key"), F.max("key")
    ).first()
    k = min(n_plausible if k is None else k, n_keys)
    if k < 1:
        return 2**63 - 1
    while low < high:
        shift = ((high - low) // _HISTOGRAM_BINS).bit_length()
        bins = weights_df.filter(col("key").between(low, high)).groupBy(
            shiftright("key", shift)
        )
        histogram = bins.agg(count("*"), F.min("key"), F.max("key")).collect()
        for _, n_rows, low, high in sorted(histogram, reverse=True):
            if k <= n_rows:
                break
            k -= n_rows
    return low


def _count_buckets(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(_COUNT_COLUMNS), max(n_buckets, N_FORMS)), np.int64)
    for batch in batches:
        for span in iter_batch_spans(to_utf8_bytes(batch["text"]).offsets, SLICE_BYTES):
            texts, is_target = batch["text"][span], batch["wanted"][span]
            target_tokens, unwanted_tokens = (
                _tokenize(texts.filter(mask))
                for mask in (is_target, pc.invert(is_target))
            )
            unwanted_forms = hash_word_forms(*unwanted_tokens)
            buckets_by_column = (
                _grams(*_tokenize(texts), n_buckets).values,
                _grams(*target_tokens, n_buckets).values,
                hash_word_forms(*target_tokens).values,
                unwanted_forms.values,
                distinct_token_buckets(unwanted_forms),
            )
            for column_counts, buckets in zip(counts, buckets_by_column):
                np.add.at(column_counts, buckets, 1)
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonzero_buckets, *counts.take(nonzero_buckets, axis=1)],
        ["bucket", *_COUNT_COLUMNS],
    )


def _to_fixed_point(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values * _SCALE).astype(np.int64)


def _sum_bucket_values(values: np.ndarray, buckets: RaggedArray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values[buckets.values])[buckets.offsets])


def _tokenize(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the text bytes and the start and end offsets of each token."""
    text_bytes = wrap_with_markers(texts)
    char_classes = is_word_part(text_bytes.values).view(np.uint8) + ~is_space(
        text_bytes.values
    )
    runs = run_offsets(char_classes)
    token_runs = np.flatnonzero(char_classes[runs[:-1]])
    return text_bytes, runs[token_runs], runs[token_runs + 1]


def _grams(
    text_bytes: RaggedArray, starts: np.ndarray, ends: np.ndarray, n_buckets: int
) -> RaggedArray:
    """Return two hash buckets per token: its unigram and its bigram with the previous token."""
    tokens, offsets = hash_tokens(text_bytes, starts, ends)
    prev_tokens = np.concatenate([np.zeros(1, np.uint64), tokens])
    prev_tokens[offsets] = 0
    prev_tokens = prev_tokens[:-1]
    # Map all repeated-token bigrams to one bucket, so repetition is detected for any word.
    bigrams = mix64(prev_tokens * GOLDEN_RATIO_64 + tokens) * (prev_tokens != tokens)
    hashes = np.column_stack([tokens, bigrams]).ravel()
    return RaggedArray(((hashes >> 32) * n_buckets >> 32).view(np.int64), 2 * offsets)
