"""A generative model of text that differs from the target distribution in a few marker words.

Abusive text is mostly ordinary prose. A full n-gram model would differ from the target model by
chance in every bucket, and over a long text that noise would outweigh the few informative words.
This model therefore keeps the target probabilities and raises only those of *markers*: hashed words
and word prefixes that are significantly overrepresented in unwanted texts. It is a sparse additive
model in the sense of Eisenstein, Ahmed and Xing (2011).
"""

import numpy as np

from editpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    hash_tokens,
    sliding_window_ints,
)

# Use enough hash buckets that markers rarely collide with common words.
FORM_BITS = 18
N_FORMS = 1 << FORM_BITS

# Prefix lengths in bytes. Prefixes let a marker match inflected forms of a word.
STEM_BYTES = range(4, 9)
_FORMS_PER_TOKEN = len(STEM_BYTES) + 1

# With enough examples any difference is significant, so a marker must also be this many times as
# frequent in unwanted text as in the target.
MIN_LIFT = 8

# Marker densities relative to the mean of the examples. The lower one detects milder unwanted text.
DEGREES = 1, 1 / 4


def hash_word_forms(
    text: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Return the hash buckets of each token's prefixes and of the full token."""
    unused_bits = (64 - 8 * np.minimum(ends - starts, 8)).view(np.uint64)
    prefixes = sliding_window_ints(text.values, 8)[starts] << unused_bits >> unused_bits
    token_hashes, offsets = hash_tokens(text, starts, ends)
    forms = np.column_stack(
        [*(prefixes & (256**n - 1) for n in STEM_BYTES), token_hashes]
    ).ravel()
    forms *= GOLDEN_RATIO_64
    forms >>= 64 - FORM_BITS
    return RaggedArray(forms.view(np.int64), _FORMS_PER_TOKEN * offsets)


def distinct_token_buckets(forms: RaggedArray) -> np.ndarray:
    """Deduplicate tokens within each text and return their hash buckets."""
    tokens = RaggedArray(
        forms.values.reshape(-1, _FORMS_PER_TOKEN), forms.offsets // _FORMS_PER_TOKEN
    )
    first_idx = np.unique(
        tokens.rows() << FORM_BITS | tokens.values[:, -1], return_index=True
    )[1]
    return tokens.values[first_idx].ravel()


def compute_log_lifts(
    target_counts: np.ndarray, unwanted_counts: np.ndarray, distinct_counts: np.ndarray
) -> np.ndarray:
    """Return the log ratio of unwanted to target probability for each marker density and bucket.

    ``target_counts`` and ``unwanted_counts`` count each bucket's occurrences in the two sets.
    ``distinct_counts`` counts ``distinct_token_buckets`` in the unwanted set. Marker selection uses
    these deduplicated counts, so a single text cannot create a marker by repeating a word.
    If there are no markers, all log ratios are 0.
    """
    if not target_counts.any() or not unwanted_counts.any():
        return np.zeros((len(DEGREES), len(target_counts)))
    unwanted_frac = unwanted_counts.sum() / (
        unwanted_counts.sum() + target_counts.sum()
    )
    observed = np.stack([distinct_counts, target_counts])
    expected = np.outer(
        [unwanted_frac, 1 - unwanted_frac], np.maximum(observed.sum(axis=0), 1)
    )
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    is_tested = observed.sum(axis=0) > 1
    has_min_lift = distinct_counts / unwanted_frac >= MIN_LIFT * target_counts / (
        1 - unwanted_frac
    )
    # By the Chernoff bound, the expected number of false positives at this threshold is below one.
    is_marker = (
        is_tested & has_min_lift & (log_likelihood_ratio > np.log1p(is_tested.sum()))
    )

    p_target = np.where(is_marker, target_counts + 0.5, target_counts)
    p_target, p_unwanted = p_target / p_target.sum(), unwanted_counts / (
        unwanted_counts.sum() + 0.5
    )
    non_marker_mass = [
        max(1 - probs[is_marker].sum(), 1e-9) for probs in (p_unwanted, p_target)
    ]
    log_lifts = np.full(
        len(p_target), min(np.log(non_marker_mass[0] / non_marker_mass[1]), 0.0)
    )
    log_lifts[is_marker] = np.log(p_unwanted[is_marker] / p_target[is_marker])
    return np.log1p(np.outer(DEGREES, np.expm1(log_lifts)))
