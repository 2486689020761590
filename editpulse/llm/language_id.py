"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector over hashed byte n-grams of its lowercased
letters. Each language's examples are clustered with spherical k-means to support multiple scripts
or styles. A text is assigned the language of the centroid with the highest cosine similarity, and
is rejected if that similarity is well below the mean for similar-length texts in that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    create_map,
    lit,
    pmod,
    when,
    xxhash64,
)

from editpulse.llm.arrays import (
    wrap_with_markers,
    is_letter,
    run_offsets,
    iter_text_slices,
    sliding_window_ints,
)
from editpulse.llm.columns import map_texts, unique_column_name, sanitize_text
from editpulse.operators.ranking import top_per_group

UNDETERMINED = "und"
NGRAM_BYTES = 2, 3, 4
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS

# At four bytes per weight, this caps the model sent to tasks at 256 MB.
MAX_CENTROIDS = 1024

_LETTER = r"\p{L}"
_LENGTH_BANDS = 32
_K_MEANS_STEPS = 8


class _SparseVector(NamedTuple):
    features: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A matrix with one centroid per column, plus each one's language and rejection thresholds."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    # Minimum accepted cosine similarity, by centroid and length band (bit length of the text size).
    min_cosines: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, ``score``, ``rejected`` and ``band``.

        ``score`` is the cosine similarity, from 0 to 1. Texts that are null or have no letters are
        labelled ``und``, score 0 and are rejected. Ties go to the language that sorts first. A
        model fitted without examples always predicts ``und`` but never rejects text with letters.
        """
        return_type = "lang_pred string, score double, rejected boolean, band int"
        return map_texts(self._predict_slice, return_type, text)

    def label(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``lang_pred``, ``score`` and ``rejected`` columns."""
        prediction_col = unique_column_name(docs, "language")
        fields = {
            name: col(prediction_col)[name]
            for name in ("lang_pred", "score", "rejected")
        }
        return (
            docs.withColumn(prediction_col, self.predict("text"))
            .withColumns(fields)
            .drop(prediction_col)
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Drop rejected rows, leaving all columns unchanged."""
        return docs.where(~self.predict("text")["rejected"])

    def _predict_slice(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        vectors, sizes = _compute_tfidf_vectors(texts, self.idf)
        similarities = _cosine_similarities(vectors, self.centroids)
        centroid_idx = similarities.argmax(axis=1)
        band = np.frexp(sizes)[1]
        score = np.clip(similarities.max(axis=1), 0, 1).astype(float) * has_letter
        language = np.where(
            has_letter, np.array(self.languages, object)[centroid_idx], UNDETERMINED
        )
        rejected = ~has_letter | (score < self.min_cosines[centroid_idx, band])
        return pa.StructArray.from_arrays(
            [language, score, rejected, band],
            ["lang_pred", "score", "rejected", "band"],
        )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 1000,
    min_similarity_ratio: float = 0.5,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Only clustering uses a sample: at most ``examples_per_language`` distinct texts, selected by
    hash. Document frequencies and rejection thresholds are computed from all rows, including
    duplicates. A text is rejected if its cosine similarity is below ``min_similarity_ratio`` times
    the mean for its language and length. Other columns are ignored, and the input may be empty.
    """
    examples = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    examples = examples.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    max_languages = MAX_CENTROIDS // centroids_per_language
    lang_counts = examples.groupBy("lang").agg(
        count("*"), approx_count_distinct("text")
    )
    lang_counts = lang_counts.take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"a model has at most {MAX_CENTROIDS} centroids over all its languages"
        )
    if not lang_counts:
        idf, zero_centroid = np.ones(N_FEATURES, np.float32), np.zeros(
            (N_FEATURES, 1), np.float32
        )
        return LanguageModel(
            idf, zero_centroid, [UNDETERMINED], np.zeros((1, _LENGTH_BANDS))
        )

    idf = _compute_idf(examples, sum(n_rows for _, n_rows, _ in lang_counts))
    sample = _sample_per_language(
        examples,
        {lang: n_texts for lang, _, n_texts in lang_counts},
        examples_per_language,
    )
    clusters = sample.groupBy("lang").applyInArrow(
        lambda group: _fit_spherical_kmeans(group, idf, centroids_per_language),
        "lang string, number long, size long, centroid array<float>",
    )
    centroids, languages = _drop_mislabelled_clusters(clusters.toArrow())
    model = LanguageModel(
        idf, centroids, languages, np.zeros((len(languages), _LENGTH_BANDS))
    )
    return replace(
        model, min_cosines=min_similarity_ratio * _compute_mean_cosines(model, examples)
    )


def _compute_idf(examples: DataFrame, n_examples: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(N_FEATURES, np.int64)
        for texts in chain.from_iterable(
            iter_text_slices(batch["text"]) for batch in batches
        ):
            doc_freq += np.bincount(_count_ngrams(texts)[0], minlength=N_FEATURES)
        nonzero_features = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {"feature": nonzero_features, "n_docs": doc_freq[nonzero_features]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "feature long, n_docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    doc_freq = np.zeros(N_FEATURES)
    doc_freq[totals["feature"].to_numpy()] = totals["n_docs"].to_numpy()
    return (1 + np.log((1 + n_examples) / (1 + doc_freq))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, n_texts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the texts with the lowest hashes per language, prefiltering to reduce the shuffle."""
    sample_rates = create_map(
        *(lit(x) for lang, n in n_texts.items() for x in (lang, 2 * limit / n))
    )
    sample_key = pmod(xxhash64("text"), lit(2**52)) / 2**52
    candidates = examples.where(sample_key < sample_rates[col("lang")]).distinct()
    return top_per_group(candidates, ["lang"], [sample_key], limit)


def _fit_spherical_kmeans(
    examples: pa.Table, idf: np.ndarray, n_centroids: int
) -> pa.Table:
    """Run spherical k-means on one language's sample, seeding centroids with its first texts."""
    texts = examples.sort_by("pos")["text"].combine_chunks()
    vectors = [
        vector
        for text_slice in iter_text_slices(texts)
        for vector in _compute_tfidf_vectors(text_slice, idf)[0]
    ]
    assignments = np.arange(min(n_centroids, len(vectors)))
    for _ in range(_K_MEANS_STEPS):
        sums = np.zeros((n_centroids, N_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            np.add.at(sums[cluster], features, weights)
        centroids = _l2_normalize(sums[np.unique(assignments)])
        prev_assignments = assignments
        assignments = _cosine_similarities(vectors, centroids.T.copy()).argmax(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
    return pa.table(
        {
            "lang": examples["lang"][: len(centroids)],
            "number": np.arange(len(centroids)),
            "size": np.bincount(assignments, minlength=len(centroids)),
            "centroid": list(centroids),
        }
    )


def _drop_mislabelled_clusters(clusters: pa.Table) -> tuple[np.ndarray, list[str]]:
    """Drop clusters closer to another language's mean, always keeping each language's largest."""
    sort_keys = [("lang", "ascending"), ("size", "descending"), ("number", "ascending")]
    clusters = clusters.sort_by(sort_keys)
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    languages = clusters["lang"].to_numpy()
    runs = run_offsets(languages)
    largest_idx = runs[:-1]
    means = _l2_normalize(
        np.add.reduceat(centroids * clusters["size"].to_numpy()[:, None], largest_idx)
    )
    keep_mask = (
        languages[largest_idx][(centroids @ means.T).argmax(axis=1)] == languages
    )
    keep_mask[largest_idx] = True
    return centroids[keep_mask].T.copy(), languages[keep_mask].tolist()


def _compute_mean_cosines(model: LanguageModel, examples: DataFrame) -> np.ndarray:
    """Return the mean score of correct predictions for each centroid's language, by length band."""
    predictions = examples.select("lang", model.predict("text").alias("found"))
    score_if_correct = when(col("found.lang_pred") == col("lang"), col("found.score"))
    means = predictions.groupBy("lang", "found.band").agg(
        avg(score_if_correct).alias("mean")
    )
    means = means.dropna().toPandas().sort_values("band")
    bands = np.arange(_LENGTH_BANDS)
    means_by_lang = {}
    for lang, observed in means.groupby("lang"):
        # Below the shortest observed band, similarity scales with the square root of the length.
        length_scale = np.exp2(np.minimum(bands - observed["band"].min(), 0) / 2)
        means_by_lang[lang] = (
            np.interp(bands, observed["band"], observed["mean"]) * length_scale
        )
    return np.array(
        [means_by_lang.get(lang, np.zeros(_LENGTH_BANDS)) for lang in model.languages]
    )


def _count_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a slice's n-gram feature indices, their counts, and per-text offsets and byte sizes."""
    data, offsets = wrap_with_markers(pc.utf8_lower(texts), before=b" ")
    # Collapse each run of ASCII non-letters into a single zero byte.
    letter_mask = is_letter(data) | (data >= 0x80)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[offsets[:-1]] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    byte_windows = sliding_window_ints((data * letter_mask)[keep_mask], 4).copy()
    ends = np.cumsum(sizes)
    for n_bytes in (1, 2, 3):
        byte_windows[(ends - n_bytes)[sizes >= n_bytes]] &= 256**n_bytes - 1

    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], sizes)
    keys = np.concatenate(
        [row_prefixes | _hash_ngrams(byte_windows, n_bytes) for n_bytes in NGRAM_BYTES]
    )
    keys.sort()
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    features = (keys & (N_FEATURES - 1)).astype(np.intp)
    return features, np.diff(runs), np.searchsorted(keys, row_start_keys), sizes


def _hash_ngrams(byte_windows: np.ndarray, n_bytes: int) -> np.ndarray:
    # The multipliers come from the MurmurHash3 finalizer.
    hashes = (byte_windows & (256**n_bytes - 1)) * np.uint32(0x85EBCA6B) + np.uint32(
        n_bytes
    )
    hashes ^= hashes >> 15
    hashes *= np.uint32(0xC2B2AE35)
    return hashes >> (32 - FEATURE_BITS)


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[list[_SparseVector], np.ndarray]:
    """Return the L2-normalized TF-IDF vector and byte size of each text."""
    features, counts, offsets, sizes = _count_ngrams(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    weights /= np.repeat(
        np.sqrt(np.add.reduceat(weights**2, offsets[:-1])), np.diff(offsets)
    )
    return [
        _SparseVector(features[start:end], weights[start:end])
        for start, end in pairwise(offsets.tolist())
    ], sizes


def _cosine_similarities(
    vectors: list[_SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
