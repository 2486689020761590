"""Latent Dirichlet allocation (LDA) by expectation maximization (EM), without shuffling documents.

Fits the same model as ``LDA(optimizer="em", seed=0)``, which reindexes a graph with one edge per
document-word pair on every iteration. Here an iteration is a few matrix products per document, and
tasks exchange only word-topic counts, whose size is independent of the corpus size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.clustering import LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession

DOC_CONCENTRATION = 1.01
TOPIC_CONCENTRATION = 1.001

# Shape of the gamma distribution that randomly initializes a fitted model's topic inference.
_GAMMA_SHAPE = 100.0

# Linear congruential generator (LCG) parameters specified by ``java.util.Random``.
_MULTIPLIER = 0x5DEECE66D
_INCREMENT = 11
_MASK = 2**48 - 1


class _Document(NamedTuple):
    """Per-document EM state. ``places`` indexes into the vocabulary of its ``_PartitionState``."""

    places: np.ndarray
    weights: np.ndarray
    topic_counts: np.ndarray


class _WordTopicCounts(NamedTuple):
    """Word ids in ascending order, each with a row of per-topic counts."""

    words: np.ndarray
    counts: np.ndarray


class _PartitionState(NamedTuple):
    documents: list[_Document]
    tally: _WordTopicCounts


def fit_lda(
    corpus: DataFrame, n_words: int, n_topics: int, steps: int
) -> LocalLDAModel:
    """Fit LDA to the sparse vectors in ``features``. Each iteration scans the full corpus."""
    spark = corpus.sparkSession
    storage_level = StorageLevel.MEMORY_AND_DISK
    initialize = partial(_init_partition, n_words=n_words, n_topics=n_topics)
    state_rdd = (
        corpus.select("features")
        .rdd.mapPartitionsWithIndex(initialize)
        .persist(storage_level)
    )
    broadcasts: list[Broadcast] = []
    try:
        words, counts = _aggregate_counts(state_rdd)
        for _ in range(steps):
            prior = TOPIC_CONCENTRATION - 1
            word_probs = (counts + prior) / (counts.sum(axis=0) + n_words * prior)
            broadcasts.append(spark.sparkContext.broadcast((words, word_probs)))
            previous_rdd, state_rdd = state_rdd, state_rdd.map(
                partial(_run_em_step, topics=broadcasts[-1])
            ).persist(storage_level)
            words, counts = _aggregate_counts(state_rdd)
            previous_rdd.unpersist()
            broadcasts[-1].unpersist()
    finally:
        state_rdd.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()
    topics_matrix = np.zeros((n_words, n_topics))
    topics_matrix[words] = counts
    return _to_lda_model(spark, topics_matrix)


def _init_partition(
    index: int, rows: Iterable[Row], n_words: int, n_topics: int
) -> Iterator[_PartitionState]:
    """Randomly initialize soft topic assignments for each word in each document."""
    rng_state = (index ^ _MULTIPLIER) & _MASK
    documents = []
    counts = np.zeros((n_words, n_topics))
    vocab_mask = np.zeros(n_words, dtype=bool)
    for (vector,) in rows:
        samples, rng_state = _sample_uniform(rng_state, len(vector.indices) * n_topics)
        samples = samples.reshape(-1, n_topics)
        samples *= (vector.values / samples.sum(axis=1))[:, None]
        counts[vector.indices] += samples
        vocab_mask[vector.indices] = True
        documents.append((vector.indices, vector.values, samples.sum(axis=0)))
    local_indices = np.cumsum(vocab_mask, dtype=np.int32) - 1
    indexed_docs = [
        _Document(local_indices[words], *rest) for words, *rest in documents
    ]
    yield _PartitionState(
        indexed_docs, _WordTopicCounts(np.flatnonzero(vocab_mask), counts[vocab_mask])
    )


def _sample_uniform(rng_state: int, size: int) -> tuple[np.ndarray, int]:
    """Return the LCG's next ``size`` uniform samples in [0, 1) and its updated state."""
    factors = np.full(2 * size + 1, _MULTIPLIER, dtype=np.uint64)
    factors[0] = 1
    powers = np.cumprod(factors)
    states = (powers * rng_state + (np.cumsum(powers) - powers) * _INCREMENT) & _MASK
    return ((states[1::2] >> 22 << 27) + (states[2::2] >> 21)) / 2**53, int(states[-1])


def _run_em_step(part: _PartitionState, topics: Broadcast) -> _PartitionState:
    """Update soft topic assignments from the topic-word and document-topic distributions."""
    words, word_probs = topics.value
    word_probs = word_probs[np.searchsorted(words, part.tally.words)]
    update_factors = np.zeros_like(word_probs)
    documents = []
    for word_indices, weights, topic_counts in part.documents:
        doc_word_probs = word_probs[word_indices]
        smoothed_counts = topic_counts + (DOC_CONCENTRATION - 1)
        scale = weights / np.einsum("wt,t->w", doc_word_probs, smoothed_counts)
        update_factors[word_indices] += np.outer(scale, smoothed_counts)
        documents.append(
            _Document(
                word_indices,
                weights,
                smoothed_counts * np.einsum("w,wt->t", scale, doc_word_probs),
            )
        )
    return _PartitionState(
        documents, _WordTopicCounts(part.tally.words, word_probs * update_factors)
    )


def _aggregate_counts(state_rdd: RDD) -> _WordTopicCounts:
    return state_rdd.map(attrgetter("tally")).treeReduce(_merge_counts)


def _merge_counts(*tallies: _WordTopicCounts) -> _WordTopicCounts:
    words = np.union1d(*(partial_counts.words for partial_counts in tallies))
    counts = np.zeros((len(words), tallies[0].counts.shape[1]))
    for partial_counts in tallies:
        counts[np.searchsorted(words, partial_counts.words)] += partial_counts.counts
    return _WordTopicCounts(words, counts)


def _to_lda_model(spark: SparkSession, counts: np.ndarray) -> LocalLDAModel:
    """Build a Spark model from word-topic counts via the JVM, as PySpark has no such constructor."""
    spark_package = spark._jvm.org.apache.spark
    to_java = partial(_py2java, spark.sparkContext)
    n_words, n_topics = counts.shape
    mllib_model = spark_package.mllib.clustering.LocalLDAModel(
        to_java(DenseMatrix(n_words, n_topics, counts.ravel(order="F"))),
        to_java(DenseVector([DOC_CONCENTRATION] * n_topics)),
        TOPIC_CONCENTRATION,
        _GAMMA_SHAPE,
    )
    java_session = spark._jsparkSession
    return LocalLDAModel(
        spark_package.ml.clustering.LocalLDAModel(
            "topics", n_words, mllib_model, java_session
        )
    )
