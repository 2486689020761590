"""Language model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits
of the byte, has its own context tree over the preceding bytes, most recent first. A node's
Krichevsky-Trofimov (KT) estimate depends only on its counts of zeros and ones, and its weighted
probability is the average of that estimate and the product of its children's weighted
probabilities. The model is therefore determined by byte n-gram counts, regardless of input order.
A byte is scored by its next-symbol probability under the trained trees.

The model grows with the corpus, so it is never collected in full. Tasks process the subtrees below
the two most recent context bytes, each with at most ``256 ** (depth - 1)`` n-grams. Only the top
two levels, at most 255 * 257 nodes, are shared by all tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    pmod,
    shiftright,
    zeroifnull,
)

from editpulse.lineage import materialize_as_table
from editpulse.llm.arrays import (
    RaggedArray,
    wrap_with_markers,
    hash_words,
    run_offsets,
    sliding_window_ints,
)
from editpulse.llm.blocks import BLOCK_BYTES, SHARD_KEYS, BlockedCorpus
from editpulse.llm.columns import sanitize_text

# Never occurs in valid UTF-8. Used to pad the initial context and as the end-of-text marker.
BOUNDARY_BYTE = b"\xff"

_GRAMS_PER_TASK = 100_000


def score_texts(
    docs: DataFrame,
    train: Column | bool = True,
    depth: int = 4,
    block_bytes: int = BLOCK_BYTES,
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Train on the documents where ``train`` is true, then score every document.

    Returns one row for each row of ``docs``, with ``doc_id``, ``train`` and:

    - ``score``: the log10 probability of the text and its end marker, given up to ``depth`` bytes
      of context.
    - ``bits_per_byte``: the code length divided by ``n_bytes``, which includes the end marker.
    - ``base_score``: the log10 probability under a baseline word unigram model with add-one
      smoothing. It covers ``n_tokens`` (the words and the end marker), of which ``n_known`` occur
      among the ``train_tokens``. Words are identified by 64-bit hashes.

    Both models lowercase ASCII letters. Null or empty text is scored as the end marker alone, and
    a null ``train`` is treated as false. Duplicate rows are counted and scored individually, ids
    may be null, and other columns are ignored. Without training data, each byte costs eight bits.
    Empty input returns no rows.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be from 2 to 6 bytes")
    train = coalesce(lit(train), lit(False))
    texts = docs.select("doc_id", train.alias("train"), sanitize_text().alias("text"))
    extractors = {
        "grams": partial(_extract_byte_ngrams, depth=depth),
        "words": _extract_word_hashes,
    }
    corpus = BlockedCorpus(texts, extractors, block_bytes, shard_keys)

    word_counts = materialize_as_table(corpus.counts("words"))
    in_vocab = col("count") > 0
    n_tokens, vocab_size = word_counts.agg(
        zeroifnull(F.sum("count")), count_if(in_vocab)
    ).first()
    word_model = word_counts.select(
        "key",
        lit(1).cast("long").alias("n_tokens"),
        in_vocab.cast("long").alias("n_known"),
        log10((col("count") + 1) / (n_tokens + vocab_size + 1)).alias("base_score"),
    )
    byte_model = score_ngrams(materialize_as_table(corpus.counts("grams")), depth)
    byte_model = byte_model.withColumn("n_bytes", lit(1).cast("long"))
    return corpus.sums({"grams": byte_model, "words": word_model}).withColumns(
        {
            "train_tokens": lit(n_tokens).cast("long"),
            "bits_per_byte": -col("score") * math.log2(10) / col("n_bytes"),
        }
    )


def score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return the log10 probability (``score``) of the last byte of each n-gram ``key``.

    A key packs ``depth + 1`` bytes in little-endian order. Keys with a ``count`` of 0 are scored
    but do not contribute to training.
    """
    subtree_key = shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    partition_id = pmod(F.hash(subtree_key), lit(ngrams.count() // _GRAMS_PER_TASK + 1))
    subtrees = ngrams.withColumn("part", partition_id).groupBy("part")
    summaries = subtrees.applyInArrow(
        lambda group: _summarize_subtrees(group, depth),
        "node long, zeros long, ones long, below double",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("zeros", "ones", "below")]
    top_stats = summaries.groupBy("node").agg(*sum_exprs).toArrow().sort_by("node")
    counts = np.column_stack(
        [top_stats["zeros"].to_numpy(), top_stats["ones"].to_numpy()]
    )
    level = _TreeLevel(
        top_stats["node"].to_numpy(), counts, top_stats["below"].to_numpy()
    )
    top_nodes = level.nodes
    mixture = _weigh(level, 2)[1]
    return subtrees.applyInArrow(
        lambda group: _score_subtrees(group, depth, top_nodes, mixture),
        "key long, score double",
    )


class _TreeLevel(NamedTuple):
    """Sorted nodes at one tree depth. A node's parent id is ``node >> 8``."""

    nodes: np.ndarray
    counts: np.ndarray
    # The log of the product of the children's weighted probabilities; None for leaves.
    below: np.ndarray | None


class _Mixture(NamedTuple):
    """Mixture terms: a bit's probability is ``own`` plus ``rest`` times the deeper prediction."""

    own: np.ndarray
    rest: np.ndarray


def _weigh(level: _TreeLevel, n_levels: int) -> tuple[_TreeLevel, _Mixture]:
    """Weight the trees bottom-up. Return the final level and each input node's path mixture."""
    ancestor_idx = np.arange(len(level.nodes))
    probs = np.zeros((len(ancestor_idx), 2))
    residual = np.ones(len(ancestor_idx))
    for _ in range(n_levels):
        nodes, counts, log_children = level
        log_estimate = _log_kt(counts)
        if log_children is None:
            log_weighted = log_estimate
            node_weight = np.ones(len(nodes))
            child_weight = np.zeros(len(nodes))
        else:
            log_weighted = np.logaddexp(log_estimate, log_children) - math.log(2)
            node_weight = np.exp(-np.logaddexp(0, log_children - log_estimate))
            child_weight = np.exp(-np.logaddexp(0, log_estimate - log_children))
        node_probs = (counts + 0.5) * (node_weight / (counts.sum(axis=1) + 1))[:, None]
        probs = node_probs[ancestor_idx] + child_weight[ancestor_idx, None] * probs
        residual = child_weight[ancestor_idx] * residual

        parents = RaggedArray(nodes >> 8, run_offsets(nodes >> 8))
        group_starts = parents.offsets[:-1]
        ancestor_idx = parents.rows()[ancestor_idx]
        sums = np.add.reduceat(counts, group_starts), np.add.reduceat(
            log_weighted, group_starts
        )
        level = _TreeLevel(parents.values[group_starts], *sums)
    return level, _Mixture(probs, residual)


def _log_kt(counts: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a sequence with the given counts of zeros and ones."""
    zeros, ones = counts.T
    log_numerator = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - 2 * math.lgamma(0.5)
    )
    return log_numerator - _log_gamma(zeros + ones + 1.0)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float)[inverse]


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[_TreeLevel, np.ndarray, np.ndarray]]:
    """For each bit position, yield the leaves and each n-gram's leaf index and bit value."""
    keys = ngrams["key"].to_numpy()
    ngram_counts = ngrams["count"].to_numpy()
    byte = keys >> 8 * depth
    context = keys & (256**depth - 1)
    for bit_pos in range(8):
        prefix_bits = (byte | 256) >> (bit_pos + 1)
        bit = (byte >> bit_pos) & 1
        nodes, leaf_idx = np.unique(
            prefix_bits << 8 * depth | context, return_inverse=True
        )
        counts = np.zeros(2 * len(nodes), np.int64)
        np.add.at(counts, 2 * leaf_idx + bit, ngram_counts)
        yield _TreeLevel(nodes, counts.reshape(-1, 2), None), leaf_idx, bit


def _summarize_subtrees(ngrams: pa.Table, depth: int) -> pa.Table:
    parents = (
        _weigh(leaves, depth - 1)[0]
        for leaves, _, _ in _iter_bit_decisions(ngrams, depth)
    )
    nodes, counts, log_children = map(np.concatenate, zip(*parents))
    return pa.table(
        {
            "node": nodes,
            "zeros": counts[:, 0],
            "ones": counts[:, 1],
            "below": log_children,
        }
    )


def _score_subtrees(
    ngrams: pa.Table, depth: int, top_nodes: np.ndarray, top_mixture: _Mixture
) -> pa.Table:
    score = np.zeros(len(ngrams))
    for leaves, leaf_idx, bit in _iter_bit_decisions(ngrams, depth):
        subtree_probs = _weigh(leaves, depth - 1)[1].own[leaf_idx, bit]
        top_idx = np.searchsorted(top_nodes, leaves.nodes >> 8 * (depth - 1))[leaf_idx]
        score += np.log10(
            top_mixture.own[top_idx, bit] + top_mixture.rest[top_idx] * subtree_probs
        )
    return pa.table({"key": ngrams["key"], "score": score})


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> RaggedArray:
    data, offsets = wrap_with_markers(
        pc.ascii_lower(texts), BOUNDARY_BYTE * depth, BOUNDARY_BYTE
    )
    is_complete = np.ones(len(data), bool)
    is_complete[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = sliding_window_ints(data, 8)[is_complete].view(np.int64)
    ngrams &= 256 ** (depth + 1) - 1
    return RaggedArray(ngrams, offsets - depth * np.arange(len(offsets)))


def _extract_word_hashes(texts: pa.Array) -> RaggedArray:
    hashes, offsets = hash_words(
        wrap_with_markers(pc.ascii_lower(texts), after=b" " + BOUNDARY_BYTE + b" ")
    )
    return RaggedArray(hashes.view(np.int64), offsets)
