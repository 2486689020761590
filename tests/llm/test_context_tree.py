"""Test context-tree scores against an exact reference implementation and on held-out texts."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from editpulse.llm.context_tree import score_texts
from editpulse.llm.queries import context_tree_scores, read_corpus_table
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)


def iter_bit_contexts(text, depth):
    """Yield (preceding bits of the byte, context bytes nearest first, bit value) for each bit."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def weighted_probability(events):
    bit_counts = Counter()
    estimate = Fraction(1)
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    children_probability = math.prod(map(weighted_probability, children.values()))
    return (estimate + children_probability) / 2 if children else estimate


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def compute_unigram_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, pytest.approx(
            score
        )


@pytest.mark.parametrize("depth", [2, 4])
def test_score_is_log_ratio_of_weighted_probabilities(spark, depth):
    texts = [generate_text(seed, 6) for seed in range(4)] + [
        "Ab ab AB abab",
        "ka ka ru é",
        *EDGE_CASE_TEXTS[:5],
    ]
    train_texts = texts[::2]
    trees = defaultdict(list)
    for prefix, *event in (
        item for text in train_texts for item in iter_bit_contexts(text, depth)
    ):
        trees[prefix].append(event)

    def compute_expected_score(text):
        return sum(
            math.log10(
                weighted_probability([*trees[prefix], event])
                / weighted_probability(trees[prefix])
            )
            for prefix, *event in iter_bit_contexts(text, depth)
        )

    docs = documents(spark, list(enumerate(texts)))
    scored = score_texts(
        docs, col("doc_id") % 2 == 0, depth, block_bytes=64, shard_keys=20
    )
    scored = scored.toArrow().sort_by("doc_id")
    assert scored["score"].to_pylist() == pytest.approx(
        [compute_expected_score(text) for text in texts]
    )
    unigram_scores = scored.select(
        ["n_tokens", "n_known", "train_tokens", "base_score"]
    )
    assert collect_tuples(unigram_scores) == list(
        compute_unigram_scores(texts, train_texts)
    )


def test_scores_are_independent_of_task_count(spark, monkeypatch):
    docs = documents(spark, [(seed, generate_text(seed, 50)) for seed in range(20)])
    expected = dict(collect_tuples(score_texts(docs).select("doc_id", "score")))
    monkeypatch.setattr("editpulse.llm.context_tree._GRAMS_PER_TASK", 50)
    assert dict(
        collect_tuples(score_texts(docs).select("doc_id", "score"))
    ) == pytest.approx(expected)


def test_untrained_model_scores_edge_case_rows_at_eight_bits_per_byte(spark):
    rows = make_edge_case_rows()
    scored = score_texts(documents(spark, rows), train=lit(None)).toArrow()
    expected_sizes = Counter(
        (id_, len((text or "").encode()) + 1, len(tokens(text))) for id_, text in rows
    )
    assert (
        Counter(collect_tuples(scored.select(["doc_id", "n_bytes", "n_tokens"])))
        == expected_sizes
    )
    assert scored["bits_per_byte"].to_pylist() == pytest.approx([8] * len(rows))


def test_empty_input(spark):
    assert score_texts(documents(spark, [])).count() == 0


def test_report_counts_all_tokens_and_compresses_held_out_texts(spark, recorded):
    docs = sorted(
        collect_tuples(read_corpus_table(spark, recorded).select("doc_id", "text"))
    )
    held_out_mask = [crc32(str(id_).encode()) % 7 == 2 for id_, _ in docs]
    train_texts = [
        text for (_, text), is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    scored = context_tree_scores(spark, recorded).toArrow().sort_by("doc_id")
    assert scored["held_out"].to_pylist() == held_out_mask
    unigram_scores = scored.select(
        ["n_tokens", "n_known", "train_tokens", "base_score"]
    )
    assert collect_tuples(unigram_scores) == list(
        compute_unigram_scores([text for _, text in docs], train_texts)
    )
    assert scored["bits_per_byte"].filter(held_out_mask).to_numpy().mean() < 2.6
