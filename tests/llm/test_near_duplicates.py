"""Test DartMinHash estimates, and check duplicate classes against an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from editpulse.llm.arrays import lengths_to_offsets
from editpulse.llm.dart_minhash import (
    WeightedSets,
    extract_shingles,
    compute_signatures,
    weighted_jaccard,
)
from editpulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from editpulse.operators import skew
from editpulse.session import configured
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def compute_shingle_weights(text):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))
    )
    return Counter({shingle: count.bit_length() for shingle, count in counts.items()})


def compute_weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def brute_force_duplicate_classes(rows):
    weights = {id_: compute_shingle_weights(text) for id_, text in rows}
    classes = {id_: {id_} for id_ in weights}
    for a, b in combinations(weights, 2):
        if (
            b not in classes[a]
            and compute_weighted_jaccard(weights[a], weights[b]) >= 0.8
        ):
            merged = classes[a] | classes[b]
            classes.update(dict.fromkeys(merged, merged))
    return [
        (id_, min(members), len(members), id_ != min(members))
        for id_, members in classes.items()
    ]


def make_weighted_sets(*weights):
    elements = np.concatenate([np.flatnonzero(vector) for vector in weights]).astype(
        np.uint64
    )
    positive_weights = [vector[vector > 0] for vector in weights]
    return WeightedSets(
        elements,
        np.concatenate(positive_weights),
        lengths_to_offsets([*map(len, positive_weights)]),
    )


@pytest.mark.parametrize("size", [1, 7, 3000])
@pytest.mark.parametrize("scale", [0.3, 1, 5000])
def test_signature_match_rate_estimates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    a = scale * (0.2 + rng.exponential(size=size))
    b = a * np.append(1.5, rng.choice([0, 0.5, 1, 1, 1, 3], size - 1))
    signature_a, signature_b = compute_signatures(make_weighted_sets(a, b), 4096)
    jaccard = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(jaccard, abs=0.03)


def test_signatures_are_fully_populated_and_independent_of_batching():
    texts = pa.array([generate_text(seed, seed) for seed in range(60)])
    batched = compute_signatures(extract_shingles(texts, 5), 160)
    unbatched = [
        compute_signatures(extract_shingles(texts[i : i + 1], 5), 160)[0]
        for i in range(len(texts))
    ]
    np.testing.assert_array_equal(batched, unbatched)
    assert batched.all()


def test_similarities_are_exact():
    text = generate_text(1, 60)
    texts = [
        text,
        text.upper(),
        replace_words(text, [7]),
        f"{text} {text}",
        "a b",
        *EDGE_CASE_TEXTS[1:5],
    ]
    left, right = zip(*combinations(texts, 2))
    expected = [
        compute_weighted_jaccard(compute_shingle_weights(a), compute_shingle_weights(b))
        for a, b in zip(left, right)
    ]
    actual = weighted_jaccard(
        extract_shingles(pa.array(left), 5), extract_shingles(pa.array(right), 5)
    )
    assert actual.tolist() == expected


def test_duplicate_classes_match_brute_force(spark):
    original = generate_text(1, 200)
    shared_prefix = generate_text(2, 120)
    chain_base = generate_text(3, 200)
    texts = [original] * 30 + [replace_words(original, [pos]) for pos in range(40)]
    texts += [replace_words(original, range(pos, 200, 30)) for pos in range(10)]
    texts += [f"{shared_prefix} {generate_text(100 + n, 6 + n)}" for n in range(50)]
    texts += [replace_words(chain_base, range(0, 30 * n, 10)) for n in range(7)]
    # One pair exactly at the similarity threshold, and one just below it.
    texts += [
        generate_text(4, 84),
        generate_text(4, 104),
        generate_text(5, 83),
        generate_text(5, 104),
    ]
    rows = list(
        enumerate(reversed(texts + [generate_text(seed, 80) for seed in range(10, 30)]))
    )
    assert collect_sorted(
        find_duplicate_classes(documents(spark, rows))
    ) == collect_sorted(brute_force_duplicate_classes(rows))


def test_finds_duplicate_pairs_that_do_not_match_initial_pivots(spark):
    # With one LSH band of size 1, most texts collide only in the shared prefix's bucket.
    shared_prefix = generate_text(1, 300)
    texts = [f"{shared_prefix} {generate_text(100 + n, 45)}" for n in range(45)]
    rows = list(enumerate(texts + [text.upper() for text in texts]))
    actual = find_duplicate_classes(
        documents(spark, rows), SimilarityConfig(n_bands=1, band_size=1)
    )
    assert collect_sorted(actual) == collect_sorted(
        [(id_, id_ % 45, 2, id_ >= 45) for id_, _ in rows]
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with the default settings, and again with broadcast joins disabled."""
    settings = {}
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, settings):
        yield


def test_deduplicates_edge_case_rows_to_one_per_class(spark, either_join):
    rows = make_edge_case_rows()
    near_duplicates = [
        (9200, replace_words(generate_text(1, 100_000), [5])),
        (None, generate_text(3, 30).upper()),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, rows + near_duplicates)
    ).toArrow()
    assert_columns_unchanged(deduplicated)
    expected = {row for row in rows if row[0] == 9000 or (row[1] or "").strip()}
    assert collect_sorted(deduplicated.select(["doc_id", "text"])) == collect_sorted(
        list(expected)
    )


def test_empty_input(spark):
    assert find_duplicate_classes(documents(spark, [])).count() == 0
