"""Test importance weights, Gumbel top-k sampling, and selection on held-out labels."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from editpulse.llm.importance import fit_importance_model
from editpulse.llm.queries import (
    read_high_quality_ids,
    quality_resampling,
    read_corpus_table,
)
from tests.comparison import collect_sorted, collect_tuples
from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def grams(text):
    words = text.replace(",", " ,").split()
    return words + [
        (a, b) if a != b else "stutter" for a, b in zip([None, *words], words)
    ]


def test_weight_is_log_ratio_of_smoothed_models(spark):
    texts = ["a b, c", "a b b", "A c c c", "b, a"]
    n_buckets, smoothing = 1 << 16, 1e-4
    raw_counts, target_counts = (
        Counter(g for text in corpus for g in grams(text))
        for corpus in (texts, texts[:2])
    )

    def log_ratio(gram):
        raw_prob = (raw_counts[gram] + 1) / (raw_counts.total() + n_buckets)
        prior = smoothing * n_buckets
        return math.log(
            (target_counts[gram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    docs = documents(spark, list(enumerate(texts)))
    model = fit_importance_model(
        docs, ids(spark, [0, 1, 1, None, 77]), n_buckets, smoothing
    )
    actual = [
        row.log_weight for row in model.resample(docs).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        [sum(map(log_ratio, grams(text))) for text in texts], abs=1e-5
    )


def test_selects_exactly_top_k_keys_in_proportion_to_weights(spark):
    docs = documents(spark, [(n, "ab"[n % 2]) for n in range(40_000)])
    targets = docs.where("doc_id % 2 = 0 OR doc_id % 4 = 1")
    model = fit_importance_model(docs, targets, n_buckets=1000, smoothing=1)
    resampled = (
        model.resample(docs, k=1500)
        .toPandas()
        .sort_values("sample_key", ascending=False)
    )
    assert resampled["selected"].tolist() == [True] * 1500 + [False] * 38_500
    by_parity = resampled.groupby(resampled["doc_id"] % 2).agg(
        {"log_weight": "first", "selected": "sum"}
    )
    odds = math.exp(by_parity["log_weight"][0] - by_parity["log_weight"][1])
    assert odds > 3
    assert by_parity["selected"][0] / by_parity["selected"][1] == pytest.approx(
        odds, rel=0.2
    )


def test_keep_selected_matches_resample_on_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(n, generate_text(n, 60)) for n in range(40)]
    docs = documents(spark, rows)
    model = fit_importance_model(docs, ids(spark, range(20)))
    filtered = model.keep_selected(docs.repartition(5), k=25).toArrow()
    assert_columns_unchanged(filtered)
    selected_ids = model.resample(docs, k=25).where("selected").select("doc_id")
    assert (
        collect_sorted(filtered.select(["doc_id"])) == collect_sorted(selected_ids)
        and 25 <= len(filtered) <= 27
    )


def test_selects_all_non_blank_texts_without_targets(spark):
    docs = documents(spark, make_edge_case_rows())
    resampled = fit_importance_model(docs, ids(spark, [])).resample(docs)
    expected = [
        (id_, bool((text or "").strip())) for id_, text in make_edge_case_rows()
    ]
    assert collect_sorted(resampled.select("doc_id", "selected")) == collect_sorted(
        expected
    )


def test_drops_texts_with_marker_words_regardless_of_length_or_inflection(spark):
    # "grumblex" is a made-up insult, here with a different suffix in every text.
    def make_toxic_text(n, n_words):
        return replace_words(
            generate_text(n, n_words), range(7, n_words, 40), mark=f"grumblex{n}y"
        )

    clean_rows = [(n, generate_text(n, 200)) for n in range(150)] + [
        (150, generate_text(150, 20_000))
    ]
    toxic_rows = [(n, make_toxic_text(n, 200)) for n in range(200, 240)] + [
        (240, make_toxic_text(240, 20_000))
    ]
    single_mention_rows = [(300, f"{generate_text(300, 2000)} grumblex")]
    docs = documents(spark, clean_rows + toxic_rows + single_mention_rows)
    unwanted_ids = ids(spark, [*range(200, 220), 200, None, 999])
    model = fit_importance_model(
        docs, ids(spark, [*range(100), 200]), unwanted_ids=unwanted_ids
    )
    assert collect_sorted(
        model.keep_selected(docs).select("doc_id", "text")
    ) == collect_sorted(clean_rows + single_mention_rows)
    assert model.resample(documents(spark, make_edge_case_rows())).count() == len(
        make_edge_case_rows()
    )


def test_unwanted_examples_without_shared_marker_words_have_no_effect(spark):
    docs = documents(
        spark,
        [(n, generate_text(n, 200)) for n in range(100)] + [(100, "again " * 500)],
    )
    target_ids = ids(spark, range(60))
    unwanted_ids = ids(spark, range(80, 101))
    baseline_model = fit_importance_model(docs, target_ids)
    model_with_unwanted = fit_importance_model(
        docs, target_ids, unwanted_ids=unwanted_ids
    )
    assert collect_sorted(model_with_unwanted.resample(docs)) == collect_sorted(
        baseline_model.resample(docs)
    )


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, recorded):
    docs, labels = (
        read_corpus_table(spark, recorded, name) for name in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 2 = 1")
    held_out_labels = labels.where("doc_id % 2 = 0 AND quality = 1")
    model = fit_importance_model(
        docs,
        train_labels.where("quality = 1"),
        unwanted_ids=train_labels.where("toxic = 1"),
    )
    by_toxicity = model.resample(docs).join(held_out_labels, "doc_id").groupBy("toxic")
    selection_rates = dict(
        collect_tuples(by_toxicity.agg(avg(col("selected").cast("int"))))
    )
    assert selection_rates[0] > 0.98 and selection_rates[1] < 0.2


def test_empty_input(spark):
    docs = documents(spark, [])
    assert fit_importance_model(docs, ids(spark, [1])).resample(docs).count() == 0


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, recorded):
    docs = read_corpus_table(spark, recorded)
    is_held_out = col("doc_id") % 2 == 0
    model = fit_importance_model(
        docs, read_high_quality_ids(spark, recorded).where(~is_held_out)
    )
    labels = read_corpus_table(spark, recorded, "labels").where(
        is_held_out & (col("toxic") == 0)
    )
    for resampled in (model.resample(docs), quality_resampling(spark, recorded)):
        by_quality = resampled.join(labels, "doc_id").groupBy("quality")
        selection_rates = dict(
            collect_tuples(by_quality.agg(avg(col("selected").cast("int"))))
        )
        assert selection_rates[1] > 0.98 and selection_rates[0] < 0.3
