"""Test language identification on held-out, unknown-language and edge-case texts."""

import random

import pytest

from editpulse.llm.language_id import fit_language_model
from editpulse.llm.queries import document_languages, read_corpus_table
from tests.comparison import collect_sorted, collect_tuples
from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model in which the language ``mixed`` has two scripts and some mislabelled examples."""
    styles = [("south", "south")] * 10 + [("north", "mixed"), ("east", "mixed")] * 5
    styles = [*styles, ("south", "mixed")] * 10
    rows = [
        (n, generate_text(n, 10 + n % 150, style), lang)
        for n, (style, lang) in enumerate(styles)
    ]
    invalid_rows = [
        (None, None, "south"),
        (1, "12 34", "digits"),
        (2, "ελληνικά", None),
    ]
    return fit_language_model(
        documents(spark, rows + invalid_rows), examples_per_language=100
    )


def predict_languages(spark, model, texts):
    labelled = model.label(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    return collect_tuples(labelled.select("lang_pred", "rejected"))


def test_classifies_unseen_texts_of_any_length(spark, model):
    language_by_style = {"south": "south", "north": "mixed", "east": "mixed"}
    cases = [(style, n) for style in language_by_style for n in (4, 30, 400, 30_000)]
    predictions = predict_languages(
        spark, model, [generate_text(5000 + n, n, style).title() for style, n in cases]
    )
    assert predictions == [(language_by_style[style], False) for style, _ in cases]
    assert model.languages.count("mixed") > 1


def test_unknown_languages_are_rejected_but_assigned_a_known_label(spark, model):
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=600))
    predictions = predict_languages(
        spark, model, ["αυτό είναι ένα ελληνικό κείμενο " * 9, "中文" * 80, noise]
    )
    assert all(
        rejected and language in ("south", "mixed")
        for language, rejected in predictions
    )


def test_edge_case_predictions_are_independent_of_batching(spark, model):
    rows = [*make_edge_case_rows(), (1, "123 … 😀")]
    columns = "doc_id", "text", "lang_pred", "score", "rejected"
    predictions = collect_sorted(
        model.label(documents(spark, rows, 1)).select(*columns)
    )
    assert predictions == collect_sorted(
        model.label(documents(spark, rows, 7)).select(*columns)
    )
    assert len(predictions) == len(rows)
    for _, text, language, score, rejected in predictions:
        if any(map(str.isalpha, text or "")):
            assert language != "und" and 0 <= score <= 1
        else:
            assert (language, score, rejected) == ("und", 0, True)
    filtered = model.drop_rejected(documents(spark, rows)).toArrow()
    assert_columns_unchanged(filtered)
    assert collect_sorted(filtered.select(["doc_id", "text"])) == collect_sorted(
        [row[:2] for row in predictions if not row[4]]
    )


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert predict_languages(spark, untrained_model, ["abc", "1"]) == [
        ("und", False),
        ("und", True),
    ]
    assert untrained_model.label(documents(spark, [])).collect() == []


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "same", "b"), (2, "same", "a")] * 2)
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("a", False)]


def test_report_held_out_accuracy(spark, recorded):
    ground_truth = read_corpus_table(spark, recorded).select("doc_id", "lang")
    report = document_languages(spark, recorded)
    held_out = report.where("held_out").join(ground_truth, "doc_id").toPandas()
    assert 0.2 < len(held_out) / ground_truth.count() < 0.3
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.95
    assert held_out["rejected"].mean() < 0.05
