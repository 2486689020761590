"""Test the pipeline end to end on a corpus with one bad document for each filter stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def write_corpus(spark, folder, rows, high_quality_ids, benchmark_items):
    labels = [(id_, 1, 0) for id_ in high_quality_ids]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def inputs(monkeypatch):
    """Record the document ids and columns passed to each stage."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def apply(spark, docs, folder):
            stage_inputs[name] = [
                row.doc_id for row in docs.select("doc_id").collect()
            ], docs.columns
            return stage(spark, docs, folder)

        return name, apply

    stages = [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_drops_its_bad_document_and_keeps_clean_documents(
    spark, tmp_path, inputs
):
    clean_rows = [(n, generate_text(100 + n, 150), "north") for n in range(120)]
    benchmark_item = generate_text(7, 30)
    greek_text = "".join(random.Random(1).choices("αβγδεζηθ ", k=300))
    bad_rows = [
        (500, "$$$ ### !!! " * 3000, "north"),
        (501, greek_text, None),
        (502, replace_words(clean_rows[0][1], [70]), "north"),
        (503, f"{generate_text(8, 100)} {replace_words(benchmark_item, [4])}", "north"),
    ]
    rows = clean_rows + bad_rows + make_edge_case_rows(long_words=20_000)
    folder = write_corpus(
        spark, tmp_path, rows, [*range(80), 501], [(1, benchmark_item)]
    )
    encoded = corpus_pipeline.run(spark, folder).collect()

    for stage_index, (ids, columns) in enumerate(inputs.values()):
        assert set(ids) & set(range(600)) == {
            *range(120),
            *range(500 + stage_index, 504),
        }
        assert columns == documents(spark, []).columns
    assert inputs["bpe"][0].count(9100) == 2 and 9000 not in inputs["language"][0]
    assert len(encoded) == len(inputs["bpe"][0])
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )
