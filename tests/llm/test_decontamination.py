"""Test pigeonhole matching against a full dynamic-programming edit distance."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from editpulse.llm.decontamination import (
    MatchTolerance,
    find_best_passage,
    drop_contaminated,
    flag_contaminated,
)
from editpulse.llm.queries import benchmark_contamination, read_corpus_table
from tests.comparison import collect_sorted, get_physical_plan, collect_tuples
from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def compute_reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != text_symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_passage(pattern, text) == compute_reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(("percent", "index_bytes"), [(0, 1000), (20, 150), (45, 1000)])
def test_flag_contaminated_matches_reference(spark, monkeypatch, percent, index_bytes):
    monkeypatch.setattr("editpulse.llm.decontamination.INDEX_BYTES", index_bytes)
    rng = random.Random(percent)
    items = [rng.choices("abcdef", k=n) for n in (5, 6, 9, 14, 20, 33, 70)]
    texts = []
    for _ in range(120):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words) // 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abx", k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices("abcdef", k=rng.choice([0, 25])) + words * rng.randint(1, 2)
        )

    def find_expected_matches(text):
        candidates = [
            (*compute_reference_edit_distance(item, text), id_, len(item))
            for id_, item in enumerate(items)
        ]
        return sorted(
            (distance, id_, n, end)
            for distance, end, id_, n in candidates
            if 100 * distance <= percent * n
        )

    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    flagged = flag_contaminated(docs, benchmark_df, MatchTolerance(percent / 100))
    actual = {row.doc_id: [*map(tuple, row.matches)] for row in flagged.collect()}
    assert flagged.columns == [*docs.columns, "contaminated"]
    assert actual == {
        id_: find_expected_matches(text) for id_, text in enumerate(texts)
    }


def test_drops_fuzzy_matches_and_keeps_edge_case_rows(spark):
    item = generate_text(7, 30, "south")
    chinese_item = "今天的天气很好我们去公园散步吧"
    items = [(1, item), (1, item), (None, chinese_item), (2, None), (3, ""), (4, "a")]
    contaminated_rows = [
        (1, f"{generate_text(8, 100_000)} {replace_words(item, [0, 9, 17])}"),
        (2, "“" + item.upper().replace(" ", ", —\n") + "”"),
        (3, "他说：今天的天气真好，我们去公园散步吧。"),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (4, replace_words(item, range(0, 28, 4))),
        (5, item[: len(item) // 2]),
    ]
    filtered = drop_contaminated(
        documents(spark, contaminated_rows + clean_rows), benchmark(spark, items)
    ).toArrow()
    assert_columns_unchanged(filtered)
    assert collect_sorted(filtered.select(["doc_id", "text"])) == collect_sorted(
        clean_rows
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    flagged = flag_contaminated(documents(spark, rows), benchmark(spark, []))
    assert collect_tuples(flagged.select("matches", "contaminated")) == [([], False)]


def test_report_flags_all_exact_matches_in_one_pass(spark, recorded):
    items = [
        text.split()
        for _, text in collect_tuples(read_corpus_table(spark, recorded, "benchmark"))
    ]
    docs = collect_tuples(read_corpus_table(spark, recorded).select("doc_id", "text"))
    normalized = {id_: " ".join(text.split()) for id_, text in docs}
    exact_match_ids = {
        id_ for id_ in normalized for item in items if " ".join(item) in normalized[id_]
    }
    report = benchmark_contamination(spark, recorded)
    flagged_ids = {row.doc_id for row in report.collect() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )
    plan = get_physical_plan(report, "simple")
    assert "Exchange" not in plan and plan.count("over_slices(") == 1
