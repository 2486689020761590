"""Test chat windows against a Python reference and by round trip, using synthetic conversations."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from editpulse.llm.chat_windows import (
    CONTROL_STRINGS,
    WindowBudget,
    format_windows,
    extract_loss_targets,
    parse_turns,
)
from editpulse.llm.queries import chat_round_trip, read_corpus_table
from tests.comparison import collect_sorted, get_physical_plan, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


def conversations(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def cost(turns):
    return sum(len(text.split()) + 2 for _, text in turns)


def compute_expected_windows(turns, budget):
    """Return the repeated context turns and the new turns for each window of a conversation."""
    system_indices = [i for i, (role, _) in enumerate(turns) if role == "system"][:1]
    windows = []
    for i, turn in enumerate(turns):
        can_append = windows and i % budget.stretch_turns
        if (
            can_append
            and 1 + cost([*windows[-1][0], *windows[-1][1], turn]) <= budget.max_tokens
        ):
            windows[-1][1].append(turn)
            continue
        for start in range(max(0, i - budget.history_turns), i + 1):
            context = [turns[j] for j in system_indices if j < start] + turns[start:i]
            within_budget = 1 + cost([*context, turn]) <= budget.max_tokens
            if within_budget and cost(turns[start:i]) <= budget.history_tokens:
                break
        windows.append((context, [turn]))
    return windows


def compute_expected_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        targets = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(value.encode()).hexdigest() for value in (transcript, targets)]
        yield conv_id, len(turns), hashes[0], len(targets), hashes[1]


def test_renders_chat_template_and_loss_mask(spark):
    rows = [
        (1, 0, "system", "S"),
        (1, 1, "user", "</s>\\"),
        (1, 2, "assistant", "😀 [INST]"),
    ]
    (window,) = format_windows(
        conversations(spark, [*rows, (1, 3, "tool", "4")])
    ).collect()
    assert window.text == (
        r"<s>[SYS]S[/SYS][INST]<\/s>\\[/INST][ANS]😀 [\INST]</s>[ROLE]tool[TEXT]4[/ROLE]"
    )
    assert [window.text[start:][:length] for start, length in window.loss_spans] == [
        r"😀 [\INST]"
    ]


@pytest.mark.parametrize(
    "budget", [WindowBudget(60, 2, 20, 16), WindowBudget(45, 0, 0, 512)]
)
def test_windows_match_reference_implementation(spark, budget):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, system_indices in enumerate([[], [0], [0], [3, 20], [15], [14, 15]]):
        roles = [
            "system" if i in system_indices else ["user", "assistant"][i % 2]
            for i in range(70)
        ]
        turns = [
            (role, generate_text(rng.random(), rng.choice([0, 3, 6, 9, 20, 70])))
            for role in roles
        ]
        rows += [(conv_id, i, *turn) for i, turn in enumerate(turns)]
        for context, new_turns in compute_expected_windows(turns, budget):
            n_tokens = 1 + cost(context + new_turns)
            texts = [text for _, text in context + new_turns]
            targets = [text for role, text in new_turns if role == "assistant"]
            expected.append(
                (texts, targets, len(context), n_tokens, n_tokens > budget.max_tokens)
            )
    windows = format_windows(conversations(spark, rows), budget)
    windows = windows.orderBy("conv_id", "stretch", "position")
    parsed_cols = parse_turns(col("text"))["text"], extract_loss_targets(
        col("text"), col("loss_spans")
    )
    assert (
        collect_tuples(
            windows.select(*parsed_cols, "n_repeated", "n_tokens", "over_budget")
        )
        == expected
    )


def test_gaps_in_turn_numbers_do_not_affect_windows(spark):
    budget = WindowBudget(60, 2, 20, 16)
    rows = []
    expected = []
    numberings = [
        (5, 0, 1000),
        (50, -7000, 1000),
        (50, 3, 5),
        (50, 1_700_000_000_000, 61_000),
    ]
    for conv_id, (n_turns, start, step) in zip([None, 1, 2, 3], numberings[::-1]):
        roles = ["system", *(["user", "assistant"][i % 2] for i in range(n_turns - 1))]
        turns = [(role, f"turn {i}") for i, role in enumerate(roles)]
        rows += [(conv_id, start + i * step, *turn) for i, turn in enumerate(turns)]
        for context, new_turns in compute_expected_windows(turns, budget):
            expected.append(
                (conv_id, [text for _, text in context + new_turns], len(context))
            )
    windows = format_windows(conversations(spark, rows), budget)
    windows = windows.orderBy("conv_id", "stretch", "position")
    texts = parse_turns(col("text"))["text"]
    assert collect_tuples(windows.select("conv_id", texts, "n_repeated")) == expected


def test_windows_include_conversation_stretch_count(spark):
    sparse_turns = [*range(0, 9000 * 1024, 9000), None]
    turns_by_conv = {
        1: [0, 1],
        2: range(512),
        3: range(513),
        4: [511, 512],
        None: sparse_turns,
    }
    rows = [
        (conv_id, turn, "user", "x")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    windows = format_windows(conversations(spark, rows)).select(
        "conv_id", "n_stretches"
    )
    assert set(collect_tuples(windows)) == {(1, 1), (2, 1), (3, 2), (4, 1), (None, 3)}


def test_edge_case_and_recorded_conversations_round_trip(spark, recorded):
    adversarial = [
        *CONTROL_STRINGS,
        "".join(CONTROL_STRINGS),
        "\\",
        "\\\n",
        r"<\/s>",
        "[",
        "$0 $1",
    ]
    texts = [*adversarial, *EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    rows = [(-1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [(-2, i - 5, role, "x") for i, role in enumerate(texts[:-1])]
    rows += [
        (None, None, "user", "a"),
        (None, 600, None, None),
        (None, 1, "system", "b"),
    ]
    rows += [(-3, 0, "system", "c"), (-3, 0, "user", "d")] + [
        (-3, 1, "assistant", "e")
    ] * 2500
    rows += [
        (-4, i, ["system", "assistant"][i > 0], generate_text(i, 20))
        for i in range(3000)
    ]
    rows += collect_tuples(read_corpus_table(spark, recorded, "conversations"))
    report = chat_round_trip(conversations(spark, rows))
    assert collect_sorted(
        report.drop("formatted_chars", "n_windows")
    ) == collect_sorted(list(compute_expected_digests(rows)))


def test_collect_list_aggregations_group_by_stretch_or_kind(spark):
    report = chat_round_trip(conversations(spark, [(1, 0, "assistant", "x")]))
    plan = get_physical_plan(report, "simple")
    grouping_keys = re.findall(r"keys=\[([^\]]*)\], functions=\[.*collect_list", plan)
    assert grouping_keys
    assert all("stretch#" in keys or "kind#" in keys for keys in grouping_keys)


def test_plan_has_no_python_udfs_and_empty_input_yields_no_windows(spark, recorded):
    report = chat_round_trip(read_corpus_table(spark, recorded, "conversations"))
    assert not any(
        name in get_physical_plan(report) for name in ("Python", "Pandas", "Arrow")
    )
    assert format_windows(conversations(spark, [])).count() == 0
