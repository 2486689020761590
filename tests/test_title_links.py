"""Tests that title linking preserves all pairs and scores at a low cost per pair."""

import random
from itertools import combinations

import pytest

from editpulse.models import title_links
from tests.captures import make_edits_df, event
from tests.comparison import collect_tuples
from tests.task_memory import measure_max_task_shuffle_rows


def test_pairs_sharing_common_token_are_not_shuffled_individually(spark):
    """Use synthetic pages from 40 projects, all edited within minutes with the same summary."""
    events = [
        event(
            f"12:{n // 60:02}:{n % 60:02}",
            f"site{n % 40}",
            chr(0x4E00 + n),
            user=str(n),
        )
        | {"comment": "update"}
        for n in range(600)
    ]
    edits_df = make_edits_df(spark, events)
    candidate_counts = []
    max_shuffle_rows = measure_max_task_shuffle_rows(
        spark,
        lambda: candidate_counts.append(
            title_links.build_link_candidates(edits_df).count()
        ),
    )
    assert candidate_counts == [sum(j - i < 40 for i, j in combinations(range(600), 2))]
    assert max_shuffle_rows <= 10 * len(events)
