"""Models are evaluated on held-out data, and their features must be free of target leakage."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from editpulse.models import bots, forecast, revert_risk, title_links
from editpulse.models.allocation import fit_lda
from editpulse.models.rhythms import cluster_hourly_profiles
from tests.captures import make_edits_df, event, make_events_df
from tests.comparison import collect_sorted, plain, collect_tuples


def compute_roc_auc(scored_df, label_col, score_col):
    pdf = plain(scored_df.select(label_col, score_col)).to_pandas()
    assert pdf[score_col].between(0, 1).all()
    n_positives = pdf[label_col].sum()
    rank_sum = pdf[score_col].rank()[pdf[label_col]].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(pdf) - n_positives)
    )


def sum_squared_errors(rows):
    return sum((actual - expected) ** 2 for *_, actual, expected in rows)


def collect_features(examples):
    return collect_sorted(examples.select(vector_to_array("features")))


def clock(minute, second=0):
    return f"{minute // 60:02}:{minute % 60:02}:{second:02}"


def test_bot_features_exclude_bot_flag_and_username(spark):
    events = [event("12:00", user="SweeperBot", bot=True), event("12:00", user="ada")]
    first, second = collect_features(
        bots.build_editor_day_examples(make_events_df(spark, events))
    )
    assert first == second


def test_model_trained_on_empty_data_gives_neutral_score_after_reload(spark, tmp_path):
    examples = bots.build_editor_day_examples(make_events_df(spark, [event("12:00")]))
    bots.train_bot_model(examples.limit(0)).save(str(tmp_path / "model"))
    loaded_model = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert collect_tuples(
        bots.score_editors(examples, loaded_model).select("bot_score")
    ) == [(0.5,)]


def test_risk_features_do_not_change_with_later_edits(spark):
    original_edit = event("12:00", user="192.0.2.7", length={"old": 900, "new": 5})
    reverting_edit = event("12:10", length={"old": 5, "new": 900})
    unreverted_df, reverted_df = (
        revert_risk.build_edit_examples(make_edits_df(spark, events)).where(
            "length_old = 900"
        )
        for events in ([original_edit], [original_edit, reverting_edit])
    )
    assert collect_tuples(
        unreverted_df.select("reverted").union(reverted_df.select("reverted"))
    ) == [(False,), (True,)]
    assert collect_features(unreverted_df) == collect_features(reverted_df)


def test_forecast_features_come_from_earlier_hours_only(spark):
    noon_epoch_hour = 473_364
    past = [event("09:30"), event("11:59:59"), event("11:00", "de")]
    future = [
        event("12:00"),
        event("12:30", "de"),
        event("13:00"),
        event("12:00", "newcomer"),
    ]
    past_only_df, with_future_df = (
        forecast.build_hourly_examples(
            make_edits_df(spark, events), range(noon_epoch_hour, noon_epoch_hour + 1)
        ).where("wanted")
        for events in (past, past + future)
    )
    assert collect_sorted(with_future_df.select("project", "edits", "last")) == [
        ("de", 1, 1),
        ("en", 1, 1),
    ]
    assert collect_features(past_only_df) == collect_features(with_future_df)


@pytest.mark.parametrize("peaks", [(3, 3), (3, 3, 15)])
def test_cluster_count_is_capped_at_distinct_hourly_profiles(spark, peaks):
    events = [event(f"{peak:02}:00", f"site{n}") for n, peak in enumerate(peaks)] * 24
    rows = collect_tuples(
        cluster_hourly_profiles(make_edits_df(spark, events)).select(
            "cluster_id", "distance"
        )
    )
    assert set(rows) == {(cluster, 0.0) for cluster in range(len(set(peaks)))}


def test_fit_lda_matches_spark_ml_em_topics(spark, tmp_path):
    rng = random.Random(0)
    word_counts = (
        {word: rng.randint(1, 4) for word in rng.sample(range(50), 9)}
        for _ in range(30)
    )
    corpus = spark.createDataFrame(
        [(Vectors.sparse(64, row),) for row in word_counts], ["features"]
    )
    priors = {"docConcentration": [1.01], "topicConcentration": 1.001}
    expected = (
        LDA(k=3, optimizer="em", maxIter=4, seed=0, **priors).fit(corpus).topicsMatrix()
    )
    fit_lda(corpus, n_words=64, n_topics=3, steps=4).save(f"{tmp_path}/model")
    actual = LocalLDAModel.load(f"{tmp_path}/model").topicsMatrix()
    np.testing.assert_allclose(actual.toArray(), expected.toArray(), rtol=1e-9)


def test_distinct_summary_feature_does_not_saturate_at_high_cardinality(spark):
    events = [
        event("12:00", user=str(n), comment=str(k))
        for n in (500, 5000)
        for k in range(n)
    ]
    examples = bots.build_editor_day_examples(make_events_df(spark, events))
    low_log_count, high_log_count = sorted(
        features[-2] for (features,) in collect_features(examples)
    )
    assert np.exp(high_log_count - low_log_count) == pytest.approx(10, rel=0.35)


def test_dissimilar_titles_are_all_paired_by_editor_word_and_crowd_evidence(spark):
    """Use 30 synthetic pages about one story whose titles have no characters in common."""
    pages = [(f"site{n:02}", chr(0x4E00 + n) * 3) for n in range(30)]
    events = [
        event(
            clock(720 + k, n), *page, user=f"{n} {k}" if k else "envoy", comment="quake"
        )
        for (n, page), k in product(enumerate(pages), range(3))
    ]
    candidates = title_links.build_link_candidates(make_edits_df(spark, events))
    evidence_cols = "editor_evidence", "word_evidence", "crowd_evidence"
    actual = candidates.select(
        candidates.a.project, candidates.b.project, *evidence_cols
    ).collect()
    expected = [(a[0], b[0], *[1 / 29] * 3) for a, b in combinations(pages, 2)]
    assert sorted(map(tuple, actual)) == expected


def test_repeat_edits_generate_candidates_without_crowd_evidence(spark):
    """Use synthetic pages whose activity only overlaps hours after their editors' first edits."""
    later_edits = [
        ("en", "Aaa", "ada", "eruption"),
        ("fr", "Bbb", "bob", "eruption"),
        ("en", "Ccc", "cy", None),
        ("fr", "Ddd", "cy", None),
        ("en", "Eee", "eve", None),
        ("fr", "EEE", "fay", None),
    ]
    events = []
    for project, title, user, comment in later_edits:
        first_edit_time = "01:00" if project == "en" else "05:00"
        events.append(
            event(
                first_edit_time,
                project,
                title,
                user=user,
                comment="eruption" * (user == "ada"),
            )
        )
        events += [
            event(f"12:0{n}", project, title, user=user, comment=comment)
            for n in range(3)
        ]
    candidates = title_links.build_link_candidates(make_edits_df(spark, events))
    title_cols = candidates.a.page_title.alias(
        "title_a"
    ), candidates.b.page_title.alias("title_b")
    assert collect_sorted(
        candidates.select(
            *title_cols, "editor_evidence", "word_evidence", "crowd_evidence"
        )
    ) == [
        ("Aaa", "Bbb", 0, 1, 0),
        ("Ccc", "Ddd", 1, 0, 0),
        ("Eee", "EEE", 0, 0, 0),
    ]
