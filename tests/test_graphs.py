"""Compare iterative and tiled operators with brute force, using small sizes to force many chunks."""

import random
import re
from collections import Counter, defaultdict
from datetime import UTC, timedelta

import numpy as np
import pytest

from editpulse.operators.graphs import bipartite_core, connected_components, page_rank
from editpulse.operators.project_ties import compute_activity_correlation
from editpulse.operators.renames import resolve_rename_chains
from editpulse.plans.definitions import EDIT_CTES
from editpulse.plans.editors import coediting_core, coediting_groups
from editpulse.plans.projects import ACTIVITY_CORRELATION_SQL
from editpulse.sources.captures import read_edits
from tests.captures import at, make_edits_df, event, write_capture
from tests.comparison import (
    assert_same_rows,
    collect_sorted,
    get_physical_plan,
    run_sql,
    collect_tuples,
)


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


def find_bipartite_core(edges, min_degree):
    while True:
        left_degree, right_degree = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        remaining_edges = {
            (a, b)
            for a, b in edges
            if min(left_degree[a], right_degree[b]) >= min_degree
        }
        if len(remaining_edges) == len(edges):
            return [(a, b, left_degree[a], right_degree[b]) for a, b in edges]
        edges = remaining_edges


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1_000, n) for n in range(1_001, 1_200)]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(180)
    ]
    edges += [(5_000, 5_000), (1, 0)]
    nodes_by_label = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, label in collect_tuples(
        connected_components(edges_df, chunk_edges=50).select("node", "label")
    ):
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_bipartite_core_cascades_removals_across_chunks(spark):
    core_edges = {(a, b) for a in range(4) for b in range(4)}
    tail_edges = {(n, n + step) for n in range(3, 8) for step in (0, 1)}
    edges_df = spark.createDataFrame(sorted(core_edges | tail_edges), "a long, b long")
    assert collect_sorted(
        bipartite_core(edges_df, 2, chunk_edges=13).select("a", "b")
    ) == collect_sorted(list(core_edges))


def test_bipartite_core_prunes_long_path_in_few_iterations(spark):
    path_df = spark.range(20_000).selectExpr(
        "id AS a", "explode(array(id, id + 1)) AS b"
    )
    cycle_df = spark.range(-2, 0).selectExpr("id AS a", "explode(array(-2L, -1L)) AS b")
    assert collect_sorted(
        bipartite_core(path_df.union(cycle_df), 2).select("a", "b")
    ) == collect_sorted(cycle_df)


def test_coediting_groups_match_transitive_closure_of_editor_pairs(spark, recorded):
    edges = run_sql(
        recorded,
        f"""WITH {EDIT_CTES}, human AS (FROM edits WHERE bot IS NOT TRUE)
        SELECT DISTINCT a.editor AS a, b.editor AS b FROM human a JOIN human b USING (page_title)
        WHERE a.editor < b.editor AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 600000000""",
    )
    groups = find_connected_components(collect_tuples(edges))
    expected = [
        (editor, min(group), len(group)) for group in groups for editor in group
    ]
    assert collect_sorted(coediting_groups(spark, recorded)) == collect_sorted(expected)


def test_coediting_links_edits_at_most_ten_minutes_apart(spark, tmp_path):
    events = [
        event("12:09:00", user="～"),
        event("12:19:00", "de", user="\U0001f9ed"),
        event("12:29:00.000001", user="late"),
        event("12:25:00", user="bridge", bot=True),
        event("12:25:00", user=None),
        *(event("12:25:00", title=None, user=user) for user in ("late", "～")),
    ]
    groups = coediting_groups(spark, write_capture(tmp_path, edit_events=events))
    assert sorted(collect_tuples(groups)) == [("～", "～", 2), ("\U0001f9ed", "～", 2)]


def test_coediting_core_matches_reference_implementation(spark, awkward):
    edges = run_sql(
        awkward,
        """SELECT DISTINCT "user", title FROM edit_events
        WHERE bot IS NOT TRUE AND "user" IS NOT NULL AND title IS NOT NULL""",
    )
    expected = find_bipartite_core(collect_tuples(edges), 3)
    assert expected
    assert collect_sorted(coediting_core(spark, awkward)) == collect_sorted(expected)


def test_page_rank_matches_power_iteration_with_dangling_nodes(spark):
    weights = np.array([[0, 2, 1, 0], [0, 0, 5, 0], [0, 0, 0, 0], [1, 0, 0, 0]])
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(4, 0.25) for row in weights]
    )
    expected = np.full(4, 0.25)
    for _ in range(3):
        expected = 0.3 / 4 + 0.7 * expected @ transition_matrix
    edges = [(*pair, int(weight)) for pair, weight in np.ndenumerate(weights) if weight]
    ranks = page_rank(
        spark.range(4).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
        steps=3,
        damping=0.7,
    )
    assert [rank for _, rank in sorted(collect_tuples(ranks))] == pytest.approx(
        expected
    )


def test_long_cyclic_rename_chain_resolves_to_original_title(spark):
    start = at("00:00").replace(tzinfo=UTC)
    step = timedelta(minutes=25)
    renames = [("en", start + n * step, str(n), str((n + 1) % 70)) for n in range(70)]
    schema = "project string, ts timestamp, from_title string, to_title string"
    chains = resolve_rename_chains(spark.createDataFrame(renames, schema)).orderBy("ts")
    assert collect_tuples(chains.select("final_title", "hops")) == [
        ("0", 70 - n) for n in range(70)
    ]
    assert not re.search(
        r"sizeInBytes=[\d.]+E", get_physical_plan(chains, "cost")
    ), "runaway estimate"


def test_tiled_correlation_matches_sql(spark, awkward):
    tiled_df = compute_activity_correlation(
        read_edits(spark, awkward), tile_projects=30
    )
    assert_same_rows(tiled_df, run_sql(awkward, ACTIVITY_CORRELATION_SQL))


def test_correlation_is_null_for_constant_series(spark):
    events = [event("12:00", "flat"), event("12:07", "flat")]
    events += [event("12:00", "x"), event("12:07", "y")]
    assert sorted(
        collect_tuples(compute_activity_correlation(make_edits_df(spark, events)))
    ) == [
        ("flat", "x", 1, None),
        ("flat", "y", 1, None),
        ("x", "y", 0, -1.0),
    ]
