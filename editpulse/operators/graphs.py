"""Iterative graph algorithms on edge tables.

Spark partitions the edges and joins the results between iterations. Within an iteration, each task
processes a bounded chunk of edges to local convergence, which avoids most of the iterations that
long paths would require. Every iteration ends with a reliable checkpoint or a table write.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    element_at,
    first,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from editpulse.lineage import materialize, materialize_as_table, step_tables
from editpulse.operators.skew import with_group_totals
from editpulse.schemas import LONG, struct_of
from editpulse.session import CODEGEN_REUSE_CONFIG, configured

# Maximum number of edges that a task holds in memory at once.
CHUNK_EDGES = 250_000

# Use a plain filter when an iteration would prune at least this fraction of the edges.
_MIN_PRUNED_FRACTION = 0.1


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the undirected edges ``(a, b)``.

    Each iteration contracts the graph. Tasks find the components within their chunks, each node
    takes the root with the lowest priority value across its chunks, and only edges between
    different roots are kept. This repeats until all edges fit in one chunk. Priorities are
    randomized each time, which keeps the iteration count logarithmic even on a long path.
    """
    node_type = edges.schema["a"].dataType
    roots_schema = struct_of(node=node_type, label=node_type, priority=LONG)
    find_roots = partial(_find_local_roots, size=chunk_edges)
    contractions = []
    with step_tables(edges.sparkSession) as write_step:
        for seed in count():
            edges = write_step(_normalize_edges(edges))
            n_chunks = edges.count() // chunk_edges + 1
            priorities = {
                f"{endpoint}_priority": xxhash64(endpoint, lit(seed))
                for endpoint in "ab"
            }
            prioritized_edges = edges.coalesce(n_chunks).withColumns(priorities)
            local_roots = prioritized_edges.mapInPandas(find_roots, roots_schema)
            if n_chunks == 1:
                contractions.append(materialize_as_table(local_roots.drop("priority")))
                break
            labels = local_roots.groupBy("node").agg(
                min_by("label", "priority").alias("label")
            )
            contractions.append(materialize_as_table(labels))
            for endpoint in "ab":
                relabelled = edges.join(
                    contractions[-1].withColumnRenamed("node", endpoint), endpoint
                )
                edges = relabelled.drop(endpoint).withColumnRenamed("label", endpoint)

    labels = contractions.pop()
    for prev_labels in reversed(contractions):
        joined = prev_labels.join(labels.toDF("label", "later_label"), "label", "left")
        labels = joined.select("node", coalesce("later_label", "label").alias("label"))
    return labels


def bipartite_core(
    edges: DataFrame, min_degree: int, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Compute the k-core (k = ``min_degree``) of a bipartite graph of distinct edges ``(a, b)``.

    Returns the core's edges with ``a_degree`` and ``b_degree``. Plain degree filters do most of the
    pruning. Once an iteration removes few edges, only long cascades remain, so tasks prune their
    chunks locally, starting from the global degrees. These are upper bounds on the remaining
    degrees, so no core edge is removed, and the next iteration handles cascades across chunks.
    Cascades follow edges between low-degree nodes, so those edges are partitioned together.
    """
    prune_edges = partial(
        _prune_low_degree_edges, min_degree=min_degree, size=chunk_edges
    )
    count_agg = (F.sum, lit(1))
    while True:
        edge_degrees = with_group_totals(
            materialize(edges), ["b"], "a", b_degree=count_agg
        )
        edge_degrees = edge_degrees.where(col("b_degree") >= min_degree)
        edge_degrees = materialize(
            with_group_totals(edge_degrees, ["a"], "b", a_degree=count_agg)
        )
        is_low_degree = col("a_degree") < min_degree
        n_edges, n_low_degree = edge_degrees.agg(
            F.count("*"), count_if(is_low_degree)
        ).first()
        if n_low_degree == 0:
            return edge_degrees
        if n_low_degree >= _MIN_PRUNED_FRACTION * n_edges:
            edges = edge_degrees.where(~is_low_degree).select(edges.columns)
            continue
        chunks = edge_degrees.repartitionByRange(
            n_edges // chunk_edges + 1,
            greatest("a_degree", "b_degree"),
            xxhash64("a", "b"),
        )
        edges = chunks.mapInPandas(prune_edges, edges.schema)


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` over the edges ``(source, target, weight)``.

    Dangling nodes distribute their rank uniformly. A naive implementation needs a global sum, and
    therefore a Spark job, after every iteration. However, the uniform contribution is one scalar
    per iteration, and rank is linear in it. A single chain of joins therefore propagates unit mass
    from every node and records the flow at each step. The final ``rank`` is a weighted sum of
    those flows, with weights derived from the per-step totals.
    """
    outgoing = with_group_totals(edges, ["source"], "target", total=(F.sum, "weight"))
    transitions = outgoing.select(
        "source", "target", damping * col("weight") / col("total")
    )
    self_loops = nodes.select("node", "node", lit(None))
    links = materialize(transitions.union(self_loops).toDF("node", "target", "share"))

    prev_flows = first(when(col("share").isNull(), col("flows")), ignorenulls=True)
    inflow = coalesce(F.sum(col("share") * element_at("flows", -1)), lit(0.0))
    updated_flows = array_append(prev_flows, inflow).alias("flows")
    node_flows = links.where(col("share").isNull()).select(
        "node", array(lit(1.0)).alias("flows")
    )
    for _ in range(steps):
        node_flows = (
            node_flows.join(links, "node")
            .groupBy(col("target").alias("node"))
            .agg(updated_flows)
        )
    with configured(node_flows.sparkSession, CODEGEN_REUSE_CONFIG):
        node_flows = materialize(node_flows)

    flows = [col("flows")[step] for step in range(steps + 1)]
    n_nodes, *totals = node_flows.agg(*(F.sum(flow) for flow in flows)).first()
    if n_nodes is None:
        return node_flows.select("node", lit(0.0).alias("rank"))
    weights: list[float] = []
    for _ in flows:
        propagated_mass = sum(weight * total for weight, total in zip(weights, totals))
        weights.insert(0, (1 - propagated_mass) / n_nodes)
    rank = sum(flow * weight for flow, weight in zip(flows, weights))
    return node_flows.select("node", rank.alias("rank"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _iter_chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Regroup a partition's batches into pandas DataFrames of at most ``size`` rows."""
    pending, n_pending = [], 0
    for batch in batches:
        pending.append(batch)
        n_pending += len(batch)
        while n_pending >= size:
            combined = pd.concat(pending, ignore_index=True)
            yield combined.iloc[:size]
            pending = [combined.iloc[size:]]
            n_pending = n_pending - size
    if n_pending:
        yield pd.concat(pending, ignore_index=True)


def _find_local_roots(
    batches: Iterator[pd.DataFrame], size: int
) -> Iterator[pd.DataFrame]:
    """Run union-find per chunk, mapping nodes to the connected node of lowest priority value."""
    for chunk in _iter_chunks(batches, size):
        endpoint_priorities = np.concatenate([chunk["a_priority"], chunk["b_priority"]])
        priority_order = np.argsort(endpoint_priorities)
        codes, nodes = pd.factorize(
            np.concatenate([chunk["a"], chunk["b"]])[priority_order]
        )
        endpoints = np.empty_like(codes)
        endpoints[priority_order] = codes
        node_priorities = np.empty(len(nodes), dtype=np.int64)
        node_priorities[endpoints] = endpoint_priorities

        a, b = np.split(endpoints, 2)
        parent = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        yield pd.DataFrame(
            {"node": nodes, "label": nodes[parent], "priority": node_priorities[parent]}
        )


def _prune_low_degree_edges(
    batches: Iterator[pd.DataFrame], min_degree: int, size: int
) -> Iterator[pd.DataFrame]:
    """Iteratively prune nodes below ``min_degree`` in each chunk and yield the remaining edges."""
    for chunk in _iter_chunks(batches, size):
        a, a_nodes = pd.factorize(chunk["a"])
        b = pd.factorize(chunk["b"])[0] + len(a_nodes)
        degree = np.empty(b.max() + 1, dtype=np.int64)
        degree[a], degree[b] = chunk["a_degree"], chunk["b_degree"]

        endpoints = np.concatenate([a, b])
        neighbours = np.concatenate([b, a])[np.argsort(endpoints)].tolist()
        offsets = [0, *np.cumsum(np.bincount(endpoints)).tolist()]
        nodes_to_prune = np.flatnonzero(degree < min_degree).tolist()
        while nodes_to_prune:
            node = nodes_to_prune.pop()
            for neighbour in neighbours[offsets[node] : offsets[node + 1]]:
                degree[neighbour] -= 1
                if degree[neighbour] == min_degree - 1:
                    nodes_to_prune.append(neighbour)
        yield chunk.loc[np.minimum(degree[a], degree[b]) >= min_degree, ["a", "b"]]
