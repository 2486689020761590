"""Near-duplicate detection using locality-sensitive hashing (LSH) of DartMinHash signatures.

Two texts share an edge if the weighted Jaccard similarity of their word shingles, each weighted by
the logarithm of its count, meets a threshold. A duplicate class is a connected component of this
graph. LSH bands only generate candidate pairs; each pair is verified exactly on the full texts.

Exact duplicates are collapsed first. LSH buckets are never expanded into all pairs, nor truncated.
Instead, bucket members are compared with a pivot, which resolves a group of near duplicates of any
size in linear time. The remaining members are mostly texts that share only a passage. They are
rebucketed by their rarest shared shingles, with an exact upper bound on the remaining overlap, and
compared with further pivots until no undiscovered edge can remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from editpulse.lineage import Materializer, materialize_as_table, step_tables
from editpulse.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    iter_batch_spans,
    to_utf8_bytes,
)
from editpulse.llm.columns import (
    map_texts,
    unique_column_name,
    text_digest,
    sanitize_text,
)
from editpulse.llm.dart_minhash import (
    compute_band_keys,
    extract_shingles,
    compute_signatures,
    weighted_jaccard,
)
from editpulse.operators.graphs import connected_components
from editpulse.operators.ranking import top_per_group
from editpulse.operators.skew import broadcast_if_small


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    LSH misses a pair of similarity ``s`` with probability ``(1 - s ** band_size) ** n_bands``.
    With the defaults, that is 3 in a million at the threshold and 7 in a billion at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError("the threshold must be in (0, 1] and all sizes positive")


def find_duplicate_classes(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row.

    ``class_id`` is the smallest id in the class; its other documents are flagged as duplicates.
    Words are lowercased and split on ASCII whitespace. A text shorter than one shingle matches only
    texts with the same words, so null, empty and blank texts form one class. Repeated rows get the
    same result and each count towards the class size. Null ids sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    keyed = docs.select("doc_id", text_digest().alias("digest"))
    with_classes = keyed.join(
        broadcast_if_small(_find_duplicate_texts(docs, nearness)), "digest", "left"
    )
    is_canonical = col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    return with_classes.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (col("class_size").isNotNull() & ~is_canonical).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class from ``find_duplicate_classes``, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken arbitrarily.
    """
    repeated_ids = docs.groupBy(col("doc_id").alias("id")).count().filter("count > 1")
    lookup = _find_duplicate_texts(docs, nearness)
    lookup = lookup.join(repeated_ids, col("class_id").eqNullSafe(col("id")), "left")
    is_tied = (col("leads") & col("count").isNotNull()).alias("is_tied")
    struct_name = unique_column_name(docs, "shared")
    lookup = lookup.select(
        struct("digest", "class_id", "leads", is_tied).alias(struct_name)
    )
    lookup = materialize_as_table(lookup)
    class_info = col(struct_name)

    # One anti join deduplicates all classes except the few whose canonical id is on multiple rows.
    digest_matches = text_digest() == class_info["digest"]
    is_canonical = class_info["leads"] & col("doc_id").eqNullSafe(
        class_info["class_id"]
    )
    deduplicated = docs.join(
        broadcast_if_small(lookup),
        digest_matches & (class_info["is_tied"] | ~is_canonical),
        "anti",
    )
    tied = docs.join(
        broadcast_if_small(lookup.filter(class_info["is_tied"])),
        digest_matches & is_canonical,
    )
    return deduplicated.union(tied.dropDuplicates([struct_name]).drop(struct_name))


def sketch(
    text: Column | str, nearness: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Return a struct of the text's total shingle ``weight`` and LSH ``buckets``, one per band."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles = extract_shingles(texts, nearness.shingle_words)
        keys = compute_band_keys(
            compute_signatures(shingles, nearness.n_bands * nearness.band_size),
            nearness.n_bands,
        )
        buckets = to_list_array(
            keys.ravel(), np.arange(len(texts) + 1) * nearness.n_bands
        )
        return pa.StructArray.from_arrays(
            [pa.array(shingles.totals()), buckets], ["weight", "buckets"]
        )

    return map_texts(sketch_batch, "weight long, buckets array<long>", text)


def _find_duplicate_texts(docs: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return the text digests in multi-row classes, with ``leads`` flagging each canonical text."""
    with step_tables(docs.sparkSession) as materialize:
        nodes = materialize(_build_text_nodes(docs, nearness))
        members = materialize(_find_shared_buckets(nodes))
        candidates = nodes.select("node", "digest").join(
            members.select("node").distinct(), "node"
        )
        keyed = docs.select(
            text_digest().alias("digest"), sanitize_text().alias("text")
        )
        texts = keyed.join(broadcast_if_small(materialize(candidates)), "digest")
        texts = materialize(texts.select("node", "text").distinct())
        labels = _label_linked_components(members, texts, nearness, materialize)

        labelled = nodes.drop("buckets").join(labels, "node", "left")
        duplicates = labelled.filter(col("label").isNotNull() | (col("copies") > 1))
        duplicates = materialize(
            duplicates.withColumn("label", coalesce("label", "node"))
        )
        classes = duplicates.groupBy("label").agg(
            F.min("first_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            min_by("node", struct(isnull("first_id"), "first_id", "digest")).alias(
                "leader"
            ),
        )
        is_canonical = (col("node") == col("leader")).alias("leads")
        with_classes = duplicates.join(
            broadcast_if_small(materialize(classes)), "label"
        )
        return materialize_as_table(
            with_classes.select("digest", "class_id", "class_size", is_canonical)
        )


def _build_text_nodes(docs: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Assign a ``node`` id to each distinct text. The ids are stable only once materialized."""
    sketched = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        sketch("text", nearness).alias("sketch"),
    )
    texts = sketched.groupBy("digest", "sketch.weight", "sketch.buckets").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    return texts.withColumn("node", monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return members.join(_repartition_for_skew_join(shared_buckets), "bucket")


def _label_linked_components(
    members: DataFrame,
    texts: DataFrame,
    nearness: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that has a verified edge.

    A member's ``rest`` is an upper bound on its weighted overlap with any match that this bucket is
    responsible for finding. Pivots are ranked by highest possible overlap fraction, then lowest
    weight, because those members are the most likely originals.
    """
    edges = []
    pivot_order = [col("weight") / col("rest"), col("weight"), col("node")]
    members = members.withColumns(
        {"rest": col("weight"), "label": col("node"), "in_majority": lit(False)}
    )
    for n_pivots in chain([1, 8], repeat(1000)):
        pivots = top_per_group(
            members, ["bucket", "in_majority"], pivot_order, n_pivots
        )
        pivots = broadcast_if_small(materialize(pivots))
        edges.append(
            materialize(
                _verify_pairs(
                    _generate_candidate_pairs(members, pivots, nearness),
                    texts,
                    nearness,
                )
            )
        )
        labels = broadcast_if_small(
            connected_components(reduce(DataFrame.union, edges))
        )

        members = members.join(
            pivots.select("bucket", "node"), ["bucket", "node"], "left_anti"
        )
        members = members.drop("label").join(labels, "node", "left")
        members = members.withColumn("label", coalesce("label", "node"))
        members = _find_unresolved_members(members, nearness, materialize)
        if len(edges) == 1 and _has_minority_members(members):
            members = materialize(
                _build_prefix_buckets(members, texts, nearness, materialize)
            )
            members = _find_unresolved_members(members, nearness, materialize)
        if not _has_minority_members(members):
            return labels


def _has_minority_members(members: DataFrame) -> bool:
    return not members.filter("NOT in_majority").isEmpty()


def _may_link(other: Column, nearness: SimilarityConfig) -> Column:
    """Check if a pair's similarity upper bound from ``weight`` and ``rest`` meets the threshold."""
    max_overlap = least("rest", other["rest"])
    return (
        max_overlap / (col("weight") + other["weight"] - max_overlap)
        >= nearness.threshold
    )


def _generate_candidate_pairs(
    members: DataFrame, pivots: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    pivots = pivots.select(
        "bucket", struct("node", "label", "weight", "rest").alias("pivot")
    )
    is_candidate = (col("label") != col("pivot.label")) & _may_link(
        col("pivot"), nearness
    )
    endpoints = greatest("node", "pivot.node").alias("a"), least(
        "node", "pivot.node"
    ).alias("b")
    return (
        members.join(pivots, "bucket")
        .filter(is_candidate)
        .select(*endpoints)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
    return pairs.mapInArrow(
        partial(_filter_similar_pairs, nearness=nearness), "a long, b long"
    )


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], nearness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = (
            to_utf8_bytes(batch["a_text"]).offsets
            + to_utf8_bytes(batch["b_text"]).offsets
        )
        for span in iter_batch_spans(offsets, SLICE_BYTES):
            pairs = batch[span]
            shingles = (
                extract_shingles(pairs[f"{side}_text"], nearness.shingle_words)
                for side in "ab"
            )
            yield pairs.select(["a", "b"]).filter(
                weighted_jaccard(*shingles) >= nearness.threshold
            )


def _find_unresolved_members(
    members: DataFrame, nearness: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return the members that could still match another class in their bucket.

    Each member is tested against a best-case match with the bucket's minimum ``weight`` and maximum
    ``rest``. A bucket is resolved once all members outside its largest class have been pivots.
    """
    classes = members.groupBy("bucket", "label").agg(
        count("*").alias("size"),
        F.min("weight").alias("weight"),
        F.max("rest").alias("rest"),
    )
    buckets = classes.groupBy("bucket").agg(
        count("*").alias("n_classes"),
        F.max(struct("size", "label"))["label"].alias("largest"),
        struct(F.min("weight").alias("weight"), F.max("rest").alias("rest")).alias(
            "ideal"
        ),
    )
    multi_class_buckets = broadcast_if_small(
        materialize(buckets.filter("n_classes > 1").drop("n_classes"))
    )
    candidates = members.join(multi_class_buckets, "bucket").filter(
        _may_link(col("ideal"), nearness)
    )
    in_majority = col("label") == col("largest")
    return materialize(
        candidates.withColumn("in_majority", in_majority).drop("largest", "ideal")
    )


def _build_prefix_buckets(
    members: DataFrame,
    texts: DataFrame,
    nearness: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Rebucket the members using positional prefix filtering (Xiao et al., 2008).

    Shingles that occur in the same set of texts form one bucket, and buckets are ordered by
    ascending document frequency. Two texts have no overlap before their first shared bucket, so a
    text's ``rest`` is its suffix weight from that bucket onwards. Shingles confined to one class
    sort first and need no bucket.
    """

    def shingle_batch(batch: pa.Array) -> pa.Array:
        elements, weights, offsets = extract_shingles(batch, nearness.shingle_words)
        columns = [elements.view(np.int64), weights]
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["shingle", "times"]), offsets
        )

    node_cols = "node", "label", "weight"
    nodes = broadcast_if_small(materialize(members.select(*node_cols).distinct()))
    exploded_shingles = inline(
        map_texts(shingle_batch, "array<struct<shingle: long, times: long>>", "text")
    )
    node_shingles = texts.join(nodes, "node").select(*node_cols, exploded_shingles)
    shingle_stats = node_shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("crosses"),
        count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("bucket"),
    )
    shared_shingles = node_shingles.join(
        _repartition_for_skew_join(shingle_stats.filter("crosses")), "shingle"
    )
    bucket_weights = shared_shingles.groupBy(*node_cols, "holders", "bucket").agg(
        F.sum("times").alias("times")
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    suffix_weights = bucket_weights.select(
        *node_cols, "bucket", F.sum("times").over(suffix_window).alias("rest")
    )
    return suffix_weights.filter(col("rest") / col("weight") >= nearness.threshold)


def _repartition_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregation; without it, Spark cannot split a skewed join key."""
    return aggregated.hint("rebalance")
