"""Test the sharded counts and sums of ``BlockedCorpus`` against in-memory counting."""

from collections import Counter

import pyarrow.compute as pc
from pyspark.sql import functions as F

from editpulse.llm.arrays import RaggedArray
from editpulse.llm.blocks import BlockedCorpus
from editpulse.session import configured
from tests.comparison import collect_sorted


def make_blocked_corpus(spark, doc_keys, shard_keys):
    def parse_numbers(texts):
        tokens = pc.ascii_split_whitespace(texts)
        return RaggedArray(
            tokens.flatten().cast("int64").to_numpy(), tokens.offsets.to_numpy()
        )

    rows = [(n, True, " ".join(map(str, keys))) for n, keys in enumerate(doc_keys)]
    docs = spark.createDataFrame(rows, "doc_id long, train boolean, text string")
    return BlockedCorpus(
        docs, {"numbers": parse_numbers}, block_bytes=1000, shard_keys=shard_keys
    )


def test_shard_count_scales_with_key_cardinality_not_block_count(spark):
    low_cardinality = make_blocked_corpus(spark, [range(1000)] * 40, shard_keys=400)
    high_cardinality = make_blocked_corpus(
        spark, [range(1000 * n, 1000 * (n + 1)) for n in range(40)], shard_keys=400
    )
    assert low_cardinality.n_shards["numbers"] == 4
    assert 85 <= high_cardinality.n_shards["numbers"] <= 115


def test_counts_and_sums_are_exact_when_shard_spans_arrow_batches(spark):
    doc_keys = [[*range(-300, 300, n % 5 + 1), n, n] for n in range(30)]
    counts = Counter(key for keys in doc_keys for key in keys)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        corpus = make_blocked_corpus(spark, doc_keys, shard_keys=200)
        counts_df = corpus.counts("numbers")
        assert collect_sorted(counts_df) == collect_sorted(list(counts.items()))
        sums_df = corpus.sums({"numbers": counts_df}).select("doc_id", "count")
        assert collect_sorted(sums_df) == collect_sorted(
            [(n, sum(map(counts.get, keys))) for n, keys in enumerate(doc_keys)]
        )
