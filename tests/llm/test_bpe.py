"""Test the pair-index BPE codec against the ``tokenizers`` library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from editpulse.llm.bpe import BytePairCodec
from editpulse.llm.chunks import tokenizer_path
from editpulse.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    encode_and_decode,
    read_corpus_table,
)
from tests.comparison import collect_sorted, get_physical_plan, collect_tuples
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.strategies import TRICKY_TEXTS

CODEC = BytePairCodec(tokenizer_path(BYTE_TOKENIZER))
REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def encode_with_reference(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def compute_expected_digests(rows):
    for doc_id, text in rows:
        ids = encode_with_reference(text)
        hash_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        yield doc_id, len(ids), *(
            sha256(value.encode()).hexdigest() for value in hash_inputs
        )


@settings(max_examples=300, deadline=None)
@given(TRICKY_TEXTS)
def test_encode_matches_reference_and_round_trips(texts):
    ids = CODEC.encode_array(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]
    assert CODEC.decode_array(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference(ids):
    decoded = CODEC.decode_array(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
    ]


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    rows = [*make_edge_case_rows(), (1, "a" * 50_001), (2, "ab" * 20_000)]
    assert collect_sorted(
        encode_and_decode(documents(spark, rows)).drop("ids")
    ) == collect_sorted(list(compute_expected_digests(rows)))
    assert encode_and_decode(documents(spark, [])).collect() == []


def test_encodes_and_decodes_dataframe_columns(spark):
    encoded = documents(spark, make_edge_case_rows()).withColumn(
        "ids", CODEC.encode("text")
    )
    expected = [
        (encode_with_reference(text), text or "") for _, text in make_edge_case_rows()
    ]
    assert collect_sorted(encoded.select("ids", CODEC.decode("ids"))) == collect_sorted(
        expected
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([64, None, -5, 10**9, 65],)], "ids array<int>"
    )
    assert collect_tuples(df.select(CODEC.decode("ids"))) == [("",), ("ab",)]


def test_report_matches_reference_and_encodes_once_without_shuffle(spark, recorded):
    docs = collect_tuples(read_corpus_table(spark, recorded).select("doc_id", "text"))
    report = bpe_round_trip(spark, recorded)
    assert collect_sorted(report) == collect_sorted(
        list(compute_expected_digests(docs))
    )
    plan = get_physical_plan(report, "simple")
    assert "Exchange" not in plan and plan.count("over_slices(") == 1


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(tokenizer_path(WORD_TOKENIZER))
