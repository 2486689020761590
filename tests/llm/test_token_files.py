"""Test Simple-8b packing, and check token file round trips against the tokenizers library."""

import shutil
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from editpulse.llm.chunks import tokenizer_path
from editpulse.llm.library_encoder import LibraryEncoder
from editpulse.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_corpus_table,
    token_file_round_trip,
)
from editpulse.llm.simple8b import pack, unpack
from editpulse.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.comparison import collect_sorted, collect_tuples
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.strategies import TRICKY_TEXTS

WORDS = tokenizer_path(WORD_TOKENIZER)
BYTES = tokenizer_path(BYTE_TOKENIZER)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (WORDS, BYTES)}
ENCODERS = {
    path: LibraryEncoder(Path(path).read_text("utf-8")) for path in REFERENCE_TOKENIZERS
}


def encode_with_reference(text, path=WORDS):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8), st.data()
)
def test_pack_unpack_round_trips_any_slice(runs, data):
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 2**bits, n) for bits, n in [(0, 0), *runs]])
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    np.testing.assert_array_equal(unpack(pack(ids), 0, len(ids)), ids)
    np.testing.assert_array_equal(unpack(pack(ids), start, stop), ids[start:stop])


def test_packs_words_greedily_and_escapes_large_ids():
    packed = pack(
        np.array([2] * 10 + [2**32 - 1] + [2] * 19 + [4000] * 5 + [30_000] * 4)
    )
    assert (packed.words[:3] >> 60).tolist() == [3, 11, 12]
    assert packed.words[2] == 12 << 60 | sum(30_001 << 15 * slot for slot in range(4))
    assert packed.escapes.tolist() == [2**32 - 1]
    with pytest.raises(ValueError):
        pack(np.array([-1]))


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS, ids=["words", "bytes"])
@settings(max_examples=300, deadline=None)
@given(TRICKY_TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(path, texts):
    expected = [encode_with_reference(text, path) for text in texts]
    assert ENCODERS[path](pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_are_written_in_order_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = make_edge_case_rows()
    path = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows), path, WORDS, end_id=1, file_text_bytes=200
    )
    output_files = sorted(Path(path).glob("ids/*.s8b"))
    shutil.copy(output_files[0], output_files[0].with_stem("lost-attempt"))
    actual = read_token_files(spark, path).orderBy("start").collect()
    expected = [(id_, [*encode_with_reference(text), 1]) for id_, text in rows]
    assert len(output_files) > 4
    assert collect_sorted([(row.doc_id, row.ids) for row in actual]) == collect_sorted(
        expected
    )
    assert [row.doc_id for row in actual] == [id_ for id_, _ in rows]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), WORDS, end_id=1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), WORDS, end_id=1)


def test_detects_file_corruption():
    content = TokenFile(pa.array([7]), np.array([0, 3]), pack(np.arange(3))).to_bytes()
    # Simulate corruption with a modified byte and with a truncated file.
    for corrupted in (content[:60] + b"\x55" + content[61:], content[:-9]):
        with pytest.raises(ValueError, match="damaged"):
            TokenFile.from_bytes(corrupted)


def test_report_matches_reference_tokenizer(spark, recorded):
    expected, start = [], 0
    for id_, text in sorted(
        collect_tuples(read_corpus_table(spark, recorded).select("doc_id", "text"))
    ):
        ids = np.array([*encode_with_reference(text), 1], "<u4")
        expected.append((id_, start, len(ids), crc32(ids)))
        start += len(ids)
    assert collect_sorted(token_file_round_trip(spark, recorded)) == collect_sorted(
        expected
    )
