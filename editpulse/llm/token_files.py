"""Read and write token ids as Simple-8b binary files, ordered by document id.

A dataset is a directory with ``ids/*.s8b`` and a Parquet ``manifest`` that has one row per file:
``file``, ``n_docs``, ``n_ids``, ``n_bytes`` and ``start``, the number of ids in all earlier files.
Each task attempt writes uniquely named files and Spark commits the manifest last. Readers rely only
on the manifest, so orphaned files from failed or retried tasks are never read.

Files are little-endian and contain the following sections, in order:

====================  =========================================================================
header                ``S8BIDS01``, then as u64: documents, blocks, words, escapes, escape bytes
document ids          i64 for each document
document offsets      i64 for each document and one for the end, counted in token ids
block offsets         i64 for each block and one for the end: first into words, then into escapes
words, escapes        u64 each; u16 or u32 each
null flags            u8 for each document, 1 if its id is null
checksum              CRC-32 of all preceding bytes, as u32
====================  =========================================================================

Tasks access the directory via PyArrow, so it must be on a shared mount, HDFS or an object store.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64, zeroifnull

from editpulse.lineage import step_tables
from editpulse.llm.arrays import to_list_array, iter_batch_spans, to_utf8_bytes
from editpulse.llm.columns import sanitize_text
from editpulse.llm.library_encoder import LibraryEncoder
from editpulse.llm.simple8b import PackedIds, pack, unpack
from editpulse.session import get_shuffle_partitions
from editpulse.sources.folders import Folder

MAGIC = b"S8BIDS01"
MANIFEST_SCHEMA = "file string, n_docs long, n_ids long, n_bytes long, start long"

_HEADER_FORMAT = "<8s5Q"
_ID_BATCH_SIZE = 1 << 18


class TokenFile(NamedTuple):
    """In-memory representation of a token file."""

    doc_ids: pa.Int64Array
    doc_offsets: np.ndarray
    packed: PackedIds

    def to_bytes(self) -> bytes:
        """Serialize to the binary file format."""
        word_offsets, _, words, escapes = self.packed
        sizes = (
            len(self.doc_ids),
            len(word_offsets) - 1,
            len(words),
            len(escapes),
            escapes.itemsize,
        )
        sections = [
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_offsets,
            *self.packed,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        body = struct.pack(_HEADER_FORMAT, MAGIC, *sizes) + b"".join(
            section.tobytes() for section in sections
        )
        return body + zlib.crc32(body).to_bytes(4, "little")

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenFile":
        """Validate and parse a serialized file without decoding its token ids."""
        body = memoryview(content)[:-4]
        checksum = int.from_bytes(content[-4:], "little")
        if not content.startswith(MAGIC) or zlib.crc32(body) != checksum:
            raise ValueError("not a token file, or a damaged one")
        _, n_docs, n_blocks, n_words, n_escapes, escape_bytes = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        layout = [("<i8", n) for n in (n_docs, n_docs + 1, n_blocks + 1, n_blocks + 1)]
        layout += [("<u8", n_words), (f"<u{escape_bytes}", n_escapes), ("?", n_docs)]
        sections = []
        offset = struct.calcsize(_HEADER_FORMAT)
        for dtype, length in layout:
            sections.append(np.frombuffer(body, dtype, length, offset))
            offset += sections[-1].nbytes
        doc_ids, doc_offsets, *packed, is_null = sections
        return cls(pa.array(doc_ids, mask=is_null), doc_offsets, PackedIds(*packed))

    def documents(self, doc_slice: slice) -> pa.ListArray:
        """Decode the token ids for a contiguous slice of documents."""
        offsets = self.doc_offsets[doc_slice.start : doc_slice.stop + 1]
        ids = unpack(self.packed, int(offsets[0]), int(offsets[-1]))
        return to_list_array(ids.view(np.int32), offsets - offsets[0])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_text_bytes: int = 16 << 20,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new dataset to ``path``.

    Each file holds whole documents with at most ``file_text_bytes`` of text, or a single oversized
    document. Null or empty text encodes to just ``end_id``. Null document ids sort last. Rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input
    produces a dataset with no token files. Raises ``FileExistsError`` if the dataset exists.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} holds a dataset already")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    write_partition = partial(
        _write_partition,
        folder=(folder / "ids").create().qualified_path(),
        definition=definition,
        end_id=end_id,
        file_text_bytes=file_text_bytes,
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with step_tables(docs.sparkSession) as materialize_step:
        file_stats = materialize_step(
            sorted_texts.mapInArrow(write_partition, f"{MANIFEST_SCHEMA}, part long")
        )
        # This global window is cheap: it processes only one row per input partition.
        preceding_window = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        partitions = file_stats.groupBy("part").agg(F.sum("n_ids").alias("total"))
        partitions = partitions.select(
            "part", zeroifnull(F.sum("total").over(preceding_window)).alias("before")
        )
        manifest = file_stats.join(partitions, "part").withColumn(
            "start", col("start") + col("before")
        )
        manifest.drop("part", "before").write.parquet(f"{folder.path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a dataset into one row per document.

    Returns ``doc_id``; ``start``, the document's global token offset; ``n_tokens``; ``ids_crc32``,
    the checksum of its ids as little-endian 32-bit integers; and ``ids`` if ``with_ids`` is set.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    folder = (Folder(spark, path) / "ids").qualified_path()
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_files, folder=folder, with_ids=with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    file_text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encode, (filesystem, folder) = LibraryEncoder(definition), _resolve_filesystem(
        folder
    )
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    start = 0
    for batch in batches:
        for span in iter_batch_spans(
            to_utf8_bytes(batch["text"]).offsets, file_text_bytes, max_rows=len(batch)
        ):
            encoded = encode(batch["text"][span])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            content = TokenFile(batch["doc_id"][span], offsets, pack(ids)).to_bytes()
            filename = f"{partition_id:06d}-{start:012d}-{attempt_id}.s8b"
            with filesystem.open_output_stream(f"{folder}/{filename}") as stream:
                stream.write(content)
            row = {
                "file": filename,
                "n_docs": len(encoded),
                "n_ids": len(ids),
                "n_bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist(
                [{**row, "start": start, "part": partition_id}]
            )
            start += len(ids)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{entry['file']}") as stream:
            token_file = TokenFile.from_bytes(stream.read())
        for span in iter_batch_spans(token_file.doc_offsets, _ID_BATCH_SIZE):
            token_lists = token_file.documents(span)
            ids_per_doc = np.split(
                token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[1:-1]
            )
            columns = {
                "doc_id": token_file.doc_ids[span],
                "start": token_file.doc_offsets[span] + entry["start"],
                "n_tokens": [len(ids) for ids in ids_per_doc],
                "ids_crc32": [zlib.crc32(ids) for ids in ids_per_doc],
            }
            yield pa.record_batch(
                {**columns, "ids": token_lists} if with_ids else columns
            )


def _resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and path."""
    if qualified_path.startswith("file:"):
        return LocalFileSystem(), qualified_path.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", qualified_path))
