"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    md5,
    regexp_count,
    unhex,
)
from pyspark.sql.types import DataType

from editpulse.llm.arrays import SLICE_BYTES, iter_text_slices


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_digest(text: Column | str = "text") -> Column:
    """Return the 16-byte MD5 digest of the text, for use as a grouping or join key."""
    return unhex(md5(sanitize_text(text)))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(sanitize_text(text), lit(r"\S+")).cast("long")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text by applying ``func`` to size-bounded, null-free Arrow slices."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch, slice_bytes))

    return arrow_udf(map_slices, return_type)(sanitize_text(text))
