"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka ru ski tor vik hel gra dun sko fjo ber".split(),
    "south": "la mi pé zo cia nue qui vé ama llo ñe".split(),
    "east": "да ни ко сто при вен ло жи чу ма ре".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's   DON'T we'll\n\n  'tis x   y　z \x85 q \x1c r",
    "aaaaaaaaa ........ 1234567 ééé, ÿ! ×, ÷. ß; İstanbul ΟΔΟΣ é, ́x",
    "中文没有空格，日本語のテキスト。 😀😀 \U000e0041 ՘a \U00011de0 \x00 �",
    "a<|endoftext|>b \n\n <|endoftext|> <|ENDOFTEXT|> x,<|startoftext|>. <|endoftext",
]

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "digest _digest _DIGEST_ class_id _class_id leads node label weight key count score size "
    "_salt _plan _shared is_tied _language matches train ids position tokens segment a.b `quoted`"
).split()


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, positions: range | list[int], mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_edge_case_rows(first_id: int = 9000, long_words: int = 100_000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate rows and ids, and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, long_words)], first_id))
    duplicates = [(first_id + 100, generate_text(2, 30))] * 3 + [
        (first_id + 100, generate_text(3, 30))
    ]
    return (
        rows
        + duplicates
        + [(None, generate_text(4, 30)), (None, generate_text(4, 30)), (None, None)]
    )


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, plus the conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(n_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column whose value is its own name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_unchanged(filtered: pa.Table) -> None:
    """Assert that a filter preserved the columns created by ``documents``."""
    assert filtered.column_names == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
    assert all(
        set(filtered[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS
    )
