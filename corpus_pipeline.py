"""Corpus pipeline: quality selection, language filtering, dedup, decontamination, tokenization.

Each stage's output is written as a Parquet table under ``spark.checkpoint.dir`` and read by the
next stage, so losing an executor recomputes at most part of one stage. The filtering stages pass
all input columns through unchanged, regardless of their names. All stages process the full text,
accept null ids and return an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from editpulse.llm.decontamination import drop_contaminated
from editpulse.llm.language_id import fit_language_model
from editpulse.llm.near_duplicates import drop_near_duplicates
from editpulse.llm.queries import (
    encode_and_decode,
    fit_quality_model,
    read_corpus_table,
)
from editpulse.sources.workspace import scratch_folder


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to favor high quality and low toxicity, based on the ``labels`` table.

    Null, empty and blank texts are dropped. Duplicate rows are kept or dropped together. If there
    are no labels, all remaining documents are kept.
    """
    return fit_quality_model(docs, sf_dir).keep_selected(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop texts that match no language.

    Texts without letters are dropped. Rows with a null ``lang`` are excluded from training but
    still classified. Duplicate rows are kept or dropped together.
    """
    return fit_language_model(docs).drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` with digests of the ids and decoded text. Null texts have no ids."""
    return encode_and_decode(docs)


STAGES = [
    ("quality", select_quality),
    ("language", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each stage's output once the next is written."""
    docs = read_corpus_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        result = stage(spark, docs, sf_dir)
        result.write.parquet(folder.path)
        if previous_folder is not None:
            previous_folder.discard()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs
