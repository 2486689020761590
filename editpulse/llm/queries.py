"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``embeddings`` (``vec_id``,
``embedding``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``,
``text``). Long outputs are reported as digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    get,
    inline,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from editpulse.llm.block_max import quantize, search_top_k
from editpulse.llm.bpe import BytePairCodec
from editpulse.llm.chat_windows import format_windows, extract_loss_targets, parse_turns
from editpulse.llm.chunks import tokenizer_path
from editpulse.llm.columns import sanitize_text
from editpulse.llm.context_tree import score_texts
from editpulse.llm.decontamination import flag_contaminated
from editpulse.llm.importance import ImportanceModel, fit_importance_model
from editpulse.llm.language_id import fit_language_model
from editpulse.llm.near_duplicates import find_duplicate_classes
from editpulse.llm.sharding import assign_shards
from editpulse.llm.token_files import read_token_files, write_token_files
from editpulse.sources.workspace import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector)::BIGINT AS score
    FROM usable q JOIN usable r ON q.vec_id % 50 = 0 AND r.vec_id <> q.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``. The table may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_high_quality_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> ImportanceModel:
    """Fit an importance model that upweights high-quality text and downweights toxic text."""
    spark = docs.sparkSession
    toxic = read_corpus_table(spark, data_dir, "labels").filter(col("toxic") == 1)
    return fit_importance_model(
        docs, read_high_quality_ids(spark, data_dir), unwanted_ids=toxic
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return search_top_k(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5, skip_own_id=True
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under models trained on six of seven folds."""
    scored = score_texts(
        read_corpus_table(spark, data_dir), train=~_is_held_out(n_folds=7)
    )
    return scored.select(
        "doc_id",
        (~col("train")).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_duplicate_classes(read_corpus_table(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and of the decoded text."""
    return encode_and_decode(read_corpus_table(spark, data_dir), with_ids=False)


def encode_and_decode(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Return the ``bpe_round_trip`` digests, optionally followed by the byte-level BPE ``ids``."""
    round_trip = BytePairCodec(tokenizer_path(BYTE_TOKENIZER)).round_trip(
        "text", with_ids
    )
    return docs.select("doc_id", round_trip.alias("coded")).select("doc_id", "coded.*")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss targets parsed from the output.

    A conversation with a single segment (``stretch``) is hashed in the partition where it was
    formatted. Hashing needs the full input in one value, so the text of longer conversations is
    shuffled again: the turns into one row and the loss targets into another.
    """
    text, turns = col("text"), col("turns")
    windows = format_windows(conversations).withColumn("turns", parse_turns(text))
    new_turns = F.slice(turns, col("n_repeated") + 1, size(turns))
    lines = transform(
        new_turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    part = struct(
        *("stretch", "position"),
        concat_ws("", lines).alias("lines"),
        concat_ws("", extract_loss_targets(text, col("loss_spans"))).alias("targets"),
    )
    segments = windows.groupBy("conv_id", "stretch", "n_stretches").agg(
        F.sum(size(turns) - col("n_repeated")).alias("n_turns"),
        F.sum(length(text)).alias("formatted_chars"),
        count("*").alias("n_windows"),
        sort_array(collect_list(part)).alias("parts"),
    )
    count_cols = "n_turns", "formatted_chars", "n_windows"
    texts = (
        struct(lit(kind).alias("kind"), concat_ws("", f"parts.{kind}").alias("text"))
        for kind in ("lines", "targets")
    )
    is_single_segment = col("n_stretches") == 1
    segment_texts = segments.select("*", inline(array(*texts))).select(
        *("conv_id", "kind", *count_cols),
        length(text).alias("chars"),
        when(is_single_segment, _sha256(text)).alias("digest"),
        when(~is_single_segment, struct("stretch", text)).alias("piece"),
    )
    full_text = array_join(sort_array(collect_list("piece"))["text"], "")
    digests = segment_texts.groupBy("conv_id", "kind").agg(
        *(F.sum(name).alias(name) for name in (*count_cols, "chars")),
        coalesce(F.max("digest"), _sha256(full_text)).alias("digest"),
    )

    def pivot_value(kind: str, name: str) -> Column:
        return F.max(when(col("kind") == kind, col(name)))

    return digests.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        lower(F.hex(pivot_value("lines", "digest"))).alias("turns_sha256"),
        pivot_value("targets", "chars").alias("loss_chars"),
        lower(F.hex(pivot_value("targets", "digest"))).alias("loss_sha256"),
        *(F.max(name).alias(name) for name in ("formatted_chars", "n_windows")),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Simple-8b token files, then read back a summary of each document."""
    path = scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(docs, path, tokenizer_path(WORD_TOKENIZER), end_id=1)
    return read_token_files(spark, path, with_ids=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the closest match for each."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    closest_match = get("matches", 0)
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["edits"].alias("edits"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", _is_held_out(n_folds=4)
    )
    predictions = fit_language_model(docs.filter(~col("held_out"))).label(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight from the quality model and whether it is sampled."""
    docs = read_corpus_table(spark, data_dir)
    return fit_quality_model(docs, data_dir).resample(docs)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size.

    Changing the shard count requires a full repack, so ``grown_shard`` is always null.
    """
    return assign_shards(read_corpus_table(spark, data_dir), n_shards=40).select(
        "doc_id",
        "size",
        crc32(sanitize_text()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest, which has half the shuffle size of the hex string."""
    return unhex(sha2(text, 256))


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the held-out fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
