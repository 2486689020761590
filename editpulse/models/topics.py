"""Train a topic model on edit summaries and label each spike with its dominant topic.

A single summary is too short for topic modelling, so a document combines all of a project's
summaries: per hour for training, and in the spike's minute for labelling. Feature hashing bounds
the size of the model and of each document regardless of vocabulary size. Term frequencies are
log-scaled so that a bot's repeated summary does not dominate.
"""

from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_repeat,
    asc,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
)

from editpulse.functions.clock import MINUTES_PER_HOUR, minute_start
from editpulse.models.allocation import fit_lda
from editpulse.operators.enrich import filter_not_null
from editpulse.operators.ranking import top_per_group
from editpulse.operators.windows import aggregate_per_minute
from editpulse.settings import require_at_least

N_TOPICS = 24
N_FEATURES = 1 << 16
LABEL_WORDS = 5

# Each expectation maximization iteration scans the full corpus.
_MAX_ITERATIONS = 25

# A word is a sequence of two or more letters and combining marks. Sequences longer than 40, as in
# scripts without spaces, are split into multiple words.
_LETTER_PATTERN = r"[\p{L}\p{M}]"
_WORD_PATTERN = rf"{_LETTER_PATTERN}{{2,40}}|(?<={_LETTER_PATTERN}){_LETTER_PATTERN}"

_DOCUMENT_KEYS = ["project", "minute"]


def count_words(edits: DataFrame) -> DataFrame:
    """Count the ``edits`` whose summary contains each ``word``, per project and minute."""
    words = array_distinct(regexp_extract_all(lower("comment"), lit(_WORD_PATTERN), 0))
    edit_words = filter_not_null(edits, "project", "comment").withColumn(
        "word", explode(words)
    )
    return aggregate_per_minute(edit_words, ["project", "word"])


def train_topics(counts: DataFrame, n_topics: int = N_TOPICS) -> LocalLDAModel | None:
    """Fit an LDA model to the full output of ``count_words``, or return None if it is empty."""
    require_at_least(2, n_topics=n_topics)
    if counts.isEmpty():
        return None
    hourly_counts = counts.withColumn(
        "minute", col("minute") - pmod("minute", MINUTES_PER_HOUR)
    )
    return fit_lda(
        _vectorize_documents(hourly_counts), N_FEATURES, n_topics, _MAX_ITERATIONS
    )


def label_spikes(
    spikes: DataFrame, counts: DataFrame, model: LocalLDAModel | None
) -> DataFrame:
    """Label each spike with its dominant topic, that topic's share and words, and its top words.

    The label columns are null for spikes whose summaries contain no words.
    """
    if model is None:
        labels = counts.limit(0).select(
            *_DOCUMENT_KEYS,
            *(lit(None).cast(dtype) for dtype in ("int", "double", "string", "string")),
        )
    else:
        labels = _label_documents(
            counts.join(spikes, _DOCUMENT_KEYS, "semi"),
            model,
            _build_topic_names(counts, model),
        )
    label_columns = ["topic_id", "topic_share", "topic_words", "top_words"]
    return spikes.join(
        labels.toDF(*_DOCUMENT_KEYS, *label_columns), _DOCUMENT_KEYS, "left"
    ).select(
        minute_start("minute").alias("window_start"),
        "project",
        "edits_1m",
        *label_columns,
    )


def _label_documents(
    counts: DataFrame, model: LocalLDAModel, topic_names: list[str]
) -> DataFrame:
    ranked_words = top_per_group(
        counts, _DOCUMENT_KEYS, [desc("edits"), asc("word")], LABEL_WORDS
    )
    sorted_words = sort_array(collect_list(struct("pos", "word")))["word"]
    top_words = ranked_words.groupBy(*_DOCUMENT_KEYS).agg(
        array_join(sorted_words, " ").alias("top_words")
    )
    predictions = model.transform(_vectorize_documents(counts))
    topic_distributions = predictions.select(
        *_DOCUMENT_KEYS, vector_to_array("topicDistribution").alias("shares")
    )
    topic_id = (array_position("shares", array_max("shares")) - 1).cast("int")
    return topic_distributions.join(top_words, _DOCUMENT_KEYS).select(
        *_DOCUMENT_KEYS,
        topic_id,
        array_max("shares"),
        lit(topic_names)[topic_id],
        "top_words",
    )


def _build_topic_names(counts: DataFrame, model: LocalLDAModel) -> list[str]:
    """Name each topic using the most frequent word for each of its top-weighted features."""
    topics = [
        topic.termIndices
        for topic in sorted(model.describeTopics(LABEL_WORDS).collect())
    ]
    top_feature_counts = counts.withColumn("feature", _feature_index()).filter(
        col("feature").isin(*sum(topics, []))
    )
    totals = top_feature_counts.groupBy("feature", "word").agg(
        F.sum("edits").alias("edits")
    )
    top_words = top_per_group(
        totals, ["feature"], [desc("edits"), asc("word")], limit=1
    )
    word_by_feature = dict(top_words.select("feature", "word").collect())
    return [
        " ".join(
            word_by_feature[feature] for feature in topic if feature in word_by_feature
        )
        for topic in topics
    ]


def _vectorize_documents(counts: DataFrame) -> DataFrame:
    features = counts.groupBy(*_DOCUMENT_KEYS, _feature_index()).agg(
        array_repeat(
            F.min(F.hash("word")), (1 + log2(F.sum("edits"))).cast("int")
        ).alias("run")
    )
    terms = features.groupBy(*_DOCUMENT_KEYS).agg(
        flatten(collect_list("run")).alias("terms")
    )
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(terms)


def _feature_index() -> Column:
    """Return the ``HashingTF`` index of a word's hash. It hashes integers just like ``F.hash``."""
    return pmod(F.hash(F.hash("word")), N_FEATURES)
