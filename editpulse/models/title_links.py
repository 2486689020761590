"""Link differently titled pages about the same subject, based on editing behaviour.

Pages in different projects become candidate pairs when they share a *signal* at about the same
time: an editor, a summary word, a title trigram, or a burst of editors. Titles that differ only in
case or spacing are always paired, as are pages that share a rare signal. For a frequent signal,
each page is paired with the immediately preceding and following page in every other project. A
story is therefore fully paired however many projects it spans, while the candidate count for a
common word is O(edits * projects) rather than quadratic in edits.

No dictionary is needed. Candidates with identical titles serve as positive examples, and a
classifier learns from their timing and editor features without seeing the titles. It then scores
the remaining pairs, and title similarity boosts that score. The results are suggestions, not
verified links.
"""

from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    asc,
    avg,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    percentile_approx,
    regexp_extract_all,
    regexp_replace,
    session_window,
    size,
    stddev_pop,
    struct,
    substring_index,
    transform,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from editpulse.functions.clock import epoch_day
from editpulse.functions.evaluation import with_column_once
from editpulse.lineage import materialize, materialize_as_table
from editpulse.models.fitting import feature_vector, fit_classifier, with_probability
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null, is_human
from editpulse.operators.meetings import meetings
from editpulse.operators.ranking import top_per_group
from editpulse.operators.skew import broadcast_if_small
from editpulse.operators.windows import aggregate_per_minute
from editpulse.session import preferring, get_shuffle_partitions
from editpulse.settings import WINDOW_MINUTES

# Minimum number of editors in a burst (the "crowd" signal).
MIN_CROWD_SIZE = 3

# Assumed minimum fraction of same-subject page pairs that have identical titles. Without this
# floor, calibration would inflate a weak model's top predictions to certainty.
MIN_EQUAL_SHARE = 0.5

_BEHAVIOUR_SIGNALS = ("editor", "word", "crowd")
_TITLE_HASHES = 3
_MIN_NON_MATCH_PROBABILITY = 0.01
_ROUNDING_TOLERANCE = 1e-9

# Each edit fans out to many pairs, so keep the input of each pair generation task small.
_EDITS_PER_TASK = 8_000

# Stored pairs are compact, so use small splits. The JVM does not JIT-compile longer methods.
_PAIR_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_link_candidates(edits: DataFrame) -> DataFrame:
    """Build candidate page pairs ``a`` and ``b`` with ``features`` and title comparison columns.

    ``same_title`` is the training label, and ``spelling`` the Jaccard similarity of title trigrams.
    ``plausible`` is false if the titles contain different numbers, the host names share a language
    code, or either project has both titles. ``traits`` holds the features as a plain array, and
    ``most_spelling`` is a cheap upper bound on ``spelling``.

    Pairs are materialized as ``id_a`` and ``id_b`` with their evidence. The rest is computed lazily
    for the rows and columns that are read, so materializing the result would compute all of it.
    """
    human_edits = filter_not_null(edits.filter(is_human()), "user", *PAGE_KEYS)
    human_edits = materialize(
        human_edits.select(struct(*PAGE_KEYS).alias("page"), "user", "ts", "comment")
    )
    visits = human_edits.groupBy("page", "user", epoch_day("ts")).agg(
        F.min("ts").alias("ts")
    )
    n_tasks = max(
        get_shuffle_partitions(edits.sparkSession),
        human_edits.count() // _EDITS_PER_TASK,
    )
    pairs = materialize_as_table(
        meetings(
            _extract_signals(human_edits, visits),
            _BEHAVIOUR_SIGNALS,
            "variant",
            n_tasks,
        )
    )

    pages = materialize_as_table(_build_page_profiles(visits))
    profiles = broadcast_if_small(pages.drop("title"))
    for side in "ab":
        side_profiles = profiles.toDF(*(f"{name}_{side}" for name in profiles.columns))
        pairs = pairs.join(
            side_profiles.withColumnRenamed(f"page_{side}", side), f"id_{side}"
        )
    for side, other_side in ("ab", "ba"):
        # Provably unique join keys let Spark eliminate these joins when their columns are unused.
        pages_by_id = pages.groupBy(col("id").alias(f"id_{side}"))
        pairs = pairs.join(
            pages_by_id.agg(first("title").alias(f"title_{side}")), f"id_{side}", "left"
        )
        page_ids = pages.select(col("id").alias(f"rival_{side}")).distinct()
        conflicting_page = struct(
            col(f"{side}.project"), col(f"{other_side}.page_title")
        )
        pairs = pairs.join(
            page_ids, _page_id(conflicting_page) == col(f"rival_{side}"), "left"
        )
    numbers = [col(f"title_{side}.number") for side in "ab"]
    languages = [substring_index(f"{side}.project", ".", 1) for side in "ab"]
    has_no_conflict = coalesce("rival_a", "rival_b").isNull()
    is_plausible = (
        (numbers[0] == numbers[1]) & (languages[0] != languages[1]) & has_no_conflict
    )
    trigrams = [col(f"title_{side}.trigrams") for side in "ab"]
    jaccard = try_divide(size(array_intersect(*trigrams)), size(array_union(*trigrams)))
    return pairs.select(
        "a",
        "b",
        *(f"{kind}_evidence" for kind in _BEHAVIOUR_SIGNALS),
        zeroifnull(when(is_plausible, jaccard)).alias("spelling"),
        (col("a.page_title") == col("b.page_title")).alias("same_title"),
        is_plausible.alias("plausible"),
        feature_vector(_feature_columns()),
        array(*map(zeroifnull, _feature_columns())).alias("traits"),
        _max_trigram_overlap(col("sketch_a"), col("sketch_b")).alias("most_spelling"),
        "id_a",
        "id_b",
    )


def train_link_model(candidates: DataFrame) -> LogisticRegressionModel:
    """Train the classifier on the ``build_link_candidates`` pairs with behavioural evidence."""
    with preferring(candidates.sparkSession, _PAIR_READ_CONF):
        return fit_classifier(
            candidates.filter(_has_behavioural_evidence()),
            "same_title",
            len(_feature_columns()),
        )


def link_titles(
    candidates: DataFrame, model: LogisticRegressionModel, min_score: float = 0.5
) -> DataFrame:
    """Suggest links between different titles, at most one per page and target project.

    This is positive-unlabelled learning: true translations among the negative examples scale all
    probabilities down by a constant factor (Elkan and Noto, 2008). ``score`` corrects for this,
    estimating the factor from the highest-scoring pairs with identical titles. Only one of a page's
    candidates in a project can be correct, so their odds are normalized against each other.
    """
    candidates = candidates.withColumns(
        {f"project_{side}": col(f"{side}.project") for side in "ab"}
    )
    with preferring(candidates.sparkSession, _PAIR_READ_CONF):
        positives = candidates.filter(col("same_title") & _has_behavioural_evidence())
        positives = with_probability(positives, model, "likeness")
        p90_probability = positives.agg(percentile_approx("likeness", 0.9)).first()[0]
        label_frequency = max(p90_probability or 0.0, MIN_EQUAL_SHARE)

        # Prune pairs whose upper-bound score misses the threshold even with no competing pairs.
        max_odds = _link_odds(
            _predict_probability(model), col("most_spelling"), label_frequency
        )
        eligible_pairs = candidates.filter(
            1 - 1 / (1 + max_odds) >= min_score - _ROUNDING_TOLERANCE
        )
        links = materialize_as_table(eligible_pairs.select("id_a", "project_b"))

        # Every competing pair counts towards the total odds, however low its own. Links that fail
        # the threshold on side a are dropped, so their totals for side b need not be computed.
        for side, other_side in ("ab", "ba"):
            group_keys = [f"id_{side}", f"project_{other_side}"]
            competing_pairs = _with_odds(
                _filter_by_keys(candidates, links, group_keys), model, label_frequency
            )
            competing_pairs = materialize_as_table(competing_pairs)
            total_odds = competing_pairs.groupBy(*group_keys).agg(
                F.sum("odds").alias(f"claims_{side}")
            )
            links = (competing_pairs if side == "a" else links).join(
                total_odds, group_keys
            )
            meets_threshold = col("odds") / (1 + col(f"claims_{side}")) >= min_score
            links = materialize_as_table(links.filter(meets_threshold))
    links = links.withColumn(
        "score", col("odds") / (1 + greatest("claims_a", "claims_b"))
    )
    for side, other_side in ("ab", "ba"):
        sort_keys = [desc("score"), asc(other_side)]
        links = top_per_group(
            links, [side, f"project_{other_side}"], sort_keys, limit=1
        )
    return links.select(
        "project_a",
        col("a.page_title").alias("title_a"),
        "project_b",
        col("b.page_title").alias("title_b"),
        *(f"{kind}_evidence" for kind in _BEHAVIOUR_SIGNALS),
        "spelling",
        "score",
    )


def _filter_by_keys(
    candidates: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep the candidates whose ``keys`` (page id, project) appear in ``lookup``.

    Unlike a join, a filter is pushed down below the expensive derived columns, and the id-only
    filter runs before any page lookup.
    """
    prefiltered = candidates.filter(col(keys[0]).isin(lookup.select(keys[0])))
    return prefiltered.filter(struct(*keys).isin(lookup.select(*keys)))


def _with_odds(
    candidates: DataFrame, model: LogisticRegressionModel, label_frequency: float
) -> DataFrame:
    """Add the link ``odds``, which are null for identical titles and implausible pairs."""
    odds = _link_odds(col("likeness"), col("spelling"), label_frequency)
    scored = with_probability(candidates, model, "likeness").drop(
        "traits", "most_spelling"
    )
    return with_column_once(
        scored, "odds", when(col("plausible") & ~col("same_title"), odds)
    )


def _link_odds(
    probability: Column, title_similarity: Column, label_frequency: float
) -> Column:
    behaviour_score = when(
        _has_behavioural_evidence(), probability / label_frequency
    ).otherwise(0.0)
    non_match_probability = greatest(1 - behaviour_score, lit(0.0)) * (
        1 - title_similarity**3
    )
    return 1 / greatest(non_match_probability, lit(_MIN_NON_MATCH_PROBABILITY)) - 1


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the model's probability, up to rounding error, without building a vector per row."""
    terms = (
        col("traits")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_page_profiles(visits: DataFrame) -> DataFrame:
    """Return each ``page`` with its ``id``, visit ``profile``, and ``title`` digits and trigrams.

    ``sketch`` holds the title's trigram count and a 64-bit bitmap where each trigram sets one bit.
    """

    def set_trigram_bit(bitmap: Column, trigram: Column) -> Column:
        return bitmap.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), F.hash(trigram))
        )

    epoch_seconds = unix_seconds("ts")
    profile = struct(
        count("*").alias("visits"),
        F.min(epoch_seconds).alias("onset"),
        avg(epoch_seconds).alias("centre"),
        stddev_pop(epoch_seconds).alias("spread"),
    )
    pages = visits.groupBy("page").agg(profile.alias("profile"))
    trigram_hashes = transform(
        _trigrams("page.page_title"), lambda trigram: xxhash64(trigram)
    )
    digits = regexp_replace("page.page_title", r"\D", "")
    bitmap = aggregate("trigrams", lit(0).cast("long"), set_trigram_bit)
    return with_column_once(pages, "trigrams", array_distinct(trigram_hashes)).select(
        "page",
        "profile",
        _page_id().alias("id"),
        struct(digits.alias("number"), "trigrams").alias("title"),
        struct(size("trigrams").alias("size"), bitmap.alias("bits")).alias("sketch"),
    )


def _extract_signals(edits: DataFrame, visits: DataFrame) -> DataFrame:
    """Return signals as rows of page ``id``, ``project``, ``ts``, ``kind`` and a hashed ``clue``.

    Every edit produces signals. Only bursts are derived from ``visits`` (each editor's first edit
    per page and day), so that returning editors are not counted again.
    """

    def min_hash(seed: int) -> Column:
        return array_min(
            transform("trigrams", lambda trigram: xxhash64(trigram, lit(seed)))
        )

    words = array_distinct(regexp_extract_all(lower("comment"), lit(r"(?U)\w{3,}"), 0))
    edits_with_trigrams = with_column_once(
        edits, "trigrams", _trigrams("page.page_title")
    )
    signal_sources = {
        "editor": (edits, col("user")),
        "word": (edits, explode(words)),
        "crowd": (_detect_editor_bursts(visits), lit(0)),
        "title": (
            edits_with_trigrams,
            explode(array(*map(min_hash, range(_TITLE_HASHES)))),
        ),
        "variant": (edits_with_trigrams, col("trigrams")),
    }
    base_columns = _page_id().alias("id"), "page.project", "ts"
    signal_dfs = (
        df.select(*base_columns, lit(kind).alias("kind"), signal.alias("clue"))
        for kind, (df, signal) in signal_sources.items()
    )
    return reduce(
        DataFrame.union, (df.withColumn("clue", xxhash64("clue")) for df in signal_dfs)
    )


def _detect_editor_bursts(visits: DataFrame) -> DataFrame:
    """Return the ``page`` and start ``ts`` of each session window with enough new editors."""
    visits_per_minute = aggregate_per_minute(visits, ["page"], first_ts=F.min("ts"))
    sessions = visits_per_minute.groupBy(
        "page", session_window("first_ts", f"{WINDOW_MINUTES} minutes")
    ).agg(F.min("first_ts").alias("ts"), F.sum("edits").alias("people"))
    return sessions.filter(col("people") >= MIN_CROWD_SIZE).select("page", "ts")


def _page_id(page: Column | str = "page") -> Column:
    """Hash ``page`` into a surrogate key, so that pairs are shuffled without their titles."""
    return xxhash64(page)


def _trigrams(title_column: str) -> Column:
    normalized = regexp_replace(
        lower(concat(lit(" "), title_column, lit(" "))), r"[\s_]+", " "
    )
    return regexp_extract_all(normalized, lit("(?=(...))"), 1)


def _max_trigram_overlap(a: Column, b: Column) -> Column:
    """Upper-bound the Jaccard similarity: each differing sketch bit implies an unshared trigram."""
    hamming_distance = bit_count(a.bits.bitwiseXOR(b.bits))
    return (a.size + b.size - hamming_distance) / greatest(
        a.size + b.size + hamming_distance, lit(1)
    )


def _has_behavioural_evidence() -> Column:
    return sum(col(f"{kind}_evidence") for kind in _BEHAVIOUR_SIGNALS) > 0


def _feature_columns() -> list[Column]:
    a, b = col("profile_a"), col("profile_b")
    has_burst_evidence = col("crowd_evidence") > 0
    timing_features = [
        log1p("gap"),
        log1p(F.abs(a.onset - b.onset)),
        log1p(F.abs(a.centre - b.centre)),
        F.abs(log1p(a.spread) - log1p(b.spread)),
    ]
    return [
        *(log1p(f"{kind}_evidence") for kind in _BEHAVIOUR_SIGNALS),
        log(least(a.visits, b.visits)),
        F.abs(log(a.visits / b.visits)),
        *timing_features,
        *(
            when(has_burst_evidence, feature).otherwise(0.0)
            for feature in timing_features
        ),
    ]
