"""Split conversations into training windows within a token budget, using only Spark SQL.

A window is ``<s>`` followed by whole turns::

    [SYS]system[/SYS]  [INST]user[/INST]  [ANS]assistant</s>  [ROLE]any other[TEXT]its text[/ROLE]

Texts and roles are escaped by inserting a backslash after every backslash and after the first
character of every control string. This prevents marker injection and is reversible.

Prefix sums of the token counts determine how many turns fit. Later windows start with the
conversation's first system turn and a short history. Repeated assistant turns are context only, so
the loss covers each assistant turn exactly once.

Long conversations are split into segments with a fixed number of turns (the ``stretch`` column), so
even a huge one is spread over many tasks and array sizes are bounded by the segment size. Their
texts are shuffled twice, and all others once.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from editpulse.lineage import materialize
from editpulse.llm.columns import sanitize_text, word_count
from editpulse.operators.skew import broadcast_if_small

BEGIN = "<s>"
# Delimiters for the text of each standard role. OTHER_ROLE delimits a custom role's name and text.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
OTHER_ROLE = "[ROLE]", "[TEXT]", "[/ROLE]"
CONTROL_STRINGS = [
    BEGIN,
    *(marker for pair in MARKERS.values() for marker in pair),
    *OTHER_ROLE,
]

_TURN_SORT_COLUMNS = "turn", "role", "text", "tokens"


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the tokens in a window, and on the turns and tokens it repeats as history.

    A window also ends after every ``stretch_turns`` turns of a conversation. Turn numbers are only
    used for ordering, so they may have gaps or be timestamps.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    stretch_turns: int = 512

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.stretch_turns:
            raise ValueError(
                "max_tokens must be positive and the history shorter than a stretch"
            )


def escape(text: Column) -> Column:
    """Escape every backslash and control string in the text."""
    patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, r"\\(.)", "$1")


def format_windows(
    conversations_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per window.

    ``token_count`` is the number of tokens in a turn's text and defaults to its word count; each
    marker adds one. Returns ``conv_id``; its ``n_stretches``; ``stretch`` and ``position``, the sort
    keys of its windows; ``text``; ``n_tokens``; ``n_repeated``, the number of leading turns repeated
    from an earlier window; and ``loss_spans``, the zero-based ``start`` and the ``length``, in code
    points, of each new assistant turn's text.

    Turns are never split. One that does not fit alongside the system turn gets its own window with
    ``over_budget`` set. Null texts and roles are treated as empty, null token counts as 0, and rows
    with a null ``conv_id`` as one conversation. Turns sort by number, nulls last, then by role and
    text. Duplicate rows are kept, other columns are ignored, and empty input yields no windows.
    """
    turns_df = _prepare_turns(
        conversations_df, word_count() if token_count is None else token_count
    )
    preceding_turns = (
        Window.partitionBy("conv_id", "stretch")
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    system_turn = when(col("role") == "system", struct("text", "tokens"))
    positioned_df = _assign_stretches(turns_df, budget).withColumns(
        {
            "position": count("turn").over(preceding_turns),
            "before": zeroifnull(F.sum("tokens").over(preceding_turns)),
            "system": F.first(system_turn, ignorenulls=True).over(preceding_turns),
        }
    )
    turn = struct(
        *("position", "before", "tokens", "is_context"),
        _format_turn(col("role"), col("text")).alias("formatted"),
        (col("role") == "assistant").alias("is_answer"),
        zeroifnull("system.tokens").alias("system_tokens"),
    )
    segments_df = positioned_df.groupBy("conv_id", "stretch", "n_stretches").agg(
        sort_array(collect_list(turn)).alias("turns"),
        _format_turn(lit("system"), F.max("system.text")).alias("system"),
    )
    windows_df = _assemble_windows(
        segments_df.select("*", inline(_compute_window_spans(budget)))
    )
    return windows_df.withColumn("over_budget", col("n_tokens") > budget.max_tokens)


def parse_turns(text: Column) -> Column:
    """Parse a window's text into the ``role`` and original ``text`` of each turn."""
    closing_markers = [closing for _, closing in MARKERS.values()] + [OTHER_ROLE[2]]
    raw_turns = split(
        _strip_prefix(BEGIN, text), "|".join(map(re.escape, closing_markers))
    )

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = split(
            _strip_prefix(OTHER_ROLE[0], raw_turn), re.escape(OTHER_ROLE[1])
        )
        role = unescape(get(role_and_text, 0))
        content = get(role_and_text, 1)
        for name, (opening, _) in MARKERS.items():
            role = when(raw_turn.startswith(opening), name).otherwise(role)
            content = when(
                raw_turn.startswith(opening), _strip_prefix(opening, raw_turn)
            ).otherwise(content)
        return struct(role.alias("role"), unescape(content).alias("text"))

    return transform(array_remove(raw_turns, ""), parse_turn)


def extract_loss_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(text.substr(span["start"] + 1, span["length"])),
    )


def _prepare_turns(conversations_df: DataFrame, token_count: Column) -> DataFrame:
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    n_markers = when(col("role").isin(*MARKERS), 2).otherwise(3 + word_count("role"))
    return conversations_df.select(
        "conv_id",
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        (zeroifnull(token_count.cast("long")) + n_markers).alias("tokens"),
    )


def _assign_stretches(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``stretch``, ``n_stretches`` and ``is_context``. Short conversations need no sorting."""
    segment_counts_df = turns_df.groupBy(col("conv_id").alias("owner")).agg(
        ceil(count("*") / budget.stretch_turns).alias("n_stretches")
    )
    long_convs_df = broadcast_if_small(
        materialize(segment_counts_df.filter(col("n_stretches") > 1))
    )
    join_condition = col("conv_id").eqNullSafe(col("owner"))
    short_conv_turns_df = turns_df.join(
        long_convs_df, join_condition, "anti"
    ).withColumns({"stretch": lit(0), "n_stretches": lit(1), "is_context": lit(False)})
    long_conv_turns_df = _renumber_turns(
        turns_df.join(long_convs_df, join_condition).drop("owner"), budget.stretch_turns
    )
    return short_conv_turns_df.unionByName(_with_context(long_conv_turns_df, budget))


def _renumber_turns(turns_df: DataFrame, block_size: int) -> DataFrame:
    """Replace ``turn`` with the turn's zero-based position in its conversation.

    Rows are sorted within blocks of turn numbers, so only the block counts go through a single task.
    """
    block = struct("conv_id", floor(col("turn") / block_size).alias("number"))
    blocked_df = turns_df.withColumn("block", block)
    running_count = F.sum("count").over(
        Window.partitionBy("block.conv_id").orderBy("block.number")
    )
    offsets_df = (
        blocked_df.groupBy("block")
        .count()
        .withColumn("offset", running_count - col("count"))
    )
    index_in_block = (
        row_number().over(Window.partitionBy("block").orderBy(*_TURN_SORT_COLUMNS)) - 1
    )
    renumbered_df = blocked_df.join(offsets_df, "block").withColumn(
        "turn", col("offset") + index_in_block
    )
    return renumbered_df.select(turns_df.columns)


def _with_context(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign renumbered turns to segments, replicating the first system turn and the history."""
    turn = col("turn")
    last_segment = col("n_stretches") - 1
    source_segment = floor(turn / budget.stretch_turns)
    last_history_segment = least(
        floor((turn + budget.history_turns) / budget.stretch_turns), last_segment
    )
    with_history_df = turns_df.withColumn(
        "stretch", explode(sequence(source_segment, last_history_segment))
    )

    system_turns = turns_df.filter(col("role") == "system").groupBy(
        "conv_id", "n_stretches"
    )
    system_turns = system_turns.agg(F.min(struct(*_TURN_SORT_COLUMNS)).alias("first"))
    system_turns = system_turns.select("conv_id", "n_stretches", "first.*").filter(
        last_history_segment < last_segment
    )
    system_copies_df = system_turns.withColumn(
        "stretch", explode(sequence(last_history_segment + 1, last_segment))
    )
    return with_history_df.unionByName(system_copies_df).withColumn(
        "is_context", col("stretch") > source_segment
    )


def _format_turn(role: Column, text: Column) -> Column:
    opening, separator, closing = map(lit, OTHER_ROLE)
    opening = concat(opening, escape(role), separator)
    for name, markers in MARKERS.items():
        opening = when(role == name, markers[0]).otherwise(opening)
        closing = when(role == name, markers[1]).otherwise(closing)
    return concat(opening, escape(text), closing)


def _count_window_tokens(start: Column, last: Column) -> Column:
    """Count the tokens in a window over these turns, including ``BEGIN`` and the retained system turn."""
    start = get("turns", start)
    last = get("turns", last)
    return (
        1 + start["system_tokens"] + last["before"] + last["tokens"] - start["before"]
    )


def _compute_window_spans(budget: WindowBudget) -> Column:
    """Fill windows greedily: history from ``start``, and new turns from ``first`` to ``last``."""
    turns = col("turns")

    def open_window(index: Column) -> Column:
        def is_within_budget(start: Column) -> Column:
            history_tokens = turns[index]["before"] - turns[start]["before"]
            fits = _count_window_tokens(start, index) <= budget.max_tokens
            return fits & (history_tokens <= budget.history_tokens)

        candidate_starts = sequence(
            greatest(index - budget.history_turns, lit(0)), index
        )
        start = coalesce(array_min(F.filter(candidate_starts, is_within_budget)), index)
        return struct(start.alias("start"), index.alias("first"), index.alias("last"))

    def add_turn(spans: Column, index: Column) -> Column:
        current = try_element_at(spans, lit(-1))
        finished = F.slice(spans, 1, greatest(size(spans) - 1, lit(0)))
        fits = _count_window_tokens(current["start"], index) <= budget.max_tokens
        extended = array_append(finished, current.withField("last", index))
        return when(fits, extended).otherwise(array_append(spans, open_window(index)))

    new_turn_indices = F.filter(
        sequence(lit(0), size(turns) - 1), lambda i: ~turns[i]["is_context"]
    )
    empty_spans = array().cast("array<struct<start: int, first: int, last: int>>")
    return aggregate(new_turn_indices, empty_spans, add_turn)


def _assemble_windows(spans_df: DataFrame) -> DataFrame:
    turns, start, first, last = map(col, ("turns", "start", "first", "last"))
    system_turn = when(turns[start]["system_tokens"] > 0, col("system"))
    history = F.slice(turns, start + 1, first - start)["formatted"]
    window_parts_df = spans_df.select(
        *("conv_id", "n_stretches", "stretch"),
        turns[first]["position"].alias("position"),
        concat_ws("", lit(BEGIN), system_turn, history).alias("context"),
        F.slice(turns, first + 1, last - first + 1).alias("new"),
        _count_window_tokens(start, last).alias("n_tokens"),
        (first - start + system_turn.isNotNull().cast("int")).alias("n_repeated"),
    )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        (opening, closing), length = MARKERS["assistant"], F.length(turn["formatted"])
        content_span = struct(
            (acc["end"] + len(opening)).alias("start"),
            (length - len(opening + closing)).alias("length"),
        )
        loss_spans = when(turn["is_answer"], array_append(acc["found"], content_span))
        loss_spans = coalesce(loss_spans, acc["found"])
        return struct((acc["end"] + length).alias("end"), loss_spans.alias("found"))

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(F.length("context").alias("end"), empty_spans.alias("found"))
    return window_parts_df.select(
        *("conv_id", "n_stretches", "stretch", "position"),
        concat_ws("", "context", "new.formatted").alias("text"),
        "n_tokens",
        "n_repeated",
        aggregate("new", initial_state, accumulate_loss_spans)["found"].alias(
            "loss_spans"
        ),
    )


def _strip_prefix(prefix: str, text: Column) -> Column:
    return substr(text, lit(len(prefix) + 1))
