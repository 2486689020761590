"""Extract page renames from the raw feed and resolve each page's final title."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros, when

from editpulse.functions.clock import MICROS_PER_MINUTE, MINUTES_PER_HOUR
from editpulse.functions.strict_json import with_json_object
from editpulse.lineage import materialize, materialize_as_table
from editpulse.operators.admission import is_message
from editpulse.operators.enrich import filter_not_null, project_key, with_event_time
from editpulse.operators.windows import with_running_extreme
from editpulse.schemas import STRING, struct_of

MOVE_COLUMNS = ["project", "ts", "from_title", "to_title"]

_LOG_ENTRY_SCHEMA = struct_of(
    meta=struct_of(dt=STRING),
    server_name=STRING,
    wiki=STRING,
    title=STRING,
    type=STRING,
    log_type=STRING,
    log_params=struct_of(target=STRING),
)


def extract_page_moves(feed: DataFrame) -> DataFrame:
    """Extract deduplicated page moves from feed messages, dropping any with null fields."""
    data = col("data")
    is_candidate = is_message() & (data.contains('"move"') | data.contains("\\u00"))
    entries = with_json_object(
        feed.filter(is_candidate), "data", _LOG_ENTRY_SCHEMA, "entry"
    )
    move_entries = entries.select("entry.*").filter(
        "type = 'log' AND log_type = 'move'"
    )
    moves = with_event_time(move_entries).select(
        project_key(), "ts", "title", "log_params.target"
    )
    return filter_not_null(moves.toDF(*MOVE_COLUMNS), *MOVE_COLUMNS).distinct()


def resolve_rename_chains(moves: DataFrame) -> DataFrame:
    """Add each move's ``final_title`` and the number of ``hops`` to it, counting the move itself.

    Pointer jumping doubles the distance covered in each iteration, so a chain of n moves takes
    log2(n) iterations. Resolved moves are not rewritten.
    """
    resolved_dfs = []
    chains = _with_successor(materialize(moves)).withColumns(
        {"final_title": col("to_title"), "hops": lit(1)}
    )
    while True:
        chains = materialize_as_table(chains)
        resolved_dfs.append(chains.filter(col("ahead").isNull()))
        unresolved = filter_not_null(chains, "ahead")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs).drop("ahead")
        successor_lookup = reduce(
            DataFrame.unionByName, resolved_dfs, unresolved
        ).select(
            struct(*MOVE_COLUMNS).alias("ahead"),
            struct("ahead", "final_title", "hops").alias("rest"),
        )
        chains = unresolved.join(successor_lookup, "ahead").select(
            *MOVE_COLUMNS,
            "rest.ahead",
            "rest.final_title",
            (col("hops") + col("rest.hops")).alias("hops"),
        )


def _with_successor(moves: DataFrame) -> DataFrame:
    """Add ``ahead``, the next move from the new title, breaking ties by smallest target title."""
    endpoints = array(
        struct(col("from_title").alias("title"), lit(True).alias("departs")),
        struct(col("to_title").alias("title"), lit(False).alias("departs")),
    )
    linked = with_running_extreme(
        moves.select("*", inline(endpoints)),
        "ahead",
        F.min,
        when(col("departs"), struct(*MOVE_COLUMNS)),
        keys=["title", "project"],
        order=-unix_micros("ts"),
        block_size=MINUTES_PER_HOUR * MICROS_PER_MINUTE,
    )
    return linked.filter(~col("departs")).select(*MOVE_COLUMNS, "ahead")
