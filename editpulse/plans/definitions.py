"""CTEs and expressions shared by the plans' reference queries, written for clarity over speed."""


def event_time_sql(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string as a naive UTC timestamp, or null if invalid."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{timestamp_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ)))
        WHEN regexp_full_match({expr}, '{timestamp_pattern}') THEN TRY_CAST({expr} AS TIMESTAMP)
    END"""


def json_object_sql(expr: str) -> str:
    """Return SQL that parses a string as a single well-formed JSON object, or null otherwise."""
    cast_expr = f"TRY_CAST({expr} AS JSON)"
    return f"CASE WHEN json_type({cast_expr}) = 'OBJECT' THEN {cast_expr} END"


def closed(window_end: str) -> str:
    """Return a SQL predicate for whether the final watermark of ``edits`` has closed a window."""
    return f"{window_end} <= (SELECT max(ts) FROM edits) - INTERVAL 20 MINUTE"


# Window and gold table CTEs. Requires a preceding ``events`` with ts, project, page_title and bot.
WINDOW_CTES = """
edits AS (
    SELECT *, date_trunc('minute', ts) AS minute_start, date_trunc('hour', ts) AS hour_start
    FROM events WHERE ts IS NOT NULL
),
windowed AS (
    SELECT *, minute_start - to_minutes(unnest(range(10))) AS window_start FROM edits
),
by_project AS (
    SELECT minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end, project,
        count(*) AS edits, count(DISTINCT page_title) AS unique_pages,
        count(*) FILTER (bot) / count(*) AS bots_share
    FROM edits GROUP BY ALL
),
top_pages AS (
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, project, page_title,
        count(*) AS edits
    FROM windowed GROUP BY ALL
),
baselines AS (
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, project,
        count(*) AS edits_10m
    FROM windowed GROUP BY ALL
),
scores AS (
    SELECT m.window_start, window_end, project, m.edits AS edits_1m, edits_10m,
        10 * edits_1m / edits_10m AS ratio,
        (edits_1m - edits_10m / 10) / sqrt(greatest(edits_10m / 10, 1)) AS score,
        edits_10m >= 5 AND 5 * edits_1m >= edits_10m AS is_spike
    FROM by_project m JOIN baselines USING (window_end, project)
),
spikes AS (SELECT * EXCLUDE (is_spike) FROM scores WHERE is_spike),
crosslang AS (
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, page_title,
        string_agg(DISTINCT project, ',' ORDER BY project) AS projects,
        count(*) AS total_edits, count(DISTINCT project)::INT AS n_projects
    FROM windowed GROUP BY ALL HAVING n_projects >= 2
)"""

# WINDOW_CTES over the ``edit_events`` table.
EDIT_CTES = f"""
events AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        {event_time_sql("meta.dt")} AS ts, coalesce(server_name, wiki) AS project,
        title AS page_title, "user" AS editor,
        "length"."old" AS length_old, "length"."new" AS length_new
    FROM edit_events
), {WINDOW_CTES}"""

# WINDOW_CTES over a preceding ``objects`` CTE that holds each event as JSON in ``doc``.
JSON_EVENT_CTES = f"""
events AS (
    SELECT {event_time_sql("(doc ->> '$.meta.dt')")} AS ts,
        coalesce(doc ->> 'server_name', doc ->> 'wiki') AS project,
        doc ->> 'title' AS page_title, (doc -> 'bot')::VARCHAR = 'true' AS bot
    FROM objects
), {WINDOW_CTES}"""

# Each feed message with its admission outcome, and the admitted JSON objects.
ADMISSION_CTES = f"""
messages AS (SELECT *, {json_object_sql("data")} AS doc FROM feed_messages),
outcomes AS (
    SELECT *, CASE
        WHEN event IS DISTINCT FROM 'message' THEN 'not_message'
        WHEN coalesce(data, '') = '' THEN 'empty'
        WHEN NOT json_valid(data) THEN 'malformed'
        WHEN doc IS NULL THEN 'not_object'
        WHEN coalesce(doc ->> 'type', '') NOT IN ('edit', 'new') THEN 'wrong_type'
        WHEN NOT json_exists(doc, 'namespace') THEN 'admitted'
        WHEN (doc -> 'namespace')::VARCHAR = 'false' THEN 'admitted'
        WHEN TRY_CAST((doc -> 'namespace')::VARCHAR AS DOUBLE) = 0 THEN 'admitted'
        ELSE 'wrong_namespace'
    END AS outcome
    FROM messages
),
objects AS (SELECT doc FROM outcomes WHERE outcome = 'admitted')"""

# Edits joined to the site directory. Must follow EDIT_CTES.
SITE_CTES = """
hosts AS (SELECT server_name, min(wiki) AS code FROM site_directory GROUP BY ALL),
located AS (
    SELECT e.*, d.wiki AS site, d.lang, d.family
    FROM edits e
    LEFT JOIN hosts h ON h.server_name = e.server_name
    LEFT JOIN site_directory d ON d.wiki = if(e.server_name IS NULL, e.wiki, h.code)
)"""

TOP_PAGES_ORDER = "edits DESC, project NULLS LAST, page_title NULLS LAST"
