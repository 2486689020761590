"""Test data builders. All sites, editors, titles and malformed payloads are synthetic."""

import json
import random
import unicodedata
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from editpulse.operators.enrich import to_timestamped_edits
from editpulse.operators.pages import count_page_minutes
from editpulse.schemas import CAPTURE_SCHEMAS

DAY = "2024-01-01"


def at(clock: str, day: str = DAY) -> datetime:
    """Parse a time of day into a naive UTC datetime, the form used to compare results."""
    return datetime.fromisoformat(f"{day}T{clock}")


def event(
    clock: str, project: str | None = "en", title: str | None = "Alpha", **members
) -> dict:
    """Build a non-bot article edit with no ingestion lag. ``members`` overrides its fields."""
    event_time = at(clock, members.pop("day", DAY))
    return {
        "received_at": event_time.replace(tzinfo=UTC),
        "meta": {"dt": f"{event_time.isoformat()}Z"},
        "server_name": project,
        "title": title,
        "user": "ada",
        "bot": False,
        "type": "edit",
        "namespace": 0,
        **members,
    }


def as_json(row: dict, **options) -> str:
    """Serialize an event as a JSON feed payload, omitting ``received_at``."""
    return json.dumps({key: row[key] for key in row if key != "received_at"}, **options)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named capture table."""
    return pa.Table.from_pylist(rows, to_arrow_schema(CAPTURE_SCHEMAS[name]))


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the ``edit_events`` schema."""
    return spark.createDataFrame(
        make_arrow_table("edit_events", rows), CAPTURE_SCHEMAS["edit_events"]
    )


def make_edits_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of enriched, timestamped edits."""
    return to_timestamped_edits(make_events_df(spark, rows))


def make_long_title_events(n_pages: int, n_chars: int) -> list[dict]:
    """Build one edit per page, with padded titles so windows use far more memory than disk."""
    return [
        event("12:00", title=str(page).rjust(n_chars, "x")) for page in range(n_pages)
    ]


def make_counts_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of edit counts per page and minute."""
    return count_page_minutes(make_edits_df(spark, rows))


def write_capture(
    folder: Path, base_dir: str | None = None, **tables: list[dict]
) -> str:
    """Write a capture containing the rows from ``base_dir``, if set, followed by the given rows."""
    for name in CAPTURE_SCHEMAS:
        base_rows = (
            pq.read_table(f"{base_dir}/{name}.parquet").to_pylist() if base_dir else []
        )
        table = make_arrow_table(name, base_rows + tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class Inbox:
    """A streaming file source that tests feed one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "edit_events"
    ) -> None:
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = spark.readStream.schema(CAPTURE_SCHEMAS[table]).parquet(
            str(folder)
        )

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(make_arrow_table(self.table, rows), self.folder / ".draft")
        (self.folder / ".draft").rename(self.folder / f"{file_index}.parquet")


_SITES = [
    ("aa.example", "aawiki"),
    ("aa.example", "aawiki"),
    ("aa.words.example", "aawords"),
    ("bb.example", "bbwiki"),
    ("AA.example", "bbwiki"),
    ("shared.example", "shared"),
    ("twin.example", None),
    (None, "aawiki"),
    ("", "bbwiki"),
    (None, None),
]
_SITE_DIRECTORY = [
    ("aawiki", "aa.example", "aa", "encyclopedia"),
    ("aawords", "aa.words.example", "aa", "dictionary"),
    ("bbwiki", "bb.example", "bb", "encyclopedia"),
    ("shared", "shared.example", None, "media"),
    ("twin2", "twin.example", "dd", "news"),
    ("twin1", "twin.example", "cc", "travel"),
]
_TITLES = [
    *["Élan vital"] * 4,
    "élan__Vital ",
    unicodedata.normalize("NFD", "Élan vital"),
    "Elan vital",
    "ΟΔΟΣ",
    "οδος",
    "\U00020b9f, with a comma",
    "\uff5e wide",
    " _",
    "",
    None,
]
_USERS = [
    "ada",
    "ada",
    "Ada",
    "bo",
    "cy",
    "\U0001f9ed",
    "\uff5e",
    "192.0.2.7",
    "",
    None,
]
_LENGTHS = [(10, 20), (20, 10)] * 4 + [
    (20, 20),
    (20, 30),
    (None, 10),
    (10, None),
    (-1, 2**31 - 1),
]
_INVALID_TIMESTAMPS = [None, "", "12:30", "2025", "soon", "2025-02-30T10:00:00Z"]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " \t",
    "null",
    "17",
    '"edit"',
    "<html>",
    "{}",
    "{'type': 'edit'}",
]

# Bursts start just before hourly and six-hour boundaries, a DST change, midnight and end of input.
_BURSTS = [
    "03-29T12:50",
    "03-29T17:45",
    "03-30T00:50",
    "03-30T12:52",
    "03-30T23:45",
    "03-31T11:50",
]


def write_edge_case_capture(
    folder: Path, base_dir: str | None = None, seed: int = 0
) -> str:
    """Write a capture with ties, duplicates, nulls, late rows and events on window boundaries."""
    rng = random.Random(seed)
    events = _make_edge_case_events(rng)
    payloads = [_make_edge_case_payload(rng, row) for row in events]
    moves = [_make_move_payload(rng, row) for row in events[::2]]
    messages = [
        {
            "msg_id": -i,
            "received_at": row["received_at"],
            "event": rng.choice(["message"] * 20 + ["ping", "Message", None]),
            "data": payload,
        }
        for i, (row, payload) in enumerate(zip(events * 2, payloads + moves), start=1)
    ]
    lines = [
        {
            "file_path": f"made-up/{i // 7}.jsonl",
            "line_no": i % 7 + 1,
            "written_at": row["received_at"],
            "line": (payload or "").replace("\n", " "),
        }
        for i, (row, payload) in enumerate(zip(events, payloads))
    ]
    sites = [
        dict(zip(CAPTURE_SCHEMAS["site_directory"].names, site))
        for site in _SITE_DIRECTORY
    ]
    tables = {"edit_events": events, "feed_messages": messages, "bronze_lines": lines}
    return write_capture(folder, base_dir, site_directory=sites, **tables)


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    events = []
    for burst in _BURSTS:
        start = datetime.fromisoformat(f"2025-{burst}Z")
        for _ in range(250):
            jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
            event_time = start + timedelta(minutes=rng.randrange(36)) + jitter
            events.append(_make_edge_case_event(rng, event_time))
    for original in rng.sample(events, 80):
        delay = timedelta(hours=rng.choice([0, 0, 7]))
        events.append({**original, "received_at": original["received_at"] + delay})
    events.append(_make_edge_case_event(rng, datetime(2000, 1, 1, tzinfo=UTC)))
    events[-1]["received_at"] = events[0]["received_at"]

    # The latest event has null keys, so a stream that filters it out closes too few windows.
    events.append(event("12:40:00", None, None, user=None, day="2025-03-31"))
    return events


def _make_edge_case_event(rng: random.Random, event_time: datetime) -> dict:
    naive_iso = event_time.replace(tzinfo=None).isoformat()
    offset_iso = event_time.astimezone(
        timezone(timedelta(hours=5, minutes=30))
    ).isoformat()
    dt = rng.choice(
        [f"{naive_iso}Z"] * 12
        + [naive_iso, offset_iso, rng.choice(_INVALID_TIMESTAMPS)]
    )
    server_name, wiki = rng.choice(_SITES)
    lag = rng.choice([0, 0, 0, 0, 0, 1, -3, 20, 21, 400])
    return {
        "received_at": event_time + timedelta(minutes=lag),
        "meta": rng.choice([{"dt": dt}] * 50 + [None]),
        "server_name": server_name,
        "wiki": wiki,
        "title": rng.choice(_TITLES),
        "user": rng.choice(_USERS),
        "bot": rng.choice([False, False, True, None]),
        "minor": rng.choice([False, True, None]),
        "type": rng.choice(["edit"] * 6 + ["new", "new", "log", None]),
        "length": rng.choice(
            [dict(zip(("old", "new"), rng.choice(_LENGTHS)))] * 20 + [None, {}]
        ),
        "comment": rng.choice(
            ["", None, "fix typo", 'two\nlines, "quoted" \\u0041\u2028']
        ),
        "namespace": rng.choice([0] * 10 + [1, None]),
    }


def _make_edge_case_payload(rng: random.Random, row: dict) -> str | None:
    overrides = rng.choice(
        [{}] * 12
        + [{"namespace": value} for value in ("0", 0.0, 0.4, False, True, [0])]
        + [
            {"bot": "yes"},
            {"minor": 1},
            {"title": 1984},
            {"type": "Edit"},
            {"meta": "none"},
        ]
        + [
            {"length": value}
            for value in ([1], {"old": "n/a", "new": 5}, {"old": 2**31, "new": 1})
        ]
        + [{"tags": [{"deep": 1}], "revision": {"old": None, "more": {"deeper": True}}}]
    )
    members = {
        key: value
        for key, value in row.items()
        if value is not None or rng.random() < 0.5
    }
    json_options = {
        "ensure_ascii": rng.random() < 0.5,
        "indent": rng.choice([None, None, 1]),
    }
    text = as_json({**members, **overrides}, **json_options)
    malformed = [
        text[:-9],
        text[5:],
        text + text,
        f"[{text}]",
        f'{text},"more":1',
        f"{text}]",
    ]
    return rng.choice(
        [text] * 12 + [rng.choice(malformed), rng.choice(_MALFORMED_PAYLOADS)]
    )


def _make_move_payload(rng: random.Random, row: dict) -> str:
    log_params = rng.choice([{"target": rng.choice(_TITLES)}] * 10 + [[]])
    return as_json({**row, "type": "log", "log_type": "move", "log_params": log_params})
