"""Test event-time parsing, admission and typed reads. The malformed payloads are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from editpulse.functions.clock import (
    floor_div,
    parse_event_time,
    utc_date,
    utc_wall_clock,
)
from editpulse.functions.titles import normalize_title
from editpulse.operators.admission import select_admitted_lines, with_outcome
from editpulse.operators.enrich import enrich
from editpulse.session import configured
from editpulse.sources.bronze import parse_lines, read_bronze
from tests.captures import at, event, make_events_df
from tests.comparison import collect_sorted, collect_tuples

# Daylight saving time starts in Berlin on this date: clocks skip from 02:00 to 03:00.
SPRING_FORWARD = "2025-03-30"

EVENT_TIMES = {
    "2025-03-30T02:30:00Z": "02:30:00",
    "2025-03-30T02:30:00": "02:30:00",
    "2025-03-30 02:30:00": "02:30:00",
    "2025-03-30T02:30:00.250": "02:30:00.250",
    "2025-03-30T02:30:00,25Z": "02:30:00.250",
    "2025-03-30T02:30:00.123456789Z": "02:30:00.123456",
    "2025-03-30T08:00:00+05:30": "02:30:00",
    "2025-03-30T08:00:00+0530": "02:30:00",
    "2025-03-29T21:30:00-05": "02:30:00",
    "2025-03-30T02:30Z": "02:30:00",
    "2025-03-30T02:30": "02:30:00",
    "2025-03-30": "00:00:00",
    "20250330T023000Z": "02:30:00",
    "20250330T080000.5+0530": "02:30:00.500",
    "2025-03-30T8:15:2.1Z": None,
    "2025-02-30T02:30:00Z": None,
    "2025-13-41T25:61:00Z": None,
    "2025-03-30T02:30:00 Europe/Berlin": None,
    "2025-03-30T02:30:00 NZ": None,
    "30/03/2025 9h15": None,
    "12:30": None,
    "2025": None,
    "now": None,
    "": None,
    None: None,
}

ADMISSION_OUTCOMES = {
    '{"type":"edit","namespace":0}': "admitted",
    ' {"type":\n"new"}\n': "admitted",
    '{"type":"\\u0065dit","namespace":-0.0}': "admitted",
    '{"type":"edit","namespace":0e3}': "admitted",
    '{"type":"edit","namespace":false}': "admitted",
    '{"type":"log","type":"edit"}': "admitted",
    '{"type":"edit","namespace":null}': "wrong_namespace",
    '{"type":"edit","namespace":"0"}': "wrong_namespace",
    '{"type":"edit","namespace":"false"}': "wrong_namespace",
    '{"type":"edit","namespace":0.4}': "wrong_namespace",
    '{"type":"edit","namespace":true}': "wrong_namespace",
    '{"type":"Edit"}': "wrong_type",
    '{"type":["edit"]}': "wrong_type",
    "{}": "wrong_type",
    '[{"type":"edit"}]': "not_object",
    '""': "not_object",
    "null": "not_object",
    '{"type":': "malformed",
    '{"type":"edit"}{"type":"edit"}': "malformed",
    '{"type":"edit"},{"type":"edit"}': "malformed",
    '{"type":"edit"}],"tags":["x"': "malformed",
    '{"type":"edit","meta":{"dt":1,}}': "malformed",
    '{"type":"edit","size":NaN}': "malformed",
    "{'type':'edit'}": "malformed",
    " ": "malformed",
    "": "empty",
    None: "empty",
}


def make_string_df(spark, values, column_name="text"):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def messages(spark, payloads):
    return make_string_df(spark, payloads, "data").withColumn("event", lit("message"))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Pacific/Kiritimati"])
def test_event_times_do_not_depend_on_session_time_zone(spark, zone):
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        ts = parse_event_time("text")
        time_cols = [ts, utc_wall_clock(ts), utc_date(ts)]
        rows = collect_tuples(
            make_string_df(spark, EVENT_TIMES).select("text", *time_cols)
        )
    for text, instant, wall_clock, day in rows:
        expected_time = EVENT_TIMES[text]
        assert (
            instant
            == wall_clock
            == (expected_time and at(expected_time, SPRING_FORWARD))
        ), text
        assert day == (expected_time and date.fromisoformat(SPRING_FORWARD)), text


def test_floor_div_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-61, -60, -1, 0, 59, 60, 2**60 - 1]
    result_df = spark.createDataFrame([(n,) for n in numbers], "n long").select(
        floor_div("n", 60)
    )
    assert collect_tuples(result_df) == [(n // 60,) for n in numbers]


def test_outcome_reports_first_rejection_reason(spark):
    outcomes_df = with_outcome(messages(spark, ADMISSION_OUTCOMES))
    assert (
        dict(collect_tuples(outcomes_df.select("data", "outcome")))
        == ADMISSION_OUTCOMES
    )


def test_admission_requires_exact_message_event_name(spark):
    event_names = make_string_df(spark, ["ping", "Message", None], "event")
    feed = event_names.withColumn("data", lit('{"type":"new"}'))
    assert collect_tuples(with_outcome(feed).select("outcome").distinct()) == [
        ("not_message",)
    ]
    assert select_admitted_lines(feed).isEmpty()


def test_admitted_types_and_namespace_are_configurable(spark):
    feed = messages(
        spark, ['{"type":"log","namespace":4}', '{"type":"log"}', '{"type":"edit"}']
    )
    assert collect_tuples(select_admitted_lines(feed, ["log"], 4)) == [
        ('{"type":"log","namespace":4}',)
    ]


def test_bronze_line_preserves_full_payload_and_unescapes_unicode(spark):
    change = {
        "type": "edit",
        "title": "東京 🧭",
        "comment": "a\nb",
        "extra": {"id": 2**70, "x": None},
    }
    payloads = [
        json.dumps(change, indent=2, ensure_ascii=escaped) for escaped in (True, False)
    ]
    lines = [
        line
        for (line,) in collect_tuples(select_admitted_lines(messages(spark, payloads)))
    ]
    assert [json.loads(line) for line in lines] == [change, change]
    assert all("東京 🧭" in line and "\n" not in line for line in lines)


def test_unicode_unescaping_leaves_other_content_unchanged(spark):
    other_fields = (
        r'"type":"edit","a":5.0,"b":1e400,"c":%s,"d":"\ud800 \udc00 \\u00e9 \u0022"'
        % ("7" * 42)
    )
    escaped_df = messages(
        spark, [r'{"title":"\u00E9\ud83e\udded\\\u6771",%s}' % other_fields]
    )
    assert collect_tuples(select_admitted_lines(escaped_df)) == [
        (r'{"title":"é🧭\\東",%s}' % other_fields,)
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"title":"a","bot":"yes","length":{"old":"n/a","new":5}}': (
            "a",
            None,
            None,
            5,
        ),
        '{"length":{"old":{"deep":[1]},"new":5},"title":7,"bot":true}': (
            "7",
            True,
            None,
            5,
        ),
        '{"length":{"old":3000000000,"new":1.5},"title":{"x":1}}': (
            '{"x":1}',
            None,
            None,
            None,
        ),
        '{"length":[1,{"old":2}],"title":"b","unknown":1}': ("b", None, None, None),
        '{"length":{"old":1,},"title":"c"}': (None, None, None, None),
        '[{"title":"d"}]': (None, None, None, None),
    }
    events = parse_lines(make_string_df(spark, [*expected, "", " \t"], "line"))
    assert collect_tuples(events.select("title", "bot", "length.*")) == list(
        expected.values()
    )


def test_read_bronze_splits_on_line_feed_only(spark, tmp_path):
    (tmp_path / "a.jsonl").write_bytes(
        '{"title":\r"x y"}\r\n\r\n{"title":"z"}'.encode()
    )
    assert collect_sorted(read_bronze(spark, str(tmp_path), ["title"])) == [
        ("x y",),
        ("z",),
    ]


def test_enrichment_keeps_every_row(spark):
    events = [
        event("12:00", "en", wiki="enwiki", length={"old": 1000, "new": 1050}),
        event("12:00", None, wiki="enwiki", length={"old": -1, "new": 2**31 - 1}),
        event("12:00", "", wiki="enwiki", length={"new": 7}, meta=None),
    ]
    assert collect_tuples(
        enrich(make_events_df(spark, events)).select("ts", "project", "delta_bytes")
    ) == [
        (at("12:00"), "en", 50),
        (at("12:00"), "enwiki", 2**31),
        (None, "", None),
    ]


def test_normalize_title_ignores_case_spacing_and_unicode_form_but_keeps_accents(spark):
    titles = {" Café__Noir": "café noir", "CAFÉ _noir_": "café noir", "Cafe": "cafe"}
    titles |= {"ΟΔΟΣ": "οδος", "Ångström": "ångström", "_": "", None: None}
    assert (
        dict(
            collect_tuples(
                make_string_df(spark, titles).select(
                    "text", normalize_title(col("text"))
                )
            )
        )
        == titles
    )
