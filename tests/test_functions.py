"""Tests for column expressions on inputs where Spark's defaults differ from the required behavior."""

import base64
import random
import re
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from migration_lens.functions import content, dates, fields, markup, paths, text
from tests.support import make_df, collect_records


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dict key to its expected value."""

    def assert_cases(column_fn, cases, data_type="string"):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert [
            row["result"]
            for row in collect_records(
                input_df.select(column_fn("value").alias("result"))
            )
        ] == list(cases.values())

    return assert_cases


def test_trim_removes_only_unicode_whitespace(check):
    check(
        text.trim,
        {"\xa0\t a b\u3000\n": "a b", "\u200ba": "\u200ba", " ": "", None: None},
    )


def test_sheet_names_are_sanitized_and_truncated(check):
    check(text.sheet_name, {"a\\/*?:[]b": "ab", "😀" * 40: "😀" * 31})


def test_process_reference_names_are_sanitized(check):
    check(
        text.process_reference_name,
        {"Agile-custom é": "Agilecustom", "SYS-tem_1": "custom_SYStem_1", "é": ""},
    )


def test_folder_labels_are_safe_and_distinct(spark):
    names = ["a/b", "a\\b", "A/B", "..", "", "é" * 300]
    labels_df = make_df(spark, "name string", [(name,) for name in names]).select(
        text.folder_label("name").alias("label")
    )
    distinct_labels = {row["label"].lower() for row in collect_records(labels_df)}
    assert len(distinct_labels) == len(names)
    assert all(
        label.isascii() and len(label) < 60 and not set(label) & set("/\\.")
        for label in distinct_labels
    )


def test_path_functions(check):
    check(paths.ancestors, {"/a/b": ["", "/a"], "a": [], "é//b/": ["é", "é/", "é//b"]})
    check(paths.parent_path, {"h/c": "h", "/c": "", "c": None})
    check(
        lambda value: paths.replace_path_root(value, F.lit("$1")),
        {"P\\a": "$1\\a", "P": "$1", None: None},
    )


def test_instant_parses_only_valid_iso_timestamps(check):
    invalid = [
        "2023-02-29T00:00:00Z",
        "2023-01-01T00:00:60Z",
        "2023-01-01T00:00:00",
        "2023-01-01T00:00:00Z\n",
        "",
    ]
    check(
        dates.instant,
        {
            "2024-02-29T01:02:03.5Z": datetime(2024, 2, 29, 1, 2, 3, 500_000, UTC),
            **dict.fromkeys(invalid),
        },
    )


def test_clock_text_formats_in_utc(check):
    cases = {
        datetime(2024, 10, 3, 16, 7, 59, tzinfo=UTC): "03-Oct-2024 04:07 PM",
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC): "10-Mar-2024 02:30 AM",
        datetime(1969, 12, 31, 0, 0, tzinfo=UTC): "31-Dec-1969 12:00 AM",
    }
    check(dates.clock_text, cases, "timestamp")


def test_format_duration_does_not_carry_rounded_seconds_into_minutes(spark):
    start = datetime(2024, 1, 1, tzinfo=UTC)
    durations = [timedelta(hours=26, minutes=5, seconds=0.25), timedelta(seconds=59.96)]
    df = make_df(
        spark,
        "start timestamp, end timestamp",
        [(start, start + duration) for duration in durations],
    )
    formatted = [
        row["text"]
        for row in collect_records(
            df.select(dates.format_duration("start", "end").alias("text"))
        )
    ]
    assert formatted == [
        "26 hours, 5 minutes, 0.3 seconds",
        "0 hours, 0 minutes, 60.0 seconds",
    ]


def test_display_name_is_extracted_only_from_well_formed_json_objects(check):
    # All names are fictional.
    unchanged = [
        '{"displayName": 7}',
        '{"displayName": "Bo"}]',
        '{"displayName": "Bo"',
        "{'displayName': 'Bo'}",
        "Bo",
    ]
    check(
        fields.display_name,
        {
            '{"displayName": "B\\u00f8"}': "Bø",
            **{value: value for value in unchanged},
            None: None,
        },
    )


def test_plain_text_strips_tags_and_decodes_entities(check):
    cases = {
        "1 &lt; 2 &amp;lt; &copy": "1 < 2 &lt; ©",
        "&lt;b&gt;bold&lt;/b&gt;&nbsp;": "bold\xa0",
        '<a href="<">x\ry</a>': "x\ry",
        "&#0000000065;&#" + "9" * 5000 + ";": "A\N{REPLACEMENT CHARACTER}",
        "&#1;&#11;&#x7F;&#xFFFF;&#xFDD0&#x81;": "\x01\x0b\x7f\uffff\ufdd0\x81",
        "&#0;&#xD800;&#x110000;&#128;&#13;&#;&#x;&notit;": "\ufffd\ufffd\ufffd€\r&#;&#x;¬it;",
        None: None,
    }
    check(markup.plain_text, cases)


def test_plain_text_strips_unclosed_links_correctly_in_linear_time(check):
    rng = random.Random(1)
    fuzz_inputs = [
        "".join(rng.choices(["<a ", "</a>", "<", ">", "\n", "x"], k=12))
        for _ in range(3000)
    ]
    cases = {
        html: re.sub("<[^<]+?>", "", re.sub("<a [^>]*>(.*?)</a>", r"\1", html))
        for html in fuzz_inputs
    }
    start_time = time.monotonic()
    check(
        markup.plain_text,
        {**cases, "<a x>y" * 200_000: "y" * 200_000, "<a " * 400_000: "<a " * 400_000},
    )
    assert time.monotonic() - start_time < 60


def test_looks_binary_classifies_every_byte_value(check):
    control_bytes = {*range(7), 11, *range(14, 27), *range(28, 32), 127}
    cases = {bytes([byte]): byte in control_bytes for byte in range(256)}
    check(
        content.looks_binary,
        {**cases, b"": False, b"x" * 1023 + b"\0": True, b"x" * 1024 + b"\0": False},
        "binary",
    )


def test_base64_has_no_line_breaks(check):
    check(
        content.as_base64,
        {data: base64.b64encode(data).decode() for data in (b"", bytes(range(256)))},
        "binary",
    )


def test_is_removal_detects_delete_change_types(check):
    check(
        content.is_removal,
        {
            "delete": True,
            "merge,\xa0delete ": True,
            "undelete": False,
            "Delete": False,
            None: False,
        },
    )
