"""Tests for timestamp parsing and date arithmetic, using Python's `datetime` as the reference."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditlens.functions import clock
from tests.builders import to_utc_datetime, make_df, collect_sorted_rows


def apply_column_function(spark, column_fn, texts):
    df = make_df(spark, enumerate(texts), "place int, text string")
    return [
        value
        for _, value in collect_sorted_rows(
            df.withColumn("text", column_fn(F.col("text")))
        )
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        min_size=30,
    )
)
def test_date_functions_use_utc(spark, timestamps):
    result_df = make_df(spark, zip(timestamps), "timestamp_utc timestamp").withColumns(
        {
            "day": clock.utc_date(),
            "hour": clock.utc_hour(),
            "weekday": clock.utc_weekday(),
            "day_of_nanos": clock.utc_date_from_nanos(
                clock.epoch_nanos("timestamp_utc")
            ),
            "read_back": clock.parse_iso(clock.format_iso_timestamp("timestamp_utc")),
        }
    )
    assert collect_sorted_rows(result_df) == [
        (t, t.date(), t.hour, t.isoweekday(), t.date(), t) for t in sorted(timestamps)
    ]


def test_all_source_formats_parse_to_same_timestamp(spark):
    texts = ["2026-03-15T14:23:11Z", "2026-03-15T16:23:11+02:00", "15.03.2026 16:23:11"]
    assert (
        apply_column_function(spark, clock.parse_source_time, texts)
        == [to_utc_datetime("2026-03-15 14:23:11")] * 3
    )
    assert apply_column_function(spark, clock.source_format, texts) == [
        "utc",
        "offset",
        "local",
    ]


@pytest.mark.parametrize("parse", [clock.parse_iso, clock.parse_source_time])
def test_invalid_or_malformed_timestamps_parse_to_null(spark, parse):
    texts = [
        None,
        "",
        "2026-02-29T10:00:00Z",
        "2026-13-01T10:00:00Z",
        "2026-03-15T24:00:00Z",
        "2026-03-15T23:59:60Z",
        "2026-03-15T10:00:00",
        "2026-03-15 10:00:00Z",
        "2026-03-15T10:00:00+25:00",
        "2026-03-15T10:00:00Z\n",
        "31.04.2026 10:00:00",
        "1.3.2026 10:00:00",
        " 15.03.2026 16:23:11",
    ]
    assert apply_column_function(spark, parse, texts) == [None] * len(texts)


@pytest.mark.parametrize("zone", ["Europe/Riga", "Australia/Lord_Howe"])
def test_dst_gaps_and_overlaps_use_offset_before_transition(spark, zone):
    local_times = [
        datetime(2026, 1, 1) + timedelta(minutes=30 * step) for step in range(365 * 48)
    ]
    actual = apply_column_function(
        spark,
        lambda text_col: clock.parse_local_timestamp(text_col, zone),
        [f"{t:%d.%m.%Y %H:%M:%S}" for t in local_times],
    )
    assert actual == [
        local_time.replace(tzinfo=ZoneInfo(zone)).astimezone(UTC)
        for local_time in local_times
    ]


def test_epoch_nanos_preserves_precision_and_clamps_on_overflow(spark):
    def parse_epoch_nanos(text_col):
        return clock.epoch_nanos(
            clock.parse_iso(text_col), clock.extract_submicro_nanos(text_col)
        )

    texts = [
        "1970-01-01T00:00:01.1234567891Z",
        "1969-12-31T23:59:59.9999999Z",
        "9999-01-01T00:00:00Z",
    ]
    assert apply_column_function(spark, parse_epoch_nanos, texts) == [
        1_123_456_789,
        -100,
        2**63 - 1,
    ]
