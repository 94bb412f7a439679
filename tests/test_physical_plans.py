"""Check physical plans for column pruning, predicate pushdown, few shuffles and no window over all rows of a key."""

import re

import pytest

from auditlens.queries.catalog import QUERIES
from auditlens.scaling.ordered import SLICE_ROWS_SETTING
from auditlens.sources import tables
from tests.comparison import get_physical_plan, count_rows_read


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        (
            "failed_logins_by_user",
            "user_id user_ip action result",
            "EqualTo(result,FAILURE)",
        ),
        ("service_account_hours", "user_id hour_utc", "StringStartsWith(user_id,svc_)"),
        (
            "external_ip_summary",
            "timestamp_utc user_id user_ip",
            "StringStartsWith(user_ip,10.)",
        ),
        (
            "daily_export_volume",
            "timestamp_utc user_id details",
            "StringContains(details,rows_exported)",
        ),
        (
            "panel_top_users",
            "timestamp_utc user_id",
            "GreaterThanOrEqual(timestamp_utc",
        ),
        ("log_count_over_time", "job source_system ts_ns", "EqualTo(job,audit)"),
    ],
)
def test_single_scan_prunes_columns_and_pushes_down_filters(
    spark, configure, small_dir, name, columns, pushed_filter
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert pushed_filter in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("top_exports", 0),
        ("classify_ips", 0),
        ("flag_events", 0),
        ("log_extract_fields", 0),
        ("db_without_login", 1),
        ("hour_action_pivot", 1),
        ("failed_login_bursts", 1),
    ],
)
def test_shuffle_count(spark, small_dir, name, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_physical_plan(QUERIES[name](spark, small_dir)),
                re.MULTILINE,
            )
        )
        == shuffles
    )


def test_log_line_json_is_parsed_once_for_multiple_fields(spark, small_dir):
    assert (
        get_physical_plan(QUERIES["log_failed_logins"](spark, small_dir)).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "failed_login_bursts",
        "rapid_ip_switches",
        "multi_ip_windows",
        "login_sessions",
        "failed_login_events",
    ],
)
def test_windows_are_partitioned_by_slice_or_run_over_slice_summaries(
    spark, configure, small_dir, name
):
    configure({SLICE_ROWS_SETTING: 50})
    window_specs = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )
    per_slice_spec, cross_slice_spec = window_specs
    assert per_slice_spec.startswith("_slice#")
    assert re.search(r"_slice#\d+L ASC NULLS FIRST$", cross_slice_spec)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("rapid_ip_switches", 2),
        ("login_sessions", 2),
        ("db_without_recent_login", 2),
        ("multi_ip_windows", 3.7),
        ("findings_register", 4),
        ("overview_dashboard", 4.5),
        ("audit_report_pack", 12),
    ],
)
def test_read_amplification_is_bounded(spark, tmp_path, medium_dir, name, scans):
    """Rows read from intermediate tables and the log store also count towards the limit."""
    event_count = tables.audit_events(spark, medium_dir).count()
    rows_read = count_rows_read(
        spark,
        lambda: QUERIES[name](spark, medium_dir).write.save(
            format="noop", mode="append"
        ),
        tmp_path,
    )
    assert round(rows_read / event_count, 1) <= scans
