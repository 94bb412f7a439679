"""Check operators against hand-computed results on small synthetic tables, covering ties, nulls and boundaries."""

from auditlens import schemas
from auditlens.functions.predicates import is_service_account
from auditlens.operators import (
    accounts,
    database,
    explore,
    exports,
    findings,
    geography,
    links,
    logins,
    logs,
    network,
    overview,
    panels,
    schedule,
    timestamps,
)
from tests.builders import (
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    to_utc_datetime,
    make_log_entries_df,
    entry,
    event,
    events,
    make_df,
    record,
    make_raw_records_df,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_overview_counts_users_case_sensitively_floors_time_span_and_excludes_errors_from_failures(
    spark,
):
    rows = [
        event(0.5, result="FAILURE"),
        event(10.4, user_id="Anna", result="ERROR"),
        event(3, user_id="svc_a"),
    ]
    result = overview.dataset_overview(
        events(spark, rows), {"services": is_service_account()}
    )
    assert collect_sorted_rows(result) == [
        (3, to_utc_datetime(0.5), to_utc_datetime(10.4), 9, 3, 1, 33.33, 1)
    ]


def test_failure_rates_round_half_up(spark):
    rows = [
        event(result="FAILURE"),
        *[event()] * 31,
        event(source_system="x", result="ERROR"),
    ]
    result = overview.failure_rate_by_system(events(spark, rows))
    assert collect_sorted_rows(result) == [("portal-web", 32, 1, 3.13), ("x", 1, 0, 0)]


def test_timestamps_are_normalised_across_dst_transitions(spark):
    expected = {
        "2026-03-09T09:05:00Z": "2026-03-09 09:05",
        "2026-03-09T01:05:00+02:00": "2026-03-08 23:05",
        "29.03.2026 02:59:59": "2026-03-29 00:59:59",
        "29.03.2026 03:30:00": "2026-03-29 01:30",
        "29.03.2026 04:00:00": "2026-03-29 01:00",
        "25.10.2026 03:30:00": "2026-10-25 00:30",
        **dict.fromkeys(
            ["30.02.2026 10:00:00", "2026-03-09T09:05:00", " 2026-03-09T09:05:00Z", ""]
        ),
    }
    result = timestamps.normalize_timestamps(
        make_raw_records_df(spark, [record(timestamp_raw=raw) for raw in expected])
    )
    assert dict(collect_sorted_rows(result, "timestamp_raw", "derived_utc")) == {
        raw: utc and to_utc_datetime(utc) for raw, utc in expected.items()
    }


def test_timezone_inventory_groups_by_system_and_raw_label(spark):
    rows = [event(5), event(1), event(2, timezone="utc"), event(3, source_system="x")]
    assert collect_sorted_rows(timestamps.timezone_inventory(events(spark, rows))) == [
        ("portal-web", "UTC", 2, to_utc_datetime(1), to_utc_datetime(5)),
        ("portal-web", "utc", 1, to_utc_datetime(2), to_utc_datetime(2)),
        ("x", "UTC", 1, to_utc_datetime(3), to_utc_datetime(3)),
    ]


def test_failed_logins_with_null_ip_form_one_group_ranked_last_on_ties(spark):
    attempts = [
        (None, "a"),
        (None, "b"),
        ("9.9.9.9", "a"),
        ("9.9.9.9", "a"),
        ("10.0.0.2", "a"),
        ("2.2.2.2", "a"),
    ]
    rows = [
        event(second, user_ip=ip, user_id=user, **FAILED_LOGIN)
        for second, (ip, user) in enumerate(attempts)
    ]
    events_df = events(
        spark,
        [*rows, *[event(action="LOGIN", result="ERROR"), event(result="FAILURE")] * 3],
    )
    assert collect_sorted_values(
        logins.failed_logins_by_ip(events_df, n=1), "user_ip"
    ) == ["9.9.9.9"]
    assert collect_sorted_rows(logins.failed_logins_by_ip(events_df, n=3)) == [
        (None, 2, 2, to_utc_datetime(0), to_utc_datetime(1)),
        ("10.0.0.2", 1, 1, to_utc_datetime(4), to_utc_datetime(4)),
        ("9.9.9.9", 2, 1, to_utc_datetime(2), to_utc_datetime(3)),
    ]


def test_off_hours_start_at_1900_and_end_at_0600(spark):
    action_by_time = {
        "05:59:59": "VIEW",
        "06:00:00": "POST",
        "18:59:59": "PUT",
        "19:00:00": "GET",
        "23:00:00": "VIEW",
    }
    rows = [
        event(f"2026-03-12 {time}", action=action)
        for time, action in action_by_time.items()
    ]
    rows += [event("2026-03-12 02:00", user_id=user) for user in ("bo", "Zoe")]
    result = schedule.off_hours_users(events(spark, rows), n=2)
    assert collect_sorted_rows(result) == [
        ("Zoe", 1, ["VIEW"]),
        ("anna", 3, ["GET", "VIEW"]),
    ]


def test_heatmaps_use_iso_weekdays_and_omit_empty_cells(spark):
    times = ["2026-03-15 23:59:59", "2026-03-08 23:00", "2026-03-16 00:00"]
    events_df = events(spark, [*map(event, times), event(times[2], user_id="bo")])
    assert collect_sorted_rows(schedule.hour_weekday_heatmap(events_df)) == [
        (0, 1, 2),
        (23, 7, 2),
    ]
    assert collect_sorted_rows(schedule.user_hour_heatmap(events_df)) == [
        ("anna", 0, 1),
        ("anna", 23, 2),
        ("bo", 0, 1),
    ]


def test_top_db_operations_break_ties_by_id_and_rank_unparseable_row_counts_last(spark):
    rows = [
        event(details={"rows_affected": row_count})
        for row_count in (None, "7", 7, -1, 2**40, 1.5)
    ]
    events_df = events(
        spark,
        [*rows, event(details={"inner": {"rows_affected": 99}}), event(details=None)],
    )
    ranked = [
        (row.event_id[-1], row.rows_affected)
        for row in exports.top_db_operations(events_df).collect()
    ]
    assert ranked == [
        ("4", 2**40),
        ("1", 7),
        ("2", 7),
        ("3", -1),
        ("0", None),
        ("5", None),
    ]
    assert collect_sorted_values(exports.top_db_operations(events_df, n=2)) == [
        "E001",
        "E004",
    ]


def test_export_requests_match_exact_resource_and_are_ranked_by_rows_exported(spark):
    payloads = [{}, {"rows_exported": -3}, {"rows_exported": 9}, {"rows_exported": "9"}]
    rows = [event(resource="/api/v2/export", details=payload) for payload in payloads]
    rows.append(event(resource="/api/v2/export/", details={"rows_exported": 99}))
    result = exports.export_requests(events(spark, rows))
    assert collect_sorted_rows(result, "position", "event_id") == [
        (1, "E002"),
        (2, "E003"),
        (3, "E001"),
        (4, "E000"),
    ]


def test_delete_activity_counts_all_outcomes_and_keeps_null_resource_group(spark):
    rows = [
        event(action="DELETE"),
        event(action="DELETE", result="FAILURE"),
        event(action="delete"),
    ]
    rows.append(event(action="DELETE", source_type="database", resource="t"))
    result = database.delete_activity(events(spark, rows))
    assert collect_sorted_rows(result) == [
        ("anna", "database", "t", 1),
        ("anna", "web_app", None, 2),
    ]


def test_multi_ip_users_ignores_null_and_duplicate_ips(spark):
    ips_by_user = {
        "anna": ["10.0.0.9", "10.0.0.10", "10.0.0.9", None],
        "bo": ["10.0.0.9", "10.0.0.9", None],
    }
    events_df = events(
        spark,
        [
            event(user_id=user, user_ip=ip)
            for user, ips in ips_by_user.items()
            for ip in ips
        ],
    )
    assert collect_sorted_rows(network.multi_ip_users(events_df)) == [
        ("anna", 2, ["10.0.0.10", "10.0.0.9"])
    ]


def test_external_ip_summary_treats_only_10_and_192_168_prefixes_as_internal(spark):
    ips = [
        "10.255.255.255",
        "192.168.0.0",
        None,
        "::1",
        "172.16.0.1",
        "192.169.0.0",
        "100.0.0.1",
        "::1",
    ]
    events_df = events(
        spark, [event(second, user_ip=ip) for second, ip in enumerate(ips)]
    )
    assert collect_sorted_rows(
        network.external_ip_summary(events_df).drop("user_id")
    ) == [
        ("100.0.0.1", 1, to_utc_datetime(6), to_utc_datetime(6)),
        ("172.16.0.1", 1, to_utc_datetime(4), to_utc_datetime(4)),
        ("192.169.0.0", 1, to_utc_datetime(5), to_utc_datetime(5)),
        ("::1", 2, to_utc_datetime(3), to_utc_datetime(7)),
    ]


def test_geo_activity_uses_longest_prefix_match_and_keeps_unmatched_events(spark):
    ip_ranges = [
        (1, "8.0.0.0/8", "isp", "Wide"),
        (3, "8.8.0.0/23", "isp", "Later"),
        (2, "8.8.0.0/23", "isp", "Narrow"),
    ]
    events_df = events(
        spark,
        [
            event(user_ip=ip)
            for ip in ("8.8.1.255", "8.8.1.255", "8.8.2.0", "9.0.0.0", None)
        ],
    )
    result = geography.geo_activity(
        events_df, make_df(spark, ip_ranges, schemas.IP_RANGES)
    )
    assert collect_sorted_rows(result) == [
        (None, "anna", 2, 1),
        ("Narrow", "anna", 2, 1),
        ("Wide", "anna", 1, 1),
    ]


def test_service_accounts_are_matched_by_exact_prefix(spark):
    rows = [
        event(f"2026-03-12 {time}", user_id="svc_a")
        for time in ("05:59", "06:00", "18:59")
    ]
    rows += [
        event("2026-03-12 19:00", user_id=user, action="GET")
        for user in ("svc_a", "svcxa", "SVC_a", "SYSTEM")
    ]
    events_df = events(spark, rows)
    assert collect_sorted_rows(accounts.service_account_hours(events_df)) == [
        ("svc_a", 2, 2)
    ]
    assert collect_sorted_rows(accounts.service_account_activity(events_df)) == [
        ("svc_a", "web_app", "GET", 1),
        ("svc_a", "web_app", "VIEW", 3),
    ]


def test_former_employee_summary_counts_errors_as_neither_success_nor_failure(spark):
    rows = [
        event(second, user_id="a_old", result=result)
        for second, result in enumerate(["SUCCESS", "FAILURE", "ERROR"])
    ]
    rows += [event(user_id=user) for user in ("b_ex", "alex", "a_old2", "c_OLD")]
    result = accounts.former_employee_summary(events(spark, rows))
    assert collect_sorted_rows(result) == [
        ("a_old", 3, 1, 1, to_utc_datetime(0), to_utc_datetime(2)),
        ("b_ex", 1, 1, 0, to_utc_datetime(0), to_utc_datetime(0)),
    ]


def test_log_windows_are_end_inclusive_and_malformed_lines_have_null_result(spark):
    login = record(action="LOGIN")
    entries = [
        entry(login, 0),
        entry(login, 0.001),
        entry(login, 300),
        entry(login[:-1], 1),
        entry(record(), 1),
    ]
    result = logs.log_login_outcomes(
        make_log_entries_df(
            spark, [*entries, entry(login, 1, source_system="portal-web")]
        )
    )
    assert collect_sorted_rows(result) == [
        (to_utc_datetime(0), "SUCCESS", 1),
        (to_utc_datetime(300), None, 1),
        (to_utc_datetime(300), "SUCCESS", 2),
    ]


def test_log_search_series_groups_by_field_when_window_is_not_a_multiple_of_step(spark):
    entries = [
        entry(record(), 60),
        entry(record(), 60.001),
        entry(record(without=["user_ip"]), 0),
    ]
    entries += [entry(record(), -1), entry(record(action="GET"), 5)]
    search = logs.LogSearch(fields=[("action", "VIEW")], start=to_utc_datetime(0))
    assert collect_sorted_rows(
        logs.log_search_series(
            make_log_entries_df(spark, entries), search, 300, 120, by="user_ip"
        )
    ) == [
        *[(None, to_utc_datetime(end), 1) for end in (0, 120, 240)],
        *[
            ("10.0.0.1", to_utc_datetime(end), count)
            for end, count in ((120, 2), (240, 2), (360, 1))
        ],
    ]


def test_flag_events_marks_failures_off_hours_and_repeated_ips(spark):
    rows = [
        event(result="FAILURE"),
        event("2026-03-12 19:00"),
        event(user_ip="::1", result="ERROR"),
    ]
    flagged_df = explore.flag_events(
        events(spark, [*rows, event(user_ip=None), event(user_ip=None)])
    )
    flags = [
        row[1:]
        for row in collect_sorted_rows(flagged_df, "event_id", *flagged_df.columns[-3:])
    ]
    assert flags == [
        (True, False, True),
        (False, True, True),
        *[(False, False, False)] * 3,
    ]


def test_cited_event_ids_are_deduplicated_and_matched_exactly(spark):
    cited_ids = [
        None,
        [],
        [None],
        ["E001", "E000", "E001"],
        ["e000", "E001", "E9", None],
    ]
    notes_df = make_df(
        spark,
        [
            {"note_id": note_id, "event_ids": ids}
            for note_id, ids in enumerate(cited_ids)
        ],
        schemas.CASE_NOTES,
    )
    assert collect_sorted_rows(
        findings.verify_cited_events(notes_df, events(spark, [event(0), event(1)]))
    ) == [
        *[(note_id, 0, 0, [], None, None, "no_evidence") for note_id in range(3)],
        (3, 2, 2, [], to_utc_datetime(0), to_utc_datetime(1), "verified"),
        (4, 3, 1, ["E9", "e000"], to_utc_datetime(1), to_utc_datetime(1), "unverified"),
    ]


def test_panels_bucket_by_hour_and_break_ties_by_user_id(spark):
    events_df = events(
        spark,
        [
            event(0, user_id="z"),
            event(3599.9, user_id="z"),
            event(3600),
            event(10_800, user_id="bo"),
        ],
    )
    hourly_df = panels.panel_hourly_volume(events_df)
    assert collect_sorted_rows(hourly_df, "hour_start", "events") == [
        (to_utc_datetime(0), 2),
        (to_utc_datetime(3600), 1),
        (to_utc_datetime(10_800), 1),
    ]
    assert collect_sorted_rows(panels.panel_top_users(events_df, n=2)) == [
        ("anna", 1),
        ("z", 2),
    ]


def test_campaigns_link_ips_by_shared_users_ignoring_internal_ips_and_successful_logins(
    spark,
):
    users_by_ip = {
        "9.0.0.1": "aab",
        "20.0.0.1": "bc",
        "3.0.0.1": "c",
        "10.0.0.1": "cd",
        None: "cd",
        "4.0.0.1": "d",
    }
    rows = [
        event(user_ip=ip, user_id=user, **FAILED_LOGIN)
        for ip, users in users_by_ip.items()
        for user in users
    ]
    result = links.attack_campaigns(
        events(
            spark, [*rows, event(user_ip="4.0.0.1", user_id="a", **SUCCESSFUL_LOGIN)]
        )
    )
    assert collect_sorted_rows(result) == sorted(
        [(ip, "20.0.0.1", 3, 3, 6) for ip in ("9.0.0.1", "20.0.0.1", "3.0.0.1")]
        + [("4.0.0.1", "4.0.0.1", 1, 1, 1)]
    )


def test_exposure_uses_shortest_path_of_successful_logins_and_breaks_ties_by_lowest_watchlist_ip(
    spark,
):
    users_by_ip = {
        "::a": "p",
        "::b": "pq",
        "::1": "qr",
        "::2": "rs",
        "::3": "st",
        "::4": "tu",
        "::5": "uv",
        None: "pw",
    }
    rows = [
        event(user_ip=ip, user_id=user, **SUCCESSFUL_LOGIN)
        for ip, users in users_by_ip.items()
        for user in users
    ]
    events_df = events(
        spark, [*rows, event(user_ip="::a", user_id="x", **FAILED_LOGIN)]
    )
    watchlist_df = make_df(
        spark, [(ip, "") for ip in ("::b", "::a", "::a", None)], schemas.IP_WATCHLIST
    )
    expected = [
        ("p", 1, "::a"),
        *((user, hops, "::b") for hops, user in enumerate("qrstuv", start=1)),
    ]
    assert (
        collect_sorted_rows(links.watchlist_exposure_hops(events_df, watchlist_df))
        == expected
    )
