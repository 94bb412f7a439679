"""Tests for the scoring models: held-out performance, label leakage, and valid output on edge-case input."""

import math

import pytest

from auditlens import schemas
from auditlens.functions.clock import utc_date
from auditlens.models.anomalies import user_day_anomaly_scores
from auditlens.models.behaviour import aggregate_user_days
from auditlens.models.classifier import area_under_roc
from auditlens.models.human_likeness import human_likeness_scores
from auditlens.models.triage import triage_scores, verdict_labels
from auditlens.queries import estimates
from auditlens.sources import tables
from tests.builders import (
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    event,
    events,
    make_df,
    collect_sorted_rows,
    collect_sorted_values,
)

TEST_START_DATE = "2026-03-15"


def make_office_day_events(user_id, day):
    login = event(f"2026-03-{day:02d} 09:00", user_id=user_id, **SUCCESSFUL_LOGIN)
    return [login, event(f"2026-03-{day:02d} 10:00", user_id=user_id)]


def make_service_day_events(user_id, day):
    return [
        event(
            f"2026-03-{day:02d} {hour:02d}:00", user_id=user_id, action="HEALTH_CHECK"
        )
        for hour in (0, 8, 16, 23)
    ]


def test_human_likeness_auc_on_test_split(spark, medium_dir):
    assert (
        area_under_roc(
            estimates.human_likeness_model(spark, medium_dir).filter("split = 'test'")
        )
        >= 0.9
    )


def test_triage_auc_on_test_split(spark, medium_dir):
    assert (
        area_under_roc(
            estimates.event_triage_model(spark, medium_dir).filter("split = 'test'")
        )
        >= 0.75
    )


def test_anomaly_auc_against_confirmed_verdicts(spark, medium_dir):
    confirmed_df = verdict_labels(tables.case_notes(spark, medium_dir)).filter(
        "label = 1"
    )
    confirmed_events_df = tables.audit_events(spark, medium_dir).join(
        confirmed_df, "event_id"
    )
    labels_df = confirmed_events_df.select(
        "user_id", utc_date().alias("day"), "label"
    ).distinct()
    scored_df = estimates.user_day_anomaly_scores(spark, medium_dir).join(
        labels_df, ["user_id", "day"], "left"
    )
    assert area_under_roc(scored_df.fillna({"label": 0})) >= 0.7


def test_service_account_with_office_hours_activity_scores_as_human(spark):
    rows = [
        row
        for day in range(1, 20)
        for row in make_office_day_events("anna", day)
        + make_service_day_events("svc_a", day)
    ]
    rows += make_office_day_events("svc_a", 20) + make_office_day_events("unlisted", 20)
    account_rows = [
        {"user_id": "anna", "category": "active"},
        {"user_id": "svc_a", "category": "service"},
    ]
    scored_df = human_likeness_scores(
        events(spark, rows),
        make_df(spark, account_rows, schemas.ACCOUNTS),
        TEST_START_DATE,
    )

    predictions = {
        (user_id, day.day): (label, split, score > 0.5)
        for user_id, day, _, label, split, score in collect_sorted_rows(scored_df)
    }
    assert predictions["anna", 14] == (1, "train", True)
    assert predictions["svc_a", 15] == (0, "test", False)
    assert predictions["svc_a", 20] == (0, "test", True)
    assert predictions["unlisted", 20] == (None, "unlabelled", True)


def test_held_out_verdicts_do_not_leak_into_scores(spark):
    rows = [
        event(f"2026-03-{day:02d}", **overrides)
        for day in range(1, 21)
        for overrides in (FAILED_LOGIN, {})
    ]

    def compute_scores(held_out_verdicts):
        verdicts = ["confirmed", "dismissed"] * 14 + held_out_verdicts * 6
        notes = [
            {"note_id": n, "event_ids": [f"E{n:03d}"], "verdict": verdict}
            for n, verdict in enumerate(verdicts)
        ]
        scored_df = triage_scores(
            events(spark, rows),
            make_df(spark, notes, schemas.CASE_NOTES),
            TEST_START_DATE,
        )
        return dict(collect_sorted_rows(scored_df, "event_id", "score"))

    scores = compute_scores(["confirmed", "dismissed"])
    assert scores == compute_scores(["dismissed", "confirmed"])
    assert scores["E038"] > 0.5 > scores["E039"]


def test_confirmed_verdict_takes_precedence_over_dismissed(spark):
    verdicts = [
        (["a", "a", "b"], "dismissed"),
        (["a"], "confirmed"),
        (["b", "c"], None),
        (None, "confirmed"),
    ]
    notes = [
        {"note_id": n, "event_ids": event_ids, "verdict": verdict}
        for n, (event_ids, verdict) in enumerate(verdicts)
    ]
    assert collect_sorted_rows(
        verdict_labels(make_df(spark, notes, schemas.CASE_NOTES))
    ) == [("a", 1), ("b", 0)]


def test_off_hours_bulk_export_ranks_as_top_anomaly(spark):
    rows = [
        row
        for user_id in ("anna", "bo", "cy")
        for day in range(2, 7)
        for row in make_office_day_events(user_id, day)
    ]
    rows += [
        event(
            "2026-03-05 02:00",
            user_id="bo",
            user_ip="203.0.113.5",
            details={"rows_exported": 2**63 - 1},
        )
    ]
    ranking = collect_sorted_rows(
        user_day_anomaly_scores(events(spark, rows)), "position", "user_id", "day"
    )
    assert [(user_id, day.day) for _, user_id, day in ranking[:3]] == [
        ("bo", 5),
        ("anna", 2),
        ("anna", 3),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_row_has_valid_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events_df = tables.audit_events(spark, data_dir)
    user_days = collect_sorted_rows(
        events_df.groupBy("user_id", utc_date().alias("day")).count()
    )

    likeness_rows = collect_sorted_rows(estimates.human_likeness_model(spark, data_dir))
    triage_rows = collect_sorted_rows(estimates.event_triage_model(spark, data_dir))
    assert [row[:3] for row in likeness_rows] == user_days
    assert [row[0] for row in triage_rows] == collect_sorted_values(events_df)
    assert all(0 <= row[-1] <= 1 for row in likeness_rows + triage_rows)

    anomaly_rows = collect_sorted_rows(
        estimates.user_day_anomaly_scores(spark, data_dir)
    )
    assert [row[:3] for row in anomaly_rows] == user_days
    assert all(math.isfinite(row[3]) for row in anomaly_rows)
    assert [row[4] for row in sorted(anomaly_rows, key=lambda row: -row[3])] == list(
        range(1, len(anomaly_rows) + 1)
    )


def test_distinct_ip_count_is_exact_at_high_cardinality(spark):
    rows = [
        event(user_id=str(count), user_ip=f"::{n:x}")
        for count in (500, 5000)
        for n in range(count)
    ]
    assert collect_sorted_values(
        aggregate_user_days(events(spark, [*rows, event(user_ip=None)])), "addresses"
    ) == [0, 500, 5000]
