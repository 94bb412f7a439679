"""Tests for streaming jobs with late events, restarts and replayed batches. The malformed records are synthetic."""

import os
from unittest.mock import Mock

import pytest
from auditlens.operators.counters import daily_counters
from auditlens.operators.database import db_without_recent_login
from auditlens.operators.logins import failed_login_bursts
from auditlens.streaming import alerts, counts
from tests.builders import (
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    to_utc_datetime,
    entry,
    event,
    events,
    record,
    collect_sorted_rows,
)


def remove_last_checkpoint_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_monitor_rejects_mismatched_checkpoint(spark, tmp_path):
    evidence_df = alerts.BURST_ALERTS.evidence(events(spark, [event(**FAILED_LOGIN)]))
    with pytest.raises(RuntimeError, match="checkpoint"):
        alerts.BURST_ALERTS.process(evidence_df, 5, str(tmp_path))


def test_batch_replay_after_crash_does_not_double_count_evidence(
    spark, tmp_path, monkeypatch
):
    monitor = alerts.BurstMonitor(threshold=2)
    evidence_df = monitor.evidence(
        events(spark, [event(time, **FAILED_LOGIN) for time in (0, 1, "1969-12-31")])
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            alerts.BurstMonitor, "assess", Mock(side_effect=KeyboardInterrupt)
        )
        monitor.process(evidence_df, 0, str(tmp_path))
    monitor.process(evidence_df, 0, str(tmp_path))
    assert collect_sorted_rows(
        monitor.read(spark, str(tmp_path)), "event_id", "window_failures"
    ) == [("E001", 2)]


def write_input_files(input_dir, files):
    """Write the files in the given order with increasing modification times."""
    input_dir.mkdir(exist_ok=True)
    for filename, content in files.items():
        (input_dir / filename).write_text(content)
        os.utime(input_dir / filename, (1e9 + len(list(input_dir.iterdir())),) * 2)
