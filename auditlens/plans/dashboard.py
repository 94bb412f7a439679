"""Refresh the datasets behind the nine panels of the overview dashboard."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.clock import TimestampLike
from auditlens.functions.details import has_detail_key
from auditlens.functions.predicates import (
    is_export,
    is_external,
    is_failed_login,
    is_login,
    is_off_hours,
)
from auditlens.operators import panels
from auditlens.operators.exports import bulk_movement
from auditlens.operators.logs import log_between, log_select, log_tail
from auditlens.operators.scope import scope_events
from auditlens.plans.publishing import publish, row_counts
from auditlens.scaling.sharing import subsets, tallies
from auditlens.session import releasing
from auditlens.vocabulary import AUDIT_JOB

# Panels that show individual events or log entries rather than aggregates.
LIST_PANELS = ("off_hours_logins", "bulk_movement", "external_ips", "log_tail")


def refresh_dashboard(
    events: DataFrame,
    logs: DataFrame,
    output: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    systems: Sequence[str] | None = None,
    job: str = AUDIT_JOB,
) -> dict[str, DataFrame]:
    """Overwrite each panel's dataset and the system filter `options` under `output`, and return the written tables.

    The inclusive time range applies to all panels. The `systems` filter applies to all but the
    log panel, which always shows every system in the job.
    """
    scoped_events = scope_events(events, start, end, systems)
    subset_filters = {
        "logins": is_failed_login() | (is_login() & is_off_hours()),
        "sized": is_export() | has_detail_key("rows_affected"),
        "external": is_external(),
    }
    grouping_keys = {
        "hourly": ["hour_start", "source_system", "result"],
        "users": ["user_id"],
    }
    with releasing(events.sparkSession):
        shared_inputs = subsets(scoped_events, subset_filters) | tallies(
            panels.with_hour_start(scoped_events), grouping_keys
        )
        builders = {
            "systems": partial(panels.panel_system_share, shared_inputs["hourly"]),
            "hourly": partial(panels.panel_hourly_volume, shared_inputs["hourly"]),
            "results": partial(panels.panel_result_breakdown, shared_inputs["hourly"]),
            "top_users": partial(panels.panel_top_users, shared_inputs["users"]),
            "off_hours_logins": partial(
                panels.panel_off_hours_logins, shared_inputs["logins"]
            ),
            "bulk_movement": partial(bulk_movement, shared_inputs["sized"]),
            "external_ips": partial(
                panels.panel_external_ips, shared_inputs["external"]
            ),
            "failed_logins": partial(
                panels.panel_failed_logins, shared_inputs["logins"]
            ),
            "log_tail": partial(
                log_tail, log_between(log_select(logs, job=job), start, end)
            ),
            "options": partial(panels.source_system_options, events),
        }
        return publish(events.sparkSession, builders, output)


def dashboard_metrics(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union a refreshed dashboard's metrics into one long-format table. List panels are reported as row counts."""
    panel_metrics = {
        "systems": _as_metric(datasets["systems"], "source_system", "events"),
        "hourly": _as_metric(datasets["hourly"], "source_system", "events"),
        "results": _as_metric(datasets["results"], "result", "events"),
        "top_users": _as_metric(datasets["top_users"], "user_id", "events"),
        "failed_logins": _as_metric(
            datasets["failed_logins"], "user_ip", "failed_logins"
        ),
        "options": datasets["options"].withColumnRenamed("source_system", "metric"),
        "lists": _as_metric(
            row_counts({name: datasets[name] for name in LIST_PANELS}, "list"),
            "list",
            "row_count",
        ),
    }
    labelled_metrics = [
        df.withColumn("panel", F.lit(panel)) for panel, df in panel_metrics.items()
    ]
    all_metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_metrics,
    )
    return all_metrics.select("panel", "metric", "hour_start", "value", "percent")


def _as_metric(df: DataFrame, metric_col: str, value_col: str) -> DataFrame:
    return df.withColumnsRenamed({metric_col: "metric", value_col: "value"})
