"""The standard audit: 28 reports across eleven topics, plus the findings and incident registers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import predicates
from auditlens.operators import (
    accounts,
    database,
    exports,
    logins,
    network,
    overview,
    schedule,
)
from auditlens.operators.findings import findings, incident_matches
from auditlens.operators.incidents import incidents
from auditlens.plans.publishing import publish, row_counts
from auditlens.scaling.sharing import subsets, tallies, aggregate_event_counts
from auditlens.schemas import EVENT_DATE, SOURCE_TIME_FIELDS
from auditlens.session import run_concurrently, materialize, releasing
from auditlens.sources.folders import COMMIT_COLUMN, ResultTable


@dataclass(frozen=True)
class Report:
    """An analysis, the shared input it reads, and its sort columns. A leading minus means descending order.

    A global sort evaluates its input twice (first to sample it), so a `costly` analysis is materialized before sorting.
    """

    analysis: Callable[..., DataFrame]
    reads: str
    order: tuple[str, ...] = ()
    costly: bool = False

    @property
    def needs_watchlist(self) -> bool:
        return self.reads == "watched"

    def run(self, events: DataFrame, watchlist: DataFrame | None) -> DataFrame:
        """Run the analysis and apply the report's sort order."""
        df = (
            self.analysis(events, watchlist)
            if self.needs_watchlist
            else self.analysis(events)
        )
        if self.costly:
            df = materialize(df)
        sort_cols = [
            F.desc_nulls_last(name[1:]) if name[0] == "-" else F.asc_nulls_last(name)
            for name in self.order
        ]
        return df.orderBy(*sort_cols) if sort_cols else df


_PREAGGREGATION_KEYS = {
    "weekly": ("source_system", "result", "hour_utc", "dow_utc"),
    "addresses": ("user_id", "user_ip"),
}
_ACTIVITY_PATTERN_KEYS = ("user_id", "source_type", "action", "hour_utc")
_SUBSET_FILTERS = {
    "failed_logins": predicates.is_failed_login,
    "off_hours_logins": lambda: predicates.is_login() & predicates.is_off_hours(),
    "weekend": predicates.is_weekend,
    "exports": predicates.is_export,
    "service_misuse": predicates.is_service_misuse,
    "external": predicates.is_external,
    "former": predicates.is_former,
}

# Reports without a sort order either return a single row or are top-N lists, which are already sorted.
TOPICS = {
    "basic counts": [
        Report(overview.events_by_system, "weekly", ("-events",)),
        Report(overview.time_span, "weekly"),
        Report(overview.distinct_users, "addresses"),
        Report(overview.failure_rate_by_system, "weekly", ("-failure_pct",)),
    ],
    "failed logins": [
        Report(logins.failed_logins_by_ip, "failed_logins"),
        Report(logins.failed_logins_by_user, "failed_logins"),
        Report(
            logins.failed_login_bursts,
            "failed_logins",
            ("user_ip", "timestamp_utc", "event_id"),
            costly=True,
        ),
    ],
    "off hours": [
        Report(
            schedule.off_hours_logins, "off_hours_logins", ("timestamp_utc", "event_id")
        ),
        Report(schedule.off_hours_users, "routines"),
        Report(schedule.hour_weekday_heatmap, "weekly", ("hour_utc", "dow_utc")),
    ],
    "weekends": [
        Report(schedule.weekend_events, "weekend", ("timestamp_utc", "event_id")),
        Report(schedule.weekend_users, "weekend", ("-weekend_events", "user_id")),
    ],
    "large exports": [
        Report(exports.top_exports, "exports"),
        Report(exports.top_db_operations, "events"),
        Report(exports.daily_export_volume, "exports"),
    ],
    "several addresses": [
        Report(network.multi_ip_users, "addresses", ("-distinct_ips", "user_id")),
        Report(
            network.rapid_ip_switches,
            "events",
            ("user_id", "t1", "event_id"),
            costly=True,
        ),
        Report(network.ip_fingerprint, "addresses", ("-external_events", "user_id")),
    ],
    "service accounts": [
        Report(accounts.service_account_activity, "routines", ("user_id", "-events")),
        Report(
            accounts.service_account_misuse,
            "service_misuse",
            ("timestamp_utc", "event_id"),
        ),
        Report(accounts.service_account_hours, "routines", ("user_id",)),
    ],
    "outside addresses": [
        Report(network.external_ip_events, "external", ("timestamp_utc", "event_id")),
        Report(
            network.external_ip_summary, "addresses", ("-events", "user_id", "user_ip")
        ),
        Report(network.watchlist_hits, "watched", ("timestamp_utc", "event_id")),
    ],
    "former employees": [
        Report(
            accounts.former_employee_events,
            "former",
            ("user_id", "timestamp_utc", "event_id"),
        ),
        Report(accounts.former_employee_summary, "former", ("-events", "user_id")),
    ],
    "database use without a login": [
        Report(
            database.db_without_login,
            "events",
            ("-db_events_that_day", "user_id", "day"),
        ),
    ],
    "sudden activity": [
        Report(
            accounts.activity_spikes,
            "events",
            ("-spike_ratio", "user_id", "day"),
            costly=True,
        )
    ],
}

REPORTS = {
    report.analysis.__name__: report
    for reports in TOPICS.values()
    for report in reports
}


def write_report_pack(
    events: DataFrame,
    watchlist: DataFrame | None,
    output: str,
    report_names: Sequence[str] | None = None,
) -> DataFrame:
    """Write all reports, or only those in `report_names`, in full to `output/<report>`, overwriting earlier output.

    Returns the written `row_count` of each `report`. A DataFrame resolves its file list when it is
    created, so all reports read the same snapshot of the table even during a concurrent load.
    """
    names = list(report_names or REPORTS)
    if unknown_reports := [name for name in names if name not in REPORTS]:
        raise ValueError(
            f"Unknown reports {unknown_reports}; choose from {list(REPORTS)}."
        )
    if watchlist is None and (
        watchlist_reports := [name for name in names if REPORTS[name].needs_watchlist]
    ):
        raise ValueError(f"A watchlist is needed for {watchlist_reports}.")

    with releasing(events.sparkSession):
        shared_inputs = _build_shared_inputs(
            events, watchlist, {REPORTS[name].reads for name in names}
        )
        builders = {
            name: partial(
                REPORTS[name].run, shared_inputs[REPORTS[name].reads], watchlist
            )
            for name in names
        }
        return row_counts(publish(events.sparkSession, builders, output), "report")


def _build_shared_inputs(
    events: DataFrame, watchlist: DataFrame | None, input_names: set[str]
) -> dict[str, DataFrame]:
    jobs, events = {}, events.drop(*SOURCE_TIME_FIELDS, EVENT_DATE, COMMIT_COLUMN)
    if grouping_keys := {
        name: keys for name, keys in _PREAGGREGATION_KEYS.items() if name in input_names
    }:
        jobs["tallies"] = partial(tallies, events, grouping_keys)
    if subset_filters := {
        name: build_filter()
        for name, build_filter in _SUBSET_FILTERS.items()
        if name in input_names
    }:
        jobs["subsets"] = partial(subsets, events, subset_filters)
    if "routines" in input_names:
        service_or_off_hours = events.filter(
            predicates.is_service_account() | predicates.is_off_hours()
        )
        jobs["routines"] = lambda: {
            "routines": materialize(
                aggregate_event_counts(service_or_off_hours, *_ACTIVITY_PATTERN_KEYS)
            )
        }
    if "watched" in input_names:
        jobs["watched"] = lambda: {
            "watched": materialize(network.filter_by_watchlist(events, watchlist))
        }
    return reduce(
        or_, run_concurrently(events.sparkSession, jobs).values(), {"events": events}
    )


def write_findings_register(
    events: DataFrame,
    account_directory: DataFrame,
    ip_ranges: DataFrame,
    watchlist: DataFrame,
    output: str,
) -> DataFrame:
    """Run the standard rules, overwrite the findings register at `output`, and return the written table.

    `account_directory` is the accounts table.
    """
    with releasing(events.sparkSession):
        return ResultTable(events.sparkSession, output).replace(
            findings(events, account_directory, ip_ranges, watchlist)
        )


def write_incident_register(
    events: DataFrame,
    account_directory: DataFrame,
    ip_ranges: DataFrame,
    watchlist: DataFrame,
    output: str,
) -> DataFrame:
    """Run all rules, overwrite `incidents` and `evidence` under `output`, and return the written `incidents` table."""
    with releasing(events.sparkSession):
        incidents_df, evidence_df = incidents(
            incident_matches(events, account_directory, ip_ranges, watchlist)
        )
        builders = {
            "incidents": lambda: incidents_df.orderBy("position"),
            "evidence": lambda: evidence_df,
        }
        return publish(events.sparkSession, builders, output)["incidents"]
