"""Load security audit logs, search them and report on them with Apache Spark."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from auditlens import schemas
from auditlens.operators import logs
from auditlens.plans import dashboard, load, reports, workbench
from auditlens.queries import findings
from auditlens.queries.catalog import QUERIES
from auditlens.queries.reports import monthly_audit
from auditlens.session import build_session, releasing
from auditlens.sources import deliveries, tables
from auditlens.sources.arrivals import follow
from auditlens.sources.folders import COMMIT_COLUMN, ConcurrentWriteError, ResultTable
from auditlens.streaming import alerts, counts, feed, ingest
from auditlens.vocabulary import AUDIT_JOB

# Streaming job name -> (job, source table, source schema).
LIVE_JOBS = {
    "failure-feed": (feed.FAILURE_FEED, "log_entries", schemas.LOG_ENTRIES),
    "volume": (counts.VOLUME, "audit_events", schemas.EVENTS),
    "login-outcomes": (counts.LOGIN_OUTCOMES, "audit_events", schemas.EVENTS),
    "counter-alerts": (counts.COUNTER_ALERTS, "audit_events", schemas.EVENTS),
    "burst-alerts": (alerts.BURST_ALERTS, "audit_events", schemas.EVENTS),
    "db-login-alerts": (alerts.DB_LOGIN_ALERTS, "audit_events", schemas.EVENTS),
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 2 on an input or output error."""
    args = _build_parser().parse_args(argv)
    try:
        spark = spark or build_session(args.master)
        with releasing(spark):
            args.run(spark, args)
    except (
        FileNotFoundError,
        ValueError,
        AnalysisException,
        ConcurrentWriteError,
    ) as error:
        print(f"auditlens: {error}", file=sys.stderr)
        return 2
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered JSON files into the event table and the log store."""
    records = deliveries.read_audit_json(spark, args.input, args.arrays)
    stores = load.Stores.under(spark, args.data)
    if args.mode == "once":
        print(json.dumps(asdict(load.load_records(records, stores))))
    elif args.mode == "merge":
        print(
            json.dumps(
                {"rows_added": load.merge_records(records, stores, AUDIT_JOB).count()}
            )
        )
    else:
        status_df = load.load_deliveries_strict(
            records, stores, deliveries.list_deliveries(spark, args.input)
        )
        _show(status_df.orderBy("status", ascending=False), args)
        _run_backfill(spark, args)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the stored events that the log store lacks."""
    stores = load.Stores.under(spark, args.data)
    print(
        json.dumps(
            {
                "entries_pushed": load.backfill_log_store(
                    stores.events.read(), stores.logs
                ).count()
            }
        )
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the stores into a new data folder, merging their many small files."""
    load.compact_stores(
        load.Stores.under(spark, args.data), load.Stores.under(spark, args.output)
    )


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the standard reports."""
    needs_watchlist = any(
        reports.REPORTS[name].needs_watchlist for name in args.only or reports.REPORTS
    )
    watchlist = tables.ip_watchlist(spark, args.data) if needs_watchlist else None
    _show(
        reports.write_report_pack(
            tables.audit_events(spark, args.data), watchlist, args.output, args.only
        ),
        args,
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the datasets behind the overview dashboard."""
    events = tables.audit_events(spark, args.data)
    entries = tables.log_entries(spark, args.data)
    for panel in dashboard.refresh_dashboard(
        events, entries, args.output, args.start, args.end, args.systems
    ):
        print(ResultTable(spark, f"{args.output}/{panel}").location())


def _run_findings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the register of findings."""
    _show(
        findings.findings_register(spark, args.data, args.output)
        .groupBy("severity", "rule")
        .count(),
        args,
    )


def _run_incidents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the register of incidents and its evidence, and show the most pronounced."""
    _show(
        findings.incident_register(spark, args.data, args.output)
        .orderBy("position")
        .select("description"),
        args,
    )


def _run_month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the waiting records into a copy of the events, and write one month's reports, incidents and persons."""
    _show(monthly_audit(spark, args.data, args.month, args.output), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a file of SQL queries against the events, read-only."""
    script = Path(args.script).read_text(encoding="utf-8")
    for statement, result_df in workbench.run_script(
        tables.audit_events(spark, args.data), script, args.output
    ).items():
        print(f"{statement.number}. {statement.title}")
        _show(result_df, args)


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the newest log lines that pass all the given filters, or with --span count them over time."""
    thresholds = [(key, float(threshold)) for key, threshold in args.above]
    search = logs.LogSearch(
        args.label,
        args.label_matches,
        args.contains,
        args.field,
        thresholds,
        args.start,
        args.end,
    )
    entries = tables.log_entries(spark, args.data)
    if args.span:
        series = logs.log_search_series(entries, search, args.span, args.step, args.by)
        _show(series.orderBy("window_end", "series"), args)
    else:
        _show(logs.log_tail(search(entries), args.rows), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one ready-made query, and write its result if --output is given."""
    query = QUERIES[args.name]
    query_kwargs = {name: _parse_json_or_text(value) for name, value in args.set}
    valid_params = list(inspect.signature(query).parameters)[2:]
    if unknown := [name for name in query_kwargs if name not in valid_params]:
        raise ValueError(
            f"{args.name} has no setting {unknown[0]!r}. Its settings: {', '.join(valid_params) or 'none'}."
        )
    result_df = query(spark, args.data, **query_kwargs)
    _show(
        (
            ResultTable(spark, args.output).replace(result_df)
            if args.output
            else result_df
        ),
        args,
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load files as they arrive: JSON Lines record by record, or JSON arrays all or nothing."""
    if args.arrays:
        array_stream = deliveries.stream_json_arrays(spark, args.input, args.max_files)
        ingest.start_array_ingest(
            array_stream, args.data, args.every
        ).awaitTermination()
        _show(
            ingest.delivery_report(spark, args.data).orderBy(
                COMMIT_COLUMN, "status", ascending=False
            ),
            args,
        )
    else:
        record_stream = deliveries.stream_json_lines(spark, args.input, args.max_files)
        ingest.start_ingest(
            record_stream, args.data, args.every, AUDIT_JOB
        ).awaitTermination()


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep live counts, alerts or the failure feed up to date."""
    job, table, schema = LIVE_JOBS[args.job]
    source_stream = follow(
        spark, tables.table_path(args.data, table), schema, args.max_files
    )
    job.start(source_stream, args.output, args.every).awaitTermination()
    _show(job.read(spark, args.output), args)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=False)


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_opts, input_opts, output_opts, time_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common_opts.add_argument("--data", required=True, help="the data folder")
    common_opts.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_opts.add_argument(
        "--rows", type=int, default=40, help="how many rows to show (default 40)"
    )
    input_opts.add_argument(
        "--arrays",
        action="store_true",
        help="each file is one JSON array, not JSON Lines",
    )
    output_opts.add_argument("--output", required=True, help="the folder to write to")
    time_opts.add_argument(
        "--start", help="the first instant, in ISO 8601; UTC unless it has an offset"
    )
    time_opts.add_argument("--end", help="the last instant")
    stream_opts.add_argument(
        "--every", help="run until stopped, at this interval, such as '30 seconds'"
    )
    stream_opts.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )

    parser = argparse.ArgumentParser(prog="auditlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            parents=[common_opts, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("load", _load, input_opts)
    command.add_argument("input", help="a file, folder or glob")
    command.add_argument(
        "--mode",
        choices=["once", "merge", "strict"],
        default="once",
        help="once: skip if the table has rows; merge: add unknown ids; strict: one bad record refuses its file",
    )
    add_command("backfill", _run_backfill)
    add_command("compact", _run_compact, output_opts)
    add_command("ingest", _run_ingest, input_opts, stream_opts).add_argument(
        "input", help="the folder in which files arrive"
    )

    command = add_command("reports", _run_reports, output_opts)
    command.add_argument(
        "--only",
        nargs="+",
        choices=list(reports.REPORTS),
        metavar="REPORT",
        help="%(choices)s",
    )
    add_command("dashboard", _run_dashboard, output_opts, time_opts).add_argument(
        "--systems", nargs="+", help="default: all"
    )
    add_command("findings", _run_findings, output_opts)
    add_command("incidents", _run_incidents, output_opts)
    add_command("month", _run_month, output_opts).add_argument(
        "month", help="such as 2026-03"
    )
    add_command("sql", _run_sql, output_opts).add_argument(
        "script", help="the file of queries"
    )

    command = add_command("search", _run_search, time_opts)
    repeatable = {"action": "append", "default": []}
    command.add_argument(
        "--label", type=_parse_key_value, metavar="LABEL=VALUE", **repeatable
    )
    command.add_argument(
        "--label-matches", type=_parse_key_value, metavar="LABEL=REGEX", **repeatable
    )
    command.add_argument("--contains", metavar="TEXT", **repeatable)
    command.add_argument(
        "--field", type=_parse_key_value, metavar="FIELD=VALUE", **repeatable
    )
    command.add_argument(
        "--above", type=_parse_key_value, metavar="DETAIL=NUMBER", **repeatable
    )
    command.add_argument(
        "--span",
        type=int,
        metavar="SECONDS",
        help="count the lines in windows of this length",
    )
    command.add_argument(
        "--step",
        type=int,
        metavar="SECONDS",
        help="between the ends of windows (default: the span)",
    )
    command.add_argument(
        "--by", metavar="NAME", help="count for each value of this label or field"
    )

    command = add_command("query", _run_query)
    command.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "--set",
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="text, or JSON such as a list",
        **repeatable,
    )
    command.add_argument("--output", help="the table to write the result to")
    add_command("watch", _run_watch, output_opts, stream_opts).add_argument(
        "job", choices=list(LIVE_JOBS)
    )
    return parser
