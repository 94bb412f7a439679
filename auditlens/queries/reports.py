"""Entry points for the standard report pack, the end-to-end monthly audit and custom SQL scripts."""

from collections.abc import Sequence
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators.findings import INCIDENT_RULES
from auditlens.plans.load import Stores
from auditlens.plans.monthly import run_monthly_audit
from auditlens.plans.reports import REPORTS, write_report_pack
from auditlens.plans.workbench import run_script
from auditlens.queries import (
    accounts,
    database,
    exports,
    findings,
    loading,
    logins,
    network,
    overview,
    schedule,
)
from auditlens.queries import sql_terms as sql
from auditlens.queries.settings import AUDIT_MONTH
from auditlens.session import new_workspace_path
from auditlens.sources import tables


def audit_report_pack(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Write the 28 standard reports, or those named in `only`, under `output` and return their row counts."""
    events = tables.audit_events(spark, data_dir)
    watchlist = tables.ip_watchlist(spark, data_dir)
    return write_report_pack(
        events, watchlist, output or new_workspace_path(spark, "reports"), only
    )


def _report_sql(report: str) -> str:
    constant_name = f"{report.upper()}_SQL"
    modules = (overview, logins, schedule, exports, network, accounts, database)
    return next(
        getattr(module, constant_name)
        for module in modules
        if hasattr(module, constant_name)
    )


AUDIT_REPORT_PACK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({_report_sql(report)})"
    for report in REPORTS
)


def monthly_audit(
    spark: SparkSession,
    data_dir: str,
    month: str = AUDIT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Seed the stores under `output` with existing events, merge in the raw records, and audit `month`."""
    output = output or new_workspace_path(spark, "audit")
    stores = Stores.under(spark, output)
    stores.events.insert_absent(tables.audit_events(spark, data_dir))
    lookup_tables = [
        read(spark, data_dir)
        for read in (tables.accounts, tables.ip_ranges, tables.ip_watchlist)
    ]
    return run_monthly_audit(
        month, tables.raw_records(spark, data_dir), stores, *lookup_tables, output
    )


MONTHLY_AUDIT_SQL = f"""
WITH merged AS MATERIALIZED ({loading.MERGE_NEW_EVENTS_SQL}), delivered AS (
    SELECT count(*) AS records_read, {sql.count_if("len(reasons) > 0")} AS quarantined,
           (SELECT count(*) FROM merged WHERE is_new) AS inserted
    FROM ({loading.CHECKED_RECORDS_SQL})
)
SELECT 'load' AS section, item, value
FROM (SELECT *, records_read - quarantined - inserted AS ignored FROM delivered)
UNPIVOT (value FOR item IN (records_read, quarantined, inserted, ignored))
UNION ALL
SELECT * FROM (
    WITH audit_events AS (SELECT * EXCLUDE (is_new) FROM merged WHERE strftime({sql.DAY}, '%Y-%m') = '{AUDIT_MONTH}')
    SELECT 'month', 'events', count(*) FROM audit_events
    UNION ALL
    SELECT 'month', 'persons_of_interest', count(*) FROM ({findings.PERSONS_OF_INTEREST_SQL})
    UNION ALL
    SELECT 'reports', * FROM ({AUDIT_REPORT_PACK_SQL})
    UNION ALL
    SELECT 'incidents', rule, count(position)
    FROM (SELECT unnest({list(INCIDENT_RULES)}) AS rule)
    LEFT JOIN ({findings.INCIDENT_REGISTER_SQL}) USING (rule)
    GROUP BY rule
)
"""


def auditor_sql_script(
    spark: SparkSession,
    data_dir: str,
    script: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the SQL text in `script` read-only (default: `follow_up_questions.sql`) and write its results.

    The statements have different result schemas, so the returned DataFrame holds each result row
    as JSON, along with the number and title of its statement.
    """
    script = (
        script or files(__package__).joinpath("follow_up_questions.sql").read_text()
    )
    results = run_script(
        tables.audit_events(spark, data_dir),
        script,
        output or new_workspace_path(spark, "script"),
    )
    labelled_dfs = [
        result_df.select(
            F.lit(statement.number).alias("statement"),
            F.lit(statement.title).alias("title"),
            F.to_json(
                F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
            ).alias("result_row"),
        )
        for statement, result_df in results.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)
