"""End-to-end monthly audit: ingest the delivered records, then write the month's audit results."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.operators.findings import (
    INCIDENT_RULES,
    RULES,
    incident_matches,
    persons_of_interest,
)
from auditlens.operators.incidents import incidents
from auditlens.operators.scope import scope_events
from auditlens.plans.load import Stores, merge_records
from auditlens.plans.publishing import publish
from auditlens.plans.reports import write_report_pack
from auditlens.session import releasing, storage_defaults


def run_monthly_audit(
    month: str,
    records: DataFrame,
    stores: Stores,
    account_directory: DataFrame,
    ip_ranges: DataFrame,
    watchlist: DataFrame,
    output: str,
) -> DataFrame:
    """Merge the records into the stores, then audit one UTC `month` (e.g. 2026-03) of the merged table.

    Overwrites the reports, incidents, evidence and persons of interest under `output/<month>`.
    Detectors only see events within the month. Returns a count (`value`) per `section` and `item`,
    computed from the written data. The load is idempotent, so a rerun inserts no duplicates.
    """
    spark = records.sparkSession
    start = datetime.strptime(month, "%Y-%m")
    end = (start + timedelta(days=31)).replace(day=1) - timedelta(microseconds=1)
    month_dir = f"{output}/{start:%Y-%m}"
    with releasing(spark), storage_defaults(spark):
        load_counts = _load(records, stores)
        # List the files once, here, so that all analyses read the same snapshot of the table.
        events = scope_events(stores.events.read(), start, end)
        report_counts = write_report_pack(events, watchlist, f"{month_dir}/reports")
        incidents_df, evidence_df = incidents(
            incident_matches(events, account_directory, ip_ranges, watchlist)
        )
        build_persons = partial(
            persons_of_interest, evidence_df.filter(F.col("rule").isin(list(RULES)))
        )
        builders = {
            "incidents": lambda: incidents_df,
            "evidence": lambda: evidence_df,
            "persons_of_interest": build_persons,
        }
        published = publish(spark, builders, month_dir)

    sections = {
        "load": load_counts,
        "month": {
            "events": events.count(),
            "persons_of_interest": published["persons_of_interest"].count(),
        },
        "reports": dict(report_counts.collect()),
        "incidents": dict.fromkeys(INCIDENT_RULES, 0)
        | dict(published["incidents"].groupBy("rule").count().collect()),
    }
    rows = [
        (section, item, value)
        for section, counts in sections.items()
        for item, value in counts.items()
    ]
    return spark.createDataFrame(rows, "section string, item string, value long")


def _load(records: DataFrame, stores: Stores) -> dict[str, int]:
    num_inserted = merge_records(records, stores).count()
    num_read = records.count()
    record_keys = records.select("record_no", F.col("delivery_id").cast("string"))
    num_quarantined = (
        stores.quarantine.read()
        .join(record_keys, record_keys.columns, "left_semi")
        .count()
    )
    num_ignored = num_read - num_quarantined - num_inserted
    return {
        "records_read": num_read,
        "quarantined": num_quarantined,
        "inserted": num_inserted,
        "ignored": num_ignored,
    }
