"""A synthetic dataset in which nearly every row is an edge case. All malformed data is intentional."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from auditlens import schemas
from auditlens.functions.clock import to_epoch_nanos
from tests.builders import (
    DATABASE_SELECT,
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    LOGOUT,
    make_arrow_table,
    to_utc_datetime,
    event,
)

SCHEMAS = {
    "audit_events": schemas.EVENTS,
    "raw_records": schemas.RAW_RECORDS,
    "log_entries": schemas.LOG_ENTRIES,
    "accounts": schemas.ACCOUNTS,
    "ip_ranges": schemas.IP_RANGES,
    "ip_watchlist": schemas.IP_WATCHLIST,
    "case_notes": schemas.CASE_NOTES,
}

# Events fall on or near these timestamps, so many pairs are exactly one window length apart.
BASE_TIMESTAMPS = [
    "2026-02-28 23:00",
    "2026-03-01 00:00",
    "2026-03-10 05:00",
    "2026-03-11 05:00",
    "2026-03-12 05:00",
    "2026-03-12 10:00",
    "2026-03-12 18:00",
    "2026-03-29 00:00",
    "2026-03-31 23:00",
    "2026-10-24 00:00",
    "2026-10-25 00:00",
]
SECOND_OFFSETS = [0, 0, 0, 300, 600, 3600, 7200]
MICROSECOND_OFFSETS = [0, 0, 0, 1, -1, 500_000]

USERS = ["svc_relay"] * 6 + [
    "anna",
    "Anna",
    "anna ",
    "",
    "SYSTEM",
    "svcXa",
    "svc_",
    "bo_old",
    "cy_ex",
    "bold",
    "žanis",
]
IP_ADDRESSES = ["203.0.113.77"] * 6 + [
    None,
    None,
    "10.0.0.0",
    "10.0.0.9",
    "10.0.0.10",
    "10.255.255.255",
    "100.0.0.1",
    "172.16.0.1",
    "192.168.255.255",
    "192.169.0.0",
    "255.255.255.255",
    "0.0.0.0",
    "2001:db8::1",
    "::ffff:10.0.0.1",
]
EVENT_TEMPLATES = [FAILED_LOGIN] * 8 + [
    SUCCESSFUL_LOGIN,
    SUCCESSFUL_LOGIN | {"source_type": "web_app"},
    SUCCESSFUL_LOGIN | {"source_type": "database"},
    FAILED_LOGIN | {"source_type": "network"},
    FAILED_LOGIN | {"result": "failure"},
    FAILED_LOGIN | {"action": "login"},
    LOGOUT,
    DATABASE_SELECT,
    DATABASE_SELECT | {"action": "DELETE"},
    DATABASE_SELECT | {"action": "UPDATE", "result": "ERROR"},
    {"action": "DELETE"},
    {"action": "GET"},
    {"action": "POST", "result": "TIMEOUT"},
]
SOURCE_SYSTEMS = [
    "dc-01",
    "auth-svc",
    "portal-web",
    "db-prod",
    "my-portal-web",
    "DB-PROD",
    "",
    "a/b=c ž",
]
RESOURCES = [
    None,
    "",
    "audit_log",
    "Audit_log",
    "/admin/",
    "/admin",
    "/api/v2/export",
    "/api/v2/export/1",
    "exports",
]
DETAILS = [
    None,
    "null",
    "[]",
    "{}",
    '"rows_exported"',
    '"{\\"rows_exported\\": 5000}"',
    '[{"rows_exported": 5000}]',
    '{"batch": {"rows_exported": 5000, "result": "FAILURE"}, "": true}',
    '{"Rows_exported": 5000}',
    '{"rows_exported": null, "rows_affected": 5}',
    '{"rows_exported": 1000, "ticket_id": ""}',
    '{"rows_exported": "1001", "ticket_id": "  "}',
    '{"rows\\u005fexported": 7, "ticket_id": "\\t"}',
    '{"rows_exported": 2000.0, "rows_affected": 100.5, "ticket_id": 0}',
    '{"rows_exported": -3, "duration_ms": "12 ", "ticket_id": null}',
    '{"rows_exported": 5000000000, "ticket_id": "CHG-1"}',
    '{"rows_exported": 9223372036854775808, "rows_affected": "many"}',
    '{"rows_affected": 9223372036854775807, "duration_ms": -9223372036854775808}',
    '{ "rows_affected" : "101" ,\n "note": "a  b \\" }" }',
]
IP_RANGES = [
    ("0.0.0.0/1", "wide", "Anywhere"),
    ("10.9.9.9/8", "internal", "Riga"),
    ("10.0.0.8/31", "lab", None),
    ("10.0.0.10", None, "Ogre"),
    ("192.168.0.0/16", "office_wifi", "Riga"),
    ("203.0.113.0/24", "foreign", "Lisbon"),
    ("203.0.113.64/26", "anonymizer", "Oslo"),
    ("203.0.113.64/26", "anonymizer", "Bergen"),
    ("255.255.255.255/32", "broadcast", "Nowhere"),
    *(
        (cidr, "junk", "Nowhere")
        for cidr in [
            None,
            "",
            "10.0.0.0/33",
            "10.0.0.256/8",
            "10.0.0.0/",
            "2001:db8::/32",
        ]
    ),
]


def build_tables() -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(7)
    events = (
        [_random_event(rng) for _ in range(2500)]
        + _low_activity_account_events()
        + _shared_ip_chain_events()
    )
    id_numbers = rng.sample(range(len(events)), len(events))
    events = [
        row | {"event_id": f"EVT-{id_number}"}
        for id_number, row in zip(id_numbers, events, strict=True)
    ]
    event_ids = [row["event_id"] for row in events]
    return {
        "audit_events": events,
        "raw_records": [
            _random_raw_record(rng, record_no, rng.choice(events))
            for record_no in rng.sample(range(9000), 600)
        ],
        "log_entries": [_random_log_entry(rng, rng.choice(events)) for _ in range(900)]
        * 2,
        "accounts": [
            _random_account(rng, user_id)
            for user_id in sorted({*USERS, "never seen"} - {"Anna"})
        ],
        "ip_ranges": [
            {"range_id": -index, "cidr": cidr, "category": category, "city": city}
            for index, (cidr, category, city) in enumerate(IP_RANGES)
        ],
        "ip_watchlist": [
            {"ip": ip}
            for ip in [
                None,
                "n/a",
                "2001:db8::1",
                "2001:db8::1",
                "198.18.0.0",
                "198.18.0.4",
            ]
        ],
        "case_notes": [_random_note(rng, note_id, event_ids) for note_id in range(80)],
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _random_event(rng: random.Random) -> dict:
    timestamp = to_utc_datetime(rng.choice(BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(SECOND_OFFSETS), microseconds=rng.choice(MICROSECOND_OFFSETS)
    )
    fields = {
        "source_system": rng.choice(SOURCE_SYSTEMS),
        "user_id": rng.choice(USERS),
        "user_ip": rng.choice(IP_ADDRESSES),
        "resource": rng.choice(RESOURCES),
        "details": rng.choice(DETAILS),
        "timezone": rng.choice(["UTC", "local", "local", "Local"]),
        "timestamp_raw": _random_source_timestamp(rng, timestamp),
    }
    return event(timestamp, **(fields | rng.choice(EVENT_TEMPLATES)))


def _random_source_timestamp(rng: random.Random, timestamp: datetime) -> str:
    riga_time = timestamp.astimezone(ZoneInfo("Europe/Riga"))
    valid = [
        f"{riga_time:%d.%m.%Y %H:%M:%S}",
        riga_time.isoformat(timespec="seconds"),
        f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
    ]
    misleading = [
        f"{timestamp:%d.%m.%Y %H:%M:%S}",
        "29.03.2026 03:30:00",
        "25.10.2026 03:30:00",
    ]
    unparseable = [
        "",
        "31.02.2026 10:00:00",
        "12.03.2026 24:00:00",
        " 12.03.2026 10:00:00",
        "2026-03-12T10:00:00.5Z",
    ]
    return rng.choice(valid * 4 + misleading + unparseable)


def _low_activity_account_events() -> list[dict]:
    """Build events for dormant accounts on both sides of the detection thresholds, and for an IP seen only once."""
    daily_counts_by_user = {
        "wakes": {1: 1, 9: 6},
        "wakes early": {1: 1, 8: 5},
        "uneven": {1: 1, 2: 1, 3: 2, 4: 7},
    }
    rows = [
        event(f"2026-03-{day:02d} 12:00", user_id=user_id)
        for user_id, daily_counts in daily_counts_by_user.items()
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    return [*rows, event(0, user_id="visitor", user_ip="198.51.100.1", action="PUT")]


def _shared_ip_chain_events() -> list[dict]:
    """Build events for a chain of accounts, each sharing an IP with the next, to exercise graph traversal."""
    return [
        event(
            index,
            user_id=f"link{index}",
            user_ip=f"198.18.0.{index + ip_offset}",
            **template,
        )
        for index in range(9)
        for ip_offset in (0, 1)
        for template in (SUCCESSFUL_LOGIN, FAILED_LOGIN)
    ]


def _serialize_event(rng: random.Random, row: dict, overrides: dict) -> str:
    fields = {name: row[name] for name in schemas.RECORD_FIELDS}
    fields |= {
        "timestamp_utc": row["timestamp_utc"].isoformat(),
        "details": json.loads(row["details"] or "null"),
    }
    payload = {
        name: value for name, value in (fields | overrides).items() if value is not ...
    }
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )


def _random_raw_record(rng: random.Random, record_no: int, row: dict) -> dict:
    valid_overrides = [
        {},
        {"details": ...},
        {"user_ip": ...},
        {"extra": [1]},
        {"timestamp_utc": "2026-03-12T23:30:00-05:00"},
    ]
    invalid_overrides = [
        {"user_id": ...},
        {"action": None},
        {"user_ip": "10.0.0.256"},
        {"timestamp_utc": "2026-02-30T10:00:00Z"},
    ]
    overrides = rng.choice(valid_overrides) | rng.choice(
        [{}, {"event_id": f"NEW-{rng.randrange(100)}"}]
    )
    # Records are interleaved across deliveries, and only the first two deliveries contain invalid records.
    delivery_id = rng.randrange(5)
    if delivery_id == 0:
        overrides |= rng.choice(invalid_overrides) | rng.choice(invalid_overrides)
    body = _serialize_event(rng, row, overrides)
    if delivery_id == 1:
        body = rng.choice(
            [
                body,
                body[:-1],
                f"{body} x",
                f"{body},{body}",
                f"[{body}]",
                None,
                "",
                "null",
            ]
        )
    return {"record_no": record_no, "delivery_id": delivery_id, "body": body}


def _random_log_entry(rng: random.Random, row: dict) -> dict:
    line = _serialize_event(
        rng, row, rng.choice([{}, {}, {}, {"event_id": "UNKNOWN"}, {"event_id": None}])
    )
    escaped_line = line.replace("svc_relay", "svc\\u005frelay").replace(
        "FAILURE", "\\u0046AILURE"
    )
    return {
        "job": rng.choice(["audit"] * 6 + ["Audit", "edge-proxy"]),
        "source_system": rng.choice([row["source_system"]] * 5 + [None]),
        "source_type": rng.choice([row["source_type"]] * 5 + [None]),
        "ts_ns": to_epoch_nanos(row["timestamp_utc"]) + rng.choice([0, 0, 1, -1]),
        "line": rng.choice(
            [line] * 5
            + [escaped_line, line[:-1], f"{line}}}", "LOGIN export svc_relay"]
        ),
    }


def _random_account(rng: random.Random, user_id: str) -> dict:
    return {
        "user_id": user_id,
        "category": rng.choice(["active", "service", "former", None]),
        "department": rng.choice(["it", None]),
        "role": rng.choice(["admin", "Admin", None]),
        "terminated_on": rng.choice(
            [
                None,
                to_utc_datetime("2026-03-11").date(),
                to_utc_datetime("2027-01-01").date(),
            ]
        ),
    }


def _random_note(rng: random.Random, note_id: int, event_ids: list[str]) -> dict:
    valid_ids = rng.sample(event_ids, 3)
    cited_ids = rng.choice(
        [
            None,
            [],
            [None],
            valid_ids,
            valid_ids * 2,
            [*valid_ids, None, valid_ids[0].lower(), "invented"],
        ]
    )
    return {
        "note_id": note_id,
        "event_ids": cited_ids,
        "verdict": rng.choice(["confirmed", "dismissed", None]),
    }
