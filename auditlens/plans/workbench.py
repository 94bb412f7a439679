"""Run a user-supplied Spark SQL script against the events.

A script can query two tables:

- `audit_events` (alias `audit.events`): the fourteen columns of the event table.
- `audit_facts`: the same columns plus derived audit columns, so that scripts need not hard-code
  IP ranges or JSON paths: `day`, `ip_number`, `rows_exported`, `rows_affected`,
  `duration_ms`, `is_export`, `is_external`, `is_off_hours`, `is_weekend`, `is_service`,
  `is_former`, `is_failed_login` and `is_good_login`.

Only read-only queries are accepted. This prevents accidents but is not a security boundary;
use the cluster's access controls to restrict untrusted users.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import predicates
from auditlens.functions.addresses import ipv4_to_long
from auditlens.functions.clock import utc_date
from auditlens.operators.details import flatten_details
from auditlens.plans.publishing import publish
from auditlens.schemas import EVENTS

_COMMENT_PATTERN = r"--[^\r\n]*|/\*.*?\*/"
_STRING_LITERAL_PATTERN = (
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
)
_QUOTED_OR_COMMENT = re.compile(
    rf"(?P<comment>{_COMMENT_PATTERN})|(?P<text>{_STRING_LITERAL_PATTERN})|`(?P<name>[^`]*)`",
    re.DOTALL,
)
_QUALIFIED_NAME = re.compile(
    rf"{_QUOTED_OR_COMMENT.pattern}|(?P<table>\baudit\.events\b)",
    re.DOTALL | re.IGNORECASE,
)

# A query can invoke Java methods through these functions, or spawn a process with USING 'command'.
_SIDE_EFFECTS = re.compile(
    r"\b(?:reflect|try_reflect|java_method|identifier)\s*\(|\busing\s*'", re.IGNORECASE
)


class ScriptError(ValueError):
    """Raised before any statement is executed if the script is empty or has an invalid or non-read-only statement."""


@dataclass(frozen=True)
class Statement:
    """A single SQL statement and its 1-based position in the script."""

    number: int
    sql: str

    @property
    def title(self) -> str:
        """The last line comment before the statement, or an empty string if there is none."""
        code_offset = len(self.sql) - len(
            _mask_comments_and_literals(self.sql).lstrip()
        )
        return next(reversed(re.findall(r"--(.*)", self.sql[:code_offset])), "").strip()

    @property
    def folder(self) -> str:
        """The name of the output directory for the statement's result."""
        return f"statement_{self.number:03d}"


def split_script(script: str) -> list[Statement]:
    """Split a script into statements, ignoring semicolons inside quotes and comments."""
    masked_sql = _mask_comments_and_literals(script)
    segments = [
        script[match.start() : match.end()]
        for match in re.finditer("[^;]+", masked_sql)
        if match[0].strip()
    ]
    return [
        Statement(number, segment.strip())
        for number, segment in enumerate(segments, start=1)
    ]


def run_script(
    events: DataFrame, script: str, output: str
) -> dict[Statement, DataFrame]:
    """Write each statement's result to its own directory under `output`, and return the written tables.

    All statements are validated before any is executed, so an error at the end of a long
    script fails fast and overwrites no existing results.
    """
    tables = {"audit_events": events.select(*EVENTS.names)}
    tables["audit_facts"] = with_audit_columns(tables["audit_events"])
    results = {
        statement: _plan(statement, tables) for statement in split_script(script)
    }
    if not results:
        raise ScriptError("The script holds no statement.")
    builders = {
        statement.folder: partial(_deduplicate_column_names, result)
        for statement, result in results.items()
    }
    published = publish(events.sparkSession, builders, output)
    return {statement: published[statement.folder] for statement in results}


def with_audit_columns(events: DataFrame) -> DataFrame:
    """Add the derived audit columns to the events. Spark prunes any that a query does not use."""
    return flatten_details(events).withColumns(
        {
            "day": utc_date(),
            "ip_number": ipv4_to_long(F.col("user_ip")),
            "is_export": predicates.is_export(),
            "is_external": predicates.is_external(),
            "is_off_hours": predicates.is_off_hours(),
            "is_weekend": predicates.is_weekend(),
            "is_service": predicates.is_service_account(),
            "is_former": predicates.is_former(),
            "is_failed_login": predicates.is_failed_login(),
            "is_good_login": predicates.is_successful_auth_login(),
        }
    )


def _plan(statement: Statement, tables: dict[str, DataFrame]) -> DataFrame:
    """Parse and analyse the statement wrapped in parentheses, where Spark's grammar only allows a query."""
    if _SIDE_EFFECTS.search(_mask_comments_and_literals(statement.sql)):
        raise ScriptError(f"Statement {statement.number} could run code outside SQL.")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = _QUALIFIED_NAME.sub(
        lambda match: "audit_events" if match["table"] else match[0], statement.sql
    )
    query = query.replace("{", "{{").replace("}", "}}")
    try:
        return tables["audit_events"].sparkSession.sql(
            f"WITH {ctes} ({query}\n)", **tables
        )
    except AnalysisException as error:
        raise ScriptError(
            f"Statement {statement.number} is not a valid read-only query: {error}"
        ) from error


def _mask_comments_and_literals(sql: str) -> str:
    """Mask comments with spaces and string literals with quotes, and unquote identifiers, preserving offsets."""

    def mask(match: re.Match) -> str:
        if match["name"] is not None:
            return " " + re.sub(r"\W", "_", match["name"]) + " "
        return (" " if match["comment"] else "'") * len(match[0])

    return _QUOTED_OR_COMMENT.sub(mask, sql)


def _deduplicate_column_names(result: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position. SQL allows duplicates (e.g. self-joins); Parquet does not."""
    names = []
    for position, name in enumerate(result.columns, start=1):
        names.append(
            f"{name}_{position}" if name.lower() in map(str.lower, names) else name
        )
    return result.toDF(*names)
