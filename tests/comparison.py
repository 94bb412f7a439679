"""Helpers for comparing Spark results with a DuckDB reference and inspecting query plans."""

import io
import json
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once `df` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_rows_read(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run `job` and count the rows its tasks read from files, using a Spark event log written to `log_dir`."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        job()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    task_metrics = (
        json.loads(line).get("Task Metrics")
        for line in (log_dir / "events").read_text().splitlines()
    )
    return sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics if metrics
    )


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, data_dir: Path | str, query: str, json_columns: Collection[str] = ()
) -> int:
    """Assert that `df` and the DuckDB query have the same schema and rows, ignoring row order. Return the row count.

    Columns in `json_columns` are compared as parsed JSON rather than as raw text.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _rows(actual, json_columns)
    expected_rows = _rows(expected, json_columns)
    assert (
        not actual_rows - expected_rows and not expected_rows - actual_rows
    ), f"unexpected rows {list(actual_rows - expected_rows)[:3]}, missing rows {list(expected_rows - actual_rows)[:3]}"
    return actual.num_rows


def normalize_json(text: str) -> object:
    """Parse JSON into a canonical, hashable value. Numbers are parsed as decimals so precision loss is detected."""

    def to_hashable(value: object) -> object:
        if isinstance(value, dict):
            return frozenset(
                (key, to_hashable(member)) for key, member in value.items()
            )
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, list)
            else (type(value), value)
        )

    return to_hashable(json.loads(text, parse_float=Decimal, parse_int=Decimal))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {get_type_name(data_type.value_type)}"
        return (
            "timestamp"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _rows(table: pa.Table, json_columns: Collection[str]) -> Counter:
    def normalize_column(name: str) -> list:
        column = table[name]
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if name in json_columns:
            return [text and normalize_json(text) for text in column.to_pylist()]
        return [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]

    return Counter(zip(*map(normalize_column, table.column_names), strict=True))
