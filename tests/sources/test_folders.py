"""Tests for atomic table appends and overwrites."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from auditlens.sources.folders import AppendTable, ConcurrentWriteError, ResultTable
from tests.builders import collect_sorted_rows, collect_sorted_values


def make_df_failing_in_last_task(spark):
    return spark.range(0, 40, 1, 4).filter(
        F.assert_true(F.col("id") < 39, "lost the disk").isNull()
    )


def test_failed_append_is_not_visible_to_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    schema = spark.range(0).schema
    table.append(spark.range(100, 101))
    with pytest.raises(Exception, match="lost the disk"):
        table.append(make_df_failing_in_last_task(spark))
    table.append(spark.range(200, 201))
    assert (
        collect_sorted_rows(table.read(schema))
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)))
        == [(100, 0), (200, 1)]
    )


def test_read_returns_snapshot_isolated_from_later_appends(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "new"))
    schema = spark.range(0).schema
    empty_snapshot_df = table.read(schema)
    table.append(spark.range(1))
    first_snapshot_df = table.read(schema)
    table.append(spark.range(1))
    assert (
        empty_snapshot_df.count(),
        first_snapshot_df.count(),
        table.read(schema).count(),
    ) == (0, 1, 2)


def test_only_first_concurrent_writer_commits(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    commit = table.next_commit()
    table.append(spark.range(1), commit)
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(5), commit)
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_result_table_replace_is_atomic(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(5))
    table.replace(spark.range(7, 8))
    with pytest.raises(Exception, match="lost the disk"):
        table.replace(make_df_failing_in_last_task(spark))
    assert collect_sorted_values(table.read(), "id") == [7]
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "edition-1"
    ]


def test_rejects_writes_to_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(ValueError, match="notes.txt"):
        AppendTable(spark, str(tmp_path)).append(spark.range(1))
    with pytest.raises(ValueError, match="notes.txt"):
        ResultTable(spark, str(tmp_path)).replace(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
