"""Tests for joins on skewed keys and on tables above and below the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from auditlens.scaling.joins import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    lookup_join,
    anti_join_stored,
)
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import get_physical_plan, count_rows_read


def test_lookup_join_splits_skewed_partition_when_lookup_is_aggregated(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1)
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_tables_within_size_threshold(spark, configure, limit, join):
    configure({BROADCAST_BYTES_SETTING: limit})
    assert join in get_physical_plan(
        spark.range(1000).join(broadcast_if_small(spark.range(50)), "id")
    )


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_anti_join_returns_only_rows_not_already_stored(spark, configure, limit):
    configure({BROADCAST_BYTES_SETTING: limit})
    schema = "id int, text string"
    stored_df = make_df(
        spark, [(1, "a"), (2, None), (2, None), (4, "d"), (9, "z")], schema
    )
    incoming_df = make_df(spark, [(2, None), (3, "c"), (4, "changed")], schema)
    assert collect_sorted_rows(anti_join_stored(incoming_df, stored_df, ["id"])) == [
        (3, "c")
    ]
    assert collect_sorted_rows(
        anti_join_stored(incoming_df, stored_df, ["id", "text"])
    ) == [(3, "c"), (4, "changed")]
    assert (
        collect_sorted_rows(anti_join_stored(incoming_df.limit(0), stored_df, ["id"]))
        == []
    )


def test_anti_join_prunes_stored_rows_despite_outlier_id(spark, tmp_path):
    def format_event_ids(df):
        return df.select(F.format_string("EVT-%08d", "id").alias("id"))

    format_event_ids(spark.range(0, 500_000, 1, 1)).write.parquet(str(tmp_path / "ids"))
    incoming_df = format_event_ids(
        spark.range(499_990, 501_000).union(spark.range(7, 8))
    )
    new_rows_df = anti_join_stored(
        incoming_df, spark.read.parquet(str(tmp_path / "ids")), ["id"]
    )
    assert new_rows_df.count() == 1000
    assert count_rows_read(spark, new_rows_df.count, tmp_path) < 100_000
