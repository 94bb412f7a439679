"""Profile and flatten the semi-structured `details` column of events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.details import get_detail_long, get_detail_string
from auditlens.vocabulary import MEASURES


def flatten_details(
    events: DataFrame, integers: Sequence[str] = MEASURES, texts: Sequence[str] = ()
) -> DataFrame:
    """Extract each requested key into its own column. Missing keys and values of the wrong type yield null."""
    return events.withColumns(
        {key: get_detail_long(key) for key in integers}
        | {key: get_detail_string(key) for key in texts}
    )


def details_key_inventory(events: DataFrame) -> DataFrame:
    """Count occurrences of each top-level key per source type, broken down by value type."""
    entries = F.explode(
        F.try_parse_json("details").try_cast("map<string, variant>")
    ).alias("detail_key", "value")
    typed_entries = events.select("source_type", entries).withColumn(
        "kind", F.schema_of_variant("value")
    )
    value_type = F.col("kind")
    return typed_entries.groupBy("source_type", "detail_key").agg(
        F.count("*").alias("events"),
        F.count_if(
            value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL")
        ).alias("number_values"),
        F.count_if(value_type == "STRING").alias("string_values"),
        F.count_if(value_type == "VOID").alias("null_values"),
        F.count_if(
            value_type.startswith("OBJECT")
            | value_type.startswith("ARRAY")
            | (value_type == "BOOLEAN")
        ).alias("other_values"),
    )
