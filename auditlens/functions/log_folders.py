"""Partition columns of the log store, which let searches prune partitions by log stream and date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlens.schemas import STREAM_LABELS

LABEL_PARTITION_COLUMNS = {label: f"{label}_folder" for label in STREAM_LABELS}
DATE_PARTITION_COLUMN = "date_folder"
HASHED_PREFIX = "_"


def encode_partition_value(label: Column) -> Column:
    """Encode a label as a path-safe partition value, keeping simple labels as is and hashing the rest.

    The original labels are stored in the data files, so null, empty and very long values round-trip unchanged.
    """
    hashed = F.concat(
        F.lit(HASHED_PREFIX), F.coalesce(F.sha2(label, 256), F.lit("null"))
    )
    return F.when(label.rlike(r"\A[a-z][a-z0-9_-]{0,63}\z"), label).otherwise(hashed)
