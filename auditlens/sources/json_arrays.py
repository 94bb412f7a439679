"""Split JSON array files of any size and formatting into elements, in parallel and with bounded memory.

Spark's text source splits the files on closing braces, which every record has, and tasks concatenate those
fragments into *chunks* of a few megabytes. The parser state at the start of each chunk (inside a string or
not, and nesting depth) comes from prefix sums over small summaries of the preceding chunks. Each chunk is
then split on top-level commas, and only elements that span chunk boundaries are shuffled for reassembly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.scaling.joins import broadcast_if_small
from auditlens.session import materialize, setting

FRAGMENT_DELIMITER = "}"
MAX_RECORD_BYTES_SETTING = "spark.auditlens.maxRecordBytes"
DEFAULT_MAX_RECORD_BYTES = 256 * 1024 * 1024

_JSON_WHITESPACE = " \t\r\n"
_BATCH_BYTES = "8m"
_FILE_KEYS = ["delivery_id", "arrival"]
_CHUNK_KEYS = [*_FILE_KEYS, "block", "part"]
_CHUNK_SCHEMA = "delivery_id string, arrival long, block long, part long, text binary, quotes long, nesting array<long>"
_SPLIT_CHUNK_SCHEMA = (
    "delivery_id string, arrival long, chunk long, parts array<binary>"
)
# Spark reads up to 4,096 rows of a row group at once regardless of their size, so write one row group per chunk.
# Column statistics would keep a copy of every chunk in the writer's memory until the file is closed.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
}
_DEPTH_DELTA = np.array(
    [(code in b"[{") - (code in b"]}") for code in range(256)], np.int8
)
_IS_STRUCTURAL_BYTE = np.array([code in b'[]{},"' for code in range(256)])


def parse_array_elements(fragments_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each element's raw `body`, its file's `delivery_id` and `arrival`, and its `block` and `place`.

    `fragments_df` must come directly from a text scan, and `files_df` lists the `delivery_id` of every file. A
    file that is not a complete array (empty, truncated or unreadable) also yields one record with a null body.
    An unclosed quote or bracket turns the rest of the file into one element. If that element exceeds
    `spark.auditlens.maxRecordBytes`, its parts are emitted as separate records, to be rejected downstream.
    """
    with setting(
        fragments_df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        _BATCH_BYTES,
    ):
        assembled_df = fragments_df.select(
            *_FILE_KEYS, "block", F.col("body").cast("binary")
        ).mapInArrow(_assemble_chunks, _CHUNK_SCHEMA)
        chunks_df = materialize(assembled_df, options=_SINGLE_ROW_GROUP_OPTIONS)
        with_state_df = chunks_df.join(
            broadcast_if_small(materialize(_chunk_start_states(chunks_df))), _CHUNK_KEYS
        )
        split_df = materialize(
            with_state_df.mapInArrow(_split_at_commas, _SPLIT_CHUNK_SCHEMA),
            options=_SINGLE_ROW_GROUP_OPTIONS,
        )

    # Each chunk uses three block numbers: one each for its first part, its complete elements and its last part.
    complete_elements = F.posexplode(
        F.slice("parts", 2, F.greatest(F.size("parts") - 2, F.lit(0)))
    ).alias("place", "body")
    interior_df = split_df.select(
        *_FILE_KEYS, (3 * F.col("chunk") + 1).alias("block"), complete_elements
    )
    unread_files_df = files_df.join(split_df, "delivery_id", "left_anti").withColumns(
        {"block": F.lit(0), "place": F.lit(0)}
    )
    elements_df = interior_df.withColumn(
        "body", F.col("body").cast("string")
    ).unionByName(_merge_boundary_elements(split_df))
    return elements_df.unionByName(unread_files_df, allowMissingColumns=True)


def _chunk_start_states(chunks_df: DataFrame) -> DataFrame:
    """Return each chunk's initial parser state, its number within the file, and whether it is the last."""
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("block", "part")

    def exclusive_prefix_sum(column: Column) -> Column:
        return F.zeroifnull(
            F.sum(column).over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        )

    return chunks_df.withColumn(
        "in_string", exclusive_prefix_sum(F.col("quotes")) % 2
    ).select(
        *_CHUNK_KEYS,
        "in_string",
        exclusive_prefix_sum(F.col("nesting")[F.col("in_string")]).alias("depth"),
        F.row_number().over(file_window).cast("long").alias("chunk"),
        F.lead("part").over(file_window).isNull().alias("is_last"),
    )


def _merge_boundary_elements(split_df: DataFrame) -> DataFrame:
    """Reassemble elements from the first and last parts of each chunk, stripping the array's outer brackets."""
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("block")
    boundary_parts = F.array_compact(
        F.array(
            F.col("parts")[0], F.when(F.size("parts") > 1, F.element_at("parts", -1))
        )
    )
    parts_df = split_df.select(
        *_FILE_KEYS,
        "chunk",
        F.posexplode(boundary_parts).alias("follows_comma", "text"),
    )
    parts_df = parts_df.withColumn(
        "block", 3 * F.col("chunk") + 2 * F.col("follows_comma")
    ).withColumns(
        {
            "element": F.sum("follows_comma").over(file_window),
            "closes": F.lead("block").over(file_window).isNull(),
        }
    )
    max_record_bytes = int(
        split_df.sparkSession.conf.get(
            MAX_RECORD_BYTES_SETTING, str(DEFAULT_MAX_RECORD_BYTES)
        )
    )
    is_oversized = (
        F.sum(F.length("text")).over(Window.partitionBy(*_FILE_KEYS, "element"))
        > max_record_bytes
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("block", F.col("text").cast("string").alias("text")))
    )
    merged = parts_df.withColumn("alone", F.when(is_oversized, F.col("block"))).groupBy(
        *_FILE_KEYS, "element", "alone"
    )
    merged = merged.agg(
        F.min("block").alias("block"),
        F.bool_or("closes").alias("closes"),
        _trim_whitespace(F.array_join(sorted_parts["text"], "")).alias("text"),
    )

    text = F.col("text")
    is_first = F.col("element") == 0
    is_last = F.col("closes")
    has_open_bracket = is_first & text.startswith("[")
    has_close_bracket = is_last & text.endswith("]")
    body_length = (
        F.octet_length(text)
        - has_open_bracket.cast("int")
        - has_close_bracket.cast("int")
    )
    body = _trim_whitespace(
        F.substring(
            text.cast("binary"), 1 + has_open_bracket.cast("int"), body_length
        ).cast("string")
    )
    is_malformed = (has_open_bracket != is_first) | (has_close_bracket != is_last)
    bodies = F.when(
        is_malformed | (is_first & is_last), F.array_remove(F.array(body), "")
    ).otherwise(F.array(body))
    bodies = F.when(is_malformed, F.concat(bodies, F.array(F.lit(None)))).otherwise(
        bodies
    )
    return merged.select(
        *_FILE_KEYS, "block", F.posexplode(bodies).alias("place", "body")
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_JSON_WHITESPACE))


def _assemble_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's fragments per block. `nesting` is the depth change for each initial `in_string` state."""
    for batch_index, batch in enumerate(batches):
        is_block_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("delivery_id", "block")
            )
        )
        starts = [0, *(np.flatnonzero(is_block_boundary) + 1).tolist()]
        for start, stop in zip(starts, [*starts[1:], len(batch)], strict=True):
            text = FRAGMENT_DELIMITER.encode().join(
                [*batch["body"][start:stop].to_pylist(), b""]
            )
            _, tokens, quote_counts = _find_structural_bytes(text)
            depth_deltas = [
                _DEPTH_DELTA[tokens[quote_counts % 2 == in_string]].sum()
                for in_string in (0, 1)
            ]
            chunk_columns = {
                "part": [batch_index],
                "text": [text],
                "quotes": quote_counts[-1:],
                "nesting": [depth_deltas],
            }
            yield pa.record_batch(
                {
                    name: batch[name][start : start + 1]
                    for name in (*_FILE_KEYS, "block")
                }
                | chunk_columns
            )


def _split_at_commas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        (chunk,) = row.to_pylist()
        # A file's last fragment ends at EOF rather than at a brace, so drop the appended delimiter.
        text = chunk["text"][:-1] if chunk["is_last"] else chunk["text"]
        offsets, tokens, quote_counts = _find_structural_bytes(text)
        outside_string = quote_counts % 2 == chunk["in_string"]
        depths = chunk["depth"] + np.cumsum(_DEPTH_DELTA[tokens] * outside_string)
        comma_offsets = offsets[
            outside_string & (tokens == ord(",")) & (depths == 1)
        ].tolist()
        parts = [
            text[start + 1 : stop]
            for start, stop in zip(
                [-1, *comma_offsets], [*comma_offsets, None], strict=True
            )
        ]
        parts[1:-1] = [
            element.strip(_JSON_WHITESPACE.encode()) for element in parts[1:-1]
        ]
        yield row.select([*_FILE_KEYS, "chunk"]).append_column(
            "parts", pa.array([parts])
        )


def _find_structural_bytes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, byte values and cumulative quote counts of all brackets, commas and unescaped quotes."""
    masked_bytes = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[masked_bytes])
    return offsets, masked_bytes[offsets], np.cumsum(masked_bytes[offsets] == ord('"'))
