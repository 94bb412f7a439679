"""Deduplicate lines across documents to remove boilerplate such as menus, banners and footers.

Line hashes are partitioned into shards, each with two Bloom filters: one for hashes seen at least once and
one for hashes seen more than once. The shard count scales with the corpus, so the filters never saturate
and are never broadcast. Only the candidate duplicates flagged by the second filter are shuffled by their
text, once per block, to rule out false positives and find the first document that contains them.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlens.llm.blocks import DocumentBlocks, lookup_key_results
from auditlens.llm.bloom import BloomFilter
from auditlens.llm.tables import stored
from auditlens.scaling.joins import lookup_join

_BLOCKS_PER_SHARD = 8
_HASH_BATCH_SIZE = 1 << 14
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def dedupe_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

    Text is split on line feeds. The deduplication key is the line with surrounding ASCII whitespace stripped
    and A-Z lowercased. Lines whose key has at least `min_length` code points are kept only in the document
    with the smallest `doc_id` containing that key, which retains all of its occurrences.

    Returns one row per input row. Null or empty text counts as one empty line and is left unchanged. Rows with
    the same `doc_id` are treated as one document and are not deduplicated against each other. Rows with a null
    `doc_id` are excluded from deduplication. Other columns pass through, except that existing `n_lines` and
    `n_dropped` columns are overwritten.
    """
    row = (
        F.col("row")
        .withField("n_lines", F.col("n_lines"))
        .withField("n_dropped", F.col("n_dropped"))
    )
    return (
        _compute_deduplicated_rows(docs, min_length)
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Deduplicate lines like `dedupe_lines`, but return only the original columns of `docs`."""
    return _compute_deduplicated_rows(docs, min_length).select("row.*")


def _compute_deduplicated_rows(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each input row as a `row` struct with deduplicated text, along with `n_lines` and `n_dropped`."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    # The struct's copy of the text is only needed to distinguish null from empty.
    packed = packed.withColumn(
        "row", F.col("row").withField("text", F.when(F.col("text").isNotNull(), ""))
    )
    blocks = DocumentBlocks(packed, "row")

    duplicate_flags = blocks.poll(
        lambda block: _hash_keys(_extract_line_keys(block, min_length)[1]),
        seen_twice,
        ceil(blocks.count / _BLOCKS_PER_SHARD),
    )
    candidates = stored(
        blocks.apply(
            partial(_find_candidate_duplicates, min_length),
            duplicate_flags,
            "block long, key binary, doc_id long",
        )
    )
    first_occurrences = candidates.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    confirmed = lookup_join(
        candidates.select("block", "key"), first_occurrences, ["key"], "inner"
    )

    schema = (
        StructType([packed.schema["row"]])
        .add("kept", "binary")
        .add("n_lines", "long")
        .add("n_dropped", "long")
    )
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    )
    return blocks.apply(_drop_lines, confirmed, schema).select(
        row.alias("row"), "n_lines", "n_dropped"
    )


def seen_twice(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that may occur more than once, given their per-block counts."""
    seen_filter = BloomFilter(len(hashes))
    duplicate_filter = BloomFilter(len(hashes))
    duplicate_filter.add(hashes[counts > 1])
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch_hashes, batch_counts = np.unique(
            hashes[start : start + _HASH_BATCH_SIZE], return_counts=True
        )
        duplicate_filter.add(
            batch_hashes[seen_filter.may_contain(batch_hashes) | (batch_counts > 1)]
        )
        seen_filter.add(batch_hashes)
    return duplicate_filter.may_contain(hashes)


def _normalize_line(line: bytes) -> bytes:
    return line.strip().lower()


def _extract_line_keys(
    block: pa.Table, min_length: int
) -> tuple[list[int], list[bytes]]:
    """Return parallel lists of document IDs and each document's distinct keys of at least `min_length` code points."""
    doc_ids, keys = [], []
    for doc_id, text in zip(
        block["doc_id"].to_pylist(), block["text"].to_pylist(), strict=True
    ):
        if doc_id is None:
            continue
        for key in set(map(_normalize_line, text.split(b"\n"))):
            if (
                len(key) >= 4 * min_length
                or len(key.translate(None, _CONTINUATION_BYTES)) >= min_length
            ):
                doc_ids.append(doc_id)
                keys.append(key)
    return doc_ids, keys


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _find_candidate_duplicates(
    min_length: int, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return each candidate duplicate key in the block, with the block's smallest `doc_id` that contains it."""
    doc_ids, keys = _extract_line_keys(block, min_length)
    min_id_by_key: dict[bytes, int] = {}
    for idx in np.flatnonzero(lookup_key_results(_hash_keys(keys), replies)):
        min_id_by_key[keys[idx]] = min(
            doc_ids[idx], min_id_by_key.get(keys[idx], doc_ids[idx])
        )
    columns = {
        "block": np.full(len(min_id_by_key), block["block"][0].as_py()),
        "key": pa.array(list(min_id_by_key), pa.binary()),
        "doc_id": pa.array(list(min_id_by_key.values()), pa.int64()),
    }
    return pa.table(columns)


def _drop_lines(block: pa.Table, confirmed: pa.Table) -> pa.Table:
    first_id_by_key = dict(
        zip(
            confirmed["key"].to_pylist(), confirmed["first_id"].to_pylist(), strict=True
        )
    )
    texts, line_counts, drop_counts = [], [], []
    for doc_id, text in zip(
        block["doc_id"].to_pylist(), block["text"].to_pylist(), strict=True
    ):
        lines = text.split(b"\n")
        retained_lines = (
            lines
            if doc_id is None
            else [
                line
                for line in lines
                if first_id_by_key.get(_normalize_line(line), doc_id) == doc_id
            ]
        )
        texts.append(b"\n".join(retained_lines))
        line_counts.append(len(lines))
        drop_counts.append(len(lines) - len(retained_lines))
    return pa.table(
        {
            "row": block["row"],
            "kept": texts,
            "n_lines": line_counts,
            "n_dropped": drop_counts,
        }
    )
