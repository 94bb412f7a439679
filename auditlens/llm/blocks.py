"""Hash-partition a corpus into blocks of a few megabytes and look up corpus-wide frequencies of their keys.

Each document has hundreds of shingles or anchors, too many to shuffle as rows. Instead, a block sends
each distinct key once (five bytes) to the shard that owns its key range and receives a one-byte result.
This limits skew: even a key shared by a third of all documents costs its shard only one entry per block.

Keys are packed into *cells*, one binary batch per sender and receiver. With millions of shards a cell would
hold a single key, so the shuffle runs in two stages. Each block sends one cell per *region* of sqrt(shards)
adjacent shards. A *relay* merges a region's cells from a *band* of equally many blocks, about one block's
worth of keys, and repartitions them by shard. Cells stay well filled in both stages, and every shard
receives the same keys as it would in a single-stage shuffle.
"""

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlens.llm.arrays import (
    unpack_sequences,
    mark_run_starts,
    find_runs,
    pack_sequences,
)
from auditlens.llm.words import to_utf8_bytes

BLOCK_BYTES_SETTING = "spark.auditlens.blockBytes"
DEFAULT_BLOCK_BYTES = 4 * 1024 * 1024
CELLS_PER_BLOCK_SETTING = "spark.auditlens.cellsPerBlock"
DEFAULT_CELLS_PER_BLOCK = 16_384

_BYTES_PER_ROW = 64
_REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, verdicts binary"

KeyResolver = Callable[[np.ndarray, np.ndarray], np.ndarray]


class DocumentBlocks:
    """Documents hash-partitioned by `block`, with their `doc_id`, `text` (as bytes) and any `extra_cols`.

    Block assignment is a deterministic function of the row, so a retried task sees the same rows.
    """

    def __init__(self, docs: DataFrame, *extra_cols: str) -> None:
        df = docs.select(
            F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"), *extra_cols
        )
        (total_bytes,) = df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()
        conf = docs.sparkSession.conf
        self.count = ceil(
            (total_bytes or 1)
            / int(conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
        )
        self._most_cells = int(
            conf.get(CELLS_PER_BLOCK_SETTING, str(DEFAULT_CELLS_PER_BLOCK))
        )
        self._rows = df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count))
        )

    def region_width(self, num_shards: int) -> int:
        """Return the number of adjacent shards per region. A width of 1 means no relay stage is needed."""
        return 1 if num_shards <= self._most_cells else ceil(sqrt(num_shards))

    def poll(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        resolver: KeyResolver,
        num_shards: int,
    ) -> DataFrame:
        """Resolve each block's 64-bit keys against the whole corpus. Decode the responses with `lookup_key_results`.

        `resolver` receives a shard's keys, truncated to 32 bits, and their per-block counts (capped at 255),
        and returns one byte per key. Keys that collide after truncation are treated as the same key.
        """
        width = self.region_width(num_shards)
        requests = self._requests(extract_keys, num_shards, width)
        if width == 1:
            return _resolve_requests(requests, resolver)

        relays = group_by_relay(requests, width)
        responses = _resolve_requests(
            relays.applyInArrow(
                lambda pooled: _forward_requests(num_shards, pooled), _REQUEST_SCHEMA
            ),
            resolver,
        )
        responses = responses.withColumn("region", F.floor(F.col("shard") / width))
        return relays.cogroup(responses.groupBy("region", "block")).applyInArrow(
            _route_responses, _RESPONSE_SCHEMA
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        other_df: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the documents with `other_df` on `block` and apply `func` to each pair of groups."""
        cogrouped = self._rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(block, other_rows), schema
        )

    def _requests(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        num_shards: int,
        width: int,
    ) -> DataFrame:
        """Pack each block's keys into one request per `width` shards. Relays need untruncated keys for routing."""

        def build_block_requests(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(extract_keys(block), return_counts=True)
            request_keys = keys if width > 1 else keys.astype(np.uint32)
            return _build_requests(
                block["block"][0].as_py(),
                _assign_shards(keys, num_shards) // width,
                request_keys,
                counts,
            )

        return self._rows.groupBy("block").applyInArrow(
            build_block_requests, _REQUEST_SCHEMA
        )


def group_by_relay(cells: DataFrame, width: int) -> GroupedData:
    """Group cells by region (stored in the `shard` column) and by `band` of `width` consecutive blocks."""
    return cells.withColumn("band", F.floor(F.col("block") / width)).groupBy(
        "shard", "band"
    )


def lookup_key_results(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the result for each key. `keys` must be all the keys the block submitted to `poll`, in any order."""
    results, _ = unpack_sequences(responses.sort_by("shard")["verdicts"], np.uint8)
    return results[np.unique(keys, return_inverse=True)[1]]


def frequency_levels(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Resolve each key to its frequency level, `ceil(log2(total count))` capped at 31. A key seen once has level 0."""
    _, inverse = np.unique(keys, return_inverse=True)
    return np.minimum(np.ceil(np.log2(np.bincount(inverse, counts))), 31).astype(
        np.uint8
    )[inverse]


def _assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> 32) * num_shards >> 32).view(np.int64)


def _build_requests(
    sender_id: int, receiver_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack keys and counts into one request per receiver. `receiver_ids` must be in ascending order."""
    starts, lengths = find_runs(mark_run_starts(receiver_ids))
    requests = {
        "shard": receiver_ids[starts],
        "block": np.full(len(starts), sender_id),
        "keys": pack_sequences(keys, lengths),
        "counts": pack_sequences(np.minimum(counts, 255).astype(np.uint8), lengths),
    }
    return pa.table(requests)


def _resolve_requests(requests: DataFrame, resolver: KeyResolver) -> DataFrame:
    def resolve_shard(shard_requests: pa.Table) -> pa.Table:
        keys, lengths = unpack_sequences(shard_requests["keys"], np.uint32)
        counts, _ = unpack_sequences(shard_requests["counts"], np.uint8)
        return _build_responses(
            shard_requests, resolver(keys, counts).astype(np.uint8), lengths
        )

    return requests.groupBy("shard").applyInArrow(resolve_shard, _RESPONSE_SCHEMA)


def _build_responses(
    requests: pa.Table, results: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    return requests.select(["shard", "block"]).append_column(
        "verdicts", pack_sequences(results, lengths)
    )


def _forward_requests(num_shards: int, pooled: pa.Table) -> pa.Table:
    """Repartition a band's requests for one region by shard, using the band ID as the sender."""
    pooled = pooled.sort_by("block")
    keys = unpack_sequences(pooled["keys"], np.uint64)[0]
    counts = unpack_sequences(pooled["counts"], np.uint8)[0]
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    return _build_requests(
        pooled["band"][0].as_py(),
        _assign_shards(keys, num_shards),
        keys.astype(np.uint32),
        counts,
    )


def _route_responses(pooled: pa.Table, answers: pa.Table) -> pa.Table:
    """Invert the sort applied by `_forward_requests` so that each block receives the results for its own request."""
    pooled = pooled.sort_by("block")
    keys, lengths = unpack_sequences(pooled["keys"], np.uint64)
    results = np.empty(len(keys), np.uint8)
    results[np.argsort(keys, kind="stable")] = unpack_sequences(
        answers.sort_by("shard")["verdicts"], np.uint8
    )[0]
    return _build_responses(pooled, results, lengths)
