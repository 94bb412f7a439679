"""Exact Jaccard similarity self-join of documents on their word shingles.

Two documents are linked if their similarity meets the threshold. The join runs in four steps:

1. Count shingle frequencies across the corpus and sort each shingle set from rarest to most frequent.
   Documents with too many unique shingles cannot be linked and are pruned. Identical sets are deduplicated,
   as are linked sets of equal size that differ only in unique shingles (e.g. one page with many timestamps).
2. Cluster sets that are similar to the same *leader* into a *family*, and delta-encode them against the leader.
3. Build an inverted index on the set prefixes and probe its posting lists with block skipping. This yields
   every candidate pair of families that could contain a link.
4. Verify the candidates in *tiles* (batches of bounded size). The overlap of the two leaders is computed,
   and the overlaps of all other members are derived from it.

No step prunes candidates probabilistically. Shingles are identified by a 58-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from auditlens.llm.arrays import (
    contains,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from auditlens.llm.blocks import DocumentBlocks, frequency_levels, lookup_key_results
from auditlens.llm.set_relations import JaccardThreshold, Tile, probe_lists
from auditlens.llm.tables import (
    all_salts,
    flat_map_rows,
    assign_salt,
    num_salt_buckets,
    stored,
)
from auditlens.llm.words import WHITESPACE_SPLIT_TABLE, TokenizedTexts, hash_ngrams
from auditlens.scaling.graph import connected_components
from auditlens.scaling.joins import broadcast_if_small, lookup_join

_HASH_BITS = 58
_TILE_BYTES = 1 << 20
_TILES_PER_LIST_PART = 8
_POSTINGS_PER_SHARD = 100_000

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set_key": pa.binary(),
        "tokens": pa.binary(),
        "typical_token": pa.int64(),
        "oddness": pa.int64(),
    }
)
_MEMBERS_SCHEMA = (
    "set_key binary, first_id long, copies long, size long, leader binary, tokens binary, "
    "missing binary, added binary, prefix array<long>, prefix_start long, last_indexed long"
)


class JaccardJoin:
    """Link documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `similarity`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` produces one
    shingle. Rows whose `text` is null or has no words produce no shingles and are never linked; rows with a
    null `doc_id` are never linked either. Each row counts as a document, so repeated rows are exact
    duplicates. Other columns are ignored. `tile_sets` is the approximate maximum number of sets on each side
    of a tile comparison; it does not affect the result.

    The constructor eagerly runs steps 1 to 3 (see the module docstring).
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: float = 0.8,
        shingle_words: int = 5,
        tile_sets: int = 256,
    ) -> None:
        self._threshold = JaccardThreshold(similarity)
        self._tile_sets = tile_sets
        blocks = DocumentBlocks(docs)
        levels = blocks.poll(
            lambda block: _build_shingle_sets(block, shingle_words)[0],
            frequency_levels,
            blocks.count,
        )
        build_token_sets = partial(
            _build_ordered_token_sets, shingle_words, self._threshold
        )
        self._documents = stored(
            blocks.apply(build_token_sets, levels, from_arrow_schema(_DOCUMENTS_SCHEMA))
        )
        self._members = stored(self._form_families())
        self._candidates = stored(self._probe_index())

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest ID in its connected component).

        A family is already connected through its leader, so its members are never compared with each other,
        or with a family whose leader is linked to theirs. Large near-duplicate groups therefore take linear time.
        """
        leaders = self._members.where(F.col("set_key") == F.col("leader"))
        leader_edges = stored(
            self._links(self._candidates, leaders).select("left", "right")
        )
        remaining_candidates = self._candidates.join(
            leader_edges, ["left", "right"], "left_anti"
        )
        edges = leader_edges.union(
            self._links(remaining_candidates, self._members).select("left", "right")
        )
        return self._per_document(self._components(edges), component_id=F.col("doc_id"))

    def groups_with_link_counts(self) -> DataFrame:
        """Return the output of `groups` plus `n_links`, the number of other rows directly linked to each row.

        Links are counted per tile pair without being materialized. Exact duplicates add no cost, but a group
        of m distinct sets needs (m / tile_sets)^2 small tile comparisons, distributed across the cluster.
        """
        links = stored(self._links(self._all_candidates(), self._members))
        link_counts = (
            links.select(F.inline("counts"))
            .groupBy("set_key")
            .agg(F.sum("links").alias("links"))
        )
        sets = self._components(links.select("left", "right")).join(
            link_counts, "set_key", "left"
        )
        sets = sets.withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        return self._per_document(sets, component_id=F.col("doc_id"), n_links=F.lit(0))

    def representatives(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `representative_id`.

        Rows that share a representative are all linked to each other and are equally similar to any other row.
        """
        sets = self._members.withColumnRenamed("first_id", "representative_id")
        return self._per_document(sets, representative_id=F.col("doc_id"))

    def pairs(self) -> DataFrame:
        """Return one row per linked pair of representatives, with `left_id`, `right_id` and `similarity`."""
        tile_pairs = self._tile_pairs(self._all_candidates(), self._members)
        schema = "left_id long, right_id long, similarity double"
        return flat_map_rows(tile_pairs, partial(_list_links, self._threshold), schema)

    def _form_families(self) -> DataFrame:
        """Assign each distinct set to a family.

        The candidate leader is the set with the lowest `oddness` among those with the same `typical_token`.
        """
        eligible_docs = self._documents.where(F.col("set_key").isNotNull())
        sets = eligible_docs.groupBy("set_key", "size").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.max("tokens").alias("tokens"),
            F.max("typical_token").alias("typical_token"),
        )
        candidate_leaders = eligible_docs.where(F.col("tokens").isNotNull()).groupBy(
            "typical_token"
        )
        candidate_leaders = candidate_leaders.agg(
            F.min(F.struct("oddness", "set_key", "size", "tokens")).alias("offer")
        )
        return flat_map_rows(
            lookup_join(sets, candidate_leaders, ["typical_token"]),
            partial(_assign_leader, self._threshold),
            _MEMBERS_SCHEMA,
        )

    def _probe_index(self) -> DataFrame:
        """Return the candidate family pairs that pass the prefix filter, with `left` < `right`."""
        postings = self._members.select(
            "leader", "size", "prefix_start", "last_indexed", F.posexplode("prefix")
        )
        postings = postings.groupBy(
            F.col("col").alias("token"), "leader", "size", "last_indexed"
        )
        postings = postings.agg(
            F.min(F.col("prefix_start") + F.col("pos")).alias("position")
        )
        is_indexed = F.col("position") <= F.col("last_indexed")

        # Salt long posting lists and their probes to limit skew. Each cell pairs one entry bucket with one probe bucket.
        bucket_size = self._tile_sets * _TILES_PER_LIST_PART
        token_stats = postings.groupBy("token").agg(
            num_salt_buckets(F.count("*"), bucket_size).alias("probe_parts"),
            num_salt_buckets(F.count_if(is_indexed), bucket_size).alias("entry_parts"),
            (F.bool_or(is_indexed) & (F.min("leader") != F.max("leader"))).alias(
                "contested"
            ),
        )
        postings = lookup_join(
            postings, token_stats.where("contested"), ["token"], "inner"
        )
        entry_flags = F.array_distinct(F.array(F.lit(False), is_indexed))
        cells = postings.withColumn("is_entry", F.explode(entry_flags))
        for salt_col, is_salted_side in (
            ("probe_parts", ~F.col("is_entry")),
            ("entry_parts", F.col("is_entry")),
        ):
            assigned_salt = F.array(assign_salt(salt_col, "leader", "size"))
            cells = cells.withColumn(
                salt_col,
                F.explode(
                    F.when(is_salted_side, assigned_salt).otherwise(all_salts(salt_col))
                ),
            )
        cell_id = F.xxhash64("token", "probe_parts", "entry_parts").alias("cell")
        cells = stored(cells.select(cell_id, "size", "position", "leader", "is_entry"))

        shards = cells.withColumn(
            "shard", F.pmod("cell", F.lit(cells.count() // _POSTINGS_PER_SHARD + 1))
        )
        threshold = self._threshold
        candidates = shards.groupBy("shard").applyInArrow(
            lambda shard: _find_candidate_pairs(threshold, shard),
            "one binary, other binary",
        )
        return candidates.select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        ).distinct()

    def _all_candidates(self) -> DataFrame:
        multi_member_families = (
            self._members.where(F.col("set_key") != F.col("leader"))
            .select("leader")
            .distinct()
        )
        return self._candidates.union(multi_member_families.select("leader", "leader"))

    def _tile_pairs(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        """Expand each candidate family pair into the cross product of the two families' tiles."""
        member_bytes = F.greatest(
            F.length("missing") + F.length("added"),
            F.lit(_TILE_BYTES // self._tile_sets),
        )
        tile_counts = members.groupBy("leader").agg(
            num_salt_buckets(F.sum(member_bytes), _TILE_BYTES).alias("tiles")
        )
        tiles = lookup_join(members.drop("tokens"), tile_counts, ["leader"])
        tiles = tiles.groupBy(
            "leader", assign_salt("tiles", "set_key").alias("tile")
        ).agg(
            F.collect_list(
                F.struct("set_key", "first_id", "copies", "size", "missing", "added")
            ).alias("members")
        )
        tiles = stored(
            tiles.join(
                members.where(F.col("tokens").isNotNull()).select("leader", "tokens"),
                "leader",
            )
        )

        def select_side(side: str, *columns: str) -> DataFrame:
            return tiles.select(
                F.col("leader").alias(side),
                *(F.col(c).alias(f"{side}_{c}") for c in columns),
            )

        # Join the payload by tile rather than by family, so a large family is spread across many tasks.
        pairs = candidates.join(select_side("left", "tile"), "left").join(
            select_side("right", "tile"), "right"
        )
        pairs = pairs.where(
            (F.col("left") != F.col("right"))
            | (F.col("left_tile") <= F.col("right_tile"))
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                select_side(side, "tile", "tokens", "members"), [side, f"{side}_tile"]
            )
        return pairs

    def _links(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        schema = "left binary, right binary, counts array<struct<set_key: binary, links: long>>"
        return flat_map_rows(
            self._tile_pairs(candidates, members),
            partial(_count_links, self._threshold),
            schema,
        )

    def _components(self, edges: DataFrame) -> DataFrame:
        """Return each distinct set with its `component_id`, given the edges between families."""
        roots = connected_components(edges).toDF("leader", "root")
        sets = lookup_join(
            self._members.select("set_key", "leader", "first_id", "copies"),
            roots,
            ["leader"],
        )
        sets = sets.withColumn("root", F.coalesce("root", "leader"))
        return lookup_join(
            sets,
            sets.groupBy("root").agg(F.min("first_id").alias("component_id")),
            ["root"],
        )

    def _per_document(self, sets: DataFrame, **defaults: Column) -> DataFrame:
        """Join the columns named in `defaults` from `sets` to each row; rows that cannot be linked get the defaults."""
        documents = self._documents.select(
            "doc_id", F.col("size").alias("n_shingles"), "set_key"
        )
        singletons = documents.where(F.col("set_key").isNull()).withColumns(defaults)
        return singletons.unionByName(
            documents.join(sets.select("set_key", *defaults), "set_key")
        ).drop("set_key")


def remove_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, unchanged. Repeated rows are kept once."""
    groups = (
        JaccardJoin(docs, similarity, shingle_words)
        .groups()
        .where(F.col("n_shingles") > 0)
    )
    dedup_flags = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        (F.count("*") > 1).alias("repeated"),
    )
    dedup_flags = stored(dedup_flags.where(~F.col("stays") | F.col("repeated")))
    unique_docs = docs.join(
        broadcast_if_small(dedup_flags.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(dedup_flags.where("stays").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _build_shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array, along with per-text offsets."""
    words = TokenizedTexts(block["text"].to_pylist(), WHITESPACE_SPLIT_TABLE)
    # Zero-pad each text so that one shorter than `width` still produces a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_ngrams(padded, width)[
        concat_ranges(words.offsets[:-1] + (width - 1) * np.arange(len(counts)), counts)
    ]
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first_occurrence = mark_run_starts(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _build_ordered_token_sets(
    width: int, threshold: JaccardThreshold, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return each document's set size, plus a set key if it can be linked. Shared tokens are emitted once per set.

    A token packs a shingle's frequency level above its hash, so tokens sort from rarest to most frequent.
    `typical_token` is the first token at the median frequency level. Near-duplicates usually share it,
    because their edits are rarer than that level and boilerplate is more frequent. `oddness` is the number
    of tokens below that level.
    """
    shingles, offsets = _build_shingle_sets(block, width)
    levels = lookup_key_results(shingles, replies)
    sizes = np.diff(offsets)
    shared_counts = np.diff(lengths_to_offsets(levels > 0)[offsets])
    is_eligible = (
        (shared_counts >= threshold.smallest_partner(sizes))
        & (sizes > 0)
        & block["doc_id"].is_valid().to_numpy()
    )

    rows = [
        {"doc_id": doc_id, "size": size}
        for doc_id, size in zip(block["doc_id"].to_pylist(), sizes, strict=True)
    ]
    seen_keys = set()
    for row in np.flatnonzero(is_eligible):
        doc_slice = slice(offsets[row], offsets[row + 1])
        can_ignore_unique = shared_counts[row] >= threshold.overlap_needed(
            sizes[row], sizes[row]
        )
        key_shingles = (
            shingles[doc_slice][levels[doc_slice] > 0]
            if can_ignore_unique
            else shingles[doc_slice]
        )
        rows[row]["set_key"] = set_key = xxhash.xxh3_128_digest(
            key_shingles.tobytes() + sizes[row].tobytes()
        )
        if set_key not in seen_keys:
            seen_keys.add(set_key)
            tokens = levels[doc_slice].astype(np.int64) << _HASH_BITS | (
                shingles[doc_slice] >> 64 - _HASH_BITS
            ).view(np.int64)
            tokens.sort()
            typical_idx = np.searchsorted(
                tokens, tokens[len(tokens) // 2] >> _HASH_BITS << _HASH_BITS
            )
            shared_tokens = tokens[-shared_counts[row] :].tobytes()
            rows[row] |= {
                "tokens": shared_tokens,
                "typical_token": tokens[typical_idx],
                "oddness": typical_idx,
            }
    return pa.Table.from_pylist(rows, _DOCUMENTS_SCHEMA)


def _assign_leader(threshold: JaccardThreshold, row: dict) -> Iterator[dict]:
    """Assign a set to its candidate leader if they meet the threshold; otherwise make the set its own leader."""
    candidate, size = row["offer"], row["size"]
    tokens = np.frombuffer(row["tokens"], np.int64)
    leader_tokens = np.frombuffer(candidate["tokens"], np.int64)
    added = tokens[~contains(leader_tokens, tokens)]
    member = row | {
        "prefix": tokens[: len(tokens) - threshold.smallest_partner(size) + 1],
        "prefix_start": size - len(tokens),
        "last_indexed": size - threshold.overlap_needed(size, size),
    }
    if candidate["set_key"] == row["set_key"] or len(tokens) - len(
        added
    ) < threshold.overlap_needed(size, candidate["size"]):
        yield member | {"leader": row["set_key"], "missing": b"", "added": b""}
    else:
        delta = {
            "missing": leader_tokens[~contains(tokens, leader_tokens)].tobytes(),
            "added": added.tobytes(),
        }
        yield member | delta | {"leader": candidate["set_key"], "tokens": None}


def _find_candidate_pairs(threshold: JaccardThreshold, shard: pa.Table) -> pa.Table:
    families = shard["leader"].combine_chunks().dictionary_encode()
    cells = shard["cell"].combine_chunks().dictionary_encode().indices
    postings = np.column_stack(
        [cells, shard["size"], shard["position"], families.indices]
    )
    is_entry = shard["is_entry"].to_numpy()
    packed_pairs = np.empty(0, np.int64)
    for matches in probe_lists(postings[~is_entry], postings[is_entry], threshold):
        low = matches.min(axis=0)
        high = matches.max(axis=0)
        packed_pairs = np.union1d(packed_pairs, (low << 32 | high)[low != high])
    left, right = map(families.dictionary.take, np.divmod(packed_pairs, 1 << 32))
    return pa.table({"one": left, "other": right})


def _compare_tiles(
    threshold: JaccardThreshold, pair: dict
) -> tuple[Tile, Tile, np.ndarray]:
    """Return both tiles and their pairwise overlap matrix, with overlaps below the threshold set to 0.

    When a tile is compared with itself, only the upper triangle is kept so that each link appears once.
    """
    left = Tile(pair["left_tokens"], pair["left_members"])
    right = Tile(pair["right_tokens"], pair["right_members"])
    overlaps = left.overlaps(right)
    overlaps[overlaps < threshold.overlap_needed(left.sizes[:, None], right.sizes)] = 0
    is_same_tile = (pair["left"], pair["left_tile"]) == (
        pair["right"],
        pair["right_tile"],
    )
    return left, right, np.triu(overlaps, 1) if is_same_tile else overlaps


def _count_links(threshold: JaccardThreshold, pair: dict) -> Iterator[dict]:
    left, right, overlaps = _compare_tiles(threshold, pair)
    if (is_linked := overlaps > 0).any():
        link_counts = np.concatenate(
            [is_linked @ right.copies, left.copies @ is_linked]
        )
        counts = [
            (member["set_key"], n)
            for member, n in zip(left.members + right.members, link_counts, strict=True)
            if n
        ]
        yield {"left": pair["left"], "right": pair["right"], "counts": counts}


def _list_links(threshold: JaccardThreshold, pair: dict) -> Iterator[dict]:
    left, right, overlaps = _compare_tiles(threshold, pair)
    for left_idx, right_idx in np.argwhere(overlaps):
        min_id, max_id = sorted(
            [left.members[left_idx]["first_id"], right.members[right_idx]["first_id"]]
        )
        union_size = (
            left.sizes[left_idx]
            + right.sizes[right_idx]
            - overlaps[left_idx, right_idx]
        )
        yield {
            "left_id": min_id,
            "right_id": max_id,
            "similarity": overlaps[left_idx, right_idx] / union_size,
        }
