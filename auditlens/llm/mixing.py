"""Sample a weighted data mixture from sources that may overlap.

Token counts are aggregated by *pattern*: the set of sources a document belongs to. A min-cost flow over those
totals allocates each pattern's tokens to its sources, meeting the quotas with as little repetition as possible.
Each pattern's documents are then concatenated in a seeded random order, repeated once per epoch, and each of its
sources is assigned a contiguous token range (listed in the `tape` column). Documents are never split, so a range
may be slightly over- or undersampled; adjustment rounds then add or remove the documents that best close the gap.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.tables import stored
from auditlens.llm.token_flow import Source, compute_capped_targets, allocate_tokens
from auditlens.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    TokenizedTexts,
    iter_text_batches,
    to_utf8_bytes,
)
from auditlens.scaling.joins import lookup_join

DEFAULT_MAX_EPOCHS = 3

_ADJUSTMENT_ROUNDS = 2
_SLOT_COLUMNS = ["pattern", "end", "size"]
_TOKEN_RANGE_TYPE = pa.struct(
    {"source": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "tokens": pa.int64(),
        "buckets": pa.int64(),
        "tape": pa.list_(_TOKEN_RANGE_TYPE),
    }
)


def word_count(text: Column | str = "text") -> Column:
    """Count the words in `text`, splitting on ASCII whitespace. Returns 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    TokenizedTexts(batch, WHITESPACE_SPLIT_TABLE).counts
                    for batch in iter_text_batches(texts)
                ]
            )
        )

    return count(to_utf8_bytes(text))


def assign_round_robin_weights(
    sources: Iterable[Source], cycle: tuple[float, ...] = (1, 2, 3)
) -> dict[Source, float]:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with null last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {
        source: cycle[idx % len(cycle)] for idx, source in enumerate(sorted_sources)
    }


class SourceMixer:
    """Sample mixtures from documents that each have a `size` in tokens and an array of `sources`.

    Null is treated as a regular source. Rows with a null or empty array, or a null or non-positive size, are
    never sampled. All rows are counted, including duplicates and rows with a null `doc_id`. Only per-pattern
    totals are collected to the driver; a `ValueError` is raised if there are more than `max_patterns`.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column,
        size: Column,
        max_patterns: int = 100_000,
    ) -> None:
        pattern = F.to_json(
            F.array_sort(
                F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
            )
        )
        size = F.greatest(size.cast("long"), F.lit(0))
        self._rows = stored(
            docs.select(
                F.struct("*").alias("row"), pattern.alias("pattern"), size.alias("size")
            )
        )
        totals = (
            self._rows.groupBy("pattern")
            .agg(F.sum("size"), F.count("*"))
            .limit(max_patterns + 1)
            .collect()
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"The documents belong to more than {max_patterns} combinations of sources."
            )
        self._totals = {
            tuple(json.loads(key)): (key, tokens, count)
            for key, tokens, count in sorted(totals)
        }

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Total token count per source. A document counts in full toward each of its sources."""
        sizes: Counter[Source] = Counter()
        for pattern, (_, tokens, _) in self._totals.items():
            sizes.update(dict.fromkeys(pattern, tokens))
        return dict(sizes)

    def targets(
        self,
        weights: Mapping[Source, float],
        total: int | None = None,
        max_epochs: int = DEFAULT_MAX_EPOCHS,
    ) -> dict[Source, float]:
        """Split `total` tokens (default: the corpus total) across sources by weight, capped by `max_epochs`."""
        if total is None:
            total = sum(tokens for _, tokens, _ in self._totals.values())
        return compute_capped_targets(self.source_sizes, weights, total, max_epochs)

    def draw(
        self,
        targets: Mapping[Source, float],
        max_epochs: int = DEFAULT_MAX_EPOCHS,
        seed: int = 0,
    ) -> DataFrame:
        """Return all documents with a `draws` array listing the source that each sampled copy counts toward.

        Documents are sampled whole, at most `max_epochs` times in total. Each source deviates from its target by
        at most one document per pattern, and usually much less, unless the targets of overlapping sources exceed
        their combined capacity. An existing `draws` column is overwritten.
        """
        plan = self._plan(targets, max_epochs)
        rows = _with_token_offsets(self._rows.join(F.broadcast(plan), "pattern"), seed)

        def find_matching_ranges(epoch: Column) -> Column:
            midpoint = (
                epoch * F.col("tokens")
                + F.col("end")
                - F.shiftright(F.col("size") + 1, 1)
            )
            return F.filter(
                "tape",
                lambda span: (span.start <= midpoint)
                & (midpoint < span.end)
                & (F.col("size") > 0),
            )

        rows = rows.withColumn(
            "draws",
            F.flatten(
                F.transform(F.lit(list(range(max_epochs))), find_matching_ranges)
            )["source"],
        )
        is_eligible = (F.col("size") > 0) & (F.size("tape") > 0)
        slots = stored(
            rows.filter(is_eligible).select(
                *_SLOT_COLUMNS, "lot", "tokens", "tape", "draws"
            )
        )
        for _ in range(_ADJUSTMENT_ROUNDS):
            adjustments = stored(_find_best_adjustments(slots, plan))
            slots = _apply_adjustments(slots, adjustments)
            rows = _apply_adjustments(rows, adjustments)
        return rows.select(
            F.col("row").withField("draws", F.col("draws")).alias("row")
        ).select("row.*")

    def _plan(self, targets: Mapping[Source, float], max_epochs: int) -> DataFrame:
        capacities = {
            pattern: tokens for pattern, (_, tokens, _) in self._totals.items()
        }
        quotas = {source: round(targets.get(source, 0)) for source in self.source_sizes}
        token_ranges = defaultdict(list)
        for source, tokens_by_pattern in allocate_tokens(
            capacities, quotas, max_epochs
        ).items():
            for pattern, tokens in tokens_by_pattern.items():
                start = token_ranges[pattern][-1]["end"] if token_ranges[pattern] else 0
                token_ranges[pattern].append(
                    {"source": source, "start": start, "end": start + tokens}
                )
        plan = [
            {
                "pattern": key,
                "tokens": tokens,
                "buckets": isqrt(count),
                "tape": token_ranges[pattern],
            }
            for pattern, (key, tokens, count) in self._totals.items()
        ]
        return self._rows.sparkSession.createDataFrame(
            pa.Table.from_pylist(plan, _PLAN_SCHEMA)
        )


def explode_draws(drawn: DataFrame) -> DataFrame:
    """Explode `draws` into the final mixture: one row per draw, with its index as `copy` and source as `drawn_for`."""
    exploded = drawn.select(
        F.struct("*").alias("row"), F.posexplode("draws").alias("copy", "drawn_for")
    )
    row = (
        F.col("row")
        .withField("copy", F.col("copy"))
        .withField("drawn_for", F.col("drawn_for"))
    )
    return exploded.select(row.dropFields("draws").alias("row")).select("row.*")


def _with_token_offsets(rows: DataFrame, seed: int) -> DataFrame:
    """Add a seeded random sort key (`lot`) and each document's cumulative token offset (`end`) within its pattern."""
    rows = rows.withColumn("lot", F.xxhash64(F.lit(seed), "row.doc_id", "size"))
    rows = rows.withColumn("bucket", F.pmod("lot", F.col("buckets")))

    # Two-level prefix sum, across a pattern's buckets and then within each, so window partitions have ~sqrt(n) rows.
    bucket_totals = rows.groupBy("pattern", "bucket").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("bucket")
    ) - F.col("size")
    bucket_window = (
        Window.partitionBy("pattern", "bucket")
        .orderBy("lot", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumn("end", F.sum("size").over(bucket_window))
    rows = rows.join(
        bucket_totals.select("pattern", "bucket", bucket_offset.alias("earlier")),
        ["pattern", "bucket"],
    )
    return rows.withColumn("end", F.col("earlier") + F.col("end"))


def _find_best_adjustments(slots: DataFrame, plan: DataFrame) -> DataFrame:
    """For each token range, find the document whose `new_draws` bring the source closest to its allocation.

    Only draws in the final, partial epoch are added or removed, so repetition stays uniform. Each document is
    assigned to a single range by hashing its `lot`, so two sources never adjust the same document.
    """
    range_keys = ["pattern", "source"]
    allocated = plan.select("pattern", F.inline("tape")).select(
        *range_keys, (F.col("end") - F.col("start")).alias("lack")
    )
    sampled = slots.select(
        "pattern", F.explode("draws").alias("source"), (-F.col("size")).alias("lack")
    )
    deficits = (
        allocated.union(sampled).groupBy(*range_keys).agg(F.sum("lack").alias("lack"))
    )

    assigned_source = F.col("tape")[
        F.pmod(F.xxhash64("lot"), F.size("tape")).cast("int")
    ]["source"]
    candidates = lookup_join(
        slots.withColumn("source", assigned_source), F.broadcast(deficits), range_keys
    )
    draws = F.col("draws")
    source = F.col("source")
    deficit = F.col("lack")
    is_in_last_epoch = F.size(draws) * F.col("tokens") > F.element_at("tape", -1)["end"]
    draw_idx = (
        F.array_position(
            F.transform(draws, lambda draw_source: draw_source.eqNullSafe(source)), True
        )
        - 1
    )
    with_draw = F.concat(draws, F.array(source))
    without_draw = F.filter(draws, lambda _, idx: idx != draw_idx)
    can_add_draw = F.size(draws) * F.col("tokens") < F.element_at("tape", -1)["end"]
    new_draws = F.when((deficit > 0) & can_add_draw, with_draw).when(
        (deficit < 0) & is_in_last_epoch & (draw_idx >= 0), without_draw
    )

    candidates = candidates.withColumns(
        {"new_draws": new_draws, "miss": F.abs(F.abs(deficit) - F.col("size"))}
    )
    candidates = candidates.filter(
        F.col("new_draws").isNotNull() & (F.col("miss") < F.abs(deficit))
    )
    best = candidates.groupBy(*range_keys).agg(
        F.min(F.struct("miss", "end", "size", "new_draws")).alias("best")
    )
    return best.select("pattern", "best.end", "best.size", "best.new_draws")


def _apply_adjustments(rows: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Update `draws` from the adjustments, which are small enough to broadcast (at most one per token range)."""
    rows = rows.join(F.broadcast(adjustments), _SLOT_COLUMNS, "left")
    return rows.withColumn("draws", F.coalesce("new_draws", "draws")).drop("new_draws")
