"""Predefined corpus queries that run each operator with production settings on a full table in a data directory.

Queries return digests instead of text so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.decontamination import find_contamination
from auditlens.llm.embedding_dedup import cluster_embeddings
from auditlens.llm.jaccard_join import JaccardJoin
from auditlens.llm.licenses import scan_licenses
from auditlens.llm.line_dedup import dedupe_lines
from auditlens.llm.mixing import SourceMixer, assign_round_robin_weights, word_count
from auditlens.llm.suffix_dedup import remove_repeated_passages
from auditlens.llm.tables import read_table
from auditlens.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, is_held_out
from auditlens.llm.words import to_utf8_bytes
from auditlens.scaling.joins import lookup_join

# A licence name on its own may only be a mention, so it scores lower than any notice match.
_PHRASE_SCORE = 0.5


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (five-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents")
    ).groups_with_link_counts()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte passages that occur in an earlier document, and hash the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine >= 0.9), its group, and whether it is the group's representative."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(_join_sorted_distinct(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` third."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions and labels. `score` is the highest notice coverage."""
    phrase_starts = F.array_distinct("phrases.start")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrase_starts).cast("long").alias("n_base"),
        F.array_min(phrase_starts).alias("first_word"),
        F.array_max(phrase_starts).alias("last_word"),
        _join_sorted_distinct(F.col("phrases.label")).alias("base_labels"),
        _join_sorted_distinct(F.concat("phrases.label", "notices.label")).alias(
            "labels"
        ),
        F.coalesce(
            F.array_max("notices.coverage"),
            F.sign(F.size(phrase_starts)) * _PHRASE_SCORE,
        ).alias("score"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mixture with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    mixer = SourceMixer(docs, F.array("source"), F.col("size"))
    targets = mixer.targets(assign_round_robin_weights(mixer.source_sizes))
    # Safe to broadcast: the mixer has already validated that the number of sources is small.
    plan = [
        (source, size, targets[source]) for source, size in mixer.source_sizes.items()
    ]
    plan = F.broadcast(
        spark.createDataFrame(plan, "source string, source_size long, target double")
    )
    return lookup_join(mixer.draw(targets), plan, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.size("draws") * F.col("size")).alias("taken"),
        "source",
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _sha256(text: Column | str) -> Column:
    return F.sha2(to_utf8_bytes(text), 256)
