"""Build a training mix from raw documents: filter toxic text, deduplicate, decontaminate, then mix sources.

Each stage takes the session, the previous stage's output and the data directory, from which it may read
`labels` and `benchmark`. Every stage preserves extra columns and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.decontamination import remove_contaminated
from auditlens.llm.jaccard_join import remove_near_duplicates
from auditlens.llm.line_dedup import remove_repeated_lines
from auditlens.llm.mixing import (
    SourceMixer,
    explode_draws,
    assign_round_robin_weights,
    word_count,
)
from auditlens.llm.tables import read_table
from auditlens.llm.toxicity import fit_toxicity, is_held_out
from auditlens.session import build_session, new_workspace_path, releasing


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7. Null and empty texts are scored as having no toxicity cues."""
    return fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    ).reject(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`. Documents left empty are kept."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Rows with no words or no ID are never clustered."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark or contain an entire shorter benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mix the same size as the input, with round-robin source weights 1, 2, 3 and one row per sampled copy.

    Documents with no words are never sampled.
    """
    mixer = SourceMixer(docs, F.array("source"), word_count())
    return explode_draws(
        mixer.draw(mixer.targets(assign_round_robin_weights(mixer.source_sizes)))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_workspace_path(spark, name)
        with releasing(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
